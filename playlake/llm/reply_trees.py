"""Selects the highest-scoring root-to-leaf paths in reply trees using pointer-doubling self-joins."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.llm.frames import StagingTables


def turns_to_messages(turns_df: DataFrame) -> DataFrame:
    """Convert turns (``conv_id``, ``turn``, ``role``, ``text``) to a linear reply chain per conversation.

    All rows are kept, including duplicates. Rows are ordered by turn (nulls last), then by role and text.
    """
    turns_df = turns_df.select("conv_id", "turn", "role", "text").fillna(
        "", ["role", "text"]
    )
    position = F.row_number().over(
        Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    )
    return turns_df.withColumn("message_id", position).selectExpr(
        "conv_id",
        "message_id",
        "nullif(message_id - 1, 0) AS parent_id",
        "role",
        "text",
        "0D AS score",
    )


def select_best_paths(
    messages_df: DataFrame, max_branches: int, staging: StagingTables
) -> DataFrame:
    """Return one row per message on each of a tree's top ``max_branches`` paths.

    The output columns are ``conv_id``, ``branch``, the path's ``leaf_id`` and ``score``, and the message's
    ``height`` above the leaf, ``role`` and ``text``. The traversal joins shuffle ids rather than text. A tree
    of depth d needs log2(d) joins to score all paths and another log2(d) to expand the selected ones.
    """
    nodes_df = staging.store(_build_nodes(messages_df))
    paths_df, jump_tables = _compute_path_totals(nodes_df, staging)
    parents_df = nodes_df.select(F.col("above").alias("node")).distinct()
    rank_window = Window.partitionBy("conv_id").orderBy(
        F.desc("score"), F.desc("length"), "leaf_id"
    )
    path_nodes_df = (
        paths_df.join(parents_df, "node", "left_anti")
        .selectExpr(
            "node",
            "node.conv_id",
            "node.message_id AS leaf_id",
            "length",
            "total / length AS score",
        )
        .withColumn("branch", F.row_number().over(rank_window))
        .filter(F.col("branch") <= max_branches)
        .withColumn("height", F.lit(0).cast("long"))
    )
    path_cols = ["conv_id", "branch", "leaf_id", "score"]
    for level, jump_df in reversed(list(enumerate(jump_tables))):
        ancestor = F.struct(
            F.col("above").alias("node"), (F.col("height") + 2**level).alias("height")
        )
        node_and_ancestor = F.inline(F.array(F.struct("node", "height"), ancestor))
        path_nodes_df = (
            path_nodes_df.join(jump_df, "node", "left")
            .select(*path_cols, node_and_ancestor)
            .filter("node IS NOT NULL")
        )
    return path_nodes_df.join(nodes_df.select("node", "role", "text"), "node").drop(
        "node"
    )


def _node_key(id_col: str) -> Column:
    """Build a message's composite join key. Struct equality treats null fields as equal."""
    return F.struct("conv_id", F.col(id_col).alias("message_id"))


def _build_nodes(messages_df: DataFrame) -> DataFrame:
    score = F.coalesce(F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0))
    candidate = F.struct(score.alias("total"), "parent_id", "role", "text")
    deduplicated_df = messages_df.groupBy("conv_id", "message_id").agg(
        F.max(candidate).alias("best")
    )
    parent_key = F.when(
        F.col("best.parent_id").isNotNull(), _node_key("best.parent_id")
    )
    return deduplicated_df.select(
        _node_key("message_id").alias("node"),
        parent_key.alias("above"),
        "best.total",
        "best.role",
        "best.text",
    )


def _compute_path_totals(
    nodes_df: DataFrame, staging: StagingTables
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the ``length`` and ``total`` score of each root-to-node path, along with the jump tables.

    Jump table n maps each ``node`` to its ancestor 2**n levels up, stored in ``above``.
    """
    paths_df = nodes_df.selectExpr("node", "above", "1L AS length", "total")
    jump_tables, prev_pending_count = [], None
    while True:
        pending_df = paths_df.filter("above IS NOT NULL")
        resolved_df = paths_df.filter("above IS NULL")
        # If an iteration resolves no node to its root, all remaining paths lead into cycles.
        if (pending_count := pending_df.count()) in (0, prev_pending_count):
            return resolved_df, jump_tables
        prev_pending_count = pending_count
        jump_tables.append(pending_df.select("node", "above"))
        ancestors_df = paths_df.toDF("above", "further", "upper_length", "upper_total")
        extended_df = pending_df.join(ancestors_df, "above", "left").selectExpr(
            "node",
            "further AS above",
            "length + coalesce(upper_length, 0) AS length",
            "total + coalesce(upper_total, 0) AS total",
        )
        paths_df = staging.store(extended_df.unionByName(resolved_df))
