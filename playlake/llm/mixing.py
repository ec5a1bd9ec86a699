"""Mixes sources to target weights by Sainte-Laguë apportionment of fixed-size blocks, using DataFrame operations.

Each source's documents are concatenated in a seeded random order, once per allowed epoch, and split into blocks
with equal word counts. Blocks are allocated to sources by highest quotient, cumulatively across shards, so each
shard gets integer quotas close to the weights and rounding errors do not accumulate. Each source then fills its
quotas from a contiguous block range at a seeded offset. Sampling a contiguous range truncates at most two
documents and never repeats a document before all others have been used.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.llm.frames import KeyedFrame, broadcast_if_small, keep
from playlake.session import get_parallelism

_BLANK = r"[\x20\x09-\x0D]"
_WORD = r"[^\x20\x09-\x0D]+"


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Build a weight column from a mapping of source names; unlisted sources are excluded from the mix."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def cyclic_weights(*weights: float) -> Column:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    return F.lit([float(weight) for weight in weights])[
        F.col("source_no") % len(weights)
    ]


@dataclass(frozen=True)
class MixSettings:
    """Mix configuration: budget as a fraction of all words, epoch limit per source, and block and shard sizes."""

    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 128
    shard_blocks: int = 2**16
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "the budget may not be negative, and epochs and sizes must be positive"
            )


class Mix:
    """A weighted mix of ``docs`` (``doc_id``, ``text``, ``source``), with ``weight`` evaluated per source.

    A document's size is its whitespace-delimited word count. The budget is split across sources by weight; each
    target is capped at ``max_epochs`` times the source size, and the excess is redistributed to the other sources.
    Targets are computed in a single task on one row per source; documents are never partitioned by source alone.

    Null or blank texts have size 0 and are never sampled. Null sources are treated as one source. Duplicate rows
    and null ids are ordinary documents. Quotient ties go to the earlier source, a text longer than a block spans
    multiple blocks, and empty input yields an empty mix. The result is deterministic for the same rows and seed,
    regardless of partitioning. Output columns overwrite input columns of the same name.
    """

    def __init__(
        self, docs: DataFrame, weight: Column, settings: MixSettings = MixSettings()
    ) -> None:
        self._docs = KeyedFrame(docs)
        self._sizes = keep(
            self._docs.select(
                # Wrap the source in a struct to make the join key null-safe.
                F.struct("source").alias("origin"),
                F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0))
                .cast("long")
                .alias("size"),
                F.xxhash64(F.lit(settings.seed), "doc_id", "text").alias("draw"),
            )
        )
        self._targets = keep(_targets(self._sizes, weight, settings))
        self._quotas = keep(
            _select_block_ranges(_apportion_blocks(self._targets, settings), settings)
        )
        self._pieces = _pieces(self._sizes, self._quotas, settings)

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` allocated to each ``source`` in each ``shard``."""
        return self._quotas.select("shard", "origin.source", "blocks")

    def usage(self) -> DataFrame:
        """Return every document with its ``size``, ``source_size``, source ``target`` and number of words ``taken``."""
        sampled_counts = self._pieces.groupBy("row_id").agg(
            F.sum("n_words").alias("taken")
        )
        usage = self._sizes.join(self._targets, "origin").join(
            sampled_counts, "row_id", "left"
        )
        columns = [
            "row_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
        ]
        return self._docs.attach(usage.selectExpr(*columns))

    def documents(self) -> DataFrame:
        """Return the sampled documents, with one row per document, ``epoch`` and ``shard``.

        If a shard or block range boundary splits a document, ``text`` is sliced to ``n_words`` from ``first_word``.
        """
        segments = self._pieces.groupBy("row_id", "shard", "epoch", "size").agg(
            F.min("first_word").alias("first_word"), F.sum("n_words").alias("n_words")
        )
        words = F.regexp_extract_all("text", F.lit(f"{_WORD}{_BLANK}*"), 0)
        word_slice = F.slice(
            words, F.col("first_word").cast("int") + 1, F.col("n_words").cast("int")
        )
        text = F.when(F.col("n_words") == F.col("size"), F.col("text")).otherwise(
            F.array_join(word_slice, "")
        )
        return self._docs.attach(
            broadcast_if_small(keep(segments)), "inner"
        ).withColumn("text", text)


def _targets(sizes: DataFrame, weight: Column, settings: MixSettings) -> DataFrame:
    """Compute each source's ``target`` word count by water-filling.

    Capping the first k sources to saturate gives the remaining sources a certain number of words per unit of
    weight. The maximum of this level over all k is the one that iterative redistribution converges to.
    """
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        F.try_divide("most", "weight").asc_nulls_first(), "source_no"
    )
    capped_words = F.sum("most").over(saturation_window) - F.col("most")
    remaining_weight = F.sum("weight").over(
        saturation_window.rowsBetween(0, Window.unboundedFollowing)
    )
    budget = F.sum("source_size").over(global_window) * float(settings.budget)
    return (
        sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source", F.col("origin.source"))
        .withColumn(
            "source_no",
            F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1,
        )
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn(
            "most",
            F.when(
                F.col("weight") > 0, F.col("source_size") * settings.max_epochs
            ).otherwise(0),
        )
        .withColumn(
            "level",
            F.coalesce(
                F.try_divide(budget - capped_words, remaining_weight), F.lit(0.0)
            ),
        )
        .withColumn(
            "target",
            F.least("most", F.max("level").over(global_window) * F.col("weight")),
        )
        .select("origin", "source_no", "source_size", "most", "target")
    )


def _apportion_blocks(targets: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute each source's cumulative block allocation (``won``) through the end of each shard.

    A source's next block has the quotient ``target / (2 * won + 1)``. With n sources, its allocation out of the
    first h blocks is bounded by its proportional shares of h - n and h + n, so only the quotients between those
    bounds need to be ranked.
    """
    active_sources = targets.filter("target > 0")
    num_sources, total_words = active_sources.agg(
        F.count("*"), F.coalesce(F.sum("target"), F.lit(1.0))
    ).first()
    num_blocks = math.floor(total_words / settings.block_words + 0.5)
    last_shard = max(num_blocks - 1, 0) // settings.shard_blocks
    num_partitions = min(get_parallelism(targets.sparkSession), last_shard + 1)
    shard_end = F.least((F.col("shard") + 1) * settings.shard_blocks, F.lit(num_blocks))

    def prorate(count: Column) -> Column:
        share = F.greatest(
            F.floor(count * F.col("target") / total_words + 0.5), F.lit(0)
        )
        return F.least(share, F.ceil(F.col("most") / settings.block_words))

    quotient = F.when(
        F.col("seat") < F.col("possible"), F.col("target") / (2 * F.col("seat") + 1)
    )
    shard_window = Window.partitionBy("shard")
    remaining_blocks = shard_end - F.sum(
        F.when(F.col("seat") == F.col("sure"), F.col("sure"))
    ).over(shard_window)
    rank = F.row_number().over(
        shard_window.orderBy(quotient.desc_nulls_last(), "source_no")
    )
    return (
        # Salt and repartition the small targets table; otherwise one task would generate every shard's quotients.
        active_sources.withColumn(
            "lane", F.expr(f"explode(sequence(0L, {num_partitions - 1}))")
        )
        .repartition(num_partitions, "lane", "origin")
        .withColumn(
            "shard", F.expr(f"explode(sequence(lane, {last_shard}, {num_partitions}))")
        )
        .withColumns(
            {
                "sure": prorate(shard_end - num_sources),
                "possible": prorate(shard_end + num_sources),
            }
        )
        .withColumn("seat", F.explode(F.sequence("sure", "possible")))
        .withColumn("wins", quotient.isNotNull() & (rank <= remaining_blocks))
        .groupBy("shard", "origin", "source_size", "most", "sure")
        .agg((F.col("sure") + F.count_if("wins")).alias("won"))
    )


def _select_block_ranges(allocations: DataFrame, settings: MixSettings) -> DataFrame:
    """Select a contiguous block range per source and split it into ``first_block`` and ``blocks`` per shard."""
    source_window = Window.partitionBy("origin")
    prior_blocks = F.lag("won", 1, 0).over(source_window.orderBy("shard"))
    total_blocks = F.max("won").over(source_window)
    max_start = F.greatest(
        F.expr(f"most DIV {settings.block_words}") - total_blocks, F.lit(0)
    )
    start = F.pmod(F.xxhash64(F.lit(settings.seed), "origin"), max_start + 1)
    return allocations.select(
        "shard",
        "origin",
        "source_size",
        (start * settings.block_words).alias("run_start"),
        ((start + total_blocks) * settings.block_words).alias("run_end"),
        (start + prior_blocks).alias("first_block"),
        (F.col("won") - prior_blocks).alias("blocks"),
    ).filter("blocks > 0")


def _assign_word_offsets(sizes: DataFrame, source_ranges: DataFrame) -> DataFrame:
    """Add each document's starting word ``offset`` within its source, along with the source's selected range.

    Documents are bucketed by the leading bits of their seeded hash, so the prefix sum for a skewed source is
    spread across all tasks.
    """
    bucket_bits = (4 * get_parallelism(sizes.sparkSession)).bit_length()
    bucketed = sizes.filter("size > 0").withColumn(
        "band", F.shiftright("draw", 64 - bucket_bits)
    )
    bucket_offset = F.sum("words").over(
        Window.partitionBy("origin").orderBy("band")
    ) - F.col("words")
    buckets = bucketed.groupBy("origin", "band").agg(F.sum("size").alias("words"))
    buckets = buckets.withColumn("band_start", bucket_offset).join(
        source_ranges, "origin"
    )
    bucket_window = Window.partitionBy("origin", "band").orderBy("draw", "row_id")
    offset = F.col("band_start") + F.sum("size").over(bucket_window) - F.col("size")
    return bucketed.join(buckets, ["origin", "band"]).withColumn("offset", offset)


def _pieces(sizes: DataFrame, quotas: DataFrame, settings: MixSettings) -> DataFrame:
    """Return one row per document segment in each selected block, given by ``first_word`` and ``n_words``."""
    block_size = settings.block_words
    source_ranges = quotas.select(
        "origin", "source_size", "run_start", "run_end"
    ).distinct()
    selected_blocks = quotas.repartition(
        get_parallelism(sizes.sparkSession), "shard", "origin"
    ).selectExpr(
        "shard",
        "origin",
        "explode(sequence(first_block, first_block + blocks - 1)) AS block",
    )
    return (
        _assign_word_offsets(sizes, source_ranges)
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(settings.max_epochs - 1)))
        )
        .withColumn("start", F.expr("epoch * source_size + offset"))
        .filter("start < run_end AND start + size > run_start")
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(start DIV {block_size}, (start + size - 1) DIV {block_size}))"
            ),
        )
        .withColumn("first_word", F.expr(f"greatest(block * {block_size} - start, 0)"))
        .withColumn(
            "n_words",
            F.expr(f"least((block + 1) * {block_size} - start, size) - first_word"),
        )
        # Force a sort-merge join: Spark would size the exploded blocks from the small quotas table and broadcast them.
        .join(selected_blocks.hint("merge"), ["origin", "block"])
        .select("row_id", "shard", "epoch", "size", "first_word", "n_words")
    )
