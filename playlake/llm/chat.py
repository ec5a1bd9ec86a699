r"""Formats conversations for training with a loss mask, and parses them back into turns.

Each turn is serialized as ``<turn>role<says>text</turn>`` followed by a line feed. Any of the three markers
inside a role or text is escaped with a backslash after its ``<``. Markers that already have backslashes there
get one more, so escaping is reversible. All other text is unchanged.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.llm.frames import StagingTables, keep
from playlake.llm.reply_trees import select_best_paths

TURN_START = "<turn>"
TEXT_START = "<says>"
TURN_END = "</turn>\n"

_MARKER_SUFFIX_PATTERN = r"(\\*+(?:turn|says|/turn)>)"


def format_conversations(
    messages: DataFrame, branches: int = 1, target_role: str = "assistant"
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each reply tree as one conversation per path.

    ``messages`` must have ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``; other
    columns are ignored. Paths are ranked by mean score; ties go to the longer path, then the smaller leaf ID.
    The result has ``conv_id``, a 1-based ``branch``, ``leaf_id``, ``score``, ``formatted`` and ``loss_spans``:
    the ``start`` and exclusive ``end`` offsets, in code points, of each text from ``target_role``.

    Null roles and texts are treated as empty, null scores as 0, and null IDs as regular IDs. A message with a
    null or missing parent is a root; messages in or below a reply cycle have no root and produce no path.
    Rows with the same IDs are deduplicated by highest score. Empty input returns no rows. Trees can be any
    size, but each selected path becomes a single string and must fit in one task's memory.
    """
    path_keys = ["conv_id", "branch"]
    turn_prefix = F.concat(
        F.lit(TURN_START), escape_markers(F.col("role")), F.lit(TEXT_START)
    )
    running_window = (
        Window.partitionBy(*path_keys)
        .orderBy(F.desc("height"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    span = F.struct((F.col("end") - F.length("text")).alias("start"), "end")
    with StagingTables() as staging:
        return keep(
            select_best_paths(messages, branches, staging)
            .withColumn("text", escape_markers(F.col("text")))
            .withColumn("turn", F.concat(turn_prefix, "text", F.lit(TURN_END)))
            .withColumn(
                "end", F.sum(F.length("turn")).over(running_window) - len(TURN_END)
            )
            .groupBy(*path_keys, "leaf_id", "score")
            .agg(
                F.array_join(
                    F.sort_array(F.collect_list(F.struct("end", "turn")))["turn"], ""
                ).alias("formatted"),
                F.sort_array(
                    F.collect_list(F.when(F.col("role") == target_role, span))
                ).alias("loss_spans"),
            )
        )


def escape_markers(text: Column) -> Column:
    """Escape all turn markers in ``text``. Null becomes an empty string."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), f"<{_MARKER_SUFFIX_PATTERN}", r"<\\$1"
    )


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\{_MARKER_SUFFIX_PATTERN}", "<$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the unescaped ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role, text = (
            unescape(F.substring_index(turn, TEXT_START, side)) for side in (1, -1)
        )
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(
        F.regexp_extract_all(formatted, F.lit(f"(?s){TURN_START}(.*?){TURN_END}")),
        parse_turn,
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span."""
    return F.transform(
        F.arrow_udf(_extract_spans, "array<string>")(formatted, loss_spans), unescape
    )


def _extract_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Extract spans in Python, since Spark's ``substring`` would rescan the text from the start for each one."""
    rows = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
    substrings = [
        [text[span["start"] : span["end"]] for span in row_spans or ()]
        for text, row_spans in rows
    ]
    return pa.array(substrings, pa.list_(pa.string()))
