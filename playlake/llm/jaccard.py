"""Exact n-gram Jaccard self-join, computed as a blocked sparse product of the document-by-shingle matrix.

Two documents match at threshold t only if their overlap is at least t times the size of each. That bound
gives three filters, which are applied before any overlap is computed:

1. Unique-shingle filter: a row with too many shingles found in no other row is excluded from the matrix.
2. Prefix filter: matching rows share a shingle in their prefixes (their few rarest shingles). Rows are
   assigned to blocks by those shingles, and a tile (a pair of blocks) is multiplied only if they share one.
3. Length filter: a row is sent to a tile only if the other block has a row of a compatible size.

Boilerplate shared by many documents therefore adds no cost, and documents with identical sets are deduplicated
to one row. A large near-duplicate group is split into many blocks. Counting its edges is quadratic in its
size, with the work spread over a quadratic number of tiles. If only the groups are needed, a few tiles per
block connect the group's core and the redundant tiles within that core are skipped, making the work linear.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.llm.arrays import list_array, lengths_to_offsets
from playlake.llm.components import find_component_roots
from playlake.llm.frames import (
    KeyedFrame,
    StagingTables,
    broadcast_if_small,
    keep,
    prepare_for_skew_join,
)
from playlake.llm.tiles import EDGE_SCHEMA, find_tile_edges
from playlake.llm.words import (
    TokenizedTexts,
    folded,
    build_shingle_sets,
    rebatch_by_text_size,
)
from playlake.session import get_parallelism

# Fraction of the hash range probed for unique shingles, on top of the 1 - threshold a matching row may have.
_PROBE_MARGIN = 0.2

# Block size targets. Smaller buckets are split into finer blocks to maintain parallelism.
_BLOCK_ROWS = 1024
_BLOCK_SHINGLES = 2**19
_FINE_BLOCK_ROWS = 64
_FINE_BLOCKS = 32

_SET_SCHEMA = "row_id long, doc_id long, size long, digest binary, shingles array<long>"


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, count_links: bool = True
) -> DataFrame:
    """Group near-duplicate ``docs``, adding or overwriting ``n_shingles``, ``component_id`` and ``n_links``.

    A document's shingles are the distinct n-grams of ``width`` whitespace-separated words in its ``text``, with
    A-Z lower-cased; a shorter text is a single shingle. Shingles are compared by 64-bit hashes. Two documents
    match if the Jaccard similarity of their shingle sets is at least ``threshold``. ``n_links`` counts a
    document's matches, and ``component_id`` is the smallest ``doc_id`` in its connected component.
    If ``count_links`` is false, ``n_links`` is omitted; the groups are the same, but huge ones are far cheaper.

    A null or blank text has an empty set and matches nothing. Repeated rows are treated as duplicates. A
    null ``doc_id`` sorts last. Texts are never truncated, and empty input produces empty output.
    """
    keyed = KeyedFrame(docs)
    groups = _compute_groups(keyed, width, threshold, count_links)
    groups = groups.selectExpr(
        "row_id", "n_shingles", "leader.doc_id AS component_id", "n_links"
    )
    return keyed.attach(groups if count_links else groups.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep exactly one unchanged row, with the smallest ``doc_id``, per ``find_near_duplicate_groups`` group."""
    keyed = KeyedFrame(docs)
    return keyed.without(
        _compute_groups(keyed, width, threshold, count_links=False).filter(
            "row_id <> leader.row_id"
        )
    )


def _compute_groups(
    docs: KeyedFrame, width: int, threshold: float, count_links: bool
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_id")
    with StagingTables() as staging:
        sizes = _compute_set_sizes(texts, width, exact_threshold, staging)
        candidates = texts.join(
            broadcast_if_small(sizes.filter("may_link").select("row_id")),
            "row_id",
            "left_semi",
        )
        doc_sets = staging.store(
            candidates.mapInArrow(
                partial(_build_shingle_sets, width=width, share=1), _SET_SCHEMA
            )
        )
        distinct_sets = staging.store(
            doc_sets.groupBy("digest").agg(
                F.min("row_id").alias("row_id"),
                F.count("*").alias("copies"),
                F.min(sort_key).alias("leader"),
            )
        )
        matrix = staging.store(
            doc_sets.drop("doc_id", "digest").join(
                distinct_sets.select("row_id", "copies"), "row_id"
            )
        )
        edges = staging.store(
            _find_edges(matrix, exact_threshold, count_links, staging)
        )
        grouped = doc_sets.join(
            staging.store(_assign_components(distinct_sets, edges, staging)), "digest"
        )
        singletons = sizes.filter("NOT may_link").withColumns(
            {"leader": sort_key, "n_links": F.lit(0)}
        )
        columns = ["row_id", "size AS n_shingles", "leader", "n_links"]
        return keep(grouped.selectExpr(*columns).union(singletons.selectExpr(*columns)))


def _compute_set_sizes(
    texts: DataFrame, width: int, threshold: Fraction, staging: StagingTables
) -> DataFrame:
    """Compute each document's set ``size`` and whether it shares enough shingles to match (``may_link``).

    Counting unique shingles in only part of the hash range gives a lower bound, so there are no false negatives.
    """
    sample_shingles = partial(
        _build_shingle_sets, width=width, share=1 - threshold + _PROBE_MARGIN
    )
    with StagingTables() as sample_staging:
        samples = sample_staging.store(
            texts.mapInArrow(sample_shingles, _SET_SCHEMA).drop("digest")
        )
        unique_counts = (
            samples.select("row_id", F.explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.count("*").alias("holders"), F.min("row_id").alias("row_id"))
            .filter("holders = 1")
            .groupBy("row_id")
            .agg(F.count("*").alias("unshared"))
        )
        is_candidate = (F.col("size") > 0) & _meets_threshold(
            "shared_at_most", "size", threshold
        )
        return staging.store(
            samples.join(unique_counts, "row_id", "left")
            .withColumn("shared_at_most", F.expr("size - coalesce(unshared, 0)"))
            .select("row_id", "doc_id", "size", is_candidate.alias("may_link"))
        )


def _apply_prefix_filter(matrix: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each row's shared shingles, excluding the ``ceil(threshold * size) - 1`` most frequent."""
    entries = matrix.select("row_id", "size", F.explode("shingles").alias("shingle"))
    doc_frequencies = (
        entries.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("row_id").orderBy(
        F.desc("holders"), "shingle"
    )
    return (
        entries.join(prepare_for_skew_join(doc_frequencies, "shingle"), "shingle")
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(_meets_threshold("place", "size", threshold))
        .select("row_id", "size", "shingle")
    )


def _find_edges(
    matrix: DataFrame, threshold: Fraction, count_links: bool, staging: StagingTables
) -> DataFrame:
    """Return all similarity edges or, if ``count_links`` is false, enough to form the same components."""
    bucketed = _assign_buckets(matrix, threshold, staging)
    skewed_rows = bucketed.filter(F.col("family.blocks") > _FINE_BLOCKS).drop("shingle")
    if count_links or not skewed_rows.count():
        return _multiply_tiles(matrix, _plan_tiles(bucketed, threshold), threshold)
    skewed_rows = staging.store(skewed_rows.distinct())
    roots = _find_roots(
        _find_edges_within_blocks(matrix, skewed_rows, threshold), staging
    )
    plan = _plan_tiles(
        staging.store(_split_buckets_by_component(bucketed, skewed_rows, roots)),
        threshold,
    )
    remaining_edges = _multiply_tiles(
        matrix,
        plan.filter("family.core IS NULL OR NOT family.core <=> other.core"),
        threshold,
    )
    return remaining_edges.unionByName(
        roots.selectExpr("node", "root AS parent", "0L AS n_links")
    )


def _bucket_aggregates() -> list[Column]:
    """Return aggregate expressions for a bucket's row count (``crowd``) and block count (``blocks``)."""
    n_rows = F.count("*")
    n_fine_blocks = F.least(n_rows / _FINE_BLOCK_ROWS, F.lit(_FINE_BLOCKS))
    n_blocks = F.ceil(
        F.greatest(n_rows / _BLOCK_ROWS, F.sum("size") / _BLOCK_SHINGLES, n_fine_blocks)
    )
    return [n_rows.alias("crowd"), n_blocks.alias("blocks")]


def _assign_buckets(
    matrix: DataFrame, threshold: Fraction, staging: StagingTables
) -> DataFrame:
    """Return the prefix entries, each tagged with its row's bucket (``family``).

    A bucket is keyed by a shingle and split into ``blocks``. Each row is bucketed by whichever of its prefix
    shingles occurs in the most prefixes, so any number of near-duplicates end up in only a few buckets.
    """
    prefixes = staging.store(_apply_prefix_filter(matrix, threshold))
    bucket_stats = (
        prefixes.groupBy("shingle").agg(*_bucket_aggregates()).filter("crowd > 1")
    )
    bucket = F.max(F.struct("crowd", "shingle", "blocks")).over(
        Window.partitionBy("row_id")
    )
    joined = prefixes.join(prepare_for_skew_join(bucket_stats, "shingle"), "shingle")
    return staging.store(
        joined.select("row_id", "size", "shingle", bucket.alias("family"))
    )


def _find_edges_within_blocks(
    matrix: DataFrame, skewed_rows: DataFrame, threshold: Fraction
) -> DataFrame:
    """Hash-partition ``skewed_rows`` into blocks three times, and multiply each block with itself.

    Two partitionings within each bucket overlap enough to connect its near-duplicates; a global one connects buckets.
    """
    _, total_blocks = skewed_rows.agg(*_bucket_aggregates()).first()

    def assign_block(seed: int, bucket_key: Column, n_blocks: Column) -> Column:
        return F.xxhash64(
            F.lit(seed), bucket_key, F.pmod(F.xxhash64(F.lit(seed), "row_id"), n_blocks)
        )

    bucket = F.col("family.shingle"), F.col("family.blocks")
    block_ids = F.array(
        assign_block(0, *bucket),
        assign_block(1, *bucket),
        assign_block(2, F.lit(0), F.lit(total_blocks)),
    )
    tile_rows = matrix.join(skewed_rows.drop("size"), "row_id").withColumn(
        "first", F.explode(block_ids)
    )
    return _link_tiles(
        tile_rows.withColumns({"second": F.col("first"), "is_second": F.lit(False)}),
        threshold,
    )


def _split_buckets_by_component(
    bucketed: DataFrame, skewed_rows: DataFrame, roots: DataFrame
) -> DataFrame:
    """Split each skewed bucket in ``bucketed`` into one bucket per ``core`` and one for the remaining rows.

    A core is a set of rows known to be connected that fills at least one block, identified by its root.
    """
    cores = roots.groupBy("root").count().filter(F.col("count") >= _BLOCK_ROWS)
    members = roots.join(prepare_for_skew_join(cores, "root"), "root").selectExpr(
        "node AS row_id", "root AS core"
    )
    skewed_rows = skewed_rows.join(members, "row_id", "left").withColumn(
        "shingle", F.xxhash64("family.shingle", "core")
    )
    sub_buckets = prepare_for_skew_join(
        skewed_rows.groupBy("shingle").agg(*_bucket_aggregates()), "shingle"
    )
    reassigned = skewed_rows.join(sub_buckets, "shingle").selectExpr(
        "row_id", "struct(crowd, shingle, blocks, core) AS part"
    )
    original_bucket = F.col("family").withField("core", F.lit(None).cast("long"))
    return (
        bucketed.join(reassigned, "row_id", "left")
        .withColumn("family", F.coalesce("part", original_bucket))
        .drop("part")
    )


def _plan_tiles(bucketed: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each ``row_id`` with its bucket (``family``) and every bucket to compare it against (``other``)."""
    shingle_stats = bucketed.groupBy("shingle", F.col("family").alias("other")).agg(
        F.count("*").alias("present"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
    )
    return (
        bucketed.join(shingle_stats, "shingle")
        .filter("family <> other OR present > 1")
        .filter(
            _meets_threshold("largest", "size", threshold)
            & _meets_threshold("size", "smallest", threshold)
        )
        .select("row_id", "family", "other")
        .distinct()
    )


def _multiply_tiles(
    matrix: DataFrame, plan: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute the edges of all planned tiles. Each row is in one block, so a pair is compared at most once."""
    block_index = F.pmod(F.xxhash64("row_id"), F.col("family.blocks"))
    block = F.struct(
        F.col("family.shingle").alias("family"), block_index.alias("number")
    )
    other = F.struct(F.col("other.shingle").alias("family"), "number")
    tile_rows = (
        matrix.join(plan, "row_id")
        .withColumn(
            "number", F.explode(F.sequence(F.lit(0), F.col("other.blocks") - 1))
        )
        .withColumns(
            {
                "first": F.least(block, other),
                "second": F.greatest(block, other),
                "is_second": block > other,
            }
        )
    )
    return _link_tiles(tile_rows, threshold)


def _link_tiles(dealt: DataFrame, threshold: Fraction) -> DataFrame:
    return (
        dealt.select(
            "first", "second", "is_second", "row_id", "size", "copies", "shingles"
        )
        .repartition(get_parallelism(dealt.sparkSession), "first", "second")
        .groupBy("first", "second")
        .applyInArrow(
            lambda block_pair, tile: find_tile_edges(block_pair, tile, threshold),
            EDGE_SCHEMA,
        )
    )


def _find_roots(edges: DataFrame, staging: StagingTables) -> DataFrame:
    return find_component_roots(
        edges.filter("parent < node").select("node", "parent"), staging
    )


def _assign_components(
    sets: DataFrame, edges: DataFrame, staging: StagingTables
) -> DataFrame:
    """Return each ``digest`` with its component's representative (``leader``) and per-document match count."""
    roots = _find_roots(edges, staging)
    match_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    sets = sets.withColumnRenamed("row_id", "node").join(roots, "node", "left")
    sets = sets.withColumn("root", F.coalesce("root", "node"))
    representatives = sets.groupBy("root").agg(F.min("leader").alias("leader"))
    return (
        sets.join(match_counts, "node", "left")
        .selectExpr("digest", "root", "coalesce(n_links, 0) + copies - 1 AS n_links")
        .join(prepare_for_skew_join(representatives, "root"), "root")
        .drop("root")
    )


def _meets_threshold(
    numerator_col: str, denominator_col: str, threshold: Fraction
) -> Column:
    return (
        F.col(numerator_col).cast("long") * threshold.denominator
        >= F.col(denominator_col) * threshold.numerator
    )


def _build_shingle_sets(
    batches: Iterator[pa.RecordBatch], *, width: int, share: float
) -> Iterator[pa.RecordBatch]:
    """Yield each text's set size, its shingles in the first ``share`` of the hash range, and their digest."""
    for chunk in rebatch_by_text_size(batches):
        words = TokenizedTexts(folded(chunk["text"]))
        text_indices, shingles = build_shingle_sets(words.hashes(), words.counts, width)
        in_sample = (shingles & 0xFFFF) < share * 0x10000
        lengths, shingles = (
            np.bincount(text_indices[in_sample], minlength=len(chunk)),
            shingles[in_sample],
        )
        yield pa.record_batch(
            {
                "row_id": chunk["row_id"],
                "doc_id": chunk["doc_id"],
                "size": np.bincount(text_indices, minlength=len(chunk)),
                "digest": [
                    xxhash.xxh3_128_digest(shingles[a:b])
                    for a, b in pairwise(lengths_to_offsets(lengths))
                ],
                "shingles": list_array(lengths, shingles),
            }
        )
