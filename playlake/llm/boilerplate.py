"""Removes boilerplate lines that repeat across a site's pages, such as menus, footers and notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.frames import (
    KeyedFrame,
    StagingTables,
    broadcast_if_small,
    keep,
    prepare_for_skew_join,
    unique_column_name,
)

_WHITESPACE = " \t\x0b\f\r"


def url_host(url: Column) -> Column:
    """Return the lowercased host of a URL for use as a site key, or null if it has no host."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    max_ratio: float = 0.02,
    min_pages: int = 5,
    count_copies_once: bool = False,
    count_as: str | None = "n_dropped",
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and record the number removed in the ``count_as`` column.

    A line is boilerplate if it appears on more than ``max_ratio`` of a site's pages and on at least
    ``min_pages``, which keeps small sites from losing all content. Lines are split on line feeds, trimmed and
    compared by 64-bit hash. Every occurrence is removed; other lines are unchanged.

    Each row counts as a page, including duplicates. With ``count_copies_once``, identical texts within a site
    count once, so a heavily duplicated page is not treated as boilerplate. Blank lines and lines exactly at the
    ratio are kept. Null text stays null but counts as a page, and null sites are grouped together. A page with
    only boilerplate becomes empty. All rows are returned; an existing ``count_as`` column is overwritten.
    """
    keyed_docs = KeyedFrame(docs)
    indices_col = unique_column_name(docs, "_places")
    lines = F.split("text", "\n")
    with StagingTables() as staging:
        hashes = F.transform(lines, _line_hash).alias("lines")
        pages = staging.store(keyed_docs.select(F.xxhash64(site).alias("site"), hashes))
        pages_to_count = (
            pages.select("site", "lines").distinct() if count_copies_once else pages
        )
        boilerplate = staging.store(
            _find_boilerplate_lines(pages_to_count, max_ratio, min_pages)
        )
        indices_df = keep(
            pages.select("row_id", "site", F.posexplode("lines").alias("place", "line"))
            .join(boilerplate, ["site", "line"], "left_semi")
            .groupBy("row_id")
            .agg(F.collect_list("place").alias(indices_col))
        )
    indices = F.col(indices_col)
    text = F.when(indices.isNull(), F.col("text")).otherwise(
        F.array_join(_remove_at_indices(lines, indices), "\n")
    )
    count_column = (
        {count_as: F.coalesce(F.array_size(indices), F.lit(0)).cast("long")}
        if count_as
        else {}
    )
    indices_df = broadcast_if_small(indices_df, F.size(indices))
    return (
        keyed_docs.attach(indices_df)
        .withColumns({"text": text} | count_column)
        .drop(indices_col)
    )


def _line_hash(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(_WHITESPACE))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    page_counts = pages.groupBy("site").agg(F.count("*").alias("total"))
    return (
        pages.select("site", F.explode(F.array_distinct("lines")).alias("line"))
        .filter("line IS NOT NULL")
        .groupBy("site", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
        .join(prepare_for_skew_join(page_counts, "site"), "site")
        .filter(F.col("pages") / F.col("total") > max_ratio)
        .select("site", "line")
    )


def _remove_at_indices(values: Column, indices: Column) -> Column:
    """Remove the elements at ``indices`` in linear time. The outer transform evaluates ``values`` only once."""

    def select_remaining(array: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(array) - 1), indices
        )
        return F.transform(remaining_indices, lambda index: array[index])

    return F.transform(F.array(values), select_remaining)[0]
