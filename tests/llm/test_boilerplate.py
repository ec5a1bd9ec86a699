"""Tests for boilerplate removal based on per-site line frequency."""

from pyspark.sql import functions as F

from playlake.llm.boilerplate import remove_boilerplate, url_host
from tests.llm.support import assert_extra_columns_preserved, table
from tests.support.compare import to_multiset

DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def test_removes_only_lines_above_per_site_ratio(spark):
    unique_lines = [f"line {i}" for i in range(50_000)]
    cases = [
        (1, "a", "menu\nhalf\n\none\n menu\r", "half\n\none", 2),
        (2, "a", "half\nmenu\n\n", "half\n\n", 1),
        (3, "a", "menu", "", 1),
        (4, "a", None, None, 0),
        (5, "b", "menu\nmenu\nmenu", "menu\nmenu\nmenu", 0),
        (6, "c", "", "", 0),
        (None, None, "footer\nx", "x", 1),
        (7, None, "\nfooter\n".join(unique_lines), "\n".join(unique_lines), 49_999),
        (8, "d", "copy", "", 1),
        (8, "d", "copy", "", 1),
    ]
    docs_df = table(
        spark,
        [case[:3] for case in cases],
        DOCUMENT_SCHEMA,
        "n_dropped",
        "site",
        "line",
    )
    rows = remove_boilerplate(docs_df, max_ratio=0.5, min_pages=2).collect()
    assert to_multiset(
        (row.doc_id, row.text, row.n_dropped) for row in rows
    ) == to_multiset((c[0], *c[3:]) for c in cases)
    assert_extra_columns_preserved(rows)


def test_groups_by_url_host_and_counts_duplicates_once(spark):
    pages = [(n, f"https://Example.com:80/{n}", "menu\nstory") for n in range(5)]
    pages += [
        (5, "http://example.com", "menu\nother"),
        (6, "http://example.org/", "menu"),
        (7, "no url", "menu"),
    ]
    docs_df = table(spark, pages, "doc_id long, url string, text string")
    cleaned_df = remove_boilerplate(
        docs_df, url_host(F.col("url")), 0.5, 2, count_copies_once=True, count_as=None
    )
    assert cleaned_df.columns == docs_df.columns
    assert [row.text for row in sorted(cleaned_df.collect())] == ["story"] * 5 + [
        "other",
        "menu",
        "menu",
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(table(spark, [], DOCUMENT_SCHEMA)).collect() == []
