"""Test the predefined queries on the supplied corpus."""

import hashlib
import math
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from playlake.llm import queries, statements
from tests.llm.test_pii import find_reference_spans
from tests.support.compare import to_multiset


def column(data_dir: str, table_name: str, column_name: str) -> dict:
    return {
        row["doc_id"]: row[column_name]
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.nearest_embeddings, statements.NEAREST_EMBEDDINGS),
        (queries.similar_document_groups, statements.SIMILAR_DOCUMENT_GROUPS),
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION),
        (queries.archived_pages, statements.ARCHIVED_PAGES),
        (queries.texts_without_boilerplate, statements.TEXTS_WITHOUT_BOILERPLATE),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings", "benchmark", "pages"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{medium_dir}/{name}.parquet'")
        expected = conn.execute(sql)
        result_df = query(spark, medium_dir)
        assert result_df.columns == [
            column_info[0] for column_info in expected.description
        ]
        assert to_multiset(result_df) == to_multiset(expected.fetchall())


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, medium_dir
):
    rows = queries.language_model_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert all(
        math.isfinite(row.score) and (row.held_out or row.n_known == row.n_tokens)
        for row in rows
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_pii_span_counts_and_hashes_match_reference(spark, small_dir):
    texts = column(small_dir, "documents", "text")
    for row in queries.personal_data_spans(spark, small_dir).collect():
        spans = find_reference_spans(texts.pop(row.doc_id))
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not texts


def test_quality_predictions_are_accurate_on_held_out_labels(spark, medium_dir):
    labels = column(medium_dir, "labels", "quality")
    rows = queries.quality_scores(spark, medium_dir).collect()
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    assert sum(is_correct) / len(is_correct) > 0.95
