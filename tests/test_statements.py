"""Every query with a SQL equivalent matches the result of running that SQL in DuckDB."""

from importlib.resources import files

import pytest

from playlake.plans.catalog import TOPICS, get_all_queries
from playlake.plans.statements import load_statement
from tests.support.compare import assert_matches_sql

STATEMENTS = {
    path.name.removesuffix(".sql"): f"{topic}/{path.name.removesuffix('.sql')}"
    for topic in TOPICS
    for path in files(f"playlake.plans.{topic}").iterdir()
    if path.name.endswith(".sql")
} | {"stream_ingest_rounds": "edge/ingest_rounds"}

parametrize_statements = pytest.mark.parametrize("name", sorted(STATEMENTS))


@parametrize_statements
def test_matches_sql_on_typical_data(spark, small_dir, name):
    assert_matches_sql(
        get_all_queries()[name](spark, small_dir),
        small_dir,
        load_statement(STATEMENTS[name]),
    )


@parametrize_statements
def test_matches_sql_on_edge_case_data_with_hot_keys(
    spark, awkward_dir, small_slices, name
):
    assert_matches_sql(
        get_all_queries()[name](spark, awkward_dir),
        awkward_dir,
        load_statement(STATEMENTS[name]),
    )


@parametrize_statements
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        get_all_queries()[name](spark, empty_dir),
        empty_dir,
        load_statement(STATEMENTS[name]),
    )
