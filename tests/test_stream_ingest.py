"""Test running, stopping and resuming the streaming jobs that ingest the log into the lake."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from playlake.jobs.compaction import compact
from playlake.sources.lake import get_or_create_lake_table, read_lake
from playlake.sources.table import Table
from playlake.streaming import ingest, metrics
from playlake.streaming.metrics import recording_batches
from playlake.streaming.runner import run_available_now, start_batches
from tests.support.build import make_dataframe, lake_row, payload
from tests.support.compare import to_multiset
from tests.support.site import wait_until


def test_writer_keeps_running_during_compaction(spark, site):
    writer = ingest.start_lake_writer(site.log, site / "lake", site / "checkpoint")
    try:
        for player in "abc":
            site.append(payload(player), "not json")
            wait_until(lambda: player in site.players_in("lake"))
            compact(Table(spark, site / "lake"))
    finally:
        writer.stop()
    assert site.players_in("lake") == ["a", "b", "c"]


@pytest.mark.parametrize("json_names", [False, True])
def test_non_default_table_format_uses_native_sink(spark, site, json_names):
    for player in "ab":
        site.append(payload(player))
        site.consume(
            ingest.start_lake_writer, "lake", table_format="orc", json_names=json_names
        )
    assert ("playerId" in spark.read.orc(site / "lake").columns) == json_names
    assert to_multiset(read_lake(spark, site / "lake", "orc")) == to_multiset(
        [lake_row("a"), lake_row("b")]
    )


def test_writer_appends_to_existing_table_without_rewriting_files(spark, site):
    lake = get_or_create_lake_table(spark, site / "lake")
    lake.append(make_dataframe(spark, "lake_events", [lake_row("a")]))
    old_files = set(lake.read().inputFiles())
    site.append(payload("a"), payload("b"))
    for _ in range(2):
        site.consume(ingest.start_lake_writer, "lake", start={0: 1})
    assert site.players_in("lake") == ["a", "b"]
    assert old_files < set(lake.read().inputFiles())


def test_writer_skips_records_that_expired_during_downtime(site):
    site.append(payload("expired"))
    with pytest.raises(StreamingQueryException):
        run_available_now(
            partial(
                start_batches, site.log.stream(), lambda *_: 1 / 0, site / "checkpoint"
            )
        )
    next((site.folder / "log").iterdir()).unlink()
    site.append(payload("a"))
    site.consume(ingest.start_lake_writer, "lake")
    assert site.players_in("lake") == ["a"]


def test_new_checkpoint_is_treated_as_new_writer(site):
    site.append(payload("a"))
    run_available_now(
        partial(ingest.start_lake_writer, site.log, site / "lake", site / "lost")
    )
    site.append(payload("b"))
    run_available_now(
        partial(
            ingest.start_lake_writer,
            site.log,
            site / "lake",
            site / "fresh",
            start={0: 1},
        )
    )
    assert site.players_in("lake") == ["a", "b"]


def test_consumers_progress_independently(spark, site):
    lake_consumer = partial(
        ingest.start_lake_writer, site.log, site / "lake", site / "lake checkpoint"
    )
    raw_consumer = partial(
        ingest.start_raw_copy, site.log, site / "raw", site / "raw checkpoint"
    )
    site.append(payload("a"), None)
    run_available_now(lake_consumer, raw_consumer)
    site.append(payload("b"))
    run_available_now(lake_consumer)
    assert (site.players_in("lake"), Table(spark, site / "raw").read().count()) == (
        ["a", "b"],
        2,
    )
    run_available_now(raw_consumer)
    assert to_multiset(Table(spark, site / "raw").read()) == to_multiset(
        site.log.read()
    )


def test_deduplicates_with_bounded_state(site):
    for players in ("aab", "bc"):
        site.append(*map(payload, players))
        site.consume(ingest.start_without_copies, "lake", forget_after="1 day")
    assert site.players_in("lake") == ["a", "b", "c"]


def test_metrics_are_recorded_for_each_batch(spark, site):
    with recording_batches(spark, Table(spark, site / "metrics")):
        for values in ([payload(), "", payload()], [None]):
            site.append(*values)
            run_available_now(
                partial(
                    ingest.start_lake_writer,
                    site.log,
                    site / "lake",
                    site / "checkpoint",
                )
            )
    batches = Table(spark, site / "metrics").read()
    counts = batches.select("batch_id", "input_rows", "written_rows", "dropped_rows")
    assert to_multiset(counts) == to_multiset([(0, 3, 2, 1), (1, 1, 0, 1)])
    for batch in batches.collect():
        assert batch.events_per_second == 1_000 * batch.written_rows / batch.duration_ms


def test_potentially_incomplete_metrics_raise_timeout(spark, site, monkeypatch):
    monkeypatch.setattr(metrics, "_LAST_REPORT_SECONDS", 0.01)
    with pytest.raises(TimeoutError), recording_batches(spark):
        active_query = ingest.start_lake_writer(
            site.log, site / "lake", site / "checkpoint"
        )
    active_query.stop()
