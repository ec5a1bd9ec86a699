"""End-to-end tests for the CLI commands, invoked as a scheduler would invoke them."""

import json
import os
import signal
from pathlib import Path

import pytest

from playlake.cli import batches, build_parser, main, streams
from playlake.plans.catalog import get_all_queries
from playlake.sources.files import read_lines
from playlake.sources.table import Table
from playlake.streaming.runner import stop_on_signal
from tests.support.build import at, append_parquet_file, lake_row, log_record, payload
from tests.support.compare import to_multiset

# Synthetic requests: two valid, one duplicate, and one missing its event type.
BODIES = [
    payload("ann"),
    payload("bob", 2),
    payload("bob", 2),
    payload("cy", eventType=None),
]
EVENTS = [lake_row("ann"), lake_row("bob", 2), lake_row("bob", 2)]


@pytest.fixture
def run(spark, tmp_path: Path):
    """Seed the input directories and return a CLI runner that expands ``@name`` to ``tmp_path/name``."""
    append_parquet_file(
        tmp_path / "requests",
        "edge_requests",
        [(n, at(n), body) for n, body in enumerate(BODIES)],
    )
    append_parquet_file(
        tmp_path / "records",
        "event_log",
        [log_record(n, body, time=n) for n, body in enumerate(BODIES)],
    )
    append_parquet_file(tmp_path / "lines", "archive_lines", list(enumerate(BODIES)))
    append_parquet_file(tmp_path / "events", "lake_events", EVENTS)
    return lambda line: main([arg.replace("@", f"{tmp_path}/") for arg in line.split()])


@pytest.fixture
def read(spark, tmp_path: Path):
    return lambda name: Table(spark, str(tmp_path / name)).read()


def test_log_route_ingests_requests_for_report(run, read, capsys):
    run(
        "log-route --requests @requests --log @log --lake @lake --checkpoint @marks --metrics @rates --once"
    )
    run("report --lake @lake")
    assert capsys.readouterr().out.startswith("Total events: 3\n")
    assert to_multiset(read("lake")) == to_multiset(EVENTS)
    assert read("rates").first().written_rows == 3


def test_archive_pipeline_loads_requests_into_lake(run, read):
    for _ in range(2):
        run("enqueue --requests @requests --buffer @buffer --run-id monday")
    run(
        "drain --buffer @buffer --archive @archive --checkpoint @drained --once --clear"
    )
    assert read("buffer").isEmpty()
    run("load-archive --archive @archive --lake @lake --checkpoint @loaded --once")
    assert to_multiset(read("lake")) == to_multiset(EVENTS)
    run(
        "load-archive --archive @archive --lake @copy --checkpoint @moved --once --history @history --remember-days 7"
    )
    assert to_multiset(read("copy")) == to_multiset(EVENTS)
    assert (read("archive").count(), read("history").count()) == (0, len(EVENTS))


def test_adopted_lake_supports_ingest_backfill_and_compaction(run, read, capsys):
    for _ in range(2):
        run("adopt --lake @events --table @lake")
    run('ingest --log @records --lake @lake --checkpoint @marks --start {"0":2} --once')
    run("backfill --log @records --lake @lake")
    run("compact --table @lake")
    assert capsys.readouterr().out.endswith(" 1 after\n")
    assert to_multiset(read("lake")) == to_multiset([*EVENTS, EVENTS[-1]])


def test_date_partitioned_lake_is_refreshed_and_expired(run, read, capsys):
    run("adopt --lake @events --table @lake --by-day")
    run("refresh-days --log @records --lake @lake --table @reports")
    run("expire --lake @lake --table @totals --cutoff 2026-03-06")
    assert capsys.readouterr().out.startswith("Total events: 6\n")
    assert (read("lake").count(), read("reports").count()) == (0, 6)


@pytest.mark.parametrize(
    ("line", "rows"),
    [
        ("publish --requests @requests --log @out", 3),
        ("quarantine --requests @requests --accepted @good --quarantine @out", 1),
        ("migrate-archive --lines @lines --log @out", 3),
        ("daily-report --lake @events --table @out --date 2026-03-05", 6),
        ("dedup --lake @events --table @out", 2),
        ("publish-by-day --lake @events --table @out", 3),
        ('replay --log @records --table @out --start {"0":1} --end {"0":2}', 1),
        ("replay-wide --log @records --table @out", 3),
        ("seed-players --lake @events --table @out", 2),
        ("refresh-totals --lake @events --log @records --table @out", 2),
        (
            "buffer-route --requests @requests --buffer @buffer --archive @out --checkpoint @marks --once",
            3,
        ),
        ("ingest-distinct --log @records --lake @out --checkpoint @marks --once", 2),
        (
            "ingest-dead-letters --log @records --lake @lake --quarantine @out --checkpoint @marks --once",
            1,
        ),
        (
            "live-traffic --requests @requests --table @out --checkpoint @marks --once",
            2,
        ),
        (
            "live-alerts --log @records --table @out --state @state --checkpoint @marks --once",
            1,
        ),
        (
            "live-delivery --requests @requests --log @records --table @out --state @state"
            " --checkpoint @marks --once",
            3,
        ),
    ],
    ids=lambda value: str(value).split()[0],
)
def test_command_writes_output_table(run, read, line, rows):
    run(line)
    assert read("out").count() == rows


def test_export_writes_event_json(spark, run, tmp_path):
    run("export --lake @events --archive @archive")
    assert to_multiset(read_lines(spark, str(tmp_path / "archive"))) == to_multiset(
        (body,) for body in BODIES[:3]
    )


def test_query_prints_and_writes_same_rows(spark, run, small_dir, tmp_path, capsys):
    run(f"query --name player_rankings --data {small_dir} --out @ranks")
    run(f"query --name player_rankings --data {small_dir}")
    printed_rows = [
        json.loads(line).values() for line in capsys.readouterr().out.split("\n")[:-1]
    ]
    assert len(printed_rows) > 20
    assert to_multiset(printed_rows) == to_multiset(
        spark.read.parquet(str(tmp_path / "ranks"))
    )


@pytest.mark.parametrize(
    "command", [*streams.COMMANDS, *batches.COMMANDS], ids=lambda command: command.name
)
def test_command_reports_missing_required_options(command, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args([command.name])
    assert "the following arguments are required: --" in capsys.readouterr().err


def test_readme_lists_every_command_and_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    names = [
        *get_all_queries(),
        *(command.name for command in (*streams.COMMANDS, *batches.COMMANDS)),
    ]
    assert [
        name
        for name in names
        if f"`{name}`" not in readme and f"`{name} " not in readme
    ] == []


def test_missing_table_exits_with_one_line_error(run):
    with pytest.raises(SystemExit, match="playlake compact: there is no table at"):
        run("compact --table @nowhere")


def test_drain_interval_defaults_to_ten_seconds():
    assert (
        build_parser()
        .parse_args("drain --buffer a --archive b --checkpoint c".split())
        .interval
        == 10
    )


def test_sigterm_sets_stop_event_and_handler_is_restored():
    original_handler = signal.getsignal(signal.SIGTERM)
    with stop_on_signal() as stop_event:
        os.kill(os.getpid(), signal.SIGTERM)
        assert stop_event.wait(5)
    assert signal.getsignal(signal.SIGTERM) == original_handler
