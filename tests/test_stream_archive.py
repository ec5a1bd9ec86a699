"""Test draining the buffer to the archive and loading the archive into the lake."""

import logging
import os
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from playlake.functions import clock
from playlake.plans.edge import queries
from playlake.sources.files import read_lines
from playlake.sources.storage import Storage
from playlake.sources.table import Table
from playlake.streaming import runner
from playlake.streaming.archive import (
    make_buffer_cleaner,
    start_archive_loader,
    start_drain,
    stream_buffer,
)
from playlake.streaming.runner import (
    run_available_now,
    processing_time_trigger,
    run_until_stopped,
)
from tests.support.build import payload, read_rows
from tests.support.compare import to_multiset
from tests.support.site import wait_until

HOURLY_TRIGGER = processing_time_trigger(3_600)


def test_drain_preserves_all_bytes_except_line_breaks(spark, awkward_dir):
    entries = [row["entry_text"] for row in read_rows(awkward_dir, "buffer_entries")]
    archive = queries.buffer_drain_to_archive(spark, awkward_dir)
    assert to_multiset(archive) == to_multiset(
        (entry.replace("\r", " ").replace("\n", " "),) for entry in entries
    )


def test_drain_processes_backlog_on_startup_and_flushes_on_shutdown(spark, site):
    buffer = site.folder / "buffer"
    stop_event = threading.Event()
    buffer.mkdir()
    (buffer / "backlog").write_text("é\né\n", encoding="utf-8")
    drain = partial(
        start_drain,
        stream_buffer(spark, str(buffer)),
        site / "new/archive",
        site / "checkpoint",
    )

    def read_archive_bytes() -> bytes:
        files = sorted(site.folder.glob("new/archive/part-*"), key=os.path.getmtime)
        return b"".join(path.read_bytes() for path in files)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(run_until_stopped, [drain], HOURLY_TRIGGER, stop_event)
        try:
            wait_until(read_archive_bytes)
            (buffer / "last").write_text("z\n")
        finally:
            stop_event.set()
        future.result()
    assert read_archive_bytes() == "é\né\nz\n".encode()

    state_before_rerun = Table(spark, site / "new/archive").resume()
    run_available_now(drain)
    assert Table(spark, site / "new/archive").resume() == state_before_rerun


def test_drain_logs_batch_size_and_skips_empty_batches(spark, site, caplog):
    buffer = site.folder / "buffer"
    buffer.mkdir()
    drain = partial(
        start_drain,
        stream_buffer(spark, str(buffer)),
        site / "archive",
        site / "checkpoint",
    )
    with caplog.at_level(logging.INFO, "playlake"):
        for name, text in [("full", "é\n" * 512), ("empty", "")]:
            (buffer / name).write_text(text, encoding="utf-8")
            run_available_now(drain)
    assert caplog.messages == ["drained 512 events, 1.5 KB"]
    assert Table(spark, site / "archive").resume().writes == 1


def test_drain_recovers_from_failed_batch_without_data_loss(spark, site):
    buffer = site.folder / "buffer"
    buffer.mkdir()
    (buffer / "entries").write_text("a\nb\n")
    entries = stream_buffer(spark, str(buffer))
    failing_stream = entries.filter(
        "IF(entry_text = 'b', raise_error('disk full'), true)"
    )
    with pytest.raises(StreamingQueryException, match="disk full"):
        run_available_now(
            partial(start_drain, failing_stream, site / "archive", site / "checkpoint")
        )
    run_available_now(
        partial(start_drain, entries, site / "archive", site / "checkpoint")
    )
    assert to_multiset(read_lines(spark, site / "archive")) == to_multiset(
        [("a",), ("b",)]
    )


def test_buffer_cleanup_deletes_only_archived_files_and_recovers_from_failure(
    spark, site
):
    buffer = site.folder / "the buffer"
    buffer.mkdir()
    drain = partial(
        start_drain,
        stream_buffer(spark, str(buffer)),
        site / "archive",
        site / "checkpoint",
    )
    clean_buffer = make_buffer_cleaner(spark, str(buffer))

    def add_file_and_fail_mid_cleanup(files: list[str]) -> None:
        (buffer / "c").write_text("c\n")
        clean_buffer(files[:1])
        raise OSError("power cut")

    for name in "ab":
        (buffer / name).write_text(f"{name}\n")
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_available_now(partial(drain, clear=add_file_and_fail_mid_cleanup))
    assert len(list(buffer.iterdir())) == 2 and (buffer / "c").exists()
    run_available_now(partial(drain, clear=clean_buffer))
    assert list(buffer.iterdir()) == []
    assert to_multiset(read_lines(spark, site / "archive")) == to_multiset(
        [("a",), ("b",), ("c",)]
    )


def test_loader_reads_only_new_archive_files(spark, site):
    archive = site.folder / "archive"
    archive.mkdir()
    # Simulate corruption: a truncated line, an empty line and two concatenated events.
    files = {
        "one": f"{payload('a')}\n{payload('x')[:40]}\n\n",
        "two": f"{payload('b')}{payload('y')}",
    }
    for name, text in files.items():
        (archive / name).write_text(text)
        start_archive_loader(
            spark, str(archive), site / "lake", site / "checkpoint"
        ).awaitTermination()
    assert site.players_in("lake") == ["a", "b"]


def test_loader_ingests_restored_file_regardless_of_age(spark, site):
    archive = site.folder / "archive"
    archive.mkdir()
    for player, age_days in [("new", 0), ("restored", 400)]:
        (archive / player).write_text(payload(player))
        os.utime(archive / player, (0, time.time() - age_days * clock.DAY))
        start_archive_loader(
            spark, str(archive), site / "lake", site / "checkpoint"
        ).awaitTermination()
    assert site.players_in("lake") == ["new", "restored"]


def test_loader_moves_all_archive_lines_to_compacted_history(spark, site, monkeypatch):
    monkeypatch.setattr(runner, "COMPACT_EVERY", 2)
    archive = site.folder / "archive"
    archive.mkdir()
    loader_args = (spark, str(archive), site / "lake", site / "checkpoint")
    lines = []
    for player in "abcd":
        # Simulate corruption: a truncated line and an empty line.
        lines += [payload(player), payload("x")[:40], ""]
        (archive / player).write_text("\n".join(lines[-3:]) + "\n")
        run_available_now(
            partial(start_archive_loader, *loader_args, history_path=site / "history")
        )
        assert list(archive.iterdir()) == []
    assert site.players_in("lake") == list("abcd")
    assert to_multiset(spark.read.text(site / "history")) == to_multiset(zip(lines))
    assert len(list(site.folder.glob("history/part-*"))) == 1


def test_loader_failure_while_moving_processed_files_creates_no_duplicates(
    spark, site, monkeypatch
):
    archive = site.folder / "archive"
    original_move = Storage.move
    archive.mkdir()
    loader_args = (spark, str(archive), site / "lake", site / "checkpoint")
    loader = partial(start_archive_loader, *loader_args, history_path=site / "history")

    def fail_after_first_move(storage: Storage, source: str, target: str) -> None:
        original_move(storage, source, target)
        if "archive.work" in target:
            raise OSError("power cut")

    for player in "ab":
        (archive / player).write_text(payload(player))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Storage, "move", fail_after_first_move)
        run_available_now(loader)
    assert len(list(archive.iterdir())) == 1
    run_available_now(loader)
    assert list(archive.iterdir()) == []
    assert site.players_in("lake") == ["a", "b"]
    assert to_multiset(read_lines(spark, site / "history")) == to_multiset(
        [(payload("a"),), (payload("b"),)]
    )


def test_file_older_than_max_file_age_stays_in_archive(spark, site):
    archive = site.folder / "archive"
    archive.mkdir()
    loader_args = (spark, str(archive), site / "lake", site / "checkpoint")
    for player, age_days in [("new", 0), ("restored", 30)]:
        (archive / player).write_text(payload(player))
        os.utime(archive / player, (0, time.time() - age_days * clock.DAY))
        run_available_now(
            partial(
                start_archive_loader,
                *loader_args,
                history_path=site / "history",
                remember_days=7,
            )
        )
    assert (site.players_in("lake"), list(archive.iterdir())) == (
        ["new"],
        [archive / "restored"],
    )
