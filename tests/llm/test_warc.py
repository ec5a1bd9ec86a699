"""Test WARC archive round trips, including frame-by-frame decompression. All pages are synthetic."""

import io
import random
import struct
from pathlib import Path

import pytest
import zstandard
from pyspark import TaskContext

from playlake.llm import warc, warc_format
from playlake.llm.warc import ArchiveSettings, read_archives, write_archives
from tests.llm.support import random_text, table
from tests.support.compare import to_multiset

PAGE_SCHEMA = "page_id long, url string, html string"
EMBEDDED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00🎈"


@pytest.fixture(scope="module")
def site_pages() -> list[tuple]:
    rng = random.Random(13)
    boilerplate = random_text(rng, 300)
    return [
        (
            n,
            f"https://example.com/{n}",
            f"<nav>{boilerplate}</nav>{random_text(rng, 20)}",
        )
        for n in range(200)
    ]


def test_edge_case_pages_round_trip_with_duplicates_as_revisits(spark, tmp_path):
    large_html = "<p>🎈</p>" * 300_000
    pages = [
        (1, "https://example.com/a", EMBEDDED_WARC_HEADER),
        (9, "https://example.com/é b\r\nX: y", EMBEDDED_WARC_HEADER),
        (None, None, EMBEDDED_WARC_HEADER),
    ]
    pages += [
        (2, "", None),
        (3, "u:3", ""),
        (4, "u:4", large_html),
        (4, "u:4", large_html),
    ]
    output_uri = (tmp_path / "an archive").as_uri().replace("%20", " ")
    files_df = write_archives(
        table(spark, pages, PAGE_SCHEMA, "payload", "content"), output_uri
    )
    records = read_archives(spark, output_uri).collect()

    by_id = {record.record_id: record for record in records}
    assert sum(file.n_records for file in files_df.collect()) == len(by_id) == 7
    assert to_multiset(
        (r.page_id, r.url, r.record_type, by_id[r.original_id].page_id) for r in records
    ) == to_multiset(
        [
            (1, "https://example.com/a", "revisit", 9),
            (9, "https://example.com/%C3%A9%20b%0D%0AX:%20y", "response", 9),
            (None, "about:blank", "revisit", 9),
            (2, "about:blank", "revisit", 3),
            (3, "u:3", "response", 3),
            (4, "u:4", "response", 4),
            (4, "u:4", "revisit", 4),
        ]
    )
    payloads = [
        (record.page_id, by_id[record.original_id].payload.decode())
        for record in records
    ]
    assert to_multiset(payloads) == to_multiset(
        (page_id, html or "") for page_id, _, html in pages
    )
    assert {r.payload_digest for r in records if r.page_id in (2, 3)} == {
        "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    }


def test_files_start_with_dictionary_and_have_one_frame_per_record(
    spark, tmp_path, site_pages
):
    pages = [*site_pages, (500, "u:a", "tiny"), (501, "u:b", "tiny")]
    settings = ArchiveSettings(
        min_revisit_bytes=5,
        dictionary_bytes=8_192,
        sample_records=50,
        file_bytes=15_000,
    )
    files = write_archives(
        table(spark, pages, PAGE_SCHEMA), str(tmp_path), settings
    ).collect()
    records = []
    for file in files:
        data = Path(file.path).read_bytes()
        magic, length = struct.unpack_from("<II", data)
        assert (magic, len(data)) == (0x184D2A5D, file.n_bytes)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + length])
        )
        remaining = data[8 + length :]
        while remaining:
            assert (
                zstandard.get_frame_parameters(remaining).dict_id
                == dictionary.dict_id()
                != 0
            )
            decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
            records.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert len(files) > 2 and len(records) == len(pages)
    assert all(
        record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") for record in records
    )
    assert (
        sum(file.n_bytes for file in files)
        < sum(len(zstandard.compress(record)) for record in records) / 2
    )


def test_task_retries_do_not_duplicate_records(
    spark, tmp_path, site_pages, monkeypatch
):
    write_files = warc._write_files

    def fail_after_first_file(batches, **options):
        for write_result in write_files(batches, **options):
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            yield write_result

    monkeypatch.setattr(warc, "_write_files", fail_after_first_file)
    settings = ArchiveSettings(dictionary_bytes=4_096, file_bytes=8_000)
    write_archives(table(spark, site_pages, PAGE_SCHEMA), str(tmp_path), settings)
    assert to_multiset(
        read_archives(spark, str(tmp_path)).select("page_id")
    ) == to_multiset((n,) for n in range(200))


def test_empty_input_writes_no_files_and_non_empty_directory_raises(spark, tmp_path):
    assert write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path)).collect() == []
    assert read_archives(spark, str(tmp_path)).collect() == []
    (tmp_path / "other").touch()
    with pytest.raises(FileExistsError):
        write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path))


def test_reads_archive_without_dictionary_and_rejects_truncated_record():
    record = warc_format.encode_record({"WARC-Type": "resource"}, b"block")
    assert [
        block
        for _, block in warc_format.read_records(io.BytesIO(zstandard.compress(record)))
    ] == [b"block"]
    with pytest.raises(warc_format.CorruptArchiveError):
        list(warc_format.read_records(io.BytesIO(zstandard.compress(record[:-6]))))
