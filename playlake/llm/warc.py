"""Write web pages to dictionary-compressed ``.warc.zst`` archives and read them back.

Tasks access files through Arrow filesystems, so the folder may be on a shared mount, HDFS or an object
store. Each file is renamed to its final path only once complete, and task retries are idempotent.
"""

import posixpath
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playlake.llm import warc_format
from playlake.llm.frames import KeyedFrame, StagingTables, keep
from playlake.llm.words import CHUNK_BYTES, iter_text_slices

_SUFFIX = ".warc.zst"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Maximum bytes per payload used for dictionary training. Archived payloads are never truncated.
_SAMPLE_BYTES = 2**14

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "original_id": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveSettings:
    """Writer options. Dictionary training uses at most ``sample_records``; files roll over at ``file_bytes``."""

    min_revisit_bytes: int = 0
    dictionary_bytes: int = 110 * 1024
    sample_records: int = 1024
    level: int = 3
    file_bytes: int = 2**30


def write_archives(
    pages_df: DataFrame,
    folder: str,
    settings: ArchiveSettings = ArchiveSettings(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) to ``folder``, which must be empty.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response and the others as revisits that refer to it. Each record is a separate Zstandard
    frame, dated ``captured_at`` (default: now). Returns the ``path``, ``n_records`` and ``n_bytes`` of each file.

    Null html becomes an empty payload, null ids sort lowest, and one of any duplicate rows is the response.
    A null or empty URL is written as ``about:blank``, and invalid URI characters are percent-encoded. Empty
    input produces no files. Other columns are ignored.
    """
    filesystem, base_path = _resolve_filesystem(folder)
    if filesystem.get_file_info(fs.FileSelector(base_path, allow_not_found=True)):
        raise FileExistsError(f"{folder} is not empty")
    filesystem.create_dir(base_path)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    keyed_pages = KeyedFrame(pages_df.select("page_id", "url", "html"), "page_id")
    df = keyed_pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    with StagingTables() as staging:
        originals_df = staging.store(
            df.where(F.length("payload") >= settings.min_revisit_bytes)
            .select("content", F.struct("page_id", "url", "row_id").alias("page"))
            .groupBy("content")
            .agg(F.max("page").alias("original"), F.count("*").alias("pages"))
            .where("pages > 1")
            .drop("pages")
        )
        dictionary = _train_compression_dictionary(
            df, keyed_pages.count, date, settings
        )
        write_partition = partial(
            _write_files,
            folder=folder,
            dictionary=dictionary,
            date=date,
            settings=settings,
        )
        sorted_df = df.join(originals_df, "content", "left").sortWithinPartitions(
            "row_id"
        )
        return keep(
            sorted_df.mapInArrow(
                write_partition, "path string, n_records long, n_bytes long"
            )
        )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read response and revisit records from the archives in ``folder``, streaming each file in a single task.

    The columns are ``path``, ``record_id``, ``record_type``, ``page_id``, ``url``, ``original_id`` (the
    record containing the payload; for a response, its own id), ``payload_digest`` and ``payload``, which is
    null for a revisit. A payload digest mismatch raises an error.
    """
    paths_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter=f"*{_SUFFIX}"
    ).select("path")
    return paths_df.mapInArrow(_read_warc_files, from_arrow_schema(_RECORD_SCHEMA))


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(path).scheme:
        return fs.FileSystem.from_uri(quote(path, safe=":/@"))
    return fs.LocalFileSystem(), path


def _train_compression_dictionary(
    rows: DataFrame, row_count: int, date: str, settings: ArchiveSettings
) -> bytes:
    sample_key = F.xxhash64("row_id") / 2.0**64 + 0.5
    sample_df = (
        rows.where(
            sample_key <= (2 * settings.sample_records + 100) / max(row_count, 1)
        )
        .withColumn("payload", F.substring("payload", 1, _SAMPLE_BYTES))
        .orderBy(sample_key)
        .limit(settings.sample_records)
    )
    records = [_encode_page_record(page.asDict(), date) for page in sample_df.collect()]
    return (
        warc_format.train_dictionary(records, settings.dictionary_bytes)
        if records
        else b""
    )


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=string.punctuation)


def _record_id(page: dict, content_hash: bytes, date: str) -> str:
    name = f"{page['url']} {date} {page['row_id']} {content_hash.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page.get("original")
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, page["content"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{warc_format.payload_digest(payload)}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = warc_format.build_http_header(len(payload))
    if original is None or original["row_id"] == page["row_id"]:
        return warc_format.encode_record(headers, http_header + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(original, page["content"], date),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
    }
    return warc_format.encode_record(headers | revisit_headers, http_header)


def _write_files(
    batches: Iterator[pa.RecordBatch],
    *,
    folder: str,
    dictionary: bytes,
    date: str,
    settings: ArchiveSettings,
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = _resolve_filesystem(folder)
    compressor = warc_format.create_record_compressor(dictionary, settings.level)
    pages = (
        row
        for batch in batches
        for span in iter_text_slices(batch["payload"])
        for row in batch[span].to_pylist()
    )
    frames = (compressor.compress(_encode_page_record(page, date)) for page in pages)
    for file_index, first_frame in zip(count(), frames):
        name = f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}{_SUFFIX}"
        temp_path = posixpath.join(base_path, f".{uuid.uuid4().hex}.open")
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=CHUNK_BYTES
        ) as archive:
            n_bytes, n_records = (
                archive.write(warc_format.encode_dictionary_frame(dictionary)),
                0,
            )
            for frame in chain([first_frame], frames):
                n_bytes, n_records = n_bytes + archive.write(frame), n_records + 1
                if n_bytes >= settings.file_bytes:
                    break
        filesystem.move(temp_path, posixpath.join(base_path, name))
        yield pa.record_batch(
            {
                "path": [posixpath.join(folder, name)],
                "n_records": [n_records],
                "n_bytes": [n_bytes],
            }
        )


def _read_warc_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        filesystem, resolved_path = _resolve_filesystem(path)
        with filesystem.open_input_file(resolved_path) as archive:
            for headers, block in warc_format.read_records(archive):
                if headers["warc-type"] in ("response", "revisit"):
                    rows.append(_parse_page_record(path, headers, block))
                    buffered_bytes += len(block)
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _parse_page_record(path: str, headers: dict[str, str], block: bytes) -> dict:
    record_id = headers["warc-record-id"]
    algorithm, _, expected_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    payload = (
        warc_format.extract_http_payload(block)
        if headers["warc-type"] == "response"
        else None
    )
    digest = expected_digest if payload is None else warc_format.payload_digest(payload)
    if algorithm == "sha1" and digest != expected_digest:
        raise warc_format.CorruptArchiveError(
            f"the payload of {record_id} in {path} does not match its digest"
        )
    return {
        "path": path,
        "record_id": record_id,
        "record_type": headers["warc-type"],
        "page_id": int(headers["page-id"]) if "page-id" in headers else None,
        "url": headers.get("warc-target-uri"),
        "original_id": headers.get("warc-refers-to", record_id),
        "payload_digest": digest,
        "payload": payload,
    }
