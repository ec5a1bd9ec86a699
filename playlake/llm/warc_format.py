"""Encode and decode WARC 1.1 records in Zstandard files with a leading dictionary frame."""

import base64
import hashlib
import io
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO

import zstandard

# Magic numbers for the skippable dictionary frame and for a standard Zstandard frame.
_DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)

_CRLF = b"\r\n"
_BLANK_LINE = _CRLF * 2
_MIN_TRAINING_SAMPLES = 16


class CorruptArchiveError(ValueError):
    """Raised when an archive is malformed or its contents do not match its headers."""


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32, as used in WARC headers."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def build_http_header(content_length: int) -> bytes:
    lines = [
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {content_length}",
    ]
    return _CRLF.join(map(str.encode, lines)) + _BLANK_LINE


def extract_http_payload(block: bytes) -> bytes:
    return block.partition(_BLANK_LINE)[2]


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is ``None``."""
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    header_text = "\r\n".join(["WARC/1.1", *fields, f"Content-Length: {len(block)}"])
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def train_dictionary(records: Sequence[bytes], max_bytes: int) -> bytes:
    """Train a dictionary of at most ``max_bytes``, repeating small inputs so the trainer has enough samples."""
    samples = list(records) * (1 + _MIN_TRAINING_SAMPLES // len(records))
    return zstandard.train_dictionary(
        max_bytes, samples, k=256, d=8, split_point=1.0
    ).as_bytes()


def encode_dictionary_frame(dictionary: bytes) -> bytes:
    """Encode the dictionary as the archive's leading frame, which standard Zstandard tools skip."""
    compressed = zstandard.compress(dictionary)
    return _DICTIONARY_MAGIC + struct.pack("<I", len(compressed)) + compressed


def create_record_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a compressor whose frames can be decompressed independently, given the dictionary."""
    return zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )


def load_decompressor(archive: BinaryIO) -> zstandard.ZstdDecompressor:
    """Consume the leading dictionary frame of ``archive``, if present, and return a matching decompressor."""
    if archive.read(4) != _DICTIONARY_MAGIC:
        archive.seek(0)
        return zstandard.ZstdDecompressor()
    dictionary = archive.read(*struct.unpack("<I", archive.read(4)))
    if dictionary.startswith(_FRAME_MAGIC):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def read_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (keyed by lowercase name) and block, holding one record in memory at a time."""
    stream = io.BufferedReader(
        load_decompressor(archive).stream_reader(archive, read_across_frames=True)
    )
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise CorruptArchiveError("a record does not begin with its version")
        fields = (
            line.decode().partition(":")
            for line in iter(lambda: stream.readline().strip(), b"")
        )
        headers = {name.lower(): value.strip() for name, _, value in fields}
        block = stream.read(int(headers.get("content-length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise CorruptArchiveError(
                f"record {headers.get('warc-record-id')} is cut off"
            )
        yield headers, block
