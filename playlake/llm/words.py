"""Tokenize batches of text within a task and compute 64-bit hashes of words and n-grams."""

import string
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlake.llm.arrays import (
    iter_equal_runs,
    lengths_to_offsets,
    chunk_by_weight,
    splitmix64,
    element_indices,
)

# Bytes of text a task processes at a time. A single text larger than this is not split.
CHUNK_BYTES = 2**20

_ROW_OVERHEAD_BYTES = 64
_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)
_NGRAM_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


def _build_translation_table(separators: str) -> bytes:
    source = string.ascii_uppercase + separators
    target = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(source.encode(), target.encode())


# Translation tables that lowercase A-Z and replace word separators with spaces.
WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
PUNCTUATION_TRANSLATION = _build_translation_table(
    "".join(char for char in map(chr, range(128)) if not char.isalnum())
)


def iter_text_slices(
    texts: pa.Array, target_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices that split ``texts`` into chunks of about ``target_bytes`` each."""
    return chunk_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES,
        target_bytes,
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about ``target_bytes`` in its ``text`` column."""
    return (
        batch[span]
        for batch in batches
        for span in iter_text_slices(batch["text"], target_bytes)
    )


def folded(
    texts: pa.Array, translation_table: bytes = WHITESPACE_TRANSLATION
) -> list[bytes]:
    """Return each text as UTF-8 bytes normalized with ``translation_table``, treating nulls as empty."""
    return [
        (text or b"").translate(translation_table)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


class TokenizedTexts:
    """Space-delimited words from a batch of texts, indexed as one flat sequence."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
        is_space = self.data == _SPACE
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return one hash per word, computed over all of its bytes in 8-byte limbs."""
        lengths = self.ends - self.starts
        hashes = self._limb_hashes(self.starts, lengths)
        long_word_ids = np.flatnonzero(lengths > 8)
        extra_limb_counts = (lengths[long_word_ids] - 1) >> 3
        parent_indices, limb_indices = element_indices(extra_limb_counts)
        word_ids = long_word_ids[parent_indices]
        offsets = 8 * (limb_indices + 1)
        prefix_sums = lengths_to_offsets(
            self._limb_hashes(
                self.starts[word_ids] + offsets, lengths[word_ids] - offsets
            )
        )
        hashes[long_word_ids] += np.diff(
            prefix_sums[lengths_to_offsets(extra_limb_counts)]
        )
        return hashes

    def spellings(self) -> pa.Array:
        """Return the bytes of each word, including trailing spaces."""
        offsets = pa.py_buffer(np.append(self.starts, len(self.data)))
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(self.starts),
            [None, offsets, pa.py_buffer(self.data)],
        )

    def _limb_hashes(self, positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        int64_view = np.ndarray(len(self.data) - 7, "<i8", self.data, strides=(1,))
        return splitmix64(
            splitmix64(
                int64_view[positions] & _LOW_BYTE_MASKS.take(bytes_left, mode="clip")
            )
            + bytes_left
        )


def compute_ngram_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each complete sliding window of ``width`` words."""
    ngram_hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.int64)
    for offset in range(width):
        ngram_hashes *= _NGRAM_HASH_MULTIPLIER
        ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
    return splitmix64(ngram_hashes)


def build_shingle_sets(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as parallel arrays of text indices and hashes, sorted by both.

    ``word_counts`` gives the number of words per text. A text with fewer than ``width`` words produces a
    single shingle, or none if it has no words.
    """
    text_offsets = lengths_to_offsets(word_counts)
    text_ids, positions = element_indices(
        np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    )
    widths = np.minimum(word_counts, width)[text_ids]
    shingles = np.empty(len(text_ids), np.int64)
    is_full = widths == width
    shingles[is_full] = compute_ngram_hashes(word_hashes, width)[
        (text_offsets[text_ids] + positions)[is_full]
    ]
    for length in np.unique(widths[~is_full]):
        short_indices = np.flatnonzero(widths == length)
        short_text_hashes = word_hashes[
            (text_offsets[text_ids[short_indices], None] + np.arange(length)).ravel()
        ]
        shingles[short_indices] = compute_ngram_hashes(short_text_hashes, length)[
            ::length
        ]
    for run in iter_equal_runs(text_ids):
        shingles[run].sort()
    is_distinct = (positions == 0) | (shingles != np.roll(shingles, 1))
    return text_ids[is_distinct], shingles[is_distinct]
