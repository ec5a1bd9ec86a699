"""Hash-partitions bigrams across the blocks of a square grid, as compressed messages.

A bigram's row is determined by the hash of its first word (the context) and its column by that of the second.
This spreads even the most frequent word over a full row and column, and limits the vocabulary of each block.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard

from playlake.llm.arrays import iter_equal_runs, chunk_by_weight, splitmix64
from playlake.llm.words import CHUNK_BYTES, TokenizedTexts, folded

MESSAGE_SCHEMA = "block int, pairs binary, tags binary"
MESSAGE_CHUNK_BYTES = 4 * CHUNK_BYTES

# Marks both the start and the end of a text. It cannot collide with any lowercased word.
_BOUNDARY_TOKEN = b"B"

# Initial size of word hash tables. A block has far fewer words than bigrams, so start small to fit the CPU cache.
_USUAL_WORDS = 2**14


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize 64-bit arrays into one compressed buffer. Byte shuffling helps small values compress well."""
    header = np.array([len(arrays), *(array.size for array in arrays)])
    values = np.concatenate(
        [header, *(array.ravel().view(np.int64) for array in arrays)]
    )
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.ravel(), 1)


def unpack(packed: bytes) -> list[np.ndarray]:
    """Deserialize the output of ``pack_arrays`` into flat int64 arrays."""
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    values = np.stack(byte_planes, axis=1).view(np.int64).ravel()
    return np.split(values[1 + values[0] :], np.cumsum(values[1 : values[0]]))


def pair_hashes(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return splitmix64(contexts) + words


def factorize_pairs(
    contexts: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode bigrams as integer codes, returning the codes and the index of one occurrence of each code."""
    codes, uniques = pd.factorize(pair_hashes(contexts, words))
    unique_indices = np.empty(len(uniques), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return codes, unique_indices


class TokenBatch:
    """A tokenized batch of texts: every word plus one end token per text, each with its context and block."""

    def __init__(self, texts: pa.Array, side: int) -> None:
        self._words = TokenizedTexts(
            [
                _BOUNDARY_TOKEN,
                *(b" ".join([text, _BOUNDARY_TOKEN]) for text in folded(texts)),
            ]
        )
        hashes = self._words.hashes()
        grid_indices = (hashes % side).astype(np.int32)
        self.counts = self._words.counts[1:]
        self.contexts = hashes[:-1]
        self.words = hashes[1:]
        self.blocks = grid_indices[:-1] * side + grid_indices[1:]

    def parcels(self, indices: np.ndarray, tags: np.ndarray) -> pa.RecordBatch:
        """Group the tokens at ``indices`` and their numeric tags into one message row per block.

        Bigrams are serialized as text, which compresses better than their hashes.
        """
        # NumPy sorts integers of up to 16 bits in linear time.
        order = np.argsort(
            self.blocks[indices].astype(np.min_scalar_type(self.blocks.max())),
            kind="stable",
        )
        indices, tags = indices[order], tags[order]
        token_strings, rows = self._words.spellings(), []
        for run in iter_equal_runs(self.blocks[indices]):
            payload = token_strings.take(
                (indices[run, None] + (0, 1)).ravel()
            ).buffers()[2]
            rows.append(
                (
                    self.blocks[indices[run.start]],
                    zstandard.compress(payload, 1),
                    pack_arrays(tags[run]),
                )
            )
        return pa.record_batch(
            dict(zip(("block", "pairs", "tags"), zip(*rows, strict=True), strict=True))
        )


def opened(
    messages: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Decode ``messages``, yielding context hashes, word hashes and tags in chunks of bounded size."""
    pairs = messages["pairs"].to_pylist()
    tags = messages["tags"].to_pylist()
    for chunk in chunk_by_weight(
        np.array(list(map(zstandard.frame_content_size, pairs))), CHUNK_BYTES
    ):
        hashes = TokenizedTexts(list(map(zstandard.decompress, pairs[chunk]))).hashes()
        yield hashes[0::2], hashes[1::2], np.concatenate(
            [unpack(packed)[0] for packed in tags[chunk]]
        )


class BigramCounts(NamedTuple):
    """Sparse bigram count matrix for one block: ``customers[i]`` is how often ``words[columns[i]]`` followed
    ``contexts[rows[i]]``. Contexts, words and entries are sorted."""

    contexts: np.ndarray
    words: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    customers: np.ndarray

    @classmethod
    def of(cls, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray) -> Self:
        rows, contexts = pd.factorize(contexts, sort=True, size_hint=_USUAL_WORDS)
        columns, words = pd.factorize(words, sort=True, size_hint=_USUAL_WORDS)
        order = np.argsort(rows * len(words) + columns)
        return cls(contexts, words, rows[order], columns[order], counts[order])

    def only(self, mask: np.ndarray) -> Self:
        return self.of(
            self.contexts[self.rows[mask]],
            self.words[self.columns[mask]],
            self.customers[mask],
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return the sums of ``values`` per context followed by the sums per word, one for each block slot."""
        by_context = np.bincount(self.rows, values)
        by_word = np.bincount(self.columns, values)
        return np.concatenate([by_context, by_word]).astype(np.int64)
