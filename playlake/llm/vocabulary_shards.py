"""Vocabulary shards and the messages they exchange with the blocks of the bigram grid.

A block has one slot per context, followed by one per word. Each grid row or column is range-partitioned by word
hash, one range per shard, so a block's slots form a few contiguous runs. There are as many shards as blocks, and
a word has at most two slots per block, so each shard receives about as many slots as one block contains.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from playlake.llm.arrays import iter_equal_runs
from playlake.llm.bigram_grid import BigramCounts, pack_arrays, unpack


class SlotCounts(NamedTuple):
    """A contiguous run of a block's slots, with ``tables`` and ``customers`` summed over each slot's bigrams."""

    words: np.ndarray
    is_context: np.ndarray
    tables: np.ndarray
    customers: np.ndarray

    @classmethod
    def each_in(cls, payloads: pa.ChunkedArray) -> list[Self]:
        return [cls(*unpack(payload)) for payload in payloads.to_pylist()]


def build_slot_messages(
    block_id: int,
    bigrams: BigramCounts,
    table_counts: np.ndarray,
    customer_counts: np.ndarray,
    side: int,
    payload_col: str,
) -> Iterator[dict]:
    """Yield a row per slot run: ``block``, ``shard``, first ``slot``, and packed ``SlotCounts`` in ``payload_col``."""
    words = np.concatenate([bigrams.contexts, bigrams.words])
    is_context = np.repeat([1, 0], [len(bigrams.contexts), len(bigrams.words)])
    slots = SlotCounts(
        words, is_context, bigrams.sums(table_counts), bigrams.sums(customer_counts)
    )
    shard_ids = words % side * side + (((words >> 32) + 2**31) * side >> 32)
    for run in iter_equal_runs(shard_ids):
        payload = pack_arrays(*(values[run] for values in slots))
        yield {
            "block": block_id,
            "shard": int(shard_ids[run.start]),
            "slot": run.start,
            payload_col: payload,
        }


def aggregate_word_counts(words: np.ndarray, slot_runs: list[SlotCounts]) -> np.ndarray:
    """Sum each word's frequency and its table counts as context and as predicted word. ``words`` must be sorted."""
    counts, context_table_counts, word_table_counts = totals = np.zeros(
        (3, len(words)), np.int64
    )
    for slots in slot_runs:
        word_idx = np.searchsorted(words, slots.words)
        np.add.at(counts, word_idx, slots.customers * slots.is_context)
        np.add.at(context_table_counts, word_idx, slots.tables * slots.is_context)
        np.add.at(word_table_counts, word_idx, slots.tables * (1 - slots.is_context))
    return totals


class VocabularyShard(NamedTuple):
    """A shard's sorted ``words`` and their ``aggregate_word_counts`` totals, assuming one table per bigram.

    Singletons need no sampling and are stored separately in ``seen_once``. Each retained Gibbs sweep appends three
    table counts per word to ``samples``: as context, as predicted word, and in the parent restaurant.
    """

    seen_once: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    opened: np.ndarray
    served: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, slot_runs: list[SlotCounts]) -> Self:
        words = np.sort(np.concatenate([slots.words for slots in slot_runs]))
        words = words[np.diff(words, prepend=~words[:1]) != 0]
        totals = aggregate_word_counts(words, slot_runs)
        is_repeated = totals[0] > 1
        return cls(
            words[~is_repeated], words[is_repeated], *totals[:, is_repeated], words[:0]
        )
