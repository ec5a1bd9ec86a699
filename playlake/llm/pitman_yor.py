"""Fits a hierarchical Pitman-Yor bigram model (Teh, 2006) to a whole corpus by Gibbs sampling.

Each context word has a Chinese restaurant process (CRP) whose customers are the tokens that follow it. Each of
its tables is a customer of a shared parent CRP, whose base distribution is uniform over the vocabulary plus an
unknown word. A sweep has two phases: each vocabulary shard resamples its parent table counts and new-table
weights, then each grid block uses those weights to resample its bigram table counts and sends them back to the
shards. Only aggregate totals are collected to the driver.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playlake.llm import seating
from playlake.llm.arrays import list_array
from playlake.llm.bigram_grid import (
    MESSAGE_CHUNK_BYTES,
    MESSAGE_SCHEMA,
    BigramCounts,
    TokenBatch,
    factorize_pairs,
    opened,
    pack_arrays,
    pair_hashes,
    unpack,
)
from playlake.llm.frames import StagingTables, keep
from playlake.llm.language_model import LanguageModel, Smoothing
from playlake.llm.vocabulary_shards import (
    VocabularyShard,
    SlotCounts,
    build_slot_messages,
    aggregate_word_counts,
)
from playlake.llm.words import rebatch_by_text_size
from playlake.session import get_parallelism

# Each row populates one binary column: either block or shard state, or a message between a block and a shard.
_ROUTING_FIELDS = {"block": pa.int32(), "shard": pa.int32(), "slot": pa.int64()}
_BLOCK_ROWS = pa.schema(
    _ROUTING_FIELDS
    | dict.fromkeys(["dishes", "seating", "census", "report"], pa.binary())
)
_SHARD_SCHEMA = pa.schema(
    _ROUTING_FIELDS
    | dict.fromkeys(["words", "answer"], pa.binary())
    | dict.fromkeys(["size", "tokens", "seen_once", "customers", "tables"], pa.int64())
    | {"shares": pa.float64()}
)
_MODEL_SCHEMA = pa.schema({"block": pa.int32(), "model": pa.binary()})
_VOCABULARY_SCHEMA = "word long, totals array<double>, unigram array<double>"

_PAIRS_PER_MERGE = 2**19
_BLOCKS_PER_TASK = 8


@dataclass(frozen=True)
class PitmanYorSettings:
    """Training configuration: context and parent CRP priors, Gibbs sweep counts, and bytes of text per block."""

    discount: float = 0.75
    strength: float = 1.0
    parent_discount: float = 0.7
    parent_strength: float = 10.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 0
    block_bytes: int = 2**24

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("discounts must lie between 0 and 1")
        if min(self.strength, self.parent_strength, self.samples) <= 0:
            raise ValueError("strengths and the number of samples must be positive")


class _VocabularyStats(NamedTuple):
    """Vocabulary size, token count and number of singleton words in the training corpus."""

    size: int
    tokens: int
    seen_once: int


class _ParentTotals(NamedTuple):
    """Totals of the parent CRP after a sweep."""

    customers: int
    tables: int
    all_shares: float


class _ParentPredictiveRule(NamedTuple):
    """Predictive rule of the parent CRP.

    For each sample, ``unseated`` is the per-word new-table weight and ``everyone`` is the normalizing constant.
    """

    discount: float
    unseated: np.ndarray
    everyone: np.ndarray

    def figures(self, shard: VocabularyShard) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``totals`` and ``unigram`` matrices: one row per shard word, plus a final row for singletons."""
        samples = shard.samples.reshape(len(self.everyone), 3, len(shard.words))
        context_tables, word_tables, parent_tables = np.pad(
            samples, [(0, 0), (0, 0), (0, 1)], constant_values=1
        ).transpose(1, 2, 0)
        unigram = (
            word_tables - self.discount * parent_tables + self.unseated
        ) / self.everyone
        return np.column_stack([np.append(shard.counts, 1), context_tables]), unigram


def fit_language_model(
    docs: DataFrame, settings: PitmanYorSettings = PitmanYorSettings()
) -> LanguageModel:
    """Fit the model on all tokens in ``text``, retaining the table counts from the last ``samples`` sweeps.

    Null texts are treated as empty and contribute only an end token. Duplicate rows are counted each time, and
    other columns are ignored. With empty input, the model contains only the unknown word, with probability 1.
    """
    texts = docs.select("text")
    (text_bytes,) = _sum_columns(
        texts.select(F.octet_length("text").alias("bytes")), "bytes"
    )
    side = math.ceil(
        math.sqrt(
            max(text_bytes / settings.block_bytes, get_parallelism(docs.sparkSession))
        )
    )
    with StagingTables() as staging:
        messages = texts.mapInArrow(
            partial(_build_bigram_count_messages, side=side), MESSAGE_SCHEMA
        )
        messages = messages.repartitionById(side**2, "block")
        block_counts = staging.store(
            messages.mapInArrow(
                partial(_count_block, side=side), from_arrow_schema(_BLOCK_ROWS)
            )
        )
        slots = _select_non_null(block_counts, "census")
        shards = staging.store(
            _group_into_partitions(slots, "shard", side).applyInArrow(
                _count_shard, from_arrow_schema(_SHARD_SCHEMA)
            )
        )
        vocab_stats = _VocabularyStats(*_sum_columns(shards, *_VocabularyStats._fields))
        sampled_blocks, shards, parent_totals = _run_gibbs_sweeps(
            _select_non_null(block_counts, "seating", "report"),
            shards,
            vocab_stats,
            side,
            settings,
            staging,
        )

        customers, tables, _ = np.transpose(parent_totals[-settings.samples :])
        new_table_weights = (
            settings.parent_strength + settings.parent_discount * tables
        ) / (vocab_stats.size + 1)
        rule = _ParentPredictiveRule(
            settings.parent_discount,
            new_table_weights,
            settings.parent_strength + customers,
        )
        words = _select_non_null(shards, "words")
        vocabulary = keep(
            words.mapInArrow(
                partial(_build_vocabulary_rows, rule=rule), _VOCABULARY_SCHEMA
            )
        )
        responses = _apply_with_messages(
            "shard",
            side,
            words,
            slots,
            partial(_look_up_word_stats, rule=rule),
            _SHARD_SCHEMA,
        )
        blocks = _select_non_null(block_counts, "dishes").unionByName(
            _select_non_null(sampled_blocks, "seating"), allowMissingColumns=True
        )
        finalize = partial(_finalize_block, samples=settings.samples)
        model_blocks = keep(
            _apply_with_messages(
                "block",
                side,
                blocks,
                _select_non_null(responses, "answer"),
                finalize,
                _MODEL_SCHEMA,
            )
        )
    unknown_probs = tuple((rule.unseated / rule.everyone).tolist())
    smoothing = Smoothing(
        settings.discount,
        settings.strength,
        unknown_probs,
        vocab_stats.tokens,
        vocab_stats.size,
    )
    return LanguageModel(model_blocks, vocabulary, side, smoothing)


def _run_gibbs_sweeps(
    blocks: DataFrame,
    shards: DataFrame,
    census: _VocabularyStats,
    side: int,
    settings: PitmanYorSettings,
    staging: StagingTables,
) -> tuple[DataFrame, DataFrame, list[_ParentTotals]]:
    """Run the Gibbs sampler and return the final blocks and shards, plus the parent totals from each sweep.

    Each bigram starts with one table, as in Kneser-Ney smoothing, and blocks report only the additional tables.
    """

    def replace_staged(previous: DataFrame, updated: DataFrame) -> DataFrame:
        stored = staging.store(updated)
        staging.discard(previous)
        return stored

    parent_totals: list[_ParentTotals] = []
    for sweep in range(settings.burn_in + settings.samples + 1):
        if parent_totals:
            resample = partial(
                _resample_block,
                all_shares=parent_totals[-1].all_shares,
                side=side,
                sweep=sweep,
                settings=settings,
            )
            responses = _select_non_null(shards, "answer")
            blocks = replace_staged(
                blocks,
                _apply_with_messages(
                    "block",
                    side,
                    _select_non_null(blocks, "seating"),
                    responses,
                    resample,
                    _BLOCK_ROWS,
                ),
            )
        new_table = _sample_parent_new_table_weight(
            parent_totals[-1].tables if parent_totals else census.size, sweep, settings
        )
        new_table /= census.size + 1
        resample = partial(
            _resample_shard, new_table=new_table, sweep=sweep, settings=settings
        )
        reports = _select_non_null(blocks, "report")
        shards = replace_staged(
            shards,
            _apply_with_messages(
                "shard",
                side,
                _select_non_null(shards, "words"),
                reports,
                resample,
                _SHARD_SCHEMA,
            ),
        )
        customers, tables, shard_mass = _sum_columns(
            shards, "customers", "tables", "shares"
        )
        residual_mass = (
            census.seen_once * (1 - settings.parent_discount + new_table) + new_table
        )
        parent_totals.append(
            _ParentTotals(
                customers + census.seen_once,
                tables + census.seen_once,
                shard_mass + residual_mass,
            )
        )
    return blocks, shards, parent_totals


def _sample_parent_new_table_weight(
    tables: int, sweep: int, settings: PitmanYorSettings
) -> float:
    rng_key = seating.derive_rng_keys(np.zeros(1, np.int64), settings.seed, sweep)
    return float(
        seating.sample_new_table_weights(
            np.array([tables]),
            settings.parent_discount,
            settings.parent_strength,
            rng_key,
        )[0]
    )


def _sum_columns(df: DataFrame, *columns: str) -> list:
    return [total or 0 for total in df.agg(*map(F.sum, columns)).first()]


def _select_non_null(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*_ROUTING_FIELDS, *columns).dropna("all", subset=list(columns))


def _group_into_partitions(df: DataFrame, key: str, side: int) -> GroupedData:
    """Group by block or shard, spreading groups evenly over a partition count that scales with the grid."""
    num_partitions = max(
        get_parallelism(df.sparkSession), math.ceil(side**2 / _BLOCKS_PER_TASK)
    )
    return df.repartitionById(num_partitions, key).groupBy(key)


def _apply_with_messages(
    key: str,
    side: int,
    kept: DataFrame,
    messages: DataFrame,
    func: Callable,
    schema: pa.Schema,
) -> DataFrame:
    """Cogroup the state (``kept``) of each block or shard with its incoming ``messages`` and apply ``func``."""
    return (
        _group_into_partitions(kept, key, side)
        .cogroup(_group_into_partitions(messages, key, side))
        .applyInArrow(func, from_arrow_schema(schema))
    )


def _build_bigram_count_messages(
    batches: Iterator[pa.RecordBatch], *, side: int
) -> Iterator[pa.RecordBatch]:
    """Yield messages containing each chunk's distinct bigrams and their counts."""
    for chunk in rebatch_by_text_size(batches, MESSAGE_CHUNK_BYTES):
        tokens = TokenBatch(chunk["text"], side)
        codes, unique_indices = factorize_pairs(tokens.contexts, tokens.words)
        yield tokens.parcels(unique_indices, np.bincount(codes))


def _count_block(
    batches: Iterator[pa.RecordBatch], *, side: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate the bigram counts for this partition's block.

    Yields the counts (``dishes``), word count messages for the shards (``census``), and the initial sampler state
    (``seating``) for bigrams that occur more than once.
    """

    def merge_counts(partials: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        contexts, words, counts = map(np.concatenate, zip(*partials, strict=True))
        codes, unique_indices = factorize_pairs(contexts, words)
        return (
            contexts[unique_indices],
            words[unique_indices],
            np.bincount(codes, counts).astype(np.int64),
        )

    partials: list[tuple[np.ndarray, ...]] = []
    for messages in batches:
        block = messages["block"][0].as_py()
        for pairs in opened(messages):
            partials.append(pairs)
            if sum(len(counts) for *_, counts in partials[1:]) > max(
                _PAIRS_PER_MERGE, len(partials[0][0])
            ):
                partials = [merge_counts(partials)]
    if partials:
        bigrams = BigramCounts.of(*merge_counts(partials))
        count_messages = build_slot_messages(
            block,
            bigrams,
            np.ones_like(bigrams.customers),
            bigrams.customers,
            side,
            "census",
        )
        yield pa.RecordBatch.from_pylist(
            [{"block": block, "dishes": pack_arrays(*bigrams)}, *count_messages],
            _BLOCK_ROWS,
        )
        repeated = bigrams.only(bigrams.customers > 1)
        zeros = np.zeros_like(repeated.customers)
        yield from _build_seating_rows(
            block, repeated, zeros + 1, zeros, side
        ).to_batches()


def _count_shard(census: pa.Table) -> pa.Table:
    shard = VocabularyShard.of(SlotCounts.each_in(census["census"]))
    num_singletons = len(shard.seen_once)
    totals = _VocabularyStats(
        len(shard.words) + num_singletons,
        int(shard.counts.sum()) + num_singletons,
        num_singletons,
    )
    return pa.Table.from_pylist(
        [_build_shard_row(census, shard) | totals._asdict()], _SHARD_SCHEMA
    )


def _resample_shard(
    kept: pa.Table,
    reports: pa.Table,
    *,
    new_table: float,
    sweep: int,
    settings: PitmanYorSettings
) -> pa.Table:
    """Resample each word's parent table count, its unnormalized unigram weight and its context's new-table weight."""
    shard, slot_counts = VocabularyShard(
        *_unpack_column(kept, "words")
    ), SlotCounts.each_in(reports["report"])
    context_tables, word_tables = aggregate_word_counts(shard.words, slot_counts)[
        1:
    ] + (shard.opened, shard.served)
    rng_keys = [
        seating.derive_rng_keys(shard.words, settings.seed, sweep, stream)
        for stream in range(3)
    ]
    parent_tables = seating.sample_table_counts(
        word_tables,
        np.full(len(word_tables), new_table),
        settings.parent_discount,
        rng_keys[0],
    )
    unigram_weights = seating.sample_gamma(
        word_tables - settings.parent_discount * parent_tables + new_table, rng_keys[1]
    )
    new_table_weights = seating.sample_new_table_weights(
        context_tables, settings.discount, settings.strength, rng_keys[2]
    )
    if sweep > settings.burn_in:
        shard = shard._replace(
            samples=np.concatenate(
                [shard.samples, context_tables, word_tables, parent_tables]
            )
        )
    weights = np.stack([unigram_weights, new_table_weights])
    payloads = [
        pack_arrays(
            weights[slots.is_context, np.searchsorted(shard.words, slots.words)]
        )
        for slots in slot_counts
    ]
    totals = {
        "customers": word_tables.sum(),
        "tables": parent_tables.sum(),
        "shares": unigram_weights.sum(),
    }
    return pa.Table.from_pylist(
        [_build_shard_row(kept, shard) | totals, *_build_responses(reports, payloads)],
        _SHARD_SCHEMA,
    )


def _resample_block(
    kept: pa.Table,
    answers: pa.Table,
    *,
    all_shares: float,
    side: int,
    sweep: int,
    settings: PitmanYorSettings
) -> pa.Table:
    *bigram_arrays, accumulated_tables = _unpack_column(kept, "seating")
    bigrams = BigramCounts(*bigram_arrays)
    slot_weights = np.concatenate(
        [
            [],
            *(
                weights.view(np.float64)
                for (weights,) in _unpack_in_slot_order(answers)
            ),
        ]
    )
    new_table_weights, unigram_weights = np.split(slot_weights, [len(bigrams.contexts)])
    weights = (
        new_table_weights[bigrams.rows]
        * (unigram_weights / all_shares)[bigrams.columns]
    )
    bigram_hashes = pair_hashes(
        bigrams.contexts[bigrams.rows], bigrams.words[bigrams.columns]
    )
    rng_keys = seating.derive_rng_keys(bigram_hashes, settings.seed, sweep)
    tables = seating.sample_table_counts(
        bigrams.customers, weights, settings.discount, rng_keys
    )
    accumulated_tables = accumulated_tables + tables * (sweep > settings.burn_in)
    return _build_seating_rows(
        kept["block"][0].as_py(), bigrams, tables, accumulated_tables, side
    )


def _build_vocabulary_rows(
    batches: Iterator[pa.RecordBatch], *, rule: _ParentPredictiveRule
) -> Iterator[pa.RecordBatch]:
    def to_list_array(matrix: np.ndarray) -> pa.Array:
        return list_array(
            np.full(len(matrix), matrix.shape[1]), matrix.astype(np.float64).ravel()
        )

    for shard in (
        VocabularyShard(*unpack(packed.as_py()))
        for batch in batches
        for packed in batch["words"]
    ):
        words = np.concatenate([shard.words, shard.seen_once])
        indices = np.minimum(np.arange(len(words)), len(shard.words))
        totals, unigram = rule.figures(shard)
        yield pa.record_batch(
            {
                "word": words,
                "totals": to_list_array(totals[indices]),
                "unigram": to_list_array(unigram[indices]),
            }
        )


def _look_up_word_stats(
    kept: pa.Table, census: pa.Table, *, rule: _ParentPredictiveRule
) -> pa.Table:
    """Look up the totals for each block's contexts and the unigram probabilities for its words."""
    shard = VocabularyShard(*_unpack_column(kept, "words"))
    payloads = []
    vocab_index, (totals, unigram) = pd.Index(shard.words), rule.figures(shard)
    for slots in SlotCounts.each_in(census["census"]):
        # Singletons are not in the index, so get_indexer returns -1, which selects their shared last row.
        context_indices, word_indices = np.split(
            vocab_index.get_indexer(slots.words), [slots.is_context.sum()]
        )
        payloads.append(pack_arrays(totals[context_indices], unigram[word_indices]))
    return pa.Table.from_pylist(_build_responses(census, payloads), _SHARD_SCHEMA)


def _finalize_block(kept: pa.Table, answers: pa.Table, *, samples: int) -> pa.Table:
    """Serialize a block in the format used by ``LanguageModel``."""
    bigrams = BigramCounts(*_unpack_column(kept, "dishes"))
    tables = np.full_like(bigrams.customers, samples)
    tables[bigrams.customers > 1] = _unpack_column(kept, "seating")[-1]
    totals, unigram = map(
        np.concatenate, zip(*_unpack_in_slot_order(answers), strict=True)
    )
    codes, unique_probs = pd.factorize(unigram, sort=True)
    return pa.table(
        {
            "block": kept["block"][:1],
            "model": [pack_arrays(*bigrams, tables, totals, unique_probs, codes)],
        }
    )


def _build_seating_rows(
    block: int,
    bigrams: BigramCounts,
    tables: np.ndarray,
    accumulated_tables: np.ndarray,
    side: int,
) -> pa.Table:
    reports = build_slot_messages(
        block, bigrams, tables - 1, np.zeros_like(tables), side, "report"
    )
    return pa.Table.from_pylist(
        [
            {"block": block, "seating": pack_arrays(*bigrams, accumulated_tables)},
            *reports,
        ],
        _BLOCK_ROWS,
    )


def _build_shard_row(group: pa.Table, shard: VocabularyShard) -> dict:
    return {"shard": group["shard"][0].as_py(), "words": pack_arrays(*shard)}


def _build_responses(messages: pa.Table, answers: list[bytes]) -> list[dict]:
    senders = messages.select(["block", "slot"]).to_pylist()
    return [
        sender | {"answer": payload}
        for sender, payload in zip(senders, answers, strict=True)
    ]


def _unpack_in_slot_order(answers: pa.Table) -> Iterator[list[np.ndarray]]:
    return map(unpack, answers.sort_by("slot")["answer"].to_pylist())


def _unpack_column(kept: pa.Table, column: str) -> list[np.ndarray]:
    return unpack(kept[column].drop_null()[0].as_py())
