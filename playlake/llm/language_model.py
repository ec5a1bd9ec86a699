"""Text scoring with a fitted Pitman-Yor model. The model stays distributed; tokens are shuffled to its blocks."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playlake.llm.arrays import iter_equal_runs, chunk_by_weight
from playlake.llm.bigram_grid import (
    MESSAGE_CHUNK_BYTES,
    MESSAGE_SCHEMA,
    BigramCounts,
    TokenBatch,
    opened,
    pack_arrays,
    unpack,
)
from playlake.llm.frames import KeyedFrame, StagingTables, keep
from playlake.llm.words import rebatch_by_text_size
from playlake.session import get_parallelism

_SUM_FIELDS = {
    "n_tokens": pa.int64(),
    "n_known": pa.int64(),
    "base_score": pa.float64(),
    "score": pa.float64(),
}
_SUM_SCHEMA = pa.schema({"row_id": pa.int64()} | _SUM_FIELDS)

# A block returns packed per-text partial sums for each source partition. It also returns a row for each token
# that needs a fallback lookup in the vocabulary.
_BLOCK_RESULT_SCHEMA = pa.schema(
    {
        "sender": pa.int32(),
        "sums": pa.binary(),
        "row_id": pa.int64(),
        "context": pa.int64(),
        "word": pa.int64(),
    }
)

_SUM_BATCH_BYTES = 2**24


class Smoothing(NamedTuple):
    """Smoothing parameters. ``unknown`` is the probability of an out-of-vocabulary word in each sample."""

    discount: float
    strength: float
    unknown: tuple[float, ...]
    train_tokens: int
    vocabulary_size: int

    def summed(
        self,
        row_ids: np.ndarray,
        discounted_counts: np.ndarray,
        totals: np.ndarray,
        unigram: np.ndarray,
    ) -> dict:
        """Score tokens from their discounted bigram counts and return per-text sums as ``_SUM_SCHEMA`` columns.

        Each token of a text is the context of exactly one token, so unigram statistics come from the contexts.
        """
        counts = totals[:, 0]
        backoff_mass = np.einsum(
            "ij,ij->i", (self.strength + self.discount * totals)[:, 1:], unigram
        ) / len(self.unknown)
        metrics = {
            "n_tokens": np.ones_like(row_ids),
            "n_known": (counts > 0).astype(np.int64),
            "base_score": np.log10(
                (counts + 1) / (self.train_tokens + self.vocabulary_size + 1)
            ),
            "score": np.log10(
                (discounted_counts + backoff_mass) / (self.strength + counts)
            ),
        }
        starts = np.flatnonzero(np.diff(row_ids, prepend=~row_ids[:1]))
        return {"row_id": row_ids[starts]} | {
            name: np.add.reduceat(values, starts) for name, values in metrics.items()
        }


@dataclass(frozen=True)
class LanguageModel:
    """A model returned by ``fit_language_model``, valid until the application ends.

    ``vocabulary`` maps each ``word`` hash to its Chinese restaurant process ``totals`` (customer count, then table
    count per sample) and its ``unigram`` probability per sample. Each of the ``blocks`` holds its bigrams with
    their table counts summed over the samples, plus a copy of the vocabulary entries for its contexts and words.
    """

    blocks: DataFrame
    vocabulary: DataFrame
    side: int
    smoothing: Smoothing

    def score(self, docs: DataFrame, task_tokens: int = 2**22) -> DataFrame:
        """Add ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` to ``docs``.

        The tokens of a ``text`` are its whitespace-separated words, with A-Z lower-cased and compared by 64-bit
        hashes, plus an end-of-text token. ``score`` sums the log10 of their predictive probabilities, each averaged
        over the posterior samples. ``base_score`` is the same sum under an add-one smoothed unigram baseline.
        A block that would receive more than ``task_tokens`` tokens is replicated across as many tasks as needed.

        A null text is scored as an empty string, and there is no length limit. Rows are scored independently,
        regardless of id; empty input produces empty output. Existing columns of the same name are overwritten.
        """
        keyed = KeyedFrame(docs)
        with StagingTables() as staging:
            results = staging.store(
                self._ask_blocks(keyed.select("text"), task_tokens, staging)
            )
            packed_sums = results.where("sums IS NOT NULL").repartitionById(
                get_parallelism(docs.sparkSession), "sender"
            )
            partial_sums = packed_sums.select("sums").mapInArrow(
                _merge_partial_sums, from_arrow_schema(_SUM_SCHEMA)
            )
            partial_sums = partial_sums.unionByName(
                self._ask_vocabulary(results.where("word IS NOT NULL"))
            )
            sums = keep(
                partial_sums.groupBy("row_id").agg(
                    *(F.sum(name).alias(name) for name in _SUM_FIELDS)
                )
            )
        return keyed.attach(
            sums.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
        )

    def _ask_blocks(
        self, texts: DataFrame, task_tokens: int, staging: StagingTables
    ) -> DataFrame:
        token_counts = texts.select("text").mapInArrow(
            partial(_count_tokens_per_block, side=self.side), "block int, tokens long"
        )
        replicas = staging.store(
            token_counts.groupBy("block").agg(
                F.ceil(F.sum("tokens") / task_tokens).alias("copies")
            )
        )
        blocks = self.blocks.join(replicas, "block").withColumn(
            "copy", F.expr("explode(sequence(0, copies - 1))")
        )
        messages = texts.mapInArrow(
            partial(_build_token_messages, side=self.side), MESSAGE_SCHEMA
        )
        # A retried task may batch its messages differently, but sends the same tokens to the same replica.
        messages = messages.withColumn("sender", F.spark_partition_id()).join(
            replicas, "block"
        )
        messages = messages.withColumn("copy", F.pmod("sender", "copies"))
        blocks = blocks.drop("copies")
        messages = messages.drop("copies")
        cogrouped = blocks.groupBy("block", "copy").cogroup(
            messages.groupBy("block", "copy")
        )
        return cogrouped.applyInArrow(
            partial(_score_block, smoothing=self.smoothing),
            from_arrow_schema(_BLOCK_RESULT_SCHEMA),
        )

    def _ask_vocabulary(self, tokens: DataFrame) -> DataFrame:
        """Compute partial sums for tokens whose bigram was not seen in training."""
        oov_probs = list(self.smoothing.unknown)
        return (
            tokens.join(
                self.vocabulary.selectExpr("word AS context", "totals"),
                "context",
                "left",
            )
            .join(self.vocabulary.select("word", "unigram"), "word", "left")
            .select(
                "row_id",
                F.coalesce("totals", F.lit([0.0] * (1 + len(oov_probs)))).alias(
                    "totals"
                ),
                F.coalesce("unigram", F.lit(oov_probs)).alias("unigram"),
            )
            .mapInArrow(
                partial(_score_unseen, smoothing=self.smoothing),
                from_arrow_schema(_SUM_SCHEMA),
            )
        )


def _count_tokens_per_block(
    batches: Iterator[pa.RecordBatch], *, side: int
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_text_size(batches):
        block_ids, token_counts = np.unique(
            TokenBatch(chunk["text"], side).blocks, return_counts=True
        )
        yield pa.record_batch({"block": block_ids, "tokens": token_counts})


def _build_token_messages(
    batches: Iterator[pa.RecordBatch], *, side: int
) -> Iterator[pa.RecordBatch]:
    """Pack all tokens into per-block messages, tagging each token with its ``row_id``."""
    for chunk in rebatch_by_text_size(batches, MESSAGE_CHUNK_BYTES):
        tokens = TokenBatch(chunk["text"], side)
        yield tokens.parcels(
            np.arange(len(tokens.blocks)),
            np.repeat(chunk["row_id"].to_numpy(), tokens.counts),
        )


class _ModelBlock:
    """A model block deserialized for lookups. ``rows`` is empty if the block has no training bigrams."""

    def __init__(self, rows: pa.Table, smoothing: Smoothing) -> None:
        n_samples = len(smoothing.unknown)
        empty_model = [np.empty(0, np.int64)] * (len(BigramCounts._fields) + 4)
        *matrix, table_counts, totals, levels, codes = (
            unpack(rows["model"][0].as_py()) if len(rows) else empty_model
        )
        bigrams = BigramCounts(*matrix)
        self.totals = totals.reshape(-1, 1 + n_samples)
        self.unigram = levels.view(np.float64)[codes].reshape(-1, n_samples)
        self.contexts = pd.Index(bigrams.contexts)
        self.words = pd.Index(bigrams.words)
        self._entries = pd.Index(bigrams.rows * len(bigrams.words) + bigrams.columns)
        # An unseen bigram gets index -1, which selects the appended zero.
        self._seated = np.append(
            bigrams.customers - smoothing.discount * table_counts / n_samples, 0
        )

    def seated(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return self._seated[self._entries.get_indexer(rows * len(self.words) + columns)]


def _score_block(
    blocks: pa.Table, parcels: pa.Table, *, smoothing: Smoothing
) -> pa.Table:
    block = _ModelBlock(blocks, smoothing)
    parcels = parcels.sort_by("sender")
    results = [_BLOCK_RESULT_SCHEMA.empty_table()]
    for sender_slice in iter_equal_runs(parcels["sender"].to_numpy()):
        for contexts, words, row_ids in opened(parcels[sender_slice]):
            rows = block.contexts.get_indexer(contexts)
            columns = block.words.get_indexer(words)
            in_block = (rows >= 0) & (columns >= 0)
            rows, columns = rows[in_block], columns[in_block]
            totals = block.totals.take(rows, axis=0)
            unigram = block.unigram.take(columns, axis=0)
            sums = smoothing.summed(
                row_ids[in_block], block.seated(rows, columns), totals, unigram
            )
            results.append(
                pa.table(
                    {
                        "sender": parcels["sender"][sender_slice][:1],
                        "sums": [pack_arrays(*sums.values())],
                    }
                )
            )
            results.append(
                pa.table(
                    {
                        "row_id": row_ids[~in_block],
                        "context": contexts[~in_block],
                        "word": words[~in_block],
                    }
                )
            )
    return pa.concat_tables(results, promote_options="default").combine_chunks()


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate partial sums by ``row_id``. All blocks' sums for a text arrive in the same partition."""

    def unpack_sums(packed: bytes) -> pa.Table:
        columns = zip(unpack(packed), _SUM_SCHEMA.types, strict=True)
        return pa.table(
            [pa.array(values).view(dtype) for values, dtype in columns],
            schema=_SUM_SCHEMA,
        )

    for batch in batches:
        packed_sums = batch["sums"].to_pylist()
        for chunk_slice in chunk_by_weight(
            np.array(list(map(len, packed_sums))), _SUM_BATCH_BYTES
        ):
            by_text = pa.concat_tables(
                map(unpack_sums, packed_sums[chunk_slice])
            ).group_by("row_id", use_threads=False)
            totals = by_text.aggregate([(name, "sum") for name in _SUM_FIELDS])
            yield from totals.rename_columns(_SUM_SCHEMA.names).to_batches()


def _score_unseen(
    batches: Iterator[pa.RecordBatch], *, smoothing: Smoothing
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals, unigram = (
            batch[name].flatten().to_numpy().reshape(len(batch), -1)
            for name in ("totals", "unigram")
        )
        yield pa.record_batch(
            smoothing.summed(
                batch["row_id"].to_numpy(), np.zeros(len(batch)), totals, unigram
            )
        )
