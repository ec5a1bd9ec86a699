"""Benchmark contamination detection using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a window of words is its minimum k-gram hash. It depends only on the window's contents,
so a window shared by a training document and a benchmark item has the same fingerprint at the same offset in
both. Joining on fingerprints and extending each candidate word by word therefore finds every shared window.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.llm.arrays import list_array, struct_array, element_indices
from playlake.llm.frames import KeyedFrame, StagingTables, keep
from playlake.llm.words import (
    PUNCTUATION_TRANSLATION,
    TokenizedTexts,
    folded,
    compute_ngram_hashes,
    rebatch_by_text_size,
)

# Each fingerprint includes its window length, its position, and the word hashes on either side, nearest first.
_TEXT_SCHEMA = """row_id long, n_words long,
    prints array<struct<length: long, fingerprint: long, place: long, before: array<long>, after: array<long>>>"""

# A Bloom filter of the benchmark fingerprints prunes non-matching ones before the join. It is capped at 16 MiB,
# so a larger benchmark only raises the false positive rate.
_BLOOM_BITS_PER_FINGERPRINT = 1024
_BLOOM_MAX_BITS = 2**27


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Annotate ``docs`` with the overlap between each ``text`` and the ``benchmark`` (``item_id``, ``text``).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased, compared by 64-bit
    hashes. A word is contaminated if it is part of a match with ``window`` consecutive words of an item, or with
    the whole of a shorter item. ``gram`` is the fingerprint's k-gram size; it affects performance, not results.

    Adds or overwrites the columns ``n_words``, ``n_hit``, ``hit_spans`` (the ``start`` and exclusive ``end``
    of each maximal span of contaminated words) and the sorted ``item_ids``.

    A null text has no words, and an item without words matches nothing. Each row of ``docs`` gets its own
    result, regardless of id or length. Item ids are deduplicated; items with a null id still match but
    are not listed. If the benchmark is empty, no documents are contaminated.
    """
    keyed = KeyedFrame(docs)
    return keyed.attach(_compute_contamination(keyed, benchmark, window, gram))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_contamination`` finds no match."""
    keyed = KeyedFrame(docs)
    return keyed.without(
        keep(
            _compute_contamination(keyed, benchmark, window, gram)
            .filter("n_hit > 0")
            .select("row_id")
        )
    )


def winnow(gram_hashes: np.ndarray, starts: np.ndarray, span: int) -> np.ndarray:
    """Return the distinct positions of the rightmost minimum in each window of ``span`` hashes at ``starts``."""
    n_windows = max(len(gram_hashes) - span + 1, 0)
    min_hashes = gram_hashes[:n_windows].copy()
    min_offsets = np.zeros(n_windows, np.int32)
    for offset in range(1, span):
        candidates = gram_hashes[offset : offset + n_windows]
        np.putmask(min_offsets, candidates <= min_hashes, offset)
        np.minimum(min_hashes, candidates, out=min_hashes)
    is_selected = np.zeros(len(gram_hashes), bool)
    is_selected[starts + min_offsets[starts]] = True
    return np.flatnonzero(is_selected)


def _compute_contamination(
    docs: KeyedFrame, benchmark: DataFrame, window: int, gram: int
) -> DataFrame:
    if window < 1 or gram < 1:
        raise ValueError("window and gram must be positive")
    with StagingTables() as staging:
        items = benchmark.select("item_id", "text").distinct()
        items = staging.store(
            items.withColumn("row_id", F.monotonically_increasing_id())
        )
        item_fingerprints = staging.store(
            items.mapInArrow(
                partial(_fingerprint_items, window=window, gram=gram), _TEXT_SCHEMA
            )
            .join(items.drop("text"), "row_id")
            .select("item_id", F.inline("prints"))
            .selectExpr(
                "item_id",
                "length",
                "fingerprint",
                "before AS item_before",
                "after AS item_after",
            )
            .distinct()
        )
        lengths, n_fingerprints = item_fingerprints.agg(
            F.collect_set("length"), F.count("*")
        ).first()
        bloom = benchmark.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(item_fingerprints, n_fingerprints)
        )
        fingerprint_docs = partial(
            _fingerprint_documents, lengths=lengths or [window], gram=gram, sieve=bloom
        )
        doc_fingerprints = staging.store(
            docs.select("text").mapInArrow(fingerprint_docs, _TEXT_SCHEMA)
        )
        candidates = doc_fingerprints.select("row_id", F.inline("prints")).join(
            item_fingerprints, ["length", "fingerprint"]
        )
        return keep(
            doc_fingerprints.join(
                _merge_matches(_extend_matches(candidates, gram)), "row_id", "left"
            ).selectExpr(
                "row_id",
                "n_words",
                "coalesce(n_hit, 0) AS n_hit",
                "coalesce(hit_spans, array()) AS hit_spans",
                "coalesce(item_ids, array()) AS item_ids",
            )
        )


def _extend_matches(candidates: DataFrame, gram: int) -> DataFrame:
    """Extend each candidate while the neighbouring words match, and keep those that cover a full window."""

    def match_length(side: str) -> Column:
        is_equal = F.zip_with(
            side,
            f"item_{side}",
            lambda doc_word, item_word: doc_word.eqNullSafe(item_word),
        )
        return F.array_position(F.array_append(is_equal, False), False) - 1

    start = F.col("place") - match_length("before")
    end = F.col("place") + F.least("length", F.lit(gram)) + match_length("after")
    return candidates.withColumns({"start": start, "end": end}).filter(
        F.col("end") - F.col("start") >= F.col("length")
    )


def _merge_matches(matches: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping matches and aggregate them into one row per document."""
    window_spec = Window.partitionBy("row_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("opens").over(window_spec))
        .groupBy("row_id", "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.collect_set("item_id").alias("items"),
        )
        .groupBy("row_id")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("hit_spans"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
                "item_ids"
            ),
        )
    )


def _build_bloom_filter(fingerprints: DataFrame, n_fingerprints: int) -> np.ndarray:
    n_bits = min(
        2 ** ((n_fingerprints + 1) * _BLOOM_BITS_PER_FINGERPRINT).bit_length(),
        _BLOOM_MAX_BITS,
    )
    cell = F.shiftright(F.col("fingerprint").bitwiseAND(n_bits - 1), 6).alias("cell")
    cells = (
        fingerprints.groupBy(cell)
        .agg(F.expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap


class _TokenizedChunk:
    """A tokenized batch of texts that accumulates fingerprints for multiple window lengths."""

    def __init__(self, rows: pa.RecordBatch, gram: int) -> None:
        words = TokenizedTexts(folded(rows["text"], PUNCTUATION_TRANSLATION))
        self.counts = words.counts
        self._hashes = words.hashes()
        self.owners, self._places = element_indices(self.counts)
        self._words_left = self.counts[self.owners] - self._places
        self._row_ids, self._gram = rows["row_id"], gram
        self._kept: list[tuple[np.ndarray, pa.StructArray]] = []

    def fingerprints(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprint positions and hashes for all windows of ``length`` words."""
        width = min(self._gram, length)
        gram_hashes = compute_ngram_hashes(self._hashes, width)
        positions = winnow(
            gram_hashes, np.flatnonzero(self._words_left >= length), length - width + 1
        )
        return positions, gram_hashes[positions]

    def keep(self, length: int, positions: np.ndarray, hashes: np.ndarray) -> None:
        width = min(self._gram, length)
        fingerprints = struct_array(
            length=np.full(len(positions), length),
            fingerprint=hashes,
            place=self._places[positions],
            before=self._walk(
                positions - 1, -1, np.minimum(self._places[positions], length - width)
            ),
            after=self._walk(
                positions + width,
                1,
                np.minimum(self._words_left[positions], length) - width,
            ),
        )
        self._kept.append((self.owners[positions], fingerprints))

    def to_batch(self) -> pa.RecordBatch:
        text_indices = np.concatenate([indices for indices, _ in self._kept])
        fingerprints = pa.concat_arrays([structs for _, structs in self._kept]).take(
            np.argsort(text_indices)
        )
        by_text = list_array(
            np.bincount(text_indices, minlength=len(self.counts)), fingerprints
        )
        return pa.record_batch(
            {"row_id": self._row_ids, "n_words": self.counts, "prints": by_text}
        )

    def _walk(
        self, starts: np.ndarray, direction: int, lengths: np.ndarray
    ) -> pa.ListArray:
        list_indices, offsets = element_indices(lengths)
        return list_array(
            lengths, self._hashes[starts[list_indices] + direction * offsets]
        )


def _fingerprint_items(
    batches: Iterator[pa.RecordBatch], *, window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        chunk = _TokenizedChunk(batch, gram)
        window_lengths = np.clip(chunk.counts, 1, window)
        for length in np.unique(window_lengths):
            positions, hashes = chunk.fingerprints(length)
            matches_length = window_lengths[chunk.owners[positions]] == length
            chunk.keep(length, positions[matches_length], hashes[matches_length])
        yield chunk.to_batch()


def _fingerprint_documents(
    batches: Iterator[pa.RecordBatch],
    *,
    lengths: Sequence[int],
    gram: int,
    sieve: Broadcast,
) -> Iterator[pa.RecordBatch]:
    bitmap = sieve.value
    for batch in rebatch_by_text_size(batches):
        chunk = _TokenizedChunk(batch, gram)
        for length in lengths:
            positions, hashes = chunk.fingerprints(length)
            might_match = (
                bitmap[(hashes >> 6) & (len(bitmap) - 1)] >> (hashes & 63)
            ) & 1 == 1
            chunk.keep(length, positions[might_match], hashes[might_match])
        yield chunk.to_batch()
