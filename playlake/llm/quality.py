"""Text quality scoring with weighted k-nearest neighbours in a latent semantic analysis (LSA) space."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm.arrays import list_array, splitmix64, element_indices
from playlake.llm.frames import StagingTables
from playlake.llm.words import (
    TokenizedTexts,
    folded,
    build_shingle_sets,
    iter_text_slices,
)

# Minimum score required to keep a text.
QUALITY_THRESHOLD = 0.3

# Features are hashed words, hashed word shapes, and signals for repetition and short length.
_WORD_SLOTS, _SHAPE_SLOTS, _MARKS = 512, 509, 3
_NUM_FEATURES = _WORD_SLOTS + _SHAPE_SLOTS + _MARKS

# Word shapes map lowercase letters, uppercase letters and digits to one class each; punctuation is preserved.
_CHAR_CLASS_TABLE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
        + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
).astype(np.int64)
_WHITESPACE_TO_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)

_TEXTS_PER_BLOCK = 128
_EPSILON = 1e-9
_DEFAULT_SCORE = 0.5


class _LatentSpace(NamedTuple):
    """The feature-to-latent projection matrix, the L2-normalized example embeddings, and their labels."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


class QualityModel:
    """A k-NN model over labelled LSA embeddings, which are broadcast once. Created by ``fit_quality_model``."""

    def __init__(
        self, spark: SparkSession, latent_space: _LatentSpace, neighbours: int
    ) -> None:
        self.example_count = len(latent_space.labels)
        self._space = spark.sparkContext.broadcast(tuple(latent_space))
        self._neighbours = neighbours

    def score(self, text: Column | str) -> Column:
        """Return a score in [0, 1]: the mean label of the nearest examples, weighted by cosine similarity.

        The score depends only on comparing the full text with every example. Examples tied with the kth
        neighbour are included. A null or blank text scores 0. A text with no similar examples falls back
        to the mean of all labels, or 0.5 if there are no labels.
        """
        space_broadcast = self._space
        neighbours = self._neighbours

        def score_texts(texts: pa.Array) -> pa.Array:
            latent_space = _LatentSpace(*space_broadcast.value)
            scores = [
                _compute_knn_scores(
                    _build_feature_matrix(block), latent_space, neighbours
                )
                for block in _split_into_blocks(texts)
            ]
            return pa.array(np.concatenate([[], *scores]))

        return F.arrow_udf(score_texts, "double")(text)


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 48,
    neighbours: int = 5,
) -> QualityModel:
    """Fit a model on the ``text`` of documents labelled 0 or 1 in ``labels_df`` (``doc_id``, ``label``).

    At most ``max_examples`` labelled documents are sampled by id hash, which bounds the amount of data
    collected and broadcast. Their TF-IDF features are reduced to ``dimensions`` components with a
    truncated singular value decomposition (SVD).

    Null labels, labels with a null or unmatched id, and examples with no words are ignored. Duplicate labels
    are averaged; for duplicate document ids, the lexicographically smallest text is used. Either DataFrame
    may be empty, and extra columns are ignored.
    """
    valid_labels_df = (
        labels_df.groupBy("doc_id").agg(F.avg("label").alias("label")).dropna()
    )
    with StagingTables() as staging:
        valid_labels_df = staging.store(
            valid_labels_df.join(docs_df.select("doc_id").distinct(), "doc_id")
        )
        examples = (
            docs_df.select("doc_id", "text")
            .join(F.broadcast(_sample_by_hash(valid_labels_df, max_examples)), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.min("text").alias("text"))
            .select(
                "doc_id",
                "label",
                F.arrow_udf(_build_feature_lists, "array<float>")("text").alias(
                    "terms"
                ),
            )
            .toArrow()
            .sort_by("doc_id")
        )
    features = (
        examples["terms"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    has_words = features.any(axis=1)
    latent_space = _fit_latent_space(
        features[has_words], examples["label"].to_numpy()[has_words], dimensions
    )
    return QualityModel(docs_df.sparkSession, latent_space, neighbours)


def _sample_by_hash(labels_df: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest id hash. Prefilter so each task does not emit that many."""
    normalized_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    fraction = (2 * sample_size + 100) / max(labels_df.count(), 1)
    return (
        labels_df.filter(normalized_hash <= fraction)
        .orderBy(normalized_hash, "doc_id")
        .limit(sample_size)
    )


def _fit_latent_space(
    features: np.ndarray, labels: np.ndarray, dimensions: int
) -> _LatentSpace:
    idf = 1 + np.log((1 + len(features)) / (1 + np.count_nonzero(features, axis=0)))
    batches = np.array_split(features, len(features) // 1024 + 1)
    gram_matrix = np.zeros((_NUM_FEATURES, _NUM_FEATURES))
    for batch in batches:
        tfidf = _l2_normalize(batch * idf)
        gram_matrix += tfidf.T @ tfidf
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    projection = idf[:, None] * eigenvectors[:, eigenvalues > _EPSILON][:, -dimensions:]
    return _LatentSpace(
        projection,
        np.concatenate([_l2_normalize(batch @ projection) for batch in batches]),
        labels,
    )


def _compute_knn_scores(
    features: np.ndarray, space: _LatentSpace, neighbours: int
) -> np.ndarray:
    scores = np.full(
        len(features), space.labels.mean() if len(space.labels) else _DEFAULT_SCORE
    )
    if k := min(neighbours, len(space.labels)):
        similarities = _l2_normalize(features @ space.projection) @ space.examples.T
        cutoffs = np.maximum(
            np.partition(similarities, -k, axis=1)[:, -k] - _EPSILON, _EPSILON
        )
        text_idx, neighbour_idx = np.divmod(
            np.flatnonzero(similarities >= cutoffs[:, None]), len(space.labels)
        )
        weights = similarities[text_idx, neighbour_idx]
        weight_sums = np.bincount(text_idx, weights, len(features))
        np.divide(
            np.bincount(text_idx, weights * space.labels[neighbour_idx], len(features)),
            weight_sums,
            out=scores,
            where=weight_sums > 0,
        )
    return np.where(features.any(axis=1), scores.round(9), 0.0)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), _EPSILON
    )


def _split_into_blocks(texts: pa.Array) -> list[pa.Array]:
    chunks = [texts[text_slice] for text_slice in iter_text_slices(texts)]
    return [
        chunk[i : i + _TEXTS_PER_BLOCK]
        for chunk in chunks
        for i in range(0, len(chunk), _TEXTS_PER_BLOCK)
    ]


def _build_feature_lists(texts: pa.Array) -> pa.Array:
    features = np.concatenate(
        [
            [],
            *(
                _build_feature_matrix(block).ravel()
                for block in _split_into_blocks(texts)
            ),
        ],
        dtype=np.float32,
    )
    return list_array(np.full(len(texts), _NUM_FEATURES), features)


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    """Return a text-by-feature matrix of ``sqrt(feature count / word count)``."""
    words = TokenizedTexts(folded(texts, _WHITESPACE_TO_SPACE))
    hashes = words.hashes()
    text_idx, positions = element_indices(words.counts)

    def count_by_bucket(keys: np.ndarray, num_buckets: int) -> np.ndarray:
        return np.bincount(
            text_idx * num_buckets + keys % num_buckets,
            minlength=len(texts) * num_buckets,
        ).reshape(-1, num_buckets)

    adjacent_repeats = np.bincount(
        text_idx[(positions > 0) & (hashes == np.roll(hashes, 1))], minlength=len(texts)
    )
    distinct_trigrams = np.bincount(
        build_shingle_sets(hashes, words.counts, 3)[0], minlength=len(texts)
    )
    signals = [
        adjacent_repeats,
        np.maximum(words.counts - 2 - distinct_trigrams, 0),
        np.minimum(words.counts, 16),
    ]
    counts = np.column_stack(
        [
            count_by_bucket(hashes, _WORD_SLOTS),
            count_by_bucket(_hash_word_shapes(words), _SHAPE_SLOTS),
            *signals,
        ]
    )
    return np.sqrt(counts / np.maximum(words.counts, 1)[:, None])


def _hash_word_shapes(words: TokenizedTexts) -> np.ndarray:
    """Hash each word's bucketed length and the character classes of its first, middle and last bytes."""
    shapes = np.minimum((words.ends - words.starts) >> 2, 5)
    for position in (words.starts, (words.starts + words.ends) >> 1, words.ends - 1):
        shapes = shapes << 8 | _CHAR_CLASS_TABLE[words.data[position]]
    return splitmix64(shapes)
