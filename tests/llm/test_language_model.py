"""Tests for the Pitman-Yor model against exact enumeration and a sequential Gibbs sampler."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from playlake.llm import seating
from playlake.llm.bigram_grid import TokenBatch, pack_arrays, unpack
from playlake.llm.pitman_yor import PitmanYorSettings, fit_language_model
from tests.llm.support import assert_extra_columns_preserved, documents, words_of

SETTINGS = PitmanYorSettings(discount=0.6, strength=1.0, burn_in=1, samples=2)
KEYS = seating.derive_rng_keys(np.arange(100_000), 0)


def extract_bigrams(text: str | None) -> list[tuple]:
    return list(pairwise([None, *words_of(text), None]))


def generate_markov_text(rng: random.Random) -> str:
    """Generate text from a Markov chain in which each word has a few likely successors."""
    word_ids = [rng.randrange(40)]
    while rng.random() > 0.03:
        word_ids.append((7 * word_ids[-1] + int(rng.paretovariate(1))) % 300)
    return " ".join(f"W{word_id}" for word_id in word_ids)


class Restaurant:
    """Reference Chinese restaurant process sampler that tracks the size of every table."""

    def __init__(
        self,
        discount: float,
        strength: float,
        parent: "Restaurant | float",
        rng: random.Random,
    ):
        self.discount = discount
        self.strength = strength
        self.parent = parent
        self.chance = rng
        self.sizes = defaultdict(list)
        self.customers = 0
        self.tables = 0

    def weights(self, word: str | None) -> list[float]:
        base_prob = (
            self.parent
            if isinstance(self.parent, float)
            else self.parent.probability(word)
        )
        return [
            *(n - self.discount for n in self.sizes[word]),
            (self.strength + self.discount * self.tables) * base_prob,
        ]

    def probability(self, word: str | None) -> float:
        return sum(self.weights(word)) / (self.strength + self.customers)

    def move(self, word: str | None, delta: int) -> None:
        weights = self.weights(word) if delta > 0 else [*self.sizes[word], 0]
        sizes = [*self.sizes[word], 0]
        sizes[self.chance.choices(range(len(sizes)), weights)[0]] += delta
        table_delta = sum(map(bool, sizes)) - len(self.sizes[word])
        self.sizes[word] = [size for size in sizes if size]
        self.customers, self.tables = self.customers + delta, self.tables + table_delta
        if table_delta and isinstance(self.parent, Restaurant):
            self.parent.move(word, table_delta)


@pytest.fixture(scope="module")
def training() -> list[str | None]:
    rng = random.Random(8)
    return [
        *(generate_markov_text(rng) for _ in range(150)),
        None,
        "",
        "once",
        "B b",
        "hot pair " * 2_000,
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_language_model(documents(spark, enumerate(training)), SETTINGS)


def test_counts_are_exact_and_scores_match_reference_sampler(spark, training, model):
    rng = random.Random(9)
    held_out = [(doc_id, generate_markov_text(rng)) for doc_id in range(60)]
    edge_cases = [
        (None, None),
        (-1, ""),
        (-1, "hot pair " * 100_000),
        (-2, "never seen"),
        (-2, "never seen"),
    ]
    rows = model.score(
        documents(spark, held_out + edge_cases, "score"), task_tokens=50_000
    ).collect()
    assert len(rows) == 65
    assert_extra_columns_preserved(rows)

    train_bigrams = [bigram for text in training for bigram in extract_bigrams(text)]
    counts = Counter(word for _, word in train_bigrams)
    assert (model.smoothing.train_tokens, model.smoothing.vocabulary_size) == (
        len(train_bigrams),
        len(counts),
    )
    for row in rows:
        token_freqs = [counts[word] for _, word in extract_bigrams(row.text)]
        assert (row.n_tokens, row.n_known) == (
            len(token_freqs),
            sum(map(bool, token_freqs)),
        )
        assert row.base_score == pytest.approx(
            sum(
                math.log10((n + 1) / (len(train_bigrams) + len(counts) + 1))
                for n in token_freqs
            )
        )
        assert (
            row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
            and row.score < 0
        )

    parent = Restaurant(
        SETTINGS.parent_discount, SETTINGS.parent_strength, 1 / (len(counts) + 1), rng
    )
    restaurants = defaultdict(
        lambda: Restaurant(SETTINGS.discount, SETTINGS.strength, parent, rng)
    )
    for sweep in range(6):
        for context, word in train_bigrams:
            for delta in (-1, 1) if sweep else (1,):
                restaurants[context].move(word, delta)
    held_out_bigrams = [
        bigram for _, text in held_out for bigram in extract_bigrams(text)
    ]
    expected = sum(
        math.log10(restaurants[context].probability(word))
        for context, word in held_out_bigrams
    )
    held_out_rows = [row for row in rows if row[:2] in held_out]
    assert sum(row.score for row in held_out_rows) == pytest.approx(expected, rel=0.01)
    assert sum(row.score for row in held_out_rows) > 0.7 * sum(
        row.base_score for row in held_out_rows
    )


def test_conditional_probabilities_sum_to_one(spark, training, model):
    """An unknown context backs off to the parent distribution, so individual factors can be divided out."""
    words = [
        *sorted({word for text in training for word in words_of(text)}),
        "unknown",
        "",
    ]
    texts = [f"{prefix} {word}" for prefix in ("w7", "unknown") for word in words]
    scores = dict(
        model.score(documents(spark, enumerate(texts)))
        .select("text", "score")
        .collect()
    )
    unigram_probs = {
        row.word: np.mean(row.unigram) for row in model.vocabulary.collect()
    }
    unknown_prob = np.mean(model.smoothing.unknown)
    assert sum(unigram_probs.values()) + unknown_prob == pytest.approx(1)

    parent_probs = [
        unigram_probs.get(TokenBatch(pa.array([word]), 1).words[0], unknown_prob)
        for word in words
    ]
    # Each value is P(word | w7) times a constant factor from the start-of-text probabilities.
    scaled_probs = [
        10 ** (scores[f"w7 {w}"] - scores[f"unknown {w}"]) * p
        for w, p in zip(words, parent_probs, strict=True)
    ]
    context = TokenBatch(pa.array(["w7"]), 1).words[0]
    customers, *table_counts = (
        model.vocabulary.filter(f"word = {context}").first().totals
    )
    backoff_weights = (
        SETTINGS.strength + SETTINGS.discount * np.array(table_counts)
    ) / (SETTINGS.strength + customers)
    assert scaled_probs[-2] / sum(scaled_probs) == pytest.approx(
        np.mean(backoff_weights * model.smoothing.unknown)
    )


def test_handles_empty_training_and_scoring_input(spark):
    empty_df = documents(spark, [])
    empty_model = fit_language_model(empty_df, PitmanYorSettings(burn_in=0, samples=1))
    row = empty_model.score(documents(spark, [(1, "a b")])).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)
    assert empty_model.score(empty_df).collect() == []


@pytest.mark.parametrize(
    ("customers", "weight"),
    [(1, 3.0), (2, 0.3), (7, 1.5), (300, 0.5), (300, 20), (400, 900)],
)
def test_sampled_table_counts_match_exact_distribution(customers, weight):
    pmf = np.zeros(customers + 1)
    pmf[1] = 1
    for num_seated in range(1, customers):
        pmf = (
            pmf * (num_seated - 0.8 * np.arange(customers + 1))
            + np.roll(pmf, 1) * weight
        )
        pmf /= pmf.sum()
    samples = seating.sample_table_counts(
        np.full(len(KEYS), customers), np.full(len(KEYS), float(weight)), 0.8, KEYS
    )
    ks_distance = np.abs(
        np.cumsum(np.bincount(samples, minlength=len(pmf)) / len(samples) - pmf)
    ).max()
    assert ks_distance < (0.005 if customers < 256 else 0.12)
    assert samples.mean() == pytest.approx(pmf @ np.arange(len(pmf)), abs=0.5, rel=0.01)


@pytest.mark.parametrize("shape", [0.3, 1.0, 40.0])
def test_gamma_samples_have_expected_mean_and_variance(shape):
    samples = seating.sample_gamma(np.full(len(KEYS), shape), KEYS)
    assert (samples.mean(), samples.var()) == pytest.approx((shape, shape), rel=0.04)


def test_pack_unpack_round_trip():
    arrays = [np.array([-(2**63), 5]), np.empty(0, np.int64), np.arange(1_000)]
    assert [array.tolist() for array in unpack(pack_arrays(*arrays))] == [
        array.tolist() for array in arrays
    ]
