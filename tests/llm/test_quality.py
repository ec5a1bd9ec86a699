"""Test the k-NN quality classifier on held-out texts. The low-quality examples are synthetic."""

import random

import numpy as np
import pytest

from playlake.llm import quality
from playlake.llm.quality import fit_quality_model
from tests.llm.support import documents, random_text, table

LABEL_SCHEMA = "doc_id long, label int"


def example(rng: random.Random) -> tuple[str, int]:
    words = random_text(rng, rng.randint(30, 200)).split()
    low_quality_texts = [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(words[:1] * 80),
        " ".join(words[:6] * 20),
    ]
    return (
        (" ".join(words), 1)
        if rng.random() < 0.6
        else (rng.choice(low_quality_texts), 0)
    )


def score_texts(spark, model, texts: list) -> list[float]:
    scored_df = documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
    return [score for _, score in sorted(scored_df.collect())]


def test_classifies_held_out_texts_with_capped_training_sample(spark):
    rng = random.Random(14)
    train_set, test_set = ([example(rng) for _ in range(size)] for size in (900, 300))
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(train_set)], "label"
    )
    labels_df = table(
        spark,
        [(doc_id, label) for doc_id, (_, label) in enumerate(train_set)],
        LABEL_SCHEMA,
        "text",
    )
    model = fit_quality_model(docs_df, labels_df, max_examples=400)
    spam_with_clean_prefix = f"{random_text(rng, 2_000)} {'spam ' * 300_000}"
    texts = [None, " \n", spam_with_clean_prefix, *(text for text, _ in test_set)]
    null_score, blank_score, spam_score, *scores = score_texts(spark, model, texts)

    assert model.example_count == 400
    assert null_score == blank_score == 0 and spam_score < 0.3
    assert all(0 <= score <= 1 for score in scores)
    assert (
        np.mean(
            [
                (score >= 0.3) == label
                for score, (_, label) in zip(scores, test_set, strict=True)
            ]
        )
        > 0.98
    )


def test_ignores_unusable_labels_averages_conflicts_and_includes_tied_neighbours(spark):
    docs_df = documents(
        spark,
        [
            (1, "same"),
            (1, "same"),
            (2, "same"),
            (3, "same"),
            (4, None),
            (5, "x"),
            (None, "x"),
        ],
    )
    labels_df = table(
        spark,
        [(1, 1), (2, 0), (3, 0), (3, 1), (4, 1), (5, None), (None, 1), (99, 1)],
        LABEL_SCHEMA,
    )
    model = fit_quality_model(docs_df, labels_df, neighbours=1)
    assert (model.example_count, score_texts(spark, model, ["same"])) == (3, [0.5])


def test_non_empty_texts_get_neutral_score_without_labels(spark):
    model = fit_quality_model(documents(spark, []), table(spark, [], LABEL_SCHEMA))
    assert score_texts(spark, model, ["some words", ""]) == [0.5, 0]
    assert score_texts(spark, model, []) == []


def test_blockwise_knn_scores_match_brute_force():
    rng = np.random.default_rng(15)
    space = quality._fit_latent_space(
        rng.random((300, 1_024)), rng.integers(0, 2, 300), dimensions=20
    )
    terms = rng.random((50, 1_024))
    for vector, score in zip(
        terms @ space.projection,
        quality._compute_knn_scores(terms, space, 7),
        strict=True,
    ):
        similarities = space.examples @ vector / np.linalg.norm(vector)
        nearest = np.argsort(similarities)[-7:]
        assert score == pytest.approx(
            np.average(space.labels[nearest], weights=similarities[nearest]), abs=1e-8
        )
