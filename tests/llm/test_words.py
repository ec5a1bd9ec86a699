"""Test tokenization and hashing against a pure-Python reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from playlake.llm.words import (
    PUNCTUATION_TRANSLATION,
    TokenizedTexts,
    folded,
    build_shingle_sets,
    iter_text_slices,
)
from tests.llm.support import words_of

TEXTS = st.lists(
    st.none() | st.text("aAbÉé\x00 \t\n\x0b\xa0🎈.", max_size=60),
    min_size=1,
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS)
def test_tokens_and_hashes_map_one_to_one(texts):
    tokens = TokenizedTexts(folded(pa.array(texts, pa.string())))
    expected = [word for text in texts for word in words_of(text)]
    assert tokens.counts.tolist() == [len(words_of(text)) for text in texts]
    assert [
        word.rstrip(b" ").decode() for word in tokens.spellings().to_pylist()
    ] == expected
    assert (
        len(set(zip(expected, tokens.hashes(), strict=True)))
        == len(set(expected))
        == len(set(tokens.hashes()))
    )


@settings(deadline=None)
@given(TEXTS)
def test_punctuation_can_delimit_tokens(texts):
    counts = TokenizedTexts(
        folded(pa.array(texts, pa.string()), PUNCTUATION_TRANSLATION)
    ).counts
    assert counts.tolist() == [
        len(words_of(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")) for text in texts
    ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_hashed_shingle_overlap_matches_exact_ngram_overlap(texts, width):
    tokens = TokenizedTexts(folded(pa.array(texts, pa.string())))
    text_indices, shingles = build_shingle_sets(tokens.hashes(), tokens.counts, width)
    hashed = [set(shingles[text_indices == index]) for index in range(len(texts))]
    exact = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, 1)) if w}
        for w in map(words_of, texts)
    ]
    assert np.bincount(text_indices, minlength=len(texts)).tolist() == list(
        map(len, exact)
    )
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in exact for b in exact
    ]


def test_slices_cover_all_texts_and_split_after_oversized_text():
    slices = iter_text_slices(pa.array(["a", None, "b" * 5_000, "c", "d"]), 1_000)
    assert [(text_slice.start, text_slice.stop) for text_slice in slices] == [
        (0, 3),
        (3, 5),
    ]
