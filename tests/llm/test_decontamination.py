"""Tests for winnowing-based decontamination against a brute-force lookup of every window."""

import random
from collections import defaultdict

import numpy as np
import pytest

from playlake.llm.decontamination import drop_contaminated, find_contamination, winnow
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    random_text,
    table,
    words_of,
)
from tests.support.compare import to_multiset

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark(spark, items: list[tuple]):
    return table(spark, items, "item_id long, text string")


def brute_force_contamination(
    text: str | None, items: list[tuple], window: int
) -> tuple[set[int], list[int]]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, item_text in items:
        words = words_of(item_text, WORD_PATTERN)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    words = words_of(text, WORD_PATTERN)
    hit_positions = set()
    item_ids = set()
    for length in set(map(len, item_ids_by_ngram)):
        for start in range(len(words) - length + 1):
            if matched_ids := item_ids_by_ngram.get(
                tuple(words[start : start + length])
            ):
                hit_positions.update(range(start, start + length))
                item_ids |= matched_ids
    return hit_positions, sorted(item_ids - {None})


@pytest.mark.parametrize("gram", [2, 5])
def test_contamination_matches_brute_force(spark, gram):
    rng = random.Random(12)
    items = [
        (item_id, random_text(rng, rng.randint(6, 30), 2 if item_id < 8 else 900))
        for item_id in range(20)
    ]
    items += [
        (30, "Éclair"),
        (31, "two, words!"),
        (32, "..."),
        (33, None),
        items[9],
        (9, "same id"),
        (None, "no id"),
    ]
    texts = [random_text(rng, rng.randrange(40), vocabulary=2) for _ in range(150)]
    for _, item_text in items[8:20] * 8:
        start = rng.randrange(5)
        texts.append(
            f"{random_text(rng, start)} {', '.join(item_text.upper().split()[start : start + rng.randint(8, 14)])}"
        )
    texts += [None, "", "ÉCLAIR éclair", "two", "words two-words", "same id no id"]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, f"{random_text(rng, 250_000)} {items[12][1]}"),
    ]

    actual = find_contamination(
        documents(spark, rows, "n_hit"), benchmark(spark, items), 10, gram
    ).collect()
    assert len(actual) == len(rows)
    assert_extra_columns_preserved(actual)
    assert 50 < sum(row.n_hit > 0 for row in actual) < 200
    for row in actual:
        hit_positions, item_ids = brute_force_contamination(row.text, items, 10)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words_of(row.text, WORD_PATTERN)),
            len(hit_positions),
            item_ids,
        )
        assert [
            pos for span in row.hit_spans for pos in range(span.start, span.end)
        ] == sorted(hit_positions)
        assert not hit_positions & {span.end for span in row.hit_spans}


def test_only_contaminated_rows_are_dropped(spark):
    docs_df = documents(
        spark, [(1, "a leaked answer"), (1, "a clean text"), (2, None)], "n_hit"
    )
    cleaned_df = drop_contaminated(docs_df, benchmark(spark, [(0, "leaked answer")]))
    assert cleaned_df.columns == docs_df.columns
    assert to_multiset(row[:2] for row in cleaned_df.collect()) == to_multiset(
        [(1, "a clean text"), (2, None)]
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(0, "a")])).collect()
        == []
    )
    row = find_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    ).first()
    assert (row.n_words, row.n_hit, row.hit_spans, row.item_ids) == (2, 0, [], [])


def test_winnowing_selects_rightmost_minimum_per_window():
    ngram_hashes = np.array(
        [77, 74, 42, 17, 98, 50, 17, 98, 8, 88, 67, 39, 77, 74, 42, 17, 98]
    )
    assert winnow(ngram_hashes, np.arange(14), 4).tolist() == [3, 6, 8, 11, 15]
