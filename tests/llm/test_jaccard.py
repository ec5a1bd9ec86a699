"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest

from playlake.functions.frames import create_small_dataframe
from playlake.llm import jaccard
from playlake.llm.components import find_component_roots
from playlake.llm.frames import StagingTables
from playlake.llm.jaccard import drop_near_duplicates, find_near_duplicate_groups
from playlake.llm.tiles import IncidenceMatrix, overlap_counts
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    random_text,
    words_of,
)
from tests.support.compare import to_multiset


def brute_force_similar_pairs(
    rows: list[tuple], width: int, threshold: str
) -> list[tuple]:
    tokenized = [words_of(text) for _, text in rows]
    shingle_sets = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, 1)) if w}
        for w in tokenized
    ]
    p, q = Fraction(threshold).as_integer_ratio()
    neighbors = [
        {
            j
            for j, right in enumerate(shingle_sets)
            if j != i and left and q * len(left & right) >= p * len(left | right)
        }
        for i, left in enumerate(shingle_sets)
    ]
    result = []
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[j] for j in frontier)) - visited
        member_ids = [rows[j][0] for j in visited if rows[j][0] is not None]
        result.append(
            (
                doc_id,
                len(shingle_sets[i]),
                min(member_ids, default=None),
                len(neighbors[i]),
            )
        )
    return result


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(40)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(2)
    base_text = random_text(rng, 90)
    shared_prefix = random_text(rng, 50)
    long_text = random_text(rng, 20_000)
    texts = [apply_random_edits(rng, base_text, rng.randrange(4)) for _ in range(220)]
    texts += [
        f"{shared_prefix} {random_text(rng, rng.randrange(25))}" for _ in range(60)
    ]
    texts += [random_text(rng, rng.randrange(9), vocabulary=2) for _ in range(60)]
    source_words = random_text(rng, 400).split()
    texts += [" ".join(source_words[start : start + 120]) for start in range(0, 250, 6)]
    # Nested sets of 8, 9 and 10 shingles for either width, with similarities exactly at the thresholds.
    texts += [" ".join("abcdefghijklmn"[:length]) for length in range(10, 15)]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 30),
        None,
        None,
        "",
        " \n",
        "ÉA b",
        "Éa\tB",
        "éa b",
        "a b a b a b a b",
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    return [
        *rows,
        rows[0],
        rows[300],
        (None, base_text),
        (None, "no id"),
        (rows[1][0], "a second text"),
    ]


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (5, "0.8")])
def test_groups_and_link_counts_match_brute_force(spark, corpus, width, threshold):
    rows = find_near_duplicate_groups(
        documents(spark, corpus, "n_links", "size"), width, float(threshold)
    ).collect()
    actual = [
        (row.doc_id, row.n_shingles, row.component_id, row.n_links) for row in rows
    ]
    assert to_multiset(actual) == to_multiset(
        brute_force_similar_pairs(corpus, width, threshold)
    )
    assert_extra_columns_preserved(rows)


@pytest.fixture
def rows_in_tiles(monkeypatch) -> list[int]:
    """Shrink blocks so a few dozen near-duplicates form a large group, and count input rows per tiled product."""
    row_counts = []
    original_link_tiles = jaccard._link_tiles

    def spy_link_tiles(tiled_df, threshold):
        row_counts.append(tiled_df.count())
        return original_link_tiles(tiled_df, threshold)

    monkeypatch.setattr(jaccard, "_BLOCK_ROWS", 16)
    monkeypatch.setattr(jaccard, "_FINE_BLOCKS", 1)
    monkeypatch.setattr(jaccard, "_link_tiles", spy_link_tiles)
    return row_counts


def test_groups_match_brute_force_when_intra_core_tiles_are_skipped(
    spark, corpus, rows_in_tiles
):
    groups_df = find_near_duplicate_groups(documents(spark, corpus), count_links=False)
    actual_df = groups_df.select("doc_id", "n_shingles", "component_id")
    assert to_multiset(actual_df) == to_multiset(
        row[:3] for row in brute_force_similar_pairs(corpus, 5, "0.8")
    )
    assert len(rows_in_tiles) == 2 and "n_links" not in groups_df.columns


def test_large_near_duplicate_group_has_bounded_row_replication(spark, rows_in_tiles):
    """Computing every tile for these 100 blocks would replicate each row 100 times."""
    rng = random.Random(6)
    base_text = random_text(rng, 120)
    rows = [
        *(
            (doc_id, apply_random_edits(rng, base_text, 1) + f" n{doc_id}")
            for doc_id in range(1_600)
        ),
        (-1, "other"),
    ]
    assert sorted(
        row.doc_id for row in drop_near_duplicates(documents(spark, rows)).collect()
    ) == [-1, 0]
    assert sum(rows_in_tiles) < 8 * len(rows)


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    text = random_text(random.Random(3), 100)
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (9, f"{text} more"),
        (1, "other"),
        (2, None),
        (3, None),
    ]
    docs_df = documents(spark, rows, "component_id")
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(row[:2] for row in deduped_df.collect()) == to_multiset(
        [(5, text), (1, "other"), (2, None), (3, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicate_groups(documents(spark, []), threshold=0)


def test_overlap_counts_match_matrix_product_for_sparse_and_dense_columns():
    rng = np.random.default_rng(4)
    density = np.where(np.arange(6_000) % 2, 0.3, 0.01)
    left, right = (rng.random((num_rows, 6_000)) < density for num_rows in (70, 90))
    incidence_matrices = [
        IncidenceMatrix(*np.nonzero(matrix.T)[::-1], len(matrix))
        for matrix in (left, right)
    ]
    assert (overlap_counts(*incidence_matrices) == left.astype(float) @ right.T).all()


def test_long_shuffled_path_forms_one_connected_component(spark):
    path = random.Random(5).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:], strict=False)] + [
        (101, 100)
    ]
    with StagingTables() as staging:
        roots_df = find_component_roots(
            create_small_dataframe(spark, edges, "node long, parent long"), staging
        )
        assert to_multiset(roots_df) == to_multiset(
            [*((node, 0) for node in range(1, 40)), (101, 100)]
        )
