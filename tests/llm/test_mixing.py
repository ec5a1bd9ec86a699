"""Test source mixing against reference implementations of target redistribution and block allocation."""

import math
import random
import re
from collections import Counter

import pytest

from playlake.llm.mixing import Mix, MixSettings, cyclic_weights, named_weights
from tests.llm.support import (
    assert_extra_columns_preserved,
    random_text,
    table,
    words_of,
)
from tests.support.compare import to_multiset, get_physical_plan

DOCUMENT_SCHEMA = "doc_id long, source string, text string"
SETTINGS = MixSettings(block_words=16, shard_blocks=100)

# Document count per source, in code point order with nulls last.
SOURCES = {"": 3, "Z": 40, "a": 300, "b": 30, "blank": 0, "é": 1, None: 12}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(16)
    texts = [
        (source, random_text(rng, rng.randrange(60)))
        for source, n in SOURCES.items()
        for _ in range(n)
    ]
    doc_rows = [
        (doc_id, *doc)
        for doc_id, doc in enumerate([*texts, ("blank", " \n"), ("a", None)])
    ]
    return [*doc_rows, doc_rows[5], (None, "Z", random_text(rng, 5_000))]


@pytest.fixture(scope="module")
def mix(spark, rows) -> Mix:
    return Mix(
        table(spark, rows, DOCUMENT_SCHEMA, "size", "taken"),
        cyclic_weights(5, 2, 1),
        SETTINGS,
    )


@pytest.fixture(scope="module")
def sizes(rows) -> dict:
    return {
        source: sum(
            len(words_of(text)) for _, doc_source, text in rows if doc_source == source
        )
        for source in SOURCES
    }


@pytest.fixture(scope="module")
def targets(sizes) -> dict:
    weights, capped = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(SOURCES)
    }, {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            w for s, w in weights.items() if s not in capped
        )
        shares = {
            source: capped.get(source, scale * weight)
            for source, weight in weights.items()
        }
        if not (
            over_cap := {
                source: 3 * sizes[source]
                for source in SOURCES
                if shares[source] > 3 * sizes[source]
            }
        ):
            return shares
        capped |= over_cap


def test_source_usage_approximates_targets_within_repetition_cap(
    mix, rows, sizes, targets
):
    usage = mix.usage().collect()
    assert to_multiset(
        (row.doc_id, row.source, row.text) for row in usage
    ) == to_multiset(rows)
    assert_extra_columns_preserved(usage)
    for row in usage:
        assert (row.size, row.source_size) == (
            len(words_of(row.text)),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
    for source, target in targets.items():
        source_rows = [row for row in usage if row.source == source and row.size]
        assert sum(row.taken for row in source_rows) == pytest.approx(
            target, abs=1.5 * SETTINGS.block_words
        )
        assert sum(row.taken % row.size > 0 for row in source_rows) <= 2


def test_quotas_match_highest_quotient_allocation(mix, sizes, targets):
    allocated, quotas = Counter(), Counter()
    for block_index in range(math.floor(sum(targets.values()) / 16 + 0.5)):
        eligible = [
            source for source in SOURCES if allocated[source] * 16 < 3 * sizes[source]
        ]
        selected = max(
            eligible, key=lambda source: targets[source] / (2 * allocated[source] + 1)
        )
        allocated[selected] += 1
        quotas[block_index // 100, selected] += 1
    assert {
        (shard, source): blocks for shard, source, blocks in mix.quotas().collect()
    } == quotas


def test_mixed_documents_contain_sampled_words(mix, rows):
    original_words = {doc_id: words_of(text) for doc_id, _, text in rows}
    chunks = mix.documents().collect()
    for chunk in chunks:
        assert (
            words_of(chunk.text)
            == original_words[chunk.doc_id][
                chunk.first_word : chunk.first_word + chunk.n_words
            ]
        )
    assert sum(chunk.n_words for chunk in chunks if chunk.shard == 0) == 100 * 16
    assert (
        sum(chunk.n_words for chunk in chunks)
        == mix.usage().groupBy().sum("taken").first()[0]
    )


def test_plan_uses_sort_merge_join_for_blocks_and_no_python_udfs(mix):
    plan = get_physical_plan(mix.usage())
    assert re.search(r"SortMergeJoin \[origin#\d+, block#", plan)
    assert not re.search("Python|Arrow|Pandas", plan)


def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark, mix, rows):
    def sample_with_seed(seed: int):
        docs_df = table(spark, rows[::-1], DOCUMENT_SCHEMA).repartition(5)
        settings = MixSettings(block_words=16, shard_blocks=100, seed=seed)
        return to_multiset(
            Mix(docs_df, cyclic_weights(5, 2, 1), settings)
            .usage()
            .select("doc_id", "taken")
        )

    assert (
        sample_with_seed(0)
        == to_multiset(mix.usage().select("doc_id", "taken"))
        != sample_with_seed(1)
    )


def test_excludes_unweighted_sources_and_breaks_ties_by_source_order(spark):
    docs_df = table(
        spark, [(1, "a", "x x"), (2, "b", "x x"), (3, "c", "x x")], DOCUMENT_SCHEMA
    )
    usage_df = Mix(
        docs_df, named_weights({"b": 1, "c": 1}), MixSettings(budget=0.5, block_words=1)
    ).usage()
    assert to_multiset(usage_df.select("source", "target", "taken")) == to_multiset(
        [("a", 0, 0), ("b", 1.5, 2), ("c", 1.5, 1)]
    )


def test_empty_input_returns_empty_mix(spark):
    empty_mix = Mix(table(spark, [], DOCUMENT_SCHEMA), cyclic_weights(1))
    assert empty_mix.usage().collect() == empty_mix.documents().collect() == []
