import re
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.brute_force import split_words
from tests.llm.corpora import documents, edge_case_rows, random_text, table
from tillsight.llm.frames import stored
from tillsight.llm.mixing import MixSettings, apportion, plan_mix, assign_cyclic_weights

SOURCES = ["hot"] * 9 + ["B", "a", "b", "c", "～", "😀", None]
ROWS = (
    [(i, random_text(i, 5 + i % 90), "aa", SOURCES[i % 16]) for i in range(320)]
    + edge_case_rows()
    + [(400, "", "aa", "0")]
)
SETTINGS = MixSettings(block_words=32, shard_blocks=50)


def expected_source_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, remaining = {}, Fraction(3, 2) * sum(sizes.values())
    while True:
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source], remaining = (
                2 * sizes[source],
                remaining - 2 * sizes[source],
            )
            del weights[source]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, ROWS)


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, assign_cyclic_weights(docs), SETTINGS)


@pytest.fixture(scope="module")
def taken(mix):
    return mix.taken().collect()


def test_quotas_match_sequential_sainte_lague_allocation(spark):
    sources = [
        (1, 53.0, 100),
        (2, 24.0, 100),
        (3, 24.0, 100),
        (4, 0.3, 100),
        (5, 20.0, 6),
        (6, 0.0, 0),
    ]
    allocated, quotas = Counter(), Counter()
    for slot in range(121):
        priorities = [
            (-weight / (2 * allocated[source_id] + 1), source_id)
            for source_id, weight, capacity in sources
            if allocated[source_id] < capacity
        ]
        allocated[min(priorities)[1]] += 1
        quotas[slot // 10, min(priorities)[1]] += 1
    result = apportion(
        table(spark, "place int, votes double, capacity long", sources), shard_seats=10
    )
    assert {(row.shard, row.place): row.quota for row in result.collect()} == quotas


def test_source_totals_approximate_redistributed_targets(taken):
    sizes, totals = Counter(), Counter()
    for row in ROWS:
        sizes[row[3]] += len(split_words(row[1]))
    targets = expected_source_targets(sizes)
    expected = [
        (row[0], len(split_words(row[1])), sizes[row[3]], float(targets[row[3]]))
        for row in ROWS
    ]
    assert_same_rows([row[:4] for row in taken], expected)
    for row in taken:
        assert 0 <= row.taken <= 2 * row.size
        totals[row.source] += row.taken
    assert all(
        abs(totals[source] - target) <= 2 * SETTINGS.block_words
        for source, target in targets.items()
    )


def test_mixed_texts_contain_exactly_the_sampled_words(docs, mix, taken):
    mixed_docs = mix.apply(docs)
    expected_counts = Counter()
    actual_counts = Counter()
    assert mixed_docs.dtypes == docs.dtypes
    for row in taken:
        expected_counts[row.doc_id] += row.taken
    for row in mixed_docs.collect():
        actual_counts[row.doc_id] += len(split_words(row.text))
        input_words = iter(
            split_words(
                " ".join(
                    input_row[1] for input_row in ROWS if input_row[0] == row.doc_id
                )
            )
        )
        assert all(word in input_words for word in split_words(row.text))
    assert actual_counts == expected_counts


def test_mix_plan_is_independent_of_partitioning(docs, taken):
    result = plan_mix(
        docs.repartition(5, "text"), assign_cyclic_weights(docs), SETTINGS
    ).taken()
    assert_same_rows(collect_rows(result), [tuple(row) for row in taken])


def test_excludes_sources_with_zero_or_missing_weight_even_when_below_target(
    spark, docs
):
    weights = table(
        spark,
        "source string, weight int",
        [("a", 3), (None, 1), ("b", 0), ("absent", 9)],
    )
    for row in (
        plan_mix(docs, weights, replace(SETTINGS, max_passes=3)).taken().collect()
    ):
        assert row.taken == (3 * row.size if row.source in ("a", None) else 0)


def test_allocation_joins_use_sort_merge_instead_of_broadcast(
    docs, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    captured_dfs = []
    monkeypatch.setattr(
        "tillsight.llm.mixing.stored", lambda df: captured_dfs.append(df) or stored(df)
    )
    spans = plan_mix(docs, assign_cyclic_weights(docs), SETTINGS).spans
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString()
        for df in [*captured_dfs, spans]
    )
    assert set(re.findall(r"(\w+Join) \[[^\]]*(?:lane|block)#", plans)) == {
        "SortMergeJoin"
    }
