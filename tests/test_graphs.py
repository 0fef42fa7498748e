"""Test graph operators and the merchant and city networks against dense reference calculations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests.builders import to_datetime, make_df, purchase, table
from tests.comparison import assert_same_rows, collect_rows, run_duckdb_query
from tillsight.operators.communities import detect_communities
from tillsight.operators.components import connected_components
from tillsight.operators.cooccurrence import compute_cooccurrence
from tillsight.operators.walks import personalised_pagerank
from tillsight.plans.markets import network
from tillsight.plans.merchants.identity import (
    resolve_merchant_identities,
    query_merchant_identity_groups,
)

EDGES_SCHEMA = "a int, b int, weight double"


def merge_overlapping_groups(groups) -> set[frozenset]:
    """Merge overlapping groups into disjoint sets."""
    merged = set()
    for group in map(frozenset, groups):
        overlapping = {other for other in merged if other & group}
        merged = merged - overlapping | {group.union(*overlapping)}
    return merged


def group_by_label(pairs) -> set[frozenset]:
    members = defaultdict(set)
    for member, label in pairs:
        members[label].add(member)
    return set(map(frozenset, members.values()))


def matrix_to_edges(weights: np.ndarray) -> list[tuple]:
    return [
        (a, b, float(weight)) for (a, b), weight in np.ndenumerate(weights) if weight
    ]


def assert_local_optimum(
    weights: np.ndarray, labels: np.ndarray, initial_labels: np.ndarray
) -> None:
    normalised_weights = weights / weights.sum()
    modularity_matrix = normalised_weights - np.outer(
        normalised_weights.sum(axis=1), normalised_weights.sum(axis=1)
    )
    assert (
        modularity_matrix[np.equal.outer(labels, labels)].sum()
        >= modularity_matrix[np.equal.outer(initial_labels, initial_labels)].sum()
        - 1e-12
    )
    np.fill_diagonal(modularity_matrix, 0)
    membership = np.equal.outer(labels, np.unique(labels)).astype(float)
    affinity = modularity_matrix @ membership
    assert (
        2
        * (
            np.maximum(affinity.max(axis=1), 0) - (affinity * membership).sum(axis=1)
        ).max()
        <= 0.001
    )
    assert 2 * np.triu(membership.T @ affinity, 1).max() <= 0.001


def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1200, leaf) for leaf in range(1000, 1100)),
        (500, 501),
        (501, 500),
    ]
    result = connected_components(
        make_df(spark, "a int, b int", [*edges, (600, 600), (700, None)])
    )
    assert group_by_label(collect_rows(result)) == merge_overlapping_groups(edges)


def test_identity_resolution_normalises_only_spaces_and_ascii_case(spark):
    merchant_rows = zip(
        [*"bcdefgh", None], [" ACME ", "acme", "É", "é", " ", "", "\tacme", "é"]
    )
    updates = [
        (1, "c", "Zed", True, to_datetime("2024-01-01")),
        (2, "a", "zed", False, to_datetime("2024-01-01")),
    ]
    result = resolve_merchant_identities(
        table(spark, "merchants", merchant_rows),
        table(spark, "merchant_updates", updates),
    )
    assert_same_rows(
        collect_rows(result),
        [(merchant_id, "a", 3) for merchant_id in "abc"]
        + [(merchant_id, merchant_id, 1) for merchant_id in "defgh"],
    )


def test_identity_groups_match_reference_on_sample_data(
    spark, small_dir, as_on_large_data
):
    merchant_names = run_duckdb_query(
        "SELECT merchant_id, merchant_name FROM (FROM merchants UNION BY NAME FROM merchant_updates)",
        small_dir,
    ).dropna(subset="merchant_id")
    match_keys = [
        (merchant_id, (name or "").strip(" ").encode().lower() or merchant_id)
        for merchant_id, name in merchant_names.to_numpy()
    ]
    expected = [
        (member, min(group), len(group))
        for group in merge_overlapping_groups(group_by_label(match_keys))
        for member in group
    ]
    assert_same_rows(
        collect_rows(query_merchant_identity_groups(spark, small_dir)), expected
    )


@pytest.mark.parametrize("max_items", [5, 1000])
def test_cooccurrence_equals_the_sum_over_all_pairs(spark, max_items):
    rng = random.Random(1)
    items = [
        rng.sample(range(-n // 100 - 4, 10), rng.randint(1, 4)) for n in range(1500)
    ]
    baskets = [(basket, [rng.uniform(0.1, 2) for _ in basket]) for basket in items]
    expected = Counter()
    for basket in baskets:
        expected.update(
            {(a, b): x * y for a, x in zip(*basket) for b, y in zip(*basket)}
        )
    result = compute_cooccurrence(
        make_df(spark, "items array<int>, weights array<double>", baskets).coalesce(1),
        max_items,
    )
    assert_same_rows(
        collect_rows(result), [(*pair, weight) for pair, weight in expected.items()]
    )


@pytest.mark.parametrize("restart", [0.15, 0.9])
def test_pagerank_is_accurate_even_for_tiny_scores(spark, restart):
    weights = np.array([[1000, 1, 0, 0], [1, 5, 1, 0], [0, 1, 1, 0], [0, 0, 0, 1]])
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(4) - (1 - restart) * transition_matrix.T, [restart, 0, 0, 0]
    )
    result = personalised_pagerank(
        make_df(spark, EDGES_SCHEMA, matrix_to_edges(weights)), 0, restart, 1e-4
    )
    assert dict(collect_rows(result)) == pytest.approx(
        dict(enumerate(expected[:3])), rel=1e-4, abs=0
    )


def test_community_detection_recovers_cliques_from_poor_initial_labels(spark):
    cliques = [range(0, 4), range(4, 8), range(8, 12)]
    weights = np.zeros((12, 12))
    for a, b in [
        (3, 4),
        (7, 8),
        *(pair for clique in cliques for pair in combinations(clique, 2)),
    ]:
        weights[a, b] = weights[b, a] = 1
    weights[8, 9] = weights[9, 8] = weights[10, 11] = weights[11, 10] = 2
    initial_labels = np.array([0, 0, 0, 1, 1, 1, 1, 1, 2, 2, 3, 3])
    membership_df = make_df(
        spark, "node int, community int", enumerate(initial_labels.tolist())
    )
    assignments = sorted(
        collect_rows(
            detect_communities(
                make_df(spark, EDGES_SCHEMA, matrix_to_edges(weights)), membership_df
            )
        )
    )
    assert group_by_label(assignments) == merge_overlapping_groups(cliques)
    assert_local_optimum(
        weights, np.array([label for _, label in assignments]), initial_labels
    )


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_expansion_rank_matches_exact_pagerank(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sales = run_duckdb_query(
        "SELECT merchant_id, city_id, purchase_amount FROM purchases", data_dir
    ).dropna()
    counts = pd.crosstab(sales.city_id, sales.merchant_id)
    transition_matrix = (
        counts.div(counts.sum(axis=1), axis=0).to_numpy()
        @ (counts / counts.sum()).to_numpy().T
    )
    is_primary = np.asarray(
        counts.index == sales.groupby("city_id").purchase_amount.sum().idxmax(),
        dtype=bool,
    )
    expected = np.linalg.solve(
        np.eye(len(transition_matrix)) - 0.85 * transition_matrix.T, 0.15 * is_primary
    )

    cities, primary_flags, scores = zip(
        *sorted(collect_rows(network.query_expansion_city_rank(spark, data_dir)))
    )
    assert (list(cities), list(primary_flags)) == (list(counts.index), list(is_primary))
    assert scores == pytest.approx(expected, rel=1e-5, abs=1e-15)
    assert sum(scores) == pytest.approx(1)


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_trade_area_modularity_is_locally_optimal_and_at_least_state_baseline(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    sales = run_duckdb_query(
        "FROM purchases WHERE merchant_id IS NOT NULL AND city_id IS NOT NULL", data_dir
    )
    incidence = (pd.crosstab(sales.city_id, sales.merchant_id) > 0).to_numpy(
        dtype=float
    )
    shared_incidence = incidence[:, incidence.sum(axis=0) > 1]
    weights = shared_incidence / (shared_incidence.sum(axis=0) - 1) @ shared_incidence.T
    np.fill_diagonal(weights, 0)
    state_labels = [
        f"{min(state_ids.mode(), default=f'city {city}')}"
        for city, state_ids in sales.groupby("city_id").state_id
    ]

    areas = network.query_trade_areas(spark, data_dir).toPandas().sort_values("city_id")
    assert list(areas.shared_merchants) == list(shared_incidence.sum(axis=1))
    assert list(areas.area_id) == list(
        areas.groupby("area_id").city_id.transform("min")
    )
    assert list(areas.area_size) == list(
        areas.groupby("area_id").city_id.transform("size")
    )
    assert (areas.area_size[areas.shared_merchants == 0] == 1).all()
    assert_local_optimum(
        weights, areas.area_id.to_numpy(), pd.factorize(np.array(state_labels))[0]
    )


def test_cities_without_shared_merchants_form_singleton_areas(spark):
    purchases = table(
        spark,
        "purchases",
        [purchase("a", city=1), purchase("b", city=2), purchase(None, city=3)],
    )
    assert_same_rows(
        collect_rows(network.detect_trade_areas(purchases)),
        [(1, 0, 1, 1), (2, 0, 2, 1)],
    )
