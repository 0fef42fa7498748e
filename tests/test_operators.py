"""Tests for the generic operators against brute-force results, on data with ties, nulls and a hot key."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    desc,
    isnull,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from tests.builders import to_datetime, make_df, purchase, table
from tests.comparison import assert_same_rows, collect_rows
from tillsight.operators import sampling
from tillsight.operators.as_of import coarsen_timestamps, join_totals_as_of
from tillsight.operators.day_windows import (
    find_top_revenue_windows,
    find_shortest_windows,
)
from tillsight.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    find_hot_keys,
    join_lookup,
    join_null_safe,
)
from tillsight.operators.key_filter import BloomFilter
from tillsight.operators.layout import format_thousands
from tillsight.operators.neighbours import find_cosine_neighbours
from tillsight.operators.percentiles import compute_exact_percentiles
from tillsight.operators.ranking import (
    build_ranking_order,
    get_most_frequent_value,
    top_n_per_group,
)
from tillsight.operators.running import with_running_totals
from tillsight.operators.sessions import merge_partial_sessions, build_partial_sessions
from tillsight.operators.totals import as_totals, merge_totals, aggregate_sales
from tillsight.sources.scratch import materialize


def test_merge_totals_combines_partial_aggregates(spark):
    purchases = table(
        spark,
        "purchases",
        [purchase("a", 1), purchase("a", None, city=2), purchase(None, None)],
    )
    merged = merge_totals(
        aggregate_sales(purchases, "merchant_id", "city_id"), "merchant_id"
    )
    assert_same_rows(collect_rows(merged), [("a", 1, 2, 1), (None, None, 1, 0)])
    assert merged.dtypes == merge_totals(as_totals(purchases), "merchant_id").dtypes


def test_top_n_breaks_ties_by_ascending_key_with_nulls_last(spark):
    rows = [(1, None, 5), (1, "c", 5), (1, "b", 5), (1, "a", None), (None, "z", None)]
    result = top_n_per_group(
        make_df(spark, "g int, key string, n int", rows),
        ["g"],
        build_ranking_order("n", "key"),
        2,
    )
    assert_same_rows(
        collect_rows(result), [(1, "b", 5, 1), (1, "c", 5, 2), (None, "z", None, 1)]
    )


def test_most_frequent_value_allows_null_but_prefers_non_null_on_ties(spark):
    rows = [purchase("a", city=city) for city in (None, None, 1)] + [
        purchase("b", city=city) for city in (None, 2)
    ]
    result = get_most_frequent_value(
        as_totals(table(spark, "purchases", rows)), ["merchant_id"], "city_id"
    )
    assert_same_rows(
        collect_rows(result.select("merchant_id", "city_id", "transactions")),
        [("a", None, 2), ("b", 2, 1)],
    )


def test_format_thousands_ignores_missing_columns(spark):
    assert collect_rows(
        format_thousands(make_df(spark, "a int, b int", [(1000, 2000)]), "b", "c")
    ) == [(1000, "2,000")]


def test_null_safe_join(spark):
    left = make_df(spark, "k int, a int", [(None, 1), (1, 2)])
    right = make_df(spark, "k int, b int", [(None, 3)])
    assert_same_rows(
        collect_rows(join_null_safe(left, right, ["k"], "left")),
        [(None, 1, 3), (1, 2, None)],
    )


@pytest.mark.parametrize("hot_key", [7, -1, None], ids=["listed", "unlisted", "null"])
def test_lookup_join_distributes_hot_key_across_partitions(
    spark, as_on_large_data, hot_key
):
    join_key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id"))
    skewed_df = spark.range(30_000, numPartitions=8).withColumn("key", join_key)
    lookup = spark.range(20_000).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    assert not fits_broadcast(lookup)

    joined = collect_rows(
        join_lookup(skewed_df, lookup, "key").withColumn("task", spark_partition_id())
    )
    assert Counter(row[:3] for row in joined) == Counter(
        collect_rows(skewed_df.join(lookup, "key", "left"))
    )
    assert max(Counter(row[3] for row in joined).values()) < 30_000 / 8


def test_find_hot_keys(spark):
    keys = [None] * 100 + [7] * 100 + list(range(1000, 9000))
    assert set(find_hot_keys(make_df(spark, "key int", zip(keys)), "key")) == {None, 7}
    assert (
        find_hot_keys(spark.range(10_000), "id")
        == find_hot_keys(spark.range(0), "id")
        == []
    )


def test_lookup_join_without_hot_keys(spark, as_on_large_data):
    joined = join_lookup(
        spark.range(1000), spark.range(500).withColumn("found", lit(True)), "id"
    )
    assert_same_rows(
        collect_rows(joined), [(key, key < 500 or None) for key in range(1000)]
    )


@pytest.mark.parametrize("max_bytes, is_broadcast", [(10**6, True), (10, False)])
def test_table_is_broadcast_only_within_size_limit(
    spark, as_on_large_data, max_bytes, is_broadcast
):
    joined = spark.range(100).join(broadcast_if_small(spark.range(10), max_bytes), "id")
    assert len(joined.collect()) == 10
    assert (
        "Broadcast" in joined._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast


def test_lookup_join_reuses_materialized_lookup(spark, as_on_large_data):
    lookup = materialize(make_df(spark, "key int, value int", [(1, 2)]))
    assert (
        join_lookup(make_df(spark, "key int", [(1,)]), lookup, "key").inputFiles()
        == lookup.inputFiles()
    )


def test_lookup_join_with_only_null_keys(spark, as_on_large_data):
    lookup = make_df(spark, "key int, value int", [(1, 2)])
    assert collect_rows(
        join_lookup(make_df(spark, "key int", [(None,)]), lookup, "key")
    ) == [(None, None)]


def test_running_totals_continue_across_partitions(spark, as_on_large_data):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot", "hot", None, f"g{n % 40}"]), n, rng.randint(-5, 5))
        for n in range(900)
    ]
    measures = {"place": lit(1), "so_far": col("x")}
    result = with_running_totals(
        make_df(spark, "g string, n int, x int", rows), [desc("n")], measures, ["g"]
    )

    expected = []
    for group in {row[0] for row in rows}:
        group_rows = [row for row in reversed(rows) if row[0] == group]
        sums = accumulate(row[2] for row in group_rows)
        expected += [
            (*row, row_number, total)
            for row_number, (row, total) in enumerate(zip(group_rows, sums), 1)
        ]
    assert_same_rows(collect_rows(result), expected)


@pytest.mark.parametrize("resolution", [1, 64])
def test_percentiles_are_exact_from_cents_to_sixteen_digits(spark, resolution):
    rng = random.Random(1)
    large_values = [
        Decimal("9999999999999999.99") - Decimal(cents) / 100 for cents in range(9)
    ]
    groups = {
        "wide": [
            Decimal(rng.randint(-(10**n), 10**n)) / 100
            for n in range(1, 17)
            for _ in range(30)
        ],
        "huge": large_values,
        "flat": [Decimal(0)] * 100,
        None: [Decimal(1)],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    percentiles = {"low": 1, "median": 50, "top": 100}
    result = compute_exact_percentiles(
        make_df(spark, "g string, x decimal(18,2)", rows),
        ["g"],
        "x",
        percentiles,
        1,
        resolution,
    )
    expected = [
        (
            group,
            len(values),
            *(
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for group, values in groups.items()
    ]
    assert_same_rows(collect_rows(result), expected)


@pytest.mark.parametrize("words, most_others", [(1, 9000), (1000, 5)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, words, most_others
):
    df = spark.range(10_000).select(nullif("id", lit(0)).alias("key"))
    is_member = isnull("key") | (col("key") < 1000)
    filtered = BloomFilter(df.filter(is_member), words).narrow(df, ["key"])
    assert (
        filtered.filter(is_member).count() == 1000
        and filtered.count() <= 1000 + most_others
    )


def test_coarsened_timestamps_stay_exact_only_in_hours_with_changes(spark):
    expected_times = {
        ("a", "2024-03-10 02:10"): "2024-03-10 02:10",
        ("a", "2024-03-10 03:10"): "2024-03-10 03:00",
        ("a", "2024-04-10 02:10"): "2024-04-01",
        ("a", None): None,
        ("b", "2024-03-10 02:10"): None,
    }
    df = make_df(
        spark,
        "k string, t timestamp_ntz",
        [(key, to_datetime(time)) for key, time in expected_times],
    )
    result = coarsen_timestamps(
        df,
        make_df(
            spark, "k string, t timestamp_ntz", [("a", to_datetime("2024-03-10 02:30"))]
        ),
        "k",
        "t",
    )
    assert_same_rows(
        collect_rows(result),
        [(key, to_datetime(time)) for (key, _), time in expected_times.items()],
    )
    assert (
        "hashpartitioning" not in result._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("minutes", [10, 180])
def test_as_of_totals_with_closely_spaced_changes(spark, minutes):
    rng = random.Random(2)
    times = [
        None,
        *(
            to_datetime("2024-01-01") + dt.timedelta(minutes=minutes * n)
            for n in range(80)
        ),
    ]
    events = [(key, time) for key in "ab" for time in times]
    sales = rng.sample(events, 90)
    changes = [
        ("a", None, "start"),
        *((*event, rng.choice("xyz")) for event in rng.sample(events[1:], 35)),
    ]

    expected = Counter()
    for key, time in sales:
        prior_changes = [
            (t or dt.datetime.min, v)
            for k, t, v in changes
            if k == key and (t is None or (time and t <= time))
        ]
        expected[key, max(prior_changes)[1] if prior_changes else None] += 1
    sales_df = make_df(
        spark,
        "k string, t timestamp_ntz, purchase_amount int",
        [(*sale, 1) for sale in sales],
    )
    result = join_totals_as_of(
        aggregate_sales(sales_df, "k", "t"),
        make_df(spark, "k string, t timestamp_ntz, v string", changes),
        "k",
        "t",
        "v",
    )
    assert {
        (row.k, row.v): row.transactions
        for row in merge_totals(result, "k", "v").collect()
    } == expected


def test_gap_equal_to_timeout_keeps_session_open(spark):
    timeout = dt.timedelta(hours=4)
    times = ["2024-03-09 23:00", "2024-03-10 03:00", "2024-03-10 07:00:00.000001"]
    purchases = table(
        spark, "purchases", [purchase(time=time) for time in [*times, times[0]]]
    )
    sessions = merge_partial_sessions(
        build_partial_sessions(purchases, ["city_id"], timeout), ["city_id"], timeout
    )
    first, second, third = map(to_datetime, times)
    assert_same_rows(
        collect_rows(sessions), [(1, first, second, 3, 30), (1, third, third, 1, 10)]
    )


def test_totals_are_per_session_with_null_revenue_when_all_amounts_are_null(spark):
    def make_session_row(key, start, end, *totals):
        return (
            key,
            *(
                hour and to_datetime("2024-01-15") + dt.timedelta(hours=hour)
                for hour in (start, end)
            ),
            *totals,
        )

    null_revenue = [(1, 1, 1, 1, None), (1, 30, 30, 2, None)]
    disjoint = [(1, 40, 41, 1, 7), (None, 1, 1, 1, 3)]
    nested = [(1, 10, 25, 4, 5), (1, 10, 10, 1, None), (1, 20, 20, 1, -5)]
    null_times = [(2, None, None, 1, 1), (2, None, None, 1, 1), (2, 5, 5, 1, 1)]
    schema = "key int, session_start timestamp_ntz, session_end timestamp_ntz, transactions bigint, revenue int"
    partial_sessions = make_df(
        spark,
        schema,
        [
            make_session_row(*row)
            for row in null_revenue + disjoint + nested + null_times
        ],
    )
    expected = [
        make_session_row(*row)
        for row in [*null_revenue, *disjoint, (1, 10, 25, 6, 0), (2, 5, 5, 3, 3)]
    ]
    assert_same_rows(
        collect_rows(
            merge_partial_sessions(partial_sessions, ["key"], dt.timedelta(hours=4))
        ),
        expected,
    )


def test_top_revenue_window_can_span_midnight_or_exclude_all_refunds(spark):
    hourly = make_df(
        spark,
        "g string, hour int, revenue int",
        [("night", 23, 5), ("night", 1, 5), ("refunds", 1, -5)],
    )
    top_windows = find_top_revenue_windows(hourly, ["g"], [3]).select(
        "g", "open_hour", "revenue"
    )
    assert_same_rows(collect_rows(top_windows), [("night", 23, 10), ("refunds", 2, 0)])


def test_shortest_window_breaks_ties_by_most_purchases_then_earliest_hour(spark):
    rows = [
        ("night", 23, 4),
        ("night", 0, 4),
        ("night", 12, 2),
        ("more", 3, 1),
        ("more", 4, 7),
        ("more", 5, 2),
    ]
    hourly = make_df(
        spark,
        "g string, hour int, transactions bigint",
        rows + [("even", hour, 1) for hour in range(24)],
    )
    expected = [("night", 10, 23, 2, 8), ("more", 10, 4, 2, 9), ("even", 24, 0, 20, 20)]
    assert_same_rows(collect_rows(find_shortest_windows(hourly, ["g"], 80)), expected)


def test_blockwise_cosine_neighbours_match_brute_force(spark):
    vectors = np.random.default_rng(3).integers(0, 3, (30, 4))
    vectors = np.block(
        [
            [vectors[vectors.any(axis=1)], np.zeros((vectors.any(axis=1).sum(), 1))],
            [np.zeros(4), 1],
        ]
    )
    entries = [
        (item, str(feature), float(weight))
        for (item, feature), weight in np.ndenumerate(vectors)
        if weight
    ]
    result = find_cosine_neighbours(
        make_df(spark, "item int, feature string, weight double", entries),
        3,
        max_block_items=6,
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = []
    for item, similarities in enumerate(unit_vectors @ unit_vectors.T):
        neighbours = sorted(
            (-round(s, 9), other)
            for other, s in enumerate(similarities)
            if other != item and s > 0
        )
        expected += [
            (item, other, similarities[other], rank)
            for rank, (_, other) in enumerate(neighbours[:3], 1)
        ]
    assert_same_rows(collect_rows(result), expected)


class TestStratifiedSample:
    ROWS = (
        [("copies", max(n, 0)) for n in range(-599, 601)]
        + [(None, n) for n in range(101)]
        + [("one", None)]
    )

    def draw(self, spark, rows=ROWS, seed=0, **options):
        return collect_rows(
            sampling.stratified_sample(
                make_df(spark, "s string, x int", rows), ["s"], 10, seed, **options
            )
        )

    def test_sample_sizes_weights_and_duplicates(self, spark):
        samples = defaultdict(list)
        for stratum, value, size, weight in self.draw(spark):
            samples[stratum, size, weight].append(value)
        sizes = {key: len(values) for key, values in samples.items()}
        assert sizes == {
            ("copies", 1200, 10.0): 120,
            (None, 101, 101 / 11): 11,
            ("one", 1, 1.0): 1,
        }
        counts = Counter(samples["copies", 1200, 10.0])
        assert 40 <= counts.pop(0) <= 80
        assert set(counts.values()) == {1}

    def test_sample_depends_only_on_seed(self, spark, as_on_large_data, monkeypatch):
        baseline = self.draw(spark)
        assert Counter(self.draw(spark, seed=1)) != Counter(baseline)
        monkeypatch.setattr(sampling, "COPIES_PER_TASK", 7)
        assert_same_rows(self.draw(spark, self.ROWS[::-1], headroom=0.0), baseline)
