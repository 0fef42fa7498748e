import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, lit, sequence, when

from tests.builders import purchase, table
from tests.comparison import (
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    run_duckdb_query,
)
from tillsight.plans.estimates import active_merchants, market_guide, sample
from tillsight.sources.scratch import create_scratch_path

parametrize_datasets = pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])


def replicate_purchase(spark, num_rows: int, **columns):
    """Return ``num_rows`` copies of one purchase, with ``columns`` computed from the 1-based row number ``n``."""
    base_df = table(spark, "purchases", [purchase()])
    return (
        base_df.withColumn("n", explode(sequence(lit(1), lit(num_rows))))
        .repartition(4)
        .withColumns(columns)
    )


@parametrize_datasets
def test_low_cardinality_merchant_counts_are_exact_at_every_grain(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = connect_duckdb(data_dir).sql("""
        SELECT ['city,month', 'city', 'month', 'total'][grouping(city_id, month_start) + 1],
            city_id, month_start, count(*), count(DISTINCT merchant_id)
        FROM (SELECT *, date_trunc('month', purchase_date)::DATE AS month_start FROM purchases)
        WHERE merchant_id IS NOT NULL AND city_id IS NOT NULL AND purchase_date IS NOT NULL
        GROUP BY CUBE (city_id, month_start)
    """)
    assert_same_rows(
        collect_rows(active_merchants.query_active_merchants(spark, data_dir)),
        expected.fetchall(),
    )


def test_high_cardinality_merchant_counts_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    purchases_df = replicate_purchase(
        spark, 100_000, merchant_id=col("n").cast("string"), city_id=col("n") % 2
    )

    def estimate_merchant_counts(df):
        sketches_df = active_merchants.store_merchant_sketches(
            df, create_scratch_path(spark, "sketches")
        )
        assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 66_000
        counts_df = active_merchants.active_merchants(sketches_df)
        return {(row.grain, row.city_id): row.merchants for row in counts_df.collect()}

    estimates = estimate_merchant_counts(purchases_df)
    assert estimates == pytest.approx(
        {key: 100_000 if key[1] is None else 50_000 for key in estimates}, rel=0.05
    )
    assert (
        estimate_merchant_counts(purchases_df.union(purchases_df).repartition(3))
        == estimates
    )


def test_finds_busiest_merchants_when_cardinality_exceeds_sketch_capacity(spark):
    merchant_id = (
        when(col("n") % 100 == 0, "")
        .when(col("n") % 130 == 1, "under")
        .when(col("n") % 3 == 0, "hot")
    )
    purchases_df = replicate_purchase(
        spark, 200_000, merchant_id=merchant_id.otherwise(col("n").cast("string"))
    )
    expected = dict(
        purchases_df.filter(col("merchant_id").isin("", "hot"))
        .groupBy("merchant_id")
        .count()
        .collect()
    )
    actual = market_guide.estimate_busiest_merchants(purchases_df).collect()
    assert {row.merchant_id: row.transactions for row in actual} == pytest.approx(
        expected, abs=200
    )
    assert {row.state_transactions for row in actual} == {200_000}


def test_finds_busiest_merchants_when_state_count_exceeds_in_memory_limit(spark):
    purchases_df = replicate_purchase(spark, 3000, state_id=col("n") % 1500)
    expected = [(state_id, "m1", 2, 2) for state_id in range(1500)]
    assert_same_rows(
        collect_rows(market_guide.estimate_busiest_merchants(purchases_df)), expected
    )


@parametrize_datasets
def test_finds_busiest_merchants_per_state(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_counts = connect_duckdb(data_dir).sql("""
        SELECT state_id, merchant_id, count(*), sum(count(*)) OVER (PARTITION BY state_id)
        FROM purchases WHERE merchant_id IS NOT NULL AND state_id IS NOT NULL GROUP BY state_id, merchant_id
    """).fetchall()
    actual = set(
        collect_rows(market_guide.query_approx_busiest_merchants(spark, data_dir))
    )
    required, allowed = (
        {row for row in exact_counts if row[2] >= min_share * row[3]}
        for min_share in (0.01, 0.008)
    )
    assert required <= actual <= allowed


@parametrize_datasets
def test_ticket_quantiles_are_observed_amounts_within_rank_error(spark, request, data):
    data_dir = request.getfixturevalue(data)
    groups = connect_duckdb(data_dir).sql("""
        SELECT city_id, coalesce(category, 'Unknown category'), list(purchase_amount ORDER BY purchase_amount)
        FROM purchases WHERE city_id IS NOT NULL AND purchase_amount IS NOT NULL GROUP BY ALL
    """).fetchall()
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(
            market_guide.query_approx_ticket_quantiles(spark, data_dir)
        )
    }
    assert len(actual) == len(groups)
    for city_id, category, amounts in groups:
        n, *quantiles = actual[city_id, category]
        assert n == len(amounts) and quantiles == sorted(quantiles)
        for probability, amount in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            rank = amounts.index(amount)
            assert (
                rank <= (probability + 0.005) * n + 1
                and rank + amounts.count(amount) >= (probability - 0.005) * n - 1
            )


def test_ticket_quantiles_preserve_decimal_precision(spark):
    row = purchase(amount="9999999999999999.99")
    assert (
        market_guide.estimate_ticket_quantiles(table(spark, "purchases", [row]))
        .first()
        .p50
        == row[4]
    )


def test_stratified_sample_is_representative(spark, medium_dir):
    purchases_pdf = run_duckdb_query("FROM purchases", medium_dir).fillna(
        {"category": "Unknown category"}
    )
    sample_pdf = sample.query_stratified_purchase_sample(spark, medium_dir).toPandas()

    def count_by_stratum(pdf):
        return (
            pdf.fillna({"city_id": -99})
            .astype({"city_id": int})
            .groupby(["city_id", "category"])
            .size()
        )

    assert (
        count_by_stratum(sample_pdf).to_dict()
        == np.ceil(count_by_stratum(purchases_pdf) / 100).to_dict()
    )
    assert sample_pdf.weight.sum() == pytest.approx(len(purchases_pdf))
    for time_format in ("%Y-%m", "%H"):
        population_shares = purchases_pdf.purchase_date.dt.strftime(
            time_format
        ).value_counts() / len(purchases_pdf)
        sample_shares = sample_pdf.weight.groupby(
            sample_pdf.purchase_date.dt.strftime(time_format)
        ).sum() / len(purchases_pdf)
        assert sample_shares.sub(population_shares, fill_value=0).abs().max() < 0.04
