"""Test each model for holdout performance, data leakage and correctness on data with known results."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, translate, when

from tests.builders import purchase, table
from tests.comparison import run_duckdb_query
from tillsight.functions.dates import start_of_day
from tillsight.models import (
    adoption,
    dropout,
    first_quarter,
    forecast,
    purchase_classes,
    seasonality,
    segments,
    suggestions,
    ticket_effects,
)
from tillsight.sources.tables import read_purchases

parametrize_datasets = pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
CUTOFF_DATE = purchase_classes.BACKTEST_CUTOFF


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def overwrite_from_cutoff(purchases, cutoff: dt.date, column: str, value):
    is_holdout = col("purchase_date") >= start_of_day(cutoff)
    return purchases.withColumn(column, when(is_holdout, value).otherwise(col(column)))


def assert_same_predictions(left_df, right_df, *columns: str) -> None:
    left_values, right_values = (
        np.sort(df.select(*columns).toPandas().to_numpy(), axis=0)
        for df in (left_df, right_df)
    )
    assert len(left_values) and np.isfinite(left_values).all()
    assert left_values == pytest.approx(right_values, rel=1e-6)


class TestCategory:
    def test_outperforms_majority_class_baseline(self, spark, medium_dir):
        result = purchase_classes.query_unknown_category_model(
            spark, medium_dir
        ).toPandas()
        expected_sql = "FROM purchases WHERE category IS NULL OR category IN ('A', 'B', 'C') AND year(purchase_date) >= 2025"
        assert len(result) == len(run_duckdb_query(expected_sql, medium_dir))
        assert (
            result.predicted_category.isin(["A", "B", "C"]).all()
            and result.confidence.between(1 / 3, 1).all()
        )
        holdout = result.dropna(subset="category")
        accuracy = (holdout.predicted_category == holdout.category).mean()
        assert accuracy > holdout.category.value_counts(normalize=True).max() + 0.1
        assert holdout.confidence.mean() == pytest.approx(accuracy, abs=0.05)

    def test_does_not_leak_holdout_labels(self, spark, awkward_dir):
        purchases = read_purchases(spark, awkward_dir)
        altered_df = overwrite_from_cutoff(
            purchases, CUTOFF_DATE, "category", translate("category", "ABC", "CCA")
        )
        results = (
            purchase_classes.predict_missing_categories(df, CUTOFF_DATE)
            for df in (purchases, altered_df)
        )
        assert_same_predictions(*results, "confidence")


class TestInstallmentPropensity:
    def test_meets_auc_and_calibration_thresholds(self, spark, medium_dir):
        result = purchase_classes.query_installment_propensity(
            spark, medium_dir
        ).toPandas()
        assert len(result) == len(
            run_duckdb_query(
                "FROM purchases WHERE purchase_date >= '2025-01-01'", medium_dir
            )
        )
        assert area_under_roc(result.probability, result.with_installments) > 0.7
        assert (
            1 / 1.5 < result.probability.mean() / result.with_installments.mean() < 1.5
        )

    def test_does_not_leak_holdout_labels(self, spark, awkward_dir):
        purchases = read_purchases(spark, awkward_dir)
        altered_df = overwrite_from_cutoff(purchases, CUTOFF_DATE, "installments", 12)
        results = (
            purchase_classes.predict_installment_propensity(df, CUTOFF_DATE)
            for df in (purchases, altered_df)
        )
        assert_same_predictions(*results, "probability")

    def test_broadcast_and_shuffle_joins_give_same_predictions(
        self, spark, request, awkward_dir
    ):
        broadcast_result = purchase_classes.query_installment_propensity(
            spark, awkward_dir
        )
        request.getfixturevalue("as_on_large_data")
        shuffle_result = purchase_classes.query_installment_propensity(
            spark, awkward_dir
        )
        assert_same_predictions(broadcast_result, shuffle_result, "probability")


class TestDropout:
    def test_ranks_churned_merchants_as_higher_risk(self, spark, medium_dir):
        result = (
            dropout.query_merchant_dropout_risk(spark, medium_dir)
            .toPandas()
            .sort_values("merchant_id")
        )
        expected = run_duckdb_query(
            """
            SELECT merchant_id, count(*) FILTER (day BETWEEN -90 AND -1) AS recent, NOT bool_or(day BETWEEN 0 AND 89)
            FROM (SELECT merchant_id, purchase_date::DATE - DATE '2024-12-01' AS day FROM purchases)
            WHERE merchant_id IS NOT NULL GROUP BY merchant_id HAVING recent > 0 ORDER BY merchant_id
            """,
            medium_dir,
        )
        assert (
            result.drop(columns="risk").to_numpy().tolist()
            == expected.to_numpy().tolist()
        )
        assert area_under_roc(result.risk, result.dropped_out) > 0.7

    def test_does_not_leak_future_data(self, spark, small_dir):
        purchases = read_purchases(spark, small_dir)
        cutoff = dropout.BACKTEST_CUTOFF
        altered_df = overwrite_from_cutoff(purchases, cutoff, "merchant_id", "other")
        assert_same_predictions(
            *(
                dropout.predict_merchant_churn(df, cutoff)
                for df in (purchases, altered_df)
            ),
            "risk",
        )


class TestForecast:
    def test_outperforms_naive_last_month_baseline(self, spark, medium_dir):
        result = forecast.query_city_revenue_forecast(spark, medium_dir).toPandas()
        sales_sql = "SELECT city_id, strftime(purchase_date, '%Y-%m') AS month, purchase_amount FROM purchases"
        sales = run_duckdb_query(sales_sql, medium_dir)
        revenue = sales.dropna().groupby(["city_id", "month"]).purchase_amount.sum()
        actual = np.array(
            [
                revenue.get((row.city_id, f"{row.month_start:%Y-%m}"), 0)
                for row in result.itertuples()
            ]
        )
        naive_forecast = np.array(
            [revenue.get((city, "2024-11"), 0) for city in result.city_id]
        )
        assert result.actual_revenue.astype(float).to_numpy() == pytest.approx(actual)
        assert (result.forecast_revenue - actual).abs().sum() < 0.8 * np.abs(
            naive_forecast - actual
        ).sum()

    def test_does_not_leak_future_data(self, spark, awkward_dir):
        purchases = read_purchases(spark, awkward_dir)
        cutoff = forecast.BACKTEST_CUTOFF
        altered_df = overwrite_from_cutoff(purchases, cutoff, "purchase_amount", 1)
        results = [
            forecast.forecast_city_revenue(df, cutoff) for df in (purchases, altered_df)
        ]
        assert_same_predictions(*results, "forecast_revenue")
        assert min(row.forecast_revenue for row in results[0].collect()) == 0

    def test_extrapolates_seasonality_and_growth(self, spark):
        rows = [
            purchase(
                "m",
                scale * (year - 2022) * (5 if month == 12 else 1),
                dt.datetime(year, month, 1),
                city=scale,
            )
            for scale in (1, 3)
            for year in (2023, 2024)
            for month in range(1, 13)
        ]
        result = forecast.forecast_city_revenue(
            table(spark, "purchases", rows), dt.date(2024, 12, 1), months=1
        )
        assert {
            row.city_id: row.forecast_revenue for row in result.collect()
        } == pytest.approx({1: 10, 3: 30})

    def test_uses_full_history_with_exponential_decay(self, spark):
        rows = [
            purchase(amount=1000, time=dt.datetime(2021 + n // 12, n % 12 + 1, 1))
            for n in range(47)
        ]
        rows.append(purchase(amount=10**6, time="2021-12-01", city=2))
        result = forecast.forecast_city_revenue(
            table(spark, "purchases", rows), dt.date(2024, 12, 1), months=1
        )
        active_forecast, inactive_forecast = (
            row.forecast_revenue for row in result.orderBy("city_id").collect()
        )
        assert inactive_forecast / active_forecast == pytest.approx(
            1000 * 0.85**36 / sum(0.85**n for n in range(1, 48)), rel=1e-3
        )


class TestNewMerchantRange:
    def test_trains_on_merchant_cohorts_of_any_age(self, spark):
        rows = [purchase(f"m{n}", 100 * n, "2020-05-01") for n in range(1, 11)] + [
            purchase("new", time="2024-06-01")
        ]
        cutoff = dt.date(2024, 6, 1)
        (row,) = first_quarter.predict_new_merchant_revenue_range(
            table(spark, "purchases", rows), cutoff, cutoff
        ).collect()
        assert (row.low, row.middle, row.high) == pytest.approx(
            (100, 500, 900), rel=1e-3
        )

    def test_prediction_interval_coverage_is_about_80_percent(self, spark, medium_dir):
        result = (
            first_quarter.query_new_merchant_revenue_range(spark, medium_dir)
            .toPandas()
            .sort_values("merchant_id")
        )
        expected = run_duckdb_query(
            """
            WITH counted AS (
                SELECT * REPLACE (coalesce(category, 'Unknown category') AS category) FROM purchases
                WHERE city_id IS NOT NULL AND purchase_date IS NOT NULL AND purchase_amount IS NOT NULL
            ), starts AS (
                SELECT DISTINCT ON (merchant_id) merchant_id, purchase_date::DATE AS day, city_id, category
                FROM counted ORDER BY purchase_date, city_id, category
            )
            SELECT merchant_id, starts.city_id, starts.category, sum(purchase_amount) AS revenue
            FROM starts JOIN counted USING (merchant_id)
            WHERE day BETWEEN '2024-06-01' AND '2024-11-30' AND purchase_date < day + 90
            GROUP BY ALL ORDER BY merchant_id
            """,
            medium_dir,
        )
        key_columns = ["merchant_id", "city_id", "category"]
        actual = result.actual_revenue.astype(float)
        assert (
            result[key_columns].to_numpy().tolist()
            == expected[key_columns].to_numpy().tolist()
        )
        assert actual.to_numpy() == pytest.approx(expected.revenue.to_numpy())
        assert result.middle.between(result.low, result.high).all()
        assert 0.65 < actual.between(result.low, result.high).mean() < 0.92
        assert 0.3 < (actual <= result.middle).mean() < 0.7

    def test_does_not_leak_future_data(self, spark, small_dir):
        purchases = read_purchases(spark, small_dir)
        cutoff = first_quarter.BACKTEST_CUTOFF
        altered_df = overwrite_from_cutoff(
            purchases, cutoff, "purchase_amount", col("purchase_amount") * 3
        )
        last_start = first_quarter.BACKTEST_LAST_START
        results = (
            first_quarter.predict_new_merchant_revenue_range(df, cutoff, last_start)
            for df in (purchases, altered_df)
        )
        assert_same_predictions(*results, "low", "middle", "high")

    def test_predicts_zero_range_without_history(self, spark):
        purchases = table(spark, "purchases", [purchase(time="2024-06-01")])
        (row,) = first_quarter.predict_new_merchant_revenue_range(
            purchases, dt.date(2024, 6, 1), dt.date(2024, 6, 1)
        ).collect()
        assert (row.actual_revenue, row.low, row.middle, row.high) == (10, 0, 0, 0)


class TestSuggestions:
    @parametrize_datasets
    def test_recommends_new_cities_and_outperforms_popularity_baseline(
        self, spark, request, data
    ):
        data_dir = request.getfixturevalue(data)
        merchant_cities_sql = "SELECT DISTINCT merchant_id, city_id, purchase_date < '2024-09-01' AS early FROM purchases"
        merchant_cities = run_duckdb_query(merchant_cities_sql, data_dir)
        history, holdout = (
            merchant_cities.dropna().query(f"early == {before_cutoff}")
            for before_cutoff in (True, False)
        )
        popular_cities = (
            history.groupby("city_id")
            .size()
            .sort_values(ascending=False, kind="stable")
            .index
        )
        holdout_by_merchant = holdout.groupby("merchant_id").city_id.agg(set)
        result = (
            suggestions.query_merchant_city_suggestions(spark, data_dir)
            .toPandas()
            .sort_values("suggestion_rank")
        )
        recommendations = dict(list(result.groupby("merchant_id")))

        baseline_hits = 0
        for merchant_id, existing_cities in (
            history.groupby("merchant_id").city_id.agg(set).items()
        ):
            candidates, holdout_cities = [
                city for city in popular_cities if city not in existing_cities
            ], holdout_by_merchant.get(merchant_id, set())
            rows = recommendations.pop(merchant_id, result.head(0))
            assert list(rows.suggestion_rank) == list(range(1, len(candidates[:5]) + 1))
            assert rows.city_id.is_unique and set(rows.city_id) <= set(candidates)
            assert list(rows.entered) == [
                city in holdout_cities for city in rows.city_id
            ]
            baseline_hits += bool(holdout_cities.intersection(candidates[:5]))
        assert not recommendations
        if data == "medium_dir":
            assert (
                result.groupby("merchant_id").entered.any().sum() > 1.5 * baseline_hits
            )

    def test_does_not_leak_future_data(self, spark, small_dir):
        purchases = read_purchases(spark, small_dir)
        cutoff = suggestions.BACKTEST_CUTOFF
        altered_df = overwrite_from_cutoff(purchases, cutoff, "city_id", 1).repartition(
            3
        )
        results = (
            suggestions.recommend_merchant_cities(df, cutoff)
            for df in (purchases, altered_df)
        )
        original_result, altered_result = (result.drop("entered") for result in results)
        assert sorted(original_result.collect()) == sorted(altered_result.collect())


class TestSegments:
    def test_clusters_explain_sufficient_variance(self, spark, medium_dir):
        sales = run_duckdb_query(
            "SELECT merchant_id, hour(purchase_date) AS hour FROM purchases", medium_dir
        )
        counts = pd.crosstab(sales.merchant_id, sales.hour).loc[
            lambda df: df.sum(axis=1) >= 20
        ]
        profiles = counts.div(counts.sum(axis=1), axis=0)
        result = segments.query_trading_hour_segments(spark, medium_dir).toPandas()
        result = result.set_index("merchant_id").sort_index()
        assert result.transactions.to_dict() == counts.sum(axis=1).to_dict()
        assert set(result.segment) == set(range(6))

        centroids = profiles.groupby(result.segment).mean().to_numpy()
        distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
        assert result.distance.to_numpy() == pytest.approx(
            distances[range(len(result)), result.segment]
        )
        assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
        assert (result.distance**2).sum() < 0.55 * (
            (profiles - profiles.mean()) ** 2
        ).to_numpy().sum()

    def test_identical_merchants_form_one_segment(self, spark):
        purchases = table(
            spark,
            "purchases",
            [purchase("a"), purchase("b")] * 20 + [purchase("small")] * 19,
        )
        assert sorted(segments.cluster_by_trading_hours(purchases).collect()) == [
            ("a", 20, 0, 0),
            ("b", 20, 0, 0),
        ]


class TestSeasonality:
    @parametrize_datasets
    def test_expected_counts_match_merchant_and_month_totals(
        self, spark, request, data
    ):
        data_dir = request.getfixturevalue(data)
        sales = run_duckdb_query(
            "SELECT merchant_id, date_trunc('month', purchase_date) AS month FROM purchases",
            data_dir,
        )
        counts = pd.crosstab(sales.merchant_id, sales.month).to_numpy()
        is_open = (counts.cumsum(axis=1) > 0) & (
            counts[:, ::-1].cumsum(axis=1)[:, ::-1] > 0
        )
        result = (
            seasonality.query_like_for_like_seasonality(spark, data_dir)
            .toPandas()
            .sort_values("month_start")
        )

        exposure = is_open * result.factor.to_numpy()
        expected = exposure * (counts.sum(axis=1) / exposure.sum(axis=1))[:, None]
        assert expected.sum(axis=0) == pytest.approx(counts.sum(axis=0))
        assert result.factor.mean() == pytest.approx(1)
        assert list(result.transactions) == list(counts.sum(axis=0))
        assert list(result.open_merchants) == list(is_open.sum(axis=0))

    def test_converges_when_one_small_merchant_links_high_volume_months(self):
        spans = seasonality.MonthSpans(np.array([0, 0, 1]), np.array([0, 1, 1]), 2)
        result = seasonality.fit_seasonal_factors(
            spans, np.array([10**7 + 1, 10**7 + 3]), np.array([10**7, 4, 10**7])
        )
        assert result == (pytest.approx([0.5, 1.5]), True)

    def test_recovers_known_factors_for_thousands_of_months(self):
        true_factors = np.random.default_rng(0).integers(1, 9, 3000)
        spans = seasonality.MonthSpans(np.arange(2990), np.arange(2990) + 10, 3000)
        result = seasonality.fit_seasonal_factors(
            spans,
            true_factors * spans.covering(np.ones(2990)),
            spans.within(true_factors),
        )
        assert result == (pytest.approx(true_factors / true_factors.mean()), True)

    def test_warns_and_returns_finite_factors_when_no_solution_exists(
        self, spark, caplog
    ):
        rows = [
            purchase(merchant_id, time=dt.datetime(2024, month, 1))
            for merchant_id, month in zip("aaba", (1, 1, 2, 3))
        ]
        factors = (
            seasonality.estimate_like_for_like_seasonality(
                table(spark, "purchases", rows)
            )
            .toPandas()
            .factor
        )
        assert np.isfinite(factors).all() and "no seasonal factors fit" in caplog.text


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_ticket_effects_match_ols_with_merchant_fixed_effects(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sales = run_duckdb_query(
        """
        SELECT merchant_id, ln(purchase_amount) AS y, category = 'B' AS category_b, category = 'C' AS category_c,
            coalesce(installments > 1, false) AS installments, isodow(purchase_date) > 5 AS weekend,
            month(purchase_date) > 9 AS holiday_season
        FROM purchases WHERE purchase_amount > 0 AND category IN ('A', 'B', 'C')
        """,
        data_dir,
    ).dropna()
    features = sales.iloc[:, 2:].astype(float)
    coefficients = np.linalg.lstsq(
        np.hstack([features, pd.get_dummies(sales.merchant_id)]), sales.y
    )[0]
    result = (
        ticket_effects.query_ticket_effects(spark, data_dir)
        .toPandas()
        .set_index("term")
    )
    assert result.coefficient.to_dict() == pytest.approx(
        dict(zip(features, coefficients))
    )
    assert result.transactions.to_dict() == features.sum().to_dict()


class TestAddedProfit:
    @staticmethod
    def market(spark, replaces_cash: bool):
        """Build purchases with a common growth trend.

        From July, a third of the merchants make one installment sale of 1,000 per month.
        """
        rng, rows = random.Random(0), []
        for merchant in range(150):
            for month in range(1, 13):
                timestamp = dt.datetime(2024, month, 5)
                has_installments = merchant % 3 == 0 and month >= 7
                cash_amount = (
                    2000
                    + 100 * month
                    + rng.randint(-50, 50)
                    + 1000 * (replaces_cash and not has_installments)
                )
                rows.append(purchase(f"m{merchant}", cash_amount, timestamp))
                rows.append(
                    purchase(
                        f"m{merchant}",
                        1000 * has_installments,
                        timestamp,
                        installments=1 + has_installments,
                    )
                )
        return table(
            spark,
            "purchases",
            [*rows, purchase(None), purchase(amount=None), purchase(time=None)],
        )

    @pytest.mark.parametrize(
        "replaces_cash, true_effect", [(False, 664.125), (True, -85.875)]
    )
    def test_distinguishes_incremental_from_cannibalised_sales(
        self, spark, replaces_cash, true_effect
    ):
        result = adoption.estimate_installment_profit_uplift(
            self.market(spark, replaces_cash)
        ).collect()
        assert {(row.grain, row.category) for row in result} == {
            ("total", None),
            ("category", "A"),
        }
        for row in result:
            assert (row.adopters, row.unmatched_adopters) == (50, 0)
            assert row.credited_profit == pytest.approx(664.125)
            assert row.added_profit == pytest.approx(
                true_effect, abs=3 * row.standard_error
            )
            # Six months of uniform noise in [-50, 50] at a 25% margin, with 50 adopters and 100 controls.
            assert row.standard_error == pytest.approx(
                0.25 * 29.2 * (6 * (1 / 50 + 1 / 100)) ** 0.5, rel=0.25
            )

    def test_adopter_without_control_is_reported_as_unmatched(self, spark):
        rows = [
            purchase(time=dt.datetime(2024, month, 1), installments=month // 3)
            for month in range(1, 13)
        ]
        result = adoption.estimate_installment_profit_uplift(
            table(spark, "purchases", rows)
        ).first()
        assert (result.adopters, result.unmatched_adopters, result.added_profit) == (
            0,
            1,
            None,
        )
