"""Query tests against hand-computed results for small synthetic datasets, mostly covering boundary conditions."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.builders import to_datetime, purchase, write_tables
from tests.comparison import assert_same_rows, collect_rows
from tillsight.queries import discover_queries

QUERIES = discover_queries()
JAN, FEB, MAR, APR = (dt.date(2024, month, 1) for month in (1, 2, 3, 4))
UNKNOWN = "Unknown category"


def day(offset: int) -> dt.datetime:
    """Return noon on the date ``offset`` days after 2024-01-01."""
    return to_datetime("2024-01-01 12:00") + dt.timedelta(days=offset)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(
        name: str, purchases: list[tuple], merchants: tuple = ()
    ) -> list[tuple]:
        return collect_rows(
            QUERIES[name](
                spark, write_tables(tmp_path, purchases=purchases, merchants=merchants)
            )
        )

    return run_query


class TestInstallments:
    def test_windows_before_and_after_first_plan_span_ninety_days(self, run):
        cash_by_day = {9: 1, 10: 2, 99: 4, 100: 8, 189: 16, 190: 32}
        rows = [
            purchase("a", amount, day(offset)) for offset, amount in cash_by_day.items()
        ]
        rows += [
            purchase("a", 100, day(offset), installments=2)
            for offset in (100, 189, 190)
        ]
        for merchant, first_sale, first_plan in [
            ("just", 11, 101),
            ("young", 11, 100),
            ("late", 0, 102),
        ]:
            rows += [
                purchase(merchant, 0, day(first_sale)),
                purchase(merchant, 5, day(first_plan), installments=999),
            ]
        expected = [
            ("a", day(100).date(), 6, 24, 200, 4.0),
            ("just", day(101).date(), 0, 0, 5, None),
        ]
        assert_same_rows(run("installment_cannibalization", rows), expected)

    def test_last_payment_includes_remainder_for_sales_and_refunds(self, run):
        rows = [
            purchase("a", 1, "2024-01-31", installments=3),
            purchase("b", "-0.05", "2024-02-29", installments=2),
        ]
        rows += [purchase("a", installments=count) for count in (1, 61)]
        cents = [
            ("a", JAN, 33, 67),
            ("a", FEB, 33, 34),
            ("a", MAR, 34, 0),
            ("b", FEB, -2, -3),
            ("b", MAR, -3, 0),
        ]
        expected = [
            (merchant, month, 1, Decimal(due) / 100, Decimal(balance) / 100)
            for merchant, month, due, balance in cents
        ]
        assert_same_rows(run("installment_cash_schedule", rows), expected)

    def test_default_rate_compounds_monthly(self, run):
        rows = [
            purchase(amount=1000, category=None, installments=count)
            for count in (1, 2, 2, 61)
        ]
        assert_same_rows(
            run("installment_monthly_default", rows),
            [(UNKNOWN, 2, 2, 2000, 0.405559, 405.559, 94.441)],
        )

    def test_only_low_margin_high_default_principal_scenario_is_rejected(self, run):
        actual = run(
            "installment_scenarios",
            [purchase(amount=1000, installments=2), purchase(city=2)],
        )
        assert len(actual) == 18
        assert_same_rows(
            [row for row in actual if not row[-1]],
            [(1, 150, 400, "principal", 1000, 200.0, -50.0, False)],
        )
        assert_same_rows(
            [row[5:7] for row in actual if row[1:4] == (250, 229, "profit")],
            [(28.625, 221.375)],
        )

    def test_ticket_gap_requires_two_sales_per_payment_type(self, run):
        sales = {1: ([10, 16], [1, 9]), 2: ([5, 5], [3, 3]), 3: ([5], [1, 2])}
        rows = [
            purchase(amount=x, city=city, installments=2)
            for city, (plans, _) in sales.items()
            for x in plans
        ]
        rows += [
            purchase(amount=x, city=city, installments=None)
            for city, (_, cash) in sales.items()
            for x in cash
        ]
        expected = [
            (1, "A", 2, 2, 13.0, 5.0, 5.0, 1.6),
            (2, "A", 2, 2, 5.0, 3.0, 0.0, None),
        ]
        assert_same_rows(run("installment_ticket_gap", rows), expected)

    def test_profit_and_share_when_refund_offsets_all_revenue(self, run):
        rows = [
            purchase(amount=800, installments=2),
            purchase(amount=-800, installments=None),
        ]
        rows += [purchase(amount=None)] * 14
        assert_same_rows(
            run("merchant_installment_profit", rows),
            [("m1", 0, 800, 0.0, 22.9, -22.9, None)],
        )
        shares = [
            ("With Installments", 1, 6.3, 200.0, 11.45),
            ("Without Installments", 15, 93.8, -200.0, 0.0),
        ]
        assert_same_rows(run("installment_share", rows), shares)


class TestTrends:
    def test_spike_requires_fourteen_trading_days_and_over_three_times_baseline(
        self, run
    ):
        rows = [purchase(amount=999, time=day(-1), city=city) for city in (1, 2, 3)]
        for city, trading_days, amount in [(1, 14, "30.01"), (2, 14, 30), (3, 13, 500)]:
            rows += [
                purchase(amount=20, time=day(2 * n), city=city)
                for n in range(trading_days)
            ]
            rows.append(purchase(amount=amount, time=day(28), city=city))
        assert_same_rows(
            run("daily_revenue_spikes", rows),
            [(1, day(28).date(), 1, Decimal("30.01"), 10.0, 3.001)],
        )

    def test_leap_year_has_extra_off_season_day(self, run):
        sales = {
            "2023-09-30 23:59": 273,
            "2023-10-01": 184,
            "2024-02-29": 274,
            "2024-12-31": 92,
            "2025-01-01": 5,
        }
        expected = [
            (1, "A", 2023, 184, 273, 2.0),
            (1, "A", 2024, 92, 274, 1.0),
            (1, "A", 2025, None, 5, None),
        ]
        assert_same_rows(
            run(
                "holiday_season_lift",
                [purchase("m", x, time) for time, x in sales.items()],
            ),
            expected,
        )

    def test_growth_across_month_without_sales(self, run):
        sales = [
            (100, "2024-01-05"),
            (60, "2024-02-01"),
            (90, "2024-02-29"),
            (40, "2024-04-01"),
            (300, "2025-01-31"),
        ]
        rows = [purchase("m", *sale) for sale in sales]
        growth = sorted(row[1:] for row in run("city_growth", rows))
        first_months = [
            (JAN, 100, 100, None),
            (FEB, 150, 250, 0.5),
            (MAR, 0, 250, -1.0),
            (APR, 40, 190, None),
        ]
        assert [row[:4] for row in growth[:4]] == first_months
        assert growth[12:] == [(dt.date(2025, 1, 1), 300, 300, None, 2.0)]
        assert_same_rows(
            run("growth_volume_price_split", rows),
            [("A", FEB, 2, 150, 50, 100.0, -50.0)],
        )


class TestQuality:
    def test_duplicate_detection_and_column_profiles_use_raw_values(self, run):
        rows = [
            purchase(None, 7, category=None, received=f"2024-02-0{n}")
            for n in (3, 1, 2)
        ]
        rows += [purchase(None, 7, category=category) for category in (UNKNOWN, "")]
        duplicate_group = (
            *rows[0][:7],
            3,
            to_datetime("2024-02-01"),
            to_datetime("2024-02-03"),
            14,
        )
        assert_same_rows(run("repeated_purchases", rows), [duplicate_group])
        profile = run("purchase_column_profile", rows)
        assert len(profile) == 7 and {
            ("merchant_id", 5, 5, 0, 0),
            ("category", 5, 3, 2, 1),
        } <= set(profile)

    def test_empty_null_and_shared_names_and_near_match_ids(self, run):
        merchants = [("a", ""), ("a", "Zed"), ("b", ""), ("c", None), ("D ", "Dee")]
        rows = [
            purchase(*sale)
            for sale in [
                ("a", 10),
                ("a", 20),
                ("b", 60),
                ("c", None),
                ("d", 4),
                (None, 1),
            ]
        ]
        statuses = [
            ("named", 2, 3, 90),
            ("unnamed", 1, 1, None),
            ("unlisted", 1, 1, 4),
            ("unused", 1, 0, None),
        ]
        assert_same_rows(
            run("merchant_lookup_coverage", rows, merchants),
            [*statuses, ("no_id", 0, 1, 1)],
        )
        assert_same_rows(
            run("shared_merchant_names", rows, merchants),
            [("", 2, 3, 30.0, 15.0, 60.0)],
        )
        assert_same_rows(
            run("merchant_id_near_misses", rows, merchants), [("d", "D ", "Dee", 1, 4)]
        )

    def test_report_reconciliation_detects_dropped_null_cities_and_rounding_loss(
        self, run
    ):
        actual = run(
            "report_totals_check",
            [purchase(amount="0.5"), purchase(amount="2.5", city=None, category="B")],
        )
        expected = {
            ("q5_cities_analysis", 1, 1, 0, 1, 3),
            ("q5_recommended_categories", 2, 2, 2, 0, 1),
        }
        assert len(actual) == 5 and expected | {
            ("q5_seasonality", 1, 2, 3, 0, 0)
        } <= set(actual)

    def test_purchase_received_exactly_at_next_month_start_is_late(self, run):
        rows = [
            purchase("a", 30, received="2024-01-31 23:59"),
            purchase("b", 50, received="2024-02-01"),
        ]
        rank_changes = [(JAN, 1, "a", 1, 2, 30, 30), (JAN, 1, "b", None, 1, None, 50)]
        assert_same_rows(run("top_merchants_run_diff", rows), rank_changes)
        completeness = [
            (JAN, 0, 1, 30, 0.5, 0.375),
            *((JAN, days, 2, 80, 1.0, 1.0) for days in (1, 7, 30)),
        ]
        assert_same_rows(run("month_completeness", rows), completeness)

    def test_midnight_timestamps_and_city_state_conflicts(self, run):
        sales = [
            (50, "2024-01-01", 2),
            (1, "2024-01-01 00:00:01", 1),
            (9, "2024-01-01 09:00", None),
        ]
        rows = [
            purchase("m", amount, time, state=state) for amount, time, state in sales
        ]
        assert_same_rows(run("midnight_stamp_bias", rows), [("A", 2, 1, 51, 1, 1, 2)])
        assert_same_rows(run("city_state_conflicts", rows), [(1, 2, 1, 1, 50, 0.5)])


class TestMarkets:
    ROWS = (
        purchase("a", 10, "2024-01-01 23:00", category="B"),
        purchase("b", 30, "2024-01-02 08:00", category="B"),
        purchase("a", 40, "2024-02-01 02:00", installments=2),
        purchase(None, 100, "2024-03-01 12:00", city=2),
    )

    def test_entry_plan_and_recommendations(self, run):
        plans = [
            (1, 80, 2, "B", JAN, 23, 80, 8.855),
            (2, 100, 1, "A", MAR, 3, 100, 0.0),
        ]
        assert_same_rows(run("market_entry_plan", self.ROWS), plans)
        cities = [
            ("city", 1, 2, "A", 100, 1, 100.0),
            ("city", 2, 1, "B", 80, 3, 80 / 3),
        ]
        categories = [
            ("category", 1, None, "A", 140, 2, 70.0),
            ("category", 2, None, "B", 40, 2, 20.0),
        ]
        assert_same_rows(run("market_recommendations", self.ROWS), cities + categories)

    def test_lift_and_association_include_zero_count_cell(self, run):
        first_city = [(1, "A", 1, 1 / 3, 0.5, 2 / 3), (1, "B", 2, 2 / 3, 0.5, 4 / 3)]
        second_city = [(2, "A", 1, 1.0, 0.5, 2.0), (2, "B", 0, 0.0, 0.5, 0.0)]
        assert_same_rows(run("city_category_lift", self.ROWS), first_city + second_city)
        assert_same_rows(
            run("city_category_association", self.ROWS), [(4, 2, 2, 4 / 3, 3**-0.5)]
        )

    def test_subtotals_count_distinct_merchants_per_level(self, run):
        actual = run("sales_subtotals", self.ROWS)
        expected = {
            ("total", *[None] * 4, 4, 2, 180, 45.0),
            ("state,city", 1, 2, None, None, 1, 0, 100, 100.0),
        }
        assert expected <= set(actual) and sum(row[5] for row in actual) == 12 * 4

    def test_top_five_share_counts_only_five_merchants_on_tie(self, run):
        rows = [
            purchase("big", 50),
            *(purchase(name, 10) for name in "abcde"),
            purchase("refund", -5),
        ]
        assert_same_rows(
            run("city_competition", rows), [(1, "A", 6, 100, 100 / 6, 0.9, 0.3)]
        )

    def test_profiles_and_cohorts(self, run):
        rows = [*self.ROWS, purchase("c", None, "2024-03-31", city=None)]
        profiles = [
            ("a", "Ay", 2, 50, 1, 1, "A", "B", False),
            ("b", "b", 1, 30, 1, 1, "B", "B", True),
        ]
        null_city_profile = ("c", "c", 1, None, 0, None, "A", None, None)
        assert_same_rows(
            run("merchant_profiles", rows, [("a", "Ay")]),
            [*profiles, null_city_profile],
        )
        cohorts = [
            (JAN, 0, 2, 2, 1.0, 40),
            (JAN, 1, 2, 1, 0.5, 40),
            (JAN, 2, 2, 0, 0.0, 0),
            (MAR, 0, 1, 1, 1.0, 0),
        ]
        assert_same_rows(run("new_merchant_cohorts", rows), cohorts)

    def test_streak_spans_year_boundary_and_ends_at_rank_six(self, run):
        rows = [
            purchase("z", time=f"{month}-01")
            for month in ("2023-12", "2024-01", "2024-02", "2024-03")
        ]
        rows += [purchase(name, time="2024-02-01") for name in "abcde"]
        streaks = [
            row[2:] for row in run("top_merchant_streaks", rows) if row[1] == "z"
        ]
        assert_same_rows(
            streaks, [(dt.date(2023, 12, 1), JAN, 2, 1, 20), (MAR, MAR, 1, 1, 10)]
        )
