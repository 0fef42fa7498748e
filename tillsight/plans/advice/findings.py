"""The key finding of each standard report, computed from that report's metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    when,
)

from tillsight.functions.dates import HOURS_PER_DAY
from tillsight.functions.numbers import (
    exact_percent,
    margin_percent,
    to_money,
    to_money_or_zero,
    ratio,
    sum_where,
)
from tillsight.functions.profit import DEFAULT_PROFIT_MODEL, ProfitModel
from tillsight.operators.ranking import build_ranking_order, top_n_per_group
from tillsight.operators.totals import merge_totals
from tillsight.plans.cleaning.purchases import as_sales
from tillsight.plans.reports import figures
from tillsight.sources.scratch import materialize
from tillsight.sources.tables import read_purchases

# Opening and closing hours of a long day, a medium day and a single shift.
CANDIDATE_HOURS = ((8, 22), (9, 21), (10, 20))


def compute_category_match_rate(purchases: DataFrame, places: int = 20) -> DataFrame:
    """Return one row counting how many of the ``places`` busiest merchants share their main city's top category."""
    counts = figures.category_fit(as_sales(purchases), places).agg(
        count("*").alias("merchants"),
        count_if(col("top_category") == col("city_category")).alias("matching"),
    )
    return counts.withColumn("match_pct", exact_percent("matching", "merchants"))


def market_recommendations(
    purchases: DataFrame, num_cities: int = 3, num_categories: int = 2
) -> DataFrame:
    """Return the top cities and top categories by revenue, including each city's most frequent category."""
    totals = materialize(merge_totals(as_sales(purchases), "city_id", "category"))
    by_city = figures.city_summary(totals).withColumns(
        {"dimension": lit("city"), "category": col("top_category")}
    )
    by_category = figures.category_summary(totals).withColumn(
        "dimension", lit("category")
    )
    ranked = top_n_per_group(
        by_city.unionByName(by_category, allowMissingColumns=True),
        ["dimension"],
        build_ranking_order("revenue", "city_id", "category"),
        max(num_cities, num_categories),
        rank="revenue_rank",
    )
    max_rank = when(col("dimension") == "city", num_cities).otherwise(num_categories)
    return ranked.filter(col("revenue_rank") <= max_rank).select(
        "dimension",
        "revenue_rank",
        "city_id",
        "category",
        "revenue",
        "transactions",
        col("avg_ticket").cast("double"),
    )


def seasonal_uplift(purchases: DataFrame) -> DataFrame:
    """Rank months by revenue, with the percentage uplift over the minimum monthly revenue if that is positive."""
    monthly_totals = figures.month_summary(
        as_sales(purchases, "purchase_date", "purchase_amount")
    )
    # The unpartitioned windows are safe because their input has only one row per month.
    rank_window = Window.orderBy(*build_ranking_order("revenue", "month_start"))
    global_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank = row_number().over(rank_window)
    min_revenue = F.min("revenue").over(global_window)
    return monthly_totals.select(
        "month_start",
        "revenue",
        rank.alias("revenue_rank"),
        (rank == 1).alias("is_peak"),
        (rank == count("*").over(global_window)).alias("is_slowest"),
        when(
            min_revenue > 0, exact_percent(col("revenue") - min_revenue, min_revenue)
        ).alias("pct_above_slowest"),
    )


def compute_operating_hours_coverage(
    purchases: DataFrame, windows: Sequence[tuple[int, int]] = CANDIDATE_HOURS
) -> DataFrame:
    """Compute revenue, share of total revenue and revenue per hour for each ``(open_hour, close_hour)`` window.

    The closing hour is exclusive. A window with ``close_hour <= open_hour`` wraps around midnight.
    """

    def build_coverage(open_hour: int, close_hour: int) -> Column:
        hours_open = (close_hour - open_hour) % HOURS_PER_DAY or HOURS_PER_DAY
        is_open = pmod(col("hour") - open_hour, HOURS_PER_DAY) < hours_open
        return struct(
            lit(open_hour).alias("open_hour"),
            lit(close_hour).alias("close_hour"),
            lit(hours_open).alias("hours_open"),
            to_money_or_zero(sum_where(is_open, "revenue")).alias("revenue"),
        )

    window_totals = figures.hour_summary(as_sales(purchases)).agg(
        array(*(build_coverage(*w) for w in windows)).alias("windows"),
        to_money(F.sum("revenue")).alias("total"),
    )
    return (
        window_totals.select(inline("windows"), "total")
        .withColumn("revenue_pct", exact_percent("revenue", "total"))
        .withColumn("revenue_per_hour", ratio("revenue", "hours_open"))
        .drop("total")
    )


def installment_share(
    purchases: DataFrame, rates: ProfitModel = DEFAULT_PROFIT_MODEL
) -> DataFrame:
    """Compute each installment type's share of transactions and the share of its gross profit lost to defaults."""
    global_window = Window.partitionBy()
    return figures.installment_summary(as_sales(purchases), rates).select(
        "installment_type",
        "transactions",
        exact_percent("transactions", F.sum("transactions").over(global_window)).alias(
            "transactions_pct"
        ),
        "gross_profit",
        margin_percent("default_loss", "gross_profit", decimals=2).alias("loss_pct"),
    )


def query_category_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of the twenty busiest merchants share their main city's top category."""
    return compute_category_match_rate(read_purchases(spark, data_dir))


def query_market_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three cities and top two categories by revenue."""
    return market_recommendations(read_purchases(spark, data_dir))


def query_seasonal_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank months by revenue and compare each with the lowest-revenue month."""
    return seasonal_uplift(read_purchases(spark, data_dir))


def query_operating_hours_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the revenue captured by operating hours of 8 to 22, 9 to 21 and 10 to 20."""
    return compute_operating_hours_coverage(read_purchases(spark, data_dir))


def query_installment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transaction share and the percentage of profit lost to defaults for each installment type."""
    return installment_share(read_purchases(spark, data_dir))
