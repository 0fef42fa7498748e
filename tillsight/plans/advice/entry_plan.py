"""Combined market entry recommendations for a new merchant, computed per city rather than market-wide."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from tillsight.functions.numbers import to_money, to_money_or_zero, sum_where
from tillsight.functions.profit import DEFAULT_PROFIT_MODEL, ProfitModel
from tillsight.operators.day_windows import find_top_revenue_windows
from tillsight.operators.ranking import (
    build_ranking_order,
    best_per_group,
    get_most_frequent_value,
)
from tillsight.operators.totals import merge_totals
from tillsight.plans.cleaning.purchases import as_sales
from tillsight.sources.scratch import materialize
from tillsight.sources.tables import read_purchases


def market_entry_plan(
    purchases: DataFrame,
    hours_open: int = 10,
    rates: ProfitModel = DEFAULT_PROFIT_MODEL,
) -> DataFrame:
    """Return one row per city with its revenue, rank, top category, peak month, opening hour and installment profit.

    The top category is the most frequent one, while the peak month and the window of ``hours_open`` hours are chosen by
    revenue. Purchases are scanned once into a materialized aggregate from which all results are derived.
    """
    sales = as_sales(purchases, "city_id", "purchase_date", "purchase_amount")
    totals = materialize(
        merge_totals(
            sales, "city_id", "month_start", "hour", "category", "in_installments"
        )
    )
    keys = ["city_id"]

    installment_revenue = to_money_or_zero(sum_where("in_installments", "revenue"))
    city_metrics = totals.groupBy(*keys).agg(
        to_money(F.sum("revenue")).alias("revenue"),
        rates.figures(installment_revenue, installment_revenue)["net_profit"].alias(
            "installment_net_profit"
        ),
    )
    top_category = get_most_frequent_value(totals, keys, "category")
    peak_month = best_per_group(
        merge_totals(totals, *keys, "month_start"),
        keys,
        build_ranking_order("revenue", "month_start"),
    )
    peak_hours = find_top_revenue_windows(
        merge_totals(totals, *keys, "hour"), keys, [hours_open]
    )

    # The unpartitioned window is safe because its input has only one row per city.
    rank = row_number().over(Window.orderBy(*build_ranking_order("revenue", "city_id")))
    return (
        city_metrics.join(
            top_category.select(*keys, col("category").alias("top_category")), keys
        )
        .join(peak_month.select(*keys, col("month_start").alias("peak_month")), keys)
        .join(
            peak_hours.select(
                *keys, "open_hour", col("revenue").alias("window_revenue")
            ),
            keys,
        )
        .select(
            *keys,
            "revenue",
            rank.alias("revenue_rank"),
            "top_category",
            "peak_month",
            "open_hour",
            "window_revenue",
            "installment_net_profit",
        )
    )


def query_market_entry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the market entry plan for every city, assuming a ten-hour business day."""
    return market_entry_plan(read_purchases(spark, data_dir))
