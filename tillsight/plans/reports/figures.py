"""Typed, unrounded metrics for the nine standard reports.

Every function takes ``sales``: totals (see ``operators.totals``) that include its grouping dimensions. The input can
be individual purchases from ``as_sales`` or any rollup of them, so the same code supports ad hoc queries, runs that
share scans across reports, and materialized rollups. Merchant names are joined after aggregation.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, first, try_divide, when

from tillsight.functions.dates import hour_label, month_label
from tillsight.functions.labels import category_match_label, installment_type
from tillsight.functions.numbers import margin_percent
from tillsight.functions.profit import DEFAULT_PROFIT_MODEL, ProfitModel
from tillsight.operators.ranking import (
    build_ranking_order,
    best_per_group,
    top_k,
    top_n_per_group,
    with_most_frequent_value,
)
from tillsight.operators.totals import merge_totals
from tillsight.plans.cleaning.directory import with_merchant_name
from tillsight.plans.cleaning.purchases import filter_not_null


def monthly_leaders(sales: DataFrame, places: int = 5) -> DataFrame:
    """Return the top merchant ids by revenue for each month and city, ranked in ``revenue_rank``."""
    group_keys = ["month_start", "city_id"]
    totals = merge_totals(sales, *group_keys, "merchant_id")
    return top_n_per_group(
        totals,
        group_keys,
        build_ranking_order("revenue", "merchant_id"),
        places,
        rank="revenue_rank",
    )


def top_merchants(sales: DataFrame, merchants: DataFrame, places: int = 5) -> DataFrame:
    """Return ``monthly_leaders`` with names and month labels. Merchants with the same name remain separate rows."""
    ranked_merchants = with_merchant_name(monthly_leaders(sales, places), merchants)
    return ranked_merchants.withColumn("month_year", month_label("month_start")).drop(
        "priced"
    )


def average_by_state(
    sales: DataFrame, merchants: DataFrame, pool_namesakes: bool = True
) -> DataFrame:
    """Return the average ticket by merchant name and state, or by id and state if ``pool_namesakes`` is false."""
    totals = with_merchant_name(
        merge_totals(sales, "merchant_id", "state_id"), merchants
    )
    return _with_average_ticket(
        merge_totals(totals, "merchant_name", "state_id") if pool_namesakes else totals
    )


def top_hours(sales: DataFrame, places: int = 3) -> DataFrame:
    """Return the top hours of the day by revenue for each category. Undated purchases are ranked as a null hour."""
    totals = merge_totals(sales, "category", "hour")
    ranked_hours = top_n_per_group(
        totals,
        ["category"],
        build_ranking_order("revenue", "hour"),
        places,
        rank="revenue_rank",
    )
    return ranked_hours.withColumn("hour_label", hour_label("hour")).drop("priced")


def busiest_merchants(sales: DataFrame, places: int = 20) -> DataFrame:
    """Return the top merchant ids by transaction count. Purchases with a null id are ranked as one merchant."""
    counts = merge_totals(sales, "merchant_id").select("merchant_id", "transactions")
    return top_k(counts, build_ranking_order("transactions", "merchant_id"), places)


def category_fit(
    sales: DataFrame, places: int = 20, rank_missing_id: bool = True
) -> DataFrame:
    """Compare the most frequent category of each of the busiest merchants with that of its top city.

    A null merchant id, or a merchant whose top city is null, counts toward ``places`` but produces no row.
    If ``rank_missing_id`` is false, null ids are excluded before ranking.
    """
    eligible_sales = sales if rank_missing_id else filter_not_null(sales, "merchant_id")
    busiest_ids = busiest_merchants(eligible_sales, places).select(
        col("merchant_id").alias("busy_id")
    )
    # Group all other merchants under a null id, leaving at most (places + 1) rows per city and category.
    tagged_sales = sales.join(
        broadcast(busiest_ids), col("merchant_id") == col("busy_id"), "left"
    )
    totals = merge_totals(
        tagged_sales, col("busy_id").alias("merchant_id"), "city_id", "category"
    )

    totals = with_most_frequent_value(totals, "city_id", "category", "city_category")
    totals = with_most_frequent_value(totals, "merchant_id", "category", "top_category")
    totals = totals.withColumns(
        {
            "top_city_transactions": F.sum("transactions").over(
                Window.partitionBy("merchant_id", "city_id")
            ),
            "transactions": F.sum("transactions").over(
                Window.partitionBy("merchant_id")
            ),
        }
    )
    top_city_rows = best_per_group(
        totals, ["merchant_id"], build_ranking_order("top_city_transactions", "city_id")
    )
    return filter_not_null(top_city_rows, "merchant_id", "city_id").select(
        "merchant_id",
        "transactions",
        col("city_id").alias("top_city"),
        "top_city_transactions",
        "top_category",
        "top_category_transactions",
        "city_category",
        "city_category_transactions",
        category_match_label("top_category", "city_category").alias("match_label"),
    )


def city_summary(sales: DataFrame) -> DataFrame:
    """Return each city's revenue, transactions, average ticket and top category by transaction count."""
    totals = merge_totals(filter_not_null(sales, "city_id"), "city_id", "category")
    city_window = Window.partitionBy("city_id").orderBy(
        *build_ranking_order("transactions", "category")
    )
    top_category_cols = {
        "top_category": first("category").over(city_window),
        "top_category_transactions": first("transactions").over(city_window),
        "top_category_revenue": first("revenue").over(city_window),
    }
    return _with_average_ticket(
        merge_totals(
            totals.withColumns(top_category_cols), "city_id", *top_category_cols
        )
    )


def category_summary(sales: DataFrame) -> DataFrame:
    """Return revenue, transactions and average ticket by category."""
    return _with_average_ticket(merge_totals(sales, "category"))


def month_summary(sales: DataFrame) -> DataFrame:
    """Return revenue, transactions and average ticket by month. Undated purchases are grouped under a null month."""
    return _with_average_ticket(merge_totals(sales, "month_start")).withColumn(
        "month_year", month_label("month_start")
    )


def hour_summary(sales: DataFrame) -> DataFrame:
    """Return revenue, transactions and average ticket for each hour of the day that has purchases."""
    return _with_average_ticket(merge_totals(sales, "hour"))


def installment_summary(
    sales: DataFrame, rates: ProfitModel = DEFAULT_PROFIT_MODEL
) -> DataFrame:
    """Return sales and profit with and without installments, accounting for expected default losses."""
    revenue_at_risk = when(col("in_installments"), col("revenue")).otherwise(0)
    return (
        _with_average_ticket(merge_totals(sales, "in_installments"))
        .withColumns(
            {
                "installment_type": installment_type("in_installments"),
                **rates.figures("revenue", revenue_at_risk),
            }
        )
        .withColumn("margin_pct", margin_percent("net_profit", "revenue"))
    )


def _with_average_ticket(totals: DataFrame) -> DataFrame:
    # Decimal amounts use decimal division, so an average ending in exactly .5 rounds deterministically.
    return totals.withColumn("avg_ticket", try_divide("revenue", "priced")).drop(
        "priced"
    )
