"""Estimate the profit uplift from offering installments.

The standard report attributes all profit on installment sales to installments, as if none of those buyers would
have paid cash. This estimate uses matched difference-in-differences instead: the change in an adopter's profit from
the months before its first installment sale to the months after, minus the change among similar merchants.

Merchants are matched in the month of adoption on their main category, pre-period size, and transaction count in
that month, since a first installment sale is most likely in a busy month. A control is a merchant that had not
adopted by then, even if it did later (Li, Propert and Rosenbaum, "Balanced risk set matching", 2001). Using only
never-adopters would select merchants that went on to sell little and bias the estimate upward.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnotnull,
    isnull,
    lit,
    log2,
    sqrt,
    struct,
    when,
)

from tillsight.functions.dates import month_number
from tillsight.functions.numbers import to_money_or_zero, ratio, sum_where
from tillsight.functions.profit import DEFAULT_PROFIT_MODEL, ProfitModel
from tillsight.operators.joins import broadcast_if_small
from tillsight.operators.summaries import collect_scalar
from tillsight.plans.cleaning.purchases import prepare_purchases
from tillsight.sources.scratch import materialize
from tillsight.sources.tables import read_purchases

_STRATUM_COLUMNS = ["month", "category", "size_class", "activity_class"]


def estimate_installment_profit_uplift(
    purchases: DataFrame,
    window_months: int = 3,
    rates: ProfitModel = DEFAULT_PROFIT_MODEL,
) -> DataFrame:
    """Estimate net profit uplift per merchant in the ``window_months`` after adoption, by category and in ``total``.

    Columns:
        grain, category: ``category`` rows group adopters by their main category in the month of adoption.
        adopters, unmatched_adopters: The number of matched adopters, and of those excluded for having no control.
        adopter_change, control_change: The mean change in net profit from the pre-period to the post-period.
        added_profit: Their difference, with a ``standard_error`` that accounts for the reuse of controls.
        added_profit_total: The uplift summed over all matched adopters.
        credited_profit: The mean post-period net profit on installment sales, as attributed by the standard report.
        prior_gap: Adopters' pre-period profit minus their controls'; a large gap weakens the comparison.
    """
    candidates = _get_adoption_candidates(purchases, window_months, rates)
    is_adopter = col("adopts")
    profit_change = col("profit_after") - col("profit_before")
    strata = candidates.groupBy(*_STRATUM_COLUMNS).agg(
        ratio(count_if(is_adopter), count_if(~is_adopter)).alias("control_weight"),
        avg(when(~is_adopter, profit_change)).alias("control_change"),
        avg(when(~is_adopter, col("profit_before"))).alias("control_before"),
    )
    is_matched = is_adopter & isnotnull("control_change")
    excess_change = profit_change - col("control_change")
    aggregations = {
        "adopters": count_if(is_matched),
        "unmatched_adopters": count_if(is_adopter & ~is_matched),
        "adopter_change": sum_where(is_matched, profit_change),
        "control_change": sum_where(is_matched, "control_change"),
        "credited_profit": sum_where(is_matched, "credited_after"),
        "prior_gap": sum_where(
            is_matched, col("profit_before") - col("control_before")
        ),
    }
    # A merchant's influence on the estimate, summed over its adoption month and every month in which it is a control.
    influence = F.sum(
        when(is_adopter, excess_change).otherwise(
            -col("control_weight") * excess_change
        )
    )
    merchant_totals = (
        candidates.join(broadcast_if_small(strata), _STRATUM_COLUMNS)
        .groupingSets(
            [["merchant_id", "category"], ["merchant_id"]], "merchant_id", "category"
        )
        .agg(
            influence.alias("influence"),
            *(expr.alias(name) for name, expr in aggregations.items()),
        )
    )
    category_totals = merchant_totals.groupBy("category").agg(
        *(F.sum(name).alias(name) for name in aggregations),
        F.sum(col("influence") ** 2).alias("squares"),
        F.sum(col("influence") * col("adopters")).alias("of_adopters"),
    )

    total_effect = col("adopter_change") - col("control_change")
    effect = ratio(total_effect, "adopters")
    squared_deviations = (
        col("squares") - 2 * effect * col("of_adopters") + effect**2 * col("adopters")
    )
    standard_error = when(
        col("adopters") > 1, ratio(sqrt(F.abs(squared_deviations)), "adopters")
    )
    return category_totals.filter(
        col("adopters") + col("unmatched_adopters") > 0
    ).select(
        when(isnull("category"), "total").otherwise("category").alias("grain"),
        "category",
        "adopters",
        "unmatched_adopters",
        ratio("adopter_change", "adopters").alias("adopter_change"),
        ratio("control_change", "adopters").alias("control_change"),
        effect.alias("added_profit"),
        standard_error.alias("standard_error"),
        total_effect.alias("added_profit_total"),
        ratio("credited_profit", "adopters").alias("credited_profit"),
        ratio("prior_gap", "adopters").alias("prior_gap"),
    )


def _get_adoption_candidates(
    purchases: DataFrame, window_months: int, rates: ProfitModel
) -> DataFrame:
    """Return the merchant-months with sales, no earlier adoption, and ``window_months`` of data on either side."""
    category_totals = (
        prepare_purchases(purchases, "merchant_id", "purchase_date", "purchase_amount")
        .groupBy("merchant_id", month_number("sales_day").alias("month"), "category")
        .agg(
            count("*").alias("transactions"),
            count_if("in_installments").alias("plans"),
            F.sum("purchase_amount").alias("revenue"),
            sum_where("in_installments").alias("on_credit"),
        )
    )
    installment_revenue = to_money_or_zero(F.sum("on_credit"))
    monthly_totals = (
        category_totals.repartition("merchant_id")
        .groupBy("merchant_id", "month")
        .agg(
            F.min(struct(-col("transactions"), "category"))
            .getField("category")
            .alias("category"),
            F.sum("transactions").alias("transactions"),
            F.sum("plans").alias("plans"),
            rates.figures(F.sum("revenue"), installment_revenue)["net_profit"].alias(
                "profit"
            ),
            rates.figures(installment_revenue, installment_revenue)["net_profit"].alias(
                "credited"
            ),
        )
    )

    merchant_window = Window.partitionBy("merchant_id").orderBy("month")

    def window_sum(measure: str, start: int, end: int) -> Column:
        return coalesce(
            F.sum(measure).over(merchant_window.rangeBetween(start, end)), lit(0)
        )

    merchant_months = materialize(
        monthly_totals.select(
            "merchant_id",
            "month",
            "category",
            floor(log2(window_sum("transactions", -window_months, -1) + 1)).alias(
                "size_class"
            ),
            floor(log2("transactions")).alias("activity_class"),
            (col("plans") > 0).alias("adopts"),
            window_sum("profit", -window_months, -1).alias("profit_before"),
            window_sum("profit", 1, window_months).alias("profit_after"),
            window_sum("credited", 1, window_months).alias("credited_after"),
            window_sum("plans", Window.unboundedPreceding, -1).alias("earlier_plans"),
            (col("month") - F.min("month").over(merchant_window)).alias("age"),
        )
    )
    last_month = lit(collect_scalar(merchant_months, F.max("month"))).cast("int")
    return merchant_months.filter(
        (col("earlier_plans") == 0)
        & (col("age") >= window_months)
        & (col("month") <= last_month - window_months)
    )


def query_installment_added_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the profit uplift in the three months after adopting installments."""
    return estimate_installment_profit_uplift(read_purchases(spark, data_dir))
