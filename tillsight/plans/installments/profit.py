"""Merchant profitability and sensitivity analysis of the profit model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from tillsight.functions.numbers import to_money_or_zero, ratio, sum_where
from tillsight.functions.profit import DEFAULT_PROFIT_MODEL, ProfitModel
from tillsight.plans.cleaning.purchases import prepare_purchases
from tillsight.sources.tables import read_purchases

LOSS_BASES = ("profit", "principal")


def aggregate_profit(
    purchases: DataFrame, keys: Sequence[str], rates: ProfitModel = DEFAULT_PROFIT_MODEL
) -> DataFrame:
    """Aggregate ``prepare_purchases`` output by ``keys`` into revenue, installment revenue and modelled profit."""
    revenue_totals = purchases.groupBy(*keys).agg(
        F.sum("purchase_amount").alias("revenue"),
        to_money_or_zero(sum_where("in_installments")).alias("installment_revenue"),
    )
    return revenue_totals.withColumns(rates.figures("revenue", "installment_revenue"))


def merchant_installment_profit(
    purchases: DataFrame, rates: ProfitModel = DEFAULT_PROFIT_MODEL
) -> DataFrame:
    """Return each merchant's profit and net margin after expected installment defaults."""
    merchant_profit = aggregate_profit(
        prepare_purchases(purchases, "merchant_id", "purchase_amount"),
        ["merchant_id"],
        rates,
    )
    return merchant_profit.withColumn(
        "margin_pct", ratio(col("net_profit") * 100, "revenue")
    )


def installment_scenarios(
    purchases: DataFrame,
    margins_permille: Sequence[int] = (150, 250, 350),
    default_rates_permille: Sequence[int] = (100, 229, 400),
    unpaid_share: float = DEFAULT_PROFIT_MODEL.unpaid_share,
) -> DataFrame:
    """Evaluate each city's installment profitability for every combination of margin and default rate.

    Each combination is evaluated on two loss bases: a default loses the unpaid share of either the ``profit``, as in
    the standard reports, or the ``principal``.
    """
    installment_purchases = prepare_purchases(
        purchases, "city_id", "purchase_amount"
    ).filter("in_installments")
    scenarios = installment_purchases.groupBy("city_id").agg(
        F.sum("purchase_amount").alias("revenue")
    )
    param_grid = {
        "margin_permille": margins_permille,
        "default_permille": default_rates_permille,
        "loss_basis": LOSS_BASES,
    }
    for name, values in param_grid.items():
        scenarios = scenarios.withColumn(name, explode(lit(list(values))))

    revenue = col("revenue").cast("double")
    gross_profit = revenue * (col("margin_permille") / 1000)
    exposure = when(col("loss_basis") == "profit", gross_profit).otherwise(revenue)
    expected_loss = exposure * (col("default_permille") / 1000) * unpaid_share
    return scenarios.select(
        "city_id",
        *param_grid,
        "revenue",
        expected_loss.alias("default_loss"),
        (gross_profit - expected_loss).alias("net_profit"),
        (gross_profit > expected_loss).alias("accept"),
    )


def query_merchant_installment_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the impact of installment defaults on each merchant's margin."""
    return merchant_installment_profit(read_purchases(spark, data_dir))


def query_installment_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each city's installment profitability under 18 scenarios."""
    return installment_scenarios(read_purchases(spark, data_dir))
