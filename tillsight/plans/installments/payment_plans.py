"""Monthly payment schedules and default risk for installment plans."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    col,
    count,
    explode,
    lit,
    sequence,
    when,
)

from tillsight.functions.numbers import to_money
from tillsight.functions.profit import DEFAULT_PROFIT_MODEL, ProfitModel
from tillsight.operators.totals import aggregate_sales
from tillsight.plans.cleaning.purchases import prepare_purchases
from tillsight.sources.tables import read_purchases

# Higher installment counts, such as 999, are sentinel values.
MAX_INSTALLMENTS = 60


def installment_cash_schedule(purchases: DataFrame) -> DataFrame:
    """Return the payments due and remaining balance per merchant and month, including future months.

    A plan starts in the purchase month. Payments are equal and truncated to whole cents, with the remainder added to
    the final payment. Plans with the same start month and term are aggregated before being exploded into monthly rows.
    """
    cents = (col("purchase_amount") * 100).cast("decimal(20,0)")
    regular_payment = to_money(call_function("div", cents, col("installments"))) / 100
    plan_totals = (
        _filter_valid_plans(
            prepare_purchases(
                purchases, "merchant_id", "purchase_date", "purchase_amount"
            )
        )
        .groupBy("merchant_id", "month_start", "installments")
        .agg(
            count("*").alias("plans"),
            to_money(F.sum("purchase_amount")).alias("sold"),
            to_money(F.sum(to_money(regular_payment))).alias("regular"),
        )
    )

    payment_index = col("step")
    last_index = col("installments").cast("int") - 1
    amount_due = when(payment_index < last_index, col("regular")).otherwise(
        to_money(col("sold") - col("regular") * last_index)
    )
    monthly_schedule = (
        plan_totals.repartition("merchant_id")
        .withColumn("step", explode(sequence(lit(0), last_index)))
        .groupBy(
            "merchant_id", add_months("month_start", payment_index).alias("month_start")
        )
        .agg(
            F.sum("plans").alias("payments"),
            to_money(F.sum(amount_due)).alias("amount_due"),
            to_money(F.sum(when(payment_index == 0, col("sold")).otherwise(0))).alias(
                "sold"
            ),
        )
    )
    balance = F.sum(col("sold") - col("amount_due")).over(
        Window.partitionBy("merchant_id").orderBy("month_start")
    )
    return monthly_schedule.withColumn("open_balance", to_money(balance)).drop("sold")


def installment_monthly_default(
    purchases: DataFrame, rates: ProfitModel = DEFAULT_PROFIT_MODEL
) -> DataFrame:
    """Return profit per category and plan term, with the default rate compounded monthly and losses on principal.

    This is a pessimistic interpretation. The standard reports apply the default rate once, and only to profit.
    """
    totals = aggregate_sales(
        _filter_valid_plans(prepare_purchases(purchases, "purchase_amount")),
        "category",
        "installments",
    )
    default_probability = 1 - F.pow(lit(1 - rates.default_rate), "installments")
    expected_loss = (
        col("revenue").cast("double") * default_probability * rates.unpaid_share
    )
    return totals.select(
        "category",
        "installments",
        "transactions",
        "revenue",
        default_probability.alias("default_probability"),
        expected_loss.alias("expected_loss"),
        (rates.gross_profit("revenue") - expected_loss).alias("net_profit"),
    )


def _filter_valid_plans(purchases: DataFrame) -> DataFrame:
    return purchases.filter(col("installments").between(2, MAX_INSTALLMENTS))


def query_installment_cash_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the installment payments due and outstanding balance per merchant and month."""
    return installment_cash_schedule(read_purchases(spark, data_dir))


def query_installment_monthly_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the profitability of each plan term when default risk compounds monthly."""
    return installment_monthly_default(read_purchases(spark, data_dir))
