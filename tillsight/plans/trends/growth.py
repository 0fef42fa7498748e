"""Month-over-month revenue growth and its decomposition into volume and price effects."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lag, struct

from tillsight.functions.numbers import (
    to_money,
    to_money_or_zero,
    ratio,
    ratio_to_positive,
)
from tillsight.operators.gaps import fill_months
from tillsight.operators.totals import aggregate_sales
from tillsight.plans.cleaning.purchases import prepare_purchases
from tillsight.sources.tables import read_purchases


def city_growth(purchases: DataFrame) -> DataFrame:
    """Compute each city's monthly revenue, trailing three-month revenue, and monthly and yearly growth.

    Each series starts at the city's first month, and months without purchases count as zero. Growth is null where the
    prior revenue is unknown or not positive.
    """
    prepared = prepare_purchases(
        purchases, "city_id", "purchase_date", "purchase_amount"
    )
    monthly = aggregate_sales(prepared, "city_id", "month_start").select(
        "city_id", "month_start", "revenue"
    )
    city_window = Window.partitionBy("city_id").orderBy("month_start")

    def compute_growth(lag_months: int) -> Column:
        prior_revenue = lag("revenue", lag_months).over(city_window)
        return ratio_to_positive(col("revenue") - prior_revenue, prior_revenue)

    return (
        fill_months(monthly, "city_id")
        .withColumn("revenue", to_money_or_zero("revenue"))
        .withColumns(
            {
                "trailing_revenue": to_money(
                    F.sum("revenue").over(city_window.rowsBetween(-2, 0))
                ),
                "monthly_growth": compute_growth(1),
                "yearly_growth": compute_growth(12),
            }
        )
    )


def growth_volume_price_split(purchases: DataFrame) -> DataFrame:
    """Decompose each category's month-over-month revenue change into a volume effect and a price effect.

    The volume effect is the change in purchase count times the previous average ticket. The price effect is the change
    in average ticket times this month's purchase count. A month is omitted if the previous month had no purchases.
    """
    monthly = aggregate_sales(
        prepare_purchases(purchases, "purchase_date", "purchase_amount"),
        "category",
        "month_start",
    )
    category_window = Window.partitionBy("category").orderBy("month_start")
    revenue = col("revenue")
    count = col("transactions")
    prev = col("before")
    return (
        monthly.withColumn(
            "before",
            lag(struct("month_start", "revenue", "transactions")).over(category_window),
        )
        .filter(prev.month_start == add_months("month_start", -1))
        .select(
            "category",
            "month_start",
            "transactions",
            "revenue",
            to_money(revenue - prev.revenue).alias("revenue_change"),
            # Multiply as decimals and divide once at the end to preserve precision for small effects on large totals.
            ratio((count - prev.transactions) * prev.revenue, prev.transactions).alias(
                "volume_effect"
            ),
            ratio(
                revenue * prev.transactions - prev.revenue * count, prev.transactions
            ).alias("price_effect"),
        )
    )


def query_city_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's month-over-month and year-over-year revenue growth."""
    return city_growth(read_purchases(spark, data_dir))


def query_growth_volume_price_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's monthly revenue growth into volume and price effects."""
    return growth_volume_price_split(read_purchases(spark, data_dir))
