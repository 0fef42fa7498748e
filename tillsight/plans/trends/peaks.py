"""Revenue peaks: holiday season lift and daily spikes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    dayofyear,
    lit,
    make_date,
    unix_date,
    year,
)

from tillsight.functions.dates import FIRST_HOLIDAY_MONTH, is_holiday_season
from tillsight.functions.numbers import ratio, ratio_to_positive, sum_where
from tillsight.operators.totals import aggregate_sales
from tillsight.plans.cleaning.purchases import prepare_purchases
from tillsight.sources.tables import read_purchases


def holiday_season_lift(purchases: DataFrame) -> DataFrame:
    """Compute the ratio of October-December daily revenue to off-season daily revenue, by city, category and year."""
    in_season = is_holiday_season("purchase_date")
    season_start = make_date("sales_year", lit(FIRST_HOLIDAY_MONTH), lit(1))
    season_days = datediff(make_date("sales_year", lit(12), lit(31)), season_start) + 1
    off_season_days = dayofyear(season_start) - 1
    lift = ratio_to_positive(
        ratio("season_revenue", season_days), ratio("other_revenue", off_season_days)
    )
    return (
        prepare_purchases(purchases, "city_id", "purchase_date", "purchase_amount")
        .groupBy("city_id", "category", year("purchase_date").alias("sales_year"))
        .agg(
            sum_where(in_season).alias("season_revenue"),
            sum_where(~in_season).alias("other_revenue"),
        )
        .withColumn("daily_lift", lift)
    )


def daily_revenue_spikes(
    purchases: DataFrame,
    baseline_days: int = 28,
    min_trading_days: int = 14,
    factor: int = 3,
) -> DataFrame:
    """Find the days on which a city's revenue exceeds ``factor`` times its trailing daily average.

    That average, ``baseline``, must be positive and counts days without purchases as zero. The window must contain at
    least ``min_trading_days`` days with purchases, or every sale in a low-activity city would be a spike.
    """
    daily = aggregate_sales(
        prepare_purchases(purchases, "city_id", "purchase_date", "purchase_amount"),
        "city_id",
        "sales_day",
    )
    lookback = (
        Window.partitionBy("city_id")
        .orderBy(unix_date("sales_day"))
        .rangeBetween(-baseline_days, -1)
    )
    recent_revenue = col("recent_revenue")
    return (
        daily.withColumns(
            {
                "recent_revenue": F.sum("revenue").over(lookback),
                "trading_days": count("*").over(lookback),
            }
        )
        .filter(col("trading_days") >= min_trading_days)
        .filter(
            (recent_revenue > 0)
            & (col("revenue") * baseline_days > recent_revenue * factor)
        )
        .withColumn("baseline", ratio(recent_revenue, lit(baseline_days)))
        .select("city_id", "sales_day", "transactions", "revenue", "baseline")
        .withColumn("spike_ratio", ratio("revenue", "baseline"))
    )


def query_holiday_season_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the October-December lift in daily revenue, by city and category."""
    return holiday_season_lift(read_purchases(spark, data_dir))


def query_daily_revenue_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a city's revenue exceeded three times its trailing four-week average."""
    return daily_revenue_spikes(read_purchases(spark, data_dir))
