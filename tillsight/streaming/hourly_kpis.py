"""Hourly sales KPIs per city."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, zeroifnull

from tillsight.functions.dates import hour_start, month_start
from tillsight.functions.numbers import to_money, ratio, sum_where
from tillsight.maintenance.monthly_purchases import MonthlyPurchases
from tillsight.operators.totals import as_totals, merge_totals
from tillsight.plans.cleaning.purchases import filter_not_null
from tillsight.sources.stored_table import LoadId, StoredTable
from tillsight.streaming.job import STREAM_LAYERS, StreamingJob


class CityHourlyKpisJob(StreamingJob):
    """Aggregates transactions, revenue and average ticket per city and clock hour.

    Purchases received more than ``allowed_delay`` after their event time are late, and are counted and stored
    separately. Lateness depends on the row rather than on stream progress, so replays and backlogs give the same
    results.
    """

    SCHEMA = """
        city_id int, hour_start timestamp_ntz, late boolean, transactions bigint, priced bigint, revenue decimal(28,2)
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        allowed_delay: dt.timedelta = dt.timedelta(hours=24),
    ):
        super().__init__(spark, path)
        self.allowed_delay = allowed_delay
        self.late_purchases = MonthlyPurchases(spark, f"{path}/late_purchases")
        self.totals = StoredTable(
            spark,
            f"{path}/totals",
            self.SCHEMA,
            partition=month_start("hour_start"),
            combine=lambda df: merge_totals(df, "city_id", "hour_start", "late"),
            max_layers=STREAM_LAYERS,
        )

    def apply(self, load_id: LoadId, batch_df: DataFrame) -> None:
        valid_df = filter_not_null(batch_df, "city_id", "purchase_date")
        is_late = coalesce(
            col("received_at") - col("purchase_date") > lit(self.allowed_delay),
            lit(False),
        )
        self.late_purchases.append(
            f"{load_id.source}-{load_id.number}", valid_df.filter(is_late)
        )
        key_columns = {"hour_start": hour_start("purchase_date"), "late": is_late}
        self.totals.merge(load_id, as_totals(valid_df).withColumns(key_columns))

    def result(self) -> DataFrame:
        is_on_time = ~col("late")
        revenue = sum_where(is_on_time, "revenue")
        return (
            self.totals.read()
            .groupBy("city_id", "hour_start")
            .agg(
                zeroifnull(sum_where(is_on_time, "transactions")).alias("transactions"),
                to_money(revenue).alias("revenue"),
                ratio(revenue, sum_where(is_on_time, "priced")).alias("avg_ticket"),
                zeroifnull(sum_where("late", "transactions")).alias(
                    "late_transactions"
                ),
            )
        )
