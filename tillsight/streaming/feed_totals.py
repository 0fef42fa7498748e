"""Daily totals for a feed containing duplicate and corrected records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillsight.functions.dates import month_start
from tillsight.maintenance.purchase_feed import (
    FeedRecords,
    latest_versions,
    to_record_versions,
)
from tillsight.operators.joins import broadcast_if_small
from tillsight.operators.totals import merge_totals
from tillsight.plans.cleaning.purchases import as_sales
from tillsight.schemas import PURCHASE_FEED
from tillsight.sources.scratch import materialize
from tillsight.sources.stored_table import LoadId, StoredTable
from tillsight.streaming.job import STREAM_LAYERS, StreamingJob


class DailyCategoryTotalsJob(StreamingJob):
    """Aggregates transactions and revenue per day and category, counting only the latest version of each record.

    For each incoming record, the stored version is retracted from the totals and the latest version (highest feed
    batch number) is added. A version older than the stored one therefore has no net effect.
    """

    INPUT_SCHEMA = PURCHASE_FEED
    SCHEMA = "sales_day date, category string, transactions bigint, priced bigint, revenue decimal(28,2)"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.records = FeedRecords(spark, f"{path}/records", max_layers=STREAM_LAYERS)
        self.totals = StoredTable(
            spark,
            f"{path}/totals",
            self.SCHEMA,
            partition=month_start("sales_day"),
            combine=lambda df: merge_totals(df, "sales_day", "category"),
        )

    def apply(self, load_id: LoadId, batch_df: DataFrame) -> None:
        incoming_df = to_record_versions(batch_df)
        ids_df = broadcast_if_small(incoming_df.select("record_id").distinct())
        partitions = self.records.partitions_of(incoming_df)
        stored_df = materialize(
            self.records.read(
                partitions, only=lambda df: df.join(ids_df, "record_id", "semi")
            )
        )
        retractions_df = as_sales(stored_df).withColumns(
            {c: -col(c) for c in ("transactions", "priced", "revenue")}
        )
        additions_df = as_sales(latest_versions(stored_df.unionByName(incoming_df)))
        # Update the totals first: the delta can only be computed while the previous versions are still stored.
        self.totals.merge(load_id, retractions_df.unionByName(additions_df))
        self.records.merge(load_id, incoming_df)

    def result(self) -> DataFrame:
        revenue = when(col("priced") > 0, col("revenue")).alias("revenue")
        nonzero_totals_df = self.totals.read().filter(col("transactions") > 0)
        return nonzero_totals_df.select(
            "sales_day", "category", "transactions", revenue
        )
