"""Streaming purchase cleaning and enrichment."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.maintenance.monthly_purchases import MonthlyPurchases
from tillsight.plans.cleaning.directory import merchant_names
from tillsight.plans.cleaning.purchases import enrich_with_names
from tillsight.sources.scratch import materialize
from tillsight.sources.stored_table import LoadId
from tillsight.streaming.job import StreamingJob


class PurchaseEnrichmentJob(StreamingJob):
    """Cleans purchases as the batch reports do and appends them exactly once to a table partitioned by month.

    Merchant names come from a snapshot of ``merchants`` taken when the job is created.
    """

    def __init__(self, spark: SparkSession, path: str, merchants: DataFrame):
        super().__init__(spark, path)
        self.table = MonthlyPurchases(spark, f"{path}/purchases")
        self._names = materialize(merchant_names(merchants))

    def apply(self, load_id: LoadId, batch_df: DataFrame) -> None:
        # Filters are not pushed down to a micro-batch's source files, so every scan decodes all rows and columns.
        self.table.append(
            f"{load_id.source}-{load_id.number}",
            enrich_with_names(batch_df, self._names, may_salt=True),
        )

    def result(self) -> DataFrame:
        return self.table.rows()
