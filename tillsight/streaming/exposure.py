"""Sliding-window exposure to installment defaults per merchant."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.dates import month_start
from tillsight.functions.profit import DEFAULT_PROFIT_MODEL, ProfitModel
from tillsight.operators.totals import merge_totals
from tillsight.plans.cleaning.purchases import as_sales
from tillsight.sources.stored_table import LoadId, StoredTable
from tillsight.streaming.job import STREAM_LAYERS, StreamingJob

# Spark aligns windows to the Unix epoch (1970-01-01), which is a Thursday.
_MONDAY_WINDOW_OFFSET = "4 days"


class InstallmentExposureJob(StreamingJob):
    """Aggregates installment sales and expected default loss per merchant over sliding windows.

    Each window is ``weeks`` weeks long, and a new one starts every Monday.
    """

    SCHEMA = "merchant_id string, window_start date, transactions bigint, priced bigint, revenue decimal(28,2)"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        weeks: int = 4,
        rates: ProfitModel = DEFAULT_PROFIT_MODEL,
    ):
        super().__init__(spark, path)
        self.weeks = weeks
        self.rates = rates
        self.totals = StoredTable(
            spark,
            f"{path}/totals",
            self.SCHEMA,
            partition=month_start("window_start"),
            combine=lambda df: merge_totals(df, "merchant_id", "window_start"),
            max_layers=STREAM_LAYERS,
        )

    def apply(self, load_id: LoadId, batch_df: DataFrame) -> None:
        sales_df = as_sales(
            batch_df, "merchant_id", "purchase_date", "purchase_amount"
        ).filter("in_installments")
        window = F.window(
            "purchase_date", f"{self.weeks} weeks", "1 week", _MONDAY_WINDOW_OFFSET
        )
        self.totals.merge(
            load_id, sales_df.withColumn("window_start", window.start.cast("date"))
        )

    def result(self) -> DataFrame:
        return (
            self.totals.read()
            .drop("priced")
            .withColumn("default_loss", self.rates.default_loss("revenue"))
        )
