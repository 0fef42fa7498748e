"""Incrementally updated ranking of the top merchants per month and city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillsight.operators.joins import broadcast_if_small
from tillsight.operators.totals import merge_totals
from tillsight.plans.cleaning.directory import merchant_names, with_merchant_name
from tillsight.plans.cleaning.purchases import as_sales
from tillsight.plans.reports.figures import monthly_leaders
from tillsight.sources.scratch import materialize
from tillsight.sources.stored_table import LoadId, StoredTable
from tillsight.streaming.job import STREAM_LAYERS, StreamingJob

_RANKING_PARTITION_COLUMNS = ["month_start", "city_id"]


class TopMerchantsJob(StreamingJob):
    """Maintains a stored ranking of the top ``places`` merchants by revenue per month and city.

    A refund can move a top merchant below any other, so totals are stored for all merchants. Each batch is merged
    into the totals, and only the affected (month, city) groups are re-ranked.
    """

    TOTALS_SCHEMA = """
        month_start date, city_id int, merchant_id string, transactions bigint, priced bigint, revenue decimal(28,2)
    """
    RANKING_SCHEMA = """
        month_start date, city_id int, revenue_rank int, merchant_id string, merchant_name string,
        revenue decimal(28,2), transactions bigint
    """

    def __init__(
        self, spark: SparkSession, path: str, merchants: DataFrame, places: int = 5
    ):
        super().__init__(spark, path)
        self.places = places
        self.ranking = StoredTable(
            spark, f"{path}/ranking", self.RANKING_SCHEMA, partition=col("month_start")
        )
        self.totals = StoredTable(
            spark,
            f"{path}/totals",
            self.TOTALS_SCHEMA,
            partition=col("month_start"),
            combine=lambda df: merge_totals(
                df, "month_start", "city_id", "merchant_id"
            ),
            max_layers=STREAM_LAYERS,
        )
        self._names = materialize(merchant_names(merchants))

    def apply(self, load_id: LoadId, batch_df: DataFrame) -> None:
        sales_df = as_sales(batch_df, "merchant_id", "city_id", "purchase_date")
        self.totals.merge(load_id, sales_df)
        months = self.totals.partitions_of(sales_df)
        keys_df = broadcast_if_small(
            materialize(sales_df.select(*_RANKING_PARTITION_COLUMNS).distinct())
        )
        totals_df = self.totals.read(
            months, only=lambda df: df.join(keys_df, _RANKING_PARTITION_COLUMNS, "semi")
        )
        reranked_df = with_merchant_name(
            monthly_leaders(totals_df, self.places), self._names
        )
        unchanged_df = self.ranking.read(
            months, only=lambda df: df.join(keys_df, _RANKING_PARTITION_COLUMNS, "anti")
        )
        self.ranking.replace(
            load_id, months, unchanged_df.union(reranked_df.to(unchanged_df.schema))
        )

    def result(self) -> DataFrame:
        return self.ranking.read()
