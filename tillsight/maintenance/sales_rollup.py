"""A persisted rollup from which the merchant, city, category and month reports can be rebuilt."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillsight.operators.totals import merge_totals
from tillsight.plans.cleaning.purchases import as_sales
from tillsight.sources.stored_table import MAX_LAYERS, LoadId, StoredTable

GRAIN = ("merchant_id", "month_start", "city_id", "state_id", "category")


class SalesRollup(StoredTable):
    """Totals by merchant, month, city, state and category. Reports can use ``read()`` as their sales input."""

    SCHEMA = """
        merchant_id string, month_start date, city_id int, state_id int, category string,
        transactions bigint, priced bigint, revenue decimal(28,2)
    """

    def __init__(self, spark: SparkSession, path: str, max_layers: int = MAX_LAYERS):
        month = col("month_start")
        super().__init__(
            spark,
            path,
            self.SCHEMA,
            month,
            lambda totals: merge_totals(totals, *GRAIN),
            max_layers,
        )

    def add_delivery(self, load_id: LoadId, purchases: DataFrame) -> bool:
        """Merge purchases into their monthly totals. A load that was already applied is skipped."""
        return self.merge(load_id, as_sales(purchases))
