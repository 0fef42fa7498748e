"""Individual purchases partitioned by month, in a directory layout that any Parquet reader supports."""

import json
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit
from pyspark.sql.types import StructType

from tillsight.functions.dates import month_start
from tillsight.plans.cleaning.purchases import enrich_purchases
from tillsight.sources.files import Folder

_SCHEMA_FILE = "_schema.json"


class MonthlyPurchases:
    """An append-only table partitioned as ``month_start=<first day>/load_id=<load>/``. Undated rows have a null month.

    Each load writes only its own partition within each month that it has rows for. Retrying an interrupted load
    overwrites those partitions, and rerunning a completed load is a no-op.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._finished_loads = self._folder.child("_loads")

    def append(self, load_id: str, purchases: DataFrame) -> bool:
        """Append rows, partitioned by ``purchase_date`` month. Return False if the load was already committed."""
        commit_marker = quote(load_id, safe="")
        if self._finished_loads.has(commit_marker):
            return False
        df = purchases.withColumns(
            {"month_start": month_start("purchase_date"), "load_id": lit(load_id)}
        )
        # Each task writes the months that it holds. Repartitioning by month first would require a full shuffle.
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            self._folder.path, mode="overwrite", partitionBy=["month_start", "load_id"]
        )
        if not self._folder.has(_SCHEMA_FILE):
            self._folder.publish_text(_SCHEMA_FILE, df.schema.json())
        self._finished_loads.publish_text(commit_marker, "")
        return True

    def refresh(self, load_id: str, purchases: DataFrame, merchants: DataFrame) -> bool:
        """Clean new and late-arriving purchases and ``append`` them."""
        return self.append(load_id, enrich_purchases(purchases, merchants))

    def read(self) -> DataFrame:
        """Read all committed loads using the first load's schema, including ``month_start`` and ``load_id``."""
        if not self._folder.has(_SCHEMA_FILE):
            raise FileNotFoundError(
                f"nothing has been loaded into {self._folder.path} yet"
            )
        schema = StructType.fromJson(json.loads(self._folder.read_text(_SCHEMA_FILE)))
        committed_ids = [
            unquote(commit_marker) for commit_marker in self._finished_loads.files()
        ]
        return (
            self.spark.read.schema(schema)
            .parquet(self._folder.path)
            .filter(col("load_id").isin(committed_ids))
        )

    def rows(self) -> DataFrame:
        """Return all committed rows without the partition columns."""
        return self.read().drop("month_start", "load_id")

    def load_summary(self, load_id: str) -> DataFrame:
        """Summarize cleaned purchases by month.

        Reports the row counts from other loads and from this load, total revenue and the distinct merchant name count.
        """
        is_current_load = col("load_id") == load_id
        monthly_summary = (
            self.read()
            .groupBy("month_start")
            .agg(
                count_if(~is_current_load).alias("rows_before"),
                count_if(is_current_load).alias("rows_added"),
                F.sum("purchase_amount").alias("revenue"),
                count_distinct("merchant_name").alias("merchant_names"),
            )
        )
        return monthly_summary.withColumn("changed", col("rows_added") > 0)
