"""Merchant lookup table, maintained from a change log whose updates may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from tillsight.plans.cleaning.directory import merchant_names
from tillsight.plans.cleaning.purchases import filter_not_null
from tillsight.schemas import MERCHANT_UPDATE_COLUMNS, require_columns
from tillsight.sources.stored_table import MAX_LAYERS, LoadId, StoredTable


class MerchantDirectory(StoredTable):
    """A table holding the latest entry for each merchant ID.

    Deleted merchants are kept as tombstones, flagged ``removed``, so that a late-arriving older update cannot restore
    them. ``buckets`` must not change once the table has been created.
    """

    SCHEMA = "merchant_id string, merchant_name string, update_id bigint, changed_at timestamp_ntz, removed boolean"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int = 16,
        max_layers: int = MAX_LAYERS,
    ):
        bucket = pmod(xxhash64("merchant_id"), buckets)
        super().__init__(
            spark, path, self.SCHEMA, bucket, _get_latest_entries, max_layers
        )

    def start_from(self, merchants: DataFrame) -> bool:
        """Load an initial snapshot, using the minimum name for each merchant ID. Any update overrides these entries."""
        entries = merchant_names(merchants).withColumn("removed", lit(False))
        return self.merge(LoadId("export"), entries.to(self.schema))

    def apply_updates(self, load_id: LoadId, updates: DataFrame) -> bool:
        """Apply inserts, renames and deletes. The latest ``changed_at`` wins, then the highest ``update_id``."""
        updates = require_columns(updates, MERCHANT_UPDATE_COLUMNS, "merchant updates")
        return self.merge(load_id, filter_not_null(updates, "merchant_id"))

    def current(self) -> DataFrame:
        """Return the active merchants, each with the update that set its name, if any."""
        return self.read().filter(~col("removed")).drop("removed")


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    # Snapshot entries have a null changed_at and update_id. Nulls sort first, so any update takes precedence.
    latest = F.max(struct("changed_at", "update_id", "merchant_name", "removed"))
    return (
        entries.groupBy("merchant_id")
        .agg(latest.alias("latest"))
        .select("merchant_id", "latest.*")
    )
