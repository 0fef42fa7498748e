"""Ingest the purchase feed, whose batches carry amounts and dates as strings and may resend or correct records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    pmod,
    struct,
)

from tillsight.functions.parsing import parse_amount, parse_timestamp
from tillsight.maintenance.monthly_purchases import MonthlyPurchases
from tillsight.schemas import PURCHASE_COLUMNS, PURCHASE_FEED, require_columns
from tillsight.sources.scratch import create_scratch_path
from tillsight.sources.stored_table import MAX_LAYERS, LoadId, StoredTable
from tillsight.sources.tables import read_purchase_feed

RAW_TEXT_COLUMNS = ("amount_text", "date_text")


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse the amount and date of every feed row, keeping the original strings in ``RAW_TEXT_COLUMNS``.

    Unparseable values become null and set ``bad_amount`` or ``bad_date``. Null inputs are not flagged.
    """
    parsed = (
        require_columns(feed, PURCHASE_FEED.names, "purchase feed")
        .withColumns(
            {"amount_text": col("purchase_amount"), "date_text": col("purchase_date")}
        )
        .withColumns(
            {
                "purchase_amount": parse_amount("amount_text"),
                "purchase_date": parse_timestamp("date_text"),
            }
        )
    )
    return parsed.select(
        *PURCHASE_FEED.names,
        (isnotnull("amount_text") & isnull("purchase_amount")).alias("bad_amount"),
        (isnotnull("date_text") & isnull("purchase_date")).alias("bad_date"),
        *RAW_TEXT_COLUMNS,
    )


class TypedFeed:
    """Parsed feed tables: ``purchases`` holds every row, and ``quarantine`` a copy of malformed rows with raw text."""

    def __init__(self, spark: SparkSession, path: str):
        self.purchases = MonthlyPurchases(spark, f"{path}/purchases")
        self.quarantine = MonthlyPurchases(spark, f"{path}/quarantine")

    def load(self, load_id: str, feed: DataFrame) -> bool:
        """Append one load, returning False if it was already applied. Missing columns raise; malformed values don't."""
        parsed = parse_feed(feed)
        self.quarantine.append(
            load_id, parsed.filter(col("bad_amount") | col("bad_date"))
        )
        return self.purchases.append(load_id, parsed.drop(*RAW_TEXT_COLUMNS))


def to_record_versions(feed: DataFrame) -> DataFrame:
    """Parse feed rows into the ``FeedRecords`` schema, using ``batch_no`` as both the first and the last batch."""
    batch_no = col("batch_no")
    batch_columns = [batch_no.alias("first_batch"), batch_no.alias("last_batch")]
    return parse_feed(feed).select("record_id", *batch_columns, *PURCHASE_COLUMNS)


def latest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate by ``record_id``, taking all values, including nulls, from the record's highest batch."""
    return (
        versions.groupBy("record_id")
        .agg(
            F.min("first_batch").alias("first_batch"),
            F.max("last_batch").alias("last_batch"),
            max_by(struct(*PURCHASE_COLUMNS), "last_batch").alias("latest"),
        )
        .select("record_id", "first_batch", "last_batch", "latest.*")
    )


class FeedRecords(StoredTable):
    """A table holding the current version of every feed record.

    Ranges of ``ids_per_run`` consecutive record ids share a partition, so loading recent records rewrites few
    partitions. Ranges are assigned round-robin, so sparse ids can't create more than ``partitions``. Both settings
    must stay fixed for the lifetime of a table.
    """

    SCHEMA = """
        record_id bigint, first_batch int, last_batch int, merchant_id string, city_id int, state_id int,
        category string, purchase_amount decimal(18,2), purchase_date timestamp_ntz, installments int
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ids_per_run: int = 10**7,
        partitions: int = 1024,
        max_layers: int = MAX_LAYERS,
    ):
        range_index = call_function("div", col("record_id"), lit(ids_per_run))
        super().__init__(
            spark,
            path,
            self.SCHEMA,
            pmod(range_index, partitions),
            latest_versions,
            max_layers,
        )

    def upsert(self, load_id: LoadId, feed: DataFrame) -> bool:
        """Insert new records and update corrected ones. Older batches never overwrite newer ones, under any load id."""
        return self.merge(load_id, to_record_versions(feed))


def _load_typed_feed(spark: SparkSession, data_dir: str) -> TypedFeed:
    typed_feed = TypedFeed(spark, create_scratch_path(spark, "feed"))
    typed_feed.load("all", read_purchase_feed(spark, data_dir))
    return typed_feed


def query_purchase_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed from ``data_dir`` into scratch storage and return the parsed purchases."""
    return _load_typed_feed(spark, data_dir).purchases.rows()


def query_purchase_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed from ``data_dir`` into scratch storage and return the quarantined rows with their raw text."""
    return _load_typed_feed(spark, data_dir).quarantine.rows()
