"""Readers for the input tables. Each is stored in the data directory as ``<table>.parquet``, a file or directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType, TimestampNTZType

from tillsight import schemas


def conform_purchases(purchases: DataFrame) -> DataFrame:
    """Validate the required purchase columns and cast date and numeric columns stored as other types.

    String amounts are cast to two-place decimals, and values that fail the cast become null. Numeric columns keep
    their type and other columns pass through.
    """
    purchases = schemas.require_columns(
        purchases, schemas.PURCHASE_COLUMNS, "purchases"
    )
    expected_types = {
        "purchase_date": (TimestampNTZType, "timestamp_ntz"),
        "purchase_amount": (NumericType, schemas.AMOUNT),
        "installments": (NumericType, "int"),
    }
    casts = {
        name: col(name).try_cast(target_type)
        for name, (accepted_type, target_type) in expected_types.items()
        if not isinstance(purchases.schema[name].dataType, accepted_type)
    }
    return purchases.withColumns(casts) if casts else purchases


def scan_purchases(spark: SparkSession, path: str) -> DataFrame:
    """Read purchases from a Parquet file or directory."""
    return conform_purchases(spark.read.parquet(path))


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table}.parquet"


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the purchases table, with one row per recorded purchase."""
    return scan_purchases(spark, get_table_path(data_dir, "purchases"))


def read_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the merchant directory. An ID may appear multiple times with different names."""
    return _read_table(spark, data_dir, "merchants", schemas.MERCHANT_COLUMNS)


def read_merchant_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the merchant directory's CSV export, with one row per line of text."""
    return _read_table(spark, data_dir, "merchant_lines", schemas.TEXT_LINE_COLUMNS)


def read_merchant_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the merchant directory's change log of renames, inserts and deletes."""
    return _read_table(
        spark, data_dir, "merchant_updates", schemas.MERCHANT_UPDATE_COLUMNS
    )


def read_purchase_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw purchase feed, delivered in numbered batches with amounts and dates as strings."""
    return _read_table(spark, data_dir, "purchase_feed", schemas.PURCHASE_FEED.names)


def _read_table(
    spark: SparkSession, data_dir: str, table: str, required_columns: Iterable[str]
) -> DataFrame:
    return schemas.require_columns(
        spark.read.parquet(get_table_path(data_dir, table)), required_columns, table
    )
