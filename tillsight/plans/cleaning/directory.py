"""Deduplication of the merchant directory to one name per merchant id.

Conflicting names are resolved by taking the lexicographically smallest, so the result is deterministic.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull
from pyspark.sql.types import DataType

from tillsight.functions.labels import name_or_id
from tillsight.schemas import MERCHANT_COLUMNS, require_columns
from tillsight.sources.scratch import create_scratch_path
from tillsight.sources.tables import read_merchants


def merchant_names(
    merchants: DataFrame, id_type: DataType | str = "string"
) -> DataFrame:
    """Return one row per non-null id with its smallest non-null name, or null if it has none.

    Empty strings are valid names. Ids are first cast to ``id_type``, since a CSV export stores them as strings even
    when the purchases use numeric ids.
    """
    return (
        require_columns(merchants, MERCHANT_COLUMNS, "merchants")
        .withColumn("merchant_id", col("merchant_id").try_cast(id_type))
        .filter(isnotnull("merchant_id"))
        .groupBy("merchant_id")
        .agg(F.min("merchant_name").alias("merchant_name"))
    )


def with_merchant_name(df: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add ``merchant_name``, falling back to the id, to a DataFrame with few rows per merchant.

    For unaggregated purchases use ``enrich_purchases``, which handles skewed join keys.
    """
    name_lookup = merchant_names(merchants, df.schema["merchant_id"].dataType)
    return df.join(name_lookup, "merchant_id", "left").withColumn(
        "merchant_name", name_or_id()
    )


def merchant_lookup(merchants: DataFrame) -> DataFrame:
    """Return one row per id, including null, with the resolved name, source row count and distinct name count."""
    name_counts = (
        require_columns(merchants, MERCHANT_COLUMNS, "merchants")
        .groupBy(*MERCHANT_COLUMNS)
        .count()
    )
    return name_counts.groupBy("merchant_id").agg(
        F.min("merchant_name").alias("merchant_name"),
        F.sum("count").alias("source_rows"),
        count("merchant_name").alias("distinct_names"),
    )


def write_merchant_lookup(merchants: DataFrame, path: str) -> DataFrame:
    """Write ``merchant_lookup`` to ``path``, overwriting any existing table, and return the written table."""
    lookup = merchant_lookup(merchants)
    lookup.write.parquet(path, mode="overwrite")
    return merchants.sparkSession.read.schema(lookup.schema).parquet(path)


def query_merchant_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merchant lookup table for ``data_dir`` to scratch space and return it."""
    return write_merchant_lookup(
        read_merchants(spark, data_dir), create_scratch_path(spark, "merchant-lookup")
    )
