"""Approximate distinct merchant counts from persisted Theta sketches.

Distinct counts are not additive, but sketches are mergeable, so one small table serves every grain. Theta sketches
retain the smallest hashes of a set, so estimates are unaffected by duplicates or row order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    grouping,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from tillsight.operators.sketches import sketch_groups
from tillsight.plans.cleaning.purchases import prepare_purchases
from tillsight.sources.scratch import create_scratch_path
from tillsight.sources.tables import read_purchases

# 2**13 hashes: at most 64 KB per sketch, exact up to 8,192 merchants, and a standard error of 1.1% above that.
LOG2_SKETCH_SIZE = 13


def store_merchant_sketches(purchases: DataFrame, path: str) -> DataFrame:
    """Write a merchant id sketch and transaction count per city and month to a new table, and return that table.

    Write each later batch to its own table. Sketches merge at any grain, so the tables can be unioned and used as one.
    """
    sketches = sketch_groups(
        prepare_purchases(purchases, "merchant_id", "city_id", "purchase_date"),
        ["city_id", "month_start"],
        # Hash the id because sketches ignore empty strings.
        xxhash64("merchant_id"),
        build=lambda ids: theta_sketch_agg(ids, LOG2_SKETCH_SIZE),
        unite=_union_sketches,
    )
    sketches.write.parquet(path)
    return purchases.sparkSession.read.schema(sketches.schema).parquet(path)


def active_merchants(sketches: DataFrame) -> DataFrame:
    """Return approximate merchant and exact transaction counts, cubed by city and month and labelled by ``grain``."""
    dimensions = {"city": "city_id", "month": "month_start"}
    grain = concat_ws(
        ",", *(when(grouping(column) == 0, name) for name, column in dimensions.items())
    )
    approx_merchant_count = theta_sketch_estimate(_union_sketches(col("sketch")))
    return (
        sketches.cube("city_id", "month_start")
        .agg(
            grain.alias("grain"),
            F.sum("transactions").alias("transactions"),
            approx_merchant_count.alias("merchants"),
        )
        .replace("", "total", "grain")
        .select("grain", "city_id", "month_start", "transactions", "merchants")
    )


def _union_sketches(sketches: Column) -> Column:
    return theta_union_agg(sketches, LOG2_SKETCH_SIZE)


def query_active_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write merchant sketches to a scratch path and use them to estimate active merchants at every grain."""
    return active_merchants(
        store_merchant_sketches(
            read_purchases(spark, data_dir), create_scratch_path(spark, "sketches")
        )
    )
