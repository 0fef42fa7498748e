"""Helpers for moving small results between the driver and the cluster."""

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession


def collect_scalar(df: DataFrame, agg_expr: Column):
    """Collect a single global aggregate to the driver. Using the result as a literal avoids a join."""
    return df.agg(agg_expr).first()[0]


def from_pandas(spark: SparkSession, pandas_df: pd.DataFrame, schema: str) -> DataFrame:
    """Convert a small pandas DataFrame to Spark via Arrow, so reading it starts no Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pandas(pandas_df, preserve_index=False), schema
    )
