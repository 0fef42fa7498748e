"""Weighted stratified sampling of purchases."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators.sampling import stratified_sample
from tillsight.plans.cleaning.purchases import prepare_purchases
from tillsight.schemas import PURCHASE_COLUMNS
from tillsight.sources.tables import read_purchases


def stratified_purchase_sample(
    purchases: DataFrame, sampling_interval: int = 100, seed: int = 0
) -> DataFrame:
    """Sample one in ``sampling_interval`` purchases per city and category, with at least one row per stratum.

    Weights sum to the total purchase count. The sample is deterministic for a given seed, regardless of data layout.
    """
    return stratified_sample(
        prepare_purchases(purchases).select(*PURCHASE_COLUMNS),
        ["city_id", "category"],
        sampling_interval,
        seed,
    )


def query_stratified_purchase_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted 1% sample that covers every city and category."""
    return stratified_purchase_sample(read_purchases(spark, data_dir))
