"""Readers for the text tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.schemas import require_columns
from tillsight.sources.tables import get_table_path

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a text table and validate that it has the required columns."""
    return require_columns(
        spark.read.parquet(get_table_path(data_dir, table)),
        REQUIRED_COLUMNS[table],
        table,
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, which has one row per document."""
    return read_table(spark, data_dir, "documents")
