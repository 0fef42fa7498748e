"""Record ordering within files, computed without reading a whole file in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    min_by,
    monotonically_increasing_id,
    row_number,
    struct,
)

_SPLIT_COLUMNS = ["file_path", "_split_start"]


def number_records(scan: DataFrame, column: str, *, per_file: bool) -> DataFrame:
    """Add ``file_path`` and a 1-based record number to ``scan``, which must come directly from a file reader.

    Numbering restarts in each file if ``per_file`` is set, and otherwise continues across files in path order. Each
    input split is numbered independently, then offset by the record count of the preceding splits. Computing the
    offsets needs only one row per split.
    """
    with_metadata = scan.withColumns(
        {
            "file_path": col("_metadata.file_path"),
            "_split_start": col("_metadata.file_block_start"),
            "_read_order": monotonically_increasing_id(),
        }
    )
    window = (
        Window.partitionBy("file_path").orderBy("_split_start")
        if per_file
        else Window.orderBy(*_SPLIT_COLUMNS)
    )
    offsets = (
        with_metadata.groupBy(*_SPLIT_COLUMNS)
        .agg(count("*").alias("_records"))
        .select(
            *_SPLIT_COLUMNS,
            (F.sum("_records").over(window) - col("_records")).alias("_offset")
        )
    )
    return (
        with_metadata.withColumn(
            column,
            row_number().over(
                Window.partitionBy(*_SPLIT_COLUMNS).orderBy("_read_order")
            ),
        )
        .join(offsets, _SPLIT_COLUMNS)
        .select(
            "file_path", (col("_offset") + col(column)).alias(column), *scan.columns
        )
    )


def get_first_record_per_file(scan: DataFrame) -> DataFrame:
    """Return each file's ``file_path`` and first record. ``scan`` must come directly from a file reader."""
    record = struct(*scan.columns).alias("_record")
    return (
        scan.filter(col("_metadata.file_block_start") == 0)
        .select(
            "_metadata.file_path",
            record,
            monotonically_increasing_id().alias("_read_order"),
        )
        .groupBy("file_path")
        .agg(min_by("_record", "_read_order").alias("_record"))
        .select("file_path", "_record.*")
    )
