"""Readers and writers for report directories: sorted CSV files with headers that round-trip losslessly."""

import json
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sort_array,
    split_part,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tillsight.operators.layout import Layout
from tillsight.operators.summaries import from_pandas
from tillsight.sources.files import Folder
from tillsight.sources.scratch import create_scratch_path

_MANIFEST_FILE = "_COMPLETE"
# Quotes are doubled as in RFC 4180 and whitespace is preserved. Null is an empty field and an empty string is "".
_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads "" as null unless nullValue is set to another string. A random one avoids collisions with report data.
_NULL_SENTINEL = uuid.uuid4().hex


def write_single_file(result: DataFrame, layout: Layout, path: str) -> None:
    """Overwrite the directory with one CSV file, for a result of bounded size. Only the final sort is serial."""
    _write(
        layout.format(result.repartition(1).sortWithinPartitions(*layout.sort_keys())),
        path,
    )


def write_ordered_files(result: DataFrame, layout: Layout, path: str) -> None:
    """Overwrite the directory with CSV part files that are globally sorted when read in file name order."""
    _write(layout.present(result), path)


def write_concatenated_file(result: DataFrame, layout: Layout, path: str) -> None:
    """Overwrite the directory with one CSV file, for a result of any size.

    Each task sorts and formats one range partition. Only concatenating the header and part files is serial.
    """
    spark = result.sparkSession
    parts = Folder(spark, create_scratch_path(spark, "parts"))
    target = Folder(spark, path)
    _write_csv(layout.present(result), parts.path, header=False)
    _write_csv(layout.format(result).limit(0), path)
    (name,) = data_files(spark, path)
    target.join_files(
        name,
        target.read_text(name),
        parts,
        sorted(data_files(spark, parts.path), key=_parse_part_number),
    )
    _mark_complete(spark, path)


def read_report(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a report directory. Without ``schema``, all columns are strings, so ``0800`` keeps its leading zero."""
    return _read_csv(spark, path, schema, whole_files=True)


def read_large_report(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a report like ``read_report``, but split each file across tasks if every line is exactly one record."""
    line = col("value")
    needs_multiline = (regexp_count(line, lit('"')) % 2 == 1) | line.rlike(
        r"^[\x00-\x20]*$"
    )
    return _read_csv(
        spark,
        path,
        schema,
        not spark.read.text(path, lineSep="\n").filter(needs_multiline).isEmpty(),
    )


def data_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Map the name of each CSV file in a report directory to its size in bytes."""
    return {
        name: size
        for name, size in Folder(spark, path).files().items()
        if name.endswith(".csv")
    }


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the report has a manifest that exactly matches the names and sizes of its CSV files."""
    folder = Folder(spark, path)
    return folder.has(_MANIFEST_FILE) and json.loads(
        folder.read_text(_MANIFEST_FILE)
    ) == data_files(spark, path)


def describe_reports(spark: SparkSession, parent: str) -> DataFrame:
    """Summarize each report directory in ``parent`` as ``report``, ``header``, ``row_count`` and ``data_files``."""
    reports = []
    for name in Folder(spark, parent).folders():
        files = data_files(spark, f"{parent}/{name}")
        header = (
            Folder(spark, f"{parent}/{name}").first_line(min(files)) if files else None
        )
        reports.append({"report": name, "header": header, "data_files": len(files)})
    return (
        from_pandas(
            spark, pd.DataFrame(reports), "report string, header string, data_files int"
        )
        .join(_count_records(spark, parent), "report", "left")
        .select(
            "report",
            "header",
            (zeroifnull("count") - col("data_files")).alias("row_count"),
            "data_files",
        )
    )


def _count_records(spark: SparkSession, parent: str) -> DataFrame:
    """Return the record ``count`` of each ``report``, including headers, using multiple tasks per file.

    A line terminates a record unless it ends inside quotes, and each line with an odd number of quotes toggles that
    state. Each input split is counted as if it started outside quotes. If the preceding splits leave a quote open, the
    state is inverted and the split's other lines are counted instead.
    """
    lines = spark.read.text(
        parent, lineSep="\n", recursiveFileLookup=True, pathGlobFilter="*.csv"
    ).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("line"),
        (regexp_count("value", lit('"')) % 2 == 1).alias("turns"),
    )
    splits = lines.groupBy("file_path", "file_block_start").agg(
        count("*").alias("lines"),
        (F.max("line") + 1).alias("end"),
        sort_array(collect_list(when(col("turns"), col("line"))), asc=False).alias(
            "turns"
        ),
    )
    quoted = aggregate(
        "turns",
        lit(0).cast("long"),
        lambda acc, toggle_line: col("end") - toggle_line - acc,
    )
    preceding = (
        Window.partitionBy("file_path")
        .orderBy("file_block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    records = when(F.sum(F.size("turns")).over(preceding) % 2 == 1, quoted).otherwise(
        col("lines") - quoted
    )
    counts = splits.select(
        split_part("file_path", lit("/"), lit(-2)).alias("report"),
        records.alias("records"),
    )
    return counts.groupBy("report").agg(F.sum("records").alias("count"))


def _read_csv(
    spark: SparkSession, path: str, schema: StructType | None, whole_files: bool
) -> DataFrame:
    return spark.read.csv(
        path,
        schema=schema,
        multiLine=whole_files,
        nullValue=_NULL_SENTINEL,
        mode="FAILFAST",
        **_DIALECT,
    )


def _write(df: DataFrame, path: str) -> None:
    _write_csv(df, path)
    _mark_complete(df.sparkSession, path)


def _write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    dialect = {**_DIALECT, "header": header}
    df.write.option("maxRecordsPerFile", 0).csv(
        path, mode="overwrite", compression="none", **dialect
    )


def _mark_complete(spark: SparkSession, path: str) -> None:
    Folder(spark, path).publish_text(
        _MANIFEST_FILE, json.dumps(data_files(spark, path))
    )


def _parse_part_number(file_name: str) -> int:
    return int(file_name.split("-")[1])
