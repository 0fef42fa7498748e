"""Parsing and validation of the merchant directory's CSV export.

The files vary in column set, order and case, and contain malformed lines. Spark's CSV reader would apply one file's
header to all of them, so the export is read as text lines (``file_name``, ``line_no``, ``line``) and each line is
joined to the header of its own file.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    size,
    transform,
    when,
    zeroifnull,
)

from tillsight.functions import prevent_inlining
from tillsight.functions.csv_fields import (
    unquote_field,
    has_unclosed_quote,
    split_fields,
)
from tillsight.functions.parsing import is_full_match, parse_date
from tillsight.operators.joins import join_lookup
from tillsight.schemas import MERCHANT_COLUMNS, TEXT_LINE_COLUMNS, MissingColumnsError
from tillsight.sources.file_order import get_first_record_per_file, number_records
from tillsight.sources.scratch import materialize
from tillsight.sources.tables import read_merchant_lines

log = logging.getLogger(__name__)

_INTEGER_PATTERN = "[+-]?[0-9]++"
_NUMBER_PATTERN = _INTEGER_PATTERN + r"(\.[0-9]++)?([eE][+-]?[0-9]++)?"
# Non-string column types, narrowest first, mapped to the value types that each can hold.
_COMPATIBLE_TYPES = {
    "int": ["int"],
    "bigint": ["int", "bigint"],
    "double": ["int", "bigint", "double"],
    "date": ["date"],
    "boolean": ["boolean"],
}


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory as numbered lines, materialized because they are read more than once."""
    numbered = number_records(spark.read.text(path), "line_no", per_file=True)
    return materialize(numbered.toDF(*TEXT_LINE_COLUMNS))


def parse_merchants(lines: DataFrame) -> DataFrame:
    """Parse ``merchant_id`` and ``merchant_name`` from each data line. Empty or missing values become null.

    Malformed lines are kept. ``well_formed`` is false if a line has an unclosed quote or its field count differs from
    the header's. Empty lines, repeated headers and files without a first line are skipped.
    """
    columns = [_get_field_by_header(name).alias(name) for name in MERCHANT_COLUMNS]
    return _records(lines).select("file_name", "line_no", *columns, "well_formed")


def report_missing_columns(lines: DataFrame) -> list[str]:
    """Log a warning for each required column missing from any file, and return those missing from all files.

    Use ``check_files`` to list the affected files.
    """
    is_missing = ~array_contains("column_names", col("name"))
    column_stats = (
        _parse_headers(lines)
        .withColumn("name", explode(lit(list(MERCHANT_COLUMNS))))
        .groupBy("name")
        .agg(
            count("*").alias("files"),
            count_if(is_missing).alias("lacking"),
            F.min(when(is_missing, col("file_name"))).alias("example"),
        )
    )
    missing = sorted(column_stats.filter(col("lacking") > 0).collect())
    for row in missing:
        log.warning(
            "%d of %d merchant files lack %s, such as %s",
            row.lacking,
            row.files,
            row.name,
            row.example,
        )
    return [row.name for row in missing if row.lacking == row.files]


def check_files(lines: DataFrame) -> DataFrame:
    """Report whether each file has a header and the required columns, with its total and malformed record counts."""
    headers = _parse_headers(lines).select("file_name", "column_names")
    counts = (
        _records(lines)
        .groupBy("file_name")
        .agg(count("*").alias("n"), count_if("well_formed").alias("sound"))
    )
    has_column = {
        name: coalesce(array_contains("column_names", name), lit(False))
        for name in MERCHANT_COLUMNS
    }
    return (
        lines.select("file_name")
        .distinct()
        .join(headers, "file_name", "left")
        .join(counts, "file_name", "left")
        .select(
            "file_name",
            isnotnull("column_names").alias("has_header"),
            *(
                is_present.alias(f"has_{name}")
                for name, is_present in has_column.items()
            ),
            zeroifnull("n").alias("records"),
            zeroifnull(col("n") - col("sound")).alias("damaged_records"),
        )
    )


def load_merchants(lines: DataFrame) -> DataFrame:
    """Run ``parse_merchants`` for jobs that need names, raising if a required column is missing from all headers."""
    missing = report_missing_columns(lines)
    if missing:
        raise MissingColumnsError("merchant files", missing)
    return parse_merchants(lines)


def scan_merchants(spark: SparkSession, path: str) -> DataFrame:
    """Read merchant IDs and names from a CSV file or directory, validating the headers as in ``load_merchants``.

    Numbering lines requires a shuffle, so only the headers are numbered. Use ``scan_lines`` to number every line.
    """
    raw_lines = spark.read.text(path)
    headers = materialize(get_first_record_per_file(raw_lines)).select(
        "file_path", lit(1), "value"
    )
    if headers.isEmpty():
        raise MissingColumnsError(path, MERCHANT_COLUMNS)
    # These lines still include the headers, which are filtered out like any repeated header.
    unnumbered = raw_lines.select("_metadata.file_path", lit(None), "value")
    return load_merchants(headers.union(unnumbered).toDF(*TEXT_LINE_COLUMNS)).drop(
        "line_no"
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Return each export column's non-null count and the narrowest type that fits all of its values.

    Only well-formed lines are considered. A column without values defaults to ``string``.
    """
    cells = (
        _records(lines)
        .filter("well_formed")
        .select(
            inline(arrays_zip("column_names", "fields")).alias("column_name", "field")
        )
        .select("column_name", unquote_field(col("field")).alias("value"))
    )
    header_columns = _parse_headers(lines).select(
        explode("column_names").alias("column_name")
    )

    value, seen = col("value"), col("types")
    integer_type = (
        when(value.try_cast("int").isNotNull(), "int")
        .when(value.try_cast("bigint").isNotNull(), "bigint")
        .otherwise("double")
    )
    value_type = (
        when(is_full_match(value, _INTEGER_PATTERN), integer_type)
        .when(is_full_match(value, _NUMBER_PATTERN), "double")
        .when(parse_date(value).isNotNull(), "date")
        .when(is_full_match(value, "(?i)true|false"), "boolean")
        .when(value.isNotNull(), "string")
    )
    candidates = [
        when(size(array_except(seen, lit(allowed))) == 0, name)
        for name, allowed in _COMPATIBLE_TYPES.items()
    ]
    inferred_type = when(col("filled") > 0, coalesce(*candidates))
    return (
        cells.unionByName(header_columns, allowMissingColumns=True)
        .groupBy("column_name", value_type.alias("type"))
        .agg(count(value).alias("filled"))
        .groupBy("column_name")
        .agg(F.sum("filled").alias("filled"), collect_list("type").alias("types"))
        .select(
            "column_name",
            "filled",
            coalesce(inferred_type, lit("string")).alias("inferred_type"),
        )
    )


def parse_typed_merchants(lines: DataFrame) -> DataFrame:
    """Parse each data line into all export columns, in alphabetical order and cast to their inferred types.

    Values that fail the cast become null, which can only happen on malformed lines.
    """
    columns = sorted(
        infer_column_types(lines).select("column_name", "inferred_type").collect()
    )
    return _records(lines).select(
        *(
            _get_field_by_header(name).try_cast(dtype).alias(name)
            for name, dtype in columns
        )
    )


def _get_field_by_header(header_name: str) -> Column:
    return unquote_field(
        get("fields", (array_position("column_names", header_name) - 1).cast("int"))
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    names = transform(
        split_fields("line"),
        lambda field: lower(coalesce(unquote_field(field), lit(""))),
    )
    first_lines = lines.filter(col("line_no") == 1)
    return first_lines.select(
        "file_name", col("line").alias("header"), names.alias("column_names")
    )


def _records(lines: DataFrame) -> DataFrame:
    return (
        join_lookup(lines.filter(col("line") != ""), _parse_headers(lines), "file_name")
        .filter(col("line") != col("header"))
        .withColumn("fields", prevent_inlining(split_fields("line")))
        .withColumn(
            "well_formed",
            (size("fields") == size("column_names")) & ~has_unclosed_quote("fields"),
        )
    )


def query_parsed_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the merchant CSV export, logging a warning if any file is missing a required column."""
    lines = read_merchant_lines(spark, data_dir)
    report_missing_columns(lines)
    return parse_merchants(lines)


def query_merchant_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of the merchant CSV export."""
    return infer_column_types(read_merchant_lines(spark, data_dir))


def query_typed_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the full merchant CSV export with inferred column types."""
    return parse_typed_merchants(read_merchant_lines(spark, data_dir))


def query_merchant_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation results for each file in the merchant CSV export."""
    return check_files(read_merchant_lines(spark, data_dir))
