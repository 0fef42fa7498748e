"""Export of revenue by merchant, which is too large for a single file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc_nulls_last, lit, nullif
from pyspark.sql.types import StringType, StructField, StructType

from tillsight.operators.layout import Layout
from tillsight.operators.totals import aggregate_sales
from tillsight.plans.cleaning.directory import with_merchant_name
from tillsight.plans.cleaning.purchases import prepare_purchases
from tillsight.sources.file_order import number_records
from tillsight.sources.report_csv import read_report, write_ordered_files
from tillsight.sources.scratch import create_scratch_path
from tillsight.sources.tables import read_merchants, read_purchases

REVENUE_LIST = Layout(
    headers={
        "merchant_id": "merchant_id",
        "merchant_name": "Merchant",
        "revenue": "Revenue",
        "transactions": "Transactions",
    },
    order={"revenue": desc_nulls_last, "merchant_id": asc},
    thousands=("revenue", "transactions"),
)


def export_revenue_list(purchases: DataFrame, merchants: DataFrame, path: str) -> None:
    """Overwrite ``path`` with all merchant totals by descending revenue. Each task sorts and writes a part file."""
    totals = aggregate_sales(prepare_purchases(purchases, "merchant_id"), "merchant_id")
    write_ordered_files(with_merchant_name(totals, merchants), REVENUE_LIST, path)


def read_revenue_list(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as strings, with ``record_no`` numbering rows across files. Empty strings become null."""
    headers = REVENUE_LIST.headers.values()
    records = read_report(
        spark,
        path,
        StructType([StructField(header, StringType()) for header in headers]),
    )
    numbered = number_records(records, "record_no", per_file=False)
    return numbered.select(
        "record_no", *(nullif(header, lit("")).alias(header) for header in headers)
    )


def query_revenue_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the revenue list for ``data_dir`` to scratch space and read it back."""
    path = create_scratch_path(spark, "revenue-list")
    export_revenue_list(
        read_purchases(spark, data_dir), read_merchants(spark, data_dir), path
    )
    return read_revenue_list(spark, path)
