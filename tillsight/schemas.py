"""Input schemas and required-column validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AMOUNT = DecimalType(18, 2)
MONEY = DecimalType(28, 2)

PURCHASE_COLUMNS = (
    "merchant_id",
    "city_id",
    "state_id",
    "category",
    "purchase_amount",
    "purchase_date",
    "installments",
)
MERCHANT_COLUMNS = ("merchant_id", "merchant_name")
MERCHANT_UPDATE_COLUMNS = (
    "update_id",
    "merchant_id",
    "merchant_name",
    "removed",
    "changed_at",
)
TEXT_LINE_COLUMNS = ("file_name", "line_no", "line")

PURCHASES = StructType(
    [
        StructField("merchant_id", StringType()),
        StructField("city_id", IntegerType()),
        StructField("state_id", IntegerType()),
        StructField("category", StringType()),
        StructField("purchase_amount", AMOUNT),
        StructField("purchase_date", TimestampNTZType()),
        StructField("installments", IntegerType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

PURCHASE_FEED = StructType(
    [
        StructField("record_id", LongType()),
        StructField("batch_no", IntegerType()),
        StructField("merchant_id", StringType()),
        StructField("city_id", IntegerType()),
        StructField("state_id", IntegerType()),
        StructField("category", StringType()),
        StructField("purchase_amount", StringType()),
        StructField("purchase_date", StringType()),
        StructField("installments", IntegerType()),
    ]
)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source: str, missing: Iterable[str]):
        self.missing = tuple(missing)
        super().__init__(
            f"{source}: missing required column(s) {', '.join(self.missing)}"
        )


def require_columns(df: DataFrame, names: Iterable[str], source: str) -> DataFrame:
    """Resolve the lowercase ``names`` case-insensitively in ``df`` and rename the columns to match.

    Other columns pass through. Raises ``MissingColumnsError`` listing every missing column.
    """
    columns_by_lowercase = {column.lower(): column for column in df.columns}
    resolved = {name: columns_by_lowercase.get(name) for name in names}
    missing = [name for name, actual_name in resolved.items() if actual_name is None]
    if missing:
        raise MissingColumnsError(source, missing)
    renames = {
        actual_name: name
        for name, actual_name in resolved.items()
        if actual_name != name
    }
    return df.withColumnsRenamed(renames) if renames else df
