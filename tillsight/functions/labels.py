"""Expressions for filling missing values and classifying purchases."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from tillsight.functions import ColumnOrName, as_column

# Labels as they appear in the published reports.
UNKNOWN_CATEGORY = "Unknown category"
WITH_INSTALLMENTS = "With Installments"
WITHOUT_INSTALLMENTS = "Without Installments"
SAME_CATEGORY = "YES - Same category"
DIFFERENT_CATEGORY = "NO - Different category"


def fill_category(
    category: ColumnOrName = "category", label: str = UNKNOWN_CATEGORY
) -> Column:
    """Replace a null category with ``label``. Empty strings and spelling variants are left unchanged."""
    return coalesce(category, lit(label))


def name_or_id(
    name: ColumnOrName = "merchant_name", merchant_id: ColumnOrName = "merchant_id"
) -> Column:
    """Return the merchant name, falling back to the ID as a string if the name is null."""
    return coalesce(name, as_column(merchant_id).cast("string"))


def in_installments(
    installments: ColumnOrName = "installments", threshold: int = 1
) -> Column:
    """Return true for more than ``threshold`` payments. A null count is treated as paid upfront and returns false."""
    return coalesce(as_column(installments) > threshold, lit(False))


def installment_type(flag: ColumnOrName) -> Column:
    """Map an ``in_installments`` flag to its report label."""
    return when(as_column(flag), WITH_INSTALLMENTS).otherwise(WITHOUT_INSTALLMENTS)


def category_match_label(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the report label indicating whether two categories are equal. Nulls never match."""
    return when(as_column(left) == as_column(right), SAME_CATEGORY).otherwise(
        DIFFERENT_CATEGORY
    )
