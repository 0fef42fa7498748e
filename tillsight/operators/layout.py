"""Sort, format and rename typed results for report output."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillsight.functions.numbers import with_thousands


def format_thousands(df: DataFrame, *columns: str) -> DataFrame:
    """Format numeric columns as integer strings with comma separators. Columns missing from ``df`` are ignored."""
    return df.withColumns(
        {name: with_thousands(name) for name in columns if name in df.columns}
    )


def project(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``headers``, in mapping order."""
    return df.select(*(col(name).alias(header) for name, header in headers.items()))


@dataclass(frozen=True)
class Layout:
    """The output columns, sort order and number formatting of a report.

    Attributes:
        headers: Column names mapped to output headers, in output order.
        order: Sort columns mapped to directions, such as ``F.desc_nulls_last``. They need not appear in the output.
        thousands: Columns formatted as integers with comma separators.
    """

    headers: Mapping[str, str]
    order: Mapping[str, Callable[[str], Column]]
    thousands: tuple[str, ...] = ()

    def sort_keys(self) -> list[Column]:
        """Return the sort expressions. Apply them before numbers are formatted as strings."""
        return [direction(name) for name, direction in self.order.items()]

    def format(self, df: DataFrame) -> DataFrame:
        """Format and select the output columns, preserving row order."""
        return project(format_thousands(df, *self.thousands), self.headers)

    def present(self, df: DataFrame) -> DataFrame:
        """Sort the rows, then format and select the output columns."""
        return self.format(df.orderBy(*self.sort_keys()))
