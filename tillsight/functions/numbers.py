"""Arithmetic on monetary amounts and counts. Sums remain exact decimals; division by zero returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_number,
    lit,
    try_divide,
    try_mod,
    when,
)

from tillsight.functions import ColumnOrName, as_column
from tillsight.schemas import MONEY


def to_money(value: ColumnOrName) -> Column:
    """Cast to ``decimal(28,2)``, the type of a summed amount."""
    return as_column(value).cast(MONEY.simpleString())


def to_money_or_zero(value: ColumnOrName) -> Column:
    """Like ``to_money``, but replace null with zero."""
    return to_money(coalesce(value, lit(0)))


def sum_where(
    condition: ColumnOrName, value: ColumnOrName = "purchase_amount"
) -> Column:
    """Sum ``value`` over the rows matching ``condition``. Return null if no rows match."""
    return F.sum(when(as_column(condition), as_column(value)))


def ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient as a double."""
    return try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def ratio_to_positive(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Like ``ratio``, but also return null for a negative divisor, where shares and growth rates are not meaningful."""
    return when(as_column(divisor) > 0, ratio(dividend, divisor))


def exact_percent(part: ColumnOrName, total: ColumnOrName, decimals: int = 1) -> Column:
    """Return ``part`` as a percentage of ``total`` for counts or monetary sums, rounded once, half away from zero."""
    part, total = to_money(part), to_money(total)
    # Spark rounds every decimal quotient, so subtract the remainder before dividing.
    dividend = F.abs(part) * (200 * 10**decimals) + F.abs(total)
    divisor = F.abs(total) * 2
    scaled_percent = try_divide(dividend - try_mod(dividend, divisor), divisor)
    return (
        when((part < 0) == (total < 0), scaled_percent)
        .otherwise(-scaled_percent)
        .cast("double")
        / 10**decimals
    )


def margin_percent(
    part: ColumnOrName, total: ColumnOrName, decimals: int = 1
) -> Column:
    """Return ``part`` as a percentage of ``total`` for floating-point model estimates, rounded half up."""
    return F.round(ratio(part, total) * 100, decimals)


def with_thousands(value: ColumnOrName) -> Column:
    """Round half-even to an integer and format with thousands separators, e.g. 1234.5 becomes ``1,234``."""
    return format_number(value, 0)
