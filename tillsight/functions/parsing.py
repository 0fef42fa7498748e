"""Strict parsers for string columns. Invalid input returns null instead of raising an error.

Spark's casts are lenient (they accept ``1e3`` as an amount and ``2024-1`` as a date), so each cast is guarded by a
regex for the expected format.
"""

from pyspark.sql import Column
from pyspark.sql.functions import trim, when

from tillsight.functions import ColumnOrName, as_column
from tillsight.schemas import AMOUNT

_AMOUNT_PATTERN = r"-?[0-9]{1,16}(\.[0-9]{1,2})?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return true if the pattern matches the entire string. Unlike ``$``, this doesn't ignore a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def parse_amount(text: ColumnOrName) -> Column:
    """Parse an optional minus sign, 1 to 16 digits and up to two decimal places, after trimming spaces."""
    trimmed = trim(text)
    return when(is_full_match(trimmed, _AMOUNT_PATTERN), trimmed.try_cast(AMOUNT))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in exactly ``yyyy-MM-dd`` format."""
    return when(is_full_match(text, _DATE_PATTERN), as_column(text).try_cast("date"))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm:ss``, after trimming spaces."""
    trimmed = trim(text)
    return when(
        is_full_match(trimmed, f"{_DATE_PATTERN}([ T]{_TIME_PATTERN})?"),
        trimmed.try_cast("timestamp_ntz"),
    )
