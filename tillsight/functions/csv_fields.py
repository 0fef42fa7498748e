r"""Split potentially malformed CSV lines into fields.

Fields are comma-delimited. A field that starts with a double quote extends to its closing quote, or to the end of the
line if unclosed, and ``\"`` escapes a quote inside it. ``from_csv`` is unsuitable here: it requires one schema for all
lines and doesn't report a line's field count or unclosed quotes.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    element_at,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
)

from tillsight.functions import ColumnOrName, as_column
from tillsight.functions.parsing import is_full_match

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"\\]++|\\"?+)*+'
_COMMA_AND_FIELD = rf',((?:"{_QUOTED_TEXT})?+[^,]*+)'


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into an array of fields, preserving their quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), line), lit(_COMMA_AND_FIELD), 1
    )
    return when(as_column(line).contains('"'), quote_aware_fields).otherwise(
        split(line, ",")
    )


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field from ``split_fields``. Empty strings become null."""
    unquoted = replace(
        regexp_extract(field, f'"({_QUOTED_TEXT})', 1), lit('\\"'), lit('"')
    )
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))


def has_unclosed_quote(fields: ColumnOrName) -> Column:
    """Return true if the last field from ``split_fields`` has an unclosed quote."""
    return is_full_match(element_at(fields, -1), f'"{_QUOTED_TEXT}')
