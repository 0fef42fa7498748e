"""Column expressions. All use Spark's built-in functions, so they run inside the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(col) if isinstance(col, str) else col


def prevent_inlining(expr: Column) -> Column:
    """Prevent Spark from inlining an expensive expression into every downstream filter that references it."""
    return explode(array(expr))
