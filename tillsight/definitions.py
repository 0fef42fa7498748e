"""Load the reference SQL definitions stored alongside most query implementations.

Each ``<name>.sql`` defines one query over the input tables in DuckDB's dialect. It is written for clarity rather than
scale, so it serves both as an exact specification and as an independent check of the Spark job.
"""

from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def read_sql_definition(name: str, root: Path = PACKAGE_DIR) -> str:
    """Return the contents of ``<name>.sql``, which must match exactly one file under ``root``."""
    matches = list(root.rglob(f"{name}.sql"))
    if len(matches) != 1:
        raise LookupError(f"expected one {name}.sql below {root}, found {len(matches)}")
    return matches[0].read_text(encoding="utf-8")
