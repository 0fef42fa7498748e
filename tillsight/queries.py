"""Discovery of the named queries that can be run against a data directory."""

import importlib
import pkgutil
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PREFIX = "query_"
_PACKAGES = (
    "tillsight.maintenance",
    "tillsight.models",
    "tillsight.plans",
    "tillsight.sources",
)


def discover_queries(packages: Iterable[str] = _PACKAGES) -> dict[str, Query]:
    """Find all ``query_<name>`` functions, by default in the purchase packages. No registration is needed."""
    queries = {}
    for package in packages:
        for module in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        ):
            members = vars(importlib.import_module(module.name)).items()
            queries.update(
                {
                    name.removeprefix(_PREFIX): query
                    for name, query in members
                    if name.startswith(_PREFIX)
                }
            )
    return queries
