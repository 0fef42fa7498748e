"""SparkSession setup for the CLI. Library functions work with any session."""

import os
from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a Python call site for every column expression takes longer than running the smaller reports.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A report run or micro-batch generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Use one class loader for all sessions so that the sessions cloned by a streaming query share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    # JVM case mapping is sufficient for header names and IDs, and loading ICU's takes seconds on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
}
# In local mode, Spark's default 1 GB of driver memory is too low and its 200 shuffle partitions are too many.
LOCAL_DEFAULTS = {
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 8),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, spark-submit sets the master, memory and partition counts."""
    defaults = (
        {**DEFAULTS, **LOCAL_DEFAULTS}
        if master and master.startswith("local")
        else DEFAULTS
    )
    conf = (
        SparkConf()
        .setAppName("tillsight")
        .setAll(list({**defaults, **(settings or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()
