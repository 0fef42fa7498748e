"""Scratch storage for intermediate results that is shared by all executors and survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillsight.sources.files import Folder

SHARED_DIR_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary one for as long as it runs.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors share"
        )
    folder = Folder(spark, f"file:{tempfile.gettempdir()}/tillsight-{uuid.uuid4().hex}")
    folder.create_for_this_application()
    sc.setCheckpointDir(folder.path)
    return sc.getCheckpointDir()


def create_scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path in a new shared subdirectory that is deleted when the application exits."""
    folder = Folder(spark, get_shared_dir(spark)).child(f"tillsight-{uuid.uuid4().hex}")
    folder.create_for_this_application()
    return f"{folder.path}/{name}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch Parquet table and read it back, so that it is computed only once.

    This truncates the lineage, survives executor loss, and replaces Spark's size estimate with the actual size, which
    downstream joins use to decide whether to broadcast.
    """
    spark = frame.sparkSession
    path = create_scratch_path(spark, "rows")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
