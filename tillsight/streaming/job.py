"""Base class for streaming jobs, providing a file source and exactly-once micro-batch processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillsight import schemas
from tillsight.sources.files import Folder
from tillsight.sources.stored_table import MAX_LAYERS, LoadId

MAX_FILES_PER_BATCH = 1000
# Late data makes nearly every batch span several monthly partitions. Layers limit rewrites to one in this many batches.
STREAM_LAYERS = MAX_LAYERS

_CHECKPOINT_DIR = "checkpoint"


class StreamingJob(ABC):
    """Streams Parquet files from a landing directory and applies each micro-batch to stored tables.

    The tables and the checkpoint are both stored under ``path``. On restart, Spark replays the uncommitted batch
    with the same batch ID, and each table skips it if it has already committed that ID.
    """

    INPUT_SCHEMA = schemas.PURCHASES

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def apply(self, load_id: LoadId, batch_df: DataFrame) -> None:
        """Apply a micro-batch to the tables. Must be idempotent: the batch may already be partly or fully applied."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of all batches applied so far."""

    def start(
        self,
        landing_dir: str,
        every: str | None = None,
        max_files_per_batch: int = MAX_FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Start or resume the streaming query.

        ``every`` is the trigger interval, e.g. ``5 minutes``. If omitted, the query processes all available files
        and stops.
        """
        subdirs = Folder(self.spark, self.path).folders()
        if subdirs and _CHECKPOINT_DIR not in subdirs:
            # Batch IDs would restart at 0, and the tables would skip new batches as already committed.
            raise FileNotFoundError(
                f"{self.path} has tables but no checkpoint; start the job in a new folder"
            )
        reader = self.spark.readStream.schema(self.INPUT_SCHEMA).option(
            "maxFilesPerTrigger", max_files_per_batch
        )
        return (
            # By default, Spark silently ignores files modified more than a week before the newest file.
            reader.option("maxFileAge", "36500d")
            .parquet(landing_dir)
            .writeStream.foreachBatch(
                lambda batch_df, batch_id: self.apply(
                    LoadId("stream", batch_id), batch_df
                )
            )
            .option("checkpointLocation", f"{self.path}/{_CHECKPOINT_DIR}")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )

    def catch_up(
        self, landing_dir: str, max_files_per_batch: int = MAX_FILES_PER_BATCH
    ) -> None:
        """Process all files that have arrived since the last run, blocking until done."""
        self.start(
            landing_dir, max_files_per_batch=max_files_per_batch
        ).awaitTermination()
