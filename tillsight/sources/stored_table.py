"""Parquet tables with atomic commits and idempotent loads.

A load writes its rows to a new directory and then publishes a small commit file listing each partition's directories
and the most recently applied loads. Readers see the previous snapshot until that file appears, so a failed load can
safely be retried. Files are never modified or deleted. Only one writer at a time is supported.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod
from pyspark.sql.types import StructType

from tillsight.sources.files import Folder

# With merge-on-read layers, a small load writes only its own rows, and a partition is compacted once per this many loads.
MAX_LAYERS = 16
# Maximum number of sources tracked in a commit. Each evicted source is recorded with an empty marker file.
RECENT_SOURCES = 64

_PARTITION_COLUMN = "part"
_SALT_BUCKETS = 8


class LoadId(NamedTuple):
    """Idempotency key for a load. Loads from the same source must be applied in increasing ``number`` order."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    loads: dict[str, int] = field(default_factory=dict)
    layers: dict[str, list[str]] = field(default_factory=dict)


class StoredTable:
    """A partitioned table that supports incremental merges.

    Args:
        spark: The Spark session.
        path: The table's root directory.
        schema: The table schema, as a DDL string.
        partition: The partition expression. It must have bounded cardinality, such as months or buckets.
        combine: Reduces rows to one per key. It must be associative, and rows with the same key must belong to the
            same partition.
        max_layers: The number of layers, one per load, that a partition may hold before the next load compacts it.
            With 1 (copy-on-write), every load rewrites the partitions it touches and reads are plain scans. Higher
            values (merge-on-read) suit small, frequent loads: most write only their own rows, and readers combine
            the layers.
        rebalance: Whether to shuffle a load's rows by partition before writing. If disabled, each task writes a file
            for every partition it has rows for, which suits a ``combine`` that has just shuffled all the rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column,
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        max_layers: int = 1,
        rebalance: bool = True,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self._data = Folder(spark, path).child("data")
        self._commits = Folder(spark, path).child("commits")
        self._earlier_loads = Folder(spark, path).child("loads")
        self._partition = coalesce(partition.cast("string"), lit("none"))
        self._combine = combine
        self._max_layers = max_layers
        self._rebalance = rebalance

    def applied_loads(self) -> list[LoadId]:
        """Return the latest applied load for each source."""
        evicted_sources = (
            unquote(name.removeprefix("source="))
            for name in self._earlier_loads.folders()
        )
        loads = {
            source: max(numbers)
            for source in evicted_sources
            if (numbers := self._earlier_numbers(source))
        }
        return [LoadId(*entry) for entry in (loads | self._latest().loads).items()]

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of ``rows``."""
        return [row[0] for row in rows.select(self._partition).distinct().collect()]

    def read(
        self,
        partitions: Collection[str] | None = None,
        only: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        combined: bool = True,
    ) -> DataFrame:
        """Read a snapshot of the table or of the given partitions. Later loads don't affect the returned DataFrame.

        ``only`` filters rows by key before the layers are combined, so only matching rows are shuffled. Callers that
        aggregate by key anyway can pass ``combined=False`` to skip combining.
        """
        all_layers = self._latest().layers
        layers = [
            folders
            for name, folders in all_layers.items()
            if partitions is None or name in partitions
        ]
        if not combined:
            return only(self._scan(layers)).to(self.schema)
        compacted = only(
            self._scan([folders for folders in layers if len(folders) == 1])
        ).to(self.schema)
        uncompacted = [folders for folders in layers if len(folders) > 1]
        return (
            compacted.union(self._combined(only(self._scan(uncompacted))))
            if uncompacted
            else compacted
        )

    def merge(self, load: LoadId, changes: DataFrame) -> bool:
        """Merge ``changes`` into the table. Return False without writing if the load was already applied."""
        latest = self._latest()
        if self._includes(latest, load):
            return False
        changes = changes.to(self.schema)
        at_layer_limit = {
            name
            for name, folders in latest.layers.items()
            if len(folders) >= self._max_layers
        }
        to_compact = (
            at_layer_limit.intersection(self.partitions_of(changes))
            if at_layer_limit
            else set()
        )
        existing = self._scan([latest.layers[name] for name in to_compact])
        self._commit(latest, load, self._combined(existing.union(changes)), to_compact)
        return True

    def replace(
        self, load: LoadId, partitions: Collection[str], rows: DataFrame
    ) -> bool:
        """Overwrite ``partitions`` with ``rows``. Return False if the load was already applied."""
        latest = self._latest()
        if self._includes(latest, load):
            return False
        self._commit(latest, load, rows.to(self.schema), partitions)
        return True

    def unused_folders(self) -> list[str]:
        """List data directories unreferenced by the latest commit, for a retention job to delete between loads."""
        referenced = {
            folder for folders in self._latest().layers.values() for folder in folders
        }
        existing = (
            f"{write_id}/{name}"
            for write_id in self._data.folders()
            for name in self._data.child(write_id).folders()
        )
        return [
            f"{self._data.path}/{folder}"
            for folder in existing
            if folder not in referenced
        ]

    def _includes(self, latest: _Commit, load: LoadId) -> bool:
        applied = (
            [latest.loads[load.source]]
            if load.source in latest.loads
            else self._earlier_numbers(load.source)
        )
        return any(number >= load.number for number in applied)

    def _receipts(self, source: str) -> Folder:
        return self._earlier_loads.child(f"source={quote(source, safe='')}")

    def _earlier_numbers(self, source: str) -> list[int]:
        return [
            int(name)
            for name in self._receipts(source).files()
            if not name.startswith(".")
        ]

    def _recent_loads(self, latest: _Commit, load: LoadId) -> dict[str, int]:
        """Write marker files for evicted loads, then return the loads to record in the next commit, oldest first."""
        loads = [
            *(entry for entry in latest.loads.items() if entry[0] != load.source),
            load,
        ]
        for source, number in loads[:-RECENT_SOURCES]:
            if not self._receipts(source).has(str(number)):
                self._receipts(source).publish_text(str(number), "")
        return dict(loads[-RECENT_SOURCES:])

    def _combined(self, rows: DataFrame) -> DataFrame:
        return self._combine(rows).to(self.schema)

    def _scan(self, layers: list[list[str]]) -> DataFrame:
        paths = [
            f"{self._data.path}/{folder}" for folders in layers for folder in folders
        ]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _commit(
        self,
        latest: _Commit,
        load: LoadId,
        rows: DataFrame,
        replaced_partitions: Collection[str],
    ) -> None:
        version = latest.version + 1
        write_id = f"{version:010d}-{uuid.uuid4().hex}"
        target = self._data.child(write_id)
        partitioned = rows.withColumn(_PARTITION_COLUMN, self._partition)
        if self._rebalance:
            # Rebalance to avoid many small files. Salting spreads a large partition over several tasks, and adaptive
            # query execution splits those further if they are still too large.
            salted = partitioned.withColumn(
                "_salt", pmod(F.hash(*rows.columns), _SALT_BUCKETS)
            )
            partitioned = salted.hint("rebalance", _PARTITION_COLUMN, "_salt").drop(
                "_salt"
            )
        partitioned.write.parquet(target.path, partitionBy=_PARTITION_COLUMN)

        layers = {
            name: folders
            for name, folders in latest.layers.items()
            if name not in replaced_partitions
        }
        for folder in target.folders():
            name = unquote(folder.removeprefix(f"{_PARTITION_COLUMN}="))
            layers[name] = [*layers.get(name, []), f"{write_id}/{folder}"]
        commit = _Commit(version, self._recent_loads(latest, load), layers)
        self._commits.publish_text(
            _format_commit_filename(version), json.dumps(asdict(commit))
        )

    def _latest(self) -> _Commit:
        # Versions are contiguous, so exponential search finds the latest without listing potentially millions of files.
        def is_uncommitted(version: int) -> bool:
            return not self._commits.has(_format_commit_filename(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        version = bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_uncommitted
        )
        return (
            _Commit(
                **json.loads(self._commits.read_text(_format_commit_filename(version)))
            )
            if version
            else _Commit()
        )


def _format_commit_filename(version: int) -> str:
    return f"{version:010d}.json"
