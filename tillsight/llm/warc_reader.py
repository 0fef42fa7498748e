"""Splittable WARC reader that processes each file in parallel.

Archives have no index, and a payload can contain arbitrary bytes, including complete records. An apparent record start
is therefore only a candidate. It is valid only if following record lengths from the start of the file reaches it.

1. Divide the files into splits. Each task finds its split's candidates and the successor offset that each one implies.
2. Use pointer jumping within each split to find the offset at which each candidate's chain exits the split.
3. Use pointer jumping across splits, in a logarithmic number of joins, to find where the valid chain enters each split.
4. Read the records from those entry points.
"""

import io
from collections.abc import Iterator
from math import ceil
from typing import BinaryIO
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, zeroifnull

from tillsight.llm.batches import Columns, map_partitions
from tillsight.llm.frames import stored
from tillsight.llm.warc_records import find_candidate_offsets, read_record, successor

SPLIT_BYTES = 4 * 2**20

_SPLITS_PER_TASK = 16
_BUFFER_BYTES = 2**20


class CorruptArchiveError(ValueError):
    """Raised when the chain of valid records ends before the end of the file."""


def read_archives(
    spark: SparkSession,
    folder: str,
    split_bytes: int = SPLIT_BYTES,
    allow_damage: bool = False,
) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files into rows of ``file``, ``offset``, ``fields`` and ``payload``.

    ``fields`` maps lowercase header names to their values. A truncated or corrupt file raises ``CorruptArchiveError``
    unless ``allow_damage`` is set, in which case the records before the corruption are returned. Empty files are
    skipped.
    """
    listing = spark.read.load(
        folder, format="binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    )
    files = listing.filter(col("length") > 0).select(
        col("path").alias("file"), "length"
    )
    n_splits = F.ceil(col("length") / split_bytes)
    total_splits, max_splits = files.agg(
        zeroifnull(F.sum(n_splits)), zeroifnull(F.max(n_splits))
    ).first()
    n_tasks = max(
        ceil(total_splits / _SPLITS_PER_TASK),
        min(total_splits, 2 * spark.sparkContext.defaultParallelism),
        1,
    )

    splits = files.withColumn(
        "start", explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    )
    splits = splits.withColumn(
        "stop", least(col("start") + split_bytes, "length")
    ).repartition(n_tasks)
    candidates = stored(
        map_partitions(
            splits,
            _find_candidates,
            "file string, offset long, successor long, exit long",
        )
    )
    entry_points = _find_split_entry_points(
        candidates, max(max_splits - 1, 0).bit_length()
    )
    if not allow_damage:
        _check_complete(files, entry_points)
    schema = "file string, offset long, fields map<string,string>, payload binary"
    return map_partitions(entry_points.repartition(n_tasks), _read_chains, schema)


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path for use inside a task."""
    parts = urlsplit(uri)
    if parts.scheme == "file":
        return fs.LocalFileSystem(), unquote(parts.path)
    return fs.FileSystem.from_uri(
        parts._replace(scheme="s3").geturl() if parts.scheme == "s3a" else uri
    )


def _open(uri: str) -> BinaryIO:
    file_system, path = resolve_uri(uri)
    return io.BufferedReader(file_system.open_input_file(path), _BUFFER_BYTES)


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        gzipped = split["file"].endswith(".gz")
        with _open(split["file"]) as stream:
            starts = find_candidate_offsets(
                stream, split["start"], split["stop"], gzipped
            )
            ranges = [
                (start, end)
                for start in starts
                if (end := successor(stream, start, split["length"], gzipped))
            ]
        if ranges:
            offsets, successors = np.array(ranges).T
            exits = _find_exit_offsets(offsets, successors)
            yield {
                "file": [split["file"]] * len(ranges),
                "offset": offsets,
                "successor": successors,
                "exit": exits,
            }


def _find_exit_offsets(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the first offset in each candidate's chain that is not a candidate in this split."""
    next_indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    pointers = np.where(
        offsets[next_indices] == successors, next_indices, np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length()):
        pointers = pointers[pointers]
    return successors[pointers]


def _find_split_entry_points(candidates: DataFrame, n_iterations: int) -> DataFrame:
    """Find the candidate at which the record chain from the start of each file enters each split.

    Each pointer jumping iteration doubles the number of splits covered.
    """
    join_keys = ["file", "offset"]
    reached = candidates.filter(col("offset") == 0).select(*join_keys)
    nodes = stored(
        candidates.join(
            reached.union(candidates.select("file", "exit")).distinct(),
            join_keys,
            "semi",
        )
    )
    edges = nodes.select(*join_keys, col("exit").alias("target"))
    for iteration in range(n_iterations):
        if iteration:
            next_hop = edges.toDF("file", "target", "beyond")
            edges = stored(
                edges.join(next_hop, ["file", "target"]).select(
                    *join_keys, col("beyond").alias("target")
                )
            )
        reached = stored(
            reached.union(reached.join(edges, join_keys).select("file", "target"))
        )
    return nodes.join(reached, join_keys, "semi").select(*join_keys, "exit")


def _check_complete(files: DataFrame, entry_points: DataFrame) -> None:
    ends = files.join(
        entry_points.groupBy("file").agg(F.max("exit").alias("end")), "file", "left"
    ).fillna({"end": 0})
    corrupt = ends.filter(col("end") != col("length")).orderBy("file").first()
    if corrupt:
        raise CorruptArchiveError(
            f"{corrupt.file}: no whole record at byte {corrupt.end} of {corrupt.length}"
        )


def _read_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for entry_point in (row for batch in batches for row in batch.to_pylist()):
        with _open(entry_point["file"]) as stream:
            stream.seek(entry_point["offset"])
            while stream.tell() < entry_point["exit"]:
                yield _read_record_batch(
                    stream, entry_point["file"], entry_point["exit"]
                )


def _read_record_batch(stream: BinaryIO, file: str, stop: int) -> Columns:
    """Read records until the stream reaches ``stop`` or their uncompressed size reaches ``_BUFFER_BYTES``."""
    offsets = []
    fields = []
    payloads = []
    batch_bytes = 0
    while (offset := stream.tell()) < stop and batch_bytes < _BUFFER_BYTES:
        record = read_record(stream, file.endswith(".gz"))
        offsets.append(offset)
        fields.append(record.fields)
        payloads.append(record.payload())
        batch_bytes += len(record.block)
    return {
        "file": [file] * len(offsets),
        "offset": offsets,
        "fields": fields,
        "payload": payloads,
    }
