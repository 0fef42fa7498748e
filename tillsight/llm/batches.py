"""Helpers for running NumPy code over Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))


def get_column_type(frame: DataFrame, column: str) -> str:
    """Return a column's data type as a DDL string."""
    return frame.schema[column].dataType.simpleString()


def map_partitions(
    frame: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition's batches through ``function``, which yields mappings of column name to values."""
    limit_arrow_batch_size(frame.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in function(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                [_to_arrow_array(columns[f.name], f.type) for f in arrow_schema],
                schema=arrow_schema,
            )

    return frame.mapInArrow(process_partition, schema)


def map_batches(
    frame: DataFrame, function: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Transform each Arrow batch with ``function``, which returns the output columns."""
    return map_partitions(frame, lambda batches: map(function, batches), schema)


def map_groups(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    function: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to batches of complete groups and their offsets. Many small groups share one call.

    ``keys`` must be non-null integer columns, and the caller must ensure that group sizes are bounded.
    """
    sorted_df = frame.repartition(*keys).sortWithinPartitions(*keys, *order)
    return map_partitions(
        sorted_df,
        lambda batches: (function(*args) for args in _rebatch_by_group(batches, keys)),
        schema,
    )


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary column's concatenated bytes and row offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_to_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    """Convert a binary column of equal-length values to a matrix."""
    return flatten_binary(values)[0].view(dtype).reshape(len(values), -1)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a binary column with one value per row."""
    arrow_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        arrow_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    )


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending with the total."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each (start, count) pair."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _to_arrow_array(
    values: Sequence | np.ndarray | pa.Array, arrow_type: pa.DataType
) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Align sorted batches to group boundaries, buffering each one's last group as it may continue in the next."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        key_changed = np.any(
            [np.diff(rows[key].to_numpy()) != 0 for key in keys], axis=0
        )
        group_starts = np.concatenate([[0], np.flatnonzero(key_changed) + 1])
        pending = rows.slice(group_starts[-1])
        if len(group_starts) > 1:
            yield rows.slice(0, group_starts[-1]), group_starts
    if pending is not None:
        yield pending, np.array([0, pending.num_rows])
