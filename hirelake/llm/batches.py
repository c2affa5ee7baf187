"""Utilities for running NumPy over Arrow batches inside Spark tasks.

Variable-length lists are stored as one flat array plus ``offsets``: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from hirelake.runtime import is_local

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 1 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20
# Per-row overhead added to the text size, so that slices of very short texts are also bounded.
ROW_BYTES = 256
# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
SPLITMIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def _configure_workers(spark: SparkSession) -> None:
    """Set a small Arrow batch size if unset, and add the package to local workers' PYTHONPATH.

    Several copies of each batch are held off-heap, so Spark's default of 64 MB costs an executor
    hundreds of megabytes per core. Clusters get the package through ``--py-files``.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    if is_local(spark):
        environment = spark.sparkContext.environment
        root = str(Path(__file__).parents[2])
        paths = [
            path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
        ]
        environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*paths, root]))


def release_memory() -> None:
    """Release unused memory from Arrow's pool and the system allocator (NumPy and other C code).

    A worker lives as long as its executor, so each allocator would otherwise retain its peak
    allocation.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Stream each partition's Arrow batches through a function from this package."""
    _configure_workers(df.sparkSession)

    def apply(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply a function from this package to each group. The caller must bound the group size."""
    _configure_workers(df.sparkSession)

    def apply(group: pa.Table) -> pa.Table:
        return func(group)

    return df.groupBy(*keys).applyInArrow(apply, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a function returning a dict of columns to each slice. ``text`` must be non-null."""

    def apply(batches: Batches) -> Batches:
        for batch_slice in iter_text_slices(batches, slice_bytes):
            yield pa.record_batch(func(batch_slice))

    return map_batches(df, apply, schema)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Batches:
    """Yield slices of whole rows with about ``slice_bytes`` of ``text`` to bound memory usage."""
    for batch in batches:
        if batch.num_rows:
            row_offsets = lengths_to_offsets(
                pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
            )[:-1]
            split_points = np.flatnonzero(np.diff(row_offsets // slice_bytes)) + 1
            for start, end in pairwise([0, *split_points, batch.num_rows]):
                yield batch.slice(start, end - start)


def mix_hash(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash uint64 values with SplitMix64. Each seed gives a different bijection."""
    mixed = values + np.uint64((seed + 1) * GOLDEN_RATIO_64 % 2**64)
    for shift, multiplier in zip((30, 27), SPLITMIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_to_range(hashes: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Map 64-bit hashes uniformly onto ``range(size)``, preserving order."""
    shift = np.uint64(32)
    return ((hashes >> shift) * np.asarray(size, np.uint64) >> shift).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each value's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_lists(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    run_starts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate([[0], run_starts, [len(values)]])
        if len(values)
        else lengths_to_offsets([])
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of an Arrow list array."""
    return pc.list_flatten(column).to_numpy(), lengths_to_offsets(
        pc.list_value_length(column).to_numpy()
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack lists into a binary column, which Spark transfers without per-element processing."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack all rows of a binary column into one flat array."""
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)
