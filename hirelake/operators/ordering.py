"""Global row numbers and running aggregates without a single-partition sort.

Rows are split into range partitions of roughly equal size, each processed by its own task. Only
one summary row per partition is collected, to compute the starting offsets of later partitions.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.values import last_non_null, long_array_literal
from hirelake.runtime import new_scratch_path, get_shuffle_partitions, write_table

BLOCK_COLUMN = "_block"
MIN_BLOCK_ROWS = 5_000


def number_rows_by_part(
    df: DataFrame,
    partition_column: str,
    partition_values: Sequence[str],
    order: Sequence[Column | str],
    name: str,
) -> dict[str, DataFrame]:
    """Split ``df`` by ``partition_column`` and number each partition's rows from 1.

    ``order`` must have no ties. ``partition_values`` are the values of that column and must be
    plain words, as they are used in paths. The partitions are materialised, so the row numbers are
    stable and Spark knows the size of each.
    """
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession)
    sorted_df = df.repartitionByRange(partition_column, *order).sortWithinPartitions(
        partition_column, *order
    )
    position_columns = {
        "_task": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    staged_df = write_table(
        sorted_df.withColumns(position_columns), path, [partition_column]
    )
    task_stats = sorted(
        staged_df.groupBy(partition_column, "_task")
        .agg(F.min("_place"), F.count("*"))
        .collect()
    )
    data_df = staged_df.drop(partition_column)

    def number_partition(value: str) -> DataFrame:
        offsets, rows_before = {}, 0
        for _, task, first_position, size in (
            stats for stats in task_stats if stats[partition_column] == value
        ):
            offsets[task] = rows_before + 1 - first_position
            rows_before += size
        offset_array = long_array_literal(
            [offsets.get(task, 0) for task in range(max(offsets, default=0) + 1)]
        )
        partition_path = f"{path}/{partition_column}={value}"
        partition_df = (
            spark.read.schema(data_df.schema).parquet(partition_path)
            if offsets
            else data_df.limit(0)
        )
        return partition_df.withColumn(
            name, F.col("_place") + F.get(offset_array, "_task")
        ).drop(*position_columns)

    return {value: number_partition(value) for value in partition_values}


def number_rows(
    df: DataFrame, order: Sequence[Column | str], name: str, after: int = 0
) -> DataFrame:
    """Add materialised, consecutive row numbers from ``after + 1``. ``order`` must have no ties."""
    tagged_df = df.withColumn("only_part", F.lit("whole"))
    numbered_df = number_rows_by_part(tagged_df, "only_part", ["whole"], order, name)[
        "whole"
    ]
    return numbered_df.withColumn(name, F.col(name) + after)


def top_n(
    df: DataFrame, order: Sequence[Column | str], limit: int | None, name: str
) -> DataFrame:
    """Return the first ``limit`` rows by ``order`` (all if None), ranked from 1 in ``name``."""
    if limit is None:
        numbered_df = number_rows(df, order, name)
        return numbered_df.withColumn(name, F.col(name).cast("int")).orderBy(name)
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).withColumn(name, rank)


def top_n_per_group(
    df: DataFrame,
    group_columns: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    name: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, ranked from 1 in ``name``.

    Spark applies a small limit in each task before the shuffle, which shrinks skewed groups.
    """
    rank = F.row_number().over(Window.partitionBy(*group_columns).orderBy(*order))
    return df.withColumn(name, rank).where(F.col(name) <= limit)


class RunningTotal(NamedTuple):
    """The ``rows`` with `BLOCK_COLUMN` and an exclusive running total, and the grand ``total``."""

    rows: DataFrame
    total: int


def compute_running_total(
    df: DataFrame, order: str, weight: Column, name: str
) -> RunningTotal:
    """Add the sum of ``weight`` over all preceding rows. ``order`` is a unique bigint column."""
    range_stats = sorted(
        df.select(order, weight.alias("weight"))
        .repartitionByRange(get_shuffle_partitions(df.sparkSession), order)
        .groupBy(F.spark_partition_id().alias("task"))
        .agg(
            F.min(order).alias("start"),
            F.count("*").alias("size"),
            F.sum("weight").alias("sum"),
        )
        .collect()
    )
    prefix_sums = list(accumulate((stats["sum"] for stats in range_stats), initial=0))
    row_count = sum(stats["size"] for stats in range_stats)
    ranges_per_block = max(1, len(range_stats) * MIN_BLOCK_ROWS // max(row_count, 1))
    block_starts = [stats["start"] for stats in range_stats[::ranges_per_block]]

    blocked_df = df.withColumn(BLOCK_COLUMN, _floor_index(block_starts, F.col(order)))
    running_window = (
        Window.partitionBy(BLOCK_COLUMN)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    block_offset = F.get(
        long_array_literal(prefix_sums[::ranges_per_block]), F.col(BLOCK_COLUMN)
    )
    result_df = blocked_df.repartitionById(
        max(len(block_starts), 1), BLOCK_COLUMN
    ).withColumn(name, block_offset + F.sum(weight).over(running_window) - weight)
    return RunningTotal(result_df, prefix_sums[-1])


def _floor_index(starts: Sequence[int], value: Column) -> Column:
    """Binary-search the sorted ``starts`` for the index of the last one at or below ``value``."""
    strides = [1 << bit for bit in reversed(range(max(len(starts), 1).bit_length()))]
    bounds = long_array_literal(starts)
    return F.aggregate(
        F.lit(strides),
        F.lit(0),
        lambda index, stride: F.when(
            F.get(bounds, index + stride) <= value, index + stride
        ).otherwise(index),
    )


def forward_fill(
    df: DataFrame, key: str, order: str, value_column: str, initial: DataFrame
) -> DataFrame:
    """Forward-fill nulls in ``value_column`` per key, and flag the first row of each new key.

    ``df`` must come from `compute_running_total`. ``initial`` has one row per existing key, with
    its starting value. The added ``is_first`` is true on the first row of a key not in ``initial``.
    A skewed key is processed block by block, and only its last value from each block is shuffled
    to a single task.
    """
    preceding_blocks = (
        Window.partitionBy(key)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_values = initial.select(
        key, F.col(value_column).alias("_initial"), F.lit(True).alias("_known")
    )
    carry_over_df = (
        df.groupBy(BLOCK_COLUMN, key)
        .agg(last_non_null(value_column, order).alias("_last"))
        .join(initial_values, key, "left")
        .select(
            BLOCK_COLUMN,
            key,
            F.coalesce(
                F.last("_last", ignorenulls=True).over(preceding_blocks), "_initial"
            ).alias("_in"),
            (
                F.isnull("_known")
                & F.isnull(F.last(BLOCK_COLUMN).over(preceding_blocks))
            ).alias("_opens"),
        )
    )
    running_window = (
        Window.partitionBy(BLOCK_COLUMN, key)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    block_filled_df = df.withColumns(
        {
            value_column: F.last(value_column, ignorenulls=True).over(running_window),
            "_turn": F.row_number().over(running_window),
        }
    )
    return (
        block_filled_df.join(carry_over_df, [BLOCK_COLUMN, key])
        .withColumns(
            {
                value_column: F.coalesce(value_column, "_in"),
                "is_first": F.col("_opens") & (F.col("_turn") == 1),
            }
        )
        .drop("_in", "_opens", "_turn")
    )
