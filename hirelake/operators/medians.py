"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.runtime import materialize


def exact_medians(
    df: DataFrame, group_columns: Sequence[str], value_column: str
) -> DataFrame:
    """Return the ``size`` and ``median`` of each group's non-null values. Keys must not be null.

    Spark's built-in median collects a whole group in one task. Here equal values are counted first
    and the counts are range-partitioned, which spreads a skewed group over many tasks. Partition
    sizes identify the one or two partitions that contain the median, and only those are sorted.
    """
    value_counts = (
        df.where(F.isnotnull(value_column))
        .groupBy(*group_columns, value_column)
        .count()
    )
    partitioned_counts = materialize(
        value_counts.repartitionByRange(*group_columns, value_column).withColumn(
            "part", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_columns)
    cumulative_partition_size = F.sum("held").over(group_window.orderBy("part"))
    median_partitions = (
        partitioned_counts.groupBy(*group_columns, "part")
        .agg(F.sum("count").alias("held"))
        .withColumn("size", F.sum("held").over(group_window))
        .withColumn("below", cumulative_partition_size - F.col("held"))
        .withColumns(
            {"lower": F.expr("(size + 1) DIV 2"), "upper": F.expr("size DIV 2 + 1")}
        )
        .where("below < upper AND below + held >= lower")
    )
    cumulative_value_count = F.sum("count").over(
        Window.partitionBy(*group_columns, "part").orderBy(value_column)
    )
    return (
        partitioned_counts.join(median_partitions, [*group_columns, "part"])
        .withColumn("through", F.col("below") + cumulative_value_count)
        .where("through - count < upper AND through >= lower")
        .groupBy(*group_columns, "size")
        .agg(((F.min(value_column) + F.max(value_column)) / 2).alias("median"))
    )
