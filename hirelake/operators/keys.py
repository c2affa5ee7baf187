"""Surrogate keys: new rows always get ids above all stored ones, and stored ids never change."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.runtime import union_all
from hirelake.warehouse import Warehouse

# Fixed, so that the ids do not depend on the cluster size.
NUM_ID_BUCKETS = 65_536
ID_BUCKET_COLUMN = "_lane"


def highest_ids(warehouse: Warehouse, tables: Iterable[str]) -> dict[str, int]:
    """Return the maximum primary key of each table (0 if empty), using a single Spark job."""
    tables = list(tables)
    ids = union_all(
        warehouse[table].selectExpr(
            f"{index} AS part", f"{schemas.primary_key(table)} AS id"
        )
        for index, table in enumerate(tables)
    )
    max_ids = dict(ids.groupBy("part").max("id").collect())
    return {table: max_ids.get(index, 0) for index, table in enumerate(tables)}


def with_surrogate_ids(
    df: DataFrame, id_column: str, after_id: int, bucket_key: str, order: Sequence[str]
) -> DataFrame:
    """Add unique, deterministic ids above ``after_id``, increasing with ``order`` per key.

    Rows are hashed into buckets by ``bucket_key``, and ids within a bucket step by the number of
    buckets. This leaves gaps, but needs neither a global sort nor the other buckets' row counts.
    """
    return (
        with_id_bucket(df, bucket_key)
        .withColumn(id_column, surrogate_id(after_id, bucket_key, order))
        .drop(ID_BUCKET_COLUMN)
    )


def with_id_bucket(df: DataFrame, bucket_key: str) -> DataFrame:
    """Add `ID_BUCKET_COLUMN`. Windows partitioned by it first share the `surrogate_id` shuffle."""
    return df.withColumn(ID_BUCKET_COLUMN, _id_bucket(bucket_key))


def surrogate_id(
    after_id: int, bucket_key: str, order: Sequence[str], count_column: str = "*"
) -> Column:
    """Build the id expression of `with_surrogate_ids`, for rows from `with_id_bucket`.

    Rows with a null ``count_column`` do not consume an id.
    """
    bucket_window = Window.partitionBy(ID_BUCKET_COLUMN).orderBy(bucket_key, *order)
    running_count = F.count(count_column).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        (running_count - 1) * NUM_ID_BUCKETS + F.col(ID_BUCKET_COLUMN) + (after_id + 1)
    )


def compute_id_spans(
    df: DataFrame, bucket_key: str, count_columns: Sequence[str]
) -> dict[str, int]:
    """Return an upper bound on the id range `with_surrogate_ids` needs for each count column.

    Each of ``count_columns`` holds a number of rows per ``bucket_key``.
    """
    bucket_sizes = df.groupBy(_id_bucket(bucket_key)).agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    max_sizes = bucket_sizes.agg(*(F.max(name) for name in count_columns)).first()
    return {
        name: (max_size or 0) * NUM_ID_BUCKETS
        for name, max_size in zip(count_columns, max_sizes)
    }


def _id_bucket(bucket_key: str) -> Column:
    return F.pmod(F.xxhash64(bucket_key), F.lit(NUM_ID_BUCKETS))
