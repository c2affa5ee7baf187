"""Sync each job's skill links, key phrases and entities with its latest lists.

A null list leaves the stored rows unchanged and an empty list deletes them. Duplicate elements are
preserved: the n-th occurrence of a name matches the job's n-th stored row with that name, which
keeps its id and spelling. This makes syncing idempotent.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.functions.names import name_key
from hirelake.keysets import KeySet
from hirelake.operators.dimensions import DimensionMerge
from hirelake.operators.keys import ID_BUCKET_COLUMN, surrogate_id, with_id_bucket
from hirelake.runtime import materialize_compressed, get_shuffle_partitions

# Spark coalesces partitions by compressed size, a poor estimate of the memory that three sorts
# need. Above this many lists, keep the full shuffle partition count to avoid spilling.
FEW_LISTS = 100_000


@dataclass(frozen=True)
class ChildTable:
    """A job's child table, loaded from the array ``list_column`` and matched on ``identity``."""

    table: str
    list_column: str
    identity: tuple[str, ...]

    @property
    def id(self) -> str:
        return schemas.primary_key(self.table)

    @property
    def overwritten(self) -> list[str]:
        """The columns overwritten on a match, even when the incoming value is null."""
        key_columns = (self.id, "job_id", *self.identity)
        return [
            name
            for name in schemas.STAR_SCHEMAS[self.table].names
            if name not in key_columns
        ]

    def stated(self, batch: DataFrame) -> DataFrame:
        """Filter a batch to the rows with a non-null job id and list."""
        return batch.where(f"job_id IS NOT NULL AND {self.list_column} IS NOT NULL")

    def pairing_key(self) -> Column:
        """Return the key used to match incoming list elements to stored rows."""
        schema = schemas.STAR_SCHEMAS[self.table]
        key_parts = (
            (
                name_key(name).alias(name)
                if schema[name].dataType == schemas.TEXT
                else name
            )
            for name in self.identity
        )
        return F.struct("job_id", *key_parts)


SKILL_LINKS = ChildTable("job_skill", "skills", ("skill_id",))
KEY_PHRASES = ChildTable("job_key_phrase", "key_phrases", ("phrase",))
ENTITIES = ChildTable("job_entity", "entities", ("entity_name", "entity_type"))
CHILD_TABLES = (SKILL_LINKS, KEY_PHRASES, ENTITIES)


def sync_children(
    child: ChildTable,
    stored: DataFrame,
    batch: DataFrame,
    after_id: int,
    skill_merge: DimensionMerge | None = None,
    dedupe: bool = False,
    repeated_jobs: KeySet | None = None,
    is_new_table: bool = False,
) -> DataFrame:
    """Return a child table with the batch applied; new rows get ids above ``after_id``.

    Skill links also require ``skill_merge``, the batch's merge into the skill dimension. With
    ``dedupe``, only the first occurrence of each name is kept. ``repeated_jobs``, if given, must
    contain every job with multiple rows in the batch; all other jobs then skip the aggregation.
    ``is_new_table`` indicates that there are no stored rows to match against.
    """
    lists = _get_latest_lists(child, batch, repeated_jobs)
    if child is SKILL_LINKS:
        incoming = skill_merge.look_up(lists).select(
            "job_id", "position", *child.identity
        )
    else:
        incoming = lists.selectExpr(
            "job_id", f"posexplode({child.list_column}) AS (position, entry)"
        )
        incoming = incoming.select("job_id", "position", "entry.*")

    combined = incoming.unionByName(
        _find_reusable_rows(child, stored, lists), allowMissingColumns=True
    )
    combined = with_id_bucket(combined, "job_id")
    if lists.count() > FEW_LISTS:
        combined = combined.repartition(
            get_shuffle_partitions(stored.sparkSession), ID_BUCKET_COLUMN
        )
    combined = combined.withColumn(
        "fresh_id", surrogate_id(after_id, "job_id", ["position"], "position")
    )
    if is_new_table and not dedupe:
        columns = ("job_id", *child.identity, *child.overwritten)
        return combined.selectExpr(f"fresh_id AS {child.id}", *columns)
    # All three windows partition by id bucket, so incoming and stored rows share a single shuffle.
    occurrence_window = Window.partitionBy(
        ID_BUCKET_COLUMN, "pairing", "is_listed"
    ).orderBy("position", child.id)
    match_window = Window.partitionBy(ID_BUCKET_COLUMN, "pairing", "occurrence")
    stored_row = F.when(~F.col("is_listed"), F.struct(child.id, *child.identity))
    synced = (
        combined.withColumns(
            {"pairing": child.pairing_key(), "is_listed": F.isnotnull("position")}
        )
        .withColumn("occurrence", F.row_number().over(occurrence_window))
        .withColumn("paired", F.first(stored_row, ignorenulls=True).over(match_window))
        .where("is_listed AND occurrence = 1" if dedupe else "is_listed")
        .selectExpr(
            f"coalesce(paired.{child.id}, fresh_id) AS {child.id}",
            "job_id",
            *(f"coalesce(paired.{name}, {name}) AS {name}" for name in child.identity),
            *child.overwritten,
        )
    )
    unchanged = stored.join(lists, "job_id", "left_anti")
    return synced.union(unchanged.selectExpr(*synced.columns))


def _get_latest_lists(
    child: ChildTable, batch: DataFrame, repeated_jobs: KeySet | None
) -> DataFrame:
    """Return each job's latest list, materialised so that Spark can split skewed joins to it."""
    list_col = child.list_column
    list_rows = child.stated(batch)
    repeated_rows, unique_rows = (
        repeated_jobs.sift(list_rows)
        if repeated_jobs
        else (list_rows, list_rows.limit(0))
    )
    latest = repeated_rows.groupBy("job_id").agg(
        F.max_by(list_col, "ingest_seq").alias(list_col)
    )
    lists = latest.union(unique_rows.select("job_id", list_col))
    return materialize_compressed(lists.withColumn("list_size", F.size(list_col)))


def _find_reusable_rows(
    child: ChildTable, stored: DataFrame, lists: DataFrame
) -> DataFrame:
    """Return the stored rows that could match an incoming list element.

    A job can have any number of duplicate stored rows, but at most ``list_size`` of them can match.
    To limit skew, duplicates are salted and each salt group is capped at that many rows, lowest id
    first, before they are shuffled to a single partition.
    """
    salt = F.pmod(
        F.xxhash64(child.id), F.lit(get_shuffle_partitions(stored.sparkSession))
    )
    row_num = F.row_number().over(
        Window.partitionBy("pairing", "salt").orderBy(child.id)
    )
    return (
        stored.join(lists.select("job_id", "list_size"), "job_id")
        .withColumns({"pairing": child.pairing_key(), "salt": salt})
        .withColumn("turn", row_num)
        .where("turn <= list_size")
        .select(child.id, "job_id", *child.identity)
    )
