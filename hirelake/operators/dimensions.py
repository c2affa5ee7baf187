"""Batch upserts for the six dimension tables.

The result is equivalent to applying the postings one by one in ``ingest_seq`` order: stored rows
keep their id and spelling, new natural keys keep their first-seen spelling and are assigned ids in
order of first arrival, and each attribute takes its last non-null value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.functions.calendar import date_attributes
from hirelake.functions.names import composite_key
from hirelake.functions.values import last_non_null
from hirelake.operators.keys import highest_ids
from hirelake.operators.ordering import number_rows_by_part
from hirelake.runtime import run_in_parallel, union_all
from hirelake.warehouse import Warehouse


@dataclass(frozen=True)
class Dimension:
    """A dimension table with natural key columns ``names``; ``title`` prefixes its audit text."""

    table: str
    title: str
    names: tuple[str, ...]

    @property
    def id(self) -> str:
        return schemas.primary_key(self.table)

    @property
    def columns(self) -> list[str]:
        return schemas.STAR_SCHEMAS[self.table].names

    @property
    def attributes(self) -> list[str]:
        return [
            name for name in self.columns if name != self.id and name not in self.names
        ]

    @property
    def posting_columns(self) -> tuple[str, ...]:
        """The posting columns that supply the natural key."""
        return self.names

    def key(self) -> Column:
        """Return the string join key for a dimension row or mention; null if any part is null."""
        return composite_key(*self.names)

    def label(self) -> Column:
        """Format a dimension row for the audit log."""
        return F.concat_ws(", ", *self.names)

    def mentions(self, postings: DataFrame) -> DataFrame:
        """Return one row per mention, with its posting columns, natural key and ``position``."""
        return postings.selectExpr("*", "0 AS position")

    def mention_count(self) -> Column:
        """Return the number of references to this dimension in a complete posting."""
        return F.lit(1)

    def derived(self) -> dict[str, Column]:
        """Return the attributes that postings do not supply; a null keeps the stored value."""
        return {}


class DateDimension(Dimension):
    """The date dimension, with rows only for the non-null dates seen in postings."""

    posting_columns = ("posting_date",)

    def key(self) -> Column:
        return F.col("full_date").cast("string")

    def label(self) -> Column:
        return self.key()

    def mentions(self, postings: DataFrame) -> DataFrame:
        return postings.selectExpr("*", "0 AS position", "posting_date AS full_date")

    def mention_count(self) -> Column:
        return F.isnotnull("posting_date").cast("int")

    def derived(self) -> dict[str, Column]:
        return date_attributes("full_date")


class SkillDimension(Dimension):
    """The skill dimension. Each element of ``skills`` is a mention; postings have no categories."""

    posting_columns = ("skills",)

    def mentions(self, postings: DataFrame) -> DataFrame:
        return postings.selectExpr("*", "posexplode(skills) AS (position, skill_name)")

    def mention_count(self) -> Column:
        return F.coalesce(F.array_size("skills"), F.lit(0))

    def derived(self) -> dict[str, Column]:
        return {"skill_category": F.lit(None).cast("string")}


COMPANY = Dimension("dim_company", "Company", ("company_name",))
LOCATION = Dimension("dim_location", "Location", ("city", "country"))
ROLE = Dimension("dim_role", "Role", ("role_name",))
PORTAL = Dimension("dim_portal", "Portal", ("portal_name",))
DATE = DateDimension("dim_date", "Date", ("full_date",))
SKILL = SkillDimension("dim_skill", "Skill", ("skill_name",))

# Listed in the order they are upserted for each posting.
FACT_DIMENSIONS = (COMPANY, LOCATION, ROLE, PORTAL, DATE)
DIMENSIONS = (*FACT_DIMENSIONS, SKILL)


@dataclass(frozen=True)
class DimensionMerge:
    """The result of merging a batch into a dimension.

    ``touched`` has one row per natural key in the batch, with its ``match_key``, id, spelling,
    incoming attributes and number of ``mentions``. For new keys, ``created_by`` identifies the
    first mention.
    """

    dimension: Dimension
    stored: DataFrame
    touched: DataFrame

    def outcomes(self) -> DataFrame:
        """Return the merged dimension with each row's ``mentions`` and ``outcome``."""
        dimension = self.dimension
        incoming = F.struct("mentions", *dimension.attributes).alias("incoming")
        matched = self.touched.where("created_by IS NULL").select(
            dimension.id, incoming
        )
        existing = self.stored.join(matched, dimension.id, "left").selectExpr(
            dimension.id,
            *dimension.names,
            *(
                f"coalesce(incoming.{name}, {name}) AS {name}"
                for name in dimension.attributes
            ),
            "coalesce(incoming.mentions, 0) AS mentions",
            "IF(incoming IS NULL, 'untouched', 'updated') AS outcome",
        )
        return existing.unionByName(self._created("mentions", "'inserted' AS outcome"))

    def table(self) -> DataFrame:
        """Return the merged dimension table."""
        if not self.dimension.attributes:
            return self.stored.unionByName(self._created())
        return self.outcomes().drop("mentions", "outcome")

    def with_attributes(self, attributes_df: DataFrame) -> DimensionMerge:
        """Return a copy with incoming attributes taken from ``attributes_df`` by natural key."""
        attributes = self.dimension.attributes
        attributes_by_key = attributes_df.groupBy(
            self.dimension.key().alias("match_key")
        ).agg(*(F.max(name).alias(name) for name in attributes))
        touched = self.touched.drop(*attributes).join(
            attributes_by_key, "match_key", "left"
        )
        return DimensionMerge(self.dimension, self.stored, touched)

    def look_up(self, postings: DataFrame, *extra_cols: Column | str) -> DataFrame:
        """Join each mention in ``postings`` to its id and any ``extra_cols`` from ``touched``."""
        dimension = self.dimension
        lookup = self.touched.select("match_key", dimension.id, *extra_cols)
        keyed_mentions = dimension.mentions(postings).withColumn(
            "match_key", dimension.key()
        )
        return keyed_mentions.join(lookup, "match_key", "left").drop("match_key")

    def _created(self, *extra_exprs: str) -> DataFrame:
        inserted = self.touched.where("created_by IS NOT NULL")
        return inserted.selectExpr(*self.dimension.columns, *extra_exprs)


DimensionMerges = Mapping[Dimension, DimensionMerge]


def merge_dimensions(
    warehouse: Warehouse, postings: DataFrame, dimensions: Sequence[Dimension]
) -> DimensionMerges:
    """Merge conformed postings into several dimensions, sharing Spark stages between them.

    New surrogate keys continue from each table's maximum id.
    """
    tables = [dimension.table for dimension in dimensions]

    def number_new_keys() -> dict[str, DataFrame]:
        natural_keys = _resolve_natural_keys(warehouse, postings, dimensions)
        new_keys_first = [F.asc_nulls_first("stored_id"), "created_by"]
        return number_rows_by_part(
            natural_keys, "dimension", tables, new_keys_first, "turn"
        )

    numbered_keys, max_ids = run_in_parallel(
        warehouse.spark, [number_new_keys, lambda: highest_ids(warehouse, tables)]
    )

    def build_merge(dimension: Dimension) -> DimensionMerge:
        resolved_id = F.expr(f"coalesce(stored_id, {max_ids[dimension.table]} + turn)")
        added_columns = {dimension.id: resolved_id, **dimension.derived()}
        touched = numbered_keys[dimension.table].withColumns(added_columns)
        return DimensionMerge(dimension, warehouse[dimension.table], touched)

    return {dimension: build_merge(dimension) for dimension in dimensions}


def _resolve_natural_keys(
    warehouse: Warehouse, postings: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Return one row per ``dimension`` and incoming natural key, with its ``stored_id`` if any.

    Stored rows and mentions are unioned and aggregated rather than joined. Partial aggregation
    reduces each task's input to one row per key, so a hot key shared by a third of all postings
    causes no skew. Each key resolves to its lowest stored id, or else to its earliest mention.
    """
    key_columns, attribute_columns, candidate_dfs = [], [], []
    for dimension in dimensions:
        derived = dimension.derived()
        attributes = [name for name in dimension.attributes if name not in derived]
        group_keys = [
            dimension.key().alias("match_key"),
            F.lit(dimension.table).alias("dimension"),
        ]
        stored = warehouse[dimension.table].withColumnRenamed(dimension.id, "stored_id")
        candidate_dfs += [
            stored.select(*group_keys, *dimension.names, "stored_id"),
            _deduplicate_mentions(dimension, postings, attributes).select(
                *group_keys, "*"
            ),
        ]
        key_columns += dimension.names
        attribute_columns += attributes

    precedence = F.struct(
        F.isnull("stored_id"), "stored_id", "ingest_seq", "position", *key_columns
    )
    return (
        union_all(candidate_dfs, fill_missing=True)
        .groupBy("match_key", "dimension")
        .agg(
            F.min(precedence).alias("owner"),
            F.expr("sum(IF(match_key IS NULL, 0, mentions)) AS mentions"),
            *(
                last_non_null(name, "last_seq").alias(name)
                for name in attribute_columns
            ),
        )
        .where("mentions > 0")
        .selectExpr("match_key", "dimension", "mentions", "owner.*", *attribute_columns)
        .withColumn(
            "created_by",
            F.when(F.isnull("stored_id"), F.struct("ingest_seq", "position")),
        )
        .drop("ingest_seq", "position")
    )


def _deduplicate_mentions(
    dimension: Dimension, postings: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Deduplicate mentions, keeping their count and their first and last ``ingest_seq``.

    Spark uses hash aggregation for numeric aggregates but falls back to sort-based aggregation for
    strings, so duplicates are removed before any spelling or attribute is selected.
    """
    return (
        dimension.mentions(postings)
        .groupBy(*dimension.names, *attributes, "position")
        .agg(
            F.count("ingest_seq").alias("mentions"),
            # Nulls sort before all sequence numbers.
            F.expr(
                "IF(bool_or(ingest_seq IS NULL), NULL, min(ingest_seq)) AS ingest_seq"
            ),
            F.max("ingest_seq").alias("last_seq"),
        )
    )
