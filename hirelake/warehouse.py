"""Access the eleven warehouse tables through a single object."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from hirelake import schemas
from hirelake.runtime import empty_frame
from hirelake.sources.store import Snapshot, TableStore
from hirelake.sources.tables import read_table, table_path


class Warehouse:
    """The star schema and its audit log. Tables are loaded lazily on first access."""

    dim_company: DataFrame
    dim_location: DataFrame
    dim_role: DataFrame
    dim_portal: DataFrame
    dim_date: DataFrame
    dim_skill: DataFrame
    fact_job: DataFrame
    job_skill: DataFrame
    job_key_phrase: DataFrame
    job_entity: DataFrame
    audit_log: DataFrame

    def __init__(
        self, spark: SparkSession, open_table: Callable[[str], DataFrame | None]
    ):
        """``open_table`` returns a table by name, or None if the table should start empty."""
        self.spark = spark
        self._open_table = cache(open_table)

    @classmethod
    def of(cls, spark: SparkSession, **tables: DataFrame) -> Warehouse:
        """Create a warehouse from the given DataFrames; all other tables are empty."""
        return cls(spark, tables.get)

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Warehouse:
        """Open the star schema from Parquet tables in ``data_dir``, with an empty audit log."""
        return cls(
            spark,
            lambda name: (
                read_table(spark, data_dir, name)
                if name in schemas.STAR_SCHEMAS
                else None
            ),
        )

    @classmethod
    def at(cls, snapshot: Snapshot) -> Warehouse:
        """Return a warehouse pinned to the current state of a snapshot, even if it is a draft."""
        pinned = Snapshot(snapshot.store, snapshot.version, dict(snapshot.tables))
        return cls(
            pinned.spark, lambda name: pinned.read(name) if name in pinned else None
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Warehouse:
        """Open the latest table store version at ``path``, falling back to plain Parquet tables."""
        store = TableStore(spark, path)
        return (
            cls.at(store.latest())
            if store.has_version()
            else cls.in_folder(spark, path)
        )

    def replacing(self, **tables: DataFrame) -> Warehouse:
        """Return a copy of this warehouse with the given tables replaced."""
        return Warehouse(
            self.spark, lambda name: tables[name] if name in tables else self[name]
        )

    def __getitem__(self, name: str) -> DataFrame:
        schema = schemas.WAREHOUSE_SCHEMAS[name]
        table = self._open_table(name)
        return empty_frame(self.spark, schema) if table is None else table

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.WAREHOUSE_SCHEMAS:
            raise AttributeError(name)
        return self[name]


def adopt_warehouse(spark: SparkSession, data_dir: str, target: str) -> TableStore:
    """Initialize a store at ``target`` from the star schema in ``data_dir`` without copying it."""
    store = TableStore(spark, target)
    store.adopt(
        {
            name: (table_path(data_dir, name), schema)
            for name, schema in schemas.STAR_SCHEMAS.items()
        }
    )
    return store


def open_or_adopt(spark: SparkSession, data_dir: str, target: str) -> TableStore:
    """Open the store at ``target``, initializing it from ``data_dir`` if it has no versions."""
    store = TableStore(spark, target)
    return store if store.has_version() else adopt_warehouse(spark, data_dir, target)
