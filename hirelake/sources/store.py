"""A versioned store of Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, and overwriting a directory that a plan is reading destroys its
data. Every change is therefore written to new directories and committed by a small manifest::

    <root>/<table>/write=<id>/...      immutable data files
    <root>/_versions/<number>.json     manifest listing each table's directories

Readers see all of a change or none of it, and a failed job leaves only unreferenced directories.
Row-level changes are copy-on-write: Spark rewrites the affected partitions, and the next version
reuses the rest. A store expects one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelake.keysets import KeySet
from hirelake.runtime import COMPACT_CODEC, empty_frame, run_in_parallel, materialize
from hirelake.sources import filesystem

BUCKET = "bucket"
BUCKETS_SETTING = "spark.hirelake.store.buckets"
DEFAULT_BUCKETS = 8
# Up to this many buckets, large writes skip the shuffle and each task writes one file per bucket.
FILES_PER_TASK = 16


@dataclass(frozen=True)
class TableLayout:
    """A table's physical layout: either partitioned by ``partition_by`` or hashed on ``bucket_by``
    into ``buckets`` directories, with each file sorted by ``sort_by``.
    """

    partition_by: Sequence[str] = ()
    bucket_by: str | None = None
    buckets: int = 1
    sort_by: Sequence[str] = ()

    @property
    def folder_columns(self) -> list[str]:
        return [BUCKET] if self.bucket_by else list(self.partition_by)

    def bucketed(self, spark: SparkSession, key: str) -> TableLayout:
        """Return a copy of this layout bucketed by ``key``, using the session's bucket count."""
        num_buckets = int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        return replace(self, bucket_by=key, buckets=num_buckets)

    def addressed(self, df: DataFrame) -> DataFrame:
        """Add the bucket column if needed, so that the result has all `folder_columns`."""
        if not self.bucket_by:
            return df
        return df.withColumn(
            BUCKET, F.pmod(F.xxhash64(self.bucket_by), F.lit(self.buckets))
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partition directory names for ``df``. Requires a single partition column."""
        (partition_col,) = self.folder_columns
        values = self.addressed(df).select(partition_col).distinct().collect()
        return {f"{partition_col}={value}" for (value,) in values}

    def arranged(self, df: DataFrame, plentiful: bool = False) -> DataFrame:
        """Repartition and sort ``df`` for writing. Large partitions span multiple tasks and files.

        Rebalancing by bucket only avoids small files, so large (``plentiful``) writes can skip it.
        """
        df = self.addressed(df)
        sort_cols = [*self.folder_columns, *self.sort_by]
        if self.sort_by:
            return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        if not self.bucket_by or (plentiful and self.buckets <= FILES_PER_TASK):
            return df
        return df.hint("rebalance", BUCKET)


def _as_key_set(keys: DataFrame | KeySet) -> KeySet:
    return keys if isinstance(keys, KeySet) else KeySet(keys)


@dataclass(frozen=True)
class StoredTable:
    """The manifest entry for one table version. Paths are absolute or relative to the store root.

    Tables with one partition column list each partition directory; others list write directories.
    """

    schema: dict
    folders: list[str] = field(default_factory=list)
    layout: TableLayout = TableLayout()

    def split(self, partitions: set[str] | None) -> tuple[StoredTable, list[str]]:
        """Return the table pruned to ``partitions`` (all if None) and the remaining directories."""
        selected, remaining = [], []
        for folder in self.folders:
            is_selected = partitions is None or folder.rsplit("/", 1)[1] in partitions
            (selected if is_selected else remaining).append(folder)
        return replace(self, folders=selected), remaining


@dataclass(frozen=True)
class Snapshot:
    """One version of a store. Version 0 is the empty store before the first commit.

    ``marks`` are counters, such as the last applied batch ID, that are committed with the tables.
    """

    store: TableStore
    version: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, or_empty: StructType | None = None) -> DataFrame:
        """Read a table, or return an empty DataFrame with schema ``or_empty`` if it is missing."""
        if name not in self and or_empty is not None:
            return empty_frame(self.spark, or_empty)
        return self._read(self.tables[name])

    def rows_of(
        self, name: str, keys: DataFrame | KeySet, or_empty: StructType
    ) -> DataFrame:
        """Read the rows matching ``keys``, pruning buckets if the keys include the bucket key."""
        table = self.tables.get(name) or StoredTable(or_empty.jsonValue())
        key_set = _as_key_set(keys)
        if table.layout.bucket_by in key_set.keys.columns:
            table, _ = table.split(table.layout.partitions_of(key_set.keys))
        return key_set.matching(self._read(table)).select(or_empty.names)

    def draft(self) -> DraftVersion:
        """Start a draft of the next version."""
        return DraftVersion(
            self.store, self.version + 1, dict(self.tables), dict(self.marks)
        )

    def commit(self, tables: Mapping[str, DataFrame]) -> Snapshot:
        """Commit a new version that overwrites the given tables."""
        draft = self.draft()
        draft.replace_all(tables)
        return draft.publish()

    def _read(self, table: StoredTable) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        paths = [self.store.path(folder) for folder in table.folders]
        reader = self.spark.read.schema(schema)
        if not paths:
            return empty_frame(self.spark, schema)
        if not table.layout.folder_columns:
            return reader.parquet(*paths)
        base_path, _ = paths[0].rsplit("/write=", 1)
        return (
            reader.option("basePath", base_path)
            .parquet(*paths)
            .selectExpr(*schema.names)
        )


class DraftVersion(Snapshot):
    """An uncommitted version, invisible to other readers until it is published.

    Each change is written eagerly. Different tables may be modified from different threads.
    """

    def replace(
        self, name: str, df: DataFrame, layout: TableLayout = TableLayout()
    ) -> None:
        """Overwrite the table with ``df``."""
        folders = self._write(name, df, layout)
        self.tables[name] = StoredTable(df.schema.jsonValue(), folders, layout)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables in parallel."""
        run_in_parallel(
            self.spark, (partial(self.replace, *table) for table in tables.items())
        )

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows to a table, creating it with ``partition_by`` if it does not exist."""
        new_table = StoredTable(df.schema.jsonValue(), layout=TableLayout(partition_by))
        table = self.tables.get(name, new_table)
        folders = self._write(name, df, table.layout)
        self.tables[name] = replace(table, folders=table.folders + folders)

    def upsert(
        self, name: str, df: DataFrame, keys: DataFrame | KeySet, bucket_by: str = ""
    ) -> None:
        """Replace the rows matching ``keys`` with ``df``, which must not contain any other keys.

        Only affected partitions are rewritten, using the table's existing layout. A new or adopted
        table has no layout yet and is bucketed by ``bucket_by``, or else by the first key column.
        For many keys, pass a `KeySet` with a prefilter (``sieve``) to avoid shuffling unchanged rows.
        """
        table = self.tables.get(name) or StoredTable(df.schema.jsonValue())
        key_set = _as_key_set(keys)
        layout, keys = table.layout, key_set.keys
        if not layout.folder_columns:
            layout = layout.bucketed(self.spark, bucket_by or keys.columns[0])
            affected_partitions = None
        elif layout.bucket_by in keys.columns:
            affected_partitions = layout.partitions_of(keys)
        else:
            df = materialize(df)
            matched_df = self._read(table).join(keys, keys.columns, "semi")
            affected_partitions = layout.partitions_of(df.unionByName(matched_df))
        pruned_table, unchanged_folders = table.split(affected_partitions)
        df = df.unionByName(key_set.others(self._read(pruned_table)))
        folders = unchanged_folders + self._write(
            name, df, layout, plentiful=key_set.sieve is not None
        )
        self.tables[name] = StoredTable(table.schema, folders, layout)

    def delete(self, name: str, keys: DataFrame) -> None:
        """Delete the rows matching ``keys``."""
        self.upsert(name, self.read(name).limit(0), keys)

    def publish(self) -> Snapshot:
        """Commit this version, raising ``FileExistsError`` if another writer committed first."""
        tables = {name: asdict(table) for name, table in self.tables.items()}
        manifest = json.dumps({"tables": tables, "marks": self.marks})
        filesystem.write_text_atomically(
            self.spark, self.store.version_path(self.version), manifest
        )
        return Snapshot(self.store, self.version, dict(self.tables), dict(self.marks))

    def _write(
        self, name: str, df: DataFrame, layout: TableLayout, plentiful: bool = False
    ) -> list[str]:
        write_dir = f"{name}/write=v{self.version}-{uuid.uuid4().hex}"
        partition_cols = layout.folder_columns
        writer = layout.arranged(df, plentiful).write.partitionBy(*partition_cols)
        writer.parquet(self.store.path(write_dir), compression=COMPACT_CODEC)
        if len(partition_cols) != 1:
            return [write_dir]
        partition_paths = filesystem.matching(
            self.spark, f"{self.store.path(write_dir)}/*=*"
        )
        return [f"{write_dir}/{path.rsplit('/', 1)[1]}" for path in partition_paths]


class TableStore:
    """A set of versioned tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)

    def path(self, folder: str) -> str:
        """Return the full path of a directory listed in a manifest."""
        return folder if ":/" in folder else f"{self.root}/{folder}"

    def version_path(self, version: int) -> str:
        """Return the path of a version's manifest."""
        return f"{self.root}/_versions/{version}.json"

    def has_version(self, version: int = 1) -> bool:
        """Return whether a version, by default the first, has been committed."""
        return filesystem.exists(self.spark, self.version_path(version))

    def at(self, version: int) -> Snapshot:
        """Load the snapshot for the given version."""
        if version == 0:
            return Snapshot(self)
        manifest = json.loads(
            filesystem.read_text(self.spark, self.version_path(version))
        )
        tables = {
            name: StoredTable(
                table["schema"], table["folders"], TableLayout(**table["layout"])
            )
            for name, table in manifest["tables"].items()
        }
        return Snapshot(self, version, tables, manifest["marks"])

    def latest(self) -> Snapshot:
        """Load the latest snapshot. Versions are contiguous, so binary search avoids a listing."""
        upper_bound = 1
        while self.has_version(upper_bound):
            upper_bound *= 2
        return self.at(
            bisect_left(
                range(1, upper_bound), True, key=lambda n: not self.has_version(n)
            )
        )

    def new(self) -> Snapshot:
        """Return version 0 of an empty store, or raise ``FileExistsError`` if it has commits."""
        if self.has_version():
            raise FileExistsError(f"{self.root} already holds tables")
        return Snapshot(self)

    def stale_folders(self, keep_versions: int = 1) -> list[str]:
        """List data directories that no retained version references. Do not call during a write."""
        if keep_versions < 1:
            raise ValueError("at least the latest version must be kept")
        latest_version = self.latest().version
        referenced = {
            self.path(folder)
            for version in range(max(latest_version - keep_versions, 0), latest_version)
            for table in self.at(version + 1).tables.values()
            for folder in table.folders
        }
        referenced_parents = {folder.rsplit("/", 1)[0] for folder in referenced}
        stale = []
        for write_dir in filesystem.matching(self.spark, f"{self.root}/*/write=*"):
            has_live_partitions = write_dir in referenced_parents
            folders = (
                filesystem.matching(self.spark, f"{write_dir}/*=*")
                if has_live_partitions
                else [write_dir]
            )
            stale += [folder for folder in folders if folder not in referenced]
        return stale

    def adopt(self, tables: Mapping[str, tuple[str, StructType]]) -> Snapshot:
        """Initialize a new store from external Parquet tables, given as (path, schema) pairs.

        They are read in place and never modified; later versions write under the store root.
        """
        draft = self.new().draft()
        for name, (path, schema) in tables.items():
            qualified_path = filesystem.qualify_path(self.spark, path)
            draft.tables[name] = StoredTable(schema.jsonValue(), [qualified_path])
        return draft.publish()
