"""Warehouse maintenance. Each operation is published atomically, and each deletion is audited."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.operators.audit import SESSION_USER, Signature, log_changes
from hirelake.operators.deletion import find_jobs_to_delete, find_unused_dimension_rows
from hirelake.operators.dimensions import DIMENSIONS
from hirelake.runtime import run_in_parallel
from hirelake.sources.store import Snapshot
from hirelake.warehouse import Warehouse


def remove_jobs(
    snapshot: Snapshot, job_ids: DataFrame, signature: Signature = SESSION_USER
) -> DataFrame:
    """Delete jobs with their skill links, key phrases and entities; return the audit entries.

    ``job_ids`` is any DataFrame with a ``job_id`` column. Dimension rows are not deleted.
    """
    rows_to_delete = find_jobs_to_delete(Warehouse.at(snapshot), job_ids)
    return _cascade_delete(
        snapshot,
        rows_to_delete,
        dict.fromkeys(schemas.JOB_TABLES, "fact_job"),
        signature,
    )


def remove_unused_dimension_rows(
    snapshot: Snapshot, signature: Signature = SESSION_USER
) -> DataFrame:
    """Delete unreferenced dimension rows; return the audit entries."""
    rows_to_delete = find_unused_dimension_rows(Warehouse.at(snapshot))
    return _cascade_delete(
        snapshot,
        rows_to_delete,
        {dim.table: dim.table for dim in DIMENSIONS},
        signature,
    )


def compact(snapshot: Snapshot) -> list[str]:
    """Rewrite tables that are fragmented by appends or whose bucket count differs from the
    session's, and return their names. Partitioning and sort order are preserved.
    """
    draft, layouts = snapshot.draft(), {}
    for name, table in snapshot.tables.items():
        layout = table.layout
        if layout.bucket_by:
            layout = layout.bucketed(snapshot.spark, layout.bucket_by)
        partitions = {
            folder.rpartition("/write=")[2].partition("/")[2]
            for folder in table.folders
        }
        if layout != table.layout or len(partitions) < len(table.folders):
            layouts[name] = layout
    tables_to_compact = list(layouts)

    def rewrite_table(name: str) -> None:
        rebalanced_df = snapshot.read(name).hint(
            "rebalance", *layouts[name].partition_by
        )
        draft.replace(name, rebalanced_df, layouts[name])

    if tables_to_compact:
        run_in_parallel(
            snapshot.spark, (partial(rewrite_table, name) for name in tables_to_compact)
        )
        draft.publish()
    return tables_to_compact


def _cascade_delete(
    snapshot: Snapshot,
    rows_to_delete: DataFrame,
    parent_by_table: Mapping[str, str],
    signature: Signature,
) -> DataFrame:
    """From each table in ``parent_by_table``, delete the rows keyed by a deleted parent row's ID."""
    draft = snapshot.draft()
    audit_entries = log_changes(
        draft, rows_to_delete.withColumn("operation", F.lit("DELETE")), signature
    )

    def delete_rows(table: str, parent_table: str) -> None:
        parent_deletes = audit_entries.where(F.col("table_name") == parent_table)
        draft.delete(
            table,
            parent_deletes.selectExpr(
                f"record_id AS {schemas.primary_key(parent_table)}"
            ),
        )

    if not audit_entries.isEmpty():
        run_in_parallel(
            snapshot.spark,
            (partial(delete_rows, *pair) for pair in parent_by_table.items()),
        )
        draft.publish()
    return audit_entries
