"""Write a batch's changes to a draft version, partition by partition."""

from collections.abc import Sequence
from dataclasses import replace
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.keysets import KeySet
from hirelake.operators.children import ChildTable, sync_children
from hirelake.operators.dimensions import COMPANY, DATE, DimensionMerge, DimensionMerges
from hirelake.operators.facts import merge_jobs
from hirelake.operators.keys import highest_ids, compute_id_spans
from hirelake.runtime import materialize
from hirelake.sources import clustered
from hirelake.sources.store import DraftVersion
from hirelake.warehouse import Warehouse


def save_dimension(draft: DraftVersion, merge: DimensionMerge) -> None:
    """Write a merged dimension. The company dimension grows with job volume, so only its affected
    buckets are rewritten; the other dimensions have bounded cardinality and are fully overwritten.
    """
    dimension = merge.dimension
    if dimension is COMPANY:
        affected_ids = merge.touched.select(dimension.id)
        stored = draft.rows_of(
            dimension.table, affected_ids, schemas.STAR_SCHEMAS[dimension.table]
        )
        draft.upsert(
            dimension.table, replace(merge, stored=stored).table(), affected_ids
        )
    else:
        draft.replace(dimension.table, merge.table())


def replace_rows(
    draft: DraftVersion,
    table: str,
    rows: DataFrame,
    keys: DataFrame | KeySet,
    dates: DataFrame | None = None,
) -> None:
    """Replace the rows of a star schema table that match ``keys`` with ``rows``.

    In a clustered warehouse, lookup keys are added to the rows. Job lookup keys use ``dates`` if
    given (needed for new dates), and otherwise the stored date dimension.
    """
    if table in draft and draft.tables[table].layout.sort_by:
        dates = draft.read(DATE.table) if dates is None else dates
        draft.upsert(table, clustered.add_lookup_key(table, rows, dates), keys)
    else:
        bucket_by = (
            "job_id" if table in schemas.JOB_TABLES else schemas.primary_key(table)
        )
        draft.upsert(
            table, rows.select(schemas.STAR_SCHEMAS[table].names), keys, bucket_by
        )


class JobChanges:
    """Applies a batch's changes to the fact and child tables for the jobs it contains.

    The constructor reserves an id range for each table in ``children``; ``after_ids`` holds the
    exclusive lower bounds. The end of each range is saved with the version as a high-water mark,
    so a child table is scanned for its maximum id only once.

    Sentiment, key phrases and entities come either from the batch's own columns or from
    ``analyses``, which has at most one row per posting, with its ``ingest_seq`` and ``job_id``.
    """

    def __init__(
        self,
        draft: DraftVersion,
        batch: DataFrame,
        children: Sequence[ChildTable] = (),
        analyses: DataFrame | None = None,
    ):
        self._draft = draft
        self._batch = batch
        self._analyses = analyses
        rows = batch.withColumn("in_batch", F.lit(True))
        if analyses is not None:
            rows = rows.unionByName(analyses, allowMissingColumns=True)
        max_list_sizes = (
            F.max(F.array_size(child.list_column)).alias(child.table)
            for child in children
        )
        job_stats = materialize(
            rows.groupBy("job_id").agg(
                F.count("in_batch").alias("rows"), *max_list_sizes
            )
        )
        self._jobs = KeySet.of(job_stats.select("job_id"))
        self._repeated = (
            KeySet.of(job_stats.where("rows > 1").select("job_id"))
            if children
            else None
        )
        self.after_ids = self._reserve_ids(
            job_stats, [child.table for child in children]
        )
        self.stored = cache(
            lambda table: draft.rows_of(table, self._jobs, schemas.STAR_SCHEMAS[table])
        )

    def upsert(self, merges: DimensionMerges) -> None:
        """Merge the batch's postings into the fact table."""
        rows = merge_jobs(self.stored("fact_job"), self._batch, merges, self._analyses)
        replace_rows(self._draft, "fact_job", rows, self._jobs, merges[DATE].touched)

    def sync(
        self,
        child: ChildTable,
        skill_merge: DimensionMerge | None = None,
        dedupe: bool = False,
    ) -> None:
        """Sync a child table with the latest list for each job in the batch."""
        stored = self.stored(child.table)
        after_id = self.after_ids[child.table]
        use_analyses = (
            self._analyses is not None and child.list_column in self._analyses.columns
        )
        batch = self._analyses if use_analyses else self._batch
        is_new_table = child.table not in self._draft
        rows = sync_children(
            child,
            stored,
            batch,
            after_id,
            skill_merge,
            dedupe,
            self._repeated,
            is_new_table,
        )
        replace_rows(self._draft, child.table, rows, self._jobs)

    def _reserve_ids(self, job_stats: DataFrame, tables: list[str]) -> dict[str, int]:
        if not tables:
            return {}
        high_water_marks = self._draft.marks
        after_ids = {
            table: high_water_marks.get(f"last_id_of_{table}") for table in tables
        }
        if tables_to_scan := [table for table in tables if after_ids[table] is None]:
            after_ids |= highest_ids(Warehouse.at(self._draft), tables_to_scan)
        for table, span in compute_id_spans(job_stats, "job_id", tables).items():
            high_water_marks[f"last_id_of_{table}"] = after_ids[table] + span
        return after_ids
