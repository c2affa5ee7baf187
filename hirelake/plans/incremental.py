"""Resumable, idempotent incremental load of a growing feed in monthly batches.

Each batch's progress row and the ``ingest_seq`` values of its postings are published in the same
version as its data. A run can therefore derive the pending work from the store itself, and processes
each posting exactly once regardless of the order in which the files were delivered.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.functions.calendar import month_start
from hirelake.keysets import KeySet
from hirelake.operators.validation import validate_with_replies
from hirelake.plans.load import DEFAULT_LOAD_OPTIONS, LoadOptions, merge_batch
from hirelake.runtime import materialize, materialize_compressed, scratch_space
from hirelake.sources.store import DraftVersion, Snapshot, TableStore
from hirelake.warehouse import Warehouse

PROGRESS_TABLE = "load_progress"
PROGRESS_SCHEMA = schemas.make_schema(
    batch_month=schemas.DATE,
    postings=schemas.BIGINT,
    rejected=schemas.BIGINT,
    inserted=schemas.BIGINT,
    updated=schemas.BIGINT,
    jobs_after=schemas.BIGINT,
)
PROCESSED_TABLE = "processed_postings"
PROCESSED_SCHEMA = schemas.make_schema(
    ingest_seq=schemas.BIGINT, batch_month=schemas.DATE
)


def load_new_months(
    store: TableStore,
    postings: DataFrame,
    replies: DataFrame | None = None,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
    should_stop: Callable[[date], bool] = lambda month: False,
) -> list[date]:
    """Load unprocessed postings, one batch per month of ``received_at``, oldest first.

    Late-arriving postings for an already loaded month form a new batch, which like any batch
    overwrites earlier values. ``should_stop`` is called just before each batch is published; if it
    returns True, that batch is discarded and the run ends. Returns the months this run completed.
    """
    snapshot, completed_months = store.latest(), []
    with scratch_space(store.spark):
        pending = find_pending_postings(snapshot, postings)
        if pending.isEmpty():
            return completed_months
        job_count = Warehouse.at(snapshot).fact_job.count()
        validated = validate_with_replies(pending, replies, options.score_mode)
        with_batch_month = validated.withColumn("batch_month", _arrival_month())
        staged = materialize_compressed(with_batch_month, ["batch_month"])
        for batch in _list_monthly_batches(staged):
            draft = snapshot.draft()
            batch_df = staged.where(F.col("batch_month") == batch.batch_month)
            with scratch_space(store.spark):
                merge_batch(draft, batch_df, options, analysed=replies is not None)
            draft.append(
                PROCESSED_TABLE,
                batch_df.select(PROCESSED_SCHEMA.names),
                ["batch_month"],
            )
            job_count = _record_progress(draft, batch, job_count)
            if should_stop(batch.batch_month):
                break
            snapshot = draft.publish()
            completed_months.append(batch.batch_month)
    return completed_months


def find_pending_postings(snapshot: Snapshot, postings: DataFrame) -> DataFrame:
    """Return the postings that no batch has processed.

    Pending postings are identified by an anti join on ``ingest_seq`` alone. If there are many, the
    full rows are fetched with an approximate membership filter and its few false positives are
    removed in a second pass, so very little text is shuffled.
    """
    if PROCESSED_TABLE not in snapshot:
        return postings

    def join_processed_keys(df: DataFrame, join_type: str) -> KeySet:
        keys = df.select("ingest_seq").join(
            snapshot.read(PROCESSED_TABLE), "ingest_seq", join_type
        )
        return KeySet.of(materialize(keys))

    pending_keys = join_processed_keys(postings, "left_anti")
    candidates, _ = pending_keys.sift(postings)
    return (
        candidates
        if pending_keys.sieve is None
        else join_processed_keys(candidates, "left_semi").others(candidates)
    )


def summarize_progress_by_month(snapshot: Snapshot) -> DataFrame:
    """Return each month's load totals and the job count after its latest batch."""
    totals = (
        F.sum(name).alias(name)
        for name in ("postings", "rejected", "inserted", "updated")
    )
    return (
        snapshot.read(PROGRESS_TABLE, or_empty=PROGRESS_SCHEMA)
        .groupBy("batch_month")
        .agg(*totals, F.max("jobs_after").alias("jobs_after"))
    )


def _arrival_month() -> Column:
    return month_start(F.col("received_at"))


def _list_monthly_batches(staged: DataFrame) -> list[Row]:
    """Return the total and rejected posting counts for each month, oldest first."""
    monthly_counts = staged.groupBy("batch_month").agg(
        F.count("*").alias("postings"),
        F.count_if(~F.col("accepted")).alias("rejected"),
    )
    return sorted(monthly_counts.collect())


def _record_progress(draft: DraftVersion, batch: Row, jobs_before: int) -> int:
    """Append a merged batch's progress row to its draft and return the new job count."""
    jobs_after = draft.read("fact_job").count()
    inserted = jobs_after - jobs_before
    progress = batch.asDict() | {
        "inserted": inserted,
        "updated": batch.postings - batch.rejected - inserted,
        "jobs_after": jobs_after,
    }
    progress_df = draft.spark.range(1, numPartitions=1).withColumns(
        {name: F.lit(value) for name, value in progress.items()}
    )
    draft.append(PROGRESS_TABLE, progress_df.to(PROGRESS_SCHEMA))
    return jobs_after
