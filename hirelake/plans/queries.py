"""Entry points that run loads and deletions on the tables in a data folder.

The data folder is never modified. Each entry point writes a warehouse store at ``target``, by
default a new path in the shared folder, and returns a report read back from that store.
"""

import logging
from datetime import date
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.enrichment.analysis import Analysers, build_dictionary_analysers
from hirelake.operators.annotations import get_child_tables, with_child_counts
from hirelake.operators.sampling import DEFAULT_SEED, DEFAULT_SIZE
from hirelake.plans import maintenance
from hirelake.plans.analysed_load import analyse_and_load
from hirelake.plans.backfill import backfill, count_missing_analyses
from hirelake.plans.incremental import load_new_months, summarize_progress_by_month
from hirelake.plans.load import QUARANTINE_TABLE, load
from hirelake.runtime import log_reports, resolve_output_folder
from hirelake.sources.database import Database, session_database
from hirelake.sources.store import TableStore
from hirelake.sources.tables import read_table, table_path
from hirelake.warehouse import Warehouse, adopt_warehouse, open_or_adopt

log = logging.getLogger(__name__)


def sample_enrich_load(
    spark: SparkSession,
    data_dir: str,
    size: int = DEFAULT_SIZE,
    seed: int = DEFAULT_SEED,
    target: str | None = None,
) -> DataFrame:
    """Sample, analyse and load postings; return each one's load status and analysis summary."""
    source = table_path(data_dir, "raw_postings")
    target = resolve_output_folder(spark, "warehouse", target)
    result = analyse_and_load(spark, source, target, size, seed)
    log.info("%s", result.report)
    rejected = (
        result.store.latest()
        .read(QUARANTINE_TABLE)
        .selectExpr("ingest_seq", "true AS refused")
    )
    return result.postings.join(rejected.distinct(), "ingest_seq", "left").select(
        "ingest_seq",
        "job_id",
        F.isnull("refused").alias("loaded"),
        F.col("sentiment_score").cast(schemas.SCORE),
        *(
            F.expr(f"coalesce(array_size({column}), 0L) AS {column}")
            for column in ("key_phrases", "entities")
        ),
    )


def resume_incremental_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Simulate interrupting and resuming the monthly load, and return its saved progress.

    The first run is stopped during its second batch, the next run resumes from the saved progress,
    and a third run is a no-op.
    """
    store = adopt_warehouse(
        spark, data_dir, resolve_output_folder(spark, "warehouse", target)
    )
    postings = read_table(spark, data_dir, "raw_postings")
    batch_numbers = count(1)
    first_run_months = load_new_months(
        store, postings, should_stop=lambda month: next(batch_numbers) == 2
    )
    log.info("loaded before the stop: %s", first_run_months)
    log.info("loaded after the restart: %s", load_new_months(store, postings))
    log.info("loaded by a further run: %s", load_new_months(store, postings))
    return summarize_progress_by_month(store.latest())


def delete_jobs(
    spark: SparkSession,
    data_dir: str,
    posted_before: date = date(2022, 7, 1),
    target: str | None = None,
) -> DataFrame:
    """Delete jobs posted before a cutoff date, and return each job's deleted child row counts."""
    store = adopt_warehouse(
        spark, data_dir, resolve_output_folder(spark, "warehouse", target)
    )
    warehouse_before = Warehouse.at(store.latest())
    expired_dates = warehouse_before.dim_date.where(F.col("full_date") < posted_before)
    expired_jobs = warehouse_before.fact_job.join(expired_dates, "date_id", "left_semi")
    audit_entries = maintenance.remove_jobs(store.latest(), expired_jobs)
    deleted_jobs = audit_entries.selectExpr("record_id AS job_id", "details")
    return with_child_counts(deleted_jobs, get_child_tables(warehouse_before)).select(
        "job_id", *schemas.CHILD_MEASURES.values(), "details"
    )


def purge_unused_dimensions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Delete unreferenced dimension rows and return the audit entries."""
    store = adopt_warehouse(
        spark, data_dir, resolve_output_folder(spark, "warehouse", target)
    )
    audit_entries = maintenance.remove_unused_dimension_rows(store.latest())
    return audit_entries.select("table_name", "record_id", "operation", "details")


def backfill_text_analyses(
    spark: SparkSession,
    data_dir: str,
    analysers: Analysers | None = None,
    target: str | None = None,
) -> DataFrame:
    """Backfill missing analyses and return the current state of each job that was missing any."""
    store = open_or_adopt(
        spark, data_dir, resolve_output_folder(spark, "warehouse", target)
    )
    gaps = backfill(
        store.latest(),
        analysers or build_dictionary_analysers(Warehouse.at(store.latest())),
    )
    warehouse_after = Warehouse.at(store.latest())
    log_reports(log, {"gaps": count_missing_analyses(gaps, warehouse_after)})
    child_tables = {
        "key_phrases": warehouse_after.job_key_phrase,
        "entities": warehouse_after.job_entity,
    }
    return with_child_counts(
        warehouse_after.fact_job.join(gaps, "job_id"), child_tables
    ).select("job_id", "gaps", "sentiment_score", "sentiment_label", *child_tables)
