"""Atomically merge one batch of postings into a stored warehouse.

The batch is validated and parsed once into a scratch table, and its names are resolved against the
six dimensions. The dimensions, fact table, child tables, audit log and quarantine table are then
written in parallel and published as one new version.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hirelake.functions.sentiment import ScoreMode
from hirelake.operators.audit import LOADER, PostingLog, Signature
from hirelake.operators.changes import JobChanges, save_dimension
from hirelake.operators.children import CHILD_TABLES, SKILL_LINKS, ChildTable
from hirelake.operators.conform import to_feed_schema
from hirelake.operators.dimensions import DIMENSIONS, SKILL, merge_dimensions
from hirelake.operators.validation import (
    filter_accepted_postings,
    validate_and_split,
    validate_with_replies,
    count_verdicts,
    rejected_postings,
)
from hirelake.reports.overview import load_summary
from hirelake.runtime import (
    default_setting,
    run_in_parallel,
    materialize_compressed,
    scratch_space,
    repartition_small_input,
)
from hirelake.sources.exports import read_source
from hirelake.sources.store import FILES_PER_TASK, DraftVersion, Snapshot, TableStore
from hirelake.warehouse import Warehouse

QUARANTINE_TABLE = "rejected_postings"
CORRUPT_RECORDS_TABLE = "damaged_records"
MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class LoadOptions:
    """Load settings: the audit signature and the sentiment scoring mode.

    With ``dedupe``, each job's skills, key phrases and entities are deduplicated.
    """

    signature: Signature = LOADER
    score_mode: ScoreMode = ScoreMode.CONFIDENCE
    dedupe: bool = False


DEFAULT_LOAD_OPTIONS = LoadOptions()


@dataclass(frozen=True)
class LoadReport:
    """Counts of loaded and rejected postings, and warehouse row counts after the load.

    ``damaged`` counts the corrupt source records that could not be parsed as postings.
    """

    version: int
    loaded: int
    rejected: int
    jobs: int
    skill_links: int
    key_phrases: int
    entities: int
    damaged: int = 0


def load_source(
    spark: SparkSession,
    source: str,
    target: str,
    replies: DataFrame | None = None,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> LoadReport:
    """Load a folder, file or catalog table of postings into the warehouse at ``target``.

    Records without ``ingest_seq`` are ordered by file name, then by position in the file. The
    warehouse is created if it does not exist.
    """
    postings, damaged = read_source(spark, source)
    return load(TableStore(spark, target).latest(), postings, replies, options, damaged)


def load(
    snapshot: Snapshot,
    postings: DataFrame,
    replies: DataFrame | None = None,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
    damaged: DataFrame | None = None,
) -> LoadReport:
    """Merge postings and their text analyses into a snapshot and publish the next version.

    Pass ``store.latest()`` to add to a warehouse, or ``store.new()`` to require an initial load.
    """
    if replies is None:
        checked = validate_with_replies(
            repartition_small_input(to_feed_schema(postings), "ingest_seq"),
            None,
            options.score_mode,
        )
        return load_validated(
            snapshot, checked, options, analysed=False, damaged=damaged
        )
    with scratch_space(snapshot.spark):
        checked, analyses = validate_and_split(postings, replies, options.score_mode)
        return _publish_load(snapshot, checked, options, True, damaged, analyses)


def load_validated(
    snapshot: Snapshot,
    checked: DataFrame,
    options: LoadOptions,
    analysed: bool,
    damaged: DataFrame | None = None,
) -> LoadReport:
    """Merge validated postings and publish a new version; ``damaged`` records are quarantined."""
    with scratch_space(snapshot.spark):
        return _publish_load(
            snapshot, materialize_compressed(checked), options, analysed, damaged
        )


def _publish_load(
    snapshot: Snapshot,
    checked: DataFrame,
    options: LoadOptions,
    analysed: bool,
    damaged: DataFrame | None,
    analyses: DataFrame | None = None,
) -> LoadReport:
    draft = snapshot.draft()
    merge_task = partial(merge_batch, draft, checked, options, analysed, analyses)
    validation_counts, _ = run_in_parallel(
        snapshot.spark, [partial(count_verdicts, checked), merge_task]
    )
    counts = {}
    if damaged is not None:
        draft.append(CORRUPT_RECORDS_TABLE, damaged)
        counts["damaged"] = damaged.count()
    published = draft.publish()
    counts.update(load_summary(Warehouse.at(published)).collect())
    return LoadReport(
        published.version,
        validation_counts.accepted,
        validation_counts.rejected,
        **counts
    )


def merge_batch(
    draft: DraftVersion,
    checked: DataFrame,
    options: LoadOptions,
    analysed: bool,
    analyses: DataFrame | None = None,
) -> None:
    """Merge a materialised, validated batch into a draft version.

    Key phrases and entities are left unchanged unless ``analysed`` is true. For tables that grow
    with the number of jobs, only the partitions affected by the batch are read and written.
    The accepted postings' ``analyses`` may be passed as a separate DataFrame, which avoids joining
    them to the large text columns.
    """
    warehouse = Warehouse.at(draft)
    postings = filter_accepted_postings(checked)
    children_to_sync = CHILD_TABLES if analysed else (SKILL_LINKS,)

    def prepare_job_changes() -> tuple[JobChanges, PostingLog]:
        job_changes = JobChanges(draft, postings, children_to_sync, analyses)
        return job_changes, PostingLog(
            postings, DIMENSIONS, job_changes.stored("fact_job"), options.signature
        )

    (job_changes, audit_log), dimension_merges = run_in_parallel(
        draft.spark,
        [
            prepare_job_changes,
            lambda: merge_dimensions(warehouse, postings, DIMENSIONS),
        ],
    )

    def save_child_table(child: ChildTable) -> None:
        if child in children_to_sync:
            job_changes.sync(child, dimension_merges[SKILL], options.dedupe)
        elif child.table not in draft:
            draft.replace(child.table, warehouse[child.table])

    write_tasks = [
        lambda: audit_log.append_to(draft, dimension_merges),
        lambda: job_changes.upsert(dimension_merges),
        *(partial(save_child_table, child) for child in CHILD_TABLES),
        *(partial(save_dimension, draft, merge) for merge in dimension_merges.values()),
        lambda: draft.append(QUARANTINE_TABLE, rejected_postings(checked)),
    ]
    # Keep one file writer open per bucket so tasks avoid sorting, and spilling, the rows they copy.
    with default_setting(draft.spark, MAX_FILE_WRITERS_SETTING, FILES_PER_TASK):
        run_in_parallel(draft.spark, write_tasks)
