"""Standalone entry points that run individual load steps on the tables in a data folder.

A standalone step processes every posting that has the fields it needs; only the full load rejects
a posting for errors in other fields. Each step merges into the warehouse store at ``target``, which
is initialised from the folder's tables if it is new, so successive batches load incrementally. It
returns the outcome for each row. By default the target is a new path in the shared folder.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.postings import parse_valid_skill_list
from hirelake.operators.annotations import with_child_counts
from hirelake.operators.changes import JobChanges, save_dimension
from hirelake.operators.children import ENTITIES, KEY_PHRASES, SKILL_LINKS, ChildTable
from hirelake.operators.conform import conform
from hirelake.operators.dimensions import (
    COMPANY,
    DATE,
    FACT_DIMENSIONS,
    LOCATION,
    PORTAL,
    ROLE,
    SKILL,
    Dimension,
    DimensionMerges,
    merge_dimensions,
)
from hirelake.operators.facts import FOREIGN_KEYS, build_fact_rows
from hirelake.operators.replies import deduplicate_replies, parse_payloads
from hirelake.operators.sampling import DEFAULT_SEED, DEFAULT_SIZE, draw_sample
from hirelake.operators.validation import (
    validate_with_replies,
    filter_complete_postings,
    count_verdicts,
    rejected_postings,
)
from hirelake.runtime import (
    run_in_parallel,
    materialize,
    resolve_output_folder,
    repartition_small_input,
    union_all,
    write_table,
)
from hirelake.sources.store import DraftVersion, Snapshot
from hirelake.sources.tables import read_table
from hirelake.warehouse import Warehouse, open_or_adopt

log = logging.getLogger(__name__)


def _read_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(read_table(spark, data_dir, "raw_postings"))


def _read_skill_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    postings = read_table(spark, data_dir, "raw_postings")
    skills = parse_valid_skill_list("skills_string").alias("skills")
    return materialize(postings.select("ingest_seq", "received_at", "job_id", skills))


def _draft(spark: SparkSession, data_dir: str, target: str | None) -> DraftVersion:
    return (
        open_or_adopt(spark, data_dir, resolve_output_folder(spark, "tables", target))
        .latest()
        .draft()
    )


def _save_and_publish(
    draft: DraftVersion, merges: DimensionMerges, *writes: Callable[[], object]
) -> Snapshot:
    dimension_writes = (
        partial(save_dimension, draft, merge) for merge in merges.values()
    )
    run_in_parallel(draft.spark, [*writes, *dimension_writes])
    return draft.publish()


def conform_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all postings, conformed to the warehouse's column types and length limits."""
    return _read_postings(spark, data_dir).drop("received_at")


def validate_postings(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Return each posting's validation status and reasons, and write rejects to ``quarantine``."""
    postings = repartition_small_input(
        read_table(spark, data_dir, "raw_postings"), "ingest_seq"
    )
    validated = validate_with_replies(
        postings, read_table(spark, data_dir, "text_analyses")
    )
    validated = materialize(
        validated.select("ingest_seq", "job_id", "accepted", "reasons", "rejected")
    )
    write_table(
        rejected_postings(validated),
        resolve_output_folder(spark, "rejected_postings", quarantine),
    )
    log.info("%s", count_verdicts(validated))
    return validated.drop("rejected")


def sample_postings(
    spark: SparkSession,
    data_dir: str,
    size: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Deterministically sample exactly ``size`` postings; by default 1,500, or all if fewer."""
    postings = read_table(spark, data_dir, "raw_postings").select(
        "ingest_seq", "received_at", "job_id", "job_title", "company_name", "role_name"
    )
    if size is None:
        return draw_sample(postings, DEFAULT_SIZE, seed, or_fewer=True)
    return draw_sample(postings, size, seed)


def _upsert_dimensions(
    spark: SparkSession,
    data_dir: str,
    postings: DataFrame,
    dimensions: Sequence[Dimension],
    target: str | None,
) -> DimensionMerges:
    draft = _draft(spark, data_dir, target)
    merges = merge_dimensions(Warehouse.at(draft), postings, dimensions)
    _save_and_publish(draft, merges)
    return merges


def upsert_companies(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert companies by name. A null size or profile never overwrites a stored value."""
    merges = _upsert_dimensions(
        spark, data_dir, _read_postings(spark, data_dir), [COMPANY], target
    )
    return merges[COMPANY].outcomes().drop("mentions")


def upsert_locations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert locations by city and country, updating their coordinates."""
    merges = _upsert_dimensions(
        spark, data_dir, _read_postings(spark, data_dir), [LOCATION], target
    )
    return merges[LOCATION].outcomes().drop("mentions")


def upsert_dates(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert posting dates, correcting the month name, year and weekday of matched rows."""
    merges = _upsert_dimensions(
        spark, data_dir, _read_postings(spark, data_dir), [DATE], target
    )
    return merges[DATE].outcomes().drop("mentions")


def upsert_roles_and_portals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert roles and portals, and return each with its posting count and outcome."""
    merges = _upsert_dimensions(
        spark, data_dir, _read_postings(spark, data_dir), [ROLE, PORTAL], target
    )
    return union_all(
        merge.outcomes().selectExpr(
            f"'{dimension.table}' AS table_name",
            f"{dimension.id} AS record_id",
            f"{dimension.names[0]} AS record_name",
            "mentions AS postings",
            "outcome",
        )
        for dimension, merge in merges.items()
    )


def upsert_skills(
    spark: SparkSession,
    data_dir: str,
    categories: DataFrame | None = None,
    target: str | None = None,
) -> DataFrame:
    """Upsert every skill listed in the postings.

    ``categories`` optionally maps ``skill_name`` to ``skill_category``. Only non-null categories
    overwrite stored values.
    """
    draft = _draft(spark, data_dir, target)
    merge = merge_dimensions(
        Warehouse.at(draft), _read_skill_lists(spark, data_dir), [SKILL]
    )[SKILL]
    if categories is not None:
        merge = merge.with_attributes(categories)
    _save_and_publish(draft, {SKILL: merge})
    return merge.outcomes().withColumnRenamed("mentions", "listings")


def resolve_fact_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage complete postings as ``fact_rows``, and return the five foreign keys of each."""
    postings = filter_complete_postings(_read_postings(spark, data_dir))
    draft = _draft(spark, data_dir, target)
    merges = merge_dimensions(Warehouse.at(draft), postings, FACT_DIMENSIONS)
    snapshot = _save_and_publish(
        draft,
        merges,
        lambda: draft.append("fact_rows", build_fact_rows(postings, merges)),
    )
    return snapshot.read("fact_rows").select("ingest_seq", "job_id", *FOREIGN_KEYS)


def upsert_jobs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert complete postings into the fact table, and return every job with its outcome."""
    draft = _draft(spark, data_dir, target)
    warehouse = Warehouse.at(draft)
    postings = filter_complete_postings(_read_postings(spark, data_dir))
    merges = merge_dimensions(warehouse, postings, FACT_DIMENSIONS)
    snapshot = _save_and_publish(
        draft, merges, lambda: JobChanges(draft, postings).upsert(merges)
    )
    jobs = snapshot.read("fact_job").join(snapshot.read("dim_date"), "date_id", "left")
    outcome = F.when(F.col("stored") == 0, "inserted").when(
        F.col("sent") > 0, "updated"
    )
    return with_child_counts(
        jobs, {"stored": warehouse.fact_job, "sent": postings}
    ).select(
        "job_id",
        outcome.otherwise("untouched").alias("outcome"),
        "full_date",
        "job_title",
        "qualifications",
        "work_type",
        "benefits",
        "salary_min",
        "salary_max",
    )


def _sync_child_table(
    draft: DraftVersion, child: ChildTable, batch: DataFrame, merges: DimensionMerges
) -> DataFrame:
    """Sync, publish and return a child table, with ``stored_id`` set on pre-existing rows."""
    job_changes = JobChanges(draft, batch, [child])
    after_id = job_changes.after_ids[child.table]
    synced_df = _save_and_publish(
        draft, merges, lambda: job_changes.sync(child, merges.get(SKILL))
    ).read(child.table)
    return synced_df.withColumn(
        "stored_id", F.when(F.col(child.id) <= after_id, F.col(child.id))
    )


def sync_job_skills(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sync each job's links to its latest skill list. ``stored_id`` is null on new links."""
    draft = _draft(spark, data_dir, target)
    skill_lists = SKILL_LINKS.stated(_read_skill_lists(spark, data_dir))
    return _sync_child_table(
        draft,
        SKILL_LINKS,
        skill_lists,
        merge_dimensions(Warehouse.at(draft), skill_lists, [SKILL]),
    )


def _sync_annotations(
    spark: SparkSession, data_dir: str, child: ChildTable, target: str | None
) -> DataFrame:
    replies = read_table(spark, data_dir, "text_analyses")
    kind = child.list_column
    payloads = deduplicate_replies(
        replies.select("ingest_seq", "job_id", f"{kind}_json")
    )
    parsed = materialize(
        child.stated(parse_payloads(payloads, kind)).drop(f"{kind}_json")
    )
    return _sync_child_table(_draft(spark, data_dir, target), child, parsed, {})


def sync_job_key_phrases(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sync each job's key phrases to its latest valid analysis."""
    return _sync_annotations(spark, data_dir, KEY_PHRASES, target)


def sync_job_entities(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sync each job's entities to its latest valid analysis."""
    return _sync_annotations(spark, data_dir, ENTITIES, target)
