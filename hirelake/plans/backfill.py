"""Backfill failed or skipped text analyses without recomputing existing results."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.enrichment.analysis import DESCRIPTION_COLUMN, Analysers
from hirelake.functions.names import is_blank
from hirelake.functions.payloads import filter_valid_entities, filter_valid_key_phrases
from hirelake.functions.sentiment import (
    ScoreMode,
    score_to_label,
    compute_sentiment_score,
)
from hirelake.operators.annotations import with_child_counts
from hirelake.operators.audit import (
    SESSION_USER,
    Signature,
    job_update_text,
    log_changes,
)
from hirelake.operators.changes import JobChanges, replace_rows
from hirelake.operators.children import ENTITIES, KEY_PHRASES, ChildTable
from hirelake.runtime import (
    run_in_parallel,
    materialize,
    scratch_space,
    repartition_small_input,
    union_all,
)
from hirelake.sources.store import Snapshot
from hirelake.warehouse import Warehouse


def find_jobs_missing_analyses(warehouse: Warehouse) -> DataFrame:
    """Return jobs that have a description but lack any of the three analyses, listed in ``gaps``."""
    jobs_with_description = warehouse.fact_job.where(
        ~is_blank(DESCRIPTION_COLUMN)
    ).select("job_id", "sentiment_score")
    child_tables = {
        "key_phrases": warehouse.job_key_phrase,
        "entities": warehouse.job_entity,
    }
    missing_conditions = {"sentiment": F.isnull("sentiment_score")}
    missing_conditions |= {name: F.col(name) == 0 for name in child_tables}
    gaps = F.array_compact(
        F.array(
            *(
                F.when(is_missing, name)
                for name, is_missing in missing_conditions.items()
            )
        )
    )
    jobs_with_counts = with_child_counts(jobs_with_description, child_tables)
    return jobs_with_counts.select("job_id", gaps.alias("gaps")).where("size(gaps) > 0")


def backfill(
    snapshot: Snapshot,
    analysers: Analysers,
    score_mode: ScoreMode = ScoreMode.CONFIDENCE,
    signature: Signature = SESSION_USER,
) -> DataFrame:
    """Run each analyser only on the jobs that are missing its result.

    All results are published as one version; nothing is published if there are no results. Failed
    analyses stay missing and are retried on the next run. Returns the output of
    `find_jobs_missing_analyses` from before the backfill.
    """
    warehouse = Warehouse.at(snapshot)
    draft = snapshot.draft()
    gaps = materialize(find_jobs_missing_analyses(warehouse))

    def run_analyser(analysis_name: str) -> DataFrame:
        pending_jobs = descriptions.where(F.array_contains("gaps", analysis_name)).drop(
            "gaps"
        )
        return getattr(analysers, analysis_name)(
            repartition_small_input(pending_jobs, "ingest_seq"), DESCRIPTION_COLUMN
        )

    def backfill_sentiment() -> None:
        score = compute_sentiment_score(F.col("confidence_scores"), score_mode).alias(
            "sentiment_score"
        )
        scores = materialize(run_analyser("sentiment").select("job_id", score)).dropna()
        if not scores.isEmpty():
            job_ids = scores.select("job_id")
            jobs = snapshot.rows_of(
                "fact_job", job_ids, schemas.STAR_SCHEMAS["fact_job"]
            )
            scored_jobs = jobs.drop("sentiment_score").join(scores, "job_id")
            label = score_to_label(F.col("sentiment_score"))
            replace_rows(
                draft,
                "fact_job",
                scored_jobs.withColumn("sentiment_label", label),
                job_ids,
            )
            updates = jobs.withColumn("details", job_update_text()).selectExpr(
                "'fact_job' AS table_name",
                "job_id AS record_id",
                "'UPDATE' AS operation",
                "*",
            )
            log_changes(draft, updates, signature)

    def backfill_child_table(child: ChildTable) -> None:
        list_column = child.list_column
        valid_items = (
            filter_valid_entities()
            if child is ENTITIES
            else filter_valid_key_phrases(DESCRIPTION_COLUMN)
        )
        results = materialize(
            run_analyser(list_column).select(
                "ingest_seq", "job_id", valid_items.alias(list_column)
            )
        )
        results = results.where(F.size(list_column) > 0)
        if not results.isEmpty():
            JobChanges(draft, results, [child]).sync(child)

    with scratch_space(snapshot.spark):
        descriptions = warehouse.fact_job.selectExpr(
            "job_id", "job_id AS ingest_seq", DESCRIPTION_COLUMN
        )
        descriptions = materialize(descriptions.join(gaps, "job_id"))
        child_tasks = (
            partial(backfill_child_table, child) for child in (KEY_PHRASES, ENTITIES)
        )
        run_in_parallel(snapshot.spark, [backfill_sentiment, *child_tasks])
    if draft.tables != snapshot.tables:
        draft.publish()
    return gaps


def count_missing_analyses(gaps: DataFrame, warehouse_after: Warehouse) -> DataFrame:
    """Count missing results per analysis before (``found``) and after (``remaining``) a backfill."""
    gaps_by_stage = {
        "found": gaps,
        "remaining": find_jobs_missing_analyses(warehouse_after),
    }
    exploded_gaps = union_all(
        jobs.select(F.explode("gaps").alias("analysis"), F.lit(stage).alias("moment"))
        for stage, jobs in gaps_by_stage.items()
    )
    return exploded_gaps.groupBy("analysis").agg(
        *(F.count_if(F.col("moment") == stage).alias(stage) for stage in gaps_by_stage)
    )
