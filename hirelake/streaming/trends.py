"""Incrementally maintained posting aggregates that do not depend on micro-batch order or size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelake import schemas
from hirelake.functions.names import name_key
from hirelake.functions.postings import parse_valid_skill_list
from hirelake.runtime import run_in_parallel, materialize
from hirelake.sources.store import DraftVersion, TableStore
from hirelake.streaming.batches import apply_batches

POSTING_TREND = "posting_trend"
SKILL_DEMAND = "current_skill_demand"
SKILL_LISTS = "current_skill_lists"

TREND_SCHEMA = schemas.make_schema(
    posting_date=schemas.DATE,
    portal=schemas.TEXT,
    postings=schemas.BIGINT,
    late_postings=schemas.BIGINT,
)
DEMAND_SCHEMA = schemas.make_schema(
    skill=schemas.TEXT, listings=schemas.BIGINT, job_count=schemas.BIGINT
)

LATE_AFTER_DAYS = 30


def track_posting_trend(
    postings: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain total and late posting counts per posting date and portal in `POSTING_TREND`.

    No watermark is used: postings can be a year late, and one dated 2099 would advance it past all
    others. The state is one row per date and portal, so it stays small without a watermark.
    """
    days_late = F.datediff(F.col("received_at").cast("date"), "posting_date")
    counts = (
        postings.dropna(subset=["posting_date", "portal_name"])
        .groupBy("posting_date", name_key("portal_name").alias("portal"))
        .agg(
            F.count("*").alias("postings"),
            F.count_if(days_late > LATE_AFTER_DAYS).alias("late_postings"),
        )
    )

    def upsert_batch(draft: DraftVersion, updates: DataFrame) -> None:
        updates = materialize(updates)
        draft.upsert(POSTING_TREND, updates, updates.select("posting_date", "portal"))

    return apply_batches(counts, store, POSTING_TREND, upsert_batch, every)


def track_skill_demand(
    postings: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain listing and job counts per skill in `SKILL_DEMAND`, using each job's latest skills.

    Each job's latest skill list is stored in `SKILL_LISTS`. A micro-batch retracts the counts of
    the lists it supersedes and adds its own, so demand never needs a full recomputation.
    """

    def upsert_batch(draft: DraftVersion, batch: DataFrame) -> None:
        latest = materialize(_get_latest_skill_lists(batch))
        stored = draft.rows_of(SKILL_LISTS, latest.select("job_id"), latest.schema)
        updates = materialize(
            latest.join(
                stored.toDF("job_id", "old_seq", "old_skills"), "job_id", "left"
            ).where("old_seq IS NULL OR old_seq < ingest_seq")
        )
        deltas = _compute_demand_deltas(updates, "skills", 1).unionByName(
            _compute_demand_deltas(updates, "old_skills", -1)
        )
        affected_skills = materialize(deltas.select("skill").distinct())
        demand = (
            draft.rows_of(SKILL_DEMAND, affected_skills, DEMAND_SCHEMA)
            .unionByName(deltas)
            .groupBy("skill")
            .agg(
                F.sum("listings").alias("listings"),
                F.sum("job_count").alias("job_count"),
            )
            .where("listings > 0")
        )
        skill_lists = updates.select(latest.columns)
        run_in_parallel(
            draft.spark,
            [
                lambda: draft.upsert(
                    SKILL_LISTS, skill_lists, skill_lists.select("job_id")
                ),
                lambda: draft.upsert(SKILL_DEMAND, demand, affected_skills),
            ],
        )

    return apply_batches(postings, store, SKILL_DEMAND, upsert_batch, every)


def _get_latest_skill_lists(batch: DataFrame) -> DataFrame:
    skills = F.transform(
        parse_valid_skill_list("skills_string"), lambda skill: F.lower(skill)
    )
    skills_seq = F.when(F.isnotnull("skills"), F.col("ingest_seq"))
    return (
        batch.where("job_id IS NOT NULL")
        .withColumn("skills", skills)
        .groupBy("job_id")
        .agg(
            F.max(skills_seq).alias("ingest_seq"),
            F.max_by("skills", skills_seq).alias("skills"),
        )
        .where("skills IS NOT NULL")
    )


def _compute_demand_deltas(skill_lists: DataFrame, column: str, sign: int) -> DataFrame:
    """Return signed deltas per listed skill. A skill repeated in a list counts as one job."""
    return (
        skill_lists.select(F.sort_array(column).alias("sorted"))
        .selectExpr("sorted", "posexplode(sorted) AS (pos, skill)")
        .selectExpr(
            "skill",
            f"{sign}L AS listings",
            f"IF(skill = get(sorted, pos - 1), 0L, {sign}L) AS job_count",
        )
    )
