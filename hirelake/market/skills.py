"""Skill demand trends and skill co-occurrence analysis."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.calendar import month_start
from hirelake.operators import baskets
from hirelake.operators.graphs import unscaled_page_rank
from hirelake.runtime import materialize, union_all
from hirelake.warehouse import Warehouse

MIN_JOBS = 3
MIN_SHARE = Fraction(1, 2000)


def compute_monthly_demand(warehouse: Warehouse) -> DataFrame:
    """Return each skill's distinct job count, job share and month-over-month change.

    Every month in the date range is included, even if it has no jobs.
    """
    months = warehouse.dim_date.where("full_date IS NOT NULL").select(
        "date_id", month_start(F.col("full_date")).alias("month_start")
    )
    jobs = warehouse.fact_job.join(months, "date_id").select("job_id", "month_start")
    monthly_totals = jobs.groupBy("month_start").agg(F.count("*").alias("all_jobs"))
    calendar = monthly_totals.selectExpr(
        "sequence(min(month_start), max(month_start), INTERVAL 1 MONTH)"
    )
    skill_history = (
        warehouse.job_skill.select("job_id", "skill_id")
        .distinct()
        .join(jobs, "job_id")
        .groupBy("skill_id", "month_start")
        .agg(F.count("*").alias("jobs"))
        .groupBy("skill_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month_start", "jobs"))).alias(
                "jobs_in"
            )
        )
    )
    current_count = "coalesce(jobs_in[month_start], 0)"
    previous_count = "coalesce(jobs_in[add_months(month_start, -1)], 0)"
    return (
        skill_history.join(warehouse.dim_skill, "skill_id")
        .withColumn("calendar", calendar.scalar())
        .selectExpr("*", "posexplode_outer(calendar) AS (pos, month_start)")
        .selectExpr(
            "skill_id",
            "month_start",
            "skill_name",
            f"{current_count} AS job_count",
            f"IF(pos = 0, NULL, {current_count} - {previous_count}) AS count_change",
        )
        .join(monthly_totals, "month_start", "left")
        .selectExpr(
            "skill_id",
            "month_start",
            "skill_name",
            "job_count",
            "job_count / all_jobs AS job_share",
            "count_change",
        )
    )


def compute_skill_associations(
    job_skills: DataFrame, min_jobs: int = MIN_JOBS
) -> DataFrame:
    """Return the skill pairs that co-occur in at least ``min_jobs`` jobs, with their ``lift``."""
    skill_sets = baskets.deduplicate_baskets(job_skills)
    frequent_skills = materialize(
        baskets.count_jobs_per_skill(skill_sets).where(F.col("jobs") >= min_jobs)
    )
    total_jobs = skill_sets.agg(F.sum("jobs").cast("double")).scalar()
    support_product = F.col("jobs_a").cast("double") * F.col("jobs_b")
    return (
        baskets.count_co_occurrences(skill_sets, of_interest=frequent_skills)
        .where(F.col("job_count") >= min_jobs)
        .join(frequent_skills.toDF("skill_a", "jobs_a"), "skill_a")
        .join(frequent_skills.toDF("skill_b", "jobs_b"), "skill_b")
        .withColumn("lift", F.col("job_count") * total_jobs / support_product)
        .select("skill_a", "skill_b", "job_count", "jobs_a", "jobs_b", "lift")
    )


def find_frequent_skill_sets(
    job_skills: DataFrame,
    min_jobs: int = MIN_JOBS,
    min_share: Fraction = MIN_SHARE,
    max_size: int = 5,
) -> DataFrame:
    """Return all frequent itemsets of two to ``max_size`` skills, with exact job counts."""
    skill_sets = baskets.deduplicate_baskets(job_skills)
    total_jobs = skill_sets.agg(F.sum("jobs")).first()[0] or 1
    min_support = max(min_jobs, math.ceil(total_jobs * min_share))
    return union_all(
        baskets.mine_frequent_itemsets(skill_sets, min_support, max_size)
    ).select(
        F.array_join(F.col("members").cast("array<string>"), ",").alias("skill_ids"),
        F.size("members").alias("set_size"),
        "job_count",
        (F.col("job_count") / total_jobs).alias("job_share"),
    )


def compute_skill_centrality(
    job_skills: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each skill's PageRank in the co-occurrence graph, weighted by shared job count.

    Teleportation and dangling nodes contribute the same rank to every skill. That contribution has
    a closed form and only scales the ranks of the connected skills.
    """
    skill_sets = baskets.deduplicate_baskets(job_skills)
    edges = baskets.count_co_occurrences(skill_sets).toDF("a", "b", "weight")
    ranks = unscaled_page_rank(edges, damping, tolerance).withColumnRenamed(
        "node", "skill_id"
    )
    skills = materialize(
        baskets.count_jobs_per_skill(skill_sets).join(ranks, "skill_id", "left")
    )
    node_count, isolated_count = skills.selectExpr(
        "count(*)", "count_if(rank IS NULL)"
    ).first()
    scale_factor = (
        (1 - damping) / (node_count - damping * isolated_count) if node_count else 0.0
    )
    return skills.select(
        "skill_id",
        F.expr("coalesce(neighbours, 0) AS neighbours"),
        (F.expr("coalesce(rank, 1)") * scale_factor).alias("centrality"),
    )
