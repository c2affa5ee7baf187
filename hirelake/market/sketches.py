"""Approximate aggregations using mergeable sketches, whose size is independent of group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.names import name_key
from hirelake.functions.postings import salary_midpoint
from hirelake.warehouse import Warehouse

PERCENTILES = (10, 25, 50, 75, 90)

# The rank error is at most 1/2,000 of the group size.
QUANTILE_ACCURACY = 2_000
# Distinct counts are exact up to 2**12, and have a standard error of 1.6% beyond.
DISTINCT_SKETCH_BITS = 12
# Number of intermediate tasks that merge per-partition sketches before the final single-task merge.
MERGE_FAN_IN = 256


def estimate_salary_percentiles(jobs: DataFrame) -> DataFrame:
    """Estimate five percentiles of the salary midpoint per role and per location, in one scan."""
    fractions = [percent / 100 for percent in PERCENTILES]
    return (
        jobs.select(
            F.expr(
                "stack(2, 'role', role_id, 'location', location_id) AS (dimension, record_id)"
            ),
            salary_midpoint().alias("pay"),
        )
        .dropna()
        .groupBy("dimension", "record_id")
        .agg(
            F.count("*").alias("job_count"),
            F.percentile_approx("pay", fractions, QUANTILE_ACCURACY).alias("bands"),
        )
        .selectExpr(
            "*", *(f"bands[{i}] AS p{percent}" for i, percent in enumerate(PERCENTILES))
        )
        .drop("bands")
    )


def employers_per_skill(warehouse: Warehouse) -> DataFrame:
    """Return each skill's job link count and estimated distinct employers, per year and overall.

    One theta sketch is built per skill and year, and these are unioned for the ``all`` period.
    """
    years = warehouse.dim_date.select(
        "date_id", F.date_format("full_date", "yyyy").alias("year")
    )
    jobs = warehouse.fact_job.where("company_id IS NOT NULL").join(
        years, "date_id", "left"
    )
    yearly_sketches = (
        warehouse.job_skill.where("skill_id IS NOT NULL")
        .join(jobs.select("job_id", "company_id", "year"), "job_id")
        .groupBy("skill_id", "year")
        .agg(
            F.count("*").alias("links"),
            F.theta_sketch_agg("company_id", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    employer_count = F.theta_sketch_estimate(
        F.theta_union_agg("sketch", DISTINCT_SKETCH_BITS)
    )
    return (
        yearly_sketches.withColumn(
            "period", F.expr("explode(array(coalesce(year, 'undated'), 'all'))")
        )
        .groupBy("skill_id", "period")
        .agg(F.sum("links").alias("link_count"), employer_count.alias("employers"))
    )


def estimate_frequent_phrases(
    key_phrases: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Return phrases making up at least 1/``inverse_support`` of rows, with estimated ``mentions``.

    Each task keeps a frequent-items sketch, so the long tail of phrases is never shuffled. A sketch
    of m items has a count error below 3.5/m of all rows, which here is a quarter of the threshold.
    Filtering at three quarters of the threshold therefore keeps every frequent phrase and excludes
    any phrase below half the threshold.
    """
    max_items_tracked = 14 * inverse_support
    phrases = key_phrases.where("phrase IS NOT NULL").select(
        name_key("phrase").alias("phrase")
    )
    sketch = F.expr(f"approx_top_k_accumulate(phrase, {max_items_tracked}) AS sketch")
    return (
        phrases.groupBy(
            F.pmod(F.spark_partition_id(), F.lit(MERGE_FAN_IN)).alias("merger")
        )
        .agg(sketch, F.count("*").alias("n"))
        # Group by a constant: a global aggregate would fail to combine in a task with no sketches.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) sketch"),
            F.sum("n").alias("total"),
        )
        .selectExpr(
            "total", f"inline(approx_top_k_estimate(sketch, {2 * inverse_support}))"
        )
        .where(f"count >= 0.75D * total / {inverse_support}")
        .selectExpr("item AS phrase", "count AS mentions")
    )
