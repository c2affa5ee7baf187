"""The twelve reporting views of the warehouse.

Summary views aggregate by id before joining the dimension to avoid data skew. Even a company with
a third of all jobs contributes only one row per task to the shuffle and one row to the join.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.names import name_key
from hirelake.functions.sentiment import LABELS
from hirelake.functions.values import decimal_mean
from hirelake.operators.dimensions import (
    COMPANY,
    DATE,
    LOCATION,
    PORTAL,
    ROLE,
    Dimension,
)
from hirelake.warehouse import Warehouse

JOB_DETAIL_COLUMNS = (
    "job_id",
    "job_title",
    "company_name",
    "company_size",
    "city",
    "country",
    "role_name",
    "portal_name",
    "full_date",
    "experience",
    "qualifications",
    "salary_min",
    "salary_max",
    "work_type",
    "preference",
    "benefits",
    "responsibilities",
    "sentiment_score",
    "sentiment_label",
)


def with_dimensions(warehouse: Warehouse, dimensions: Iterable[Dimension]) -> DataFrame:
    """Left join the jobs to the given dimensions; unmatched foreign keys yield null columns."""
    jobs = warehouse.fact_job
    for dimension in dimensions:
        jobs = jobs.join(warehouse[dimension.table], dimension.id, "left")
    return jobs


def job_details(warehouse: Warehouse) -> DataFrame:
    """Return every job with its company, location, role, portal and date."""
    jobs = with_dimensions(warehouse, [COMPANY, LOCATION, ROLE, PORTAL, DATE])
    return jobs.selectExpr(*JOB_DETAIL_COLUMNS)


def job_with_skills(warehouse: Warehouse) -> DataFrame:
    """Return a sorted, comma-separated skill list and a skill count for each job with skills.

    Duplicate links are pre-aggregated, so each job collects at most one entry per distinct skill.
    """
    skill_entry = F.struct(
        F.lower("skill_name"), "skill_name", F.col("count").cast("int").alias("links")
    )
    skill_names = F.transform(
        F.sort_array(F.collect_list(skill_entry)),
        lambda skill: F.array_repeat(skill["skill_name"], skill["links"]),
    )
    skill_lists = (
        warehouse.job_skill.groupBy("job_id", "skill_id")
        .count()
        .join(warehouse.dim_skill, "skill_id")
        .groupBy("job_id")
        .agg(
            F.array_join(F.flatten(skill_names), ", ").alias("skills_list"),
            F.sum("count").alias("skill_count"),
        )
    )
    return warehouse.fact_job.select("job_id", "job_title").join(skill_lists, "job_id")


def count_links_per_skill(warehouse: Warehouse) -> DataFrame:
    """Return every linked skill with its ``job_count``, which includes duplicate links."""
    counts = warehouse.job_skill.groupBy("skill_id").agg(
        F.count("job_id").alias("job_count")
    )
    return warehouse.dim_skill.select("skill_id", "skill_name").join(counts, "skill_id")


def skill_demand(warehouse: Warehouse) -> DataFrame:
    """Rank all linked skills by link count, then by name and id.

    Skills are ranked within buckets of equal count and name prefix, so the unpartitioned window
    only sums bucket sizes. There are few buckets, as n links allow at most sqrt(2n) distinct counts.
    """
    bucket_keys = ["job_count", "initials"]
    skills = count_links_per_skill(warehouse).withColumn(
        "initials", F.substring("skill_name", 1, 2)
    )
    cumulative_window = Window.orderBy(F.desc("job_count"), "initials").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    bucket_offset = (F.sum("count").over(cumulative_window) - F.col("count")).alias(
        "ahead"
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("skill_name", "skill_id")
    )
    return (
        skills.withColumn("place", rank_in_bucket)
        .join(
            skills.groupBy(*bucket_keys).count().select(*bucket_keys, bucket_offset),
            bucket_keys,
        )
        .selectExpr(
            "skill_id", "skill_name", "job_count", "ahead + place AS demand_rank"
        )
    )


def _aggregate_by_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    measures: list[Column],
    *attributes: Column | str,
) -> DataFrame:
    """Aggregate job measures by a dimension, omitting dimension rows without jobs."""
    dimension_df = warehouse[dimension.table].select(
        dimension.id, *dimension.names, *attributes
    )
    return dimension_df.join(
        warehouse.fact_job.groupBy(dimension.id).agg(*measures), dimension.id
    )


def _job_count() -> Column:
    return F.count("*").alias("job_count")


def _mean_salary_aggregates() -> list[Column]:
    return [
        decimal_mean(column).alias(f"avg_{column}")
        for column in ("salary_min", "salary_max")
    ]


def _salary_aggregates() -> list[Column]:
    min_max = [
        F.min("salary_min").alias("min_salary"),
        F.max("salary_max").alias("max_salary"),
    ]
    return [*_mean_salary_aggregates(), *min_max, _job_count()]


def _sentiment_aggregates() -> list[Column]:
    label_key = name_key("sentiment_label")
    counts = (
        F.count_if(label_key == label).alias(f"{label}_count")
        for label in map(str.lower, LABELS)
    )
    return [
        decimal_mean("sentiment_score").alias("avg_sentiment_score"),
        *counts,
        _job_count(),
    ]


def salary_by_role(warehouse: Warehouse) -> DataFrame:
    """Return mean, min and max salaries per role. ``job_count`` includes jobs without a salary."""
    return _aggregate_by_dimension(warehouse, ROLE, _salary_aggregates())


def salary_by_location(warehouse: Warehouse) -> DataFrame:
    """Return mean, min and max salaries per city and country."""
    return _aggregate_by_dimension(warehouse, LOCATION, _salary_aggregates())


def sentiment_by_company(warehouse: Warehouse) -> DataFrame:
    """Return the mean sentiment score and job counts by label for each company."""
    return _aggregate_by_dimension(warehouse, COMPANY, _sentiment_aggregates())


def sentiment_by_role(warehouse: Warehouse) -> DataFrame:
    """Return the mean sentiment score and job counts by label for each role."""
    return _aggregate_by_dimension(warehouse, ROLE, _sentiment_aggregates())


def jobs_by_location(warehouse: Warehouse) -> DataFrame:
    """Return the job count per location, with coordinates for plotting on a map."""
    return _aggregate_by_dimension(
        warehouse, LOCATION, [_job_count()], "latitude", "longitude"
    )


def jobs_by_portal(warehouse: Warehouse) -> DataFrame:
    """Return the job count and mean salary bounds per portal."""
    return _aggregate_by_dimension(
        warehouse, PORTAL, [_job_count(), *_mean_salary_aggregates()]
    )


def job_posting_trend(warehouse: Warehouse) -> DataFrame:
    """Return the job count per posting date, omitting dates without jobs."""
    calendar_columns = ["year_number", "month_name", "day_of_week"]
    month_number = F.month("full_date").alias("month_number")
    return _aggregate_by_dimension(
        warehouse, DATE, [_job_count()], *calendar_columns, month_number
    )


def _with_job_title(warehouse: Warehouse, table: str, *columns: str) -> DataFrame:
    titles = warehouse.fact_job.select("job_id", "job_title")
    return titles.join(warehouse[table].select("job_id", *columns), "job_id")


def job_key_phrases(warehouse: Warehouse) -> DataFrame:
    """Return every key phrase with its job title."""
    return _with_job_title(warehouse, "job_key_phrase", "phrase", "source_field")


def job_entities(warehouse: Warehouse) -> DataFrame:
    """Return every entity mention with its job title."""
    return _with_job_title(
        warehouse, "job_entity", "entity_name", "entity_type", "confidence"
    )


VIEWS = (
    job_details,
    job_with_skills,
    skill_demand,
    salary_by_role,
    salary_by_location,
    sentiment_by_company,
    sentiment_by_role,
    jobs_by_location,
    jobs_by_portal,
    job_posting_trend,
    job_key_phrases,
    job_entities,
)
