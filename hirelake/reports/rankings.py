"""Predefined job market rankings. Ties are broken by name, then by id.

``limit`` is the maximum number of rows in a ranking; None ranks all rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.names import name_key
from hirelake.operators.ordering import top_n, top_n_per_group
from hirelake.reports import searches, views
from hirelake.warehouse import Warehouse

MAX_ANSWER_ROWS = 10


def _demand_sort_order() -> list[Column | str]:
    return [F.desc("job_count"), "skill_name", "skill_id"]


def get_location_countries(warehouse: Warehouse) -> DataFrame:
    """Map each ``location_id`` to its country, spelled as in that country's lowest-id location."""
    locations = warehouse.dim_location.withColumn("country_key", name_key("country"))
    canonical_names = locations.groupBy("country_key").agg(
        F.min_by("country", "location_id").alias("country")
    )
    return (
        locations.drop("country")
        .join(canonical_names, "country_key")
        .select("location_id", "country")
    )


def most_demanded_skills(
    warehouse: Warehouse, limit: int | None = MAX_ANSWER_ROWS
) -> DataFrame:
    """Rank skills by their number of job-skill links."""
    ranked = top_n(
        views.count_links_per_skill(warehouse),
        _demand_sort_order(),
        limit,
        "demand_rank",
    )
    return ranked.withColumn("demand_rank", F.col("demand_rank").cast("bigint"))


def restrict_skill_links(warehouse: Warehouse) -> Warehouse:
    """Restrict ``job_skill`` to the jobs that remain in a filtered warehouse."""
    return warehouse.replacing(
        job_skill=warehouse.job_skill.join(warehouse.fact_job, "job_id", "left_semi")
    )


def most_demanded_skills_for(
    warehouse: Warehouse, limit: int | None = MAX_ANSWER_ROWS, **filters: str | None
) -> DataFrame:
    """Rank skills by link count among the jobs that match ``filters``, e.g. a role and a city."""
    return most_demanded_skills(
        restrict_skill_links(searches.matching(warehouse, **filters)), limit
    )


def most_demanded_skills_per_role_and_country(
    warehouse: Warehouse, limit: int = MAX_ANSWER_ROWS
) -> DataFrame:
    """Rank skills by link count within each role and country."""
    jobs = warehouse.fact_job.join(get_location_countries(warehouse), "location_id")
    demand = (
        warehouse.job_skill.join(jobs.select("job_id", "role_id", "country"), "job_id")
        .groupBy("role_id", "country", "skill_id")
        .agg(F.count("*").alias("job_count"))
        .join(warehouse.dim_skill, "skill_id")
    )
    return (
        top_n_per_group(
            demand, ["role_id", "country"], _demand_sort_order(), limit, "demand_rank"
        )
        .join(warehouse.dim_role, "role_id")
        .select(
            "role_id",
            "role_name",
            "country",
            "skill_id",
            "skill_name",
            "job_count",
            "demand_rank",
        )
    )


def salaries_ordered_by_role(
    warehouse: Warehouse, limit: int | None = MAX_ANSWER_ROWS
) -> DataFrame:
    """Return the mean salary bounds per role, ordered by role name."""
    roles = views.salary_by_role(warehouse)
    return top_n(roles, ["role_name", "role_id"], limit, "list_rank").select(
        "list_rank", "role_name", "avg_salary_min", "avg_salary_max", "job_count"
    )


def best_paid_roles(
    warehouse: Warehouse, limit: int | None = MAX_ANSWER_ROWS
) -> DataFrame:
    """Rank roles by mean maximum salary."""
    sort_order = [F.desc_nulls_last("avg_salary_max"), "role_name", "role_id"]
    return top_n(views.salary_by_role(warehouse), sort_order, limit, "pay_rank")


def top_employers(
    warehouse: Warehouse, limit: int | None = MAX_ANSWER_ROWS
) -> DataFrame:
    """Rank companies by job count."""
    companies = views.sentiment_by_company(warehouse).select(
        "company_id", "company_name", "job_count"
    )
    sort_order = [F.desc("job_count"), "company_name", "company_id"]
    return top_n(companies, sort_order, limit, "hiring_rank")


def jobs_per_country(warehouse: Warehouse) -> DataFrame:
    """Count jobs per country, omitting countries without jobs.

    Each country is spelled as in its lowest-id location.
    """
    location_counts = warehouse.fact_job.groupBy("location_id").count()
    return (
        warehouse.dim_location.join(location_counts, "location_id", "left")
        .groupBy(name_key("country"))
        .agg(
            F.min_by("country", "location_id").alias("country"),
            F.sum("count").alias("job_count"),
        )
        .where("job_count > 0")
        .select("country", "job_count")
    )


def top_countries(
    warehouse: Warehouse, limit: int | None = MAX_ANSWER_ROWS
) -> DataFrame:
    """Rank countries by job count."""
    sort_order = [F.desc("job_count"), "country"]
    return top_n(jobs_per_country(warehouse), sort_order, limit, "country_rank")
