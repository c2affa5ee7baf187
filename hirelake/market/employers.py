"""Group companies that recruit through the same contact numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.graphs import connected_components
from hirelake.runtime import materialize
from hirelake.warehouse import Warehouse

MIN_PHONE_DIGITS = 7


def find_recruiting_groups(warehouse: Warehouse) -> DataFrame:
    """Return each company with its group's id (the lowest company id), company count and job count.

    Companies that share a number are linked to the lowest id among them rather than pairwise, so
    the edge count for an agency's number is linear in its clients instead of quadratic.
    """
    companies = warehouse.dim_company.select("company_id")
    digits = F.regexp_replace("contact_number", "[^0-9]+", "")
    job_counts = materialize(
        warehouse.fact_job.groupBy("company_id", digits.alias("number"))
        .agg(F.count("*").alias("jobs"))
        .join(companies, "company_id", "left_semi")
    )
    valid_numbers = job_counts.where(F.length("number") >= MIN_PHONE_DIGITS)
    shared_numbers = materialize(
        valid_numbers.groupBy("number")
        .agg(F.min("company_id").alias("b"), F.count("*").alias("users"))
        .where("users > 1")
    )
    edges = valid_numbers.join(shared_numbers, "number").selectExpr(
        "company_id AS a", "b"
    )
    components = connected_components(edges)

    members = materialize(
        companies.join(
            components.withColumnRenamed("node", "company_id"), "company_id", "left"
        )
        .join(
            job_counts.groupBy("company_id").agg(F.sum("jobs").alias("jobs")),
            "company_id",
            "left",
        )
        .selectExpr(
            "company_id",
            "coalesce(component, company_id) AS group_id",
            "coalesce(jobs, 0) AS jobs",
        )
    )
    group_totals = materialize(
        members.groupBy("group_id").agg(
            F.count("*").alias("group_companies"), F.sum("jobs").alias("group_jobs")
        )
    )
    return members.join(group_totals, "group_id").select(
        "company_id", "group_id", "group_companies", "group_jobs"
    )
