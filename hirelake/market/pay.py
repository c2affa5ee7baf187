"""Pay aggregations by skill, market segment and sector."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.names import name_key
from hirelake.functions.payloads import get_json_string, parse_strict_json
from hirelake.functions.postings import stated_pay
from hirelake.functions.values import mean_from_total
from hirelake.operators.medians import exact_medians
from hirelake.runtime import materialize
from hirelake.warehouse import Warehouse

UNKNOWN = "unknown"

# Minimum employee count for each size band.
SIZE_BANDS = {"large": 250, "medium": 50, "small": 1}


def compute_skill_premiums(warehouse: Warehouse) -> DataFrame:
    """Return each skill's median pay and the median ratio of job pay to the role's median.

    Normalising by role separates a skill's premium from the pay of the roles that require it.
    """
    jobs_with_pay = warehouse.fact_job.select(
        "job_id", "role_id", stated_pay().alias("pay")
    ).dropna()
    role_medians = materialize(exact_medians(jobs_with_pay, ["role_id"], "pay"))
    pay_ratios = jobs_with_pay.join(role_medians, "role_id").selectExpr(
        "job_id", "pay", "pay / median AS ratio"
    )
    skill_metrics = (
        warehouse.job_skill.select("job_id", "skill_id")
        .dropna()
        .distinct()
        .join(pay_ratios, "job_id")
        .unpivot("skill_id", ["pay", "ratio"], "figure", "value")
    )
    skill_medians = (
        exact_medians(skill_metrics, ["skill_id", "figure"], "value")
        .groupBy("skill_id", F.col("size").alias("job_count"))
        .agg(
            F.expr("max(IF(figure = 'pay', median, NULL)) AS median_pay"),
            F.expr("max(IF(figure = 'ratio', median, NULL)) AS median_ratio"),
        )
    )
    return warehouse.dim_skill.select("skill_id", "skill_name").join(
        skill_medians, "skill_id"
    )


def _partial_aggregates(*salary_cols: str) -> list[Column]:
    """Return aggregates that `_final_aggregates` can merge, to pre-aggregate jobs before joins."""
    sums = (F.sum(name).alias(f"sum_{name}") for name in salary_cols)
    counts = (F.count(name).alias(f"count_{name}") for name in salary_cols)
    return [F.count("*").alias("jobs"), *sums, *counts]


def _final_aggregates(*salary_cols: str) -> list[Column]:
    """Return aggregates that merge partial results. Each company must appear once per group."""
    means = (
        mean_from_total(F.sum(f"sum_{name}"), F.sum(f"count_{name}")).alias(
            f"avg_{name}"
        )
        for name in salary_cols
    )
    return [
        F.sum("jobs").alias("job_count"),
        F.count("company_id").alias("company_count"),
        *means,
    ]


def build_market_cube(warehouse: Warehouse) -> DataFrame:
    """Build a cube of job counts, employer counts and mean pay by country, role and work type.

    ``rolled_up`` is the grouping id, a bitmask of the rolled-up dimensions: 4 for country, 2 for
    role and 1 for work type. It distinguishes a subtotal from a group whose key is null.
    """
    dimensions = ["country", "role_id", "work_type"]
    salary_cols = ["salary_min", "salary_max"]
    countries = warehouse.dim_location.select(
        "location_id", name_key("country").alias("country")
    )
    pre_aggregated = (
        warehouse.fact_job.join(countries, "location_id", "left")
        .withColumn("work_type", name_key("work_type"))
        .groupBy("company_id", *dimensions)
        .agg(*_partial_aggregates(*salary_cols))
    )
    grouping_sets = [
        ["company_id", *subset]
        for n in range(4)
        for subset in combinations(dimensions, n)
    ]
    measures = [
        name
        for name in pre_aggregated.columns
        if name not in ("company_id", *dimensions)
    ]
    per_company = pre_aggregated.groupingSets(
        grouping_sets, "company_id", *dimensions
    ).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *(F.sum(name).alias(name) for name in measures),
    )
    return per_company.groupBy("rolled_up", *dimensions).agg(
        *_final_aggregates(*salary_cols)
    )


def sector(profile: Column | str) -> Column:
    """Return a company profile's lowercase ``Sector``, or ``unknown`` if missing or unparseable."""
    raw_sector = get_json_string(
        parse_strict_json(profile, "struct<Sector:variant>")["Sector"]
    )
    return F.coalesce(F.nullif(F.lower(F.trim(raw_sector)), F.lit("")), F.lit(UNKNOWN))


def size_band(employee_count: Column) -> Column:
    """Bucket an employee count as small, medium or large, or ``unknown`` if null or below 1."""
    bands = (
        F.when(employee_count >= minimum, band) for band, minimum in SIZE_BANDS.items()
    )
    return F.coalesce(*bands, F.lit(UNKNOWN))


def aggregate_by_sector(warehouse: Warehouse) -> DataFrame:
    """Return job counts, employer counts and mean maximum salary per sector and size band.

    Each company profile is parsed only once.
    """
    per_company = warehouse.fact_job.groupBy("company_id").agg(
        *_partial_aggregates("salary_max")
    )
    companies = warehouse.dim_company.select(
        "company_id",
        sector("company_profile").alias("sector"),
        size_band(F.col("company_size")).alias("size_band"),
    )
    company_stats = per_company.join(companies, "company_id")
    return company_stats.groupBy("sector", "size_band").agg(
        *_final_aggregates("salary_max")
    )
