"""Entry points for market analyses of a warehouse in a data directory or store."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.market import employers, pay, places, sketches, skills
from hirelake.operators.similarity import find_nearest_jobs
from hirelake.warehouse import Warehouse


def skill_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill's monthly demand and market share, to show rising and falling skills."""
    return skills.compute_monthly_demand(Warehouse.open(spark, data_dir))


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring skill pairs and their lift."""
    return skills.compute_skill_associations(Warehouse.open(spark, data_dir).job_skill)


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent itemsets of two to five skills across jobs."""
    return skills.find_frequent_skill_sets(Warehouse.open(spark, data_dir).job_skill)


def skill_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill's centrality in the skill co-occurrence graph."""
    return skills.compute_skill_centrality(Warehouse.open(spark, data_dir).job_skill)


def similar_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five nearest neighbours per job by skills, subject to a similarity threshold."""
    return find_nearest_jobs(Warehouse.open(spark, data_dir).job_skill)


def skill_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pay of jobs that require each skill, relative to the median for their role."""
    return pay.compute_skill_premiums(Warehouse.open(spark, data_dir))


def market_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate jobs, employers and pay for every combination of country, role and work type."""
    return pay.build_market_cube(Warehouse.open(spark, data_dir))


def hiring_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hiring and pay by company profile sector and employer size."""
    return pay.aggregate_by_sector(Warehouse.open(spark, data_dir))


def jobs_within_reach(
    spark: SparkSession, data_dir: str, kilometres: float = 100.0
) -> DataFrame:
    """Count the locations, jobs and employers within a radius of each location."""
    return places.aggregate_within_radius(Warehouse.open(spark, data_dir), kilometres)


def employer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies by shared contact numbers, to count hiring per group instead of per name."""
    return employers.find_recruiting_groups(Warehouse.open(spark, data_dir))


def approx_salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary percentiles per role and per location.

    Unlike means, percentiles are robust to mis-scaled salaries.
    """
    return sketches.estimate_salary_percentiles(
        Warehouse.open(spark, data_dir).fact_job
    )


def approx_employers_per_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct employers per skill, by year and over all time."""
    return sketches.employers_per_skill(Warehouse.open(spark, data_dir))


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent key phrases in the postings, with estimated counts."""
    return sketches.estimate_frequent_phrases(
        Warehouse.open(spark, data_dir).job_key_phrase
    )
