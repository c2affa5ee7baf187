"""Entry points that run views, searches and questions on a warehouse in a data folder or store."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators.annotations import with_child_counts
from hirelake.operators.dimensions import DATE, Dimension
from hirelake.reports import catalog, questions, rankings, retrieval, searches, views
from hirelake.reports.rankings import MAX_ANSWER_ROWS
from hirelake.runtime import union_all
from hirelake.warehouse import Warehouse

SAVED_SEARCHES = {
    "employer": {"company_name": "Zorvanth Staffing", "sentiment_label": "Positive"},
    "role_place": {
        "role_name": "Data Engineer",
        "city": "Port Quillam",
        "country": "Veldoria",
    },
    "portal": {"portal_name": "Tolvex Jobs", "work_type": "Remote"},
}

SAVED_QUESTIONS = (
    "Which senior data engineer jobs are in Port Quillam?",
    "Who needs a nurse for urgent triage plans?",
    "Where is ledger auditing done in a calm team?",
)

LOCAL_PAY_BY_ROLE = """
    WITH local_jobs AS (
        SELECT role_id, salary_max, skill_count(job_id) AS skill_links
        FROM fact_job JOIN dim_location USING (location_id)
        WHERE lower(rtrim(country)) = lower(rtrim(:country))
    ),
    local_pay AS (
        SELECT role_id,
               count(*) AS local_jobs,
               sum(skill_links) AS local_skill_links,
               CAST(try_divide(CAST(sum(salary_max) AS DECIMAL(38,6)), count(salary_max))
                    AS DECIMAL(38,6)) AS local_avg_salary_max
        FROM local_jobs
        GROUP BY role_id
    )
    SELECT role_id, role_name, local_jobs, local_skill_links, local_avg_salary_max,
           job_count, avg_salary_max
    FROM local_pay JOIN salary_by_role USING (role_id)
"""


def job_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every job with its company, location, role, portal and date."""
    return views.job_details(Warehouse.open(spark, data_dir))


def job_with_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's skills, sorted and concatenated into one string."""
    return views.job_with_skills(Warehouse.open(spark, data_dir))


def skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all skills by their number of job-skill links."""
    return views.skill_demand(Warehouse.open(spark, data_dir))


def salary_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean, minimum and maximum salaries per role."""
    return views.salary_by_role(Warehouse.open(spark, data_dir))


def salary_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean, minimum and maximum salaries per city and country."""
    return views.salary_by_location(Warehouse.open(spark, data_dir))


def sentiment_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean sentiment score and job count per label for each company."""
    return views.sentiment_by_company(Warehouse.open(spark, data_dir))


def sentiment_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean sentiment score and job count per label for each role."""
    return views.sentiment_by_role(Warehouse.open(spark, data_dir))


def jobs_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job count and coordinates for each location."""
    return views.jobs_by_location(Warehouse.open(spark, data_dir))


def jobs_by_portal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job count and mean salary bounds per portal."""
    return views.jobs_by_portal(Warehouse.open(spark, data_dir))


def job_posting_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job count per posting date."""
    return views.job_posting_trend(Warehouse.open(spark, data_dir))


def job_key_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every key phrase with its job title."""
    return views.job_key_phrases(Warehouse.open(spark, data_dir))


def job_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every entity mention with its job title."""
    return views.job_entities(Warehouse.open(spark, data_dir))


def job_skill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of skill links per job, or 0 for jobs without any."""
    warehouse = Warehouse.open(spark, data_dir)
    return with_child_counts(
        warehouse.fact_job.select("job_id"), {"skill_count": warehouse.job_skill}
    )


def _union_search_results(
    found: Mapping[str, Warehouse], *extra_dimensions: Dimension
) -> DataFrame:
    return union_all(
        searches.build_listing(matches, *extra_dimensions).select(
            F.lit(name).alias("search_name"), "*"
        )
        for name, matches in found.items()
    )


def search_jobs(
    spark: SparkSession,
    data_dir: str,
    wanted: Mapping[str, Mapping[str, str]] = SAVED_SEARCHES,
) -> DataFrame:
    """Run named searches by company, location, role, portal, sentiment and work type."""
    warehouse = Warehouse.open(spark, data_dir)
    return _union_search_results(
        {
            name: searches.matching(warehouse, **filters)
            for name, filters in wanted.items()
        }
    )


def jobs_in_period(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2023, 3, 15),
    last: date = date(2023, 6, 14),
    year: int = 2022,
    month: int = 11,
) -> DataFrame:
    """Return jobs posted from ``first`` to ``last``, and jobs posted in the given year and month."""
    warehouse = Warehouse.open(spark, data_dir)
    search_results = {
        "date_range": searches.filter_by_date_range(warehouse, first, last),
        "year_month": searches.filter_by_period(warehouse, year, month),
    }
    return _union_search_results(search_results, DATE)


def jobs_with_skill(
    spark: SparkSession, data_dir: str, skill: str = "Communication"
) -> DataFrame:
    """Return the jobs that require the given skill."""
    return searches.build_listing(
        searches.filter_by_skill_name(Warehouse.open(spark, data_dir), skill)
    )


def jobs_with_phrase(
    spark: SparkSession, data_dir: str, phrase: str = "fair hiring policy"
) -> DataFrame:
    """Return the jobs that have the given key phrase."""
    return searches.build_listing(
        searches.filter_by_phrase(Warehouse.open(spark, data_dir), phrase)
    )


def entities_of_type(
    spark: SparkSession, data_dir: str, entity_type: str = "Organization"
) -> DataFrame:
    """Return all entity mentions of the given type."""
    return searches.get_entities_by_type(Warehouse.open(spark, data_dir), entity_type)


def job_annotations(
    spark: SparkSession, data_dir: str, company_name: str = "Zorvanth Staffing"
) -> DataFrame:
    """Return the skills, key phrases and entities of the given company's jobs."""
    warehouse = Warehouse.open(spark, data_dir)
    jobs = searches.matching(warehouse, company_name=company_name).fact_job
    return searches.get_job_annotations(warehouse, jobs)


def retrieve_jobs_for_question(
    spark: SparkSession, data_dir: str, asked: Sequence[str] = SAVED_QUESTIONS
) -> DataFrame:
    """Return the ten most relevant job descriptions for each question."""
    return retrieval.rank_jobs_by_relevance(
        Warehouse.open(spark, data_dir).fact_job, asked
    )


def top_skills(
    spark: SparkSession, data_dir: str, limit: int = MAX_ANSWER_ROWS
) -> DataFrame:
    """Return the most in-demand skills."""
    return rankings.most_demanded_skills(Warehouse.open(spark, data_dir), limit)


def top_skills_for(
    spark: SparkSession,
    data_dir: str,
    role_name: str | None = "Data Engineer",
    city: str | None = None,
    country: str | None = "Veldoria",
    limit: int = MAX_ANSWER_ROWS,
) -> DataFrame:
    """Return the most in-demand skills for the given role and location."""
    return rankings.most_demanded_skills_for(
        Warehouse.open(spark, data_dir),
        limit,
        role_name=role_name,
        city=city,
        country=country,
    )


def top_skills_by_role_and_place(
    spark: SparkSession, data_dir: str, limit: int = MAX_ANSWER_ROWS
) -> DataFrame:
    """Return the most in-demand skills per role and country."""
    warehouse = Warehouse.open(spark, data_dir)
    return rankings.most_demanded_skills_per_role_and_country(warehouse, limit)


def average_salary_by_role(
    spark: SparkSession, data_dir: str, limit: int = MAX_ANSWER_ROWS
) -> DataFrame:
    """Return mean salary bounds for the first ``limit`` roles, ordered by name."""
    return rankings.salaries_ordered_by_role(Warehouse.open(spark, data_dir), limit)


def top_hiring_companies(
    spark: SparkSession, data_dir: str, limit: int = MAX_ANSWER_ROWS
) -> DataFrame:
    """Return the companies with the most jobs."""
    return rankings.top_employers(Warehouse.open(spark, data_dir), limit)


def jobs_by_country(
    spark: SparkSession, data_dir: str, limit: int = MAX_ANSWER_ROWS
) -> DataFrame:
    """Return the countries with the most jobs."""
    return rankings.top_countries(Warehouse.open(spark, data_dir), limit)


def top_paying_roles(
    spark: SparkSession, data_dir: str, limit: int = MAX_ANSWER_ROWS
) -> DataFrame:
    """Return the roles with the highest mean maximum salary."""
    return rankings.best_paid_roles(Warehouse.open(spark, data_dir), limit)


def sql_over_views(
    spark: SparkSession, data_dir: str, country: str = "Veldoria"
) -> DataFrame:
    """Compare each role's salary in one country with its overall average, using the SQL views."""
    warehouse = Warehouse.open(spark, data_dir)
    return catalog.run_sql(warehouse, LOCAL_PAY_BY_ROLE, {"country": country})


def answer_market_question(
    spark: SparkSession,
    data_dir: str,
    question: str = "Which skills do employers want from Data Engineers in Veldoria?",
) -> DataFrame:
    """Answer a natural-language question, returning at most ten rows."""
    return questions.answer_question(Warehouse.open(spark, data_dir), question)
