"""Register the warehouse's tables, views and functions for ad hoc SQL queries."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from hirelake import schemas
from hirelake.functions import postings, sentiment
from hirelake.reports.views import VIEWS
from hirelake.warehouse import Warehouse


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_salary_function_sql(pattern: str) -> str:
    truncated_range = (
        f"left(salary_range, {schemas.MAX_POSTING_LENGTHS['salary_range']})"
    )
    return f"""
        (salary_range STRING) RETURNS DECIMAL(18,2)
        RETURN try_cast(try_cast(regexp_extract(
            translate({truncated_range}, {_quote_sql_string(postings.SALARY_STRIP_CHARS)}, ''), {_quote_sql_string(pattern)}, 1
        ) AS DECIMAL(18,2)) * {postings.SALARY_MULTIPLIER} AS DECIMAL(18,2))"""


# SQL UDFs are inlined into the query plan, so they add no overhead over the equivalent expressions.
SQL_FUNCTIONS = {
    "parse_salary_min": _build_salary_function_sql(postings.LOWER_BOUND_PATTERN),
    "parse_salary_max": _build_salary_function_sql(postings.UPPER_BOUND_PATTERN),
    "classify_sentiment": f"""
        (score DECIMAL(5,4)) RETURNS STRING
        RETURN CASE WHEN score < {sentiment.NEGATIVE_THRESHOLD} THEN 'Negative'
                    WHEN score > {sentiment.POSITIVE_THRESHOLD} THEN 'Positive'
                    WHEN score IS NOT NULL THEN 'Neutral' END""",
    "clean_benefits": f"""
        (benefits STRING) RETURNS STRING
        RETURN translate(benefits, {_quote_sql_string(postings.BENEFIT_STRIP_CHARS)}, '')""",
    "skill_count": """
        (job BIGINT) RETURNS BIGINT
        RETURN SELECT count(*) FROM job_skill WHERE job_skill.job_id = job""",
    "split_skills": """
        (skills_string STRING) RETURNS TABLE (skill_name STRING)
        RETURN SELECT trim(piece) FROM explode(split(skills_string, ',')) AS pieces(piece)
               WHERE trim(piece) != ''""",
}


def publish(warehouse: Warehouse) -> None:
    """Register the eleven tables, twelve views and six functions in the session. Reads no data."""
    for table in schemas.WAREHOUSE_SCHEMAS:
        warehouse[table].createOrReplaceTempView(table)
    for view in VIEWS:
        view(warehouse).createOrReplaceTempView(view.__name__)
    for name, definition in SQL_FUNCTIONS.items():
        warehouse.spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name} {definition}")


def run_sql(
    warehouse: Warehouse, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Register the warehouse in the session and run a statement, binding ``:name`` parameters."""
    publish(warehouse)
    return warehouse.spark.sql(statement, args=dict(parameters or {}))
