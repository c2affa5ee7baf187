"""Tests that read-only queries produce physical plans that scale to large tables."""

import re

import pytest

from hirelake.cli import REPORTS
from hirelake.enrichment import queries as enrichment
from hirelake.enrichment.analysis import DESCRIPTION_COLUMN, analyse
from hirelake.operators.validation import (
    validate_analysed_postings,
    validate_with_replies,
)
from hirelake.reports import queries as reports
from hirelake.sources.tables import read_table
from tests.odd_rows import generate_edge_case_tables
from tests.support import physical_plan, write_data_folder

pytestmark = pytest.mark.usefixtures("as_if_large")

ITERATIVE_REPORTS = ("skill_centrality", "employer_groups", "frequent_skill_sets")
PLAN_CHECKED_QUERIES = [
    *(query for name, query in REPORTS.items() if name not in ITERATIVE_REPORTS),
    enrichment.score_sentiment,
    enrichment.extract_key_phrases,
    enrichment.enrichment_coverage,
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("planned"), **generate_edge_case_tables(seed=14)
    )


@pytest.mark.parametrize("query", PLAN_CHECKED_QUERIES)
def test_no_cross_join_forced_broadcast_or_python_udf(spark, tables, query):
    plan = physical_plan(query(spark, tables))
    assert not re.search("CartesianProduct|Broadcast|Python|InPandas|InArrow", plan)


def test_top_skills_prunes_columns_and_avoids_global_sort(spark, tables):
    plan = physical_plan(reports.top_skills(spark, tables))
    assert "ReadSchema: struct<job_id:bigint,skill_id:bigint>" in plan
    assert "partial_count" in plan and "TakeOrderedAndProject" in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize(
    "query", [reports.salary_by_role, reports.sentiment_by_company]
)
def test_summaries_aggregate_before_join_and_prune_text_columns(spark, tables, query):
    plan = physical_plan(query(spark, tables))
    assert plan.index("Join") < plan.index("HashAggregate")
    assert "job_description" not in plan and "job_title" not in plan


@pytest.mark.parametrize(
    "query", [reports.top_skills_by_role_and_place, reports.retrieve_jobs_for_question]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, tables, query):
    assert re.search("WindowGroupLimit.*Partial", physical_plan(query(spark, tables)))


def test_joining_replies_to_postings_shuffles_each_side_once(spark, tables):
    input_dfs = (
        read_table(spark, tables, table) for table in ("raw_postings", "text_analyses")
    )
    plan = physical_plan(validate_with_replies(*input_dfs))
    ingest_seq_shuffles = re.findall(r"partitioning\(ingest_seq#\w+, \d+\)", plan)
    assert plan.count("Exchange") == len(ingest_seq_shuffles) == 2


def test_built_in_analyses_are_validated_without_json_or_shuffle(spark, tables):
    analysed_df = analyse(read_table(spark, tables, "raw_postings"), DESCRIPTION_COLUMN)
    plan = physical_plan(validate_analysed_postings(analysed_df, DESCRIPTION_COLUMN))
    assert not re.search("(?i)to_?json|from_json|JsonToStructs|Exchange", plan)
