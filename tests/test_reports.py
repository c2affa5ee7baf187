"""Tests for searches, ad hoc SQL and natural-language questions on a small warehouse fixture."""

from datetime import date

import pytest
from hirelake.reports import catalog, questions, rankings, searches, views
from tests.support import to_multiset, make_df, make_warehouse


def make_job(
    job_id, company_id, location_id, role_id, salary_max, work_type="Onsite"
) -> dict:
    return {
        "job_id": job_id,
        "company_id": company_id,
        "location_id": location_id,
        "role_id": role_id,
        "portal_id": 1,
        "date_id": location_id,
        "job_title": f"Job {job_id}",
        "salary_max": salary_max,
        "work_type": work_type,
        "sentiment_label": "Negative" if job_id == 4 else "Neutral",
    }


@pytest.fixture(scope="module")
def warehouse(spark):
    return make_warehouse(
        spark,
        dim_company=[(1, "Acme"), (2, "O'Oak Skills")],
        dim_location=[
            (1, "Oakham", "Elbonia"),
            (2, "New Oakham", "ELBONIA "),
            (3, "Yew", "Ruria"),
        ],
        dim_role=[(1, "Nurse"), (2, "AI Engineer")],
        dim_portal=[(1, "Hiring Post")],
        dim_date=[(1, date(2022, 12, 31)), (2, date(2023, 1, 1))],
        dim_skill=[(1, "Triage"), (2, "Python"), (3, "SQL")],
        fact_job=[
            make_job(1, 1, 1, 1, 40_000),
            make_job(2, 1, 1, 1, 50_000, "remote "),
            make_job(3, 1, 2, 2, 90_000, "Remote"),
            make_job(4, 2, 3, 2, 70_000),
        ],
        job_skill=[(1, 1, 1), (2, 2, 1), (3, 2, 1), (4, 3, 2), (5, 4, 2), (6, 4, 3)],
    )


@pytest.mark.parametrize(
    ("question", "subjects"),
    [
        ("Which skills are most in demand?", ["Triage", "Python", "SQL"]),
        ("Name the top 2 skills", ["Triage", "Python"]),
        ("What skills do AI Engineers need in New Oakham?", ["Python"]),
        ("Which roles pay best?", ["AI Engineer", "Nurse"]),
        ("Which roles have the lowest salaries?", ["Nurse", "AI Engineer"]),
        ("Which countries pay the most?", ["Ruria", "Elbonia"]),
        ("Which employers post the most?", ["Acme", "O'Oak Skills"]),
        ("Who is hiring for SQL?", ["O'Oak Skills"]),
        ("How many openings has each country?", ["Elbonia", "Ruria"]),
        ("Where does O'Oak Skills hire?", ["Yew, Ruria"]),
        ("List nurse jobs at Acme", ["Job 2, Acme, Oakham", "Job 1, Acme, Oakham"]),
        ("List remote jobs from 2022", ["Job 2, Acme, Oakham"]),
    ],
)
def test_natural_language_questions(warehouse, question, subjects):
    answer_df = questions.answer_question(warehouse, question).orderBy("answer_rank")
    assert [row.subject for row in answer_df.collect()] == subjects


@pytest.mark.parametrize(
    ("question", "values"),
    [
        (
            "What are the top 10 most in-demand skills?",
            {"Triage": 3, "Python": 2, "SQL": 1},
        ),
        ("Show average salary by job role", {"AI Engineer": 80_000, "Nurse": 45_000}),
        ("Which companies have the most job postings?", {"Acme": 3, "O'Oak Skills": 1}),
        ("Show job counts by country", {"Elbonia": 3, "Ruria": 1}),
        ("What are the top paying roles?", {"AI Engineer": 80_000, "Nurse": 45_000}),
        (
            "Which skills pay the most?",
            {"Python": 80_000, "SQL": 70_000, "Triage": 45_000},
        ),
        ("Which companies want Triage skills?", {"Acme": 2}),
        ("Which companies want Python and SQL?", {"O'Oak Skills": 1}),
        ("Which roles pay at least $45,001?", {"AI Engineer": 80_000}),
        ("Which companies have fewer than 3 jobs?", {"O'Oak Skills": 1}),
        ("Which companies hire outside Elbonia?", {"O'Oak Skills": 1}),
        ("How many jobs are there in Elbonia?", {"all": 3}),
        ("How many jobs without SQL pay over 45k?", {"all": 2}),
        ("How many companies hire in Oakham or Yew?", {"all": 2}),
        ("What is the average salary in Oakham?", {"all": 45_000}),
        (
            "Which companies have the most negative postings?",
            {"O'Oak Skills": 1, "Acme": 0},
        ),
    ],
)
def test_subject_and_measure_are_resolved_independently(warehouse, question, values):
    answer_df = questions.answer_question(warehouse, question).orderBy("answer_rank")
    assert answer_df["subject", "value"].collect() == list(values.items())


@pytest.mark.parametrize(
    ("question", "complaint"),
    [
        ("Will it rain?", "ask about"),
        (
            "What skills are most in-demand for AI Engineers in Texas?",
            "not understood: texas",
        ),
        ("Which roles pay 50000?", "not understood: 50000"),
        ("Which companies do not hire nurses?", "not understood: not"),
        ("Which skills were needed before 2023?", "not understood: before"),
        ("Which companies have the most jobs paying over 60000?", "one measure"),
    ],
)
def test_rejects_questions_that_cannot_be_fully_parsed(warehouse, question, complaint):
    with pytest.raises(ValueError, match=complaint):
        questions.answer_question(warehouse, question)


def test_searches_can_be_chained_and_ranked(warehouse):
    remote = searches.matching(
        warehouse, work_type="REMOTE", country="elbonia", city=None
    )
    assert to_multiset(remote.fact_job, "job_id") == to_multiset([(2,), (3,)])
    triage = searches.filter_by_skill_name(
        searches.filter_by_period(remote, 2022), "triage "
    )
    assert to_multiset(triage.fact_job, "job_id") == to_multiset([(2,)])
    ranked_df = rankings.best_paid_roles(remote, limit=None)
    assert to_multiset(ranked_df, "pay_rank", "avg_salary_max") == to_multiset(
        [(1, 90_000), (2, 50_000)]
    )
    with pytest.raises(ValueError, match="colour"):
        searches.matching(warehouse, colour="red")


def test_job_annotations_ignore_unknown_and_duplicate_ids(spark, warehouse):
    job_ids_df = make_df(spark, "job_id bigint", [(2,), (2,), (None,), (404,)])
    annotations_df = searches.get_job_annotations(warehouse, job_ids_df)
    assert to_multiset(annotations_df, "job_id", "annotation") == to_multiset(
        [(2, "Triage")] * 2
    )


def test_views_and_skill_count_are_available_in_sql(spark, warehouse):
    counts_df = catalog.run_sql(warehouse, "SELECT id, skill_count(id) FROM range(3)")
    assert to_multiset(counts_df) == to_multiset([(0, 0), (1, 1), (2, 2)])
    assert len(views.VIEWS) == 12
    for view in views.VIEWS:
        assert to_multiset(spark.table(view.__name__)) == to_multiset(view(warehouse))


def test_parameter_binding_prevents_sql_injection(warehouse):
    statement = "SELECT job_id FROM job_details WHERE company_name = :name"
    assert to_multiset(
        catalog.run_sql(warehouse, statement, {"name": "O'Oak Skills"})
    ) == to_multiset([(4,)])
    assert catalog.run_sql(warehouse, statement, {"name": "' OR '1' = '1"}).isEmpty()
