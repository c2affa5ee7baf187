"""Tests for conforming, validating and sampling postings."""

import math
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from hirelake.operators import queries
from hirelake.operators.conform import conform
from hirelake.operators.sampling import draw_sample
from hirelake.operators.validation import validate_with_replies, rejected_postings
from hirelake.sources.store import TableStore
from hirelake.sources.tables import read_table
from tests.support import to_multiset, make_df, posting, write_data_folder

EXPORT_SCHEMA = (
    "`Job Id` string, Company string, `Job Posting Date` string, latitude float"
)


def test_conform_renames_casts_and_adds_missing_columns(spark):
    rows = [("17", "Acme", "2024-02-29", 1.5), ("x", "Oak", "soon", math.nan)]
    conformed_df = conform(make_df(spark, EXPORT_SCHEMA, rows)).orderBy("ingest_seq")
    columns = [
        "job_id",
        "company_name",
        "posting_date",
        "latitude",
        "company_size",
        "cast_failed",
    ]
    assert conformed_df.select(columns).collect() == [
        (17, "Acme", date(2024, 2, 29), Decimal("1.5"), None, False),
        (None, "Oak", None, None, None, True),
    ]
    assert dict(conformed_df.dtypes)["company_size"] == "int"


def test_conform_raises_on_missing_job_id_column(spark):
    with pytest.raises(ValueError, match="no job id"):
        conform(make_df(spark, "Company string", [("Acme",)]))


def test_conform_raises_on_duplicate_job_ids_without_ordering(spark):
    with pytest.raises(ValueError, match="repeats job ids"):
        conform(make_df(spark, EXPORT_SCHEMA, [("17", "Acme"), ("17", "Oak")]))


def test_failed_cast_rejects_posting_and_preserves_raw_value(spark):
    validated_df = validate_with_replies(
        make_df(spark, EXPORT_SCHEMA, [("17", "Acme", "soon", None)])
    )
    (rejected,) = rejected_postings(validated_df).collect()
    assert rejected.unreadable == {"posting_date": "soon"}
    assert rejected.reasons[-1] == "unreadable_value"


def test_upsert_skills_overwrites_category_only_with_non_null_value(spark, tmp_path):
    existing_skills = [(1, "SQL", "Data"), (2, "Triage", "Care")]
    postings = [posting(1, skills_string="sql, triage, Go")]
    folder = write_data_folder(
        tmp_path / "data", dim_skill=existing_skills, raw_postings=postings
    )
    category_rows = [("SQL ", "Databases"), ("Triage", None), ("go", "Code")]
    categories_df = make_df(
        spark, "skill_name string, skill_category string", category_rows
    )
    queries.upsert_skills(spark, folder, categories_df, target=str(tmp_path / "out"))

    written_df = TableStore(spark, str(tmp_path / "out")).latest().read("dim_skill")
    assert to_multiset(written_df) == to_multiset(
        [(1, "SQL", "Databases"), (2, "Triage", "Care"), (3, "Go", "Code")]
    )


def test_sample_depends_on_seed_not_partitioning(spark):
    df = spark.range(5000).toDF("ingest_seq")
    sample = to_multiset(draw_sample(df, 100, seed=1))
    assert len(sample) == sample.total() == 100
    assert to_multiset(draw_sample(df.repartition(3), 100, seed=1)) == sample
    assert to_multiset(draw_sample(df, 100, seed=2)) != sample


def test_sample_size_cannot_exceed_row_count(spark):
    df = spark.range(10).toDF("ingest_seq")
    with pytest.raises(ValueError, match="11 of 10"):
        draw_sample(df, 11)
    assert draw_sample(df, 11, or_fewer=True).count() == 10


def test_sample_approximates_source_distribution(spark, data_dir):
    postings_df = read_table(spark, data_dir, "raw_postings")
    sample_df = queries.sample_postings(spark, data_dir)
    assert sample_df.count() == 1500
    assert to_multiset(sample_df) <= to_multiset(postings_df, *sample_df.columns)

    def compute_distribution(df, column) -> Counter:
        counts = to_multiset(df, column)
        return Counter(
            {value: count / counts.total() for value, count in counts.items()}
        )

    for column in ("company_name", "role_name", "month(received_at)"):
        expected, actual = compute_distribution(
            postings_df, column
        ), compute_distribution(sample_df, column)
        assert max(abs(expected[value] - actual[value]) for value in expected) <= 0.06
