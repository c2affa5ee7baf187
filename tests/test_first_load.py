"""Tests that loads deduplicate names before sorting and initial loads skip link matching."""

import pytest
from pyspark.sql import DataFrameWriter

from hirelake.plans.load import load
from tests.support import to_multiset, physical_plan, posting, make_postings_df


@pytest.fixture
def plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of each Parquet write, keyed by the table's first column name."""
    captured_plans = {}
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        captured_plans[writer._df.columns[0]] = physical_plan(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return captured_plans


def test_names_are_deduplicated_before_sorting(spark, store, plans):
    companies = [("acme", 5), ("Zeta", 1), ("ACME ", 7), ("acme", 5), ("Acme", None)]
    postings = [
        posting(i, company_name=name, company_size=size)
        for i, (name, size) in enumerate(companies)
    ]
    load(store.new(), make_postings_df(spark, postings))
    assert "HashAggregate" in plans["match_key"].rsplit("SortAggregate", 1)[1]
    actual = to_multiset(
        store.latest().read("dim_company"), "company_id", "company_name", "company_size"
    )
    assert actual == to_multiset([(1, "acme", 5), (2, "Zeta", 1)])


def test_initial_load_assigns_skill_link_ids_with_single_window(spark, store, plans):
    load(
        store.new(),
        make_postings_df(spark, [posting(1, skills_string="Rust, Go, rust")]),
    )
    assert plans["job_skill_id"].count("Window [") == 1
    links = store.latest().read("job_skill").orderBy("job_skill_id").collect()
    assert [link.skill_id for link in links] == [1, 2, 1]
    assert len({link.job_skill_id for link in links}) == 3
