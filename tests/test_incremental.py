"""Tests that stopping and resuming the monthly load yields the same warehouse and progress."""

from datetime import date

from hirelake.plans.incremental import load_new_months, summarize_progress_by_month
from hirelake.warehouse import adopt_warehouse
from tests.odd_rows import generate_edge_case_tables
from tests.row_by_row import ReferenceWarehouse
from tests.support import (
    to_multiset,
    posting,
    make_postings_df,
    make_replies_df,
    write_data_folder,
)

MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)


def test_interrupted_load_resumes_and_picks_up_new_rows_in_loaded_month(
    spark, tmp_path
):
    tables = generate_edge_case_tables(seed=6)
    postings = sorted(tables["raw_postings"], key=lambda row: row["ingest_seq"])
    tables["raw_postings"] = postings = [
        row for row in postings if row["received_at"].month <= 4
    ]
    folder = write_data_folder(tmp_path / "data", **tables)
    store = adopt_warehouse(spark, folder, str(tmp_path / "store"))
    partial_df = make_postings_df(spark, postings[:-10])
    full_df = make_postings_df(spark, postings)

    replies_df = make_replies_df(spark, tables["text_analyses"])
    assert load_new_months(
        store, partial_df, replies_df, should_stop=lambda month: month == APRIL
    ) == [MARCH]
    assert store.latest().read("audit_log").where("month(changed_at) > 3").isEmpty()
    assert load_new_months(store, partial_df, replies_df) == [APRIL]
    assert load_new_months(store, full_df, replies_df) == [APRIL]
    version = store.latest().version
    assert load_new_months(store, full_df, replies_df) == []
    assert store.latest().version == version

    expected = ReferenceWarehouse(tables)
    expected.assert_stored_in(store.latest())
    march, april = sorted(summarize_progress_by_month(store.latest()).collect())
    assert march.postings + april.postings == len(postings)
    assert march.rejected + april.rejected == len(expected.rejected)
    assert (
        april.jobs_after
        == march.jobs_after + april.inserted
        == len(expected.tables["fact_job"])
    )


def test_late_arriving_posting_is_loaded(spark, store):
    load_new_months(store, make_postings_df(spark, map(posting, [1, 3])))
    load_new_months(store, make_postings_df(spark, map(posting, [1, 2, 3])))
    assert to_multiset(store.latest().read("fact_job"), "job_id") == to_multiset(
        [(1,), (2,), (3,)]
    )
    assert to_multiset(
        summarize_progress_by_month(store.latest()), "postings", "inserted"
    ) == to_multiset([(3, 3)])
