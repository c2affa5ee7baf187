"""Tests that the batch load matches a row-by-row reference implementation."""

from decimal import Decimal

import pytest

from hirelake import schemas
from hirelake.operators import changes
from hirelake.plans.load import LoadOptions, LoadReport, load
from hirelake.plans.queries import sample_enrich_load
from hirelake.warehouse import Warehouse, adopt_warehouse
from tests.odd_rows import generate_edge_case_tables
from tests.row_by_row import ReferenceWarehouse
from tests.support import (
    to_multiset,
    posting,
    make_postings_df,
    make_replies_df,
    make_reply,
    write_data_folder,
)


def load_rows(snapshot, postings, replies=(), **options) -> LoadReport:
    input_dfs = make_postings_df(snapshot.spark, postings), make_replies_df(
        snapshot.spark, replies
    )
    return load(snapshot, *input_dfs, LoadOptions(**options))


def make_adopted_store(spark, tmp_path, tables):
    folder = write_data_folder(tmp_path / "data", **tables)
    return adopt_warehouse(spark, folder, str(tmp_path / "store"))


def test_load_without_broadcasts_matches_reference(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr("hirelake.operators.ordering.MIN_BLOCK_ROWS", 1)
    tables = generate_edge_case_tables(seed=2)
    store = make_adopted_store(spark, tmp_path, tables)
    report = load_rows(store.latest(), tables["raw_postings"], tables["text_analyses"])

    expected = ReferenceWarehouse(tables)
    expected.assert_stored_in(store.latest())
    rejected_count = len(expected.rejected)
    row_counts = (len(expected.tables[name]) for name in schemas.JOB_TABLES)
    assert report == LoadReport(
        2, len(tables["raw_postings"]) - rejected_count, rejected_count, *row_counts
    )


def test_incremental_loads_match_reference_and_compute_max_ids_once(
    spark, tmp_path, monkeypatch
):
    tables = generate_edge_case_tables(seed=3)
    store = make_adopted_store(spark, tmp_path, tables)
    postings = sorted(tables["raw_postings"], key=lambda row: row["ingest_seq"])
    for batch in (postings[:5], postings[5:110], postings[110:]):
        load_rows(store.latest(), batch, tables["text_analyses"])
        monkeypatch.setattr(changes, "highest_ids", None)
    ReferenceWarehouse(tables).assert_stored_in(store.latest())


def test_missing_list_keeps_child_rows_and_empty_list_deletes_them(spark, tmp_path):
    existing_tables = {
        "dim_skill": [(1, "a", "Care"), (2, "b", None)],
        "job_skill": [
            (10 * job + skill, job, skill) for job in (1, 2, 3) for skill in (1, 2)
        ],
        "job_key_phrase": [(job, job, "Night Shifts", "Title") for job in (1, 2, 3)],
    }
    store = make_adopted_store(spark, tmp_path, existing_tables)
    postings = [
        posting(1),
        posting(2, skills_string=","),
        posting(3, skills_string="B, b, c"),
    ]
    replies = [
        make_reply(1, error_code="CallFailed"),
        make_reply(2, []),
        make_reply(3, ["night shifts "]),
    ]
    load_rows(store.latest(), postings, replies)

    after = Warehouse.at(store.latest())
    links = to_multiset(
        after.job_skill, "IF(job_skill_id > 32, 0, job_skill_id)", "job_id", "skill_id"
    )
    assert links == to_multiset(
        [(11, 1, 1), (12, 1, 2), (32, 3, 2), (0, 3, 2), (0, 3, 3)]
    )
    expected_phrases = [
        (1, 1, "Night Shifts", "Title"),
        (3, 3, "Night Shifts", "Description"),
    ]
    assert to_multiset(after.job_key_phrase) == to_multiset(expected_phrases)


def test_failed_load_does_not_expose_partial_writes(spark, tmp_path, monkeypatch):
    def raise_connection_error(*args):
        raise ConnectionError

    store = make_adopted_store(spark, tmp_path, {})
    monkeypatch.setattr(changes, "merge_jobs", raise_connection_error)
    with pytest.raises(ConnectionError):
        load(store.latest(), make_postings_df(spark, [posting(1)]))
    assert any((tmp_path / "store" / "dim_company").rglob("*.parquet"))
    assert store.latest().version == 1
    assert store.latest().read("dim_company").isEmpty()


def test_sample_is_enriched_and_loaded(spark, tmp_path):
    tables = generate_edge_case_tables(seed=5)
    target = str(tmp_path / "store")
    folder = write_data_folder(tmp_path / "data", **tables)
    sampled_rows = sorted(
        sample_enrich_load(spark, folder, size=60, target=target).collect()
    )

    rejected_seqs = {
        seq for (seq,) in ReferenceWarehouse(tables, with_replies=False).rejected
    }
    descriptions = {
        row["ingest_seq"]: row["job_description"] or ""
        for row in tables["raw_postings"]
    }
    assert len({row.ingest_seq for row in sampled_rows}) == len(sampled_rows) == 60
    for row in sampled_rows:
        assert row.loaded == (row.ingest_seq not in rejected_seqs)
        if descriptions[row.ingest_seq].strip(" "):
            assert Decimal("0.3333") <= row.sentiment_score <= 1
        else:
            assert (row.sentiment_score, row.key_phrases, row.entities) == (None, 0, 0)
    latest_per_job = {
        row.job_id: row for row in sampled_rows if row.loaded and row.sentiment_score
    }.values()
    warehouse = Warehouse.open(spark, target)
    assert warehouse.fact_job.count() == len(
        {row.job_id for row in sampled_rows if row.loaded}
    )
    assert (
        warehouse.job_key_phrase.count()
        == sum(row.key_phrases for row in latest_per_job)
        > 0
    )
    assert (
        warehouse.job_entity.count() == sum(row.entities for row in latest_per_job) > 0
    )
