"""Tests that deletes, backfills and repairs are idempotent, audited and limited to the target rows."""

from decimal import Decimal

import pytest

from hirelake import schemas
from hirelake.enrichment.analysis import (
    KEY_PHRASE_RESULT_SCHEMA,
    Analysers,
    build_model_analyser,
)
from hirelake.plans.backfill import backfill, count_missing_analyses
from hirelake.plans.maintenance import remove_jobs, remove_unused_dimension_rows
from hirelake.plans.queries import backfill_text_analyses
from hirelake.sources.store import TableStore
from hirelake.warehouse import Warehouse, adopt_warehouse
from tests.odd_rows import generate_edge_case_tables
from tests.support import to_multiset, make_df, write_data_folder


@pytest.fixture
def store(spark, tmp_path):
    folder = write_data_folder(tmp_path / "data", **generate_edge_case_tables(seed=7))
    return adopt_warehouse(spark, folder, str(tmp_path / "store"))


def test_remove_jobs_deletes_only_target_jobs_and_child_rows(spark, store, as_if_large):
    before = store.latest()
    job_ids_df = make_df(spark, "job_id bigint", [(7,), (7,), (-3,), (None,), (404,)])
    audit_df = remove_jobs(before, job_ids_df)

    after = store.latest()
    audit_entries = to_multiset(
        after.read("audit_log"), "log_id", "operation", "record_id"
    )
    assert audit_entries == to_multiset([(1, "DELETE", -3), (2, "DELETE", 7)])
    assert to_multiset(audit_df) == to_multiset(
        after.read("audit_log"), *schemas.AUDIT_LOG.names
    )
    for table in schemas.JOB_TABLES:
        expected = [
            row for row in before.read(table).collect() if row.job_id not in (7, -3)
        ]
        assert to_multiset(after.read(table)) == to_multiset(expected)
    assert remove_jobs(after, job_ids_df).isEmpty()
    assert store.latest().version == after.version


def test_purge_keeps_only_referenced_dimension_rows(store):
    before = store.latest()
    assert not remove_unused_dimension_rows(before).isEmpty()

    after = store.latest()
    for table in schemas.STAR_SCHEMAS.keys() - set(schemas.JOB_TABLES):
        key = schemas.primary_key(table)
        referenced_keys = to_multiset(
            before.read("job_skill" if table == "dim_skill" else "fact_job"), key
        )
        expected = [
            row
            for row in before.read(table).collect()
            if (row[key],) in referenced_keys
        ]
        assert to_multiset(after.read(table)) == to_multiset(expected)
    assert remove_unused_dimension_rows(after).isEmpty()


def test_backfill_fills_only_missing_analyses_and_is_idempotent(spark, tmp_path):
    descriptions = {
        1: "Calm, calm shifts in Oakham, near Oakham",
        2: "Harsh work",
        3: " ",
        4: "the",
    }
    jobs = [
        {"job_id": job_id, "job_description": text}
        for job_id, text in descriptions.items()
    ]
    jobs[1] |= {"sentiment_score": Decimal("0.1"), "sentiment_label": "Negative"}
    existing_phrases = [(70, 2, None, None), (71, None, "stray", "Title")]
    locations = [(1, "Oakham", "Elbonia")]
    target = str(tmp_path / "store")
    folder = write_data_folder(
        tmp_path, fact_job=jobs, job_key_phrase=existing_phrases, dim_location=locations
    )
    all_analyses = ["sentiment", "key_phrases", "entities"]
    assert to_multiset(
        backfill_text_analyses(spark, folder, target=target)
    ) == to_multiset(
        [
            (1, all_analyses, Decimal("0.8"), "Positive", 4, 2),
            (2, ["entities"], Decimal("0.1"), "Negative", 1, 0),
            (4, all_analyses, 1, "Positive", 0, 0),
        ]
    )
    after = TableStore(spark, target).latest()
    assert to_multiset(
        after.read("job_key_phrase").where("phrase_id <= 71")
    ) == to_multiset(existing_phrases)
    expected_audit = [("UPDATE", 1), ("UPDATE", 4)]
    assert to_multiset(
        after.read("audit_log"), "operation", "record_id"
    ) == to_multiset(expected_audit)
    assert backfill_text_analyses(spark, folder, target=target).count() == 2
    assert TableStore(spark, target).latest().version == after.version


def test_failed_analysis_remains_missing_after_backfill(spark, tmp_path):
    def extract_phrases(texts):
        return [None if text == "hard" else {"key_phrases": [text]} for text in texts]

    jobs = [
        {"job_id": job_id, "job_description": text}
        for job_id, text in enumerate(["easy", "hard"])
    ]
    store = adopt_warehouse(
        spark, write_data_folder(tmp_path, fact_job=jobs), f"{tmp_path}/store"
    )
    analysers = Analysers(
        key_phrases=build_model_analyser(extract_phrases, KEY_PHRASE_RESULT_SCHEMA)
    )
    missing_df = backfill(store.latest(), analysers)
    expected = [("sentiment", 2, 0), ("key_phrases", 2, 1), ("entities", 2, 2)]
    assert to_multiset(
        count_missing_analyses(missing_df, Warehouse.at(store.latest()))
    ) == to_multiset(expected)
