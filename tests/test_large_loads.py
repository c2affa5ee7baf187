"""Tests that large loads shuffle long text columns once per posting, rarely for unchanged jobs."""

import pytest

from hirelake import keysets
from hirelake.enrichment.analysis import build_dictionary_analysers
from hirelake.operators import children
from hirelake.plans import incremental
from hirelake.plans.load import QUARANTINE_TABLE, load
from hirelake.sources.exports import read_source
from hirelake.streaming import loading
from hirelake.streaming.batches import read_feed_stream
from hirelake.warehouse import Warehouse, adopt_warehouse
from tests import support
from tests.support import (
    to_multiset,
    posting,
    make_postings_df,
    track_write_shuffles,
    write_data_folder,
)

STORED, ARRIVING = 1_000, 100


@pytest.fixture(autouse=True)
def large_batches(monkeypatch, as_if_large):
    monkeypatch.setattr(keysets, "BROADCAST_KEYS", 0)
    monkeypatch.setattr(children, "FEW_LISTS", 0)


@pytest.fixture
def stocked(spark, tmp_path):
    jobs = [{"job_id": -i, "responsibilities": "old"} for i in range(STORED)]
    folder = write_data_folder(
        tmp_path / "data", fact_job=jobs, dim_skill=[(1, "Rust", None)]
    )
    return adopt_warehouse(spark, folder, str(tmp_path / "stocked"))


@pytest.fixture
def arriving(spark):
    text_fields = {
        "responsibilities": "new",
        "job_description": "Rust",
        "skills_string": "Rust, Go",
    }
    return make_postings_df(spark, [posting(i, **text_fields) for i in range(ARRIVING)])


def test_micro_batch_analysis_avoids_shuffling_long_text_columns(
    spark, stocked, arriving, tmp_path, monkeypatch
):
    arriving.write.parquet(str(tmp_path / "inbox"))
    analysers = build_dictionary_analysers(Warehouse.at(stocked.latest()))
    shuffled_row_counts = track_write_shuffles(monkeypatch, holding="responsibilities")
    stream_df = read_feed_stream(spark, str(tmp_path / "inbox"))
    loading.load_continuously(stream_df, stocked, analysers).awaitTermination()
    assert sum(shuffled_row_counts) < ARRIVING
    warehouse = Warehouse.at(stocked.latest())
    assert to_multiset(warehouse.fact_job, "responsibilities") == {
        ("old",): STORED - 1,
        ("new",): ARRIVING,
    }
    assert to_multiset(warehouse.job_entity, "entity_name") == {("rust",): ARRIVING}


def test_find_pending_postings_avoids_shuffling_text_columns(spark, store):
    processed_df = spark.range(0, STORED, 2).toDF("ingest_seq")
    snapshot = store.new().commit({incremental.PROCESSED_TABLE: processed_df})
    postings_df = make_postings_df(spark, map(posting, range(STORED)))
    pending_df = incremental.find_pending_postings(snapshot, postings_df)
    assert (
        support.count_shuffled_rows(pending_df, holding="job_description") < STORED / 20
    )
    assert to_multiset(pending_df, "ingest_seq") == to_multiset(
        zip(range(1, STORED, 2))
    )


def test_full_posting_rows_are_joined_only_to_malformed_replies(
    spark, stocked, arriving, monkeypatch
):
    scores = {"positive": 0.75, "neutral": 0.25, "negative": 0.0}
    replies = [
        support.make_reply(i, ["rust"], confidence_scores=scores)
        for i in range(1, ARRIVING)
    ]
    # A synthetic malformed payload, delivered twice.
    replies += [support.make_reply(0, key_phrases_json="[{")] * 2
    shuffled_row_counts = track_write_shuffles(monkeypatch, holding="responsibilities")
    report = load(stocked.latest(), arriving, support.make_replies_df(spark, replies))
    assert sum(shuffled_row_counts) < ARRIVING
    assert (report.loaded, report.rejected, report.key_phrases) == (
        ARRIVING - 1,
        1,
        ARRIVING - 1,
    )
    quarantined = to_multiset(
        stocked.latest().read(QUARANTINE_TABLE), "key_phrases_json", "reasons"
    )
    assert quarantined == to_multiset([("[{", ["bad_key_phrases"])])
    label_counts = to_multiset(stocked.latest().read("fact_job"), "sentiment_label")
    assert label_counts == {(None,): STORED, ("Positive",): ARRIVING - 1}


def test_micro_batch_merge_uses_session_shuffle_partitions(
    spark, store, arriving, tmp_path, monkeypatch
):
    def record_shuffle_partitions(draft, validated_df, *args):
        partition_counts.append(
            validated_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )

    partition_counts = []
    monkeypatch.setattr(loading, "merge_batch", record_shuffle_partitions)
    arriving.write.parquet(str(tmp_path / "inbox"))
    stream_df = read_feed_stream(spark, str(tmp_path / "inbox"), partitions=1)
    loading.load_continuously(stream_df, store).awaitTermination()
    assert partition_counts == [spark.conf.get("spark.sql.shuffle.partitions")]


def test_parsed_csv_records_are_stored_as_zstd_parquet(spark, tmp_path):
    (tmp_path / "jobs.csv").write_text("Job Id,Company\n1,Acme\n")
    (file_path,) = read_source(spark, str(tmp_path / "jobs.csv")).damaged.inputFiles()
    assert file_path.endswith(".zstd.parquet")


def test_initial_load_does_not_reshuffle_output_rows(store, arriving, monkeypatch):
    shuffled_row_counts = track_write_shuffles(monkeypatch, holding="bucket")
    report = load(store.new(), arriving)
    assert (report.jobs, report.skill_links) == (ARRIVING, 2 * ARRIVING)
    assert sum(shuffled_row_counts) == store.latest().read("dim_company").count() == 1
