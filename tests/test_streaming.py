"""Tests that streaming results match batch results across micro-batch boundaries and restarts."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest

from hirelake import schemas
from hirelake.streaming import loading, trends
from hirelake.streaming.batches import read_feed_stream
from hirelake.streaming.replies import ReplyMatcher
from hirelake.warehouse import adopt_warehouse
from tests.odd_rows import generate_edge_case_tables
from tests.row_by_row import ReferenceWarehouse
from tests.support import (
    to_multiset,
    make_df,
    posting,
    make_postings_df,
    make_replies_df,
    make_reply,
    write_data_folder,
)

TABLES = generate_edge_case_tables(seed=10)
SHUFFLED_POSTINGS = TABLES["raw_postings"]
ORDERED_POSTINGS = sorted(SHUFFLED_POSTINGS, key=lambda row: row["ingest_seq"])


def delete_last_checkpoint_commit(store) -> None:
    """Simulate a crash between publishing a batch and committing it to the checkpoint."""
    (commits_dir,) = Path(urlparse(store.root).path).glob("_streams/*/commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink()


@pytest.fixture
def deliver(spark, tmp_path):
    """Run a streaming job on two batches of postings, forcing a replay of the first."""

    def run_job(store, rows, start_query):
        input_path = str(tmp_path / "inbox")
        make_postings_df(spark, rows[:70]).write.parquet(input_path)
        start_query(
            read_feed_stream(spark, input_path, partitions=3), store
        ).awaitTermination()
        delete_last_checkpoint_commit(store)
        make_postings_df(spark, rows[70:]).write.mode("append").parquet(input_path)
        start_query(
            read_feed_stream(spark, input_path, partitions=3), store
        ).awaitTermination()
        return store.latest()

    return run_job


def test_continuous_load_matches_reference_implementation(spark, tmp_path, deliver):
    data_folder = write_data_folder(tmp_path / "data", **TABLES)
    store = adopt_warehouse(spark, data_folder, str(tmp_path / "store"))
    snapshot = deliver(store, ORDERED_POSTINGS, loading.load_continuously)
    ReferenceWarehouse(TABLES, with_replies=False).assert_stored_in(snapshot)


def test_each_unseen_job_is_appended_exactly_once(spark, store, deliver):
    known_jobs_df = make_df(spark, "job_id bigint", [(5,), (6,)])
    snapshot = deliver(
        store,
        ORDERED_POSTINGS,
        lambda df, sink: loading.append_unseen_jobs(df, known_jobs_df, sink),
    )
    first_seq_by_job = {
        row["job_id"]: row["ingest_seq"] for row in reversed(ORDERED_POSTINGS)
    }
    expected = [
        entry for entry in first_seq_by_job.items() if entry[0] not in (5, 6, None)
    ]
    assert to_multiset(
        snapshot.read(loading.UNSEEN_JOBS), "job_id", "ingest_seq"
    ) == to_multiset(expected)


def test_posting_trend_counts_every_posting_by_posting_date(store, deliver):
    posting_counts, late_counts = Counter(), Counter()
    for row in SHUFFLED_POSTINGS:
        if row["posting_date"] and row["portal_name"]:
            key = row["posting_date"], row["portal_name"].lower()
            posting_counts[key] += 1
            late_counts[key] += (
                row["received_at"].date() - row["posting_date"]
            ).days > 30
    snapshot = deliver(store, SHUFFLED_POSTINGS, trends.track_posting_trend)
    expected = [(*key, posting_counts[key], late_counts[key]) for key in posting_counts]
    assert to_multiset(snapshot.read(trends.POSTING_TREND)) == to_multiset(expected)


def test_state_uses_stream_partition_count_instead_of_session_setting(
    spark, store, deliver, configure
):
    configure({"spark.sql.shuffle.partitions": 2000})
    deliver(store, SHUFFLED_POSTINGS, trends.track_posting_trend)
    partitions = list(Path(urlparse(store.root).path).glob("_streams/*/state/0/[0-9]*"))
    assert len(partitions) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"


def test_skill_demand_uses_latest_skill_lists_regardless_of_arrival_order(
    store, deliver, as_if_large
):
    latest_skills_by_job = {}
    for row in ORDERED_POSTINGS:
        text = row["skills_string"] or ""
        skills = [
            token.strip(" ").lower() for token in text.split(",") if token.strip(" ")
        ]
        if (
            row["job_id"] is not None
            and text.strip(" ")
            and all(len(s) <= 255 for s in skills)
        ):
            latest_skills_by_job[row["job_id"]] = skills
    listing_counts = Counter(
        skill for skills in latest_skills_by_job.values() for skill in skills
    )
    job_counts = Counter(
        skill for skills in latest_skills_by_job.values() for skill in set(skills)
    )
    snapshot = deliver(store, SHUFFLED_POSTINGS, trends.track_skill_demand)
    expected = [
        (skill, listing_counts[skill], job_counts[skill]) for skill in listing_counts
    ]
    assert to_multiset(snapshot.read(trends.SKILL_DEMAND)) == to_multiset(expected)


def test_every_posting_is_emitted_once_with_its_on_time_reply(spark, tmp_path):
    matcher = ReplyMatcher(spark, str(tmp_path))
    replies = TABLES["text_analyses"]
    arrival_times = {row["ingest_seq"]: row["received_at"] for row in ORDERED_POSTINGS}
    on_time_replies = {
        row["ingest_seq"]: row["replied_at"]
        for row in replies
        if timedelta(0)
        <= row["replied_at"] - arrival_times[row["ingest_seq"]]
        <= timedelta(hours=1)
    }
    awaiting_reply = [
        seq
        for seq in sorted(on_time_replies)
        if on_time_replies[seq] > arrival_times[seq]
    ]
    cutoff = arrival_times[awaiting_reply[len(awaiting_reply) // 2]]

    def run_matcher(is_in_batch):
        postings_df = make_postings_df(
            spark, [row for row in ORDERED_POSTINGS if is_in_batch(row["received_at"])]
        )
        replies_df = make_replies_df(
            spark, [row for row in replies if is_in_batch(row["replied_at"])]
        )
        streams = []
        for table, df in (("raw_postings", postings_df), ("text_analyses", replies_df)):
            df.write.mode("append").parquet(str(tmp_path / table))
            streams.append(read_feed_stream(spark, str(tmp_path / table), table))
        matcher.start(*streams).awaitTermination()

    run_matcher(lambda event_time: event_time <= cutoff)
    assert (
        0
        < matcher.matched().count()
        < sum(event_time <= cutoff for event_time in arrival_times.values())
    )
    matcher.advance_clock(max(arrival_times.values()) + timedelta(hours=2))
    run_matcher(lambda event_time: event_time > cutoff)
    expected = [
        (seq, seq in on_time_replies, on_time_replies.get(seq)) for seq in arrival_times
    ]
    assert to_multiset(
        matcher.matched(), "ingest_seq", "answered", "replied_at"
    ) == to_multiset(expected)


def test_late_postings_are_emitted_once_and_counted(spark, tmp_path):
    matcher = ReplyMatcher(spark, str(tmp_path))
    base_time = datetime(2024, 1, 15, 12)
    lags = {
        1: timedelta(0),
        2: timedelta(minutes=15),
        3: timedelta(days=3),
        4: timedelta(days=99),
    }
    replies = [
        make_reply(seq, replied_at=base_time - lags[seq] + timedelta(minutes=1))
        for seq in (1, 2, 3)
    ]
    make_replies_df(spark, replies).write.parquet(f"{tmp_path}/text_analyses")
    for batch_seqs in ([1], [], [2, 3, 4]):
        postings = [
            posting(seq, received_at=base_time - lags[seq]) for seq in batch_seqs
        ]
        make_postings_df(spark, postings).write.mode("append").parquet(
            f"{tmp_path}/raw_postings"
        )
        streams = (
            read_feed_stream(spark, f"{tmp_path}/{table}", table)
            for table in schemas.FEED_SCHEMAS
        )
        matcher.start(*streams).awaitTermination()
    assert to_multiset(matcher.matched(), "ingest_seq", "answered") == to_multiset(
        (seq, seq < 4) for seq in lags
    )
    assert matcher.lagging_postings() == 3
