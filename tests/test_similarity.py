"""Tests for the shuffle volume of the job similarity search."""

from hirelake.operators.similarity import find_nearest_jobs
from tests.support import to_multiset, make_df, track_write_shuffles


def test_small_sets_are_pruned_from_buckets_without_large_sets(
    spark, monkeypatch, as_if_large
):
    skill_sets = {job: range(10 * job, 10 * job + 6) for job in range(300)} | {
        300: range(8)
    }
    links = [(job, skill) for job, skills in skill_sets.items() for skill in skills]
    shuffle_row_counts = track_write_shuffles(monkeypatch, holding="bucket")
    actual_df = find_nearest_jobs(
        make_df(spark, "job_id bigint, skill_id bigint", links)
    )
    assert to_multiset(actual_df) == to_multiset([(0, 300, 0.75, 1), (300, 0, 0.75, 1)])
    assert sum(shuffle_row_counts) < len(skill_sets)
