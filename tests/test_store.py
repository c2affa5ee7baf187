"""Tests for table store versioning and shared scratch space."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from hirelake import runtime
from hirelake.plans.maintenance import compact
from hirelake.sources.store import BUCKETS_SETTING
from tests.support import to_multiset, make_df


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, "key bigint, value string", rows)


def upsert(store, updates_df):
    draft = store.latest().draft()
    draft.upsert("pairs", updates_df, updates_df.select("key"))
    return draft.publish()


def test_draft_is_isolated_until_published_and_old_versions_are_retained(store, pairs):
    first_snapshot = store.new().commit({"pairs": pairs((1, "a"))})
    draft = first_snapshot.draft()
    draft.replace(
        "pairs", first_snapshot.read("pairs").selectExpr("key", "upper(value) AS value")
    )
    draft.marks["batch"] = 7
    assert store.latest().marks == {}
    assert to_multiset(store.latest().read("pairs")) == to_multiset([(1, "a")])

    draft.publish()
    assert store.latest().marks == {"batch": 7}
    assert to_multiset(store.latest().read("pairs")) == to_multiset([(1, "A")])
    assert to_multiset(store.at(1).read("pairs")) == to_multiset([(1, "a")])


def test_conflicting_publish_is_rejected(store):
    first_draft = store.latest().draft()
    second_draft = store.latest().draft()
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()


def test_latest_version_is_resolved_for_any_version_count(store):
    for version in range(10):
        assert store.latest().version == version
        store.latest().draft().publish()


def test_folders_of_old_versions_and_abandoned_drafts_are_stale(store, pairs):
    first_snapshot = store.new().commit({"pairs": pairs(), "steady": pairs()})
    abandoned_draft = first_snapshot.commit({"pairs": pairs()}).draft()
    abandoned_draft.replace("pairs", pairs())
    old_path, orphan_path = (
        store.path(version.tables["pairs"].folders[0])
        for version in (first_snapshot, abandoned_draft)
    )
    assert store.stale_folders() == [old_path, orphan_path]
    assert store.stale_folders(keep_versions=5) == [orphan_path]


def test_upserts_and_deletes_apply_to_all_rows_with_matching_keys(store, pairs):
    store.new().commit({"pairs": pairs((1, "a"), (2, "b"), (2, "c"), (None, "d"))})
    upsert(store, pairs((2, "x"), (3, "y")))
    draft = store.latest().draft()
    draft.delete("pairs", pairs((1, ""), (3, ""), (None, "")).select("key"))
    draft.publish()
    snapshot = upsert(store, pairs((1, "back")))
    assert to_multiset(snapshot.read("pairs")) == to_multiset(
        [(1, "back"), (2, "x"), (None, "d")]
    )
    assert compact(snapshot) == []


def test_upsert_rewrites_only_the_affected_bucket(store, pairs):
    folders_before = (
        upsert(store, pairs(*((key, "old") for key in range(99))))
        .tables["pairs"]
        .folders
    )
    folders_after = upsert(store, pairs((7, "new"))).tables["pairs"].folders
    assert len(folders_before) == len(folders_after) == 8
    assert store.stale_folders() == [
        store.path(*set(folders_before) - set(folders_after))
    ]
    assert to_multiset(store.latest().read("pairs"), "value") == {
        ("old",): 98,
        ("new",): 1,
    }


def test_compaction_applies_new_bucket_count(store, pairs, configure):
    initial_df = pairs(*((key, "old") for key in range(99)))
    upsert(store, initial_df)
    configure({BUCKETS_SETTING: 3})
    assert compact(upsert(store, pairs((7, "old")))) == ["pairs"]
    assert len(store.latest().tables["pairs"].folders) == 3
    assert to_multiset(upsert(store, pairs((8, "old"))).read("pairs")) == to_multiset(
        initial_df
    )


def test_appends_preserve_partitioning_across_empty_batches_and_compaction(
    store, pairs
):
    for batch_df in (pairs(), pairs((1, "a")), pairs(), pairs((2, "a"), (3, "b"))):
        draft = store.latest().draft()
        draft.append("pairs", batch_df, partition_by=["value"])
        draft.publish()
    expected = to_multiset([(1, "a"), (2, "a"), (3, "b")])
    assert to_multiset(store.latest().read("pairs")) == expected
    compact(store.latest())
    assert to_multiset(store.latest().read("pairs")) == expected
    assert len(store.latest().read("pairs").inputFiles()) == 2


def test_scratch_tables_use_shared_folder_and_are_deleted_on_exit(spark, pairs):
    with runtime.scratch_space(spark):
        (scratch_df,) = runtime.run_in_parallel(
            spark, [lambda: runtime.materialize(pairs((1, "a")))]
        )
        file = Path(urlparse(scratch_df.inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(runtime, "CHECKPOINT_SETTING", "spark.hirelake.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors share"):
        runtime.get_shared_folder(spark)
