"""Tests for exact deduplication: binary fuse filters, snapshots and duplicate groups."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelake.llm import exact_dedup, fuse_filter, queries
from hirelake.llm.corpus import read_corpus
from hirelake.llm.exact_dedup import (
    Snapshot,
    find_duplicate_groups,
    build_dedup_snapshot,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_edge_case_documents,
    make_corpus,
)
from tests.support import to_multiset

DUPLICATE_TEXTS = [
    "a b",
    "ab",
    " a  b ",
    "a\tb",
    "a b",
    "A b",
    "  a b ",
    "other",
    *EDGE_CASE_TEXTS,
]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 17, 1_000, 100_000])
def test_filter_has_no_false_negatives_and_few_false_positives(size):
    random_keys = np.random.default_rng(size).integers(
        2**64, size=size + 50_000, dtype=np.uint64
    )
    keys, absent_keys = np.split(random_keys, [size])
    filter_data = fuse_filter.build_filter(np.concatenate([keys, keys[:5]]))
    assert fuse_filter.might_contain(keys, *filter_data).all()
    assert fuse_filter.might_contain(absent_keys, *filter_data).mean() < 0.006
    assert size < 100_000 or len(filter_data[2]) < 1.25 * size


def test_probe_filters_across_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(fuse_filter, "KEYS_PER_SHARD", 300)
    stored_keys, probe_keys = (
        spark.range(n).select(F.xxhash64("id").alias("key")) for n in (1_000, 9_000)
    )
    filters = fuse_filter.build_filters(stored_keys)
    candidates = to_multiset(fuse_filter.probe_filters(probe_keys, filters))
    assert filters.count() == 4
    assert to_multiset(stored_keys) <= candidates and len(candidates) < 1_080


def test_sample_groups_match_sql(spark, data_dir):
    result = queries.exact_duplicates(spark, data_dir)
    assert_matches_sql(
        result, "exact_duplicates", documents=read_corpus(spark, data_dir)
    )


def test_hash_collisions_are_resolved_by_byte_comparison(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(exact_dedup, "_digest", lambda: F.lit(b"one digest for all"))
    monkeypatch.setattr("hirelake.llm.joins.BROADCAST_ROWS", 0)
    groups = exact_dedup.exact_duplicates(
        make_corpus(spark, DUPLICATE_TEXTS[:11]), batches=3
    )
    assert [row.keep_id for row in groups.orderBy("doc_id").collect()] == [
        *(2, 2, 2, 2, 4, 5, 2, 7),
        *(10, 10, 10),
    ]


def test_deduplicates_new_batch_against_stored_snapshot(spark, tmp_path):
    docs = make_corpus(spark, DUPLICATE_TEXTS)
    first_batch = docs.where("doc_id < 2")
    second_batch = docs.where("doc_id >= 2")
    build_dedup_snapshot(first_batch, path=str(tmp_path))
    stored_snapshot = Snapshot.open(first_batch, str(tmp_path))
    new_snapshot = build_dedup_snapshot(second_batch, [stored_snapshot])
    assert to_multiset(
        new_snapshot.members.where("original.doc_id = 0"), "row.doc_id"
    ) == to_multiset([(2,), (3,), (6,)])
    assert_matches_sql(
        find_duplicate_groups([stored_snapshot, new_snapshot]),
        "exact_duplicates",
        documents=docs,
    )


def test_keeps_one_row_per_text_for_edge_case_documents(spark):
    docs = make_edge_case_documents(spark)
    deduplicated = exact_dedup.drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert to_multiset(deduplicated, "doc_id") == to_multiset(
        [(doc_id,) for doc_id in [*range(2, 10), 20, 21, 22, 22, None]]
    )


def test_empty_input_has_no_duplicate_groups(spark):
    assert exact_dedup.exact_duplicates(make_corpus(spark, [])).collect() == []
