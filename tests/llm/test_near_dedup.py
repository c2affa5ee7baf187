"""Tests for SuperMinHash, union-find and near-duplicate clustering against brute-force results."""

import random

import numpy as np

from hirelake.llm import near_dedup, queries, superminhash, union_find
from hirelake.llm.batches import lengths_to_offsets, mix_hash, hash_to_range
from hirelake.llm.corpus import read_corpus
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_edge_case_documents,
    make_corpus,
    prose,
)
from tests.support import to_multiset, make_df


def reference_signature(elements: np.ndarray, size: int) -> list[int]:
    """Compute a signature from each element's full permutation, without early stopping."""
    signature = [2**64 - 1] * size
    for element in elements[:, None]:
        slots = list(range(size))
        for rank in range(size):
            rank_hash = mix_hash(element, rank)
            swap_index = rank + int(hash_to_range(rank_hash, size - rank)[0])
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            signature[slots[rank]] = min(
                signature[slots[rank]], rank << 48 | int(mix_hash(rank_hash)[0]) >> 16
            )
    return signature


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Randomly delete or replace words, using a small vocabulary so edits repeat across texts."""
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(0, len(words), 7)] = rng.choice(["", "this", "that"])
    return " ".join(words)


def test_early_stopping_does_not_change_signatures():
    offsets = lengths_to_offsets([1, 0, 3, 40, 200])
    elements = np.random.default_rng(1).integers(
        2**64, size=offsets[-1], dtype=np.uint64
    )
    expected = [
        reference_signature(part, 16) for part in np.split(elements, offsets[1:-1])
    ]
    assert superminhash.compute_signatures(elements, offsets, 16).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(2).integers(2**64, size=(1_000, 80), dtype=np.uint64)
    left, right = (
        superminhash.compute_signatures(subsets.ravel(), np.arange(1_001) * 70, 128)
        for subsets in (unions[:, :70], unions[:, 10:])
    )
    estimates = (left == right).mean(1)
    assert abs(estimates.mean() - 0.75) < 0.004
    assert estimates.var() < 0.7 * 0.75 * 0.25 / 128
    assert (
        (
            superminhash.compute_band_keys(left, 32)
            == superminhash.compute_band_keys(right, 32)
        )
        .any(1)
        .all()
    )


def test_union_find_merges_chains_and_stars_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(union_find, "LINKS_PER_TASK", 60)
    chain = random.Random(3).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((999, node) for node in range(500, 600)), (7, 7)]
    expected = [(node, 0) for node in range(1, 100)] + [
        (n, 500) for n in [*range(501, 600), 999]
    ]
    assert to_multiset(
        union_find.find_component_roots(make_df(spark, "a long, b long", edges))
    ) == to_multiset(expected)


def test_sample_clusters_match_brute_force(spark, data_dir):
    result_df = queries.near_duplicates(spark, data_dir)
    assert_matches_sql(
        result_df, "near_duplicates", documents=read_corpus(spark, data_dir)
    )


def test_finds_all_near_duplicates_in_large_lsh_buckets(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(near_dedup, "TILE_SHINGLES", 2_000)
    base_text = prose(0, 100)
    shared_passage = prose(1, 90)
    words = prose(2, 900).split()
    texts = [apply_random_edits(base_text, 3 + seed % 4, seed) for seed in range(150)]
    texts += [
        f"{prose(100 + seed, 8 + seed % 40)} {shared_passage}" for seed in range(120)
    ]
    texts += [" ".join(words[start : start + 200]) for start in range(0, 700, 25)]
    # Pairs at the threshold (3 of 4 shingles), just below it, and equal ignoring case and spacing.
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "i j k l m n",
        "i j k l m n o",
        "P q",
        "p  Q",
    ]
    docs_df = make_corpus(spark, texts + EDGE_CASE_TEXTS * 2)
    assert_matches_sql(
        near_dedup.near_duplicates(docs_df), "near_duplicates", documents=docs_df
    )


def test_deduplication_preserves_schema_and_documents_without_words(spark):
    docs_df = make_edge_case_documents(spark)
    deduped_df = near_dedup.drop_near_duplicates(docs_df)
    expected_ids = [0, 1, 2, 3, 5, 6, 7, 8, 9, 20, 21, 22, 22, None, None]
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_multiset(deduped_df, "doc_id") == to_multiset(
        [(doc_id,) for doc_id in expected_ids]
    )


def test_empty_input_returns_no_clusters(spark):
    assert near_dedup.near_duplicates(make_corpus(spark, [])).collect() == []
