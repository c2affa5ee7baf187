"""Tests for the log-frequency filter and for n-gram scores against an exact-count reference."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hirelake.llm import count_filter, lm_scoring, queries
from hirelake.llm.corpus import read_corpus
from hirelake.llm.count_filter import (
    LEVEL_COUNTS,
    LEVEL_LOWER_BOUNDS,
    CountFilter,
    build_shard,
)
from hirelake.llm.lm_scoring import NgramModel, Smoothing
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_edge_case_documents,
    collect_by_doc_id,
    make_corpus,
    reference_tokenize,
    prose,
)
from tests.support import to_multiset


def ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = [None] * (order - 1) + reference_tokenize(text) + [" "]
    return [tuple(tokens[end - order : end]) for end in range(order, len(tokens) + 1)]


def reference_scores(train_texts: list, texts: list, order: int) -> list[float]:
    train_ngrams = [
        ngram[start:]
        for text in train_texts
        for ngram in ngrams(text, order)
        for start in range(order)
    ]
    counts = Counter(train_ngrams)
    context_counts = Counter(ngram[:-1] for ngram in train_ngrams)
    smoothing = Smoothing()
    unigram_denominator = (
        context_counts[()] + sum(len(ngram) == 1 for ngram in counts) + 1
    )

    def probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 1) / unigram_denominator
        weight = smoothing.trust / (context_counts[ngram[:-1]] + smoothing.patience)
        return weight * counts[ngram] + (
            1 - weight * context_counts[ngram[:-1]]
        ) * probability(ngram[1:])

    return [
        sum(math.log10(probability(ngram)) for ngram in ngrams(text, order))
        for text in texts
    ]


def test_count_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(0)
    keys, absent_keys = np.sort(rng.integers(2**64, size=(2, 50_000), dtype=np.uint64))
    counts = rng.zipf(2, len(keys))
    shard = build_shard(keys, counts)
    shard_filter = CountFilter.of_shard(shard["cells"], shard["words"], shard["counts"])
    levels = np.searchsorted(LEVEL_LOWER_BOUNDS, counts, side="right")
    assert (shard_filter.levels(keys) >= levels).all()
    assert (
        (shard_filter.levels(keys) > levels).mean()
        < 0.02
        > (shard_filter.levels(absent_keys) > 0).mean()
    )
    assert np.abs(np.log(LEVEL_COUNTS[levels] / counts)).max() < math.log(1.25)
    assert (shard_filter.word_counts(keys) == counts[keys % 2 == 0]).all()


def test_packing_preserves_unigram_keys_and_truncates_higher_orders_to_32_bits():
    keys = np.sort(
        np.random.default_rng(1).integers(2**64, size=5_000, dtype=np.uint64)
    )
    batches, offsets = count_filter.pack_key_batches(keys, width=7)
    unpacked_keys, unpacked_offsets = count_filter.unpack_key_batches(pa.table(batches))
    assert (
        batches["shard"].tolist() == list(range(7))
        and (unpacked_offsets == offsets).all()
    )
    assert unpacked_keys.tolist() == [
        key % 2**32 if key % 2 else key for key in keys.tolist()
    ]


def test_sample_scores_match_sql_and_beat_unigram_baseline(spark, data_dir):
    scores = queries.language_model_scores(spark, data_dir)
    tables = {
        "documents": read_corpus(spark, data_dir),
        "folds": scores["doc_id", "held_out"],
    }
    assert_matches_sql(scores, "token_frequency_scores", **tables)
    rows = scores.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in rows
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


@pytest.mark.parametrize("order", [2, 3])
def test_broadcast_and_shuffle_scoring_approximate_exact_count_reference(
    spark, monkeypatch, order
):
    monkeypatch.setattr(lm_scoring, "TEXT_BYTES_PER_SHARD", 5_000)
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 3_000)
    train_texts = [prose(seed, 300, "ab") for seed in range(40)] + EDGE_CASE_TEXTS
    texts = train_texts[35:] + [prose(99, 300, "abc")]
    model = NgramModel.train(make_corpus(spark, train_texts), order)
    docs = make_corpus(spark, texts)
    scores = collect_by_doc_id(model.score(docs))
    assert to_multiset(model.score(docs, broadcast_bytes=0)) == to_multiset(
        scores.values()
    )
    for doc_id, expected in enumerate(reference_scores(train_texts, texts, order)):
        assert scores[doc_id].score == pytest.approx(expected, rel=0.03, abs=1)


def test_scores_all_edge_case_documents(spark):
    docs = make_edge_case_documents(spark)
    scores = NgramModel.train(docs).score(docs).collect()
    token_counts = [
        (row.doc_id, len(reference_tokenize(row.text)) + 1) for row in docs.collect()
    ]
    assert to_multiset((row.doc_id, row.n_known) for row in scores) == to_multiset(
        token_counts
    )
    assert all(math.isfinite(row.score) and row.score < 0 for row in scores)


def test_training_and_scoring_handle_empty_input(spark):
    model = NgramModel.train(make_corpus(spark, []))
    assert model.score(make_corpus(spark, [])).collect() == []
    for broadcast_threshold in (0, -1):
        scores = model.score(
            make_corpus(spark, ["some words"]), broadcast_bytes=broadcast_threshold
        )
        assert to_multiset(scores) == to_multiset([(0, 3, 0, 0, 0.0, 0.0, 1.0)])
