"""Tests that tagger output is independent of how rules are split between broadcast and shuffle joins."""

import random
from datetime import datetime

from pyspark.sql import DataFrameWriter

from hirelake.learning import spans
from hirelake.learning.queries import learn_key_phrases
from tests.support import (
    to_multiset,
    make_df,
    posting,
    make_reply,
    count_shuffled_rows,
    write_data_folder,
)

EXAMPLE_SCHEMA = "text string, spans array<struct<name:string,kind:string>>"
GO_SPANS = [("go", "")]


def test_phrases_are_independent_of_broadcast_limit(spark, tmp_path, monkeypatch):
    rng, rows = random.Random(5), []
    for seq in range(300):
        words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(8)]
        rows.append(
            (
                seq,
                " ".join(words),
                [(word, "") for word in words[:6] if word[-1] in "3478"],
            )
        )
    schema = (
        "ingest_seq bigint, text string, spans array<struct<name:string,kind:string>>"
    )
    examples_df = make_df(spark, schema, rows)
    tagger = spans.SpanTagger.train(examples_df, str(tmp_path / "tagger"))
    results = []
    for broadcast_limit in (0, 300, 10**6):
        monkeypatch.setattr(spans, "BROADCAST_RULES", broadcast_limit)
        results.append(to_multiset(tagger.find(examples_df)))
    assert results[0] and results[0] == results[1] == results[2]


def test_outranked_rare_rules_are_not_shuffled_back(
    spark, tmp_path, monkeypatch, as_if_large
):
    rows = (
        [("go", GO_SPANS)] * 30
        + [("go", [])] * 10
        + [("# 7", [])] * 10
        + [("go on", GO_SPANS)] * 2
    )
    tagger = spans.SpanTagger.train(
        make_df(spark, EXAMPLE_SCHEMA, rows), str(tmp_path / "tagger")
    )
    monkeypatch.setattr(spans, "BROADCAST_RULES", len(spans.CONTEXT_TEMPLATES))
    phrases_df = tagger.find(
        make_df(spark, "ingest_seq bigint, text string", [(1, "go on")])
    )
    # All contexts of "on" are rare. "go" has seven rare contexts, all outranked by its common rule.
    lookup_rows, returned_rows = 12 + 7, 12 + 1
    assert (
        count_shuffled_rows(phrases_df, holding="token") == lookup_rows + returned_rows
    )
    assert to_multiset(phrases_df, "name") == {("go",): 1}


def test_rare_rule_outranks_equally_reliable_common_rule(spark, tmp_path, monkeypatch):
    rows = [("go", [])] * 6 + [("go", GO_SPANS)] * 2 + [("go on", GO_SPANS)] * 2
    tagger = spans.SpanTagger.train(
        make_df(spark, EXAMPLE_SCHEMA, rows), str(tmp_path / "tagger")
    )
    for broadcast_limit in (len(spans.CONTEXT_TEMPLATES), 10**6):
        monkeypatch.setattr(spans, "BROADCAST_RULES", broadcast_limit)
        phrases_df = tagger.find(
            make_df(spark, "ingest_seq bigint, text string", [(1, "go on")])
        )
        assert to_multiset(phrases_df, "name", "confidence") == to_multiset(
            [("go", 1.0)]
        )


def test_only_training_and_inference_texts_are_materialized(
    spark, tmp_path, monkeypatch
):
    def parquet_spy(writer, *args, **kwargs):
        if "text" in writer._df.columns:
            written_seqs.append(to_multiset(writer._df, "ingest_seq"))
        original_parquet(writer, *args, **kwargs)

    postings = [
        posting(seq, job_description="Rust", received_at=datetime(2024, month, 1))
        for seq, month in enumerate((1, 2, 3, 6))
    ]
    replies = [make_reply(seq, ["rust"]) for seq in (0, 1)]
    data_folder = write_data_folder(
        tmp_path / "data", raw_postings=postings, text_analyses=replies
    )
    written_seqs = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    assert to_multiset(
        learn_key_phrases(spark, data_folder), "ingest_seq", "phrase"
    ) == {(3, "rust"): 1}
    assert written_seqs == [to_multiset([(0,), (1,), (3,)])]
