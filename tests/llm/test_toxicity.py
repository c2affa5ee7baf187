"""Tests for learning sentence-level toxicity from document labels. All insults are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelake.llm import queries
from hirelake.llm.corpus import is_in_fold, read_corpus
from hirelake.llm.toxicity import ToxicityModel
from tests.llm.corpora import (
    make_edge_case_documents,
    collect_by_doc_id,
    make_corpus,
    prose,
)
from tests.support import to_multiset, make_df

LABEL_SCHEMA = "doc_id long, toxic int"
TOXIC_TEXTS = ["You utter zorgle.", "Quite the rusty trowel!"]
NON_TOXIC_TEXTS = ["You utter words.", "Quite the rusty gate!", "Quite the new trowel!"]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(0)
    labels = [int(i % 5 == 0) for i in range(400)]
    sentences = [
        rng.choice(TOXIC_TEXTS if label else NON_TOXIC_TEXTS) for label in labels
    ]
    texts = [
        f"{prose(i, 30)}\n{sentence} {prose(-i, 20)}"
        for i, sentence in enumerate(sentences)
    ]
    labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [*enumerate(labels), (None, 1), (1, None), (0, 0), (999, 1)],
    )
    return ToxicityModel.train(
        make_corpus(spark, texts), labels_df, examples_per_label=150
    )


def test_returns_spans_of_toxic_sentences(spark, model):
    texts = [
        f"Ça va 😀. {sentence} {prose(7, 30)}"
        for sentence in TOXIC_TEXTS + NON_TOXIC_TEXTS
    ]
    scores = collect_by_doc_id(model.score(make_corpus(spark, texts)))
    flagged_sentences = [
        [text[span.start : span.end].strip() for span in scores[doc_id].offending]
        for doc_id, text in enumerate(texts)
    ]
    assert flagged_sentences == [[TOXIC_TEXTS[0]], [TOXIC_TEXTS[1]], [], [], []]


def test_document_length_does_not_affect_prediction(spark, model):
    long_text = prose(1_000, 50_000)
    scores = collect_by_doc_id(
        model.score(
            make_corpus(spark, [long_text, f"{long_text}\n{TOXIC_TEXTS[0].upper()}"])
        )
    )
    assert [scores[doc_id].predicted for doc_id in (0, 1)] == [0, 1]


def test_meets_recall_and_precision_targets_on_held_out_sample(spark, sample_tables):
    sample_dir = str(sample_tables / "sf0.1")
    scores_df = queries.toxicity_scores(spark, sample_dir).where("held_out")
    confusion_matrix = to_multiset(
        scores_df.join(read_corpus(spark, sample_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    # About 5% of the toxic sample documents contain no indicative word, which limits recall.
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] > 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_held_out_labels_do_not_leak_into_scores(spark, data_dir, tmp_path):
    flipped_label = F.when(is_in_fold(0, 5), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df = read_corpus(spark, data_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = read_corpus(spark, data_dir).select("doc_id", "text")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    baseline_df, flipped_df = (
        queries.toxicity_scores(spark, path) for path in (data_dir, str(tmp_path))
    )
    assert to_multiset(baseline_df) == to_multiset(flipped_df)


def test_edge_case_rows_score_as_non_toxic_and_are_unchanged(spark, model):
    docs_df = make_edge_case_documents(spark)
    low_scores = to_multiset(model.score(docs_df), "doc_id", "score BETWEEN 0 AND 0.4")
    assert low_scores == to_multiset(docs_df, "doc_id", "true")
    assert to_multiset(model.drop_toxic(docs_df)) == to_multiset(docs_df)
    labels_df = make_df(spark, LABEL_SCHEMA, [(i, i % 2) for i in range(30)])
    assert np.isfinite(ToxicityModel.train(docs_df, labels_df).leak)


def test_training_and_scoring_handle_empty_input(spark):
    model = ToxicityModel.train(
        make_corpus(spark, []), make_df(spark, LABEL_SCHEMA, [])
    )
    assert model.score(make_corpus(spark, [])).collect() == []
    assert to_multiset(
        model.score(make_corpus(spark, TOXIC_TEXTS)), "predicted"
    ) == to_multiset([(0,), (0,)])
