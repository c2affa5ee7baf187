"""Tests for language ID: error-correcting output codes, decoding and held-out accuracy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelake.llm import queries
from hirelake.llm.corpus import is_in_fold, sample_labelled_texts, read_corpus
from hirelake.llm.language_id import LanguageModel, build_code_matrix
from tests.llm.corpora import (
    make_edge_case_documents,
    collect_by_doc_id,
    make_corpus,
    documents,
    prose,
)
from tests.support import to_multiset

# Synthetic languages, each with a different alphabet.
ALPHABETS = {
    "l0": "abcd",
    "l1": "cdef",
    "l2": "efgh",
    "l3": "ghij",
    "l4": "абвг",
    "l5": "山川日月",
}


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 6, 16, 100])
def test_hamming_distance_exceeds_half_the_codeword_length(languages):
    code_matrix = build_code_matrix(languages)
    distances = (code_matrix[:, None] != code_matrix).sum(2)[
        np.triu_indices(languages, 1)
    ]
    assert distances.min() > code_matrix.shape[1] / 2
    assert (np.abs(code_matrix.sum(0)) < languages).all()


def test_decoding_corrects_single_bit_errors_and_weights_by_reliability():
    code_matrix = build_code_matrix(4)
    model = LanguageModel(list("abcd"), np.zeros(0), np.ones(code_matrix.shape))
    assert (
        model.decode(3.0 * code_matrix[2] * (1 - 2 * np.eye(7))).argmax(1) == 2
    ).all()
    flipped_bits = np.flatnonzero(code_matrix[1] != code_matrix[2])[:2]
    tied_margins = (
        3.0 * code_matrix[[2]] * np.where(np.isin(np.arange(7), flipped_bits), -1, 1)
    )
    assert model.decode(tied_margins)[0, 1] == pytest.approx(
        model.decode(tied_margins)[0, 2]
    )
    model.reliability[2, flipped_bits] = 0.5
    assert model.decode(tied_margins).argmax() == 2


def test_identifies_languages_and_flags_mixed_text_as_ambiguous(spark):
    labels = list(ALPHABETS)
    rows = [
        (i, prose(i, 40, ALPHABETS[labels[i % 6]]), labels[i % 6]) for i in range(180)
    ]
    model = LanguageModel.train(documents(spark, rows), examples_per_language=20)
    texts = [prose(999, 12, alphabet).upper() for alphabet in ALPHABETS.values()]
    predictions = collect_by_doc_id(
        model.predict(make_corpus(spark, [*texts, f"{texts[4]} {texts[5]}"]))
    )
    assert [(predictions[i].lang_pred, predictions[i].ambiguous) for i in range(6)] == [
        (label, False) for label in labels
    ]
    assert predictions[6].ambiguous and predictions[6].lang_pred in ("l4", "l5")


def test_training_sample_is_capped_per_label_and_deterministic(spark):
    docs = documents(
        spark, [(i, "text", "rare" if i < 3 else "common") for i in range(900)]
    )
    docs = docs.withColumnRenamed("lang", "label")
    sample, label_counts = sample_labelled_texts(docs, 10)
    assert label_counts == {"common": 897, "rare": 3}
    assert to_multiset(sample, "label") == {("common",): 10, ("rare",): 3}
    assert to_multiset(
        sample_labelled_texts(docs.repartition(5), 10)[0]
    ) == to_multiset(sample)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_dir, tmp_path
):
    docs = read_corpus(spark, data_dir)
    masked = docs.withColumn(
        "lang", F.when(is_in_fold(2, 4), "wrong").otherwise(F.col("lang"))
    )
    masked.drop("source").write.parquet(str(tmp_path / "documents.parquet"))
    predictions = queries.document_languages(spark, str(tmp_path)).where("held_out")
    match_counts = to_multiset(predictions.join(docs, "doc_id"), "lang_pred = lang")
    assert match_counts[True,] > 0.98 * match_counts.total() > 200


def test_only_documents_without_letters_are_undetermined(spark):
    docs = make_edge_case_documents(spark)
    predictions = LanguageModel.train(docs).predict(docs).collect()
    assert len(predictions) == docs.count() and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        0,
        1,
        2,
        7,
        None,
    }


@pytest.mark.parametrize("rows, expected", [([], "und"), ([(1, "", "xx")], "xx")])
def test_handles_empty_and_single_label_training_sets(spark, rows, expected):
    model = LanguageModel.train(documents(spark, rows))
    assert model.predict(make_corpus(spark, [])).collect() == []
    assert model.predict(make_corpus(spark, ["word"])).first().lang_pred == expected
