"""Tests for model quality on held-out data and robustness to edge-case tables."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pytest

from hirelake.enrichment.analysis import Analysers, analyse
from hirelake.learning import queries, spans
from hirelake.learning.sentiment import SentimentModel
from hirelake.learning.spans import SpanTagger
from hirelake.operators.replies import parse_payloads
from hirelake.sources.tables import read_table
from tests.odd_rows import generate_edge_case_tables
from tests.support import to_multiset, make_df, count_shuffled_rows, write_data_folder

TRAINING_QUERIES = [
    queries.learn_sentiment,
    queries.learn_key_phrases,
    queries.learn_entities,
    queries.categorize_skills,
    queries.estimate_salaries,
    queries.segment_jobs,
]


def held_out_f1(spark, data_dir, column, predictions) -> float:
    held_out_df = read_table(spark, data_dir, "raw_postings").where(
        "date(received_at) >= '2024-06-01'"
    )
    replies_df = read_table(spark, data_dir, "text_analyses").join(
        held_out_df, "ingest_seq", "semi"
    )
    labels_by_seq = dict(
        parse_payloads(replies_df, column)
        .select("ingest_seq", column)
        .dropna()
        .collect()
    )
    expected = {
        (seq, label[0].lower().strip(" "), *label[1:-1])
        for seq, labels in labels_by_seq.items()
        for label in labels
    }
    predicted = {row[:-1] for row in predictions if row.ingest_seq in labels_by_seq}
    text_by_seq = dict(held_out_df.select("ingest_seq", "job_description").collect())
    assert all(
        row[1] == row[1].strip(" ") and row[1] in text_by_seq[row[0]].lower()
        for row in predictions
    )
    assert all(0 <= row.confidence <= 1 for row in predictions)
    return 2 * len(expected & predicted) / (len(expected) + len(predicted))


def test_sentiment_model_beats_majority_baseline_and_can_be_reloaded(
    spark, data_dir, tmp_path
):
    scored_df = queries.learn_sentiment(spark, data_dir, target=str(tmp_path))
    examples = scored_df.where("service_label IS NOT NULL").collect()
    majority_label = statistics.mode(
        row.service_label for row in examples if not row.held_out
    )
    accuracy_gain = statistics.mean(
        (row.sentiment_label == row.service_label)
        - (majority_label == row.service_label)
        for row in examples
        if row.held_out
    )
    assert accuracy_gain >= 0.08

    postings_df = read_table(spark, data_dir, "raw_postings")
    rescored_df = SentimentModel.load(str(tmp_path / "model")).with_sentiment(
        postings_df, "job_description"
    )
    columns = ("ingest_seq", "sentiment_label", "sentiment_score")
    assert to_multiset(rescored_df, *columns) == to_multiset(scored_df, *columns)


def test_key_phrase_f1_on_held_out_postings(spark, data_dir):
    predictions = queries.learn_key_phrases(spark, data_dir).collect()
    assert held_out_f1(spark, data_dir, "key_phrases", predictions) >= 0.6


def test_entity_f1_on_held_out_postings(spark, data_dir):
    predictions = queries.learn_entities(spark, data_dir).collect()
    assert held_out_f1(spark, data_dir, "entities", predictions) >= 0.7


def test_reloaded_tagger_finds_unseen_entities_as_analyser(spark, tmp_path):
    towns = ["Oakham", "New Birch", "Elm", "Port Ash", "Yew", "Old Fir"]
    train_rows = [
        (f"We hire in {town} today.", [(town.lower(), "Location")]) for town in towns
    ]
    schema = "text string, spans array<struct<name:string,kind:string>>"
    SpanTagger.train(make_df(spark, schema, train_rows), str(tmp_path / "tagger"))

    tagger = SpanTagger.load(spark, str(tmp_path / "tagger"))
    analysers = Analysers(
        key_phrases=tagger.with_key_phrases, entities=tagger.with_entities
    )
    texts = [(1, "We hire in Öster Larch today."), (2, None)]
    analysed_df = analyse(
        make_df(spark, "ingest_seq bigint, body string", texts), "body", analysers
    )
    expected = [(["öster larch"], ["Location"]), ([], [])]
    assert to_multiset(
        analysed_df, "key_phrases", "entities.entity_type"
    ) == to_multiset(expected)


def test_tagger_retains_rare_entity_rule_in_large_unrelated_corpus(spark, tmp_path):
    schema = "text string, spans array<struct<name:string,kind:string>>"
    rare_df = make_df(
        spark, schema, [("we use quuxml daily", [("quuxml", "Skill")])] * 2
    )
    unrelated_df = spark.range(1_000).selectExpr(
        "repeat('1 2 3 4 ', 100) AS text", "array() AS spans"
    )
    tagger = SpanTagger.train(rare_df.union(unrelated_df), str(tmp_path / "tagger"))
    spans_df = tagger.find(rare_df.selectExpr("1L AS ingest_seq", "text").distinct())
    assert to_multiset(spans_df, "name", "kind") == to_multiset([("quuxml", "Skill")])


def test_tagger_shuffles_only_contexts_that_may_match_rare_rules(
    spark, tmp_path, monkeypatch, as_if_large
):
    schema = "text string, spans array<struct<name:string,kind:string>>"
    common_rows = [("we hire in Oakham today", [("oakham", "Location")])] * 50
    rare_rows = [("# 7", [("7", "Quantity")])] * 2
    tagger = SpanTagger.train(
        make_df(spark, schema, common_rows + rare_rows), str(tmp_path / "tagger")
    )
    monkeypatch.setattr(spans, "BROADCAST_RULES", 60)
    texts = [(i, text) for i, (text, _) in enumerate(common_rows + rare_rows)]
    spans_df = tagger.find(make_df(spark, "ingest_seq bigint, text string", texts))
    assert 0 < count_shuffled_rows(spans_df, holding="context") < 100
    assert to_multiset(spans_df, "name", "kind") == {
        ("oakham", "Location"): 50,
        ("7", "Quantity"): 2,
    }


def test_salary_model_learns_high_pay_but_ignores_held_out_and_mis_scaled_pay(
    spark, tmp_path
):
    def predict_salaries(held_out_pay: int) -> dict:
        pay_by_job = {
            job_id: 50_000 if job_id < 400 else 5_000_000 for job_id in range(700)
        } | {1: 50_000_000}
        pay_by_job |= dict.fromkeys(range(0, 700, 5), held_out_pay)
        jobs = [
            {
                "job_id": job_id,
                "role_id": job_id // 400,
                "salary_min": pay,
                "salary_max": pay,
            }
            for job_id, pay in zip(pay_by_job, map(Decimal, pay_by_job.values()))
        ]
        folder = write_data_folder(tmp_path / str(held_out_pay), fact_job=jobs)
        return dict(
            queries.estimate_salaries(spark, folder)[
                "job_id", "estimated_pay"
            ].collect()
        )

    predictions = predict_salaries(10)
    assert predictions == pytest.approx(predict_salaries(10**9))
    assert (
        predictions[0] == pytest.approx(50_000, rel=0.1)
        and predictions[600] > 60 * predictions[0]
    )


def test_held_out_categories_do_not_leak_into_training(spark, tmp_path):
    def predict_categories(held_out_category: str):
        tables = generate_edge_case_tables(seed=13)
        tables["dim_skill"] = [
            (i, f"skill {i % 3}", f"kind {i % 3}" if i % 5 else held_out_category)
            for i in range(30)
        ]
        folder = write_data_folder(tmp_path / held_out_category, **tables)
        return to_multiset(
            queries.categorize_skills(spark, folder).drop("skill_category")
        )

    assert predict_categories("kind 0") == predict_categories("other")


def test_predicts_held_out_skill_categories_and_fills_missing_ones(
    spark, data_dir, tmp_path
):
    skills_df = queries.categorize_skills(spark, data_dir, target=str(tmp_path))
    jobs_df = read_table(spark, data_dir, "fact_job")
    links_df = read_table(spark, data_dir, "job_skill").join(jobs_df, "job_id", "semi")
    job_counts = to_multiset(
        links_df.dropDuplicates(["job_id", "skill_id"]), "skill_id"
    )
    eval_rows = [
        row
        for row in skills_df.where("held_out").collect()
        if job_counts[row.skill_id,] >= 5
    ]
    assert len(eval_rows) >= 50
    assert (
        statistics.mean(
            row.predicted_category == row.skill_category for row in eval_rows
        )
        >= 0.75
    )

    assert skills_df.where(
        "predicted_category IS NULL OR confidence NOT BETWEEN 0 AND 1"
    ).isEmpty()
    expected = to_multiset(
        skills_df, "skill_id", "coalesce(skill_category, predicted_category)"
    )
    written_df = spark.read.parquet(str(tmp_path / "dim_skill"))
    assert to_multiset(written_df, "skill_id", "skill_category") == expected


def test_salary_estimates_beat_median_baseline(spark, data_dir):
    jobs = queries.estimate_salaries(spark, data_dir).collect()
    assert all(0 < job.estimated_pay < math.inf for job in jobs)
    train_median = statistics.median(
        job.stated_pay for job in jobs if job.stated_pay and not job.held_out
    )
    eval_jobs = [job for job in jobs if job.held_out]
    median_abs_error = statistics.median(
        abs(job.estimated_pay - job.stated_pay) for job in eval_jobs
    )
    assert median_abs_error <= 0.6 * statistics.median(
        abs(train_median - job.stated_pay) for job in eval_jobs
    )


def test_segments_are_cohesive_and_deterministic(spark, data_dir, configure):
    skills_by_job = defaultdict(set)
    for link in read_table(spark, data_dir, "job_skill").dropna().collect():
        skills_by_job[link.job_id].add(link.skill_id)

    def compute_cohesion(segment_by_job: dict) -> float:
        vector_sums = defaultdict(Counter)
        for job_id, skill_ids in skills_by_job.items():
            vector_sums[segment_by_job[job_id]].update(
                dict.fromkeys(skill_ids, len(skill_ids) ** -0.5)
            )
        return sum(math.hypot(*vector.values()) for vector in vector_sums.values())

    segments = dict(queries.segment_jobs(spark, data_dir).drop("skill_count").collect())
    assert len(set(segments.values())) >= 10
    assert compute_cohesion(segments) >= 1.2 * compute_cohesion(
        dict.fromkeys(skills_by_job, 0)
    )
    configure({"spark.sql.shuffle.partitions": 3})
    assert (
        dict(queries.segment_jobs(spark, data_dir).drop("skill_count").collect())
        == segments
    )


@pytest.mark.parametrize("train", TRAINING_QUERIES[:3])
def test_held_out_replies_do_not_leak_into_training(spark, tmp_path, train):
    tables = generate_edge_case_tables(seed=13)
    cutoff = date(2024, 5, 1)
    train_seqs = {
        row["ingest_seq"]
        for row in tables["raw_postings"]
        if row["received_at"].date() < cutoff
    }
    train_replies = [
        row for row in tables["text_analyses"] if row["ingest_seq"] in train_seqs
    ]
    all_replies_dir = write_data_folder(tmp_path / "whole", **tables)
    train_replies_dir = write_data_folder(
        tmp_path / "blind", **tables | {"text_analyses": train_replies}
    )
    actual_df, expected_df = (
        train(spark, folder, cutoff).drop("service_label")
        for folder in (all_replies_dir, train_replies_dir)
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)


@pytest.mark.parametrize("train", TRAINING_QUERIES)
def test_training_handles_edge_case_and_empty_tables(spark, tmp_path, train):
    result_df = train(
        spark, write_data_folder(tmp_path / "odd", **generate_edge_case_tables(seed=13))
    )
    assert set(to_multiset(result_df).values()) <= {1}
    assert train(spark, write_data_folder(tmp_path / "empty")).isEmpty()
