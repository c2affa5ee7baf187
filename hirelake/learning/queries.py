"""Training jobs that run on the tables in a data directory.

Each job writes its artifacts under ``target``, by default a new path in the shared folder, along
with a ``report`` of its performance on held-out examples. The report is also logged.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.sentiment import LABELS, capitalize_label
from hirelake.learning.categories import predict_categories
from hirelake.learning.examples import HOLDOUT_START_DATE, build_labelled_texts
from hirelake.learning.salaries import estimate_pay
from hirelake.learning.segments import assign_segments, describe_segments
from hirelake.learning.sentiment import SentimentModel
from hirelake.learning.spans import SpanTagger, evaluate_spans
from hirelake.operators.replies import parse_payloads
from hirelake.runtime import (
    log_reports,
    materialize,
    materialize_compressed,
    resolve_output_folder,
    write_table,
)
from hirelake.sources.tables import read_table
from hirelake.warehouse import Warehouse

log = logging.getLogger(__name__)

# For examples without a timestamp, ids divisible by this value are held out for evaluation.
HOLDOUT_MODULUS = 5

# SQL expressions that convert a payload element to a text span, by payload kind.
_SPAN_EXPRESSIONS = {
    "key_phrases": "struct(lower(trim(element.phrase)) AS name, '' AS kind)",
    "entities": "struct(lower(trim(element.entity_name)) AS name, element.entity_type AS kind)",
}


def _write_report(report_df: DataFrame, target: str, title: str) -> None:
    log_reports(log, {title: write_table(report_df, f"{target}/report")})


def _read_labelled_texts(
    spark: SparkSession, data_dir: str, reply_column: str, held_out_from: date
) -> DataFrame:
    postings_df = read_table(spark, data_dir, "raw_postings")
    replies_df = read_table(spark, data_dir, "text_analyses")
    return build_labelled_texts(postings_df, replies_df, reply_column, held_out_from)


def learn_sentiment(
    spark: SparkSession,
    data_dir: str,
    held_out_from: date = HOLDOUT_START_DATE,
    target: str | None = None,
) -> DataFrame:
    """Train a sentiment model on the service's labels and predict a label for every posting."""
    target = resolve_output_folder(spark, "sentiment", target)
    has_valid_label = F.col("sentiment").isin([label.lower() for label in LABELS])
    texts_df = _read_labelled_texts(
        spark, data_dir, "sentiment", held_out_from
    ).withColumn(
        "service_label", F.when(has_valid_label, capitalize_label("sentiment"))
    )
    train_df = texts_df.where(has_valid_label & ~F.col("held_out"))
    model = SentimentModel.train(train_df, "text", "service_label")
    model.save(f"{target}/model")
    predictions_df = materialize(
        model.with_sentiment(texts_df, "text").select(
            "ingest_seq",
            "held_out",
            "service_label",
            "sentiment_label",
            "sentiment_score",
        )
    )
    accuracy_df = predictions_df.where(
        "held_out AND service_label IS NOT NULL"
    ).selectExpr(
        "count(*) AS examples",
        "avg(int(sentiment_label <=> service_label)) AS accuracy",
    )
    _write_report(accuracy_df, target, "held-out sentiment")
    return predictions_df


def _train_and_predict_spans(
    spark: SparkSession,
    data_dir: str,
    kind: str,
    held_out_from: date,
    target: str | None,
) -> DataFrame:
    target = resolve_output_folder(spark, kind, target)
    texts_df = parse_payloads(
        _read_labelled_texts(spark, data_dir, f"{kind}_json", held_out_from), kind
    )
    spans_expr = f"array_distinct(transform({kind}, element -> {_SPAN_EXPRESSIONS[kind]})) AS spans"
    # Pre-holdout postings without a valid payload are excluded from both training and prediction.
    eligible_df = texts_df.where(f"held_out OR {kind} IS NOT NULL")
    texts_df = materialize_compressed(
        eligible_df.selectExpr("ingest_seq", "text", "held_out", spans_expr)
    )
    labelled_df = texts_df.where("spans IS NOT NULL")
    tagger = SpanTagger.train(labelled_df.where("NOT held_out"), f"{target}/model")
    predictions_df = materialize(tagger.find(texts_df.where("held_out")))
    _write_report(
        evaluate_spans(predictions_df, labelled_df.where("held_out")),
        target,
        f"held-out {kind}",
    )
    return predictions_df


def learn_key_phrases(
    spark: SparkSession,
    data_dir: str,
    held_out_from: date = HOLDOUT_START_DATE,
    target: str | None = None,
) -> DataFrame:
    """Train a tagger on the service's key phrases and extract phrases from held-out postings."""
    predictions_df = _train_and_predict_spans(
        spark, data_dir, "key_phrases", held_out_from, target
    )
    return predictions_df.selectExpr("ingest_seq", "name AS phrase", "confidence")


def learn_entities(
    spark: SparkSession,
    data_dir: str,
    held_out_from: date = HOLDOUT_START_DATE,
    target: str | None = None,
) -> DataFrame:
    """Train a tagger on the service's entities and extract entities from held-out postings."""
    predictions_df = _train_and_predict_spans(
        spark, data_dir, "entities", held_out_from, target
    )
    return predictions_df.withColumnsRenamed(
        {"name": "entity_name", "kind": "entity_type"}
    )


def categorize_skills(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict every skill's category and write the skill dimension with missing ones imputed."""
    target = resolve_output_folder(spark, "skill_categories", target)
    warehouse = Warehouse.open(spark, data_dir)
    skills_df = warehouse.dim_skill.withColumn(
        "held_out",
        F.expr(f"skill_category IS NOT NULL AND skill_id % {HOLDOUT_MODULUS} = 0"),
    )
    train_df = skills_df.where("skill_category IS NOT NULL AND NOT held_out")
    skills_df = materialize(
        skills_df.join(predict_categories(warehouse, train_df), "skill_id", "left")
    )
    imputed_category = "coalesce(skill_category, predicted_category) AS skill_category"
    write_table(
        skills_df.selectExpr("skill_id", "skill_name", imputed_category),
        f"{target}/dim_skill",
    )
    accuracy_df = skills_df.where("held_out").selectExpr(
        "count(*) AS examples",
        "avg(int(predicted_category <=> skill_category)) AS accuracy",
    )
    _write_report(accuracy_df, target, "held-out skill categories")
    return skills_df.drop("skill_name")


def estimate_salaries(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate pay for every job, including those with no stated salary."""
    holdout_condition = F.col("job_id") % HOLDOUT_MODULUS == 0
    jobs_df = estimate_pay(Warehouse.open(spark, data_dir), holdout_condition)
    error_df = jobs_df.where("held_out").selectExpr(
        "count(*) AS examples",
        "percentile_approx(abs(estimated_pay - stated_pay), 0.5, 1000) AS median_absolute_error",
    )
    _write_report(
        error_df, resolve_output_folder(spark, "salaries", target), "held-out pay"
    )
    return jobs_df


def segment_jobs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster the jobs that have skills into twelve segments by skill similarity."""
    jobs_df = assign_segments(Warehouse.open(spark, data_dir).job_skill)
    _write_report(
        describe_segments(jobs_df),
        resolve_output_folder(spark, "segments", target),
        "segment",
    )
    return jobs_df.selectExpr(
        "job_id", "bigint(size(skills)) AS skill_count", "segment"
    )
