"""Queries that apply the parsing functions to the full feed in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.postings import (
    normalize_benefits,
    salary_max,
    salary_min,
    parse_skill_list,
)
from hirelake.functions.sentiment import (
    capitalize_label,
    score_to_label,
    compute_sentiment_score,
)
from hirelake.operators.annotations import build_json_payloads
from hirelake.operators.replies import (
    deduplicate_replies,
    is_invalid_payload,
    parse_payloads,
    explode_payloads,
)
from hirelake.runtime import materialize, resolve_output_folder, write_table
from hirelake.sources.tables import read_table
from hirelake.warehouse import Warehouse


def parse_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's salary range with its parsed minimum and maximum."""
    return read_table(spark, data_dir, "raw_postings").select(
        "ingest_seq",
        "salary_range",
        salary_min("salary_range").alias("salary_min"),
        salary_max("salary_range").alias("salary_max"),
    )


def clean_benefits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's benefits as a comma-separated list."""
    postings_df = read_table(spark, data_dir, "raw_postings")
    return postings_df.select(
        "ingest_seq", "job_id", normalize_benefits("benefits").alias("benefits")
    )


def split_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each posting's skills into one row per skill, with its 1-based list position."""
    return (
        read_table(spark, data_dir, "raw_postings")
        .select("ingest_seq", "job_id", F.posexplode(parse_skill_list("skills_string")))
        .selectExpr(
            "ingest_seq", "pos + 1 AS skill_position", "job_id", "col AS skill_name"
        )
    )


def classify_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reply's warehouse score and label, and compare with the service's label."""
    scored_df = read_table(spark, data_dir, "text_analyses").select(
        "ingest_seq",
        "job_id",
        compute_sentiment_score(F.col("confidence_scores")).alias("sentiment_score"),
        "sentiment",
    )
    label = score_to_label(F.col("sentiment_score"))
    model_label = capitalize_label("sentiment")
    return scored_df.distinct().select(
        "ingest_seq",
        "job_id",
        "sentiment_score",
        label.alias("sentiment_label"),
        model_label.alias("model_label"),
        (label == model_label).alias("labels_agree"),
    )


def pack_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each stored job's key phrases and entities as JSON payloads in the loader's format."""
    return build_json_payloads(Warehouse.in_folder(spark, data_dir))


def _unpack_payloads(
    spark: SparkSession, data_dir: str, kind: str, quarantine: str | None
) -> DataFrame:
    """Parse each payload once and explode it, keeping the raw JSON only for quarantined rows."""
    payload_column = f"{kind}_json"
    replies_df = read_table(spark, data_dir, "text_analyses").select(
        "ingest_seq", "job_id", payload_column
    )
    parsed_df = parse_payloads(deduplicate_replies(replies_df), kind)
    parsed_df = materialize(
        parsed_df.withColumn(
            payload_column, F.when(is_invalid_payload(kind), F.col(payload_column))
        )
    )
    invalid_df = parsed_df.where(F.isnotnull(payload_column)).drop(kind)
    write_table(invalid_df, resolve_output_folder(spark, f"unsound_{kind}", quarantine))
    return explode_payloads(parsed_df, kind)


def unpack_key_phrases(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Return one row per phrase in the replies, writing invalid payloads to ``quarantine``."""
    return _unpack_payloads(spark, data_dir, "key_phrases", quarantine)


def unpack_entities(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Return one typed row per entity in the replies, writing invalid payloads to ``quarantine``."""
    return _unpack_payloads(spark, data_dir, "entities", quarantine)
