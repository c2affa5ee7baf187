"""Validate postings before loading. A posting is either loaded in full or not at all."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.functions.payloads import filter_valid_entities, filter_valid_key_phrases
from hirelake.functions.postings import has_oversized_skill, parse_skill_list
from hirelake.functions.sentiment import ScoreMode, compute_sentiment_score
from hirelake.keysets import KeySet
from hirelake.operators.conform import (
    to_feed_schema,
    coerce_to_warehouse_limits,
    has_bad_coordinate,
    has_cast_failure,
)
from hirelake.operators.replies import (
    deduplicate_replies,
    is_invalid_payload,
    parse_payloads,
)
from hirelake.runtime import materialize_compressed

REQUIRED_COLUMNS = (
    "job_id",
    "company_name",
    "city",
    "country",
    "role_name",
    "portal_name",
)
# Columns that text analysis adds to a posting.
ANALYSIS_COLUMNS = ("sentiment_score", "key_phrases", "entities")

_PAYLOAD_COLUMNS = ("key_phrases_json", "entities_json")
_EMPTY_ANALYSIS_SCHEMA = schemas.make_schema(
    sentiment_score=schemas.SCORE,
    key_phrases_json=schemas.TEXT,
    entities_json=schemas.TEXT,
    key_phrases=schemas.KEY_PHRASES,
    entities=schemas.ENTITIES,
)


def filter_complete_postings(postings: DataFrame) -> DataFrame:
    """Return the postings with a non-null job id, company, location, role and portal."""
    return postings.where(
        " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS)
    )


def _with_analyses(
    feed: DataFrame, replies: DataFrame | None, mode: ScoreMode
) -> DataFrame:
    if replies is None:
        return feed.withColumns(
            {
                field.name: F.lit(None).cast(field.dataType)
                for field in _EMPTY_ANALYSIS_SCHEMA
                if field.name not in feed.columns
            }
        )
    analyses = replies.select(
        "ingest_seq",
        compute_sentiment_score(F.col("confidence_scores"), mode).alias(
            "sentiment_score"
        ),
        "key_phrases_json",
        "entities_json",
    )
    return parse_payloads(
        feed.join(deduplicate_replies(analyses), "ingest_seq", "left")
    )


def _storable_analysis_columns(text_column: str, mode: ScoreMode) -> dict[str, Column]:
    return {
        "sentiment_score": compute_sentiment_score(F.col("confidence_scores"), mode),
        "key_phrases": F.when(F.col("analysed"), filter_valid_key_phrases(text_column)),
        "entities": F.when(F.col("analysed"), filter_valid_entities()),
    }


def extract_analyses(
    analysed_df: DataFrame, text_column: str, mode: ScoreMode
) -> DataFrame:
    """Return `ANALYSIS_COLUMNS` as `validate_analysed_postings` computes them, without the text."""
    results_df = analysed_df.withColumns(_storable_analysis_columns(text_column, mode))
    return results_df.select("ingest_seq", "job_id", *ANALYSIS_COLUMNS)


def validate_analysed_postings(
    analysed_df: DataFrame, text_column: str, mode: ScoreMode = ScoreMode.CONFIDENCE
) -> DataFrame:
    """Validate postings that already include their analyses.

    Like `validate_with_replies`, but without the join or JSON parsing. Phrases and entity mentions
    that exceed warehouse limits are dropped. A posting whose text was not analysed gets null
    phrases and entities, which leaves those stored for its job unchanged.
    """
    analysis_columns = _storable_analysis_columns(text_column, mode)
    feed = to_feed_schema(
        analysed_df.withColumns(analysis_columns), keep=list(analysis_columns)
    )
    return _apply_validation_rules(_with_analyses(feed, None, mode))


def validate_with_replies(
    postings: DataFrame,
    replies: DataFrame | None = None,
    mode: ScoreMode = ScoreMode.CONFIDENCE,
) -> DataFrame:
    """Conform, parse and validate every posting together with its reply, in one pass.

    Besides the conformed columns, each row has ``skills``, ``sentiment_score``, ``key_phrases`` and
    ``entities``, each null if not provided. ``reasons`` lists all validation failures, and if there
    are any, ``rejected`` holds the original posting.
    """
    return _apply_validation_rules(
        _with_analyses(to_feed_schema(postings), replies, mode)
    )


def validate_and_split(
    feed: DataFrame, replies: DataFrame, mode: ScoreMode = ScoreMode.CONFIDENCE
) -> tuple[DataFrame, DataFrame]:
    """Validate like `validate_with_replies`, but return postings and analyses separately.

    Both are materialised, and the second holds the `ANALYSIS_COLUMNS` of accepted postings. Replies
    are joined to a narrow projection of the feed. Only postings with an invalid reply are joined
    with all their columns, for the quarantine. The feed is scanned more than once.
    """
    feed = to_feed_schema(feed)
    has_invalid_payload = is_invalid_payload("key_phrases") | is_invalid_payload(
        "entities"
    )
    posting_statuses = validate_with_replies(feed).select(
        "ingest_seq", "job_id", "accepted"
    )
    invalid_payload_columns = (
        F.when(has_invalid_payload, F.col(name)).alias(name)
        for name in _PAYLOAD_COLUMNS
    )
    joined_replies = materialize_compressed(
        _with_analyses(posting_statuses, replies, mode).select(
            *posting_statuses.columns,
            *ANALYSIS_COLUMNS,
            *invalid_payload_columns,
            has_invalid_payload.alias("unsound"),
        )
    )
    invalid_replies = joined_replies.where("unsound").select(
        "ingest_seq", *_EMPTY_ANALYSIS_SCHEMA.names
    )
    possibly_invalid_df, remaining_df = KeySet.of(
        invalid_replies.select("ingest_seq")
    ).sift(feed)
    possibly_invalid_df = possibly_invalid_df.join(
        invalid_replies.dropDuplicates(["ingest_seq"]), "ingest_seq", "left"
    )
    checked = _apply_validation_rules(
        _with_analyses(remaining_df, None, mode).unionByName(possibly_invalid_df)
    )
    analyses = joined_replies.where("accepted AND NOT unsound").select(
        "ingest_seq", "job_id", *ANALYSIS_COLUMNS
    )
    return materialize_compressed(checked), analyses


def _apply_validation_rules(postings: DataFrame) -> DataFrame:
    rejection_rules = {
        f"missing_{name}": F.isnull(name) for name in REQUIRED_COLUMNS
    } | {
        "bad_coordinate": has_bad_coordinate(),
        "long_skill": has_oversized_skill("skills"),
        "bad_key_phrases": is_invalid_payload("key_phrases"),
        "bad_entities": is_invalid_payload("entities"),
        "unreadable_value": has_cast_failure(),
    }
    reasons = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in rejection_rules.items())
        )
    )
    original_record = F.struct(*schemas.REJECTED_POSTINGS.names)
    checked = (
        postings.withColumn("skills", parse_skill_list("skills_string"))
        .withColumn("reasons", reasons)
        .withColumn("accepted", F.size("reasons") == 0)
        .withColumn("rejected", F.when(~F.col("accepted"), original_record))
    )
    return coerce_to_warehouse_limits(checked).drop(
        "unreadable", "skills_string", "key_phrases_json", "entities_json"
    )


def filter_accepted_postings(checked: DataFrame) -> DataFrame:
    """Return the postings that passed validation."""
    return checked.where("accepted").drop("reasons", "accepted", "rejected")


def rejected_postings(checked: DataFrame) -> DataFrame:
    """Return the quarantine rows: rejected postings, untruncated, with payloads and reasons."""
    return checked.where("NOT accepted").select("rejected.*")


@dataclass(frozen=True)
class ValidationCounts:
    """The number of accepted and rejected postings in a batch."""

    accepted: int
    rejected: int


def count_verdicts(checked: DataFrame) -> ValidationCounts:
    """Count the accepted and rejected rows among validated postings."""
    return ValidationCounts(
        *checked.selectExpr("count_if(accepted)", "count_if(NOT accepted)").first()
    )
