"""Text analysis and summary queries over the postings feed in a data directory."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelake.enrichment import entities, lexicon, models, phrases, summaries
from hirelake.enrichment.analysis import (
    DEFAULT_ANALYSERS,
    DESCRIPTION_COLUMN,
    Analysers,
    analyse,
    explode_entities,
    explode_key_phrases,
)
from hirelake.operators.ordering import top_n
from hirelake.operators.replies import deduplicate_replies, parse_payloads
from hirelake.runtime import (
    log_reports,
    materialize,
    resolve_output_folder,
    repartition_small_input,
)
from hirelake.sources.store import TableStore
from hirelake.sources.tables import read_table
from hirelake.warehouse import Warehouse

log = logging.getLogger(__name__)

PREVIEW_INITIAL_ROWS = 100


def _read_posting_texts(
    spark: SparkSession, data_dir: str, text_column: str
) -> DataFrame:
    postings = read_table(spark, data_dir, "raw_postings")
    return repartition_small_input(
        postings.select("ingest_seq", "job_id", text_column), "ingest_seq"
    )


def _read_parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = read_table(spark, data_dir, "text_analyses")
    columns = ["ingest_seq", "job_id", "sentiment", "key_phrases_json", "entities_json"]
    return parse_payloads(deduplicate_replies(responses.select(columns)))


def score_sentiment(
    spark: SparkSession,
    data_dir: str,
    text_column: str = DESCRIPTION_COLUMN,
    word_lists: lexicon.Lexicon = lexicon.BASIC_LEXICON,
) -> DataFrame:
    """Score each posting's sentiment using a lexicon of positive and negative words."""
    scored_df = lexicon.with_sentiment(
        _read_posting_texts(spark, data_dir, text_column), text_column, word_lists
    )
    return scored_df.select(
        "ingest_seq", "job_id", "sentiment_score", "sentiment_label"
    )


def extract_key_phrases(
    spark: SparkSession,
    data_dir: str,
    text_column: str = DESCRIPTION_COLUMN,
    stop_words: Collection[str] = phrases.BASIC_STOP_WORDS,
    limit: int = phrases.MAX_PHRASES_PER_TEXT,
) -> DataFrame:
    """Extract key phrases from each posting, returning one row per phrase."""
    texts = _read_posting_texts(spark, data_dir, text_column)
    return explode_key_phrases(
        phrases.with_key_phrases(texts, text_column, stop_words, limit), text_column
    )


def recognize_entities(
    spark: SparkSession, data_dir: str, text_column: str = DESCRIPTION_COLUMN
) -> DataFrame:
    """Find known companies, cities and skills, plus emails, URLs and durations, in each posting."""
    known_entities = entities.get_known_entities(Warehouse.in_folder(spark, data_dir))
    mention_counts = entities.count_mentions(
        _read_posting_texts(spark, data_dir, text_column), text_column, known_entities
    )
    return mention_counts.select(
        "ingest_seq", "entity_type", "entity_name", "job_id", "mentions", "confidence"
    )


def apply_text_model(
    spark: SparkSession,
    data_dir: str,
    model: models.Model = models.count_words,
    result_schema: StructType = models.WORD_COUNT_SCHEMA,
    text_column: str = DESCRIPTION_COLUMN,
    call_size: int = models.DEFAULT_CALL_BATCH_SIZE,
    parallelism: int | None = None,
) -> DataFrame:
    """Call a text model in small batches and return each posting's outcome and result."""
    postings = read_table(spark, data_dir, "raw_postings")
    results_df = models.call_model(
        postings, text_column, model, result_schema, call_size, parallelism
    )
    results_df = materialize(results_df)
    log.info("model calls: %s", models.count_failures(results_df).first().asDict())
    return results_df.drop("error")


def enrich_postings(
    spark: SparkSession,
    data_dir: str,
    text_column: str = DESCRIPTION_COLUMN,
    analysers: Analysers = DEFAULT_ANALYSERS,
    target: str | None = None,
) -> DataFrame:
    """Run sentiment, key phrase and entity analysis on every posting and save the results.

    Writes the scored postings, one row per key phrase, one row per entity and four summary reports
    to the table store at ``target``. The reports are also logged.
    """
    postings = read_table(spark, data_dir, "raw_postings")
    draft = (
        TableStore(spark, resolve_output_folder(spark, "enrichment", target))
        .latest()
        .draft()
    )
    draft.replace("scored_postings", analyse(postings, text_column, analysers))
    analysed_df = draft.read("scored_postings")
    outputs = {
        "key_phrases": explode_key_phrases(analysed_df, text_column),
        "entities": explode_entities(analysed_df),
    }
    reports = {
        "label_counts": summaries.count_by_label(analysed_df, "sentiment_label"),
        "coverage": summaries.compute_coverage(analysed_df),
        "agreement": summaries.compute_agreement(
            analysed_df, _read_parsed_responses(spark, data_dir)
        ),
        "preview": summaries.build_preview(analysed_df),
    }
    draft.replace_all(outputs | reports)
    snapshot = draft.publish()
    log_reports(log, {name: snapshot.read(name) for name in reports})
    return analysed_df.select(
        "ingest_seq",
        "job_id",
        "analysed",
        "sentiment_score",
        "sentiment_label",
        "key_phrases",
        "entities",
    )


def preview_enrichment(
    spark: SparkSession, data_dir: str, text_column: str = DESCRIPTION_COLUMN
) -> DataFrame:
    """Preview the first five scored postings, ten phrases and ten entities with default analysers.

    The earliest postings are almost always enough to fill the preview. The full feed is analysed
    only as a fallback.
    """
    texts = read_table(spark, data_dir, "raw_postings").select(
        "ingest_seq", "job_id", text_column
    )

    def analyse_and_preview(df: DataFrame) -> DataFrame:
        return summaries.build_preview(
            materialize(analyse(df, text_column).drop(text_column))
        )

    initial_preview = analyse_and_preview(
        texts.orderBy("ingest_seq").limit(PREVIEW_INITIAL_ROWS)
    )
    is_complete = (
        initial_preview.count()
        == summaries.PREVIEW_POSTINGS + 2 * summaries.PREVIEW_ANNOTATIONS
    )
    return initial_preview if is_complete else analyse_and_preview(texts)


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count analysed postings by the language service's sentiment label, most frequent first."""
    responses = read_table(spark, data_dir, "text_analyses").select(
        "ingest_seq", "sentiment"
    )
    label_counts = summaries.count_by_label(responses.distinct(), "sentiment")
    return top_n(
        label_counts, [F.desc("postings"), "sentiment_label"], None, "label_rank"
    )


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the language service's phrase and entity counts, job coverage and entity types."""
    return summaries.compute_coverage(_read_parsed_responses(spark, data_dir))


def entity_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct entity types in the language service's valid payloads."""
    payloads = read_table(spark, data_dir, "text_analyses").select(
        "ingest_seq", "entities_json"
    )
    parsed_df = parse_payloads(deduplicate_replies(payloads), "entities")
    return parsed_df.select(
        F.explode("entities.entity_type").alias("entity_type")
    ).distinct()
