"""Run sentiment, key phrase and entity analysis on a text column and build the output tables."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from hirelake import schemas
from hirelake.enrichment.entities import (
    get_known_entities,
    with_entities,
    with_known_entities,
)
from hirelake.enrichment.lexicon import WORKPLACE_LEXICON, with_sentiment
from hirelake.enrichment.models import (
    DEFAULT_CALL_BATCH_SIZE,
    Model,
    with_model_results,
)
from hirelake.enrichment.phrases import ENGLISH_STOP_WORDS, with_key_phrases
from hirelake.functions.names import is_blank
from hirelake.functions.sentiment import capitalize_label
from hirelake.runtime import count_input_files, materialize, repartition_small_input
from hirelake.warehouse import Warehouse

DESCRIPTION_COLUMN = "job_description"

# An analyser takes a DataFrame and the name of its text column, and adds its result columns.
Analyser = Callable[[DataFrame, str], DataFrame]

SENTIMENT_RESULT_SCHEMA = schemas.make_schema(
    confidence_scores=schemas.TEXT_ANALYSES["confidence_scores"].dataType,
    sentiment_label=schemas.TEXT,
)
KEY_PHRASE_RESULT_SCHEMA = schemas.make_schema(key_phrases=ArrayType(schemas.TEXT))
_MENTION_SCHEMA = schemas.make_schema(
    entity_name=schemas.TEXT, entity_type=schemas.TEXT, confidence=schemas.DOUBLE
)
ENTITY_RESULT_SCHEMA = schemas.make_schema(entities=ArrayType(_MENTION_SCHEMA))


@dataclass(frozen=True)
class Analysers:
    """The sentiment, key phrase and entity analysers, one for each result schema above."""

    sentiment: Analyser = partial(with_sentiment, lexicon=WORKPLACE_LEXICON)
    key_phrases: Analyser = partial(with_key_phrases, stop_words=ENGLISH_STOP_WORDS)
    entities: Analyser = with_entities


# Heuristics built from column expressions, so they need no external service, training or shuffle.
DEFAULT_ANALYSERS = Analysers()


def build_dictionary_analysers(warehouse: Warehouse) -> Analysers:
    """Build analysers that use the basic word lists and look up entities in the dimensions."""
    entity_analyser = partial(with_known_entities, names=get_known_entities(warehouse))
    return Analysers(with_sentiment, with_key_phrases, entity_analyser)


def build_model_analyser(
    model: Model,
    result_schema: StructType,
    call_size: int = DEFAULT_CALL_BATCH_SIZE,
    parallelism: int | None = None,
) -> Analyser:
    """Build an analyser that calls a model. Results are null for failed documents or calls.

    Input with fewer files than ``parallelism`` (default: the number of cores) is repartitioned into
    that many partitions. Results are materialized so that model calls are not repeated and the next
    model does not need to repartition again.
    """

    def apply_model(df: DataFrame, text_column: str) -> DataFrame:
        num_partitions = parallelism or df.sparkSession.sparkContext.defaultParallelism
        if count_input_files(df) < num_partitions:
            df = df.repartition(num_partitions, "ingest_seq")
        return materialize(
            with_model_results(df, text_column, model, result_schema, call_size)
        )

    return apply_model


def analyse(
    postings: DataFrame, text_column: str, analysers: Analysers = DEFAULT_ANALYSERS
) -> DataFrame:
    """Add the ``analysed``, sentiment, ``key_phrases`` and ``entities`` columns to the postings.

    Blank text is marked as not analysed and gets null sentiment and empty arrays. An array is null
    only if its analysis failed, in which case a load preserves the job's existing results.
    """
    df = repartition_small_input(postings, "ingest_seq").withColumn(
        "analysed", ~is_blank(text_column)
    )
    for analyser in (analysers.sentiment, analysers.key_phrases, analysers.entities):
        df = analyser(df, text_column)
    is_analysed = F.col("analysed")
    scores = F.col("confidence_scores")
    max_score = F.greatest(scores["positive"], scores["neutral"], scores["negative"])
    return df.withColumns(
        {
            "confidence_scores": F.when(is_analysed, scores),
            "sentiment_score": F.when(is_analysed, max_score),
            "sentiment_label": F.when(is_analysed, capitalize_label("sentiment_label")),
            "key_phrases": F.when(is_analysed, F.col("key_phrases")).otherwise(
                F.array()
            ),
            "entities": F.when(is_analysed, F.col("entities")).otherwise(F.array()),
        }
    )


def explode_key_phrases(analysed_df: DataFrame, text_column: str) -> DataFrame:
    """Return one row per key phrase, with its rank and source column name."""
    # An inner explode would make the optimizer recompute the phrases just to filter on them.
    exploded_df = analysed_df.select(
        "ingest_seq", "job_id", F.posexplode_outer("key_phrases")
    )
    return exploded_df.where("pos IS NOT NULL").select(
        "ingest_seq",
        F.expr("pos + 1 AS phrase_rank"),
        "job_id",
        F.col("col").alias("phrase"),
        F.lit(text_column).alias("source_field"),
    )


def explode_entities(analysed_df: DataFrame) -> DataFrame:
    """Return one row per entity mention."""
    return analysed_df.select("ingest_seq", "job_id", F.inline("entities"))
