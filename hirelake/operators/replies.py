"""Deduplicate language service replies and parse their JSON payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.payloads import parse_entities, parse_key_phrases
from hirelake.functions.values import evaluate_once
from hirelake.runtime import get_shuffle_partitions

PAYLOAD_PARSERS = {"key_phrases": parse_key_phrases, "entities": parse_entities}


def deduplicate_replies(replies: DataFrame) -> DataFrame:
    """Return one reply per posting. Replies that share an ``ingest_seq`` are exact duplicates.

    Partitioning by ``ingest_seq`` alone lets a later join with the postings reuse the shuffle.
    """
    return replies.repartition(
        get_shuffle_partitions(replies.sparkSession), "ingest_seq"
    ).distinct()


def parse_payloads(replies: DataFrame, *kinds: str) -> DataFrame:
    """Add ``key_phrases`` or ``entities`` (both by default), null unless the payload is valid."""
    for kind in kinds or PAYLOAD_PARSERS:
        replies = replies.withColumn(
            kind, evaluate_once(PAYLOAD_PARSERS[kind](f"{kind}_json"))
        )
    return replies


def is_invalid_payload(kind: str) -> Column:
    """Return whether a parsed reply's payload of this kind is present but invalid."""
    return F.isnotnull(f"{kind}_json") & F.isnull(kind)


def explode_payloads(parsed_replies: DataFrame, kind: str) -> DataFrame:
    """Explode valid payloads into one row per element, with a 1-based ``element_position``."""
    elements = parsed_replies.select("ingest_seq", "job_id", F.posexplode(kind))
    return elements.selectExpr(
        "ingest_seq", "pos + 1 AS element_position", "job_id", "col.*"
    )
