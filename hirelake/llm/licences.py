"""Licence detection by hashing normalized text, using only built-in Spark functions.

Documents and known licences are normalized the same way: they are lowercased, stripped of copyright
lines, list markers, punctuation and whitespace, and mapped to canonical spellings. Joining the
digest of the full text to the catalogue's digests identifies licence files. The digest of each
paragraph and line is also looked up to find notices embedded in longer texts. Text that differs
substantively from a known licence never matches it.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.values import bind_value
from hirelake.llm.corpus import row_key, sanitize_text
from hirelake.llm.joins import materialize_lookup
from hirelake.llm.licence_texts import LICENCE_CATEGORIES, load_built_in_catalogue

# Maps variants that are equivalent in a licence to their canonical spelling.
CANONICAL_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "merchantibility": "merchantability",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}
TOKEN_PATTERN = r"[\p{L}\p{N}]+|&"
# Matches a copyright line with a year or symbol, plus an optional "all rights reserved" after it.
COPYRIGHT_LINE_PATTERN = (
    r"(?m)^[^\p{L}\p{N}\n©(]*+(?:copyright[ :]*+(?:©|\(c\)|[0-9]{4}|[<\[])|©|\(c\) *+[0-9]{4}).*+"
    r"(?:\r?\n[^\p{L}\n]*+all rights reserved[^\p{L}\n]*$)?"
)
LIST_MARKER_PATTERN = (
    r"^[^\p{L}\p{N}]*+(?:[0-9]{1,2}[.)]|(?:[a-z]|[ivx]{2,4})\)) +(?=\S)"
)


def scan_licences(
    documents: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Return (doc_id, licence, terms, licences, is_licence_text) for each (doc_id, text) row.

    ``catalogue`` has columns (licence, terms, text) and defaults to the built-in catalogue.
    ``licences`` lists every licence found. ``licence`` is the one with the most restrictive
    ``terms``, with ties broken by name; both are null if nothing matches, as for null or empty
    text. Null ids and duplicate rows are preserved, other columns are ignored, and an empty input
    returns no rows.
    """
    # Unknown licence categories rank as the most restrictive.
    permissiveness = F.array_position(
        F.lit(list(reversed(LICENCE_CATEGORIES))), F.col("terms")
    )
    matches_df = find_licence_matches(documents, catalogue)
    summary_df = matches_df.groupBy("row").agg(
        F.min(F.struct(permissiveness, "licence", "terms")).alias("strictest"),
        F.sort_array(F.collect_set("licence")).alias("licences"),
        F.bool_or(F.col("scope") == "text").alias("whole"),
    )
    scanned_df = documents.select(row_key()).join(summary_df, "row", "left")
    return scanned_df.selectExpr(
        "row.doc_id",
        "strictest.licence",
        "strictest.terms",
        "coalesce(licences, array()) AS licences",
        "whole IS TRUE AS is_licence_text",
    )


def find_licence_matches(
    documents: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Return (row, licence, terms, scope, number) for each matching text, paragraph or line.

    Lines and paragraphs are numbered from 0; a copyright statement counts as one blank line.
    """
    catalogue = (
        load_default_catalogue(documents.sparkSession)
        if catalogue is None
        else catalogue
    )
    normalized_text = F.array_join(_normalize_lines(sanitize_text()), "")
    lookup_df = catalogue.select(
        "licence", "terms", _digest(normalized_text).alias("digest")
    )
    lookup_df = materialize_lookup(
        lookup_df.dropna(subset=["licence", "digest"]).distinct()
    )
    texts_df = documents.select(row_key(), sanitize_text())
    segments_df = texts_df.select(
        "row", F.inline(bind_value(_normalize_lines(F.col("text")), _parts))
    )
    return segments_df.join(lookup_df, "digest").select(
        "row", "licence", "terms", "scope", "number"
    )


def load_default_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue as a DataFrame that callers can extend with more licences."""
    entries = F.from_json(
        F.lit(json.dumps(load_built_in_catalogue())), "array<array<string>>"
    )
    entries_df = spark.range(1).select(F.explode(entries).alias("entry"))
    return entries_df.selectExpr(
        "entry[0] AS licence", "entry[1] AS terms", "entry[2] AS text"
    )


def _normalize_lines(text: Column) -> Column:
    spelling_map = F.map_from_arrays(
        F.lit(list(CANONICAL_SPELLINGS)), F.lit(list(CANONICAL_SPELLINGS.values()))
    )

    def normalize_spelling(word: Column) -> Column:
        return F.when(word.isin(*CANONICAL_SPELLINGS), spelling_map[word]).otherwise(
            word
        )

    def normalize_line(line: Column) -> Column:
        words = F.regexp_extract_all(
            F.regexp_replace(line, LIST_MARKER_PATTERN, ""), F.lit(TOKEN_PATTERN), 0
        )
        return F.array_join(F.transform(words, normalize_spelling), "")

    lines = F.split(F.regexp_replace(F.lower(text), COPYRIGHT_LINE_PATTERN, ""), "\n")
    return F.transform(lines, normalize_line)


def _digest(normalized_text: Column) -> Column:
    """Return the SHA-256 digest, or null for empty text so that it never matches in a join."""
    return F.unhex(F.sha2(F.when(normalized_text != "", normalized_text), 256))


def _parts(lines: Column) -> Column:
    """Return (scope, number, digest) structs for the full text, each paragraph and each line."""

    def hash_segments(scope: str, segments: Column) -> Column:
        return F.transform(
            segments,
            lambda segment, index: F.struct(
                F.lit(scope).alias("scope"),
                index.alias("number"),
                _digest(segment).alias("digest"),
            ),
        )

    # Normalized lines contain no spaces, so two consecutive spaces indicate a blank line.
    delimited_text = F.replace(F.array_join(lines, " "), F.lit("  "), F.lit("\n"))
    return F.concat(
        hash_segments("text", F.array(F.array_join(lines, ""))),
        hash_segments(
            "paragraph",
            F.array_remove(F.split(F.replace(delimited_text, F.lit(" ")), "\n"), ""),
        ),
        hash_segments("line", lines),
    )
