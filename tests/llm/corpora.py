"""Small synthetic corpora and helpers for tests."""

import random
import re
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import queries
from tests.support import to_multiset, make_df, read_reference_sql

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key score kept label salt count size document digest host rate copies a.b".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "word",
    " Word\n",
    "two words here \x1c \x85",
    "ÄÖ İstanbul ſ 😀 漢字 \x00 end",
    "1234 5678 !!!",
    "a a a a a a a a a a",
    "x" * 5_000,
]


def prose(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate seeded random text with ten words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 10]) for start in range(0, num_words, 10)
    )


def reference_tokenize(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs."""
    return documents(spark, enumerate(texts))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, DOCUMENT_SCHEMA, rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents that cover edge cases.

    Includes unusual and very long texts, duplicate rows and IDs, null IDs and conflicting columns.
    """
    rows = [
        (i, text, "xx" if i % 2 else None, None)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (20, prose(20, 200_000), "yy", "big"),
        *[(21, prose(21, 80), "xx", "big")] * 3,
    ]
    rows += [(22, prose(22, 80), "yy", "big"), (22, prose(23, 80), "yy", "big")]
    rows += [(None, prose(24, 80), "xx", None), (None, None, None, None)]
    return with_conflicting_columns(documents(spark, rows))


def collect_by_doc_id(df: DataFrame) -> dict[int, Row]:
    return {row.doc_id: row for row in df.collect()}


def assert_matches_sql(result: DataFrame, name: str, **tables: DataFrame) -> None:
    """Assert that ``result`` matches the named reference query run in DuckDB on ``tables``."""
    with duckdb.connect() as connection:
        for table_name, df in tables.items():
            connection.register(table_name, df.toArrow())
        reference = connection.sql(read_reference_sql(queries, name))
        expected = to_multiset(reference.fetchall())
        actual = to_multiset(result, *reference.columns)
    missing = list(expected - actual)
    unexpected = list(actual - expected)
    assert (
        not missing and not unexpected
    ), f"missing {missing[:3]}, surplus {unexpected[:3]}"
