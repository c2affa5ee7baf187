"""Quality filtering: per-document metrics and per-host boilerplate removal.

A line that appears in many documents from one host is boilerplate, such as a menu, footer or
template. It is removed, and documents that lose too much text as a result are rejected. Only
built-in Spark functions are used, and lines are shuffled only as hashes.

Line comparison ignores case, whitespace and numeric values. Identical texts count as one document,
so duplicates do not turn each other's lines into boilerplate. Null hosts are treated as one host.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.values import evaluate_once, bind_value
from hirelake.llm.corpus import (
    WORD_PATTERN,
    row_key,
    sanitize_text,
    split_on_whitespace,
)
from hirelake.llm.joins import salted_join
from hirelake.runtime import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds and the name of the ``host`` column.

    A text fails the base checks if it has fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of its words are in repeated windows. A line is boilerplate if it appears
    in more than ``max_line_documents`` of a host's documents and in more than ``max_line_share`` of
    them. The share threshold is capped at ``line_share_ceiling`` documents so that templates on
    large hosts are still detected. A document is rejected if boilerplate makes up more than
    ``max_removed_share`` of its words.
    """

    host: str = "source"
    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 3
    max_line_share: float = 0.01
    max_removed_share: float = 0.5
    line_share_ceiling: int = 5


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the quality metrics and the ``kept`` flag for every row of (doc_id, text, host).

    A null or empty text has no words and fails. Null ids and duplicate rows pass through, other
    columns are ignored, and empty input returns no rows.
    """
    return _apply_quality_rules(documents, rules).select(
        "row.doc_id",
        *"n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split(),
        *"n_removed_lines n_removed_words".split(),
    )


def clean_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows `assess_quality` keeps, with all columns and boilerplate lines removed."""
    lines = F.split("document.text", "\n")
    content_lines = F.filter(lines, lambda _, i: ~F.array_contains("removed", i))
    text = F.when(F.isnull("removed"), F.col("document.text")).otherwise(
        F.array_join(content_lines, "\n")
    )
    valid_df = _apply_quality_rules(documents, rules).where("kept")
    return valid_df.select(F.inline(F.array(F.col("document").withField("text", text))))


def _apply_quality_rules(documents: DataFrame, rules: QualityRules) -> DataFrame:
    texts = documents.select(
        row_key(),
        F.xxhash64(rules.host).alias("host"),
        sanitize_text(),
        F.struct("*").alias("document"),
    )
    lines = materialize(_explode_hashed_lines(texts))
    boilerplate = materialize(_find_recurring_lines(lines, rules))
    removals = (
        salted_join(lines, boilerplate, ["host", "line"], "row", "left_semi")
        .distinct()
        .groupBy("row", "host")
        .agg(
            F.collect_list("number").alias("removed"),
            F.count("*").alias("n_removed_lines"),
            F.sum("words").alias("n_removed_words"),
        )
    )
    metrics_df = _with_quality_metrics(texts).join(removals, ["row", "host"], "left")
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    has_excess_boilerplate = (
        F.col("n_removed_words") > rules.max_removed_share * n_words
    )
    return (
        metrics_df.fillna(0, ["n_removed_lines", "n_removed_words"])
        .withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
        .withColumn("kept", ~F.col("base_failed") & ~has_excess_boilerplate)
    )


def _explode_hashed_lines(texts: DataFrame) -> DataFrame:
    """Return (row, host, number, line, words) for each non-blank line; ``line`` is a hash."""

    def summarize_line(words: Column) -> Column:
        return F.struct(F.xxhash64(words).alias("line"), F.size(words).alias("words"))

    normalized = F.regexp_replace(F.lower("text"), "[0-9]+", "0")
    lines = F.transform(
        F.split(normalized, "\n"),
        lambda line: bind_value(split_on_whitespace(line), summarize_line),
    )
    exploded = texts.select(
        "row", "host", F.posexplode(lines).alias("number", "described")
    )
    return exploded.select("row", "host", "number", "described.*").where("words > 0")


def _find_recurring_lines(lines: DataFrame, rules: QualityRules) -> DataFrame:
    n_documents = F.count_distinct("row.checksum")
    line_counts = lines.groupBy("host", "line").agg(n_documents.alias("documents"))
    line_counts = line_counts.where(F.col("documents") > rules.max_line_documents)
    threshold = F.least(
        n_documents * rules.max_line_share, F.lit(rules.line_share_ceiling)
    )
    host_thresholds = lines.groupBy("host").agg(threshold.alias("allowed"))
    joined = salted_join(line_counts, host_thresholds, ["host"], "line")
    return joined.where("documents > allowed").select("host", "line")


def _with_quality_metrics(texts: DataFrame) -> DataFrame:
    """Add the metric columns. Each expensive array gets its own column so it is evaluated once."""
    words = F.col("words")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": bind_value(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": _count_repeated_words(words, F.col("tickets")),
    }
    metrics_struct = F.struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )
    return (
        texts.withColumn("words", evaluate_once(split_on_whitespace(F.col("text"))))
        .withColumn(
            "tickets", evaluate_once(F.sort_array(_build_window_sort_keys(words)))
        )
        .select(*texts.columns, F.inline(F.array(metrics_struct)))
    )


def _get_window_words(words: Column, start: Column) -> list[Column]:
    return [words[start + offset] for offset in range(WINDOW_WORDS)]


def _build_window_sort_keys(words: Column) -> Column:
    """Encode each window as a long for fast sorting: 32 hash bits, then its start index."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0)))
    return F.transform(
        starts,
        lambda _, i: F.shiftleft(F.xxhash64(*_get_window_words(words, i)), 32) + i,
    )


def _filter_duplicate_keys(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries of a sorted array whose key occurs more than once."""

    def is_duplicate(entry: Column, i: Column) -> Column:
        return key(entry).isin(
            key(F.get(sorted_array, i - 1)), key(F.get(sorted_array, i + 1))
        )

    return F.filter(sorted_array, is_duplicate)


def _count_repeated_words(words: Column, sort_keys: Column) -> Column:
    """Count the words covered by repeated windows. Hash matches are verified on the full text."""

    def decode_window(sort_key: Column) -> Column:
        start = sort_key.bitwiseAND(2**32 - 1).cast("int")
        window = F.concat_ws(" ", *_get_window_words(words, start))
        return F.struct(window.alias("window"), start.alias("start"))

    candidates = _filter_duplicate_keys(
        sort_keys, lambda sort_key: F.shiftright(sort_key, 32)
    )
    starts = bind_value(
        F.sort_array(F.transform(candidates, decode_window)),
        lambda windows: _filter_duplicate_keys(
            windows, lambda entry: entry.window
        ).start,
    )
    positions = F.transform(
        starts, lambda start: F.sequence(start, start + WINDOW_WORDS - 1)
    )
    return F.size(F.array_distinct(F.flatten(positions)))
