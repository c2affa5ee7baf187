"""Supervised tagging of text spans, such as key phrases and entities.

The tagger is a decision list (Yarowsky, 1994). Each token has twelve context features built from
the surrounding words and word shapes. Training counts the tags per context in a single
aggregation, and inference assigns each token the tag of its most reliable context. Word-shape
contexts let the tagger generalise to names not seen in training.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.functions.text import find_all_matches
from hirelake.functions.values import long_array_literal, evaluate_once
from hirelake.runtime import materialize, get_shuffle_partitions, write_table

# Matches a word with optional inner punctuation (an address, "R&D") or any single character.
# Tokens keep their leading spaces, so concatenating them reproduces the original text.
TOKEN_PATTERN = r"\G *+(?:[\p{L}\p{N}]++(?:[-.@/:&_'+]++[\p{L}\p{N}]++)*+[+#]*+|[^ ])"

# (word offsets, shape offsets) of each context, relative to the current token.
CONTEXT_TEMPLATES = (
    ((0,), ()),
    ((-1, 0), ()),
    ((0, 1), ()),
    ((-1, 0, 1), ()),
    ((0,), (-1, 0, 1)),
    ((-1,), (0,)),
    ((1,), (-1, 0)),
    ((-2, -1), (0,)),
    ((1, 2), (-1, 0)),
    ((-1, 1), (0,)),
    ((-2,), (-1, 0)),
    ((), (-1, 0, 1)),
)

# Minimum number of occurrences for a context to get a rule, regardless of corpus size.
MIN_SUPPORT = 2
# Maximum number of rules to broadcast. Rules with the highest support are chosen first.
BROADCAST_RULES = 250_000

# Lowercase letters, uppercase letters and digits each share a shape. Other ASCII maps to itself.
_ASCII_SHAPES = [
    ord(
        "a"
        if char.islower()
        else "A" if char.isupper() else "0" if char.isdigit() else char
    )
    for char in map(chr, range(128))
]


def _hash_token(token: Column) -> Column:
    return F.xxhash64(F.lower(F.ltrim(token)))


def _encode_token_shape(token: Column) -> Column:
    """Encode a token's shape: email address, URL, or the class of its first character."""
    first_char = F.substring(F.ltrim(token), 1, 1)
    non_ascii_shape = F.when(first_char == F.lower(first_char), ord("a")).otherwise(
        ord("A")
    )
    char_shape = F.coalesce(
        F.get(long_array_literal(_ASCII_SHAPES), F.ascii(first_char)), non_ascii_shape
    )
    return (
        F.when(token.contains("@"), -1)
        .when(token.contains("://"), -2)
        .otherwise(char_shape)
    )


def _tokenize_texts(texts: DataFrame) -> DataFrame:
    return texts.withColumn(
        "tokens", evaluate_once(find_all_matches("text", TOKEN_PATTERN))
    ).withColumns(
        {
            "words": F.transform("tokens", _hash_token),
            "shapes": F.transform("tokens", _encode_token_shape),
        }
    )


def _build_context_hash_exprs() -> list[str]:
    """Build one SQL expression per template that hashes the context of the token at ``pos``."""

    def build_lookups(column: str, offsets: tuple[int, ...]) -> list[str]:
        return [f"coalesce(get({column}, pos + {offset}), 0)" for offset in offsets]

    return [
        f"xxhash64({i}, {', '.join(build_lookups('words', word_offsets) + build_lookups('shapes', shape_offsets))})"
        for i, (word_offsets, shape_offsets) in enumerate(CONTEXT_TEMPLATES)
    ]


def _with_span_tags(tokenized_df: DataFrame) -> DataFrame:
    """Add ``marks``: the position and BIO tag of every token in every occurrence of a span."""
    tokenized_spans = F.transform(
        "spans",
        lambda span: span.withField(
            "words",
            F.transform(find_all_matches(span["name"], TOKEN_PATTERN), _hash_token),
        ),
    )
    candidate_starts = F.transform(
        "words", lambda word, i: F.when(F.array_contains("opening", word), i)
    )
    tags_sql = """flatten(transform(starts, start -> flatten(transform(
        filter(wanted, span -> slice(words, start + 1, size(span.words)) = span.words),
        span -> transform(span.words, (word, at) ->
            struct(start + at AS pos, concat(IF(at = 0, 'B', 'I'), span.kind) AS tag))))))"""
    return (
        tokenized_df.withColumn("wanted", evaluate_once(tokenized_spans))
        .withColumn(
            "opening",
            evaluate_once(F.expr("transform(wanted, span -> get(span.words, 0))")),
        )
        .withColumn("starts", F.array_compact(candidate_starts))
        .withColumn("marks", evaluate_once(F.expr(tags_sql)))
    )


@dataclass(frozen=True)
class SpanTagger:
    """A tagger whose ``rules`` map ``context`` to ``tag``, ``confidence`` and ``reliability``.

    Tags use the BIO scheme: ``O`` outside a span, otherwise ``B`` (beginning) or ``I`` (inside)
    followed by the span's kind.
    """

    rules: DataFrame

    @classmethod
    def train(cls, examples: DataFrame, path: str) -> SpanTagger:
        """Train on ``text`` and its ``spans`` array (name, kind), and save the rules to ``path``."""
        tag_counts_df = (
            _with_span_tags(_tokenize_texts(examples))
            .selectExpr(
                "words", "shapes", "marks.pos AS marked", "marks.tag AS tags", "tokens"
            )
            .selectExpr("*", "posexplode(tokens)")
            .selectExpr(
                "coalesce(get(tags, int(array_position(marked, pos)) - 1), 'O') AS tag",
                f"array({', '.join(_build_context_hash_exprs())}) AS contexts",
            )
            .select("tag", F.explode_outer("contexts").alias("context"))
            .groupBy("context", "tag")
            .count()
        )
        rules_df = (
            tag_counts_df.groupBy("context")
            .agg(
                F.max(F.struct("count", "tag")).alias("best"),
                F.sum("count").alias("support"),
            )
            .where(F.col("support") >= MIN_SUPPORT)
            .selectExpr(
                "context",
                "best.tag",
                "best.count / support AS confidence",
                "best.count / (support + 2) AS reliability",
            )
        )
        return cls(write_table(rules_df, path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SpanTagger:
        """Load a tagger saved by `train`."""
        return cls(spark.read.parquet(path))

    def find(self, texts: DataFrame) -> DataFrame:
        """Return the distinct spans (``name``, ``kind``) in ``text`` for each ``ingest_seq``."""
        tagged_df = self._tagged(texts)
        token_window = Window.partitionBy("ingest_seq").orderBy("pos")
        follows_gap = F.lag("pos", 1, -2).over(token_window) < F.col("pos") - 1
        is_span_start = F.col("tag").startswith("B") | follows_gap
        span_text = F.array_join(
            F.sort_array(F.collect_list(F.struct("pos", "token")))["token"], ""
        )
        return (
            tagged_df.where("tag != 'O'")
            .withColumn("span", F.sum(is_span_start.cast("int")).over(token_window))
            .groupBy("ingest_seq", "span")
            .agg(
                F.lower(F.ltrim(span_text)).alias("name"),
                F.expr("substr(min_by(tag, pos), 2) AS kind"),
                F.avg("confidence").alias("confidence"),
            )
            .where(F.length("name") <= schemas.MAX_NAME_LENGTH)
            .groupBy("ingest_seq", "name", "kind")
            .agg(F.max("confidence").alias("confidence"))
        )

    def _tagged(self, texts: DataFrame) -> DataFrame:
        """Return the most reliable rule per token, omitting tokens known to be outside any span.

        Common rules are applied with broadcast joins. A context is shuffled for the join with the
        rare rules only if it has no common rule and a rare rule could rank higher. Only rare rules
        that outrank the common match are shuffled back. The result is the same as joining all rules.
        """
        common_rules_df, rare_rules_df, max_rare_reliability = self._by_support()
        context_exprs = {
            f"context_{i}": sql for i, sql in enumerate(_build_context_hash_exprs())
        }
        tokens_df = (
            _tokenize_texts(
                texts.repartition(
                    get_shuffle_partitions(texts.sparkSession), "ingest_seq"
                )
            )
            .selectExpr("*", "posexplode(tokens) AS (pos, token)")
            .selectExpr("ingest_seq", "pos", "token", *context_exprs.values())
            .toDF("ingest_seq", "pos", "token", *context_exprs)
        )
        for name in context_exprs:
            tokens_df = tokens_df.join(
                F.broadcast(common_rules_df.toDF(name, f"rule_of_{name}")), name, "left"
            )
        tokens_df = tokens_df.withColumn(
            "rule", F.greatest(*(f"rule_of_{name}" for name in context_exprs))
        )
        rare_may_outrank = f"coalesce(rule.reliability, 0) <= {max_rare_reliability!r}D"
        unmatched_contexts = ", ".join(
            f"IF(rule_of_{name} IS NULL, {name}, NULL)" for name in context_exprs
        )
        has_unmatched = " OR ".join(f"rule_of_{name} IS NULL" for name in context_exprs)
        pending_expr = f"IF({rare_may_outrank} AND ({has_unmatched}), array({unmatched_contexts}), NULL) AS untried"
        candidate_columns = ["ingest_seq", "pos", "token", "rule"]
        tokens_df = materialize(
            tokens_df.selectExpr(*candidate_columns, pending_expr).where(
                "rule.tag != 'O' OR untried IS NOT NULL"
            )
        )
        threshold_expr = "coalesce(rule.reliability, 0) AS to_beat"
        lookups_df = tokens_df.selectExpr(
            "*", threshold_expr, "explode(untried) AS context"
        ).drop("rule")
        # At equal reliability the rarer rule has the higher confidence, so it wins the tie-break.
        rare_matches_df = lookups_df.join(rare_rules_df, "context").where(
            "rule.reliability >= to_beat"
        )
        return (
            tokens_df.where("rule.tag != 'O'")
            .select(candidate_columns)
            .union(rare_matches_df.select(candidate_columns))
            .repartition(get_shuffle_partitions(texts.sparkSession), "ingest_seq")
            .groupBy("ingest_seq", "pos", "token")
            .agg(F.max("rule").alias("best"))
            .select("ingest_seq", "pos", "token", "best.*")
        )

    def _by_support(self) -> tuple[DataFrame, DataFrame, float]:
        """Return the common and rare (context, rule) rows, and the maximum rare-rule reliability."""
        # Log-scale buckets, four per doubling of support, so there are few to collect.
        support_bucket = F.expr("floor(-4 * log2(1 - reliability / confidence))")
        bucket_stats = (
            self.rules.groupBy(support_bucket)
            .agg(F.count("*"), F.max("reliability"))
            .collect()
        )
        remaining_capacity = BROADCAST_RULES
        max_rare_bucket = -1
        max_rare_reliability = -1.0
        for bucket, count, reliability in sorted(bucket_stats, reverse=True):
            remaining_capacity -= count
            if remaining_capacity < 0:
                max_rare_bucket = max(max_rare_bucket, bucket)
                max_rare_reliability = max(max_rare_reliability, reliability)
        rule = F.struct("reliability", "confidence", "tag").alias("rule")
        common_rules_df = self.rules.where(support_bucket > max_rare_bucket).select(
            "context", rule
        )
        rare_rules_df = self.rules.where(support_bucket <= max_rare_bucket).select(
            "context", rule
        )
        return common_rules_df, rare_rules_df, max_rare_reliability

    def with_key_phrases(self, df: DataFrame, text_column: str) -> DataFrame:
        """Analyser that adds the spans found in a text column as ``key_phrases``."""
        return self._with_spans(df, text_column, F.col("name"), "key_phrases")

    def with_entities(self, df: DataFrame, text_column: str) -> DataFrame:
        """Analyser that adds the spans found in a text column as ``entities``."""
        entity = F.expr("struct(name AS entity_name, kind AS entity_type, confidence)")
        return self._with_spans(df, text_column, entity, "entities")

    def _with_spans(
        self, df: DataFrame, text_column: str, element: Column, name: str
    ) -> DataFrame:
        spans_df = self.find(df.select("ingest_seq", F.col(text_column).alias("text")))
        span_arrays_df = spans_df.groupBy("ingest_seq").agg(
            F.sort_array(F.collect_list(element)).alias(name)
        )
        return df.join(span_arrays_df, "ingest_seq", "left").withColumn(
            name, F.coalesce(name, F.array())
        )


def evaluate_spans(found: DataFrame, examples: DataFrame) -> DataFrame:
    """Return one row with the precision, recall and F1 of ``found`` against the true ``spans``."""
    ground_truth_df = examples.selectExpr(
        "ingest_seq", "inline(spans)", "true AS is_true"
    )
    predictions_df = found.join(examples, "ingest_seq", "left_semi")
    return (
        predictions_df.join(ground_truth_df, ["ingest_seq", "name", "kind"], "full")
        .selectExpr(
            "count(confidence, is_true) AS hits",
            "count(confidence) AS offered",
            "count(is_true) AS wanted",
        )
        .selectExpr(
            "try_divide(hits, offered) AS precision",
            "try_divide(hits, wanted) AS recall",
            "try_divide(2 * hits, offered + wanted) AS f1",
        )
    )
