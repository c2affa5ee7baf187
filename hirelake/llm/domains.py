"""Soft domain classification of documents with naive Bayes, using built-in Spark functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.corpus import sample_labelled_texts, row_key, split_on_whitespace
from hirelake.runtime import materialize

EXAMPLES_PER_DOMAIN = 2_000
# Number of feature hashing buckets, which bounds the size of the broadcast weights table.
NUM_FEATURES = 1 << 16


def _hash_feature_index(word_column: str) -> Column:
    return F.when(
        F.isnotnull(word_column), F.pmod(F.xxhash64(word_column), F.lit(NUM_FEATURES))
    ).alias("slot")


@dataclass(frozen=True)
class DomainClassifier:
    """A classifier whose ``weights`` hold each feature's log probability in each of ``domains``."""

    domains: list
    weights: DataFrame

    @classmethod
    def train(
        cls,
        labelled_df: DataFrame,
        domain_column: str,
        examples_per_domain: int = EXAMPLES_PER_DOMAIN,
    ) -> "DomainClassifier":
        """Train on a stratified sample of about ``examples_per_domain`` full texts per domain."""
        labelled_df = labelled_df.select(
            "doc_id", "text", F.col(domain_column).alias("label")
        )
        examples, label_counts = sample_labelled_texts(labelled_df, examples_per_domain)
        words_df = examples.select(
            "label", F.explode(split_on_whitespace(F.col("text"))).alias("word")
        )
        smoothed_counts = [
            F.count_if(F.col("label") == label) + 0.5 for label in label_counts
        ]
        counts = F.array(*smoothed_counts).cast("array<double>").alias("counts")
        counts = materialize(words_df.groupBy(_hash_feature_index("word")).agg(counts))
        count_columns = [F.col("counts")[i] for i in range(len(label_counts))]
        totals = counts.agg(F.count("*"), *map(F.sum, count_columns)).first()[1:]
        weights = F.array(
            *(
                F.log(count / F.lit(total))
                for count, total in zip(count_columns, totals)
            )
        )
        return cls(list(label_counts), counts.select("slot", weights.alias("weights")))

    def memberships(self, documents: DataFrame) -> DataFrame:
        """Return (row, repeats, n_tokens, posteriors) for each distinct (doc_id, text).

        Tokens are whitespace-delimited words. Posteriors are in ``domains`` order and sum to 1.
        They are uniform for a text with no known words. Word weights are aggregated map-side,
        before the shuffle.
        """
        words_df = documents.select(row_key(), "text").select(
            "row.*",
            F.posexplode_outer(split_on_whitespace(F.col("text"))).alias(
                "place", "word"
            ),
        )
        weighted_df = words_df.withColumn("slot", _hash_feature_index("word")).join(
            F.broadcast(self.weights), "slot", "left"
        )
        log_likelihoods = [F.sum(F.col("weights")[i]) for i in range(len(self.domains))]
        totals_df = weighted_df.groupBy("doc_id", "checksum").agg(
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("repeats"),
            F.coalesce(F.max("place") + 1, F.lit(0)).cast("long").alias("n_tokens"),
            F.array(*log_likelihoods).cast("array<double>").alias("sums"),
        )
        # Naive Bayes treats correlated words as independent, which makes it overconfident. Dividing
        # by sqrt(n_tokens) lets a mixed-domain text keep some probability in each of its domains.
        scaled_scores_sql = "transform(sums, s -> coalesce(s, 0) / repeats / sqrt(greatest(n_tokens, 1)))"
        return (
            totals_df.withColumn("evidence", F.expr(scaled_scores_sql))
            .withColumn(
                "odds", F.expr("transform(evidence, e -> exp(e - array_max(evidence)))")
            )
            .selectExpr(
                "struct(doc_id, checksum) AS row",
                "repeats",
                "n_tokens",
                "transform(odds, o -> o / aggregate(odds, 0D, (a, b) -> a + b)) AS posteriors",
            )
        )
