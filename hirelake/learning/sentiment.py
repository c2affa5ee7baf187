"""A sentiment classifier trained on labels from the language service, which it then replaces."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.names import is_blank
from hirelake.functions.sentiment import LABELS
from hirelake.functions.text import LETTERS, words
from hirelake.functions.values import bind_value
from hirelake.operators.sampling import draw_sample
from hirelake.runtime import materialize

MAX_EXAMPLES = 1_000_000
# Critical value for p = 0.001: about 1 in 1,000 terms independent of the label passes by chance.
MIN_CHI_SQUARED = 13.8
REG_PARAM = 0.003
ITERATIONS = 20


def _extract_terms(text: Column | str) -> Column:
    """Return the distinct unigrams and bigrams. Bigrams let the model capture negation."""

    def add_bigrams(unigrams: Column) -> Column:
        bigrams = F.transform(
            unigrams, lambda word, i: F.concat_ws(" ", F.get(unigrams, i - 1), word)
        )
        return F.array_union(unigrams, bigrams)

    return bind_value(words(F.coalesce(text, F.lit("")), LETTERS), add_bigrams)


def _select_informative_terms(labelled_df: DataFrame) -> list[str]:
    """Select the terms significantly associated with the label, using Pearson's chi-squared test."""
    class_counts = dict(labelled_df.groupBy("_class").count().collect())
    chi_squared = F.lit(0.0)
    for label, class_count in sorted(class_counts.items()):
        expected = F.count("*") * (class_count / sum(class_counts.values()))
        chi_squared += (F.count_if(F.col("_class") == label) - expected) ** 2 / expected
    significant_terms_df = (
        labelled_df.select(F.explode("_terms").alias("term"), "_class")
        .groupBy("term")
        .agg(chi_squared.alias("evidence"))
        .where(F.col("evidence") >= MIN_CHI_SQUARED)
    )
    return sorted(row.term for row in significant_terms_df.collect())


@dataclass(frozen=True)
class SentimentModel:
    """Multinomial logistic regression with chi-squared feature selection.

    Most terms in a posting are unrelated to its sentiment. Dropping them keeps the model from
    fitting noise.
    """

    stages: PipelineModel

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        text_column: str,
        label_column: str,
        max_examples: int = MAX_EXAMPLES,
    ) -> SentimentModel:
        """Train on postings labelled Positive, Neutral or Negative.

        At most ``max_examples`` rows are sampled, which bounds the vocabulary size.
        """
        if examples.count() > max_examples:
            examples = draw_sample(examples, max_examples)
        label_index = F.array_position(F.lit(list(LABELS)), F.col(label_column)) - 1
        labelled_df = examples.select(
            _extract_terms(text_column).alias("_terms"), label_index.alias("_class")
        )
        labelled_df = materialize(labelled_df)
        vectorizer = CountVectorizerModel.from_vocabulary(
            _select_informative_terms(labelled_df) or [""],
            "_terms",
            "_features",
            binary=True,
        )
        # Add one empty example per label so the model has all three classes, even if one is unseen.
        prior_df = examples.sparkSession.range(len(LABELS), numPartitions=1).toDF(
            "_class"
        )
        features_df = vectorizer.transform(
            labelled_df.unionByName(prior_df.withColumn("_terms", F.array()))
        )
        regression = LogisticRegression(
            featuresCol="_features",
            labelCol="_class",
            predictionCol="_predicted",
            probabilityCol="_probability",
            rawPredictionCol="_margin",
            family="multinomial",
            regParam=REG_PARAM,
            maxIter=ITERATIONS,
        )
        return cls(PipelineModel([vectorizer, regression.fit(features_df)]))

    @classmethod
    def load(cls, path: str) -> SentimentModel:
        """Load a model written by `save`."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.stages.save(path)

    def with_sentiment(self, df: DataFrame, text_column: str) -> DataFrame:
        """Analyser that adds ``confidence_scores``, ``sentiment_score`` and ``sentiment_label``."""
        scored_df = self.stages.transform(
            df.withColumn("_terms", _extract_terms(text_column))
        )
        probabilities = vector_to_array(F.col("_probability"))
        output_exprs = {
            "confidence_scores": F.struct(
                *(
                    probabilities[i].alias(label.lower())
                    for i, label in enumerate(LABELS)
                )
            ),
            "sentiment_score": F.array_max(probabilities),
            "sentiment_label": F.get(
                F.lit(list(LABELS)), F.col("_predicted").cast("int")
            ),
        }
        has_text = ~is_blank(text_column)
        output_columns = (
            F.when(has_text, value).alias(name) for name, value in output_exprs.items()
        )
        return scored_df.select(*df.columns, *output_columns)
