"""Lexicon-based sentiment analysis, a local substitute for a hosted sentiment model."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.names import is_blank
from hirelake.functions.text import LETTERS, words

# Pseudo-count for the neutral class, normalized together with the positive and negative counts.
NEUTRAL_WEIGHT = 0.5


@dataclass(frozen=True)
class Lexicon:
    """Positive and negative words, plus negators that flip the polarity of the next word."""

    positive: Collection[str]
    negative: Collection[str]
    negators: Collection[str] = ()


BASIC_LEXICON = Lexicon(
    positive="great supportive generous friendly rewarding flexible inspiring calm".split(),
    negative="poor stressful exhausting unpaid chaotic harsh tedious cramped".split(),
)

WORKPLACE_LEXICON = Lexicon(
    positive=[
        *BASIC_LEXICON.positive,
        *"""amazing attractive cheerful collaborative encouraging enjoyable excellent exciting
        fantastic fulfilling fun good happy inclusive outstanding pleasant relaxed respectful
        thriving vibrant welcoming wonderful""".split(),
    ],
    negative=[
        *BASIC_LEXICON.negative,
        *"""awful bad boring dangerous dreary dull frustrating gloomy gruelling hectic hostile
        monotonous overworked terrible thankless toxic underpaid unpleasant""".split(),
    ],
    negators="hardly never no not rarely seldom".split(),
)


def _is_in_word_list(word: Column, word_list: Collection[str]) -> Column:
    return word.isin([entry.lower() for entry in word_list])


def with_sentiment(
    frame: DataFrame, text_column: str, lexicon: Lexicon = BASIC_LEXICON
) -> DataFrame:
    """Add ``confidence_scores``, ``sentiment_score`` (their maximum) and ``sentiment_label``.

    The scores are the positive word count, negative word count and neutral weight, normalized to
    sum to 1. The larger count determines the label, and ties are neutral. Blank text yields nulls.
    """

    def get_polarity(word: Column, position: Column) -> Column:
        polarity = F.when(_is_in_word_list(word, lexicon.positive), 1).when(
            _is_in_word_list(word, lexicon.negative), -1
        )
        if not lexicon.negators:
            return polarity
        is_negated = _is_in_word_list(F.get("_words", position - 1), lexicon.negators)
        return polarity * F.when(is_negated, -1).otherwise(1)

    def count_polarity(polarity: int) -> Column:
        return F.size("_tones") - F.size(F.array_remove("_tones", polarity))

    positive_count = F.col("_positive")
    negative_count = F.col("_negative")
    total = positive_count + negative_count + NEUTRAL_WEIGHT
    sentiment_columns = {
        "confidence_scores": F.struct(
            (positive_count / total).alias("positive"),
            (NEUTRAL_WEIGHT / total).alias("neutral"),
            (negative_count / total).alias("negative"),
        ),
        "sentiment_score": F.greatest(
            positive_count, negative_count, F.lit(NEUTRAL_WEIGHT)
        )
        / total,
        "sentiment_label": F.when(positive_count > negative_count, "Positive")
        .when(negative_count > positive_count, "Negative")
        .otherwise("Neutral"),
    }
    has_text = ~is_blank(text_column)
    return (
        frame.withColumn("_words", words(text_column, LETTERS))
        .withColumn("_tones", F.array_compact(F.transform("_words", get_polarity)))
        .withColumns({"_positive": count_polarity(1), "_negative": count_polarity(-1)})
        .withColumns(
            {name: F.when(has_text, value) for name, value in sentiment_columns.items()}
        )
        .drop("_words", "_tones", "_positive", "_negative")
    )
