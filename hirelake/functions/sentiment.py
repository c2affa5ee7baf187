"""Conversion of class confidences to the sentiment score and label stored in the warehouse."""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake import schemas

LABELS = ("Positive", "Neutral", "Negative")

# Scores between the two thresholds, inclusive, are neutral.
NEGATIVE_THRESHOLD = "0.4"
POSITIVE_THRESHOLD = "0.6"


class ScoreMode(Enum):
    """How the stored sentiment score is computed.

    ``CONFIDENCE``, the warehouse convention, is the highest class confidence. It measures certainty
    regardless of class, so a clearly negative text is labelled Positive. ``POLARITY`` ranges from
    0 (negative) to 1 (positive), so its labels reflect the actual sentiment.
    """

    CONFIDENCE = "confidence"
    POLARITY = "polarity"


def compute_sentiment_score(
    confidences: Column, mode: ScoreMode = ScoreMode.CONFIDENCE
) -> Column:
    """Score a struct of ``positive``, ``neutral`` and ``negative``, to four decimal places."""
    positive, neutral, negative = (confidences[label.lower()] for label in LABELS)
    if mode is ScoreMode.POLARITY:
        return (positive + neutral / 2).try_cast(schemas.SCORE)
    return F.greatest(positive, neutral, negative).try_cast(schemas.SCORE)


def score_to_label(score: Column) -> Column:
    """Map a score, rounded to four decimals, to Negative, Neutral or Positive; null stays null."""
    score = score.try_cast(schemas.SCORE)
    return (
        F.when(score < F.lit(NEGATIVE_THRESHOLD).cast(schemas.SCORE), "Negative")
        .when(score > F.lit(POSITIVE_THRESHOLD).cast(schemas.SCORE), "Positive")
        .when(score.isNotNull(), "Neutral")
    )


def capitalize_label(label: Column | str) -> Column:
    """Uppercase the first character of a label and lowercase the rest."""
    return F.concat(
        F.upper(F.substring(label, 1, 1)), F.lower(F.substr(label, F.lit(2)))
    )
