"""Training data preparation: labelling postings with service replies and vectorising arrays."""

from datetime import date

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.replies import deduplicate_replies
from hirelake.runtime import repartition_small_input

HOLDOUT_START_DATE = date(2024, 6, 1)


def build_labelled_texts(
    postings_df: DataFrame,
    replies_df: DataFrame,
    reply_column: str,
    held_out_from: date,
) -> DataFrame:
    """Return each posting's ``text`` with ``reply_column`` from its reply, or null if it has none.

    Postings received on or after ``held_out_from`` are flagged ``held_out``. A time-based split
    evaluates the model as it is used: on postings that arrive after training.
    """
    texts_df = postings_df.select(
        "ingest_seq",
        F.col("job_description").alias("text"),
        (F.col("received_at").cast("date") >= held_out_from).alias("held_out"),
    )
    labels_df = deduplicate_replies(replies_df.select("ingest_seq", reply_column))
    return repartition_small_input(texts_df, "ingest_seq").join(
        labels_df, "ingest_seq", "left"
    )


def build_binary_vectorizer(
    examples_df: DataFrame, column: str
) -> CountVectorizerModel:
    """Build a vectoriser that multi-hot encodes the string array ``column`` as ``features``."""
    distinct_rows = examples_df.select(F.explode(column)).distinct().collect()
    vocabulary = sorted(term for (term,) in distinct_rows) or [""]
    return CountVectorizerModel.from_vocabulary(
        vocabulary, column, "features", binary=True
    )
