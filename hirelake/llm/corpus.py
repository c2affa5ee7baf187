"""Corpus table access and column expressions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.runtime import materialize
from hirelake.sources.tables import table_path

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_LABELS = 256


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(column, F.lit(""))).alias(column)


def doc_id_as_long() -> Column:
    """Cast the document id to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def row_key() -> Column:
    """Build a composite key that handles null or non-unique ids. Duplicate rows share a key."""
    return F.struct(doc_id_as_long(), F.xxhash64("text").alias("checksum")).alias("row")


def split_on_whitespace(text: Column) -> Column:
    """Split text into non-empty tokens on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` assigns a document to ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_texts(
    labelled_df: DataFrame, samples_per_label: int
) -> tuple[DataFrame, dict]:
    """Return a stratified sample of (row, text, label) and the row count per non-null label.

    Sampling uses `sample_keys_per_label` and is deterministic. It runs on row keys so that only
    sampled texts are shuffled. Duplicate rows count once. Raises ``ValueError`` if there are more
    than ``MAX_LABELS`` labels.
    """
    rows_df = labelled_df.where("label IS NOT NULL").select(
        row_key(), sanitize_text(), "label"
    )
    keys_df = materialize(rows_df.select("row", "label").distinct())
    sampled_keys_df, label_counts = sample_keys_per_label(keys_df, samples_per_label)
    sample_df = rows_df.join(
        F.broadcast(sampled_keys_df), ["row", "label"], "left_semi"
    )
    return sample_df.dropDuplicates(["row", "label"]), label_counts


def sample_keys_per_label(
    keys_df: DataFrame, samples_per_label: int
) -> tuple[DataFrame, dict]:
    """Return about ``samples_per_label`` of the distinct rows per ``label``, and the label counts.

    The total sample size never exceeds ``samples_per_label`` times the number of labels.
    """
    label_counts_df = keys_df.groupBy("label").count()
    label_counts = dict(sorted(label_counts_df.limit(MAX_LABELS + 1).collect()))
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"a classifier takes at most {MAX_LABELS} labels")
    uniform_hash = (
        F.pmod(F.xxhash64(F.lit("sample"), *keys_df.columns), F.lit(2**52)) / 2**52
    )
    # Scaling the hash by the label count approximates the row's rank in a random order of its label.
    ranked_df = keys_df.join(F.broadcast(label_counts_df), "label").withColumn(
        "place", uniform_hash * F.col("count")
    )
    candidates_df = ranked_df.where(
        F.col("place") < 2 * samples_per_label + 50
    ).orderBy("place", *keys_df.columns)
    sample_size = sum(min(count, samples_per_label) for count in label_counts.values())
    return candidates_df.limit(sample_size).select(*keys_df.columns), label_counts
