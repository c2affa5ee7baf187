"""Read user-supplied postings with arbitrary column names from CSV, Parquet or a catalog table."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.operators.ordering import number_rows
from hirelake.runtime import materialize_compressed
from hirelake.sources import filesystem
from hirelake.sources.files import CSV_DIALECT, read_landing_files

# Size of the ingest_seq range reserved for each file.
SEQ_RANGE_PER_FILE = 1 << 33


class Source(NamedTuple):
    """Parsed ``postings`` and, for CSV, corrupt records in ``damaged`` as (file_name, raw_text)."""

    postings: DataFrame
    damaged: DataFrame | None = None


def read_source(spark: SparkSession, source: str) -> Source:
    """Read postings from a CSV or Parquet file or directory, or from a catalog table.

    Source column names are preserved. Files without ``ingest_seq`` get one ordered by file name and
    then row position, regardless of file size. CSV records with the wrong number of fields are
    quarantined. Raises ``FileNotFoundError`` for a missing source, ``ValueError`` for an empty one.
    """
    is_path = filesystem.exists(spark, source)
    if is_path and (
        source.rstrip("/").endswith(".csv") or _contains_csv(spark, source)
    ):
        result = _read_csv(spark, source)
    elif is_path:
        result = Source(_read_parquet(spark, source))
    elif "/" not in source and spark.catalog.tableExists(source):
        result = Source(spark.table(source))
    else:
        raise FileNotFoundError(f"no path or table named {source}")
    if all(df is None or df.isEmpty() for df in result):
        raise ValueError(f"{source} holds no postings")
    return result


def _contains_csv(spark: SparkSession, directory: str) -> bool:
    return bool(filesystem.matching(spark, f"{directory.rstrip('/')}/*.csv*"))


def _read_csv(spark: SparkSession, path: str) -> Source:
    column_names = spark.read.options(**CSV_DIALECT, multiLine=True).csv(path).columns
    schema = schemas.make_schema(**dict.fromkeys(column_names, schemas.TEXT))
    # Each file is read sequentially by a single task, so the generated IDs follow its row order.
    df = read_landing_files(spark, path, "csv", schema).drop("file_format")
    indexed_df = df.withColumn("file_position", F.monotonically_increasing_id())
    df = materialize_compressed(indexed_df)
    postings = _add_ingest_seq(df.where("raw_text IS NULL").drop("raw_text"))
    return Source(
        postings, df.where("raw_text IS NOT NULL").select("file_name", "raw_text")
    )


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path).withColumn("file_name", F.col("_metadata.file_path"))
    return _add_ingest_seq(df.withColumn("file_position", F.col("_metadata.row_index")))


def _add_ingest_seq(df: DataFrame) -> DataFrame:
    """Derive ``ingest_seq`` from ``file_name`` and ``file_position`` unless it already exists."""
    if "ingest_seq" not in map(str.lower, df.columns):
        files_df = df.groupBy("file_name").agg(F.min("file_position").alias("first"))
        offsets_df = number_rows(files_df, ["file_name"], "number").selectExpr(
            "file_name", f"number * {SEQ_RANGE_PER_FILE} - first AS file_start"
        )
        ingest_seq = F.col("file_start") + F.col("file_position")
        df = df.join(offsets_df, "file_name").withColumn("ingest_seq", ingest_seq)
    return df.drop("file_name", "file_position", "file_start")
