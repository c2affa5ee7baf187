"""Read and write CSV and JSON posting files in landing directories.

Both formats round-trip values exactly: nulls stay distinct from empty strings, and line breaks,
quotes, backslashes and surrounding whitespace are preserved. Corrupt records are quarantined
instead of being partially loaded.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelake import schemas
from hirelake.runtime import union_all, write_table
from hirelake.sources import filesystem

_TIME_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Quotes are doubled and backslashes are literal. An empty field is null; "" is an empty string.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {"csv": CSV_DIALECT | _TIME_FORMAT, "json": _TIME_FORMAT}


def write_landing_files(postings: DataFrame, path: str, file_format: str) -> None:
    """Append postings to a landing directory in the format expected by `read_landing_files`."""
    writer = postings.selectExpr(*schemas.RAW_POSTINGS.names).write.mode("append")
    writer.format(file_format).options(**_WRITE_OPTIONS[file_format]).save(path)


def read_landing_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    data_schema: StructType = schemas.RAW_POSTINGS,
) -> DataFrame:
    """Read all records at ``path`` with their ``file_name``, setting ``raw_text`` on corrupt ones.

    Multiline CSV files are not splittable, so deliver many files to get parallel reads.
    """
    schema = schemas.extend_schema(data_schema, raw_text=schemas.TEXT)
    reader = spark.read.schema(schema).options(
        mode="PERMISSIVE", columnNameOfCorruptRecord="raw_text"
    )
    if file_format == "csv":
        # By default "" is also parsed as null. A random nullValue that matches no data avoids this.
        reader = reader.options(
            **CSV_DIALECT, multiLine="true", nullValue=uuid.uuid4().hex
        )
        # Fail on a header mismatch instead of reading fields into the wrong columns.
        reader = reader.option("enforceSchema", "false")
    elif file_format != "json":
        raise ValueError(f"landing files are csv or json, not {file_format}")
    return (
        reader.format(file_format)
        .load(path)
        .select(
            F.lit(file_format).alias("file_format"),
            "*",
            F.col("_metadata.file_path").alias("file_name"),
        )
    )


@dataclass(frozen=True)
class IngestResult:
    """The stored postings and the quarantined records."""

    postings: DataFrame
    damaged: DataFrame


def ingest(
    spark: SparkSession, landing_dirs: Mapping[str, str], table: str, output_dir: str
) -> IngestResult:
    """Load valid records from landing directories, keyed by file format, into a new catalog table.

    Table data and quarantined records are written under ``output_dir`` in one pass over the input.
    """
    df = union_all(
        read_landing_files(spark, path, fmt) for fmt, path in landing_dirs.items()
    )
    parse_status = F.when(F.isnull("raw_text"), "good").otherwise("damaged")
    written_df = write_table(
        df.withColumn("verdict", parse_status), f"{output_dir}/{table}", ["verdict"]
    )
    valid_path = f"{output_dir}/{table}/verdict=good"
    valid_df = df.drop("file_name", "raw_text")
    filesystem.make_folder(spark, valid_path)
    spark.catalog.createTable(table, valid_path, "parquet", valid_df.schema)
    corrupt_df = written_df.where("verdict = 'damaged'").select(
        "file_format", "file_name", "raw_text"
    )
    return IngestResult(spark.table(table), corrupt_df)
