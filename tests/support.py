"""Helpers for building test data, comparing results and inspecting query plans."""

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from datetime import date, datetime
from importlib import resources
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirelake import schemas
from hirelake.sources.tables import table_path
from hirelake.warehouse import Warehouse

INPUT_TABLES = schemas.FEED_SCHEMAS | schemas.STAR_SCHEMAS


def _to_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from dicts or tuples, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def make_warehouse(spark: SparkSession, **tables: Iterable[dict | tuple]) -> Warehouse:
    """Create a warehouse from the given rows; unspecified tables are empty."""
    dfs = {
        name: make_df(spark, schemas.WAREHOUSE_SCHEMAS[name], rows)
        for name, rows in tables.items()
    }
    return Warehouse.of(spark, **dfs)


def write_data_folder(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write the input tables as Parquet and return the directory; unspecified tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def posting(ingest_seq: int, **columns) -> dict:
    """Build a valid posting whose ``job_id`` defaults to ``ingest_seq``."""
    return {
        "ingest_seq": ingest_seq,
        "received_at": datetime(2024, 1, 15, 9),
        "job_id": ingest_seq,
        "company_name": "Acme",
        "city": "Oakham",
        "country": "Elbonia",
        "role_name": "Nurse",
        "portal_name": "Board",
        "posting_date": date(2024, 1, 10),
    } | columns


def make_reply(ingest_seq: int, phrases=None, entities=None, **columns) -> dict:
    """Build a text analysis reply from phrases and (name, type, confidence) entity tuples."""
    entity_fields = ("entity", "type", "confidence")
    payloads = {
        "key_phrases_json": phrases and [{"phrase": phrase} for phrase in phrases],
        "entities_json": entities
        and [dict(zip(entity_fields, entity)) for entity in entities],
    }
    json_columns = {
        name: json.dumps(value) for name, value in payloads.items() if value is not None
    }
    defaults = {
        "ingest_seq": ingest_seq,
        "job_id": ingest_seq,
        "replied_at": datetime(2024, 1, 16),
    }
    return defaults | json_columns | columns


def make_postings_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, schemas.RAW_POSTINGS, rows)


def make_replies_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, schemas.TEXT_ANALYSES, rows)


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.9g}")
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def to_multiset(rows: DataFrame | Iterable, *columns: str) -> Counter:
    """Convert rows to an unordered multiset, rounding floats to nine significant digits."""
    if isinstance(rows, DataFrame):
        rows = (rows.selectExpr(*columns) if columns else rows).collect()
    return Counter(map(_normalize_value, rows))


def read_reference_sql(module: ModuleType, name: str) -> str:
    """Read the reference SQL used to cross-check a query from its package's ``sql`` directory."""
    return (
        resources.files(module.__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text("utf-8")
    )


def assert_equals_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a DataFrame matches a DuckDB query's result, on that query's columns only."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        relation = connection.sql(query)
        expected = to_multiset(relation.fetchall())
        actual = to_multiset(df, *relation.columns)
    missing = list(expected - actual)
    unexpected = list(actual - expected)
    assert (
        not missing and not unexpected
    ), f"missing {missing[:3]}, surplus {unexpected[:3]}"


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def sum_scan_metric(df: DataFrame, metric_name: str) -> int:
    """Execute a DataFrame and sum a metric such as ``numFiles`` over its file scans."""
    conf = df.sparkSession.conf
    aqe_key = "spark.sql.adaptive.enabled"
    conf.set(aqe_key, "false")
    try:
        non_adaptive_df = df.select("*")
        non_adaptive_df.collect()
    finally:
        conf.unset(aqe_key)
    scans = non_adaptive_df._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = (scans.apply(i).metrics().get(metric_name) for i in range(scans.size()))
    return sum(metric.get().value() for metric in metrics if metric.isDefined())


def count_shuffled_rows(df: DataFrame, holding: str) -> int:
    """Execute a DataFrame and count rows written by shuffles that include column ``holding``."""

    def iter_shuffle_counts(node) -> Iterator[int]:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            yield from iter_shuffle_counts(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from iter_shuffle_counts(node.plan())
        elif (
            node_type == "ShuffleExchangeExec" and holding in node.schema().fieldNames()
        ):
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for i in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(i))

    df.collect()
    return sum(iter_shuffle_counts(df._jdf.queryExecution().executedPlan()))


def track_write_shuffles(monkeypatch, holding: str) -> list[int]:
    """Return a list that records `count_shuffled_rows` for each subsequent Parquet write."""
    counts = []
    original_write = DataFrameWriter.parquet

    def count_and_write(writer, *args, **kwargs):
        counts.append(count_shuffled_rows(writer._df, holding))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    return counts
