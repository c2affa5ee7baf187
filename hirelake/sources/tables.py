"""Read feed and star schema tables using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from hirelake import schemas

TABLE_SCHEMAS = {**schemas.FEED_SCHEMAS, **schemas.WAREHOUSE_SCHEMAS}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a feed or warehouse table from ``data_dir``."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))
