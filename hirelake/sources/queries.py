"""Queries that scan or copy the warehouse in a data directory and read each copy back for stats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.operators.annotations import get_child_tables, with_child_counts
from hirelake.runtime import resolve_output_folder
from hirelake.sources.clustered import POSTING_MONTH, write_clustered_store
from hirelake.sources.database import (
    Database,
    export_warehouse,
    profile_columns,
    session_database,
)
from hirelake.sources.store import TableStore
from hirelake.sources.tables import read_table
from hirelake.warehouse import Warehouse


def scan_table(
    spark: SparkSession, data_dir: str, table: str = "fact_job"
) -> DataFrame:
    """Read all rows and columns of a feed or warehouse table using its declared schema."""
    return read_table(spark, data_dir, table)


def write_clustered_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a clustered copy of the warehouse and return its totals per posting month."""
    store = TableStore(spark, resolve_output_folder(spark, "clustered", output_dir))
    clustered = Warehouse.at(
        write_clustered_store(Warehouse.open(spark, data_dir), store)
    )
    length = F.coalesce(F.length("job_description"), F.lit(0)).alias(
        "description_length"
    )
    jobs = with_child_counts(
        clustered.fact_job.select("job_id", POSTING_MONTH, length),
        get_child_tables(clustered),
    )
    measure_cols = ("description_length", *schemas.CHILD_MEASURES.values())
    return jobs.groupBy(POSTING_MONTH).agg(
        F.count("*").alias("job_count"),
        *(F.sum(name).alias(name) for name in measure_cols)
    )


def export_warehouse_to_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Export the ten star schema tables to a database and profile every exported column."""
    with session_database(spark, database) as target_db:
        return profile_columns(
            export_warehouse(Warehouse.open(spark, data_dir), target_db)
        )
