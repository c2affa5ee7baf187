"""Find the rows to delete and build their audit log messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.audit import JOB_DELETED, dimension_text, job_text
from hirelake.operators.dimensions import DIMENSIONS, SKILL, Dimension
from hirelake.runtime import union_all
from hirelake.warehouse import Warehouse


def find_jobs_to_delete(warehouse: Warehouse, job_ids: DataFrame) -> DataFrame:
    """Return the stored jobs in ``job_ids`` as ``table_name``, ``record_id`` and ``details``.

    Unknown and null ids are ignored, and repeated ids are deduplicated.
    """
    return warehouse.fact_job.join(
        job_ids.select("job_id").distinct(), "job_id"
    ).select(
        F.lit("fact_job").alias("table_name"),
        F.col("job_id").alias("record_id"),
        job_text(JOB_DELETED).alias("details"),
    )


def find_unused_dimension_rows(warehouse: Warehouse) -> DataFrame:
    """Return the dimension rows that no job or skill link references.

    The output has the same columns as `find_jobs_to_delete`.
    """

    def find_unreferenced_rows(dimension: Dimension) -> DataFrame:
        referencing_table = (
            warehouse.job_skill if dimension is SKILL else warehouse.fact_job
        )
        referenced_ids = referencing_table.select(dimension.id).distinct()
        return (
            warehouse[dimension.table]
            .join(referenced_ids, dimension.id, "left_anti")
            .select(
                F.lit(dimension.table).alias("table_name"),
                F.col(dimension.id).alias("record_id"),
                dimension_text(dimension, "Deleted", dimension.label()).alias(
                    "details"
                ),
            )
        )

    return union_all(map(find_unreferenced_rows, DIMENSIONS))
