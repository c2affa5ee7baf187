"""Aggregate each job's child rows into counts or loader-compatible JSON payloads."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.functions.payloads import (
    ENTITY_JSON_FIELDS,
    PHRASE_JSON_FIELDS,
    to_payload,
)
from hirelake.runtime import union_all
from hirelake.warehouse import Warehouse


def with_child_counts(jobs: DataFrame, child_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Add a column for each entry in ``child_dfs`` with its row count per job, or 0 if none."""
    child_rows = union_all(
        df.selectExpr("job_id", f"{index} AS part")
        for index, df in enumerate(child_dfs.values())
    )
    counts = child_rows.groupBy("job_id").agg(
        *(
            F.expr(f"count_if(part = {index}) AS {name}")
            for index, name in enumerate(child_dfs)
        )
    )
    return jobs.join(counts, "job_id", "left").fillna(0, list(child_dfs))


def get_child_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the three child tables, keyed by the measure names used in reports."""
    return {
        measure: warehouse[table] for table, measure in schemas.CHILD_MEASURES.items()
    }


def build_json_payloads(warehouse: Warehouse) -> DataFrame:
    """Serialise each job's key phrases and entities as two JSON arrays in id order, ``[]`` if none.

    Orphaned child rows are filtered out before aggregation.
    """
    jobs = warehouse.fact_job.select("job_id")

    def aggregate_payload(
        table: str, json_fields: dict[str, str], count_col: str, payload_col: str
    ) -> DataFrame:
        elements = F.sort_array(
            F.collect_list(F.struct(schemas.primary_key(table), *json_fields))
        )
        return (
            warehouse[table]
            .join(jobs, "job_id", "left_semi")
            .groupBy("job_id")
            .agg(
                F.count("*").alias(count_col),
                to_payload(elements, json_fields).alias(payload_col),
            )
        )

    phrases = aggregate_payload(
        "job_key_phrase", PHRASE_JSON_FIELDS, "phrase_count", "key_phrases_json"
    )
    entities = aggregate_payload(
        "job_entity", ENTITY_JSON_FIELDS, "entity_count", "entities_json"
    )
    defaults = {
        "phrase_count": 0,
        "entity_count": 0,
        "key_phrases_json": "[]",
        "entities_json": "[]",
    }
    joined = jobs.join(phrases, "job_id", "left").join(entities, "job_id", "left")
    return joined.fillna(defaults).select("job_id", *defaults)
