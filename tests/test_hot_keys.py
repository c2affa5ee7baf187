"""Tests that AQE splits skewed joins when a third of rows share a key and nothing is broadcast."""

import pytest

from hirelake import schemas
from hirelake.enrichment.entities import count_mentions, get_known_entities
from hirelake.market import sketches
from hirelake.operators.children import KEY_PHRASES, sync_children
from hirelake.operators.dimensions import COMPANY, merge_dimensions
from hirelake.reports import rankings, searches, views
from hirelake.runtime import empty_frame, materialize
from hirelake.warehouse import Warehouse
from tests.support import physical_plan

ROW_COUNT = 30_000
SKEWED_KEY_EXPR = "IF(id % 3 = 0, 0, id)"


@pytest.fixture(scope="module")
def warehouse(spark) -> Warehouse:
    exprs_by_table = {
        "dim_company": {"company_name": "string(id)"},
        "dim_location": {"country": "string(id)"},
        "dim_role": {},
        "dim_skill": {},
        "fact_job": {
            "company_id": SKEWED_KEY_EXPR,
            "location_id": "id",
            "role_id": "id",
        },
        "job_skill": {"job_id": SKEWED_KEY_EXPR, "skill_id": "id"},
        "job_key_phrase": {"job_id": SKEWED_KEY_EXPR, "phrase": "md5(string(id))"},
    }

    def build_table(name: str):
        column_exprs = {schemas.primary_key(name): "id", **exprs_by_table[name]}
        df = spark.range(ROW_COUNT, numPartitions=8)
        df = df.selectExpr(
            *(f"{expr} AS {column}" for column, expr in column_exprs.items())
        )
        empty_df = empty_frame(spark, schemas.STAR_SCHEMAS[name])
        return materialize(empty_df.unionByName(df, allowMissingColumns=True))

    return Warehouse.of(spark, **{name: build_table(name) for name in exprs_by_table})


def look_up_companies(warehouse: Warehouse):
    postings_df = views.with_dimensions(warehouse, [COMPANY]).drop("company_id")
    postings_df = materialize(postings_df.withColumnRenamed("job_id", "ingest_seq"))
    return merge_dimensions(warehouse, postings_df, [COMPANY])[COMPANY].look_up(
        postings_df
    )


def sync_phrases(warehouse: Warehouse):
    phrases_expr = (
        "array(struct('new' AS phrase, 'Title' AS source_field)) AS key_phrases"
    )
    batch_df = warehouse.fact_job.selectExpr(
        "job_id", "job_id AS ingest_seq", phrases_expr
    )
    return sync_children(
        KEY_PHRASES, warehouse.job_key_phrase, batch_df, after_id=ROW_COUNT
    )


def annotate_all_jobs(warehouse: Warehouse):
    return searches.get_job_annotations(warehouse, warehouse.fact_job)


def find_company_names(warehouse: Warehouse):
    texts_df = warehouse.fact_job.selectExpr(
        "job_id", "concat('join ', company_id) AS text"
    )
    return count_mentions(texts_df, "text", get_known_entities(warehouse))


@pytest.mark.parametrize(
    "build",
    [
        views.job_details,
        views.job_key_phrases,
        rankings.most_demanded_skills_per_role_and_country,
        sketches.employers_per_skill,
        annotate_all_jobs,
        look_up_companies,
        find_company_names,
        sync_phrases,
    ],
)
def test_aqe_splits_skewed_join_partitions(warehouse, build, as_if_large, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    result_df = build(warehouse)
    assert result_df.collect()
    assert "skew=true" in physical_plan(result_df)
