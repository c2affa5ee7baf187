"""Build fact rows from postings and merge them into the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.functions.postings import normalize_benefits, salary_max, salary_min
from hirelake.functions.sentiment import score_to_label
from hirelake.functions.values import last_non_null
from hirelake.operators.dimensions import FACT_DIMENSIONS, DimensionMerges

FACT_COLUMNS = schemas.STAR_SCHEMAS["fact_job"].names
FOREIGN_KEYS = [dimension.id for dimension in FACT_DIMENSIONS]
ATTRIBUTES = [name for name in FACT_COLUMNS if name not in ("job_id", *FOREIGN_KEYS)]


def _with_foreign_keys(postings: DataFrame, merges: DimensionMerges) -> DataFrame:
    for dimension in FACT_DIMENSIONS:
        postings = merges[dimension].look_up(postings).drop("position")
    return postings


def _with_attributes(postings: DataFrame) -> DataFrame:
    score = (
        F.col("sentiment_score")
        if "sentiment_score" in postings.columns
        else F.lit(None)
    )
    return postings.withColumns(
        {
            "salary_min": salary_min("salary_range"),
            "salary_max": salary_max("salary_range"),
            "benefits": normalize_benefits("benefits"),
            "sentiment_score": score.try_cast(schemas.SCORE),
            "sentiment_label": score_to_label(score),
        }
    )


def build_fact_rows(postings: DataFrame, merges: DimensionMerges) -> DataFrame:
    """Return one row per conformed posting: ``ingest_seq`` followed by all twenty fact columns."""
    resolved = _with_foreign_keys(postings, merges)
    return _with_attributes(resolved).selectExpr("ingest_seq", *FACT_COLUMNS)


def merge_jobs(
    stored: DataFrame,
    postings: DataFrame,
    merges: DimensionMerges,
    analyses: DataFrame | None = None,
) -> DataFrame:
    """Upsert conformed postings into the fact table, with sentiment from ``analyses`` if given.

    A job's latest posting overwrites all five foreign keys, even with null. Every other column
    takes its last non-null value, falling back to the stored value. Foreign keys are looked up on a
    narrow projection, so long text columns are shuffled only once regardless of dimension size.
    """
    foreign_keys = (
        _with_foreign_keys(postings, merges)
        .groupBy("job_id")
        .agg(
            *(F.expr(f"max_by({name}, ingest_seq) AS {name}") for name in FOREIGN_KEYS)
        )
    )
    if analyses is not None:
        scores = analyses.select("ingest_seq", "job_id", "sentiment_score").dropna()
        postings = postings.unionByName(scores, allowMissingColumns=True)
    attributes = (
        _with_attributes(postings)
        .groupBy("job_id")
        .agg(*(last_non_null(name, "ingest_seq").alias(name) for name in ATTRIBUTES))
    )
    incoming = attributes.join(foreign_keys, "job_id").alias("new")
    joined = stored.alias("old").join(
        incoming, F.expr("old.job_id = new.job_id"), "full"
    )
    return joined.selectExpr(
        "coalesce(new.job_id, old.job_id) AS job_id",
        *(
            f"IF(new.job_id IS NULL, old.{name}, new.{name}) AS {name}"
            for name in FOREIGN_KEYS
        ),
        *(f"coalesce(new.{name}, old.{name}) AS {name}" for name in ATTRIBUTES),
    )
