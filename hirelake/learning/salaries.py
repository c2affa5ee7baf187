"""Pay estimation from a job's role, title, location and skills.

These features affect pay multiplicatively, so the model is a ridge regression on log pay. It
minimises the Cauchy loss by iteratively reweighted least squares, so outliers such as pay stated
in the wrong unit stay in the training set but have little influence.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.names import name_key
from hirelake.functions.postings import stated_pay
from hirelake.functions.text import words
from hirelake.learning.examples import build_binary_vectorizer
from hirelake.operators.baskets import collect_job_skill_sets
from hirelake.runtime import materialize
from hirelake.warehouse import Warehouse

ITERATIONS = 20
# Regularisation strength: a feature seen on only this many jobs has its coefficient halved.
PRIOR_JOB_COUNT = 3.0
# One scale per reweighting pass: the log-pay residual at which an example's weight is halved.
CAUCHY_SCALES = (0.7, 0.4)


def _build_job_features() -> Column:
    def format_feature(name: str, value: Column) -> Column:
        return F.concat_ws("=", F.lit(name), value.cast("string"))

    categorical_columns = ("country", "experience", "qualifications", "work_type")
    return F.concat(
        F.array(
            format_feature("role", F.col("role_id")),
            *(format_feature(name, name_key(name)) for name in categorical_columns)
        ),
        F.transform(
            words(F.coalesce("job_title", F.lit(""))),
            lambda word: format_feature("title", word),
        ),
        F.transform(
            F.coalesce("skills", F.array()),
            lambda skill: format_feature("skill", skill),
        ),
    )


def estimate_pay(warehouse: Warehouse, holdout_condition: Column) -> DataFrame:
    """Return each job's ``stated_pay`` and ``estimated_pay`` (null if there is no training data).

    Jobs with stated pay that satisfy ``holdout_condition`` are flagged ``held_out`` and excluded
    from training.
    """
    jobs_df = (
        warehouse.fact_job.join(warehouse.dim_location, "location_id", "left")
        .join(collect_job_skill_sets(warehouse.job_skill), "job_id", "left")
        .select(
            "job_id",
            (stated_pay().isNotNull() & holdout_condition).alias("held_out"),
            stated_pay().alias("stated_pay"),
            _build_job_features().alias("traits"),
        )
    )
    jobs_df = materialize(jobs_df)
    output_columns = ["job_id", "held_out", "stated_pay"]
    train_df = jobs_df.where("stated_pay IS NOT NULL AND NOT held_out")
    train_df = train_df.withColumn("label", F.log("stated_pay"))
    train_count, median_log_pay = train_df.agg(
        F.count("*"), F.percentile_approx("label", 0.5, 100)
    ).first()
    if train_count == 0:
        return jobs_df.select(
            *output_columns, F.lit(None).cast("double").alias("estimated_pay")
        )

    vectorizer = build_binary_vectorizer(train_df, "traits")
    regression = LinearRegression(
        solver="l-bfgs",
        standardization=False,
        regParam=PRIOR_JOB_COUNT / train_count,
        maxIter=ITERATIONS,
        weightCol="weight",
    )
    features_df = vectorizer.transform(train_df)
    fitted_df = features_df.withColumn("prediction", F.lit(median_log_pay))
    for scale in CAUCHY_SCALES:
        weight = 1 / (1 + ((F.col("label") - F.col("prediction")) / scale) ** 2)
        model = regression.fit(
            fitted_df.withColumn("weight", weight).drop("prediction")
        )
        fitted_df = model.transform(features_df)
    predictions_df = model.transform(vectorizer.transform(jobs_df))
    return predictions_df.select(
        *output_columns, F.exp("prediction").alias("estimated_pay")
    )
