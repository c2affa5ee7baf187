"""Skill category prediction from labelled skills.

A skill's features are the roles of the jobs that require it and the words in its name. Training
estimates each feature's category distribution, and prediction is a weighted vote across features.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.text import words
from hirelake.runtime import materialize
from hirelake.warehouse import Warehouse

NAME_WORD_WEIGHT = 0.5
# A bias feature on every skill, so one with no other features gets the most frequent category.
COMMON_FEATURE_WEIGHT = 0.001
# Added to the denominators to down-weight rare features, such as one seen on a single skill.
CONFIDENCE_SMOOTHING = 0.5


def _build_skill_features(warehouse: Warehouse) -> DataFrame:
    """Return ``(skill_id, trait, weight)``, weighting roles by their share of the skill's jobs."""
    roles_df = warehouse.fact_job.where("role_id IS NOT NULL").select(
        "job_id", "role_id"
    )
    role_share = F.col("count") / (
        F.sum("count").over(Window.partitionBy("skill_id")) + CONFIDENCE_SMOOTHING
    )
    role_features_df = (
        warehouse.job_skill.join(roles_df, "job_id")
        .groupBy("skill_id", "role_id")
        .count()
        .select(
            "skill_id",
            F.expr("concat('role ', role_id) AS trait"),
            role_share.alias("weight"),
        )
    )
    skills_df = warehouse.dim_skill
    name_features_df = skills_df.select(
        "skill_id", F.explode(words("skill_name")), F.lit(NAME_WORD_WEIGHT)
    )
    bias_features_df = skills_df.select(
        "skill_id", F.lit(""), F.lit(COMMON_FEATURE_WEIGHT)
    )
    return role_features_df.union(name_features_df).union(bias_features_df)


def predict_categories(warehouse: Warehouse, train_df: DataFrame) -> DataFrame:
    """Return each skill's ``predicted_category`` and ``confidence``; empty if ``train_df`` is empty.

    ``train_df`` holds the ``skill_id`` and ``skill_category`` of the labelled skills.
    """
    features_df = materialize(_build_skill_features(warehouse))
    category_share = F.col("seen") / (
        F.sum("seen").over(Window.partitionBy("trait")) + CONFIDENCE_SMOOTHING
    )
    # Squaring lets one discriminative feature outweigh several uninformative ones.
    votes_df = materialize(
        features_df.join(train_df, "skill_id")
        .groupBy("trait", "skill_category")
        .agg(F.sum("weight").alias("seen"))
        .select("trait", "skill_category", F.pow(category_share, 2).alias("vote"))
    )
    # Compare scores in single precision so that summation order cannot decide a tie.
    ranking_key = F.struct(F.col("score").cast("float"), "skill_category")
    return (
        features_df.join(votes_df, "trait")
        .groupBy("skill_id", "skill_category")
        .agg(F.expr("sum(weight * vote) AS score"))
        .groupBy("skill_id")
        .agg(
            F.max_by("skill_category", ranking_key).alias("predicted_category"),
            F.expr("max(score) / sum(score) AS confidence"),
        )
    )
