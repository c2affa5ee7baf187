"""Market segmentation using spherical k-means on job skill sets."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.learning.examples import build_binary_vectorizer
from hirelake.operators.baskets import collect_job_skill_sets
from hirelake.operators.ordering import top_n_per_group
from hirelake.runtime import checkpoint, materialize

DEFAULT_NUM_SEGMENTS = 12
ITERATIONS = 12
JOBS_PER_TASK = 100_000
# Fixed rather than derived from the core count, so segments do not depend on the cluster size.
MIN_TASKS = 8


def assign_segments(
    job_skill_df: DataFrame, num_segments: int = DEFAULT_NUM_SEGMENTS, seed: int = 42
) -> DataFrame:
    """Return each job that has skills with its sorted ``skills`` and zero-based ``segment``.

    Each distinct skill set is clustered once, weighted by its job count. The sets are partitioned
    and sorted by content alone, because seeded k-means initialisation depends on input order.
    """
    jobs_df = materialize(collect_job_skill_sets(job_skill_df))
    job_count = jobs_df.count()
    if job_count == 0:
        return jobs_df.withColumn("segment", F.lit(0))
    skill_tokens = F.col("skills").cast("array<string>")
    skill_sets_df = (
        jobs_df.groupBy("skills")
        .count()
        .repartition(max(math.ceil(job_count / JOBS_PER_TASK), MIN_TASKS), "skills")
        .sortWithinPartitions("skills")
        .withColumn("listed", skill_tokens)
    )
    kmeans = KMeans(
        k=num_segments,
        distanceMeasure="cosine",
        weightCol="count",
        predictionCol="segment",
        maxIter=ITERATIONS,
        seed=seed,
    )
    vectorizer = build_binary_vectorizer(
        jobs_df.withColumn("listed", skill_tokens), "listed"
    )
    model = kmeans.fit(checkpoint(vectorizer.transform(skill_sets_df)))
    features_df = vectorizer.transform(jobs_df.withColumn("listed", skill_tokens))
    return model.transform(features_df).drop("listed", "features")


def describe_segments(segmented_df: DataFrame, num_top_skills: int = 5) -> DataFrame:
    """Return each segment's job count (``jobs``) and top skill ids (``commonest_skills``)."""
    skill_counts_df = (
        segmented_df.select("segment", F.explode("skills").alias("skill_id"))
        .groupBy("segment", "skill_id")
        .count()
    )
    ranked_skills = F.sort_array(F.collect_list(F.struct("rank", "skill_id")))
    order_by = [F.desc("count"), "skill_id"]
    top_skills_df = (
        top_n_per_group(skill_counts_df, ["segment"], order_by, num_top_skills, "rank")
        .groupBy("segment")
        .agg(ranked_skills["skill_id"].alias("commonest_skills"))
    )
    segment_sizes_df = segmented_df.groupBy("segment").agg(F.count("*").alias("jobs"))
    return segment_sizes_df.join(top_skills_df, "segment")
