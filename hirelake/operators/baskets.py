"""Market basket analysis of job skills: co-occurrence counts and frequent itemsets."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.runtime import materialize

# Pair counting is split across tasks for baskets with more skills than this.
LONG_BASKET_THRESHOLD = 64


def collect_job_skill_sets(job_skills: DataFrame) -> DataFrame:
    """Collect each job's distinct ``skills`` into a sorted array, bounded by the vocabulary size."""
    valid_links = job_skills.where("job_id IS NOT NULL AND skill_id IS NOT NULL")
    return valid_links.groupBy("job_id").agg(
        F.sort_array(F.collect_set("skill_id")).alias("skills")
    )


def deduplicate_baskets(job_skills: DataFrame) -> DataFrame:
    """Materialise each distinct set of ``skills`` with its number of ``jobs``.

    Downstream steps then process each set once, regardless of how many jobs share it.
    """
    grouped = collect_job_skill_sets(job_skills).groupBy("skills")
    return materialize(
        grouped.agg(F.min("job_id").alias("basket_id"), F.count("*").alias("jobs"))
    )


def count_jobs_per_skill(baskets: DataFrame) -> DataFrame:
    """Return the number of ``jobs`` for each ``skill_id``."""
    skills = baskets.select(F.explode("skills").alias("skill_id"), "jobs")
    return skills.groupBy("skill_id").agg(F.sum("jobs").alias("jobs"))


def _sort_skills_by_frequency(baskets: DataFrame, skill_counts: DataFrame) -> DataFrame:
    """Filter each basket to the skills in ``skill_counts``, sorted by ascending frequency."""
    sorted_skills = F.sort_array(F.collect_list(F.struct("demand", "skill_id")))
    return (
        baskets.select("basket_id", "jobs", F.explode("skills").alias("skill_id"))
        .join(skill_counts.withColumnRenamed("jobs", "demand"), "skill_id")
        .groupBy("basket_id", "jobs")
        .agg(sorted_skills["skill_id"].alias("skills"))
    )


def count_co_occurrences(
    baskets: DataFrame, of_interest: DataFrame | None = None
) -> DataFrame:
    """Return the ``job_count`` of each co-occurring skill pair, with ``skill_a`` < ``skill_b``.

    Pairs are aggregated map-side, so shuffle size is bounded by the skill vocabulary rather than
    the number of jobs. Long baskets are first split into one row per leading skill and
    repartitioned. If ``of_interest`` (rows from `count_jobs_per_skill`) is given, long baskets are
    pruned to those skills, so counts involving any other skill are incomplete and must be ignored.
    """

    def explode_suffixes(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", "posexplode(skills) AS (pos, lead)").selectExpr(
            "lead", "slice(skills, pos + 2, size(skills)) AS later", "jobs"
        )

    is_long = F.size("skills") > LONG_BASKET_THRESHOLD
    long_baskets = baskets.where(is_long)
    if of_interest is not None:
        long_baskets = _sort_skills_by_frequency(long_baskets, of_interest)
    return (
        explode_suffixes(baskets.where(~is_long))
        .unionByName(explode_suffixes(long_baskets).repartition("lead", "later"))
        .withColumn("other", F.explode("later"))
        .selectExpr(
            "least(lead, other) AS skill_a", "greatest(lead, other) AS skill_b", "jobs"
        )
        .groupBy("skill_a", "skill_b")
        .agg(F.sum("jobs").alias("job_count"))
    )


def mine_frequent_itemsets(
    baskets: DataFrame, min_support: int, max_size: int
) -> Iterator[DataFrame]:
    """Yield frequent itemsets (``members``, ``job_count``) for each size from two to ``max_size``.

    Itemsets grow one skill at a time, as in Eclat (Zaki, 2000). Spark's FP-growth has no size
    limit and would enumerate every subset of a long basket shared by a few jobs. Each row holds a
    frequent prefix and the suffix (``later``) of a basket that contains it. Suffixes are pruned to
    the skills that form a frequent extension, then duplicate rows are aggregated. Rare skills sort
    first, so baskets that differ only in those skills are merged early.
    """
    frequent_skills = materialize(
        count_jobs_per_skill(baskets).where(F.col("jobs") >= min_support)
    )
    candidates = _extend_itemsets(
        _sort_skills_by_frequency(baskets, frequent_skills).selectExpr(
            "CAST(array() AS array<bigint>) AS members", "skills AS later", "jobs"
        )
    )
    for _ in range(2, max_size + 1):
        candidates = materialize(
            candidates.groupBy("members", "later").agg(F.sum("jobs").alias("jobs"))
        )
        frequent_itemsets = materialize(
            candidates.select("members", F.explode("later").alias("added"), "jobs")
            .groupBy("members", "added")
            .agg(F.sum("jobs").alias("job_count"))
            .where(F.col("job_count") >= min_support)
        )
        yield frequent_itemsets.selectExpr(
            "sort_array(array_append(members, added)) members", "job_count"
        )
        extensions = frequent_itemsets.groupBy("members").agg(
            F.collect_list("added").alias("extensions")
        )
        pruned = candidates.join(extensions, "members").selectExpr(
            "members", "array_intersect(later, extensions) AS later", "jobs"
        )
        candidates = _extend_itemsets(pruned)


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    """Extend ``members`` by each skill in ``later`` except the last, keeping the suffix after it."""
    return (
        candidates.selectExpr("*", "posexplode(later) AS (pos, added)")
        .where("pos + 1 < size(later)")
        .selectExpr(
            "array_append(members, added) AS members",
            "slice(later, pos + 2, size(later)) AS later",
            "jobs",
        )
    )
