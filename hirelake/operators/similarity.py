"""Exact nearest-neighbour search over jobs, by the Jaccard similarity of their skills.

Jobs with identical skills are deduplicated into one set. Candidate pairs come from two searches:

* Short sets are joined on the subsets they could share. Among the sets that contain a given subset,
  the smallest are the most similar to any of the others, so each set only needs comparing with a
  few representatives (``leaders``) per subset, however frequent the subset is.
* Long sets have too many subsets to enumerate, so they are joined on MinHash LSH buckets instead.
  Each bucket also has a few representatives, resampled in every band.

This is exact for pairs of short sets. For pairs with a long set it is only a first pass, which
gives each set a cutoff (``bar``): the similarity of the last neighbour it needs. All such pairs
that could exceed the cutoff are then compared, in tiles of bounded size. That step is quadratic in
the number of sets that share one of their rarest skills.
"""

import math
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.values import long_array_literal, evaluate_once
from hirelake.keysets import KeySet
from hirelake.operators.baskets import collect_job_skill_sets
from hirelake.operators.ordering import top_n_per_group
from hirelake.runtime import materialize, get_shuffle_partitions

MIN_SKILLS = 3
MAX_SHORT_SET_SIZE = 7
# Hashes per LSH band. Narrow bands improve recall; wide ones find the nearest in dense clusters.
BAND_WIDTHS = (2,) * 8 + (3,) * 12 + (6,) * 12
# Approximate number of sets on each side of a tile. Join keys with more sets get more tiles.
SETS_PER_TILE = 500


def find_nearest_jobs(
    links: DataFrame, limit: int = 5, threshold: float = 0.6
) -> DataFrame:
    """Return up to ``limit`` other jobs per job with similarity >= ``threshold``, best first."""
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    jobs = materialize(
        collect_job_skill_sets(links).where(F.size("skills") >= MIN_SKILLS)
    )
    skill_sets = materialize(
        top_n_per_group(jobs, ["skills"], ["job_id"], limit + 1, "turn")
        .groupBy("skills")
        .agg(
            F.min("job_id").alias("set_id"), F.collect_list("job_id").alias("examples")
        )
        .withColumn("size", F.size("skills"))
    )
    size = F.col("size")
    min_size_for_long_pair = math.ceil((MAX_SHORT_SET_SIZE + 1) * min_similarity)
    eligible_sets = skill_sets.where(size >= min_size_for_long_pair)
    candidate_pairs = _find_short_set_pairs(
        skill_sets.where(size <= MAX_SHORT_SET_SIZE), limit, min_similarity
    ).unionByName(_find_long_set_pairs(eligible_sets, limit, min_similarity))
    initial_pairs = materialize(_top_pairs_per_set(candidate_pairs, limit))
    last_candidates = _top_candidates_per_set(skill_sets, initial_pairs, limit).where(
        F.col("turn") == limit + 1
    )
    cutoffs = last_candidates.selectExpr("set_id", "-distance AS bar")
    better_pairs = _find_better_pairs(
        _explode_prefix_skills(eligible_sets, cutoffs, min_similarity), limit
    )
    return _expand_to_job_matches(
        jobs, skill_sets, initial_pairs.unionByName(better_pairs).distinct(), limit
    )


def _top_candidates_per_set(
    skill_sets: DataFrame, pairs: DataFrame, limit: int
) -> DataFrame:
    """Rank each set's nearest jobs in ``turn``, keeping one extra to allow for the self-match."""
    self_pairs = skill_sets.selectExpr(
        "set_id", "set_id AS other_id", "1D AS similarity"
    )
    candidates = (
        pairs.unionByName(self_pairs)
        .join(skill_sets.selectExpr("set_id AS other_id", "examples"), "other_id")
        .selectExpr(
            "set_id", "-similarity AS distance", "explode(examples) AS similar_job_id"
        )
    )
    order = ["distance", "similar_job_id"]
    return top_n_per_group(candidates, ["set_id"], order, limit + 1, "turn")


def _expand_to_job_matches(
    jobs: DataFrame, skill_sets: DataFrame, pairs: DataFrame, limit: int
) -> DataFrame:
    """Expand pairs of similar sets into ranked matches per job, excluding self-matches."""
    top_candidates = (
        _top_candidates_per_set(skill_sets, pairs, limit)
        .groupBy("set_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "similar_job_id"))).alias(
                "best"
            )
        )
        .join(skill_sets.select("set_id", "skills"), "set_id")
    )
    matches_expr = (
        f"slice(filter(best, offer -> offer.similar_job_id != job_id), 1, {limit})"
    )
    return (
        jobs.join(top_candidates, "skills")
        .selectExpr("job_id", f"posexplode({matches_expr})")
        .selectExpr(
            "job_id",
            "col.similar_job_id",
            "-col.distance AS similarity",
            "pos + 1 AS match_rank",
        )
    )


def _union_size(overlap: Column) -> Column:
    return F.col("size") + F.col("other_size") - overlap


def _jaccard_similarity(overlap: Column) -> Column:
    return overlap / _union_size(overlap)


def _meets_threshold(overlap: Column, min_similarity: Fraction) -> Column:
    """Return whether ``overlap`` shared skills reach the threshold, using integer arithmetic."""
    return (
        overlap * min_similarity.denominator
        >= _union_size(overlap) * min_similarity.numerator
    )


def _subset_masks(size: int, min_similarity: Fraction) -> list[int]:
    """Return bit masks of the subsets a set of this size could share with a similar enough set."""
    return [
        sum(1 << position for position in positions)
        for overlap in range(1, size + 1)
        if Fraction(overlap, size + max(overlap, MIN_SKILLS) - overlap)
        >= min_similarity
        for positions in combinations(range(size), overlap)
    ]


def _top_pairs_per_set(pairs: DataFrame, limit: int) -> DataFrame:
    """Deduplicate candidate pairs and keep the top ``limit`` per set.

    These contain the set's best job matches, because a set's id is its lowest job id.
    """
    distinct_pairs = (
        pairs.where("set_id != other_id")
        .repartition(get_shuffle_partitions(pairs.sparkSession), "set_id")
        .groupBy("set_id", "other_id")
        .agg(F.max("similarity").alias("similarity"))
    )
    order = [F.desc("similarity"), "other_id"]
    return top_n_per_group(distinct_pairs, ["set_id"], order, limit, "turn").drop(
        "turn"
    )


def _score_and_filter_pairs(
    pairs: DataFrame, overlap: Column, min_similarity: Fraction
) -> DataFrame:
    """Score pairs from their ``overlap`` in skills, keeping those that meet the threshold."""
    similar_pairs = pairs.where(_meets_threshold(overlap, min_similarity))
    return similar_pairs.select(
        "set_id", "other_id", _jaccard_similarity(overlap).alias("similarity")
    )


def _find_short_set_pairs(
    skill_sets: DataFrame, limit: int, min_similarity: Fraction
) -> DataFrame:
    """Return candidate pairs of short sets, including every set's top ``limit`` neighbours.

    Pairs are scored by the subset they join on. A top neighbour is a representative of the pair's
    full intersection, so its maximum score is exact. A score can only be underestimated for a set
    that ranks below all of those representatives.
    """
    masks = F.array(
        *(
            long_array_literal(_subset_masks(n, min_similarity))
            for n in range(MAX_SHORT_SET_SIZE + 1)
        )
    )
    repartitioned_sets = skill_sets.repartition(
        get_shuffle_partitions(skill_sets.sparkSession), "set_id"
    )
    subsets = repartitioned_sets.withColumn(
        "mask", F.explode(F.get(masks, "size"))
    ).selectExpr(
        "set_id",
        "size",
        "filter(skills, (skill, at) -> bit_get(mask, at) = 1) AS subset",
    )
    representatives = top_n_per_group(
        subsets, ["subset"], ["size", "set_id"], limit + 1, "turn"
    )
    shared_subsets = materialize(
        representatives.groupBy("subset")
        .agg(
            F.expr(
                "collect_list(struct(set_id AS other_id, size AS other_size)) AS leaders"
            )
        )
        .where("size(leaders) > 1")
    )
    candidate_pairs = subsets.join(shared_subsets, "subset").selectExpr(
        "*", "inline(leaders)"
    )
    return _score_and_filter_pairs(candidate_pairs, F.size("subset"), min_similarity)


def _find_long_set_pairs(
    skill_sets: DataFrame, limit: int, min_similarity: Fraction
) -> DataFrame:
    """Return scored pairs with a long set, joining LSH bucket members to their representatives.

    Short sets are kept only for buckets that may contain a long set. Pairs are scored within the
    bucket, so the many that fall below the threshold are never shuffled.
    """

    def min_hash(hash_index: int) -> Column:
        hashes = F.transform(
            "skills", lambda skill: F.xxhash64(skill, "band", F.lit(hash_index))
        )
        return F.when(F.col("width") > hash_index, F.array_min(hashes))

    def assign_buckets(df: DataFrame) -> DataFrame:
        bucket = F.xxhash64(*map(min_hash, range(max(BAND_WIDTHS))))
        return (
            df.repartition(get_shuffle_partitions(df.sparkSession), "set_id")
            .select(
                "*",
                F.posexplode(long_array_literal(BAND_WIDTHS)).alias("band", "width"),
            )
            .select("set_id", "size", "skills", evaluate_once(bucket).alias("bucket"))
        )

    is_long = F.col("size") > MAX_SHORT_SET_SIZE
    long_members = materialize(assign_buckets(skill_sets.where(is_long)))
    short_members, _ = KeySet.of(long_members.select("bucket")).sift(
        assign_buckets(skill_sets.where(~is_long))
    )
    members = long_members.unionByName(materialize(short_members)).withColumn(
        "is_long", is_long
    )
    hash_order = [F.xxhash64("bucket", "set_id")]
    representative = F.expr(
        "struct(set_id AS other_id, size AS other_size, skills AS other_skills)"
    )
    shared_buckets = materialize(
        top_n_per_group(members, ["bucket", "is_long"], hash_order, limit + 1, "turn")
        .groupBy("bucket")
        .agg(F.collect_list(representative).alias("leaders"))
        .where(
            f"size(leaders) > 1 AND array_max(leaders.other_size) > {MAX_SHORT_SET_SIZE}"
        )
    )
    candidate_pairs = (
        members.join(shared_buckets, "bucket")
        .selectExpr("*", "inline(leaders)")
        .where(F.greatest("size", "other_size") > MAX_SHORT_SET_SIZE)
        .where(_meets_threshold(F.least("size", "other_size"), min_similarity))
    )
    return _score_and_filter_pairs(
        candidate_pairs,
        F.size(F.array_intersect("skills", "other_skills")),
        min_similarity,
    )


def _explode_prefix_skills(
    skill_sets: DataFrame, cutoffs: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return one row per set and prefix ``skill_id``, for prefix filtering.

    A prefix skill could be the rarest one shared with a similar set. ``skills`` is sorted rarest
    first, so the overlap is then at most ``rest``, the number of skills from that position on. A
    set with too few neighbours so far gets a cutoff (``bar``) just below the threshold.
    """
    skills = skill_sets.select("set_id", "size", F.explode("skills").alias("skill_id"))
    skill_frequencies = skills.groupBy("skill_id").agg(F.count("*").alias("demand"))
    skills_by_frequency = F.sort_array(F.collect_list(F.struct("demand", "skill_id")))
    return materialize(
        skills.join(skill_frequencies, "skill_id")
        .groupBy("set_id", "size")
        .agg(skills_by_frequency["skill_id"].alias("skills"))
        .join(cutoffs, "set_id", "left")
        .fillna(math.nextafter(min_similarity, -1), ["bar"])
        .selectExpr("*", "posexplode(skills) AS (pos, skill_id)")
        .selectExpr("set_id", "size", "skills", "bar", "skill_id", "size - pos AS rest")
        .where(
            F.col("rest") * min_similarity.denominator
            >= F.col("size") * min_similarity.numerator
        )
    )


def _find_better_pairs(prefix_skills: DataFrame, limit: int) -> DataFrame:
    """Return each set's top ``limit`` scored pairs that involve a long set and beat its cutoff."""
    is_long = f"size > {MAX_SHORT_SET_SIZE}"
    query_sets = prefix_skills.where("rest / size > bar").selectExpr(
        "*", f"explode(IF({is_long}, array(true, false), array(true))) AS other_is_long"
    )
    candidate_sets = prefix_skills.selectExpr(
        "skill_id",
        f"{is_long} AS other_is_long",
        "set_id AS other_id",
        *(f"{name} AS other_{name}" for name in ("size", "skills", "rest")),
    )
    shared_skills = F.array_intersect("skills", "other_skills")
    similarity = _jaccard_similarity(F.size(shared_skills))
    pairs = (
        _tiled_join(query_sets, candidate_sets, ["skill_id", "other_is_long"])
        .where("set_id != other_id")
        .where(_jaccard_similarity(F.least("rest", "other_rest")) > F.col("bar"))
        .where(similarity > F.col("bar"))
        # A pair can join on several skills; deduplicate by keeping only the rarest.
        .where(F.get(shared_skills, 0) == F.col("skill_id"))
        .select("set_id", "other_id", similarity.alias("similarity"))
    )
    order = [F.desc("similarity"), "other_id"]
    return top_n_per_group(pairs, ["set_id"], order, limit, "turn").drop("turn")


def _tiled_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Inner join on ``join_keys``, salting both sides to spread each key over a grid of tiles."""

    def count_salt_buckets(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*join_keys).agg(
            F.ceil(F.count("*") / SETS_PER_TILE).alias(name)
        )

    grid_sizes = materialize(
        count_salt_buckets(left_df, "down").join(
            count_salt_buckets(right_df, "across"), join_keys
        )
    )
    tile_keys = [*join_keys, "down", "across"]

    def salt_and_replicate(
        df: DataFrame, id_column: str, salt_column: str, replica_column: str
    ) -> DataFrame:
        return (
            df.join(grid_sizes, join_keys)
            .withColumn(salt_column, F.pmod(F.xxhash64(id_column), F.col(salt_column)))
            .withColumn(
                replica_column, F.expr(f"explode(sequence(0, {replica_column} - 1))")
            )
            .repartition(get_shuffle_partitions(df.sparkSession), *tile_keys)
        )

    return salt_and_replicate(left_df, "set_id", "down", "across").join(
        salt_and_replicate(right_df, "other_id", "across", "down"), tile_keys
    )
