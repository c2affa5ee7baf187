"""Tests that compare market analyses with brute-force results on edge-case data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelake.market import places, sketches, skills
from hirelake.operators.graphs import connected_components
from hirelake.operators.similarity import find_nearest_jobs
from hirelake.warehouse import Warehouse
from tests.support import to_multiset, make_df, make_warehouse


def generate_skill_sets(seed: int) -> dict[int, frozenset[int]]:
    """Generate small sets sharing a hot key, duplicates, clusters of large sets and one disjoint set."""
    rng = Random(seed)
    skill_sets = [{0, *rng.sample(range(14), rng.randint(1, 6))} for _ in range(150)]
    skill_sets += [{1, 2, 3, 4}] * 60
    for size, num_sets in ((9, 15), (13, 30), (70, 4)):
        pool = range(10 * size, 11 * size + 4)
        skill_sets += [
            set(rng.sample(pool, size + rng.randint(-2, 2))) for _ in range(num_sets)
        ]
    skill_sets.append({9999})
    return dict(
        zip(rng.sample(range(-50, 1000), len(skill_sets)), map(frozenset, skill_sets))
    )


def make_skill_links(spark, skill_sets):
    """Build a job-skill DataFrame from skill sets, adding duplicate rows and null keys."""
    rows = [
        (job_id, skill_id)
        for job_id, skill_ids in skill_sets.items()
        for skill_id in skill_ids
    ]
    return make_df(
        spark,
        "job_id bigint, skill_id bigint",
        rows + rows[::7] + [(None, 1), (1, None)],
    )


def test_nearest_jobs_match_exact_jaccard_top_k(spark, as_if_large):
    skill_sets = generate_skill_sets(seed=1)
    eligible_jobs = {
        job_id: skill_ids
        for job_id, skill_ids in skill_sets.items()
        if len(skill_ids) >= 3
    }

    def jaccard(job_a: int, job_b: int) -> float:
        return len(skill_sets[job_a] & skill_sets[job_b]) / len(
            skill_sets[job_a] | skill_sets[job_b]
        )

    actual = defaultdict(list)
    for row in (
        find_nearest_jobs(make_skill_links(spark, skill_sets))
        .orderBy("match_rank")
        .collect()
    ):
        assert row.similarity == jaccard(row.job_id, row.similar_job_id)
        actual[row.job_id].append((-row.similarity, row.similar_job_id))
    assert actual.keys() <= eligible_jobs.keys()
    for job_id in eligible_jobs:
        scores = sorted(
            -jaccard(job_id, other_id)
            for other_id in eligible_jobs
            if other_id != job_id
        )
        expected = [score for score in scores[:5] if score <= -0.6]
        assert actual[job_id] == sorted(set(actual[job_id]) - {(-1.0, job_id)})[:5]
        assert [score for score, _ in actual[job_id]] == expected


def test_nearest_jobs_have_full_recall_on_large_sets_with_skewed_skills(
    spark, as_if_large
):
    rng = np.random.default_rng(3)
    weights = 1 / np.arange(1, 31)
    sizes = [8, 9] * 2000 + [5, 6, 7] * 100
    skill_matrix = np.zeros((len(sizes), len(weights)))
    for vector, size in zip(skill_matrix, sizes):
        vector[
            rng.choice(len(weights), size, replace=False, p=weights / weights.sum())
        ] = 1
    intersections = skill_matrix @ skill_matrix.T
    scores = intersections / (np.add.outer(sizes, sizes) - intersections)
    np.fill_diagonal(scores, 0)

    skill_sets = {
        job_id: np.flatnonzero(vector).tolist()
        for job_id, vector in enumerate(skill_matrix)
    }
    actual = defaultdict(dict)
    for row in find_nearest_jobs(make_skill_links(spark, skill_sets)).collect():
        assert row.similarity == scores[row.job_id, row.similar_job_id]
        actual[row.job_id][row.similar_job_id] = row.similarity
    expected = [
        top_scores[top_scores >= 0.6].tolist() for top_scores in np.sort(scores)[:, -5:]
    ]
    assert (
        sum(
            sorted(actual[job_id].values()) != expected[job_id] for job_id in skill_sets
        )
        == 0
    )


def test_skill_pair_and_frequent_itemset_counts_are_exact(spark):
    skill_sets = generate_skill_sets(seed=2)
    links_df = make_skill_links(spark, skill_sets)

    def count_itemsets(size: int, baskets=skill_sets.values()) -> Counter:
        return Counter(
            subset
            for skill_ids in baskets
            for subset in combinations(sorted(skill_ids), size)
        )

    pairs = [
        (*pair, job_count)
        for pair, job_count in count_itemsets(2).items()
        if job_count >= 3
    ]
    assert to_multiset(
        skills.compute_skill_associations(links_df), "skill_a", "skill_b", "job_count"
    ) == to_multiset(pairs)
    frequent_ids = {
        skill for (skill,), job_count in count_itemsets(1).items() if job_count >= 8
    }
    itemsets = [
        (",".join(map(str, subset)), job_count)
        for size in range(2, 6)
        for subset, job_count in count_itemsets(
            size, [ids & frequent_ids for ids in skill_sets.values()]
        ).items()
        if job_count >= 8
    ]
    assert to_multiset(
        skills.find_frequent_skill_sets(links_df, min_jobs=8), "skill_ids", "job_count"
    ) == to_multiset(itemsets)


def test_centrality_matches_pagerank_fixed_point(spark):
    skill_sets = generate_skill_sets(seed=3) | {2000: {5001, 5002}, 2001: {5002, 5003}}
    nodes = sorted(set().union(*skill_sets.values()))
    skill_matrix = np.array(
        [[node in skill_ids for node in nodes] for skill_ids in skill_sets.values()],
        dtype=float,
    )
    weights = skill_matrix.T @ skill_matrix
    np.fill_diagonal(weights, 0)
    transition_weights = np.where(weights.any(axis=0), weights, 1)
    coefficients = np.eye(
        len(nodes)
    ) - 0.85 * transition_weights / transition_weights.sum(axis=0)
    expected = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))

    ids, degrees, ranks = zip(
        *sorted(
            skills.compute_skill_centrality(
                make_skill_links(spark, skill_sets)
            ).collect()
        )
    )
    assert (list(ids), list(degrees)) == (nodes, list((weights > 0).sum(axis=0)))
    assert ranks == pytest.approx(expected, rel=1e-7)


def test_connected_components_on_long_chain_and_star_graph(spark):
    chain = Random(4).sample(range(100, 300), 200)
    spokes = range(1001, 1200)
    edges = [
        *pairwise(chain),
        *((1200, spoke) for spoke in spokes),
        (5, 5),
        (7, 6),
        (6, 7),
    ]
    expected = [(node, 100) for node in range(101, 300)] + [(7, 6)]
    expected += [(node, 1001) for node in range(1002, 1201)]
    assert to_multiset(
        connected_components(make_df(spark, "a bigint, b bigint", edges))
    ) == to_multiset(expected)


def test_radius_aggregation_handles_dense_points_pole_and_antimeridian(spark):
    rng, points = Random(5), []
    for latitude, longitude, lon_spread in (
        (48, 11, 1.5),
        (-20, 180, 1.5),
        (89, 0, 180),
    ):
        for _ in range(60):
            wrapped_lon = (
                longitude + rng.uniform(-lon_spread, lon_spread) + 180
            ) % 360 - 180
            points.append(
                (round(latitude + rng.uniform(-1, 1), 6), round(wrapped_lon, 6))
            )
    points += [points[0]] * 90
    jobs = [
        (job, rng.choice([None, *range(40)]), rng.randrange(280)) for job in range(500)
    ]
    locations = [
        (location_id, "", "", *(Decimal(str(coord)) for coord in point))
        for location_id, point in enumerate(points)
    ]

    def haversine_km(point_a, point_b) -> float:
        lat_a, lon_a, lat_b, lon_b = map(math.radians, (*point_a, *point_b))
        lon_term = (
            math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
        )
        return (
            2
            * 6371
            * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
        )

    expected = []
    for location_id, point in enumerate(points):
        nearby_ids = {
            other_id
            for other_id, other_point in enumerate(points)
            if haversine_km(point, other_point) <= 100
        }
        companies = [company for _, company, location in jobs if location in nearby_ids]
        expected.append(
            (location_id, len(nearby_ids), len(companies), len(set(companies) - {None}))
        )
    actual_df = places.aggregate_within_radius(
        make_warehouse(spark, dim_location=locations, fact_job=jobs)
    )
    assert to_multiset(actual_df.drop("city", "country")) == to_multiset(expected)


def test_salary_percentile_rank_error_is_within_one_percent(spark):
    jobs_df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, 1, id % 7) AS role_id",
        "IF(id < 3, id DIV 2, NULL) AS location_id",
        "CAST(nullif(pmod(hash(id), 50000), 17) AS decimal(18,2)) AS salary_min",
        "CAST(IF(id % 97 = 0, 9e7, 60000) AS decimal(18,2)) AS salary_max",
    )
    groups = defaultdict(list)
    for role_id, location_id, salary_min, salary_max in jobs_df.dropna(
        subset="salary_min"
    ).collect():
        for group in (("role", role_id), ("location", location_id)):
            groups[group].append(float(salary_min + salary_max) / 2)
    percentile_rows = sketches.estimate_salary_percentiles(jobs_df).collect()
    assert {row[:2] for row in percentile_rows} == groups.keys() - {("location", None)}
    for row in percentile_rows:
        salaries = sorted(groups[row[:2]])
        assert row.job_count == len(salaries) and list(row[3:]) == sorted(row[3:])
        for percentile, salary in zip(sketches.PERCENTILES, row[3:]):
            lower_rank = bisect_left(salaries, salary)
            upper_rank = bisect_right(salaries, salary)
            assert lower_rank < upper_rank
            assert (
                lower_rank * 100
                <= (percentile + 1) * len(salaries)
                <= upper_rank * 100 + 2 * len(salaries)
            )


def test_employers_per_skill_when_cardinality_exceeds_sketch_size(spark):
    columns = ["id AS job_id", "id DIV 3 AS company_id", "id % 2 AS date_id"]
    jobs_df = spark.range(90_000).selectExpr(*columns)
    links_df = jobs_df.selectExpr(
        "job_id", "explode(array(1, 1, IF(job_id < 9, 2, NULL))) AS skill_id"
    )
    dates_df = spark.range(1).selectExpr(
        "id AS date_id", "DATE '2023-05-01' AS full_date"
    )
    warehouse = Warehouse.of(
        spark, fact_job=jobs_df, job_skill=links_df, dim_date=dates_df
    )
    actual = {
        row[:2]: row[2:] for row in sketches.employers_per_skill(warehouse).collect()
    }
    approx_employers = pytest.approx(30_000, rel=0.05)
    assert actual == {
        (1, "2023"): (90_000, approx_employers),
        (1, "undated"): (90_000, approx_employers),
        (1, "all"): (180_000, approx_employers),
        (2, "2023"): (5, 3),
        (2, "undated"): (4, 3),
        (2, "all"): (9, 3),
    }


def test_frequent_phrases_are_detected_in_long_tail_distribution(spark, as_if_large):
    total = 400_000
    skewed_expr = "IF(id % 2 = 0, id, floor(pow(pmod(hash(id), 9973) / 9973, 4) * 900))"
    phrases_df = spark.range(total).selectExpr(
        f"concat(IF(id % 5 = 0, 'P', 'p'), {skewed_expr}) AS phrase"
    )
    exact_counts = dict(
        phrases_df.groupBy(F.lower("phrase")).count().where("count > 20").collect()
    )
    estimates = dict(sketches.estimate_frequent_phrases(phrases_df).collect())
    assert estimates.keys() >= {
        phrase for phrase, count in exact_counts.items() if count >= total / 1000
    }
    for phrase, estimate in estimates.items():
        assert (
            abs(estimate - exact_counts[phrase]) <= total / 2000 <= exact_counts[phrase]
        )


def test_empty_warehouse_returns_empty_results(spark):
    empty_warehouse = Warehouse.of(spark)
    results = [
        find_nearest_jobs(empty_warehouse.job_skill),
        skills.compute_skill_centrality(empty_warehouse.job_skill),
        sketches.estimate_salary_percentiles(empty_warehouse.fact_job),
        sketches.employers_per_skill(empty_warehouse),
        sketches.estimate_frequent_phrases(empty_warehouse.job_key_phrase),
    ]
    assert all(result.isEmpty() for result in results)
