"""Job market size within a radius of each location.

Locations are mapped to points on the unit sphere, so the date line and the poles need no special
handling, and are indexed on two grids. A coarse grid limits the spatial join to the few cells that
a point's radius can overlap. A fine grid groups the points of dense areas into tiles: a tile fully
inside the radius is aggregated as a unit, and only boundary tiles need per-point distance checks.
Each area's employers are stored as exact bitmaps, so a distinct count takes one row per 32,768
employers instead of one per employer.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.operators.ordering import number_rows
from hirelake.runtime import materialize
from hirelake.warehouse import Warehouse

EARTH_RADIUS_KM = 6371.0
TILES_PER_CELL = 32

AXES = ["x", "y", "z"]
AREA_KEYS = ["is_tile", "area"]


def aggregate_within_radius(
    warehouse: Warehouse, radius_km: float = 100.0
) -> DataFrame:
    """Count locations, jobs and employers within a radius of each location with valid coordinates."""
    if radius_km <= 0:
        raise ValueError("the distance must be positive")
    chord_radius = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    tile_size = 2 * chord_radius / TILES_PER_CELL
    locations = materialize(_with_point_and_tile(warehouse.dim_location, tile_size))
    nearby_areas = _find_areas_within_radius(
        locations.select("point", "tile").distinct(), chord_radius, tile_size
    )
    nearby_areas = materialize(nearby_areas.withColumnRenamed("centre", "point"))
    stack_expr = "stack(2, true, tile, false, point) AS (is_tile, area)"
    areas = locations.selectExpr("location_id", stack_expr)
    job_counts = materialize(
        warehouse.fact_job.groupBy("location_id", "company_id").count()
    )

    totals = (
        nearby_areas.join(_count_by_area(areas, job_counts), AREA_KEYS)
        .groupBy("point")
        .agg(
            F.sum("locations").alias("location_count"), F.sum("jobs").alias("job_count")
        )
    )
    employer_counts = (
        nearby_areas.join(_build_employer_bitmaps(areas, job_counts), AREA_KEYS)
        .groupBy("point", "block")
        .agg(F.bitmap_count(F.bitmap_or_agg("employers")).alias("employers"))
        .groupBy("point")
        .agg(F.sum("employers").alias("company_count"))
    )
    return (
        locations.join(totals.join(employer_counts, "point", "left"), "point")
        .select(
            "location_id",
            "city",
            "country",
            "location_count",
            "job_count",
            "company_count",
        )
        .fillna(0, ["job_count", "company_count"])
    )


def _chord_distance(left_col: str, right_col: str) -> Column:
    """Return the Euclidean distance between two points, monotonic in great-circle distance."""
    return F.sqrt(
        sum((F.col(left_col)[axis] - F.col(right_col)[axis]) ** 2 for axis in AXES)
    )


def _with_point_and_tile(locations: DataFrame, tile_size: float) -> DataFrame:
    """Filter to valid coordinates and add the unit-sphere ``point`` and its ``tile`` centre."""
    lat = F.radians("latitude")
    lon = F.radians("longitude")
    point = dict(x=F.cos(lat) * F.cos(lon), y=F.cos(lat) * F.sin(lon), z=F.sin(lat))
    tile = {
        axis: (F.floor(value / tile_size) + 0.5) * tile_size
        for axis, value in point.items()
    }
    return (
        locations.where(
            "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
        )
        .withColumn("point", F.struct(*(point[axis].alias(axis) for axis in AXES)))
        .withColumn("tile", F.struct(*(tile[axis].alias(axis) for axis in AXES)))
    )


def _count_by_area(areas: DataFrame, job_counts: DataFrame) -> DataFrame:
    """Count ``locations`` and ``jobs`` per tile and per point."""
    jobs_per_location = job_counts.groupBy("location_id").agg(
        F.sum("count").alias("jobs")
    )
    return (
        areas.join(jobs_per_location, "location_id", "left")
        .groupBy(*AREA_KEYS)
        .agg(F.count("*").alias("locations"), F.sum("jobs").alias("jobs"))
    )


def _build_employer_bitmaps(areas: DataFrame, job_counts: DataFrame) -> DataFrame:
    """Build each area's ``employers`` bitmaps, first mapping sparse company ids to dense ones."""
    dense_ids = number_rows(
        job_counts.select("company_id").dropna().distinct(), ["company_id"], "number"
    )
    return (
        job_counts.join(dense_ids, "company_id")
        .join(areas, "location_id")
        .groupBy(*AREA_KEYS, F.bitmap_bucket_number("number").alias("block"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("employers"))
    )


def _find_areas_within_radius(
    points: DataFrame, radius: float, tile_size: float
) -> DataFrame:
    """Pair each ``centre`` with the disjoint areas (whole tiles or points) within its radius."""
    # Just over half a tile's diagonal: an upper bound on a point's distance from its tile centre.
    margin = tile_size * math.sqrt(3) / 2 * 1.001
    # At this cell size, the search radius overlaps at most two cells along each axis.
    cell_size = 2 * (radius + margin)
    centres = points.select(F.col("point").alias("centre"))
    tiles = points.select("tile").distinct()
    for axis in AXES:
        lower_cell = F.floor(F.col("centre")[axis] / cell_size - 0.5)
        centres = centres.withColumn(
            axis, F.explode(F.array(lower_cell, lower_cell + 1))
        )
        tiles = tiles.withColumn(axis, F.floor(F.col("tile")[axis] / cell_size))

    candidates = centres.join(tiles, AXES).where(
        _chord_distance("centre", "tile") <= radius + margin
    )
    is_inside = _chord_distance("centre", "tile") <= radius - margin
    boundary_points = (
        candidates.where(~is_inside)
        .join(points, "tile")
        .where(_chord_distance("centre", "point") <= radius)
    )
    interior_tiles = candidates.where(is_inside).selectExpr(
        "centre", "true AS is_tile", "tile AS area"
    )
    return interior_tiles.unionByName(
        boundary_points.selectExpr("centre", "false AS is_tile", "point AS area")
    )
