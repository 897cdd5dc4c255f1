"""Exact geospatial k-nearest-neighbour search whose cost does not grow with point density.

A fixed grid would compare all pairs in a dense city. Instead, each point gets its own search
radius: points adjacent on a space-filling curve are usually nearby, and the distance to the k-th
nearest of them is an upper bound on the true k-th neighbour distance (Connor and Kumar, "Fast
construction of k-nearest neighbor graphs for point clouds", 2010). Each point is then searched at
the grid level that matches its radius.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    conv,
    explode,
    floor,
    isnull,
    lag,
    least,
    lit,
    log,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tierlake.operators.grid import (
    AXES,
    CELL_COLUMNS,
    ROUNDING_MARGIN_M,
    COORDINATE_COLUMNS,
    grid_cell_key,
    find_pairs_within_distance,
    cell_size_for_diameter,
    within_chord_distance,
    rounded_distance_m,
    with_cartesian,
    explode_neighbour_cells,
    with_grid_cell,
)
from tierlake.operators.joins import lookup_join
from tierlake.operators.ranking import get_shuffle_partitions, top_n_per_group
from tierlake.scratch import materialize

_CURVE_BITS = 30
# The cell size shrinks by this factor at each grid level.
_GRID_STEP = 4
_POINT_COLUMNS = [*COORDINATE_COLUMNS, *AXES]


def _zorder_position() -> Column:
    """Compute the Z-order index. Parsing binary digits as base 4 spaces them out for interleaving."""

    def spread_bits(fraction: Column) -> Column:
        return conv(F.bin(floor(fraction * (2**_CURVE_BITS - 1))), 4, 10).cast("long")

    return 2 * spread_bits((col("longitude") + 180) / 360) + spread_bits(
        (col("latitude") + 90) / 180
    )


def _with_search_radius(
    candidates: DataFrame, k: int, max_distance_m: int
) -> DataFrame:
    """Add a search `radius` that contains k other points, capped at `max_distance_m`."""
    curve_window = Window.partitionBy("stretch").orderBy("curve", "id")
    location = struct(*COORDINATE_COLUMNS)
    offsets = [offset for offset in range(-k, k + 1) if offset]
    adjacent_points = {
        f"beside_{offset + k}": lag(location, offset).over(curve_window)
        for offset in offsets
    }
    distances = [
        least(rounded_distance_m(location, col(name)), lit(max_distance_m))
        for name in adjacent_points
    ]
    num_partitions = get_shuffle_partitions(candidates)
    return (
        candidates.withColumn("curve", _zorder_position())
        .repartitionByRange(num_partitions, "curve", "id")
        .withColumn("stretch", spark_partition_id())
        .repartitionById(num_partitions, "stretch")
        .withColumns(adjacent_points)
        .select(
            *candidates.columns, sort_array(array(*distances))[k - 1].alias("radius")
        )
    )


def _search_grids(
    query_points: DataFrame, candidates: DataFrame, max_distance_m: int
) -> DataFrame:
    """Pair each query point `a` with the candidates `b` in its radius, at the matching grid level."""
    max_radius = max_distance_m + ROUNDING_MARGIN_M
    search_radius = col("radius") + ROUNDING_MARGIN_M
    cell_size = max_radius / F.pow(lit(_GRID_STEP), "grid")
    max_level = max(int(math.log(max_radius, _GRID_STEP)), 0)
    grid_level = least(
        log(float(_GRID_STEP), max_radius / search_radius).cast("int"), lit(max_level)
    )
    query_cells = explode_neighbour_cells(
        query_points.withColumn("grid", grid_level), search_radius, cell_size
    )
    candidates_by_level = candidates.withColumn(
        "grid", explode(sequence(lit(0), lit(max_level)))
    )
    candidate = struct("id", *_POINT_COLUMNS).alias("b")
    candidate_cells = with_grid_cell(candidates_by_level, cell_size).select(
        "grid", *CELL_COLUMNS, candidate
    )
    return (
        query_cells.select(
            "grid", *CELL_COLUMNS, "radius", struct(*_POINT_COLUMNS).alias("a")
        )
        .join(candidate_cells, ["grid", *CELL_COLUMNS])
        .filter(within_chord_distance(col("a"), col("b"), search_radius))
        .select("a", "b")
    )


def _search_colocated_points(
    colocated_points: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Find candidate pairs for points whose k nearest distances all round to 0 metres.

    Only ids determine the ranking, and a finer grid cannot prune such a cluster. However, all
    points in a cell under half a metre across tie on distance, so candidates with an id beyond the
    k + 1 smallest in that cell can be skipped.
    """
    diameter = 1 - ROUNDING_MARGIN_M
    colocated_points = colocated_points.withColumn(
        "huddle", grid_cell_key(cell_size_for_diameter(diameter))
    )
    clusters = (
        top_n_per_group(colocated_points, ["huddle"], ["id"], k + 1, "place")
        .groupBy("huddle")
        .agg(
            F.max(when(col("place") == k + 1, col("id"))).alias("last_id"),
            *(F.min(axis).alias(axis) for axis in AXES),
        )
    )
    cluster_candidates = (
        find_pairs_within_distance(
            clusters,
            candidates.select("id", *_POINT_COLUMNS),
            diameter + ROUNDING_MARGIN_M,
        )
        .filter(isnull("a.last_id") | (col("b.id") <= col("a.last_id")))
        .select("a.huddle", "b")
    )
    query_points = colocated_points.filter("seat = 1").select(
        "huddle", struct(*_POINT_COLUMNS).alias("a")
    )
    return query_points.join(cluster_candidates, "huddle").select("a", "b")


def nearest_neighbours(points: DataFrame, k: int, max_distance_m: int) -> DataFrame:
    """Find the k nearest neighbours of each point (`id`, `longitude`, `latitude`).

    Only neighbours within `max_distance_m` are returned. Distances are rounded to whole metres, and
    ties are broken by the smaller id. The result has `id`, `neighbour_rank`, `neighbour_id` and
    `distance_m`.
    """
    points = materialize(points)
    # Among points with identical coordinates, only the k + 1 smallest ids can be neighbours,
    # and a single search per location serves all of them.
    ranked_points = with_cartesian(
        top_n_per_group(points, COORDINATE_COLUMNS, ["id"], k + 1, "seat")
    )
    candidates = materialize(_with_search_radius(ranked_points, k, max_distance_m))

    pairs = _search_grids(
        candidates.filter("seat = 1 AND radius > 0"), candidates, max_distance_m
    )
    pairs = pairs.union(
        _search_colocated_points(candidates.filter("radius = 0"), candidates, k)
    )
    distance = rounded_distance_m(col("a"), col("b")).alias("distance_m")
    pair_distances = pairs.select(
        *(f"a.{name}" for name in COORDINATE_COLUMNS), distance, "b.id"
    )
    pairs_in_range = pair_distances.filter(col("distance_m") <= max_distance_m)
    nearest_by_location = (
        top_n_per_group(
            pairs_in_range, COORDINATE_COLUMNS, ["distance_m", "id"], k + 1, "place"
        )
        .groupBy(*COORDINATE_COLUMNS)
        .agg(sort_array(collect_list(struct("distance_m", "id"))).alias("nearest"))
    )
    neighbours = F.slice(
        F.filter("nearest", lambda neighbour: neighbour["id"] != col("id")), 1, k
    )
    return (
        lookup_join(points, nearest_by_location, COORDINATE_COLUMNS, "inner")
        .select("id", posexplode(neighbours).alias("index", "other"))
        .select(
            "id",
            (col("index") + 1).alias("neighbour_rank"),
            col("other.id").alias("neighbour_id"),
            "other.distance_m",
        )
    )
