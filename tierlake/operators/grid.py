"""A 3D grid index over geographic points that turns proximity searches into equi-joins.

Points have `longitude` and `latitude` columns, plus the `x`, `y` and `z` added by `with_cartesian`.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, explode, floor, sequence, sqrt, struct

from tierlake.functions.geo import EARTH_RADIUS_M, to_cartesian_m, great_circle_m

AXES = ("x", "y", "z")
COORDINATE_COLUMNS = ["longitude", "latitude"]
CELL_COLUMNS = [f"cube_{axis}" for axis in AXES]

# Distances are rounded to whole metres, so pad the search radius by just over half a metre.
ROUNDING_MARGIN_M = 0.501

# Upper bound on the distance from a cell's centre to any point in it, in units of the cell size.
_HALF_DIAGONAL = 0.87


def with_cartesian(points: DataFrame) -> DataFrame:
    return points.withColumns(to_cartesian_m(*COORDINATE_COLUMNS))


def rounded_distance_m(point: Column, other: Column) -> Column:
    """Return the great-circle distance between two point structs, rounded to whole metres."""
    distance = great_circle_m(
        *(point[name] for name in COORDINATE_COLUMNS),
        *(other[name] for name in COORDINATE_COLUMNS),
    )
    return floor(distance + 0.5)


def cell_size_for_diameter(diameter_m: float) -> float:
    """Return the cell size that limits great-circle distances within a cell to `diameter_m`."""
    return (
        2 * EARTH_RADIUS_M * math.sin(diameter_m / (2 * EARTH_RADIUS_M)) / math.sqrt(3)
    )


def grid_cell_key(cell_size: float) -> Column:
    """Return a string key for the grid cell that contains the point."""
    return concat_ws(":", *(floor(col(axis) / cell_size) for axis in AXES))


def with_grid_cell(points: DataFrame, cell_size: Column | float) -> DataFrame:
    """Add the `CELL_COLUMNS` that identify the grid cell containing each point."""
    return points.withColumns(
        {c: floor(col(axis) / cell_size) for c, axis in zip(CELL_COLUMNS, AXES)}
    )


def explode_neighbour_cells(
    points: DataFrame, radius_m: Column | float, cell_size: Column | float
) -> DataFrame:
    """Explode each point into one row per cell that could contain a point within `radius_m`."""
    for cell_col, axis in zip(CELL_COLUMNS, AXES):
        min_index = floor((col(axis) - radius_m) / cell_size)
        max_index = floor((col(axis) + radius_m) / cell_size)
        points = points.withColumn(cell_col, explode(sequence(min_index, max_index)))
    distance_from_origin = sqrt(
        sum(F.pow(col(cell_col) + 0.5, 2) for cell_col in CELL_COLUMNS)
    )
    intersects_surface = (
        F.abs(distance_from_origin - EARTH_RADIUS_M / cell_size) <= _HALF_DIAGONAL
    )
    return points.filter(intersects_surface)


def within_chord_distance(
    point: Column, other: Column, radius_m: Column | float
) -> Column:
    """Return a cheap prefilter that keeps every pair within great-circle distance `radius_m`."""
    return (
        sum(F.pow(point[axis] - other[axis], 2) for axis in AXES) <= radius_m * radius_m
    )


def find_pairs_within_distance(
    left: DataFrame, right: DataFrame, radius_m: float
) -> DataFrame:
    """Return point pairs within chord distance `radius_m`, as structs `a` (left) and `b` (right).

    The caller must ensure that one side is sparse, since two dense sides produce quadratic output.
    """
    cell_size = 2 * radius_m
    a = struct(*left.columns).alias("a")
    b = struct(*right.columns).alias("b")
    left_cells = explode_neighbour_cells(left, radius_m, cell_size).select(
        *CELL_COLUMNS, a
    )
    right_cells = with_grid_cell(right, cell_size).select(*CELL_COLUMNS, b)
    return (
        left_cells.join(right_cells, CELL_COLUMNS)
        .filter(within_chord_distance(col("a"), col("b"), radius_m))
        .drop(*CELL_COLUMNS)
    )
