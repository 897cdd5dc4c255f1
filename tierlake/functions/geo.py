"""Coordinate and distance expressions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

from tierlake.functions.text import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0


def is_valid_position(longitude: ColumnOrName, latitude: ColumnOrName) -> Column:
    """Check that both coordinates are within their valid ranges."""
    return as_column(longitude).between(-180, 180) & as_column(latitude).between(
        -90, 90
    )


def great_circle_m(
    longitude: ColumnOrName,
    latitude: ColumnOrName,
    other_longitude: ColumnOrName,
    other_latitude: ColumnOrName,
) -> Column:
    """Return the great-circle distance between two points in metres (haversine formula)."""
    sin_half_dlat = sin(radians(as_column(other_latitude) - as_column(latitude)) / 2)
    sin_half_dlon = sin(radians(as_column(other_longitude) - as_column(longitude)) / 2)
    cos_lat_product = cos(radians(latitude)) * cos(radians(other_latitude))
    haversine = F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    return (
        2 * EARTH_RADIUS_M * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_cartesian_m(
    longitude: ColumnOrName, latitude: ColumnOrName
) -> dict[str, Column]:
    """Convert a position to Earth-centred Cartesian `x`, `y` and `z` coordinates in metres.

    A grid over these has no discontinuity at the antimeridian and no distortion at the poles, and
    the Euclidean distance between two points never exceeds their great-circle distance.
    """
    axis_distance_m = EARTH_RADIUS_M * cos(radians(latitude))
    return {
        "x": axis_distance_m * cos(radians(longitude)),
        "y": axis_distance_m * sin(radians(longitude)),
        "z": EARTH_RADIUS_M * sin(radians(latitude)),
    }
