"""Tests for nearest neighbours and density clustering against a brute-force distance matrix."""

import random

import numpy as np
import pytest

from tests.support import (
    assert_rows_equal,
    make_df,
    reference_connected_components,
    to_sorted_tuples,
)
from tierlake.analytics import queries
from tierlake.analytics.geography import get_geolocated_listings
from tierlake.operators.density import density_clusters
from tierlake.operators.neighbours import nearest_neighbours
from tierlake.sources.exports import read_export

SCHEMA = "id string, longitude double, latitude double"


def pairwise_distances(points: list[tuple]) -> np.ndarray:
    lon, lat = np.radians([point[1:] for point in points]).T
    lon_term = (
        np.cos(lat) * np.cos(lat[:, None]) * np.sin((lon - lon[:, None]) / 2) ** 2
    )
    haversine = np.sin((lat - lat[:, None]) / 2) ** 2 + lon_term
    distances_m = np.floor(
        2 * 6_371_000 * np.arcsin(np.sqrt(haversine.clip(max=1))) + 0.5
    )
    np.fill_diagonal(distances_m, np.inf)
    return distances_m


def reference_neighbours(points: list[tuple]) -> list[tuple]:
    result = []
    for point, distances in zip(points, pairwise_distances(points)):
        neighbours = sorted(
            (int(distances[i]), points[i][0])
            for i in np.flatnonzero(distances <= 25_000)
        )
        result += [
            (point[0], rank, key, distance_m)
            for rank, (distance_m, key) in enumerate(neighbours[:3], 1)
        ]
    return result


def reference_districts(points: list[tuple]) -> list[tuple]:
    neighbours = {
        point[0]: [points[i][0] for i in np.flatnonzero(distances <= 500)]
        for point, distances in zip(points, pairwise_distances(points))
    }
    core_ids = {key for key in neighbours if len(neighbours[key]) >= 3}
    edges = [
        (key, other)
        for key in core_ids
        for other in neighbours[key]
        if other in core_ids
    ]
    district_by_id = {
        key: min(component)
        for component in reference_connected_components(core_ids, edges)
        for key in component
    }
    result = [(key, "core", district_by_id[key]) for key in core_ids]
    for key in neighbours.keys() - core_ids:
        district_id = min(
            (district_by_id[other] for other in neighbours[key] if other in core_ids),
            default=None,
        )
        result.append((key, "edge" if district_id else "alone", district_id))
    return result


@pytest.fixture(scope="module")
def hard_points() -> list[tuple]:
    """Return clusters of varying density: coincident, on the antimeridian, at a pole and just out of range."""
    rng = random.Random(1)
    cluster_specs = [
        (10, 50, 0, 30),
        (10, 50, 1e-5, 60),
        (10, 50, 0.01, 150),
        (10, 50, 1, 60),
        (180, -17, 0.02, 80),
        (-70, 0, 0.03, 120),
        *((30 + 0.0052 * step, 0, 0.0005, 25) for step in range(8)),
    ]
    coordinates = [
        (lon + rng.uniform(-spread, spread), lat + rng.uniform(-spread, spread))
        for lon, lat, spread, size in cluster_specs
        for _ in range(size)
    ]
    coordinates += [(rng.uniform(-180, 180), rng.uniform(89.99, 90)) for _ in range(30)]
    rng.shuffle(coordinates)
    return [
        (f"p{i}", (lon + 180) % 360 - 180, lat)
        for i, (lon, lat) in enumerate(coordinates)
    ]


def test_nearest_neighbours(spark, hard_points):
    actual_df = nearest_neighbours(make_df(spark, SCHEMA, hard_points), 3, 25_000)
    assert_rows_equal(actual_df, reference_neighbours(hard_points))


@pytest.mark.parametrize("small_patch", [2, 1_000])
def test_density_clusters(spark, hard_points, small_patch):
    actual_df = density_clusters(
        make_df(spark, SCHEMA, hard_points), 500, 3, small_patch
    )
    assert_rows_equal(actual_df, reference_districts(hard_points))


def test_geolocated_listings_keep_smallest_valid_coordinates_per_id(spark):
    rows = [
        ("a", 2.0, 1.0),
        ("a", 1.0, 5.0),
        ("a", 1.0, 4.0),
        ("a", -181.0, 0.0),
        ("b", 0.0, 0.0),
    ]
    rows += [
        ("c", None, 1.0),
        ("d", float("nan"), 1.0),
        ("", 1.0, 1.0),
        (None, 1.0, 1.0),
    ]
    assert_rows_equal(
        get_geolocated_listings(make_df(spark, SCHEMA, rows)), [("a", 1.0, 4.0)]
    )


def test_geography_queries_match_reference_on_exports(spark, exports):
    points = to_sorted_tuples(
        get_geolocated_listings(read_export(spark, exports, "stored_breweries"))
    )
    assert_rows_equal(
        queries.nearest_breweries(spark, exports), reference_neighbours(points)
    )
    assert_rows_equal(
        queries.brewery_districts(spark, exports), reference_districts(points)
    )
