"""Exact geospatial density clustering (DBSCAN) that avoids enumerating all pairs in dense areas.

Space is divided into grid cells small enough that all points in a cell are neighbours (Gan and Tao,
"DBSCAN revisited", 2015). Points in dense cells are therefore core points without a neighbour
search, and clusters are found by connecting cells. Only the few points in sparse cells need their
neighbours enumerated.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tierlake.operators.components import connected_components
from tierlake.operators.grid import (
    AXES,
    ROUNDING_MARGIN_M,
    COORDINATE_COLUMNS,
    grid_cell_key,
    find_pairs_within_distance,
    cell_size_for_diameter,
    rounded_distance_m,
    with_cartesian,
)
from tierlake.operators.joins import lookup_join, semi_join, anti_join
from tierlake.scratch import materialize

# Two subcells are compared point by point if either has at most this many points.
SMALL_SUBCELL_SIZE = 16
# After this many halvings, a subcell is smaller than the coordinate precision.
_MAX_HALVINGS = 40


def _aggregate_subcells(points: DataFrame, subcell_size: float) -> DataFrame:
    """Compute each subcell's point count (`size`), bounding box and representative point."""
    bbox_aggs = [
        agg_func(axis).alias(f"{prefix}_{axis}")
        for axis in AXES
        for prefix, agg_func in (("low", F.min), ("high", F.max))
    ]
    return (
        points.groupBy(
            "cell",
            grid_cell_key(2 * subcell_size).alias("parent"),
            grid_cell_key(subcell_size).alias("patch"),
        )
        .agg(
            count("*").alias("size"),
            F.min(struct(*COORDINATE_COLUMNS, *AXES)).alias("sample"),
            *bbox_aggs,
        )
        .select("*", "sample.*")
        .drop("sample")
    )


def _find_connected_cells(
    dense_points: DataFrame, radius_m: int, max_brute_force_points: int
) -> DataFrame:
    """Find the pairs of dense cells (`a`, `b`) that have points within the radius of each other.

    Most pairs are resolved by their representative points or the gap between their bounding boxes.
    Large unresolved cells are halved along every axis, and their subcells are tested the same way.
    """
    locations = dense_points.select("cell", *COORDINATE_COLUMNS, *AXES).distinct()
    subcell_size = cell_size_for_diameter(radius_m)
    search_radius = radius_m + ROUNDING_MARGIN_M
    a, b = col("a"), col("b")
    bbox_gaps = [
        greatest(
            a[f"low_{axis}"] - b[f"high_{axis}"],
            b[f"low_{axis}"] - a[f"high_{axis}"],
            lit(0.0),
        )
        for axis in AXES
    ]
    pairs = find_pairs_within_distance(
        _aggregate_subcells(locations, subcell_size),
        _aggregate_subcells(locations, subcell_size),
        3 * search_radius,
    )
    pairs = pairs.filter(a["cell"] < b["cell"])
    edge_dfs = []
    for depth in range(_MAX_HALVINGS + 1):
        use_brute_force = (least(a["size"], b["size"]) <= max_brute_force_points) | lit(
            depth == _MAX_HALVINGS
        )
        pair_status = when(rounded_distance_m(a, b) <= radius_m, "linked").when(
            use_brute_force, "compare"
        )
        classified_pairs = materialize(
            pairs.filter(
                sum(F.pow(gap, 2) for gap in bbox_gaps) <= search_radius**2
            ).select(
                struct(a["cell"].alias("a"), b["cell"].alias("b")).alias("cells"),
                a["patch"].alias("a_patch"),
                b["patch"].alias("b_patch"),
                pair_status.otherwise("split").alias("verdict"),
            )
        )
        subcell_points = locations.select(
            grid_cell_key(subcell_size), struct(*COORDINATE_COLUMNS)
        )
        point_pairs = _expand_subcell_pairs(
            classified_pairs.filter("verdict = 'compare'"), subcell_points
        )
        edge_dfs.append(classified_pairs.filter("verdict = 'linked'").select("cells"))
        edge_dfs.append(
            point_pairs.filter(rounded_distance_m(a, b) <= radius_m).select("cells")
        )
        unresolved_pairs = classified_pairs.filter("verdict = 'split'")
        if unresolved_pairs.isEmpty():
            break
        edge_dfs = [materialize(reduce(DataFrame.union, edge_dfs).distinct())]
        subcell_size /= 2
        child_subcells = _aggregate_subcells(locations, subcell_size).select(
            "parent", struct("*")
        )
        pairs = _expand_subcell_pairs(
            anti_join(unresolved_pairs, edge_dfs[0], ["cells"]), child_subcells
        )
    return reduce(DataFrame.union, edge_dfs).select("cells.*")


def _expand_subcell_pairs(subcell_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand each subcell pair into all member pairs (`a`, `b`), given (subcell, member) rows."""
    joined_df = subcell_pairs.join(members.toDF("a_patch", "a"), "a_patch")
    return joined_df.join(members.toDF("b_patch", "b"), "b_patch")


def density_clusters(
    points: DataFrame,
    radius_m: int,
    min_neighbours: int,
    max_brute_force_points: int = SMALL_SUBCELL_SIZE,
) -> DataFrame:
    """Assign a `role` and a `cluster_id` to each point (`id`, `longitude`, `latitude`).

    A `core` point has at least `min_neighbours` other points within `radius_m`, with distances
    rounded to whole metres. Connected core points form a cluster, identified by its smallest core
    id. An `edge` (border) point has a core neighbour and joins the neighbouring cluster with the
    smallest id. All other points are `alone` (noise).
    """
    gridded_points = materialize(
        with_cartesian(points).withColumn(
            "cell", grid_cell_key(cell_size_for_diameter(radius_m))
        )
    )
    dense_cells = materialize(
        gridded_points.groupBy("cell").count().filter(col("count") > min_neighbours)
    )
    dense_points = semi_join(gridded_points, dense_cells, ["cell"])
    sparse_points = anti_join(gridded_points, dense_cells, ["cell"])

    a, b = col("a"), col("b")
    neighbours = materialize(
        find_pairs_within_distance(
            sparse_points, gridded_points, radius_m + ROUNDING_MARGIN_M
        )
        .filter((a["id"] != b["id"]) & (rounded_distance_m(a, b) <= radius_m))
        .select("a.id", "a.cell", b["id"].alias("other_id"))
    )
    sparse_core_points = (
        neighbours.groupBy("id", "cell").count().filter(col("count") >= min_neighbours)
    )
    core_points = materialize(
        dense_points.select("id", "cell").union(sparse_core_points.drop("count"))
    )
    core_neighbours = lookup_join(
        neighbours, core_points.toDF("other_id", "other_cell"), ["other_id"], "inner"
    )

    sparse_edges = semi_join(core_neighbours, core_points, ["id"]).select(
        "cell", "other_cell"
    )
    cell_edges = (
        _find_connected_cells(dense_points, radius_m, max_brute_force_points)
        .union(sparse_edges)
        .distinct()
    )
    components = connected_components(cell_edges).withColumnRenamed("node", "cell")
    core_cells = lookup_join(
        core_points.groupBy("cell").agg(F.min("id").alias("id")), components, ["cell"]
    )
    core_cells = core_cells.withColumn("component", coalesce("component", "cell"))
    cluster_ids = core_cells.groupBy("component").agg(F.min("id").alias("cluster_id"))
    cell_clusters = materialize(
        lookup_join(core_cells, cluster_ids, ["component"]).select("cell", "cluster_id")
    )

    candidate_cells = core_points.withColumn("is_core", lit(True)).union(
        core_neighbours.select("id", "other_cell", lit(False))
    )
    assignments = lookup_join(candidate_cells, cell_clusters, ["cell"]).unionByName(
        gridded_points.select("id"), allowMissingColumns=True
    )
    is_core = bool_or("is_core")
    role = when(is_core, "core").when(~is_core, "edge").otherwise("alone")
    return assignments.groupBy("id").agg(
        role.alias("role"), F.min("cluster_id").alias("cluster_id")
    )
