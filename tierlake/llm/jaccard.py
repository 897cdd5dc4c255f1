"""Exact Jaccard similarity self-join of documents over word shingles, using signature trees.

Documents with identical shingle sets are deduplicated to one representative (`original`), and the
representatives are blocked into neighbourhoods without losing any similar pair. The top level of
each neighbourhood's tree is a table of branches, whose pairs are pruned by size range and maximum
possible overlap. Branches are partitioned into tiles of bounded size. Each task takes one or two
tiles, builds the rest of the tree with bitmaps, and traverses both sides together.

Clustering does not need every edge. A large neighbourhood is first partitioned into random tiles,
each of which is self-joined. This connects a cluster of near-duplicates in time linear in its
size, and afterwards only tiles that may still be disconnected are paired.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tierlake.llm.documents import exclude_documents
from tierlake.llm.neighbourhoods import SimilarityConfig, find_neighbourhoods
from tierlake.llm.salting import group_size, salted_lookup_join, add_salt_counts
from tierlake.llm.signature_tree import find_similar_sets
from tierlake.operators.components import connected_components, min_reachable_nodes
from tierlake.operators.joins import broadcast_if_small, lookup_join
from tierlake.scratch import materialize, materialize_with_count
from tierlake.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# A tile holds about this many documents, or fewer if they exceed the typical shingle count.
DOCUMENTS_PER_TILE = 128
TYPICAL_SHINGLE_COUNT = 1024

# Up to this many tiles, comparing all tile pairs is cheaper than pre-clustering their documents.
SMALL_TILE_COUNT = 4


def _tile_fill_fraction(tile_documents: int) -> Column:
    """Return the fraction of a tile a document fills, capped so that even the longest share a tile."""
    fraction = (
        greatest(col("n_shingles") / TYPICAL_SHINGLE_COUNT, lit(1)) / tile_documents
    )
    # Decimal sums are order-independent, so every task computes the same tile count.
    return least(fraction, lit(0.25)).cast("decimal(9, 8)")


def _explode_tile_ids(tile_count: Column) -> Column:
    return explode(sequence(lit(0), tile_count - 1))


def _assign_random_tiles(members: DataFrame) -> DataFrame:
    """Randomly partition each large neighbourhood into tiles twice, so that the tiles overlap.

    The most typical member (highest `rarest`) is also added to every tile, since near-duplicates
    may be similar to a common source document without being similar to each other.
    """
    pivot_id = F.max(struct("rarest", "doc_id"))["doc_id"].alias("model")
    large_neighbourhoods = add_salt_counts(
        members.groupBy("leader")
        .agg(group_size(), ceil(F.sum("share")).cast("long").alias("tiles"), pivot_id)
        .filter(col("tiles") > SMALL_TILE_COUNT)
    )
    round_id = explode(lit([0, 1]))
    assignments = (
        salted_lookup_join(members, large_neighbourhoods, ["leader"], "inner")
        .withColumn("deal", round_id)
        .withColumn("tile", pmod(xxhash64("doc_id", "leader", "deal"), col("tiles")))
    )
    pivots = large_neighbourhoods.withColumn("deal", round_id).withColumn(
        "tile", _explode_tile_ids(col("tiles"))
    )
    task_columns = [
        struct("leader", "deal", "tile").alias("task"),
        lit(0).alias("side"),
    ]
    return assignments.select("doc_id", *task_columns).union(
        pivots.select("model", *task_columns)
    )


def _assign_branches(members: DataFrame) -> DataFrame:
    """Assign a `branch` to each (`leader`, `kin`, `n_shingles`) group of members.

    A set size whose members fill a tile gets its own branch. The other sizes of a `kin` share one.
    """
    size_groups = members.groupBy("leader", "kin", "n_shingles").agg(
        group_size(),
        F.sum("share").alias("share"),
        F.max("reach").alias("reach"),
        F.min("family").alias("first"),
        F.max("family").alias("last"),
    )
    size_key = when(col("share") >= 1, col("n_shingles"))
    branch_window = Window.partitionBy("leader", "kin", size_key)
    branch = struct(
        struct("kin", size_key.alias("size")).alias("name"),
        ceil(F.sum("share").over(branch_window)).cast("long").alias("tiles"),
        F.min("n_shingles").over(branch_window).alias("smallest"),
        F.max("reach").over(branch_window).alias("reach"),
        F.min("first").over(branch_window).alias("first_family"),
        F.max("last").over(branch_window).alias("last_family"),
    ).alias("branch")
    return add_salt_counts(
        size_groups.select("leader", "kin", "n_shingles", "group_size", branch)
    )


def _is_candidate_branch_pair(
    left: Column, right: Column, threshold: Fraction
) -> Column:
    """Check whether two branches may contain similar sets that are not yet known to be connected."""
    max_overlap = least(left.reach, right.reach)
    min_union = (
        greatest(left.smallest, max_overlap)
        + greatest(right.smallest, max_overlap)
        - max_overlap
    )
    family_bounds = [
        branch[field]
        for branch in (left, right)
        for field in ("first_family", "last_family")
    ]
    can_meet_threshold = (
        max_overlap * threshold.denominator >= min_union * threshold.numerator
    )
    return can_meet_threshold & (least(*family_bounds) < greatest(*family_bounds))


def _build_tile_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per member and `task` that includes its tile, with the tile's join `side`.

    Members of the same `family` are already known to be connected. A family that fills a tile gets
    its own `kin` key, so that its tiles need not be paired with each other.
    """
    family_sizes = members.groupBy("leader", "family").agg(
        group_size(), F.sum("share").alias("share")
    )
    large_families = add_salt_counts(
        family_sizes.filter("share >= 1").drop("share").withColumn("kin", col("family"))
    )
    members = salted_lookup_join(members, large_families, ["leader", "family"])
    branch_lookup = _assign_branches(members)
    branches = branch_lookup.select("leader", "branch").distinct()
    left, right = col("branch"), col("other")
    candidate_pairs = (
        branches.join(branches.toDF("leader", "other"), "leader")
        .filter(_is_candidate_branch_pair(left, right, threshold))
        .withColumn("tile", _explode_tile_ids(left.tiles))
    )
    with_branch = salted_lookup_join(
        members, branch_lookup, ["leader", "kin", "n_shingles"], null_safe=True
    )
    with_tile = with_branch.select(
        "doc_id", "leader", left, pmod(xxhash64("doc_id"), left.tiles).alias("tile")
    )
    left_tile = struct(left["name"].alias("name"), "tile")
    right_tile = struct(right["name"].alias("name"), col("other_tile").alias("tile"))
    task = struct(
        "leader",
        least(left_tile, right_tile).alias("a"),
        greatest(left_tile, right_tile).alias("b"),
    )
    side = when(left_tile < right_tile, -1).when(left_tile > right_tile, 1).otherwise(0)
    return (
        with_tile.join(candidate_pairs, ["leader", "branch", "tile"])
        .withColumn("other_tile", _explode_tile_ids(right.tiles))
        .select("doc_id", task.alias("task"), side.alias("side"))
    )


def _links(
    tasks: DataFrame, texts: DataFrame, likeness: SimilarityConfig, every_link: bool
) -> DataFrame:
    """Return each task's similarity edges: all if `every_link` is set, else only a spanning forest."""

    def find_pairs(group: pa.Table) -> tuple[np.ndarray, ...]:
        shingle_sets = [likeness.shingles(text.as_py()) for text in group["text"]]
        return find_similar_sets(shingle_sets, group["side"].to_numpy(), likeness.ratio)

    def find_all_edges(group: pa.Table) -> pa.Table:
        ids, (a, b, similarity) = group["doc_id"].to_numpy(), find_pairs(group)
        min_ids, max_ids = np.sort([ids[a], ids[b]], axis=0)
        return pa.table({"a": min_ids, "b": max_ids, "similarity": similarity})

    def find_spanning_forest(group: pa.Table) -> pa.Table:
        ids, (a, b, _) = group["doc_id"].to_numpy(), find_pairs(group)
        return pa.table({"a": ids, "b": ids[min_reachable_nodes(a, b, len(ids))]})

    tiles = tasks.withColumn("task", col("task").cast("string")).join(texts, "doc_id")
    if every_link:
        edges = tiles.groupBy("task").applyInArrow(
            find_all_edges, "a long, b long, similarity double"
        )
    else:
        edges = tiles.groupBy("task").applyInArrow(
            find_spanning_forest, "a long, b long"
        )
    return edges.filter(col("a") != col("b"))


def _prepare_candidates(
    docs: DataFrame, likeness: SimilarityConfig, tile_documents: int
) -> tuple[DataFrame, ...]:
    """Return every document's set assignment, the neighbourhood members, and the members' texts."""
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
    doc_sets, members = find_neighbourhoods(texts, likeness)
    member_ids = broadcast_if_small(members.select("doc_id"))
    non_blank = texts.filter(col("text").cast("string").rlike(r"\S"))
    member_texts = materialize(non_blank.join(member_ids, "doc_id", "semi").distinct())
    return (
        doc_sets,
        members.withColumn("share", _tile_fill_fraction(tile_documents)),
        member_texts,
    )


def find_similar_pairs(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    tile_documents: int = DOCUMENTS_PER_TILE,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    The first DataFrame has the ids `a` < `b` of two representatives and their `similarity`. The
    second has each document's `doc_id`, `n_shingles` and `original`, the smallest id with the same
    set. Edge cases are handled as in `cluster_near_duplicates`. Prefer that function when
    near-duplicates form large clusters, since the number of pairs is quadratic in cluster size.
    """
    doc_sets, members, texts = _prepare_candidates(docs, likeness, tile_documents)
    tasks = _build_tile_pairs(
        members.withColumn("family", col("doc_id")), likeness.ratio
    )
    return _links(tasks, texts, likeness, every_link=True).distinct(), doc_sets


def cluster_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    tile_documents: int = DOCUMENTS_PER_TILE,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, its cluster's smallest id.

    Ids must be integers. Words are split on ASCII whitespace, with A-Z lowercased, and the
    similarity threshold is inclusive. Null and blank texts match nothing, and texts are never
    truncated. Returns one row per input row: rows that share an id are treated as one document with
    the edges of all its texts, and a row with a null id has no edges and no component. Other
    columns are ignored, and empty input produces empty output.
    """
    doc_sets, members, texts = _prepare_candidates(docs, likeness, tile_documents)
    edges = doc_sets.select("doc_id", "original").toDF("a", "b")
    members = members.withColumn("family", col("doc_id"))
    random_tiles, assignment_count = materialize_with_count(
        _assign_random_tiles(members)
    )
    if assignment_count:
        initial_edges = _links(random_tiles, texts, likeness, every_link=False)
        initial_components = connected_components(initial_edges).toDF(
            "doc_id", "component"
        )
        edges = edges.union(initial_components)
        members = lookup_join(members, initial_components, ["doc_id"])
        members = materialize(
            members.withColumn("family", coalesce("component", "doc_id"))
        )
    remaining_edges = _links(
        _build_tile_pairs(members, likeness.ratio), texts, likeness, every_link=False
    )

    labels = connected_components(edges.union(remaining_edges)).toDF(
        "doc_id", "component"
    )
    component_ids = labels.groupBy("component").agg(
        group_size(), F.min("doc_id").alias("component_id")
    )
    clusters = salted_lookup_join(labels, add_salt_counts(component_ids), ["component"])
    return lookup_join(doc_sets, clusters, ["doc_id"]).select(
        "doc_id", "n_shingles", coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id per cluster and any with a null id, with all columns."""
    clusters = cluster_near_duplicates(docs, likeness)
    return exclude_documents(
        docs, clusters.filter(col("doc_id") != col("component_id")).select("doc_id")
    )
