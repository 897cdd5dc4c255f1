"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    make_documents,
    random_words,
    make_edge_case_documents,
    random_text,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    reference_connected_components,
    to_sorted_tuples,
)
from tierlake.llm import jaccard, queries, signature_tree
from tierlake.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from tierlake.llm.neighbourhoods import SimilarityConfig
from tierlake.llm.signature_tree import find_similar_sets
from tierlake.llm.sql import NEAR_DUPLICATE_CLUSTERS


def shingles(text: str, width: int) -> frozenset:
    words = text.encode().lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(
    sets: list, threshold: Fraction
) -> list[tuple[int, int, float]]:
    return [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if x and len(x & y) >= threshold * len(x | y)
    ]


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = [
            f"new{rng.randrange(9)}"
        ] * rng.randrange(2)
    return words


@pytest.fixture(scope="module")
def corpus() -> list[str]:
    """Build near-threshold clusters, a chain of successive edits, and mostly boilerplate texts."""
    rng = random.Random(0)
    boilerplate = random_words(60, seed=99)
    docs = [
        apply_random_edits(
            random_words(size, seed=size), rng.randrange(size // 25 + 2), rng
        )
        for size, copies in [(1, 9), (4, 9), (14, 30), (50, 30), (120, 150), (400, 20)]
        for _ in range(copies)
    ]
    for _ in range(40):
        docs.append(apply_random_edits(docs[-1], 8, rng))
    docs += [
        boilerplate + random_words(rng.randrange(3, 14), seed)
        for seed in range(500, 560)
    ]
    rng.shuffle(docs)
    return [" ".join(words) for words in docs]


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=40),
    st.booleans(),
)
def test_tree_traversal_matches_brute_force(sets, two_sided):
    sides = np.array([(-1) ** (i % 3) * two_sided for i in range(len(sets))])
    actual = find_similar_sets(
        [np.array(sorted(s)) for s in sets], sides, Fraction(3, 5)
    )
    pairs = brute_force_similar_pairs(sets, Fraction(3, 5))
    expected = [(a, b, s) for a, b, s in pairs if not two_sided or sides[a] != sides[b]]
    assert sorted((min(a, b), max(a, b), s) for a, b, s in zip(*actual)) == expected


def test_tree_traversal_prunes_most_pairs(monkeypatch):
    comparison_counts = []
    original_most_overlap = signature_tree._most_overlap

    def count_comparisons(left, right, a, b):
        comparison_counts.append(len(a))
        return original_most_overlap(left, right, a, b)

    monkeypatch.setattr(signature_tree, "_most_overlap", count_comparisons)
    duplicated_sets = [np.arange(50) * 1000 + i % 500 for i in range(1000)]
    assert (
        len(find_similar_sets(duplicated_sets, np.zeros(1000, int), Fraction(4, 5))[0])
        == 500
    )
    assert sum(comparison_counts) < 5000


@pytest.mark.parametrize(
    ("likeness", "tile_documents"),
    [
        (SimilarityConfig(), 128),
        (SimilarityConfig(), 6),
        (SimilarityConfig(2, 0.9), 16),
    ],
)
def test_clusters_match_brute_force(spark, corpus, likeness, tile_documents):
    sets = [shingles(text, likeness.words) for text in corpus]
    edges = [(a, b) for a, b, _ in brute_force_similar_pairs(sets, likeness.ratio)]
    clusters = reference_connected_components(range(len(sets)), edges)
    expected = [
        (doc_id, len(sets[doc_id]), min(cluster))
        for cluster in clusters
        for doc_id in cluster
    ]
    assert_rows_equal(
        cluster_near_duplicates(
            make_documents(spark, corpus), likeness, tile_documents
        ),
        expected,
    )


def test_pairs_match_brute_force(spark, corpus):
    sets = [shingles(text, 5) for text in corpus]
    canonical_ids = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    pairs_df, members_df = find_similar_pairs(
        make_documents(spark, corpus), tile_documents=20
    )
    expected = [
        pair
        for pair in brute_force_similar_pairs(sets, Fraction(4, 5))
        if {*pair[:2]} <= {*canonical_ids}
    ]
    assert_rows_equal(pairs_df, expected)
    assert_rows_equal(members_df.select("doc_id", "original"), enumerate(canonical_ids))


def make_near_duplicate_texts(kind: str, size: int) -> list[str]:
    """Generate variants of a single base text."""
    rng = random.Random(0)
    base_words = random_words(100, seed=1)

    def make_variant(index: int) -> list[str]:
        if kind == "alike to the model only":
            positions = rng.sample(range(100), 2)
            return [
                f"new{index}" if n in positions else word
                for n, word in enumerate(base_words)
            ]
        return base_words + [
            f"new{index}.{n}" for n in range(1 if kind == "all alike" else 15)
        ]

    base_docs = [base_words] * (kind == "alike to the model only")
    return [" ".join(words) for words in [*map(make_variant, range(size)), *base_docs]]


@pytest.mark.parametrize(
    ("kind", "classes"),
    [("all alike", 1), ("alike to the model only", 1), ("not quite", 1500)],
)
def test_many_similar_texts_avoid_quadratic_work(spark, monkeypatch, kind, classes):
    task_counts, original_links = [], jaccard._links

    def count_tasks(tasks, *args, **kwargs):
        task_counts.append(tasks.count())
        return original_links(tasks, *args, **kwargs)

    monkeypatch.setattr(jaccard, "_links", count_tasks)
    result_df = cluster_near_duplicates(
        make_documents(spark, make_near_duplicate_texts(kind, 1500)), tile_documents=16
    )
    assert result_df.select("component_id").distinct().count() == classes
    assert sum(task_counts) < 15 * 1500


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    texts = [
        "a b c d e f g h",
        "A\tb\vc  d e f g h i",
        "a b c d e f g",
        "é",
        "É",
        " ",
        " ",
    ]
    expected = [
        (0, 4, 0),
        (1, 5, 0),
        (2, 3, 2),
        (3, 1, 3),
        (4, 1, 4),
        (5, 0, 5),
        (6, 0, 6),
    ]
    assert_rows_equal(cluster_near_duplicates(make_documents(spark, texts)), expected)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark, "a b")
    extra_rows = [
        (5, random_text(59_000, seed=4)),
        (5, ""),
        (6, "A B"),
        (6, "other"),
        (7, "other"),
    ]
    all_docs = docs.unionByName(
        make_df(spark, "doc_id long, text string", extra_rows), True
    )
    components = [(1, 1), (2, 2), (3, 3), (4, 4), (None, None), (5, 4), (6, 3), (7, 3)]
    assert_rows_equal(
        cluster_near_duplicates(all_docs).drop("n_shingles").distinct(), components
    )
    assert_rows_equal(drop_near_duplicates(all_docs), to_sorted_tuples(docs))
    assert cluster_near_duplicates(docs.limit(0)).count() == 0


def test_query_matches_reference_sql(spark, exports):
    result_df = queries.near_duplicate_classes(spark, exports)
    assert_matches_sql(result_df, NEAR_DUPLICATE_CLUSTERS, exports)
