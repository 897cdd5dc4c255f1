"""Test spaced-seed decontamination against a brute-force comparison of all window pairs."""

import random
from itertools import combinations

import pytest

from tests.llm.support import (
    assert_no_python_in_plan,
    make_documents,
    expected_edge_case_results,
    random_words,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, run_sql, to_sorted_tuples
from tierlake.llm import queries
from tierlake.llm.decontamination import SeedConfig, decontaminate, find_contamination


def make_benchmark(spark, *texts: str | None):
    return make_df(spark, "item_id long, text string", list(enumerate(texts)))


def collect_overlaps(
    spark, texts, items, seeding: SeedConfig = SeedConfig()
) -> list[list[tuple]]:
    result_df = find_contamination(
        make_documents(spark, texts), make_benchmark(spark, *items), seeding
    )
    return [list(map(tuple, overlaps)) for _, overlaps in sorted(result_df.collect())]


def brute_force_overlaps(
    doc: list[str], items: list[list[str]], seeding: SeedConfig
) -> list[tuple]:
    overlaps = []
    for item_id, item in enumerate(items):
        size = min(len(item), seeding.window)
        max_mismatches = size * seeding.substitutions // seeding.window
        starts = [
            start
            for start in range(len(doc) - size + 1)
            for item_start in range(len(item) - size + 1)
            if sum(doc[start + n] != item[item_start + n] for n in range(size))
            <= max_mismatches
        ]
        if starts:
            overlaps.append((item_id, min(starts), max(starts) + size))
    return overlaps


@pytest.mark.parametrize("seeding", [SeedConfig(), SeedConfig(9, 1, ("##-##",))])
def test_overlaps_match_brute_force(spark, seeding):
    rng = random.Random(0)
    items = [random_words(rng.randint(13, 30), seed, vocabulary=3) for seed in range(6)]
    docs = [
        random_words(rng.randint(0, 70), seed, vocabulary=3) for seed in range(100, 220)
    ]
    expected = [brute_force_overlaps(doc, items, seeding) for doc in docs]
    assert 10 < sum(map(bool, expected)) < 110
    assert (
        collect_overlaps(spark, map(" ".join, docs), map(" ".join, items), seeding)
        == expected
    )


def test_tolerates_two_substitutions_but_not_three(spark):
    item = random_words(13, seed=1)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("x" if n in positions else w for n, w in enumerate(item))
        for positions in substitutions
    ]
    actual = collect_overlaps(spark, texts, [" ".join(item)])
    assert actual == [
        [(0, 0, 13)] if len(positions) == 2 else [] for positions in substitutions
    ]


def test_handles_short_duplicate_null_and_empty_items(spark):
    short = random_text(8, seed=1)
    tiny = random_text(6, seed=2)
    texts = [
        "So: " + short.upper().replace(" ", ",\n"),
        short[:-1] + " x x x x x",
        tiny,
    ]
    actual = collect_overlaps(spark, texts, [None, short, short, tiny, ""])
    assert actual == [[(1, 1, 9)], [(1, 0, 8)], [(3, 0, 6)]]


@pytest.mark.parametrize(
    "seeding", [SeedConfig(), SeedConfig(9, 3, ("##",)), SeedConfig(5, 0, ("#####",))]
)
def test_items_of_varying_length_match_brute_force(spark, seeding):
    items = [random_words(size, seed=size) for size in range(1, 15)]
    variants = [
        ["x" if n in positions else word for n, word in enumerate(item)]
        for item in items
        for n_substitutions in range(3)
        for positions in combinations(range(len(item)), n_substitutions)
    ]
    docs = [
        *variants,
        *(["y", *variant, "z"] for variant in variants),
        *(item[1:] for item in items),
    ]
    expected = [brute_force_overlaps(doc, items, seeding) for doc in docs]
    assert {item_id for overlaps in expected for item_id, _, _ in overlaps} == set(
        range(len(items))
    )
    assert (
        collect_overlaps(spark, map(" ".join, docs), map(" ".join, items), seeding)
        == expected
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask survives"):
        SeedConfig(masks=("######",))


def test_handles_edge_case_rows(spark):
    passage = random_text(20, seed=1)
    docs = make_edge_case_documents(spark, passage)
    items = with_conflicting_columns(make_benchmark(spark, passage))
    result_df = find_contamination(docs, items).selectExpr("doc_id", "size(overlaps)")
    assert_rows_equal(result_df, expected_edge_case_results(0, 1))
    assert_rows_equal(
        decontaminate(docs, items), to_sorted_tuples(docs.filter("doc_id < 3"))
    )
    assert decontaminate(docs, items.limit(0)).count() == 6
    assert find_contamination(docs.limit(0), items).count() == 0


def test_query_flags_all_verbatim_matches_without_python_udfs(spark, exports):
    result_df = queries.benchmark_overlaps(spark, exports)
    assert_no_python_in_plan(result_df)
    verbatim_sql = "SELECT doc_id FROM documents d SEMI JOIN benchmark b ON contains(d.text, b.text)"
    flagged_ids = set(
        to_sorted_tuples(result_df.filter("contaminated").select("doc_id"))
    )
    verbatim_ids = set(to_sorted_tuples(run_sql(verbatim_sql, exports)))
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )
