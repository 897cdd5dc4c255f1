"""Tests for fuzzy name matching and record linkage against brute-force references."""

import random
import re
from collections import defaultdict
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql.functions import collect_list, greatest, least

from tests.support import (
    assert_rows_equal,
    at,
    edit_distance,
    make_df,
    reference_connected_components,
    to_sorted_tuples,
)
from tierlake.analytics import duplicates, queries
from tierlake.operators.components import connected_components
from tierlake.operators.similarity import SMALL_BLOCK_SIZE, find_similar_texts
from tierlake.plans.consolidate import consolidate_listings
from tierlake.plans.queries import consolidate_duplicate_listings
from tierlake.quality.places import find_misspelt_countries
from tierlake.sources.exports import read_export


def random_texts(seed: int, count: int) -> list[str]:
    """Generate texts from a small alphabet so that many are similar; half share a fixed template."""
    rng = random.Random(seed)
    words = {"".join(rng.choices("abé😀", k=rng.randrange(7))) for _ in range(count)}
    return sorted(words | {f"the {word} brewing company" for word in words})


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def reference_name_pairs(curated) -> list[tuple]:
    listings_by_city, distances = defaultdict(set), {}
    for listing_id, country, city, name in to_sorted_tuples(
        curated.select("id", "country", "city", "name")
    ):
        if listing_id and country and city and len(name or "") >= 8:
            listings_by_city[country, lower(city)].add((listing_id, lower(name)))
    for listings in listings_by_city.values():
        for (a, a_name), (b, b_name) in combinations(sorted(listings), 2):
            if a != b and abs(len(a_name) - len(b_name)) <= 2:
                distances[a, b] = min(
                    distances.get((a, b), 3), edit_distance(a_name, b_name)
                )
    return [(*ids, distance) for ids, distance in distances.items() if distance <= 2]


def reference_linked_groups(curated) -> list[tuple]:
    rows = [
        row
        for row in to_sorted_tuples(curated.select("id", "phone", "website_url"))
        if row[0]
    ]
    ids_by_contact = defaultdict(list)
    for listing_id, phone, url in rows:
        digits = re.sub("[^0-9]", "", phone or "")
        normalized_url = re.sub("^https?://", "", lower(url or "")).removeprefix("www.")
        host = re.split("[/?#]", normalized_url)[0]
        if len(digits) >= 7 and digits.strip("0"):
            ids_by_contact["phone", digits].append(listing_id)
        if "." in host:
            ids_by_contact["site", host].append(listing_id)
    edges = [edge for ids in ids_by_contact.values() for edge in pairwise(ids)]
    groups = reference_connected_components([row[0] for row in rows], edges)
    return [
        (listing_id, min(group), len(group)) for group in groups for listing_id in group
    ]


@pytest.mark.parametrize("small_block", [4, SMALL_BLOCK_SIZE])
def test_similarity_self_join_matches_brute_force(spark, small_block):
    texts = random_texts(1, 90)
    df = make_df(spark, "text string", [(text,) for text in texts])
    actual = find_similar_texts(df, None, 2, small_block=small_block)
    text_cols = ["text", "other_text"]
    expected = [
        (a, b, n) for a, b in combinations(texts, 2) if (n := edit_distance(a, b)) <= 2
    ]
    assert_rows_equal(
        actual.select(least(*text_cols), greatest(*text_cols), "edit_distance"),
        expected,
    )


@pytest.mark.parametrize("max_edits", [0, 1, 3])
def test_similarity_join_of_two_inputs_matches_brute_force(spark, max_edits):
    sides = random_texts(2, 50), random_texts(3, 50)
    left, right = (
        make_df(spark, "text string", [(text,) for text in side]) for side in sides
    )
    expected = [
        (a, b, n) for a, b in product(*sides) if (n := edit_distance(a, b)) <= max_edits
    ]
    assert_rows_equal(
        find_similar_texts(left, right, max_edits, small_block=16), expected
    )


@pytest.mark.parametrize("edges_per_chunk", [16, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, edges_per_chunk):
    rng = random.Random(4)
    chain = pairwise(rng.sample(range(300), 300))
    star = [(1_000, leaf) for leaf in range(1_001, 1_100)]
    edges = [
        *chain,
        *star,
        *(tuple(rng.sample(range(2_000, 2_200), 2)) for _ in range(100)),
    ]
    labels = connected_components(
        make_df(spark, "a int, b int", edges), edges_per_chunk
    )
    actual = (
        labels.groupBy("component").agg(collect_list("node").alias("nodes")).collect()
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(sorted(row.nodes) for row in actual) == sorted(map(sorted, expected))


def test_name_matching_handles_edge_case_rows(spark):
    names = [
        "Old Mill Ales",
        "OLD MILL ALE",
        "old mill aless",
        "Öld Mill Ales",
        "Old Mil",
        None,
    ]
    locations = [("N", "Town"), ("N", "TOWN"), ("n", "Town"), ("N", ""), (None, "Town")]
    rng = random.Random(5)
    rows = [
        {
            "id": rng.choice([None, "", *"abcdefgh"]),
            "name": name,
            "country": country,
            "city": city,
        }
        for name, (country, city) in product(names * 2, locations)
    ]
    branch_fields = {"name": "Corner Taproom", "country": "N", "city": "Town"}
    rows += [{"id": f"branch {i}"} | branch_fields for i in range(140)]
    curated = make_df(spark, "stored_breweries", rows)
    assert_rows_equal(
        duplicates.find_similar_name_pairs(curated), reference_name_pairs(curated)
    )


def test_contact_grouping_handles_edge_case_rows(spark):
    # The phone numbers and websites are synthetic.
    contacts = [
        ("b", "555-0101", None),
        ("a", "(555) 01 01", "HTTP://WWW.One.example/x"),
        ("c", None, "one.example?y"),
        ("c", "555-0102", None),
        ("d", "5550102", None),
        ("e", "000-000-0000", "TBD"),
        ("f", "000-000-0000", "TBD"),
        ("", "555-0101", "two.example"),
        ("g", None, "two.example"),
    ]
    curated = make_df(spark, "id string, phone string, website_url string", contacts)
    expected = [
        *((listing_id, "a", 4) for listing_id in "abcd"),
        *((listing_id, listing_id, 1) for listing_id in "efg"),
    ]
    assert_rows_equal(duplicates.group_by_shared_contacts(curated), expected)


def test_duplicate_queries_match_reference_on_exports(spark, exports):
    curated = read_export(spark, exports, "stored_breweries")
    assert_rows_equal(
        queries.duplicate_listing_pairs(spark, exports), reference_name_pairs(curated)
    )
    assert_rows_equal(
        queries.linked_listing_groups(spark, exports), reference_linked_groups(curated)
    )


def test_misspelt_countries_map_to_closest_reference_name(spark):
    countries = make_df(
        spark, "countries", [(name,) for name in ["Norland", "Morland", "Ésmar", "Oz"]]
    )
    expected = [
        ("\tNORLAND\xa0", 1, "Norland", 0),
        ("orland", 2, "Morland", 1),
        ("ésmar", 1, "Ésmar", 0),
        ("E\N{COMBINING ACUTE ACCENT}smar", 1, "Ésmar", 2),
        ("", 1, "Oz", 2),
        ("Atlantis", 1, None, None),
    ]
    spellings = [name for name, row_count, *_ in expected for _ in range(row_count)]
    curated = make_df(
        spark, "country string", [(c,) for c in [*spellings, "Oz", "Unknown", None]]
    )
    assert_rows_equal(find_misspelt_countries(curated, countries), expected)


def reference_places(curated, reviews) -> list[tuple]:
    rows = [row for row in to_sorted_tuples(curated) if row[0]]
    ids = {row[0] for row in rows}
    verdicts = {(a, b): True for a, b, _ in reference_name_pairs(curated)}
    for _, a, b, _, is_match in sorted(
        to_sorted_tuples(reviews), key=lambda review: (review[3], review[0])
    ):
        if is_match is not None and {a, b} <= ids:
            verdicts[min(a, b), max(a, b)] = is_match

    def survivorship_key(row: tuple) -> list:
        return [-row[-1].timestamp(), *((value is None, value) for value in row[:-1])]

    places = []
    for group in reference_connected_components(
        ids, [pair for pair, is_match in verdicts.items() if is_match]
    ):
        survivor = min((row for row in rows if row[0] in group), key=survivorship_key)
        places.append((*survivor[:7], survivor[7] or None, *survivor[8:], len(group)))
    return places


def test_consolidation_matches_reference_on_exports(spark, exports):
    tables = [
        read_export(spark, exports, name)
        for name in ("stored_breweries", "pair_reviews")
    ]
    assert_rows_equal(
        consolidate_duplicate_listings(spark, exports), reference_places(*tables)
    )


def test_non_match_review_removes_only_the_direct_edge(spark, path):
    rng = random.Random(0)
    listings = [
        {"id": f"{n % 150:03}", "name": "old mill" + "s" * rng.randrange(7)}
        | {"city": f"c{n % 150 // 3}", "country": rng.choice(["N"] * 9 + [""])}
        | {"updated_at": at(rng.randint(1, 2))}
        for n in range(181)
    ]
    reviews = [
        (
            review_id,
            f"{n:03}",
            f"{n + rng.choice([-1, 1, 2]):03}",
            at(rng.randint(1, 2)),
            verdict,
        )
        for review_id, verdict in enumerate(
            [False, False, False, False, None, True] * 30
        )
        for n in [rng.randrange(155)]
    ]
    tables = make_df(spark, "stored_breweries", listings), make_df(
        spark, "pair_reviews", reviews
    )
    places = consolidate_listings(*tables, path)
    assert_rows_equal(places.read(), reference_places(*tables))
    listing_counts = places.side("id_map").read().groupBy("place_id").count()
    assert_rows_equal(
        listing_counts, to_sorted_tuples(places.read().select("id", "listing_count"))
    )
    assert (
        places.side("counts").read().groupBy().sum().first()[0]
        == listing_counts.count()
    )
