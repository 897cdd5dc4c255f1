"""Tests for URL rules and the boosted tree classifier. All URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from tests.llm.support import make_documents, random_words, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, to_sorted_tuples
from tierlake.llm.documents import bounded_sample
from tierlake.llm.urls import entropy, classify_urls, train_url_model

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"


def labelled_url(seed: int) -> tuple[str, bool]:
    """Return a (url, blocked) pair.

    Blocked URLs have a numbered host, a suspicious TLD or many query parameters.
    """
    rng, (host, directory, page) = random.Random(seed), random_words(3, seed)
    tld = rng.choice(["example", "test"])
    query = ""
    variant = seed % 8
    if variant == 0:
        host += str(rng.randrange(10**3, 10**6))
    elif variant == 1:
        tld = "invalid"
    elif variant in (2, 3):
        query = "?" + "&".join(["a=1"] * (rng.randint(4, 7) if variant == 2 else 1))
    return f"https://{host}.{tld}/{directory}/{page}{query}", variant < 3


@pytest.fixture(scope="module")
def model(spark):
    rows = [*map(labelled_url, range(900)), (None, True), ("https://x.test/", None)]
    labelled_df = with_conflicting_columns(
        make_df(spark, LABELLED_URLS_SCHEMA, rows * 2)
    )
    return train_url_model(labelled_df, max_examples=600, n_trees=5)


def test_model_classifies_unseen_urls(spark, model):
    urls, blocked = zip(*map(labelled_url, range(1000, 1200)))
    classified = classify_urls(
        make_df(spark, PAGES_SCHEMA, list(enumerate(urls))),
        make_df(spark, RULES_SCHEMA, []),
        model,
    )
    verdicts = to_sorted_tuples(classified.select("page_id", "verdict"))
    assert (
        sum((verdict == "block") == blocked[page_id] for page_id, verdict in verdicts)
        >= 196
    )


def test_longest_matching_rule_overrides_model(spark, model):
    rules = [
        ("invalid", "/", "allow"),
        ("Shop.invalid", "/es/", "block"),
        ("invalid", "/es/longer/", "allow"),
        ("invalid", "/es/equal", "allow"),
        ("both.test", "", "allow"),
        ("both.test", "", "block"),
        ("test", None, "block"),
    ]
    expected = {
        "x://a.SHOP.invalid/es/1?q=/#f": (
            "a.shop.invalid",
            "/es/1",
            "shop.invalid/es/",
            "block",
        ),
        "x://myshop.invalid/es/": ("myshop.invalid", "/es/", "invalid/", "allow"),
        "x://shop.invalid/ES/": ("shop.invalid", "/ES/", "invalid/", "allow"),
        "x://shop.invalid/es/equal": (
            "shop.invalid",
            "/es/equal",
            "shop.invalid/es/",
            "block",
        ),
        "://invalid/es/longer/": (
            "invalid",
            "/es/longer/",
            "invalid/es/longer/",
            "allow",
        ),
        "x://both.test#/a://b": ("both.test", "", "both.test", "block"),
        "x://É.invalid?/": ("É.invalid", "", None, "block"),
    }
    pages = make_df(spark, PAGES_SCHEMA, list(enumerate(expected)))
    classified = classify_urls(pages, make_df(spark, RULES_SCHEMA, rules), model).drop(
        "score"
    )
    assert_rows_equal(
        classified, [(page_id, *row) for page_id, row in enumerate(expected.values())]
    )


def test_handles_edge_case_rows(spark, model):
    long_path = "/" + "abc/" * 50_000
    rows = [
        (1, None),
        (2, ""),
        (3, "a.test/b"),
        (3, "a.test/b"),
        (None, f"x://a.test{long_path}"),
    ]
    pages = with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows))
    rules = make_df(spark, RULES_SCHEMA, [("test", "/", "allow")] * 2)
    classified = classify_urls(pages, rules, model).filter(
        "verdict IN ('allow', 'block')"
    )
    expected = [
        *((page_id, "", "", None) for page_id in (1, 2, 3, 3)),
        (None, "a.test", long_path, "test/"),
    ]
    assert_rows_equal(classified.drop("verdict", "score"), expected)
    assert classify_urls(pages.limit(0), rules, model).count() == 0


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], "allow"), ([("u", False), ("u", True)], "block")]
)
def test_empty_or_single_class_training_set_gives_constant_verdict(
    spark, labels, verdict
):
    model = train_url_model(make_df(spark, LABELLED_URLS_SCHEMA, labels))
    classified = classify_urls(
        make_df(spark, PAGES_SCHEMA, [(1, "x://a.test/")]),
        make_df(spark, RULES_SCHEMA, []),
        model,
    )
    assert_rows_equal(classified.select("verdict"), [(verdict,)])


def test_entropy_is_in_bits_per_character(spark):
    docs = make_documents(spark, ["", "aaa", "a😀", "aab."])
    assert_rows_equal(
        docs.select(entropy(col("text"))), [(0.0,), (0.0,), (1.0,), (1.5,)]
    )


def test_training_sample_is_bounded_and_deterministic(spark):
    samples = [
        to_sorted_tuples(bounded_sample(spark.range(0, 900, 1, n), "id", 100))
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and 70 < len(samples[0]) <= 100
    assert bounded_sample(spark.range(100), "id", 100).count() == 100
