"""Test license detection against brute-force template matching. Copyright holders are fictional."""

import random
import re
import textwrap
from itertools import accumulate, combinations

import pytest

from tests.llm.support import (
    assert_no_python_in_plan,
    make_documents,
    expected_edge_case_results,
    make_edge_case_documents,
    random_text,
)
from tests.support import assert_rows_equal, run_sql, to_sorted_tuples
from tierlake.llm import queries
from tierlake.llm.license_templates import TEMPLATES, LicenseTemplate
from tierlake.llm.licenses import scan_licenses


def collect_licenses(spark, texts, *scan_args) -> list[list[tuple]]:
    result_df = scan_licenses(make_documents(spark, texts), *scan_args)
    return [list(map(tuple, licenses)) for _, licenses in sorted(result_df.collect())]


def tokenize_text(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def bigrams(words: list[str]) -> set[tuple[str, str]]:
    return set(zip(words, words[1:]))


TEMPLATE_BIGRAMS = [(name, bigrams(tokenize_text(text))) for name, text in TEMPLATES]


def brute_force_license_matches(text: str, threshold: float) -> list[tuple]:
    words = tokenize_text(text)
    sentences = re.split(r"[.!?|]\s|\n", text)
    boundaries = sorted(
        {0, *accumulate(len(tokenize_text(sentence)) for sentence in sentences)}
    )

    def find_best_match(start: int, end: int) -> tuple:
        span_bigrams = bigrams(words[start:end])
        counts = (
            (name, len(span_bigrams & template), len(span_bigrams) + len(template))
            for name, template in TEMPLATE_BIGRAMS
        )
        return min(
            (-2 * n / total, name, end - start, start, end, n)
            for name, n, total in counts
        )

    accepted_spans, best_scores = [], {}
    matches = sorted(find_best_match(*span) for span in combinations(boundaries, 2))
    for neg_score, name, _, start, end, n_shared in matches:
        is_suppressed = any(
            a < end and start < b and n >= n_shared for a, b, n in accepted_spans
        )
        if -neg_score >= threshold and not is_suppressed:
            accepted_spans.append((start, end, n_shared))
            best_scores.setdefault(name, -neg_score)
    return list(best_scores.items())


@pytest.mark.parametrize("threshold", [0.85, 0.5])
def test_pruning_preserves_all_matches(spark, threshold):
    rng, texts = random.Random(0), []
    for template in [*TEMPLATES[:14] * 8, *TEMPLATES]:
        sampled_words = [word for word in template.text.split() if rng.random() > 0.05]
        texts.append(
            " ".join(
                [
                    *sampled_words,
                    random_text(rng.randrange(len(sampled_words) // 3 + 1), seed=1),
                ]
            )
        )
    expected = [brute_force_license_matches(text, threshold) for text in texts]
    assert collect_licenses(spark, texts, TEMPLATES, threshold) == expected


def test_edited_wrapped_and_repeated_licenses_match_brute_force(spark):
    rng, texts = random.Random(1), []
    for seed in range(30):
        parts = [
            rng.choice(TEMPLATES[:14]).text,
            random_text(seed, seed),
            rng.choice(TEMPLATES).text,
        ]
        sampled_words = [
            word for word in " ".join(parts).split() if rng.random() > 0.02
        ]
        lines = textwrap.wrap(" ".join(sampled_words), rng.randrange(40, 90))
        texts.append(
            "\n".join(line for line in lines for _ in range(rng.choice([1, 1, 1, 3])))
        )
    expected = [brute_force_license_matches(text, 0.85) for text in texts]
    assert sum(map(bool, expected)) > 15
    assert collect_licenses(spark, texts) == expected


def test_detects_every_template_anywhere_in_long_document(spark):
    prefix, suffix = (textwrap.fill(random_text(400, seed), 70) for seed in (1, 2))
    texts, expected = [], []
    for name, text in TEMPLATES:
        comment = textwrap.indent(textwrap.fill(text, 25, break_long_words=False), "# ")
        variants = [
            f"{text}\n\n{suffix}",
            f"{prefix}\n\n{text}\n\n{suffix}",
            f"{prefix}\n{comment}\n{suffix}",
            f"{prefix}. {' '.join(text.split())} | {suffix}",
        ]
        texts += variants
        expected += [[(name, 1.0)]] * len(variants)
    assert collect_licenses(spark, texts) == expected


def test_detects_adjacent_licenses_separately(spark):
    bsd2, bsd3, isc = (template.text for template in TEMPLATES[2:5])
    assert collect_licenses(spark, [bsd3 + bsd3, bsd2 + bsd3 + isc]) == [
        [("BSD-3-Clause", 1.0)],
        [("BSD-2-Clause", 1.0), ("BSD-3-Clause", 1.0), ("ISC", 1.0)],
    ]


def test_match_can_span_any_number_of_lines(spark):
    terms = textwrap.fill(random_text(3000, seed=1), 70)
    templates = [LicenseTemplate("Long", terms), LicenseTemplate("Short", "a b b c")]
    texts = [
        f"{random_text(2000, seed=2)}\n{terms}",
        "x y z\na\n" + "b\n" * 20_000 + "c",
    ]
    assert collect_licenses(spark, texts, templates) == [
        [("Long", 1.0)],
        [("Short", 1.0)],
    ]


def test_detects_license_as_file_comment_or_single_line(spark):
    mit, gpl = TEMPLATES[1].text, TEMPLATES[8].text
    comment = "".join(
        f"# {line}\n" for line in f"Copyright Ann Other\n{gpl}".splitlines()
    )
    texts = [
        f"MIT License\n\nCopyright (c) 2024 Ann Other\n{mit}",
        f"{comment}#\n{random_text(500, seed=1)}",
        f"{random_text(99, seed=2)}\nLICENSED under CC-BY-NC 4.0\nand yet\nAll rights reserved",
        "This work is licensed under the Made-Up License.",
    ]
    names = [
        [name for name, _ in matches] for matches in collect_licenses(spark, texts)
    ]
    assert names == [
        ["MIT"],
        ["GPL-3.0"],
        ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved"],
        [],
    ]


def test_detects_single_sentence_notice_in_long_line(spark):
    prefix = random_text(200, seed=1)
    suffix = random_text(200, seed=2)
    texts = [
        f"{prefix}. Licensed under the Apache License, Version 2.0. {suffix}",
        f"{prefix}\nCopyright 2024 Ann Other. All rights reserved\n{suffix}",
        "Home | Contact | Licensed under CC BY-NC 4.0 | Imprint",
        f"{prefix} not all rights reserved by law apply. {suffix}",
    ]
    names = [
        [name for name, _ in matches] for matches in collect_licenses(spark, texts)
    ]
    assert names == [
        ["Apache-2.0"],
        ["LicenseRef-All-Rights-Reserved"],
        ["CC-BY-NC-4.0"],
        [],
    ]


def test_tie_at_threshold_is_broken_by_license_id(spark):
    templates = [
        LicenseTemplate("B", "a b c"),
        LicenseTemplate("A", "b c d"),
        LicenseTemplate("Wordless", "x"),
    ]
    assert collect_licenses(spark, ["a b c d", "x"], templates, 0.8) == [
        [("A", 0.8)],
        [],
    ]


@pytest.mark.parametrize("characters", [3, 10])
def test_templates_over_broadcast_limit_use_multiple_passes(
    spark, monkeypatch, characters
):
    monkeypatch.setattr("tierlake.llm.licenses.CHARACTERS_PER_PASS", characters)
    templates = [
        LicenseTemplate("B", "a b c"),
        LicenseTemplate("C", "x y z"),
        LicenseTemplate("A", "b c d"),
    ]
    actual = collect_licenses(spark, ["a b c d", "a b c\nx y z"], templates, 0.8)
    assert actual == [[("A", 0.8)], [("B", 1.0), ("C", 1.0)]]


def test_empty_template_list_matches_nothing(spark):
    assert collect_licenses(spark, ["a b c"], []) == [[]]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark, "Released under the MIT License.")
    result_df = scan_licenses(docs).select("doc_id", "licenses.license")
    assert_rows_equal(result_df, expected_edge_case_results([], ["MIT"]))
    assert scan_licenses(docs.limit(0)).count() == 0


def test_query_detects_notices_without_python_udfs(spark, exports):
    result_df = queries.declared_licenses(spark, exports)
    assert_no_python_in_plan(result_df)
    notice_sql = "SELECT doc_id FROM documents WHERE contains(text, 'Released under the MIT License')"
    mit_df = result_df.filter("contains(licenses, 'MIT')").select("doc_id")
    assert_rows_equal(mit_df, to_sorted_tuples(run_sql(notice_sql, exports)))
