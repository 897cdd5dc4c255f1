"""Tests for column expressions. The malformed JSON inputs are synthetic."""

import math
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import lit

from tests.support import assert_rows_equal, at, march_date, make_df
from tierlake.functions import documents, geo, text, utc


@pytest.fixture
def assert_maps(spark):
    """Return a helper asserting that a string-column expression maps each input to its expected value."""

    def check(column_fn, expected: dict) -> None:
        input_df = make_df(spark, "value string", [(value,) for value in expected])
        assert_rows_equal(
            input_df.select("value", column_fn("value").alias("result")),
            expected.items(),
        )

    return check


def test_trimmed_or_null_strips_only_ascii_spaces(assert_maps):
    expected = {" a b ": "a b", "\ta ": "\ta", "\xa0a": "\xa0a", "  ": None, None: None}
    assert_maps(text.trimmed_or_null, expected)


def test_only_decimal_numbers_are_cast_to_double(assert_maps):
    valid = {"1": 1.0, " -1.5 ": -1.5, "+.5": 0.5, "5.": 5.0, "1E2": 100.0}
    invalid = [
        "",
        ".",
        "1,5",
        "NaN",
        "Infinity",
        "1.5d",
        "0x1p3",
        "1\n",
        "\t1",
        "1e",
        "١",
        None,
    ]
    assert_maps(text.decimal_number, valid | dict.fromkeys(invalid))


def test_format_mask_matches_non_placeholder_characters_literally(assert_maps):
    expected = {
        "B1 C2_": True,
        "Z1 C2_": False,
        "B1 C2x": False,
        "B1 c2_": False,
        "B1": False,
    }
    assert_maps(lambda value: text.matches_format_mask(value, lit("B9 A9_")), expected)


def test_phone_keys(assert_maps):
    assert_maps(
        text.phone_key, {"(555) 01-23": "5550123", "555012": None, "000-000-0000": None}
    )


def test_site_keys(assert_maps):
    expected = {
        "HTTPS://WWW.Ale.example/a.b?c": "ale.example",
        "www.www.ale.example#top": "www.ale.example",
        "http://www.ale/a.b": None,
    }
    assert_maps(text.site_key, expected)


def test_array_length_requires_complete_valid_json_array(assert_maps):
    valid = {
        "[]": 0,
        " [\n] ": 0,
        '[{"a": 1}, {"unused": {}}]': 2,
        '[1, null, "x", []]': 4,
    }
    invalid = [
        "",
        "null",
        "{}",
        "[1",
        "[1] x",
        "[1],[2]",
        '[1],"a":2',
        "['a']",
        "[NaN]",
        None,
    ]
    assert_maps(documents.array_length, valid | dict.fromkeys(invalid))


def test_array_length_rejects_input_that_escapes_json_wrapper(assert_maps):
    suffixes = [
        '],"x":[1',
        "]}}",
        ']},"around":{"x":[[1]',
        ']},"y":{"x":[1',
        '],"whole":true}',
    ]
    assert_maps(documents.array_length, {f"[1]{suffix}": None for suffix in suffixes})


def test_quote_numbers_affects_only_specified_fields(assert_maps):
    unchanged = ['{"id": 12}', '{"other": 1.50}', '{"x": "\\"id\\": 1.50"}']
    expected = {'{"id" : -0, "id":1.50E+1}': '{"id" : "-0", "id":"1.50E+1"}'}
    assert_maps(
        lambda body: documents.quote_numbers(body, ["id"]),
        expected | {doc: doc for doc in unchanged},
    )


def test_parse_array_records_preserves_element_positions(assert_maps):
    expected = {
        '[{"id": 7, "other": [1]}, {}]': [{"id": "7"}, {"id": None}],
        r'[1, {"id": "a"}, "{\"id\": \"b\"}", null]': [None, {"id": "a"}, None, None],
        '{"id": "a"}': None,
    }
    assert_maps(lambda body: documents.parse_array_records(body, ["id"]), expected)


def test_outline_preserves_field_names_and_types(assert_maps):
    expected = {
        r'{"a1": "x\"y: 22", "b": 345, "c": null}': '{"a1": "", "b": 3, "c": null}'
    }
    assert_maps(documents.outline, expected)


def test_utc_functions_ignore_session_time_zone(spark):
    df = make_df(spark, "t timestamp", [(at(4, 23.9),)])
    actual_df = df.select(
        utc.utc_date("t"), utc.utc_hour("t"), utc.at_hour(utc.utc_date("t"), 21)
    )
    assert_rows_equal(actual_df, [(march_date(4), at(4, 23), at(4, 21))])


def test_naive_run_time_is_treated_as_utc():
    assert utc.resolve_run_time(datetime(2024, 3, 4)) == datetime(
        2024, 3, 4, tzinfo=UTC
    )


def test_great_circle_distance_handles_antimeridian_and_antipodes(spark):
    pairs_df = make_df(spark, "a double, b double", [(179.5, -179.5), (0.0, 180.0)])
    actual_df = pairs_df.select(geo.great_circle_m("a", lit(0.0), "b", lit(0.0)))
    assert_rows_equal(
        actual_df, [(math.radians(arc) * geo.EARTH_RADIUS_M,) for arc in (1, 180)]
    )
