"""Tests for the generic quality checks, the configured rules and the jobs that apply them."""

import pytest
from pyspark.sql.functions import col, isnotnull

from tests.support import archive, assert_rows_equal, at, march_date, make_df
from tierlake.quality import checks, jobs, trends
from tierlake.quality.profiling import detect_schema_drift
from tierlake.quality.rules import compile_rules
from tierlake.sources.tables import read_table, write_table

NAME_PRESENT_RULE = ("named", "completeness", "name", "present", [], True, 0.4)


@pytest.fixture
def rules(spark):
    return lambda *rows: make_df(spark, "quality_rules", rows)


@pytest.fixture
def history(spark):
    """Return a factory for one rule's quality log: daily failure counts out of 10, from 1 March."""

    def make_log(*failure_counts: int | None):
        rows = [
            (1, at(day), "k", "named", 10, failed)
            for day, failed in enumerate(failure_counts, 1)
        ]
        return make_df(spark, "quality_log", rows)

    return make_log


def test_generic_checks_support_arbitrary_schemas(spark):
    df = make_df(
        spark, "a string, b string", [("x", "x"), ("x", None), (" ", "y"), (None, None)]
    )
    accuracy_rules = {"is_x": (isnotnull("b"), col("a") == "x")}
    assert_rows_equal(checks.check_completeness(df, ["a"]), [("a", 4, 1, 1, 2)])
    assert_rows_equal(
        checks.check_consistency(df, {"same": ("a", "b")}), [("same", 4, 2)]
    )
    assert_rows_equal(checks.check_accuracy(df, accuracy_rules), [("is_x", 2, 1)])
    integrity_df = checks.check_integrity(df, ["a"], parent=df.selectExpr("b AS a"))
    assert_rows_equal(integrity_df, [("key_unique", 4, 2), ("key_in_parent", 4, 1)])


def test_invalid_rules_are_skipped_with_reason(rules):
    invalid_rules = {
        "test": ("name", "rhymes", []),
        "field": ("colour", "present", []),
        "other_field": ("name", "same_as", ["colour"]),
        "one_limit": ("name", "in_range", ["1"]),
        "no_number": ("name", "in_range", ["low", "NaN"]),
        "null_limit": ("name", "in_range", [None, "1"]),
        "pattern": ("name", "matches", ["a)(b"]),
        "no_values": ("name", "one_of", []),
    }
    rules_df = rules(
        NAME_PRESENT_RULE,
        *((name, "k", *rule, True, 0.0) for name, rule in invalid_rules.items())
    )
    compiled = compile_rules(rules_df, ["name"])
    assert list(compiled.failures) == ["named"]
    assert compiled.skipped.keys() == invalid_rules.keys()
    assert "colour" in compiled.skipped["other_field"]


def test_retried_quality_run_is_logged_once(spark, rules, history, path):
    write_table(history(3), path)
    records_df = archive(spark, {4: [{"name": "x"}, {"name": " "}]})
    for _ in range(2):
        results_df, _ = jobs.monitor_loads(records_df, rules(NAME_PRESENT_RULE), path)
    assert_rows_equal(results_df, [(1, at(4, 22), "named", "completeness", 2, 1, True)])
    assert_rows_equal(
        read_table(spark, path).select("run_at", "failed"), [(at(1), 3), (at(4, 22), 1)]
    )


def test_quality_gate_holds_valid_records_of_failed_load(spark, rules, path):
    valid, invalid = {"name": " x "}, {"name": None}
    records_df = archive(spark, {4: [valid, valid, invalid], 5: [valid, invalid]})
    gated_df = jobs.gate_loads(records_df, rules(NAME_PRESENT_RULE), path).read()
    outcomes = ["published", "published", "quarantined", "held", "quarantined"]
    assert_rows_equal(gated_df.select("record_id", "outcome"), enumerate(outcomes))
    assert_rows_equal(
        gated_df.filter("outcome = 'held'").select("name", "failed_rules"),
        [(" x ", None)],
    )


def test_quality_gate_overwrites_only_processed_load_dates(spark, rules, path):
    for day, name in [(4, None), (5, None), (5, "mended")]:
        gate_table = jobs.gate_loads(
            archive(spark, {day: [{"name": name}]}), rules(NAME_PRESENT_RULE), path
        )
    expected = [(march_date(4), "quarantined"), (march_date(5), "published")]
    assert_rows_equal(gate_table.read().select("load_date", "outcome"), expected)


def test_large_rule_set_is_applied_in_multiple_passes(
    spark, rules, lake, path, monkeypatch
):
    monkeypatch.setattr("tierlake.quality.rules.RULES_PER_PASS", 2)
    fields = ["state", "name", "id", "phone", "city"]
    rules_df = rules(*((name, "k", name, "present", [], True, 0.0) for name in fields))
    records_df = archive(spark, {4: [{"name": "x", "phone": "1"}]})
    gated_df = jobs.gate_loads(records_df, rules_df, path, log_path=lake.summary).read()
    assert_rows_equal(gated_df.select("failed_rules"), [("city,id,state",)])
    log_df = read_table(spark, lake.summary).select("rule_name", "failed")
    assert_rows_equal(log_df, zip(fields, [1, 0, 1, 0, 1]))


def test_generic_checks_share_quality_log_with_configured_rules(spark, history, path):
    write_table(history(3), path)
    df = make_df(spark, "a string, b string", [("x", "x"), ("x", None)])
    reports = {
        "completeness": checks.check_completeness(df, ["b"]),
        "consistency": checks.check_consistency(df, {"b": ("a", "b")}, by=["b"]),
        "accuracy": checks.check_accuracy(
            df, {"is_x": (isnotnull("b"), col("a") == "x")}
        ),
        "integrity": checks.check_integrity(df, ["a"]),
    }
    for check_type in [*reports, "accuracy"]:
        log_table = jobs.log_quality(reports[check_type], path, at(2), check_type)
    expected = [
        (1, at(1), "k", "named", 10, 3),
        (None, at(2), "completeness", "b", 2, 1),
        (None, at(2), "consistency", "b", 2, 1),
        (None, at(2), "accuracy", "is_x", 1, 0),
        (None, at(2), "integrity", "key_unique", 2, 2),
    ]
    assert_rows_equal(log_table.read(), expected)


def test_incident_can_span_multiple_partitions(settings, rules, history):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    log_df = history(0, *[5] * 10, None, *[9] * 10, 4, 6)
    expected = [
        (1, "named", at(2), at(22), 20, 0.9, at(23)),
        (1, "named", at(24), at(24), 1, 0.6, None),
    ]
    assert_rows_equal(trends.find_incidents(log_df, rules(NAME_PRESENT_RULE)), expected)


def test_ongoing_breach_alerts_once(rules, history):
    expected = [
        (1, march_date(2), "critical", "named", None, None),
        (1, march_date(5), "recovered", None, None, "named"),
    ]
    assert_rows_equal(
        trends.build_alert_digest(history(0, 5, 6, None, 4), rules(NAME_PRESENT_RULE)),
        expected,
    )


def test_schema_drift_uses_last_value_of_duplicate_json_key(spark):
    body = '[{"taps": 1, "taps": "12", "open": {"a": 1, "a": 2}, "ID": "true"}, "{}"]'
    pages_df = make_df(spark, "feed_pages", [(1, 1, at(4), 1, 200, body)] * 2)
    new_fields_df = (
        detect_schema_drift(pages_df)
        .filter("verdict = 'new_field'")
        .drop("fetch_date", "verdict")
    )
    assert_rows_equal(
        new_fields_df,
        [("taps", "string", 1), ("open", "object", 1), ("ID", "string", 1)],
    )
