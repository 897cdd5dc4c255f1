"""Compile data quality rules from a configuration table into Spark expressions.

A rule applies a test, with its `args`, to one trimmed field. `present` fails on blank values and
`same_as` on values that differ from another field. `in_range`, `matches` and `one_of` allow blanks.
"""

import logging
import re
from collections.abc import Collection
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tierlake.functions.conditions import in_range
from tierlake.functions.text import (
    DECIMAL_PATTERN,
    decimal_number,
    is_full_match,
    trimmed_or_null,
)
from tierlake.operators.joins import broadcast_if_small, lookup_join

logger = logging.getLogger(__name__)

# Each rule adds an expression, and query plans with too many expressions are slow to compile.
RULES_PER_PASS = 200


class InvalidRuleError(ValueError):
    """Raised when a rule has an unknown field, an unknown test or invalid arguments."""


@dataclass(frozen=True)
class RuleSet:
    """Compiled rules from a configuration table, keyed by rule name.

    Attributes:
        failures: Non-null failure condition for each valid rule.
        skipped: Reason each invalid rule was skipped.
    """

    failures: dict[str, Column]
    skipped: dict[str, str]

    def passes(self) -> list[dict[str, Column]]:
        """Split the failure conditions, sorted by name, into batches of up to `RULES_PER_PASS`."""
        sorted_rules = sorted(self.failures.items())
        offsets = range(0, len(sorted_rules) or 1, RULES_PER_PASS)
        return [
            dict(sorted_rules[offset : offset + RULES_PER_PASS]) for offset in offsets
        ]


def _resolve_field(name: str, fields: Collection[str]) -> Column:
    if name not in fields:
        raise InvalidRuleError(f"unknown field {name!r}")
    return trimmed_or_null(name)


def _is_number(text: str) -> bool:
    return re.fullmatch(DECIMAL_PATTERN, text) is not None


def _is_valid_regex(spark: SparkSession, pattern: str) -> bool:
    """Return whether `pattern` is valid for full matching in Spark, which uses Java regexes."""
    try:
        for regex in (pattern, f"(?:{pattern})"):
            spark._jvm.java.util.regex.Pattern.compile(regex)
    except (Py4JJavaError, IllegalArgumentException):
        return False
    return True


def _build_failure_condition(
    spark: SparkSession, rule: Row, fields: Collection[str]
) -> Column:
    value = _resolve_field(rule.field_name, fields)
    match rule.test_name, rule.args:
        case "present", _:
            return value.isNull()
        case "same_as", [str(other_field)]:
            return ~value.eqNullSafe(_resolve_field(other_field, fields))
        case "in_range", [str(lower), str(upper)] if _is_number(lower) and _is_number(
            upper
        ):
            is_valid = in_range(
                decimal_number(rule.field_name), float(lower), float(upper)
            )
        case "matches", [str(pattern)] if _is_valid_regex(spark, pattern):
            is_valid = is_full_match(value, pattern)
        case "one_of", [_, *_] as allowed_values:
            is_valid = value.isin(allowed_values)
        case "same_as" | "in_range" | "matches" | "one_of", args:
            raise InvalidRuleError(f"unusable arguments {args!r}")
        case unknown_test, _:
            raise InvalidRuleError(f"unknown test {unknown_test!r}")
    return value.isNotNull() & ~coalesce(is_valid, lit(False))


def compile_rules(rule_configs: DataFrame, fields: Collection[str]) -> RuleSet:
    """Compile the configured rules against `fields`, logging and skipping invalid ones."""
    failures, skipped = {}, {}
    for rule in rule_configs.collect():
        try:
            failures[rule.rule_name] = _build_failure_condition(
                rule_configs.sparkSession, rule, fields
            )
        except InvalidRuleError as error:
            logger.warning("Rule %s is skipped: %s", rule.rule_name, error)
            skipped[rule.rule_name] = str(error)
    return RuleSet(failures, skipped)


def flag_breaches(results: DataFrame, rule_configs: DataFrame) -> DataFrame:
    """Inner-join results to their rule configs and flag failure rates above the threshold."""
    is_breached = col("failed") / col("checked") > col("max_failed_share")
    results_with_config = lookup_join(
        results, broadcast_if_small(rule_configs), ["rule_name"], "inner"
    )
    return results_with_config.withColumn("breached", is_breached)
