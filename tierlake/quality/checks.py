"""Generic completeness, consistency, accuracy and integrity checks.

Every check returns one row per rule (and per value of `by`), with the number of rows `checked` and
the number that `failed`. Rows with the same value in the integer column `once_per` count once.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    trim,
    when,
)

from tierlake.functions.text import ColumnOrName, as_column
from tierlake.operators.counting import count_where


def _count_per_rule(
    df: DataFrame,
    rule_exprs: Mapping[str, Column],
    metrics: Mapping[str, Callable[[str], Column]],
    by: Sequence[str],
    once_per: str | None,
) -> DataFrame:
    """For each `rule_name`, count the rows whose rule result satisfies each metric's predicate."""
    flags = {f"_rule{index}": name for index, name in enumerate(rule_exprs)}
    flagged = df.withColumns({flag: rule_exprs[name] for flag, name in flags.items()})
    conditions = {
        f"{flag}_{name}": predicate(flag)
        for flag in flags
        for name, predicate in metrics.items()
    }
    counts = count_where(flagged, conditions or {"_rows": lit(True)}, by, once_per)
    results = [
        struct(lit(rule), *(col(f"{flag}_{name}").alias(name) for name in metrics))
        for flag, rule in flags.items()
    ]
    metric_fields = ", ".join(f"{name}: long" for name in metrics)
    results_array = array(*results).cast(
        f"array<struct<rule_name: string, {metric_fields}>>"
    )
    return counts.select(*by, inline(results_array))


def count_failures(
    df: DataFrame,
    failure_conditions: Mapping[str, Column],
    by: Sequence[str] = (),
    once_per: str | None = None,
) -> DataFrame:
    """Evaluate all rules in one pass. A condition is true on failure and null if not applicable."""
    return _count_per_rule(
        df, failure_conditions, {"checked": isnotnull, "failed": col}, by, once_per
    )


def check_completeness(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    once_per: str | None = None,
) -> DataFrame:
    """Count null and blank values in each required column, identified by `field_name`."""
    is_blank = {name: trim(col(name).cast("string")) == "" for name in columns}
    metrics = {"checked": lambda _: lit(True), "null_count": isnull, "blank_count": col}
    return (
        _count_per_rule(df, is_blank, metrics, by, once_per)
        .withColumnRenamed("rule_name", "field_name")
        .withColumn("failed", col("null_count") + col("blank_count"))
    )


def check_consistency(
    df: DataFrame,
    rules: Mapping[str, tuple[ColumnOrName, ColumnOrName]],
    by: Sequence[str] = (),
    once_per: str | None = None,
) -> DataFrame:
    """Count the rows where a rule's two expressions differ, using null-safe equality."""
    mismatches = {
        name: ~as_column(a).eqNullSafe(as_column(b)) for name, (a, b) in rules.items()
    }
    return count_failures(df, mismatches, by, once_per)


def check_accuracy(
    df: DataFrame,
    rules: Mapping[str, tuple[Column, Column]],
    by: Sequence[str] = (),
    once_per: str | None = None,
) -> DataFrame:
    """Count the rows that violate each rule, given as a (precondition, constraint) pair."""
    violations = {
        name: when(precondition, ~coalesce(constraint, lit(False)))
        for name, (precondition, constraint) in rules.items()
    }
    return count_failures(df, violations, by, once_per)


def check_integrity(
    df: DataFrame,
    keys: Sequence[str],
    parent: DataFrame | None = None,
    *,
    unique: str | None = "key_unique",
    in_parent: str | None = "key_in_parent",
    parent_covered: str | None = None,
) -> DataFrame:
    """Count duplicate and orphan keys (null-safe) with a single shuffle of pre-aggregated keys.

    Each keyword argument sets a rule's name, or disables the rule if None: `unique` fails every
    row with a duplicate key, `in_parent` every row whose key is missing from `parent`, and
    `parent_covered` every distinct key of `parent` that is missing from `df`.
    """
    tagged_keys = df.select(*keys, lit(True).alias("_own"))
    if parent is None:
        in_parent = parent_covered = None
    else:
        tagged_keys = tagged_keys.union(parent.select(*keys, lit(False)))
    key_counts = tagged_keys.groupBy(*keys).agg(
        count_if("_own").alias("_rows"), bool_or(~col("_own")).alias("_in_parent")
    )
    row_count = col("_rows")
    has_parent = col("_in_parent")
    rules = [
        (unique, row_count, row_count > 1),
        (in_parent, row_count, ~has_parent),
        (parent_covered, has_parent.cast("long"), row_count == 0),
    ]
    results = [
        struct(
            lit(name).alias("rule_name"),
            coalesce(F.sum(weight), lit(0)).alias("checked"),
            coalesce(F.sum(when(is_failure, weight)), lit(0)).alias("failed"),
        )
        for name, weight, is_failure in rules
        if name
    ]
    return key_counts.agg(array(*results).alias("_results")).select(inline("_results"))
