"""Helpers for building boolean column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def in_range(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Apply SQL's inclusive `BETWEEN`, which unlike `Column.between` evaluates the value only once."""
    return call_function("between", value, lit(lower_bound), lit(upper_bound))
