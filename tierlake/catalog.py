"""Registry of named queries. Each takes a SparkSession and a directory of exported tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tierlake.analytics import queries as analytics
from tierlake.learning import queries as learning
from tierlake.operators import queries as operators
from tierlake.plans import queries as plans
from tierlake.quality import queries as quality
from tierlake.sources import queries as sources
from tierlake.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, sources, operators, quality, analytics, streaming, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
