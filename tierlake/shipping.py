"""Serialization support for running Python tasks on executors without this library installed."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle the module's functions by value, so executors do not need to import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
