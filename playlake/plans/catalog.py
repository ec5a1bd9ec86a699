"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = ("reports", "gameplay", "edge", "log", "lake", "live", "estimates")


def get_topic_queries(topic: str) -> dict[str, Query]:
    """Return the queries for ``topic``, keyed by name."""
    module = import_module(f"{__package__}.{topic}.queries")
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries for all topics, keyed by name."""
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
