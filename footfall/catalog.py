"""Registry of named queries that run against a snapshot directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import orders
from footfall.plans.archives import queries as archives
from footfall.plans.comments import queries as comments
from footfall.plans.community import queries as community
from footfall.plans.weblog import queries as weblog
from footfall.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_snapshot_queries() -> dict[str, Query]:
    """Return the query modules' public functions that take `(spark, folder)`, keyed by name."""
    return {
        name: function
        for module in (archives, comments, community, weblog, streaming, orders)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }
