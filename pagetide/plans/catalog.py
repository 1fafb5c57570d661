"""Registry of named queries, used by the CLI and other callers that run queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pagetide.plans import (
    daily,
    editing,
    estimates,
    guarding,
    ingestion,
    reports,
    steps,
    streams,
    traffic,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    daily,
    upkeep,
    ingestion,
    traffic,
    reports,
    editing,
    guarding,
    streams,
    estimates,
    steps,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
