"""Registry of predefined queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.queries import (
    behaviour,
    business,
    dashboard,
    jobs,
    learned,
    model,
    refresh,
    source,
    streams,
    validation,
)

QUERY_MODULES = (
    jobs,
    source,
    model,
    business,
    dashboard,
    validation,
    refresh,
    streams,
    behaviour,
    learned,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
