"""Look up predefined queries and their SQL equivalents by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hoopline.queries import (
    audits,
    baselines,
    careers,
    daily,
    features,
    feeds,
    loads,
    models,
    players,
    streams,
    teams,
)

MODULES = (
    loads,
    daily,
    careers,
    feeds,
    audits,
    features,
    baselines,
    models,
    teams,
    players,
    streams,
)


class Query(NamedTuple):
    run: Callable[[SparkSession, str], DataFrame]
    summary: str
    sql: str | None


def all_queries() -> dict[str, Query]:
    """Return every public query function by name, with its ``<NAME>_SQL`` constant if defined."""
    return {
        name: Query(
            function, inspect.getdoc(function), vars(module).get(f"{name.upper()}_SQL")
        )
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
