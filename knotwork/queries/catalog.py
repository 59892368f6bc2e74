"""Registry of the built-in analyses and their reference SQL, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from knotwork.queries import (
    communities,
    estimates,
    files,
    learning,
    paths,
    structure,
    updates,
)

Analysis = Callable[[SparkSession, str], DataFrame]

ANALYSES: dict[str, Analysis] = {
    name: function
    for module in (files, structure, paths, communities, updates, estimates, learning)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def sql_definition(name: str) -> str | None:
    """Return the reference DuckDB query for an analysis, or ``None`` if it cannot be expressed in SQL."""
    return getattr(inspect.getmodule(ANALYSES[name]), f"{name.upper()}_SQL", None)
