"""Registry of all queries by name, for the CLI and schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from highground.queries import (
    connectivity,
    elevation,
    estimates,
    evacuation,
    exposure,
    mapping,
    refuges,
    relocation,
    roads,
    streams,
    upkeep,
)

QUERY_MODULES = (
    evacuation,
    mapping,
    elevation,
    refuges,
    exposure,
    connectivity,
    roads,
    relocation,
    upkeep,
    streams,
    estimates,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
