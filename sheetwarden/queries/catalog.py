"""Look up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sheetwarden.queries import (
    analytics,
    forms,
    intake,
    logs,
    reporting,
    streams,
    tickets,
    validation,
)

_QUERY_MODULES = (
    intake,
    tickets,
    forms,
    validation,
    reporting,
    logs,
    streams,
    analytics,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
