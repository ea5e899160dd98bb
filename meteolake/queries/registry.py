"""Registry of the queries available to the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from meteolake.queries import (
    cleaning,
    climate,
    collection,
    extraction,
    forecasts,
    lake,
    network,
    quality,
    streams,
)

_MODULES = (
    collection,
    lake,
    extraction,
    cleaning,
    streams,
    quality,
    climate,
    network,
    forecasts,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
