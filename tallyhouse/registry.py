"""Registry of named jobs that require only a directory of input tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.loads import queries as loads
from tallyhouse.models import queries as models
from tallyhouse.plans import queries as reports

Query = Callable[..., DataFrame]
"""A function that takes ``(spark, data_dir)``. Any additional parameters have defaults."""


def discover_queries() -> dict[str, Query]:
    """Discover the ``queries`` modules' public functions, so new ones need no registration."""
    return {
        name: function
        for module in (reports, loads, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
