"""Registry of all queries that run on a data folder, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from starloom.housing import queries as housing
from starloom.music import queries as music
from starloom.plans import queries as loads
from starloom.quality import queries as quality
from starloom.streaming import queries as streams


def collect_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = collect_queries(music, housing, quality, loads, streams)
