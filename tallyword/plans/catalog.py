"""Registry for looking up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyword.plans import (
    baselines,
    comments,
    features,
    forests,
    sketches,
    streams,
    text,
    word_scores,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    comments,
    text,
    word_scores,
    features,
    baselines,
    forests,
    sketches,
    streams,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
