"""Registry of built-in queries. Each takes a session and a data path and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ranktide.analytics import queries as analytics
from ranktide.models import queries as models
from ranktide.operators import queries as operators
from ranktide.plans import queries as plans
from ranktide.sources import queries as sources
from ranktide.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, sources, operators, analytics, models, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
