"""Registry of queries that can be run by name on a directory of raw tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hirelens.dimensions import queries as dimensions
from hirelens.marts import queries as marts
from hirelens.models import queries as models
from hirelens.plans import queries as plans
from hirelens.profiling import queries as profiling
from hirelens.reports import queries as reports
from hirelens.streaming import queries as streaming

# Every public function in a `queries` module takes a session and the source directory, then only optional arguments.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, profiling, dimensions, marts, reports, streaming, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
