"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import (
    delivery,
    estimates,
    late_data,
    logs,
    producers,
    topics,
    trailing,
    watermarks,
    window_streams,
    windows,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    windows,
    late_data,
    topics,
    producers,
    window_streams,
    watermarks,
    trailing,
    delivery,
    logs,
    estimates,
)

# Register every public function defined in these modules as a query.
QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if inspect.getmodule(function) is module and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL for a query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
