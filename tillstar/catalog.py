"""Registry of the queries that run against a data directory, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillstar.analytics import queries as analytics
from tillstar.ingest import queries as ingest
from tillstar.models import queries as models
from tillstar.plans import queries as plans
from tillstar.reports import queries as reports
from tillstar.warehouse import queries as warehouse

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (ingest, warehouse, plans, reports, analytics, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
