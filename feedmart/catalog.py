"""Named query registry. Each query takes a session and a snapshot path and returns a DataFrame."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from feedmart.plans.ingest import queries as ingest
from feedmart.plans.marts import queries as marts
from feedmart.plans.monitoring import queries as monitoring
from feedmart.plans.quality import queries as quality
from feedmart.plans.refresh import queries as refresh
from feedmart.plans.reports import queries as reports
from feedmart.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (refresh, ingest, marts, quality, monitoring, reports, streaming)
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
