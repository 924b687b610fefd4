"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfmeter.queries import (
    audits,
    documents,
    estimates,
    identifiers,
    loads,
    reports,
    requests,
    streams,
    usage,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        usage,
        identifiers,
        documents,
        loads,
        requests,
        audits,
        reports,
        streams,
        estimates,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
