"""Registry of the named queries and their reference SQL."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from meterline.plans import (
    demand,
    durations,
    fares,
    feed,
    maps,
    models,
    monthly,
    positions,
    quality,
    reports,
    routes,
    storage,
    streams,
    summaries,
    zone_files,
)

_QUERY_MODULES = (
    feed,
    monthly,
    storage,
    zone_files,
    reports,
    demand,
    durations,
    fares,
    routes,
    quality,
    summaries,
    maps,
    positions,
    models,
    streams,
)


class Query(NamedTuple):
    """A named query's function, topic, description and optional reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    topic: str
    purpose: str
    sql: str | None


QUERIES = {
    name: Query(
        run=function,
        topic=module.__name__.rsplit(".", 1)[1],
        purpose=inspect.getdoc(function).splitlines()[0],
        sql=getattr(module, f"{name.upper()}_SQL", None),
    )
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
