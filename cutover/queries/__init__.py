"""Named queries: each is a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` is a ``Workspace`` directory. Queries that write files read them back and return the
result; ``Workspace.output`` determines the output path.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cutover.queries import (
    catalog,
    drafts,
    forecasts,
    graphs,
    intake,
    planning,
    reports,
    status_log,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    reports,
    graphs,
    planning,
    catalog,
    status_log,
    intake,
    drafts,
    upkeep,
    streams,
    forecasts,
)


def all_queries() -> dict[str, Query]:
    """Return all query functions keyed by name, in ``AREAS`` order."""
    return {
        name: member
        for module in AREAS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
