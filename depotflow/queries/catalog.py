"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from depotflow.queries import (
    estimates,
    forms,
    loads,
    orders,
    quality,
    sales,
    stock,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (forms, orders, stock, sales, quality, loads, streams, estimates)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
