"""Retail replenishment on Spark: generate branch order forms from sales and stock data."""

import sys

from pyspark import cloudpickle

from depotflow.plans.replenishment import Replenishment
from depotflow.plans.run import run_replenishment
from depotflow.rules import Rules
from depotflow.session import build_session
from depotflow.sinks.tables import Store
from depotflow.sources.tables import Tables

__all__ = [
    "Replenishment",
    "Rules",
    "Store",
    "Tables",
    "build_session",
    "run_replenishment",
]

# Pickle the few Python functions used in tasks by value, so executors don't need the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
