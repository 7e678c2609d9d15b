"""Registry of all queries that run on a directory of tables, keyed by function name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlens.models import queries as models
from orderlens.plans.customers import queries as customers
from orderlens.plans.ingest import queries as ingest
from orderlens.plans.payments import queries as payments
from orderlens.plans.products import queries as products
from orderlens.plans.quality import queries as quality
from orderlens.plans.report import queries as report
from orderlens.plans.report import steps
from orderlens.plans.risk import queries as risk
from orderlens.plans.stored import queries as stored
from orderlens.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    report,
    steps,
    ingest,
    stored,
    quality,
    payments,
    customers,
    products,
    risk,
    streaming,
    models,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
