"""Registry of predefined queries by name. Each takes a SparkSession and a data directory."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from logtally.plans.content import queries as content
from logtally.plans.estimates import queries as estimates
from logtally.plans.health import queries as health
from logtally.plans.models import queries as models
from logtally.plans.quality import queries as quality
from logtally.plans.reading import queries as reading
from logtally.plans.reports import queries as reports
from logtally.plans.security import queries as security
from logtally.plans.traffic import queries as traffic
from logtally.plans.upkeep import queries as upkeep
from logtally.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    reports,
    reading,
    quality,
    upkeep,
    streaming,
    traffic,
    health,
    content,
    security,
    estimates,
    models,
)

QUERIES: dict[str, Query] = {
    name: value
    for module in _MODULES
    for name, value in vars(module).items()
    if isfunction(value)
    and value.__module__ == module.__name__
    and not name.startswith("_")
}
