"""General-purpose column helpers."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    isnull,
    lit,
    map_from_arrays,
    xxhash64,
)


def column(value: Column | str) -> Column:
    """Accept a Column or a column name, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so that downstream filters reuse its result.

    Predicate pushdown inlines a projected expression into every filter that references it. A
    generator prevents this, while filters on other columns are still pushed down to the scan.
    """
    return explode_outer(array(expr))


def null_safe_hash(*values: Column | str) -> Column:
    """Return a 64-bit hash that, unlike plain ``xxhash64``, is sensitive to null positions."""
    return xxhash64(
        *(part for value in values for part in (isnull(value), column(value)))
    )


def matches_fully(text: Column | str, pattern: str) -> Column:
    """Return whether the entire string matches a regular expression."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def create_named_map(**values: Column) -> Column:
    """Build a map column from keyword arguments. Exploding it yields one row per argument."""
    return map_from_arrays(lit(list(values)), array(*values.values()))
