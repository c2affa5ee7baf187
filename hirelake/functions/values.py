"""General-purpose expressions and aggregates."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake import schemas


def bind_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that the optimiser does not inline it into filters."""
    return F.explode(F.array(value))


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Create an array or map literal that is as fast to build for 100,000 elements as for ten."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def long_array_literal(values: Iterable[int]) -> Column:
    """Create an ``array<bigint>`` literal."""
    return collection_literal(list(values), "array<bigint>")


def decimal_mean(value: Column | str) -> Column:
    """Aggregate: return a decimal column's mean, rounded half up to six places; null if no values."""
    return mean_from_total(F.sum(value), F.count(value))


def mean_from_total(total: Column, count: Column) -> Column:
    """Divide a decimal total by a count, rounding once, half up, to six decimal places."""
    return F.try_divide(total.cast(schemas.MEAN), count).cast(schemas.MEAN)


def last_non_null(column: str, order: str) -> Column:
    """Aggregate: return the last non-null value of ``column``, ordered by the ``order`` column."""
    return F.expr(f"max_by({column}, IF({column} IS NULL, NULL, {order}))")
