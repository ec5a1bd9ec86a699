"""Helpers for building and combining column expressions."""

import operator
from collections.abc import Callable, Hashable, Iterable
from functools import cache, reduce, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

_Built = TypeVar("_Built")


def built_once(build: Callable[..., _Built]) -> Callable[..., _Built]:
    """Memoize an expression builder per SparkContext, since each step of building an expression calls the JVM."""
    cached_build = cache(lambda _context, *args: build(*args))

    @wraps(build)
    def wrapper(*args: Hashable) -> _Built:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def earliest_at_max(time_col: str, value_col: str) -> Column:
    """Aggregate to the earliest ``time_col`` at which ``value_col`` peaks. ``time_col`` must be numeric."""
    return F.max_by(time_col, F.struct(value_col, -F.col(time_col)))
