"""Helpers for building and combining predicates on nullable columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(*col_names: str) -> Column:
    """Return whether all the named columns are non-null."""
    return all_of(col(col_name).isNotNull() for col_name in col_names)


def is_pending() -> Column:
    """Return whether a row awaits monitoring. Rows with a null ``processed`` are not pending."""
    return ~col("processed")
