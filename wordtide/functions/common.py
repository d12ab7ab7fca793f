"""General-purpose column expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so that downstream filters reuse the result of an expensive expression.

    A filter on a plain alias is pushed down with the expression inlined at every reference. A filter on a
    generator's output is not pushed down.
    """
    return F.explode(F.array(expr))


def bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once even if ``func`` references it for every element of an array."""
    return F.transform(F.array(expr), lambda value: func(value))[0]


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in order, or ``''`` if there are none."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
