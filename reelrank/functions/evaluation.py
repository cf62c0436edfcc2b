"""Helpers that control where an expression is evaluated in the query plan."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator to block predicate pushdown on the resulting column.

    Pushing a filter through a plain projection inlines the expression at every reference to the
    column. This repeats expensive work and can make the generated code too large to compile.
    """
    return explode(array(expr))
