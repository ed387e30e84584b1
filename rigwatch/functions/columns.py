"""General-purpose column helpers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its mapping key, for use in ``select``, ``groupBy`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def prevent_filter_pushdown(expensive_expr: Column) -> Column:
    """Stop an expression from being inlined into downstream filters, which cannot be pushed below a generator."""
    return F.explode(F.array(expensive_expr))
