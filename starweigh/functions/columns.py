"""Helpers for building column expressions.

Wide expressions, such as one sum per penalty, are written as SQL strings. Building them from Column
operators would cost a JVM call for every expression node.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def sql_double(value: float | None) -> str:
    """Format a number as a SQL double without losing precision."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def sql_array(items: Iterable[object]) -> str:
    """Format SQL expressions or integers as a SQL array."""
    return f"array({', '.join(map(str, items))})"
