"""Aggregates for the sufficient statistics of a least-squares fit.

They are plain sums, so partial aggregation reduces a group of any size to a few numbers before the
shuffle. ``starweigh.tasks.linear_algebra`` solves the normal equations.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column
from pyspark.sql.functions import count, expr

from starweigh.functions.columns import sql_array


def normal_equations(features: Sequence[str], target: str) -> list[Column]:
    """Build aggregates ``n_rows``, ``gram`` (row-major upper triangle of X'X) and ``moment`` (X'y).

    The features and the target are column names or other SQL operands.
    """
    gram = (f"sum({a} * {b})" for a, b in combinations_with_replacement(features, 2))
    moment = (f"sum({feature} * {target})" for feature in features)
    return [
        count("*").alias("n_rows"),
        expr(sql_array(gram)).alias("gram"),
        expr(sql_array(moment)).alias("moment"),
    ]
