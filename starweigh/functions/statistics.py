"""Statistical helpers shared by the profiles and the models."""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, sqrt

from starweigh.functions.columns import ColumnOrName, as_column

COMPARISON_DECIMALS = 9


def root_mean_square(error: ColumnOrName) -> Column:
    """Aggregate the non-null errors to their root mean square, or null if there are none."""
    error = as_column(error)
    return sqrt(avg(error * error))


def shrunken_mean(value: ColumnOrName, penalty: float) -> Column:
    """Aggregate to a regularised mean, as if the group held ``penalty`` additional zeros."""
    return F.sum(value) / (count(value) + penalty)


def round_for_comparison(value: ColumnOrName) -> Column:
    """Round a value so that floating-point summation order does not affect rankings."""
    return F.round(value, COMPARISON_DECIMALS)


def dot(left: str, right: str, length: int) -> Column:
    """Compute the dot product of two named array columns, or null if either is null.

    The sum is unrolled because ``zip_with`` and ``aggregate`` are interpreted, not code-generated.
    """
    return expr(
        " + ".join(f"{left}[{index}] * {right}[{index}]" for index in range(length))
    )


def student_quantile(probability: float, dof: int) -> float:
    """Compute an upper quantile of Student's t distribution by numerically integrating its density."""
    angles = np.linspace(0, math.pi / 2, 100_001)
    t = np.tan(angles)
    log_gamma_ratio = math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
    log_density = log_gamma_ratio - (dof + 1) / 2 * np.log1p(t * t / dof)
    integrand = np.exp(log_density) / math.sqrt(dof * math.pi) * (1 + t * t)
    cdf = 0.5 + (np.cumsum(integrand) - (integrand + integrand[0]) / 2) * angles[1]
    return math.tan(np.interp(probability, cdf, angles))
