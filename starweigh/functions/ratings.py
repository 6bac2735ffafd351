"""The rating scale and validity checks for rating rows."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from starweigh.functions.columns import ColumnOrName, as_column

# Ratings range from 0.5 to 5 stars, in half-star increments.
LOWEST_RATING = 0.5
HIGHEST_RATING = 5.0
RATING_STEP = 0.5


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < math.inf


def is_complete() -> Column:
    """Check that a row has a user id, a movie id, a timestamp and a finite rating. Never null."""
    not_null = " AND ".join(
        f"{name} IS NOT NULL" for name in ("user_id", "movie_id", "rating", "ts")
    )
    return expr(not_null) & is_finite("rating")


def is_on_scale(rating: ColumnOrName) -> Column:
    """Check that a rating is one of 0.5, 1, ..., 5."""
    rating = as_column(rating)
    return rating.between(LOWEST_RATING, HIGHEST_RATING) & (rating % RATING_STEP == 0)


def clip_to_scale(prediction: ColumnOrName) -> Column:
    """Clip a prediction to the bounds of the rating scale, preserving nulls."""
    prediction = as_column(prediction)
    return (
        when(prediction < LOWEST_RATING, LOWEST_RATING)
        .when(prediction > HIGHEST_RATING, HIGHEST_RATING)
        .otherwise(prediction)
    )
