"""Prediction intervals that widen for users and movies with few ratings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
)

from starweigh.functions.columns import sql_double
from starweigh.functions.least_squares import normal_equations
from starweigh.functions.ratings import HIGHEST_RATING, LOWEST_RATING
from starweigh.models.effects import MOVIE, USER, EffectsModel, Rows
from starweigh.storage.scratch import materialize
from starweigh.storage.versions import Version, VersionedFolder
from starweigh.tasks.linear_algebra import build_symmetric_matrices

COVERAGE = 0.9

# An effect's uncertainty is 1 with no ratings and falls to 0.5 at this rating count.
_UNCERTAINTY_HALVING_COUNT = 5
_UNCERTAINTY_TERMS = (USER, MOVIE)


@dataclass(frozen=True)
class PredictionIntervalModel:
    """An effects model with prediction intervals.

    The squared half-width is a weighted sum of a constant, user uncertainty and movie uncertainty.
    """

    effects: EffectsModel
    weights: Sequence[float]

    def predict(self, df: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
        """Add ``prediction``, ``rating_low`` and ``rating_high``.

        The interval falls back to the full rating scale when the prediction is null.
        """
        half_width = _interval_half_width(self.weights)
        prediction = col("prediction")
        return self.effects.predict(df, catalog).withColumns(
            {
                "rating_low": coalesce(prediction - half_width, lit(LOWEST_RATING)),
                "rating_high": coalesce(prediction + half_width, lit(HIGHEST_RATING)),
            }
        )

    def save(self, folder: VersionedFolder) -> Version:
        """Commit the effects and the weights as one version."""
        return self.effects.save(folder, range_weights=list(self.weights))

    @classmethod
    def load(cls, version: Version) -> PredictionIntervalModel:
        """Load a model written by ``save``."""
        return cls(EffectsModel.load(version), version.details["range_weights"])


def fit_prediction_intervals(
    model: EffectsModel,
    ratings: Rows,
    catalog: DataFrame | None,
    coverage: float = COVERAGE,
) -> PredictionIntervalModel:
    """Calibrate prediction intervals on the model's training ratings, without refitting it.

    Each rating has a known leverage on its effects. Correcting the residual for it approximates
    the leave-one-out error. The squared errors are regressed on the uncertainties, and the
    intervals are scaled to contain a ``coverage`` fraction of the errors.
    """
    loo_counts = {term.support: col(term.support) - 1 for term in model.terms}
    scales = (
        f"(1 + 1 / greatest({name} + {sql_double(model.penalty)}, 1))"
        for name in loo_counts
    )
    residuals = model.residuals(ratings, catalog).withColumns(loo_counts)
    error = f"residual * {' * '.join(scales)} AS error"
    errors = materialize(
        residuals.selectExpr(*(term.support for term in _UNCERTAINTY_TERMS), error)
    )

    n_rows, gram, moment = errors.agg(
        *normal_equations(_variance_components_sql(), "pow(error, 2)")
    ).first()
    if not n_rows:
        return PredictionIntervalModel(model, [0.0] * len(_variance_components_sql()))
    variances = np.linalg.lstsq(
        build_symmetric_matrices(np.array(gram)), moment, rcond=1e-9
    )[0].clip(0)
    standardised_error = try_divide(F.abs("error"), _interval_half_width(variances))
    multiplier = (
        errors.agg(percentile_approx(standardised_error, coverage)).first()[0] or 0.0
    )
    return PredictionIntervalModel(model, (variances * multiplier**2).tolist())


def _variance_components_sql() -> list[str]:
    return [
        "1D",
        *(
            f"(1 / (1 + nvl({t.support}, 0) / {_UNCERTAINTY_HALVING_COUNT}))"
            for t in _UNCERTAINTY_TERMS
        ),
    ]


def _interval_half_width(weights: Sequence[float]) -> Column:
    terms = (
        f"{sql_double(weight)} * {component}"
        for weight, component in zip(weights, _variance_components_sql())
    )
    return sqrt(expr(" + ".join(terms)))
