"""Refresh fitted models with new ratings, by exact refit or cheaper incremental update."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from starweigh.functions.columns import sql_array, sql_double
from starweigh.functions.statistics import shrunken_mean
from starweigh.models.effects import (
    DEFAULT_PENALTY,
    USER,
    EffectsModel,
    join_term,
    fit_effects,
    select_training_columns,
    with_day,
)
from starweigh.models.factors import SIDES, FactorModel, solve_equations, sum_equations
from starweigh.storage.scratch import materialize
from starweigh.storage.versions import VersionedFolder

_TRAINING_ROWS = "training_rows"


@dataclass(frozen=True)
class ModelLineage:
    """Successive versions of one effects model, each equivalent to a full refit.

    One new rating changes the global mean, and therefore every movie and user effect. An exact
    refresh thus needs the key columns of all training rows. Each version stores those columns for
    the rows it added, so the original sources are never read again.
    """

    folder: VersionedFolder

    def current(self) -> EffectsModel:
        """Load the latest model version."""
        return EffectsModel.load(self.folder.latest())

    def start(
        self, ratings: DataFrame, catalog: DataFrame, penalty: float = DEFAULT_PENALTY
    ) -> EffectsModel:
        """Return the initial version, fitting and saving it first if it does not exist."""
        initial_version = self.folder.find("start")
        if initial_version is None:
            train = _select_training_columns(
                ratings, "rating_id", "bigint(NULL) AS event_id"
            )
            model = fit_effects(train, catalog, penalty=penalty)
            initial_version = model.save(self.folder, {_TRAINING_ROWS: train}, "start")
        return EffectsModel.load(initial_version)

    def refresh(self, events: DataFrame, catalog: DataFrame) -> EffectsModel:
        """Refit and save a version if any event is new. ``events`` must be deduplicated."""
        existing = self.folder.read_all(_TRAINING_ROWS)
        applied_events = existing.filter("event_id IS NOT NULL")
        new_events = events.join(applied_events, "event_id", "left_anti")
        added = materialize(
            _select_training_columns(
                new_events, "bigint(NULL) AS rating_id", "event_id"
            )
        )
        if not added.isEmpty():
            model = fit_effects(
                existing.unionByName(added), catalog, penalty=self.current().penalty
            )
            model.save(self.folder, {_TRAINING_ROWS: added})
        return self.current()


def _select_training_columns(ratings: DataFrame, *id_exprs: str) -> DataFrame:
    return with_day(ratings).selectExpr(
        *id_exprs, "user_id", "movie_id", "rated_day", "rating"
    )


def compare_models(new: EffectsModel, old: EffectsModel) -> DataFrame:
    """Return ``new.describe()`` with an ``old_effect`` column, null for levels not in ``old``."""
    old_effects = (
        old.describe().drop("n_ratings").toDF("old_term", "old_level", "old_effect")
    )
    join_condition = expr("term = old_term AND level <=> old_level")
    return (
        new.describe()
        .join(old_effects, join_condition, "left")
        .drop("old_term", "old_level")
    )


def fold_in_users(
    model: EffectsModel,
    ratings: DataFrame,
    known: DataFrame,
    catalog: DataFrame | None = None,
) -> DataFrame:
    """Return (user_id, n_ratings, b_u) for users not in ``known``, without changing the model."""
    users = (
        model.residuals(ratings, catalog)
        .groupBy(USER.key)
        .agg(
            count("*").alias("n_ratings"),
            shrunken_mean("residual", model.penalty).alias(USER.effect),
        )
    )
    return users.join(known.select(USER.key).distinct(), USER.key, "left_anti")


def update_effects_incrementally(
    model: EffectsModel, ratings: DataFrame
) -> EffectsModel:
    """Merge new ratings, which must have all key columns, into each effect's running totals.

    The global mean stays fixed and the residuals of earlier ratings are not recomputed, so the
    update depends only on the levels present in the new ratings.
    """
    penalty, effects = sql_double(model.penalty), {}
    centred = expr(f"rating - {sql_double(model.mu)}")
    source = df = select_training_columns(ratings, model.terms).withColumn(
        "residual", centred
    )
    for term, table in model.effects.items():
        residual_sum = f"{term.effect} * (n_ratings + {penalty}) AS residual"
        combined = table.selectExpr(term.key, "n_ratings", residual_sum).unionByName(
            df.selectExpr(term.key, "1L AS n_ratings", "residual")
        )
        effect = expr(f"sum(residual) / (sum(n_ratings) + {penalty}) AS {term.effect}")
        effects[term] = materialize(
            combined.groupBy(term.key).agg(
                F.sum("n_ratings").alias("n_ratings"), effect
            )
        )
        df = join_term(df, term, effects[term].drop("n_ratings"), None, source)
        df = df.withColumn("residual", expr(f"residual - {term.effect}"))
    return replace(model, effects=effects)


def update_factors_incrementally(
    model: FactorModel, pairs: DataFrame, target: str
) -> FactorModel:
    """Add materialized pairs to the normal equations and re-solve, for users and then movies."""
    rank = model.settings.rank
    factors = dict(model.factors)
    lengths = {"gram": rank * (rank + 1) // 2, "moment": rank}
    array_sums = [
        expr(sql_array(f"sum({name}[{index}])" for index in range(length))).alias(name)
        for name, length in lengths.items()
    ]
    for side, fixed_side in SIDES.items():
        new_equations = sum_equations(pairs, target, side, factors[fixed_side], rank)
        grouped = (
            factors[side].drop("vector").unionByName(new_equations).groupBy(side.key)
        )
        equations = grouped.agg(F.sum("n_rows").alias("n_rows"), *array_sums)
        factors[side] = materialize(solve_equations(equations, model.settings))
    return replace(model, factors=factors)
