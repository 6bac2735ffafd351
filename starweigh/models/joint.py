"""Joint fit of the four effects by penalised least squares, independent of term order.

The fit uses block coordinate descent: each block of effects is optimised in turn with the others
held fixed. Movies and genres form one block. Every movie has one genre string, so alternating
between the two would converge slowly, while their joint optimum has a closed form.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from starweigh.functions.columns import sql_double
from starweigh.models.effects import (
    DAY,
    DEFAULT_PENALTY,
    GENRES,
    MOVIE,
    TERMS,
    USER,
    EffectsModel,
    Term,
    join_term,
    select_training_columns,
)
from starweigh.operators.colocation import BucketedRows, exceeds_broadcast_limit
from starweigh.operators.joins import SLICE, lookup
from starweigh.storage.scratch import materialize, release

_log = logging.getLogger(__name__)

# Computing the convergence gap costs a full pass, so skip it until the largest change in a user
# effect is within this multiple of the tolerance.
_CONVERGENCE_FACTOR = 2


@dataclass(frozen=True)
class JointFit:
    """A jointly fitted model with its iteration count and final convergence gap."""

    model: EffectsModel
    iterations: int
    gap: float


def fit_jointly(
    ratings: DataFrame,
    catalog: DataFrame,
    *,
    penalty: float = DEFAULT_PENALTY,
    tolerance: float = 0.01,
    max_iterations: int = 100,
) -> JointFit:
    """Minimise the squared residuals plus ``penalty`` times the squared effects.

    Stops once ``compute_convergence_gap`` is within ``tolerance``. Raises ``RuntimeError`` if the
    fit does not converge within ``max_iterations``.
    """
    if penalty <= 0:
        raise ValueError(
            "Without a positive penalty the joint fit has no single solution"
        )
    rows = select_training_columns(ratings, (MOVIE, USER, DAY))
    n_ratings, mu = rows.selectExpr("count(*)", "avg(rating)").first()
    # With too many users to broadcast, bucket once to avoid two shuffle joins per iteration.
    use_buckets = exceeds_broadcast_limit(rows, USER.key)
    by_user = BucketedRows.of(rows, USER.key, needs_ids=False) if use_buckets else None
    blocks: dict[Term, DataFrame] = {}
    totals_by = partial(_aggregate_partial_residuals, rows, by_user, mu, blocks)
    prev_tables, current_tables = [], []
    for iteration in range(1, max_iterations + 1):
        release(*prev_tables)
        prev_users = blocks.get(USER)
        prev_tables = current_tables
        by_movie = materialize(totals_by(MOVIE).join(catalog, MOVIE.key, "left"))
        movies, genres = _solve_movies_and_genres(by_movie, penalty)
        blocks[MOVIE] = movies.withColumn("b_i", expr("b_i + b_g"))
        for term in (USER, DAY):
            effect = f"total / (n_ratings + {sql_double(penalty)}) AS {term.effect}"
            blocks[term] = materialize(
                totals_by(term).selectExpr(term.key, "n_ratings", effect)
            )
        current_tables = [by_movie, movies, genres, blocks[USER], blocks[DAY]]

        if (
            iteration == 1
            or _max_user_effect_change(prev_users, blocks[USER])
            > _CONVERGENCE_FACTOR * tolerance
        ):
            continue
        tables = {**blocks, MOVIE: movies.drop("b_g"), GENRES: genres}
        model = EffectsModel(
            mu, n_ratings, penalty, {term: tables[term] for term in TERMS}
        )
        gap = compute_convergence_gap(model, by_user or rows, catalog)
        _log.info("Joint fit: the gap after %d iterations is %.6f", iteration, gap)
        if gap <= tolerance:
            return JointFit(model, iteration, gap)
    raise RuntimeError(
        f"The joint fit did not settle within {max_iterations} iterations"
    )


def compute_convergence_gap(
    model: EffectsModel, ratings: DataFrame | BucketedRows, catalog: DataFrame | None
) -> float:
    """Return the largest absolute change from refitting any single effect (0 at the optimum)."""
    groups = ", ".join(
        f"{index}, string({term.key}), {term.effect}"
        for index, term in enumerate(model.terms)
    )
    penalty = sql_double(model.penalty)
    gaps = (
        model.residuals(ratings, catalog)
        .selectExpr(
            "residual", f"stack({len(model.terms)}, {groups}) AS (term, level, effect)"
        )
        .groupBy("term", "level")
        .agg(
            expr(
                f"(sum(residual) - {penalty} * max(effect)) / (count(*) + {penalty}) AS gap"
            )
        )
    )
    return gaps.selectExpr("coalesce(max(abs(gap)), 0D)").first()[0]


def _aggregate_partial_residuals(
    rows: DataFrame,
    by_user: BucketedRows | None,
    mu: float | None,
    blocks: Mapping[Term, DataFrame],
    term: Term,
) -> DataFrame:
    """Return the row count and sum of partial residuals for each level of ``term``.

    A partial residual is the rating minus the global mean and the other blocks' effects.
    """
    fixed_blocks = {
        t: table.select(t.key, t.effect) for t, table in blocks.items() if t != term
    }
    residual = " - ".join(
        ["rating", sql_double(mu), *(other.effect for other in fixed_blocks)]
    )
    joined = by_user.rows.drop(SLICE) if by_user and term == USER else rows
    if by_user and USER in fixed_blocks:
        joined = by_user.lookup(fixed_blocks.pop(USER)).rows.drop(SLICE)
    for other, table in fixed_blocks.items():
        joined = join_term(joined, other, table, None, rows)
    grouped = joined.groupBy(term.key)
    return grouped.agg(count("*").alias("n_ratings"), expr(f"sum({residual}) AS total"))


def _solve_movies_and_genres(
    totals: DataFrame, penalty: float
) -> tuple[DataFrame, DataFrame]:
    """Solve for the movie and genre effects in closed form from per-movie residual totals.

    Given b_g, a movie's optimal effect is (total - n * b_g) / (n + penalty). Substituting this into
    the optimality condition for b_g gives one linear equation per genre string.
    """
    divisor = f"(n_ratings + {sql_double(penalty)})"
    genres = materialize(
        totals.groupBy("genres").agg(
            F.sum("n_ratings").alias("n_ratings"),
            expr(f"sum(total / {divisor}) / (1 + sum(n_ratings / {divisor})) AS b_g"),
        )
    )
    movies = lookup(
        totals, genres.drop("n_ratings"), on="genres", null_safe=True
    ).selectExpr(
        "movie_id", "n_ratings", f"(total - n_ratings * b_g) / {divisor} AS b_i", "b_g"
    )
    return materialize(movies), genres


def _max_user_effect_change(previous: DataFrame, current: DataFrame) -> float:
    joined = current.join(previous.selectExpr("user_id", "b_u AS before"), "user_id")
    return joined.selectExpr("coalesce(max(abs(b_u - before)), 0D)").first()[0]
