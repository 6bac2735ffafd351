"""A second-stage regression on the effects, rating counts, genre affinities and release year.

Each training rating contributes to its own effects, so regressing on them would leak the target.
Each effect is a regularized mean from which a row's contribution can be removed exactly. The
regression is trained on these leave-one-out values, which resemble the effects of an unseen rating.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, map_from_entries

from starweigh.functions.catalog import parse_genres, release_year
from starweigh.functions.columns import sql_double
from starweigh.functions.least_squares import normal_equations
from starweigh.functions.ratings import clip_to_scale
from starweigh.models.effects import MOVIE, USER, EffectsModel, fit_effects
from starweigh.models.tastes import compute_genre_affinities
from starweigh.operators.joins import lookup, repartition_across_cores
from starweigh.storage.scratch import materialize
from starweigh.storage.versions import Version, VersionedFolder
from starweigh.tasks.linear_algebra import build_symmetric_matrices

_RIDGE_PENALTY = 1.0


@dataclass(frozen=True)
class BlendedModel:
    """An effects model, a genre-to-affinity map per user, and a weight per feature."""

    effects: EffectsModel
    tastes: DataFrame
    weights: dict[str, float]

    def predict(self, rows: DataFrame, movies: DataFrame) -> DataFrame:
        """Add the effects-only ``baseline`` and a ``prediction`` clipped to the rating scale."""
        weighted = (
            f"{sql_double(weight)} * {name}" for name, weight in self.weights.items()
        )
        blended = expr(" + ".join([sql_double(self.effects.mu), *weighted]))
        features, _ = _with_features(
            rows, movies, self.effects, self.tastes, leave_out=False
        )
        return features.select(
            *rows.columns,
            self.effects.prediction().alias("baseline"),
            clip_to_scale(blended).alias("prediction"),
        )

    def save(self, folder: VersionedFolder) -> Version:
        """Commit the effects, genre affinities and weights as one version."""
        return self.effects.save(folder, {"tastes": self.tastes}, weights=self.weights)

    @classmethod
    def load(cls, version: Version) -> BlendedModel:
        """Load a model written by ``save``."""
        return cls(
            EffectsModel.load(version),
            version.read("tastes"),
            version.details["weights"],
        )


def fit_blend(ratings: DataFrame, movies: DataFrame) -> BlendedModel:
    """Fit the effects and genre affinities, then a ridge regression on them in one more pass."""
    catalog = movies.select("movie_id", "genres")
    effects = fit_effects(ratings, catalog)
    base_model = replace(
        effects, effects={term: effects.effects[term] for term in (MOVIE, USER)}
    )
    entries = expr("collect_list(struct(genre, struct(n_ratings AS n, affinity)))")
    rows = repartition_across_cores(ratings)
    by_user = compute_genre_affinities(base_model, rows, catalog).groupBy("user_id")
    affinities = materialize(by_user.agg(map_from_entries(entries).alias("tastes")))

    features, names = _with_features(rows, movies, effects, affinities, leave_out=True)
    sums = features.agg(
        *normal_equations(names, f"(rating - {sql_double(effects.mu)})")
    ).first()
    if not sums.n_rows:
        return BlendedModel(effects, affinities, {})
    gram = build_symmetric_matrices(np.array(sums.gram)) + _RIDGE_PENALTY * np.eye(
        len(names)
    )
    weights = np.linalg.solve(gram, sums.moment).tolist()
    return BlendedModel(effects, affinities, dict(zip(names, weights, strict=True)))


def _with_features(
    rows: DataFrame,
    movies: DataFrame,
    effects: EffectsModel,
    affinities: DataFrame,
    *,
    leave_out: bool,
) -> tuple[DataFrame, list[str]]:
    """Return the rows with feature columns added, and the feature names.

    With ``leave_out``, ``rows`` must be the training data and each row's contribution is removed.
    """
    n_excluded = int(leave_out)
    penalty = sql_double(effects.penalty)

    def build_effect_sql(mean: str, n: str, n_earlier_effects: int) -> str:
        if not leave_out:
            return f"coalesce({mean}, 0D)"
        earlier_effects = (term.effect for term in effects.terms[:n_earlier_effects])
        residual = " - ".join(["rating", sql_double(effects.mu), *earlier_effects])
        return f"({mean} * ({n} + {penalty}) - ({residual})) / ({n} - 1 + {penalty})"

    affinity = build_effect_sql("taste.affinity", "taste.n", len((MOVIE, USER)))
    genre_affinities = "transform(labels, label -> tastes[label])"
    affinity_sum = (
        f"aggregate({genre_affinities}, 0D, (total, taste) -> total + {affinity})"
    )
    features = {
        "constant": "1D",
        **{
            f"{term.name}_effect": build_effect_sql(term.effect, term.support, index)
            for index, term in enumerate(effects.terms)
        },
        **{
            f"{term.name}_familiarity": f"log1p(coalesce({term.support} - {n_excluded}, 0))"
            for term in (MOVIE, USER)
        },
        "genre_taste": f"coalesce(try_divide({affinity_sum}, array_size(labels)), 0D)",
        "decades_since_2000": "greatest(-10D, least(10D, (coalesce(year, 2000) - 2000) / 10))",
    }
    catalog = movies.select(
        "movie_id",
        "genres",
        parse_genres("genres").alias("labels"),
        release_year("title").alias("year"),
    )
    joined = lookup(
        effects.with_effects(rows, catalog), affinities, on="user_id", like=rows
    )
    return joined.withColumns(
        {name: expr(sql) for name, sql in features.items()}
    ), list(features)
