"""Predict a movie's rating from its genre labels and release decade alone."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, concat, expr, lit, sort_array, transform

from starweigh.functions.catalog import parse_genres, release_year
from starweigh.functions.ratings import HIGHEST_RATING, LOWEST_RATING, clip_to_scale
from starweigh.session import create_small_dataframe
from starweigh.storage.scratch import materialize
from starweigh.storage.versions import Version, VersionedFolder

# MLlib requires a vocabulary size limit, so use the maximum vector length.
_MAX_VOCABULARY_SIZE = 2**31 - 1
# Each feature is regularized as if it had this many additional ratings with zero effect.
_PRIOR_RATINGS = 5
_UNKNOWN_DECADE = "decade:unknown"


@dataclass(frozen=True)
class ColdStartModel:
    """A ridge regression with one indicator per genre label and per decade."""

    pipeline: PipelineModel

    def predict(self, movies: DataFrame) -> DataFrame:
        """Add ``release_year`` and a ``prediction`` clipped to the rating scale to each movie."""
        predicted = self.pipeline.transform(_with_features(movies))
        clipped = clip_to_scale("prediction").alias("prediction")
        return predicted.select(*movies.columns, "release_year", clipped)

    def save(self, folder: VersionedFolder) -> Version:
        """Commit the model as one version."""
        with folder.draft() as draft:
            self.pipeline.save(f"{draft.path}/regression")
        return folder.latest()

    @classmethod
    def load(cls, version: Version) -> ColdStartModel:
        """Load a model written by ``save``."""
        return cls(PipelineModel.load(f"{version.path}/regression"))


def fit_cold_start(rated_movies: DataFrame) -> ColdStartModel:
    """Fit on catalog entries with a rating count (``n_ratings``) and sum (``total``).

    Movies with identical features are aggregated into one weighted row, which is equivalent to
    fitting on individual ratings. One synthetic mid-scale rating keeps the fit defined on empty
    input. All labels are used. MLlib reaches the same optimum with a direct solver for few features
    and with L-BFGS for many.
    """
    groups = (
        _with_features(rated_movies)
        .groupBy("traits")
        .agg(
            F.sum("n_ratings").alias("weight"),
            expr("sum(total) / sum(n_ratings) AS label"),
        )
    )
    prior = create_small_dataframe(
        rated_movies.sparkSession,
        [([_UNKNOWN_DECADE], 1, (LOWEST_RATING + HIGHEST_RATING) / 2)],
        "traits array<string>, weight bigint, label double",
    )
    training_rows = materialize(groups.unionByName(prior))
    reg_param = _PRIOR_RATINGS / training_rows.agg(F.sum("weight")).first()[0]
    stages = [
        CountVectorizer(
            inputCol="traits", outputCol="features", vocabSize=_MAX_VOCABULARY_SIZE
        ),
        LinearRegression(
            weightCol="weight", regParam=reg_param, standardization=False, maxIter=1000
        ),
    ]
    return ColdStartModel(Pipeline(stages=stages).fit(training_rows))


def _with_features(movies: DataFrame) -> DataFrame:
    labels = transform(
        sort_array(parse_genres("genres")), lambda label: concat(lit("genre:"), label)
    )
    decade = expr(
        f"coalesce('decade:' || (release_year div 10 * 10), '{_UNKNOWN_DECADE}')"
    )
    with_year = movies.withColumn("release_year", release_year("title"))
    return with_year.withColumn("traits", array_append(labels, decade))
