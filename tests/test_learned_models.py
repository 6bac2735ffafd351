"""Tests for latent factor, neighbourhood, blended and cold-start models, and user segmentation."""

import numpy as np
import pandas as pd
import pytest
from starweigh.models.blend import fit_blend
from starweigh.models.cold_start import ColdStartModel, fit_cold_start
from starweigh.models.tastes import segment_users
from starweigh.plans import learning
from starweigh.plans.common_sql import (
    FIRST_GENRE,
    PROBE,
    RATED,
    REGULARIZED_MODEL,
    REGULARIZED_PROBE_PREDICTIONS,
)
from starweigh.session import create_small_dataframe
from starweigh.sources.tables import SCHEMAS, Dataset
from starweigh.storage.versions import VersionedFolder
from tests.brute_force import rmse, run_sql_to_pandas
from tests.compare import assert_same_rows


def scored_probe(site: str) -> pd.DataFrame:
    return run_sql_to_pandas(
        f"WITH {REGULARIZED_MODEL} FROM {REGULARIZED_PROBE_PREDICTIONS} ORDER BY probe_id",
        site,
    )


def assert_orders_differ(recommendations: pd.DataFrame) -> None:
    """Assert that the relative order of the two most recommended movies varies across users."""
    ranks = recommendations.pivot(index="user_id", columns="movie_id", values="place")
    first, second = ranks.count().nlargest(2).index
    assert (ranks[first] < ranks[second]).any() and (ranks[first] > ranks[second]).any()


def test_latent_factors_improve_held_out_predictions(spark, medium_site):
    actual = (
        learning.latent_factor_predictions(spark, medium_site)
        .orderBy("probe_id")
        .toPandas()
    )
    probe = scored_probe(medium_site)
    baseline = probe.mu + probe.b_i.fillna(0) + probe.b_u.fillna(0)
    assert actual.baseline.tolist() == pytest.approx(baseline.tolist())
    unseen = actual[probe.b_i.isna() | probe.b_u.isna()]
    assert len(unseen) and (unseen.prediction == unseen.baseline).all()
    assert rmse(actual.prediction - probe.rating) < 0.99 * rmse(baseline - probe.rating)


def test_blended_model_improves_held_out_predictions(spark, medium_site):
    actual = (
        learning.blended_rating_model(spark, medium_site).orderBy("probe_id").toPandas()
    )
    probe = scored_probe(medium_site)
    assert actual.baseline.tolist() == pytest.approx(probe.prediction.tolist())
    assert actual.prediction.between(0.5, 5).all()
    assert rmse(actual.prediction - probe.rating) < 0.99 * rmse(
        probe.prediction - probe.rating
    )


def test_blended_model_scores_unlabelled_rows(any_spark, awkward_site):
    dataset = Dataset(any_spark, awkward_site)
    model = fit_blend(dataset.ratings(), dataset.movies())
    predictions = model.predict(
        dataset.read("score_requests"), dataset.movies()
    ).toPandas()
    assert len(predictions) == dataset.read("score_requests").count()
    assert predictions.prediction.between(0.5, 5).all()


def test_cold_start_model_fits_high_cardinality_genres(spark):
    rows = [
        (n, "Untitled", f"Label {n}", 50, 50.0 * (1 + 3 * (n % 2))) for n in range(5000)
    ]
    movies = create_small_dataframe(
        spark, rows, f"{SCHEMAS['movies']}, n_ratings bigint, total double"
    )
    predictions = fit_cold_start(movies).predict(movies).toPandas()
    assert (predictions.prediction - predictions.total / 50).abs().max() < 0.25


def test_segmentation_distinguishes_profiles_by_rare_genres(spark):
    movies = [(genre, None, f"Genre {genre}") for genre in range(80)]
    interactions = [
        (user, genre) for user in range(32) for genre in [*range(72), 72 + user % 8]
    ]
    actual = segment_users(
        create_small_dataframe(spark, interactions, "user_id bigint, movie_id bigint"),
        create_small_dataframe(spark, movies, SCHEMAS["movies"]),
    ).users.toPandas()
    assert actual.segment.nunique() == 8 and actual.distance.max() < 1e-6


def test_cold_start_model_beats_global_mean_and_can_be_loaded(
    spark, medium_site, tmp_path
):
    actual = learning.cold_start_movie_model(
        spark, medium_site, str(tmp_path)
    ).toPandas()
    ratings = run_sql_to_pandas(f"FROM {RATED}", medium_site)
    assert len(actual) == Dataset(spark, medium_site).movies().count()
    assert (
        actual.n_ratings
        == actual.movie_id.map(ratings.movie_id.value_counts()).fillna(0)
    ).all()
    probe = run_sql_to_pandas(f"FROM {PROBE}", medium_site).merge(actual, on="movie_id")
    assert rmse(probe.rating - probe.prediction) < rmse(
        probe.rating - ratings.rating.mean()
    )

    model = ColdStartModel.load(VersionedFolder(spark, str(tmp_path)).latest())
    new_movies = [
        (1, "A (1999)", "Spy|Drama"),
        (2, "B (1999) ", "Drama||Spy|Spy"),
        (3, None, None),
    ]
    predictions = model.predict(
        create_small_dataframe(spark, new_movies, SCHEMAS["movies"])
    )
    first, second, no_metadata = sorted(predictions.collect())
    assert first.prediction == second.prediction
    assert 0.5 <= no_metadata.prediction <= 5


@pytest.mark.parametrize("site", ["small_site", "awkward_site"])
def test_segments_have_low_variance_and_exact_centroid_distances(
    any_spark, site, request, tmp_path
):
    site = request.getfixturevalue(site)
    actual = learning.user_taste_clusters(any_spark, site, str(tmp_path)).toPandas()
    actual = actual.set_index("user_id").sort_index()
    ratings = run_sql_to_pandas(
        f"SELECT *, {FIRST_GENRE} AS genre FROM {RATED} WHERE genre <> ''", site
    )
    profiles = pd.crosstab(ratings.user_id, ratings.genre, normalize="index")
    squared_distances = (
        (profiles - profiles.groupby(actual.segment).transform("mean")) ** 2
    ).sum(axis=1)
    assert actual.n_ratings.to_dict() == ratings.user_id.value_counts().to_dict()
    assert actual.distance.tolist() == pytest.approx(
        np.sqrt(squared_distances).tolist(), abs=1e-6
    )
    assert set(actual.segment) == set(range(8))
    assert (
        squared_distances.sum()
        <= 0.75 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    assert actual.segment.groupby(profiles.apply(tuple, axis=1)).nunique().max() == 1

    saved_segments = VersionedFolder(any_spark, str(tmp_path)).latest().read("segments")
    expected = [
        (segment, size, 1.0) for segment, size in actual.segment.value_counts().items()
    ]
    assert_same_rows(
        saved_segments.groupBy("segment", "n_users").sum("mean_share"), expected
    )
