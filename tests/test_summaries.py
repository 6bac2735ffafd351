"""Tests for histograms, trend curves, sketches and the exploration report."""

from datetime import date, timedelta

import numpy as np
import pytest

from starweigh.operators import sketches
from starweigh.operators.catalog import with_movies
from starweigh.operators.profile import log_histogram
from starweigh.plans import estimates, exploration
from starweigh.plans.common_sql import LABELS, RATED, UTC_DATE
from starweigh.session import create_small_dataframe
from starweigh.sources.tables import Dataset
from tests.brute_force import rmse, run_sql_to_pandas
from tests.compare import assert_same_rows, to_sorted_rows


@pytest.fixture(params=["medium_site", "awkward_site", "empty_site"])
def site(request):
    return request.getfixturevalue(request.param)


def make_daily_means(spark, epoch_days, means):
    dates = (date(1970, 1, 1) + timedelta(int(day)) for day in epoch_days)
    return create_small_dataframe(
        spark, zip(dates, means), "rated_day date, avg_rating double"
    )


def test_histogram_bins_are_centred_on_multiples_of_their_width(spark):
    counts = create_small_dataframe(spark, zip([1, 1, 2, 20, 100]), "n_ratings bigint")
    histogram = log_histogram(counts, "n")
    assert histogram.count() == 50
    non_empty_bins = histogram.where("n > 0").select("bin", "n")
    assert_same_rows(non_empty_bins, [(0, 2), (7, 1), (32, 1), (49, 1)])


def test_equal_counts_produce_single_bin(spark):
    counts = create_small_dataframe(spark, zip([3, 3]), "n_ratings bigint")
    assert to_sorted_rows(log_histogram(counts, "n")) == [(0, 3.0, 3.0, 2)]


def test_spline_handles_multi_decade_gap(spark, awkward_site):
    curve = exploration.daily_trend_spline(spark, awkward_site).toPandas()
    assert len(curve) == 80
    assert ((curve.band_low < curve.fit) & (curve.fit < curve.band_high)).all()


def test_approx_distinct_counts_per_period_are_within_tolerance(spark, site):
    exact = run_sql_to_pandas(
        f"""SELECT period, count(*), avg(rating), count(DISTINCT user_id), count(DISTINCT movie_id)
        FROM (SELECT *, unnest([strftime({UTC_DATE}, '%Y-%m'), strftime({UTC_DATE}, '%Y'), 'all'])
                        AS period FROM {RATED})
        GROUP BY period ORDER BY period""",
        site,
    )
    actual = sorted(estimates.approx_dataset_summary(spark, site).collect())
    expected = list(exact.itertuples(index=False)) or [("all", 0, None, 0, 0)]
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row[:3] == pytest.approx(expected_row[:3])
        assert actual_row[3:] == pytest.approx(expected_row[3:], rel=0.05, abs=2)


def test_incremental_summaries_match_full_recompute(spark, awkward_site):
    ratings = Dataset(spark, awkward_site).ratings()
    first_batch, second_batch = (
        ratings.where(predicate)
        for predicate in ("rating_id < 900", "rating_id >= 900")
    )
    incremental = sketches.monthly_summaries(first_batch).union(
        sketches.monthly_summaries(second_batch)
    )
    recomputed = sketches.monthly_summaries(ratings)
    assert_same_rows(
        sketches.roll_up_monthly_summaries(incremental),
        sketches.roll_up_monthly_summaries(recomputed),
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, site):
    ratings = run_sql_to_pandas(f"FROM {RATED}", site)
    values = {}
    for entity in ("user", "movie"):
        grouped = ratings.groupby(f"{entity}_id").rating
        values |= {
            f"ratings_per_{entity}": grouped.size(),
            f"{entity}_mean": grouped.mean(),
        }
    actual = estimates.approx_activity_quantiles(spark, site).collect()
    assert len(actual) == 4 * len(sketches.DEFAULT_PERCENTILES)
    for measure, percentile, n_values, estimate in actual:
        assert n_values == len(values[measure])
        if not n_values:
            assert estimate is None
            continue
        assert (values[measure] < estimate - 1e-6).sum() <= (
            percentile + 0.5
        ) / 100 * n_values + 1
        assert (values[measure] <= estimate + 1e-6).sum() >= (
            percentile - 0.5
        ) / 100 * n_values - 1


def test_approx_audience_overlaps_are_within_tolerance(any_spark, site):
    user_genres = run_sql_to_pandas(
        f"SELECT user_id, unnest({LABELS}) AS genre FROM {RATED}", site
    )
    audiences = {
        genre: set(users) for genre, users in user_genres.groupby("genre").user_id
    }
    actual = estimates.approx_genre_audience(any_spark, site).collect()
    pairs = [(a, b) for a in audiences for b in audiences if a <= b]
    assert sorted(row[:2] for row in actual) == sorted(pairs)
    for a, b, union_size, intersection_size in actual:
        tolerance = 2 + 0.05 * len(audiences[a] | audiences[b])
        assert union_size == pytest.approx(
            len(audiences[a] | audiences[b]), abs=tolerance
        )
        assert intersection_size == pytest.approx(
            len(audiences[a] & audiences[b]), abs=2 * tolerance
        )
        assert 0 <= intersection_size <= union_size


def test_heavy_hitters_match_exact_counts(spark, site):
    counts = run_sql_to_pandas(f"FROM {RATED}", site).movie_id.value_counts()
    expected = [
        (movie, n, counts.sum())
        for movie, n in counts.items()
        if n >= counts.sum() / 1000
    ]
    assert_same_rows(estimates.heavy_hitter_movies(spark, site), expected)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    n_rows = 400_000
    hot_key_cases = "CASE WHEN id % 1000 = 1 THEN -2 WHEN id % 2500 = 2 THEN -3 WHEN id % 3 = 0 THEN -1"
    ratings = spark.range(n_rows, numPartitions=6).selectExpr(
        f"{hot_key_cases} ELSE id END AS movie_id"
    )
    exact = dict(
        ratings.where("movie_id IN (-1, -2)").groupBy("movie_id").count().collect()
    )
    actual = (
        sketches.find_heavy_hitters(ratings)
        .where(f"n_total = {n_rows}")
        .drop("n_total")
    )
    assert dict(actual.collect()) == pytest.approx(exact, abs=n_rows * 0.0005)
