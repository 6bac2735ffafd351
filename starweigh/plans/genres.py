"""Genre analysis jobs. See ``starweigh.operators.genres`` for the definitions of "genre"."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starweigh.operators import genres
from starweigh.sources.tables import Dataset
from starweigh.storage.scratch import materialize


def filter_by_genre_pattern(
    spark: SparkSession, data_dir: str, pattern: str = "Drama|Sp(y|orts)"
) -> DataFrame:
    """Return the ratings whose movie's genre string contains a match for the regex ``pattern``."""
    dataset = Dataset(spark, data_dir)
    matched = genres.filter_by_pattern(dataset.ratings(), dataset.movies(), pattern)
    return matched.select("rating_id", "rating", "genres")


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct primary genres of rated movies, with their rating counts."""
    dataset = Dataset(spark, data_dir)
    return genres.vocabulary(genres.rated_movies(dataset.ratings(), dataset.movies()))


def genre_match_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rating to every vocabulary genre that is a substring of its movie's genres."""
    return _match_ratings_to_genres(Dataset(spark, data_dir), genres.matches)


def genre_pattern_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rating to every vocabulary genre that, as a regex, matches its movie's genres."""
    return _match_ratings_to_genres(Dataset(spark, data_dir), genres.pattern_matches)


def genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean of matching ratings per genre, and rank genres by each."""
    return _summarize_genres(Dataset(spark, data_dir), genres.matches)


def genre_pattern_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``genre_summary`` with each genre treated as a regex."""
    return _summarize_genres(Dataset(spark, data_dir), genres.pattern_matches)


def genre_year_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings, movies and users by genre label and year, without double counting totals."""
    dataset = Dataset(spark, data_dir)
    return genres.label_year_cube(dataset.ratings(), dataset.movies())


def genre_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each primary genre's trailing 28-day mean rating for every day it was rated."""
    dataset = Dataset(spark, data_dir)
    return genres.rolling_mean(dataset.ratings(), dataset.movies())


def _match_ratings_to_genres(
    dataset: Dataset, match: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    ratings = dataset.ratings().select("rating_id", "movie_id", "rating")
    matched = genres.match_ratings(ratings, dataset.movies(), match)
    return matched.select("rating_id", "genre", "rating", "whole_label")


def _summarize_genres(
    dataset: Dataset, match: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    rated_movies = materialize(genres.rated_movies(dataset.ratings(), dataset.movies()))
    stats = genres.matched_stats(rated_movies, materialize(match(rated_movies)))
    return genres.with_positions(materialize(stats))
