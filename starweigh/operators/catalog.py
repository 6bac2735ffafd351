"""Enrich ratings with current or point-in-time attributes from the movie catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    floor,
    last,
    md5,
    struct,
    timestamp_seconds,
    to_json,
    when,
)

from starweigh.functions.catalog import primary_genre, release_year
from starweigh.functions.dates import (
    SECONDS_PER_DAY,
    round_to_nearest_day,
    seconds_ceil,
    utc_year,
)
from starweigh.operators.identity import with_occurrence_number
from starweigh.operators.joins import lookup
from starweigh.operators.profile import rating_totals, roll_up
from starweigh.operators.ranking import latest_per_key
from starweigh.storage.scratch import materialize, materialize_all

IS_VALID_UPDATE = "movie_id IS NOT NULL AND changed_at IS NOT NULL"


def with_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Left-join ``title`` and ``genres``. Duplicate catalog entries produce one row each."""
    movie_attrs = movies.select("movie_id", "title", "genres")
    return lookup(ratings, movie_attrs, on="movie_id").select(
        *ratings.columns, "title", "genres"
    )


def with_listings(ratings: DataFrame, raw_movies: DataFrame) -> DataFrame:
    """Join like ``with_movies``, keeping the string ``rating_id`` unique and stable.

    If a movie has multiple listings, each row's id gets a suffix that identifies its listing.
    """
    joined = lookup(
        ratings, materialize(build_listing_suffixes(raw_movies)), on="movie_id"
    )
    return joined.withColumn("rating_id", concat_ws("#", "rating_id", "suffix")).drop(
        "suffix"
    )


def build_listing_suffixes(raw_movies: DataFrame) -> DataFrame:
    """Return (movie_id, title, genres, suffix), where the suffix disambiguates duplicate listings.

    A movie's listings are counted rather than shuffled to one task, so any skew is tolerated.
    """
    listings = raw_movies.select("movie_id", "title", "genres")
    duplicate_counts = listings.groupBy("movie_id").count().filter("count > 1")
    listings, duplicate_counts = materialize_all(
        with_occurrence_number(listings), duplicate_counts
    )
    with_counts = lookup(listings, duplicate_counts, on="movie_id")
    content_hash = md5(to_json(struct("title", "genres", "occurrence")))
    suffix = when(col("count") > 1, content_hash).alias("suffix")
    return with_counts.select("movie_id", "title", "genres", suffix)


def enrich_with_catalog(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Apply ``with_movies`` and add the primary genre, rating timestamp and nearest day."""
    return with_movies(ratings, movies).withColumns(
        {
            "primary_genre": primary_genre("genres"),
            "rated_at": timestamp_seconds("ts"),
            "rated_day": round_to_nearest_day("ts"),
        }
    )


def stats_by_movie_age(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate ratings by years since the movie's release (null if unknown)."""
    yearly_totals = rating_totals(
        ratings, "movie_id", utc_year("ts").alias("rated_year")
    )
    releases = movies.select("movie_id", release_year("title").alias("release_year"))
    age = expr("rated_year - release_year").alias("age_years")
    return roll_up(
        yearly_totals.join(releases, "movie_id", "left"), age, n_movies="movie_id"
    )


def find_duplicate_movie_keys(ratings: DataFrame, raw_movies: DataFrame) -> DataFrame:
    """Return duplicate movie ids and the number of extra rows each adds to a join with ratings."""
    duplicates = (
        raw_movies.groupBy("movie_id", "title", "genres")
        .count()
        .groupBy("movie_id")
        .agg(F.sum("count").alias("n_lines"), count("*").alias("n_versions"))
        .filter("n_lines > 1")
    )
    rating_counts = ratings.groupBy("movie_id").agg(count("*").alias("n_ratings"))
    report = duplicates.join(rating_counts, "movie_id", "left").fillna(0, "n_ratings")
    return report.withColumn("extra_rows", expr("n_ratings * (n_lines - 1)"))


def genres_as_of(
    ratings: DataFrame, movies: DataFrame, updates: DataFrame
) -> DataFrame:
    """Add the movie's ``genres`` as of ``ts``, and the ``update_id`` that set them."""
    valid_updates = updates.filter(IS_VALID_UPDATE).withColumn(
        "ts", seconds_ceil("changed_at")
    )
    changes = latest_per_key(
        valid_updates, ["movie_id", "ts"], ["changed_at", "update_id"]
    )
    new_genres = changes.selectExpr(
        "movie_id", "ts", "update_id", "genres AS new_genres"
    )
    with_updates = as_of_lookup(ratings, new_genres, "movie_id")
    joined = lookup(
        with_updates, movies.select("movie_id", "genres"), on="movie_id", like=ratings
    )
    genres = expr("IF(update_id IS NULL, genres, new_genres)").alias("genres")
    return joined.select(*ratings.columns, "update_id", genres)


def as_of_lookup(
    rows: DataFrame, changes: DataFrame, key: str, ts_col: str = "ts"
) -> DataFrame:
    """As-of join each row to its key's latest change at or before its time, or nulls if none.

    Timestamps must be whole seconds, with at most one change per key per second. Changes are
    forward-filled within each day and then across days, over distinct timestamps only. This bounds
    each window partition by the seconds in a day or the days in the data, regardless of key skew.
    """
    values = [column for column in changes.columns if column not in (key, ts_col)]
    timeline = materialize(
        rows.select(key, ts_col)
        .distinct()
        .join(
            changes.select(key, ts_col, struct(*values).alias("change")),
            [key, ts_col],
            "full",
        )
        .withColumn("day", floor(col(ts_col) / SECONDS_PER_DAY))
    )
    last_change = last("change", ignorenulls=True)
    prior_days = (
        Window.partitionBy(key)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    day_start_state = (
        timeline.groupBy(key, "day")
        .agg(expr(f"max_by(change, IF(change IS NULL, NULL, {ts_col})) AS change"))
        .select(key, "day", last_change.over(prior_days).alias("at_dawn"))
    )
    intraday_change = last_change.over(Window.partitionBy(key, "day").orderBy(ts_col))
    filled = timeline.join(day_start_state, [key, "day"]).select(
        key, ts_col, coalesce(intraday_change, "at_dawn").alias("change")
    )
    as_of_values = materialize(
        filled.filter("change IS NOT NULL").select(key, ts_col, "change.*")
    )
    return lookup(rows, as_of_values, on=[key, ts_col])
