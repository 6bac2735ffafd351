"""DuckDB reference queries for the jobs in ``genres``."""

from starweigh.plans.common_sql import FIRST_GENRE, LABELS, RATED, UTC_DATE

_BY_FIRST_GENRE = f"(SELECT *, {FIRST_GENRE} AS genre FROM {RATED} WHERE genre <> '')"

FILTER_BY_GENRE_PATTERN = f"""
SELECT rating_id, rating, genres FROM {RATED} WHERE regexp_matches(genres, 'Drama|Sp(y|orts)')"""

GENRE_VOCABULARY = (
    f"SELECT genre, count(*) AS n_first FROM {_BY_FIRST_GENRE} GROUP BY genre"
)


def _genre_join_sql(condition: str) -> str:
    return f"""
    SELECT rating_id, genre, rating, list_contains(string_split(genres, '|'), genre) AS whole_label
    FROM {RATED} JOIN (
        FROM (SELECT DISTINCT genres FROM movies) JOIN ({GENRE_VOCABULARY}) ON {condition}
    ) USING (genres)"""


def _genre_summary_sql(join_sql: str) -> str:
    return f"""
    SELECT *, row_number() OVER (ORDER BY n_ratings, genre)::INTEGER AS count_position,
           row_number() OVER (ORDER BY round(avg_rating, 9), genre)::INTEGER AS mean_position
    FROM (SELECT genre, count(*) AS n_ratings, avg(rating) AS avg_rating
          FROM ({join_sql}) GROUP BY genre)"""


_LITERAL_MATCH = "contains(genres, genre)"

GENRE_MATCH_JOIN = _genre_join_sql(_LITERAL_MATCH)
GENRE_PATTERN_JOIN = _genre_join_sql(
    f"coalesce(try(regexp_matches(genres, genre)), {_LITERAL_MATCH})"
)
GENRE_SUMMARY = _genre_summary_sql(GENRE_MATCH_JOIN)
GENRE_PATTERN_SUMMARY = _genre_summary_sql(GENRE_PATTERN_JOIN)

_CUBE_AGGREGATES = """count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
    count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating"""

GENRE_YEAR_CUBE = f"""
WITH dated AS (SELECT *, year({UTC_DATE})::INTEGER AS rated_year FROM {RATED})
SELECT genre, rated_year, {_CUBE_AGGREGATES}
FROM (SELECT *, unnest({LABELS}) AS genre FROM dated) GROUP BY genre, ROLLUP (rated_year)
UNION ALL SELECT NULL, rated_year, {_CUBE_AGGREGATES} FROM dated GROUP BY ROLLUP (rated_year)"""

GENRE_ROLLING_MEAN = f"""
SELECT day.genre, day.rated_day, day.n_ratings, count(*) AS n_window, avg(rating) AS avg_window
FROM (SELECT genre, rated_day, count(*) AS n_ratings FROM {_BY_FIRST_GENRE} GROUP BY ALL) day
JOIN {_BY_FIRST_GENRE} earlier
  ON earlier.genre = day.genre AND earlier.rated_day BETWEEN day.rated_day - 27 AND day.rated_day
GROUP BY ALL"""
