"""DuckDB reference queries for the jobs in ``exploration``."""

from starweigh.plans.common_sql import (
    FIRST_GENRE,
    RATED,
    RELEASE_YEAR,
    UTC_DATE,
    with_keys,
)

_JOINED = with_keys("ratings")
_JOINED_COLUMNS = "rating_id, user_id, movie_id, rating, ts, title, genres"

ENRICH_RATINGS = f"""
SELECT {_JOINED_COLUMNS}, {FIRST_GENRE} AS primary_genre,
       make_timestamp(ts * 1000000) AS rated_at, rated_day
FROM {_JOINED}"""

TABLE_PROFILE = f"""
SELECT unnest(string_split('{_JOINED_COLUMNS}', ', ')) AS column_name,
       unnest(range(1, 8))::INTEGER AS ordinal,
       unnest(['bigint', 'bigint', 'bigint', 'double', 'bigint', 'string', 'string']) AS data_type,
       n_rows, n_rows - unnest(filled) AS n_null
FROM (SELECT count(*) AS n_rows,
             [count(rating_id), count(user_id), count(movie_id), count(rating), count(ts),
              count(title), count(genres)] AS filled
      FROM {_JOINED})"""

PREVIEW_RATINGS = f"""
SELECT {_JOINED_COLUMNS}, strftime(make_timestamp(ts * 1000000), '%Y-%m-%d %H:%M:%S') AS rated_text
FROM {_JOINED} ORDER BY rating_id LIMIT 6"""

RATINGS_QUALITY_AUDIT = f"""
WITH checks(check_name, n_rows) AS (
    SELECT 'null_user', count(*) FROM ratings WHERE user_id IS NULL
    UNION ALL SELECT 'null_movie', count(*) FROM ratings WHERE movie_id IS NULL
    UNION ALL SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
    UNION ALL SELECT 'null_ts', count(*) FROM ratings WHERE ts IS NULL
    UNION ALL SELECT 'not_finite', count(*) FROM ratings WHERE NOT isfinite(rating)
    UNION ALL SELECT 'off_scale', count(*) FROM ratings
        WHERE isfinite(rating) AND rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
    UNION ALL SELECT 'unlisted_movie', count(movie_id)
        FROM ratings ANTI JOIN movies USING (movie_id)
    UNION ALL SELECT 'repeated_row', count(*) - count(DISTINCT (user_id, movie_id, rating, ts))
        FROM {RATED}
    UNION ALL SELECT 'repeated_pair', count(*) - count(DISTINCT (user_id, movie_id)) FROM {RATED})
SELECT *, (SELECT count(*) FROM ratings) AS n_total FROM checks"""

DATASET_SUMMARY = f"""
SELECT count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT user_id) AS n_users, count(DISTINCT nullif({FIRST_GENRE}, '')) AS n_genres,
       avg(rating) AS avg_rating
FROM {RATED}"""

RATINGS_PER_MOVIE = f"""
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating) AS avg_rating
FROM {RATED} GROUP BY movie_id"""

USER_RATING_STATS = f"""
SELECT user_id, count(*) AS n_ratings, sum(rating) / count(*) AS avg_rating
FROM {RATED} GROUP BY user_id"""

USER_MEAN_DISTRIBUTION = f"""
SELECT avg_rating, count(*) AS n_users FROM ({USER_RATING_STATS}) GROUP BY avg_rating"""


def _log_histogram(group_key: str, count_alias: str) -> str:
    return f"""
    WITH sizes AS (
        SELECT n, nullif(log10(max(n) OVER ()) - log10(min(n) OVER ()), 0) / 49 AS w
        FROM (SELECT count(*) AS n FROM {RATED} GROUP BY {group_key})),
    binned AS (SELECT *, coalesce(ceil(log10(n) / w - 0.5 - 1e-8), 0)::INTEGER AS bin FROM sizes),
    bins AS (
        SELECT unnest(range(min(bin), max(bin) + 1))::INTEGER AS bin, max(w) AS w, max(n) AS n
        FROM binned)
    SELECT bin, coalesce(10 ** ((bin - 0.5) * w), n) AS lower_edge,
           coalesce(10 ** ((bin + 0.5) * w), n) AS upper_edge,
           (SELECT count(*) FROM binned WHERE binned.bin = bins.bin) AS {count_alias}
    FROM bins"""


MOVIE_POPULARITY_HISTOGRAM = _log_histogram("movie_id", "n_movies")
USER_ACTIVITY_HISTOGRAM = _log_histogram("user_id", "n_users")

DAILY_MEAN_RATING = f"""
SELECT rated_day, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM {RATED} GROUP BY rated_day"""

DAILY_TREND = f"""
WITH days AS (
    SELECT rated_day - DATE '1970-01-01' AS day, avg_rating AS y,
           avg_rating - lag(avg_rating) OVER (ORDER BY rated_day) AS step
    FROM ({DAILY_MEAN_RATING})),
spans AS (
    SELECT *, count(*) OVER () AS n, min(day) OVER () AS first_day, max(day) OVER () AS last_day,
           sqrt(sum(step * step) OVER () / (2 * (count(*) OVER () - 1))) AS sigma
    FROM days),
offsets AS (
    SELECT *, first_day + (point - 1) * (last_day - first_day) / 79 AS x, day - x AS d
    FROM (SELECT *, unnest(range(1, 81))::INTEGER AS point FROM spans)),
reaches AS (
    SELECT point, list_sort(list(abs(d)))[floor(0.75 * count(*))::INTEGER] AS h
    FROM offsets GROUP BY point),
weighted AS (
    SELECT *, CASE WHEN abs(d) < h THEN (1 - (abs(d) / h) ** 3) ** 3 END AS w
    FROM offsets JOIN reaches USING (point)),
moments AS (
    SELECT point, sum(w) AS s0, sum(w * d) AS s1, sum(w * d * d) AS s2
    FROM weighted GROUP BY point HAVING count(w) >= 2),
curve AS (
    SELECT point, x, sum(l * y) AS fit, 1.96 * max(sigma) * sqrt(sum(l * l)) AS margin
    FROM (SELECT *, w * (s2 - d * s1) / (s0 * s2 - s1 * s1) AS l
          FROM weighted LEFT JOIN moments USING (point))
    GROUP BY point, x)
SELECT point, x, fit, fit - margin AS band_low, fit + margin AS band_high FROM curve"""

RATING_BY_MOVIE_AGE = f"""
SELECT (year({UTC_DATE}) - {RELEASE_YEAR})::INTEGER AS age_years, count(*) AS n_ratings,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating
FROM {RATED} GROUP BY age_years"""
