"""DuckDB SQL equivalents of the jobs in ``maintenance``."""

from starweigh.plans.common_sql import (
    EVENTS,
    RATED,
    RMSE,
    REGULARIZED_MODEL,
    describe_model,
    model,
    predicted,
    with_variant,
)

_VALID_UPDATES = """(
    SELECT DISTINCT * FROM movie_updates WHERE movie_id IS NOT NULL AND changed_at IS NOT NULL)"""
_LOG_AND_FEED = f"(FROM {RATED} UNION ALL BY NAME FROM {EVENTS})"

UPSERT_RATINGS = f"""
SELECT user_id, movie_id, rating, ts,
       CASE WHEN count(rating_id) OVER pair = 0 THEN 'inserted'
            WHEN event_id IS NOT NULL THEN 'updated' ELSE 'kept' END AS outcome
FROM {_LOG_AND_FEED}
WINDOW pair AS (PARTITION BY user_id, movie_id)
QUALIFY row_number() OVER (pair ORDER BY ts DESC, event_id DESC NULLS LAST, rating_id DESC) = 1"""

UPSERT_CATALOG = f"""
SELECT movie_id, title, genres, count(update_id) OVER movie AS n_updates,
       count(update_id) OVER movie = count(*) OVER movie AS is_new
FROM (FROM movies UNION ALL BY NAME FROM {_VALID_UPDATES})
WINDOW movie AS (PARTITION BY movie_id)
QUALIFY row_number() OVER (movie ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1"""

GENRES_AS_OF_RATING = f"""
SELECT event_id, e.movie_id, ts, update_id, if(update_id IS NULL, e.genres, u.genres) AS genres
FROM {EVENTS} e
LEFT JOIN {_VALID_UPDATES} u ON u.movie_id = e.movie_id AND epoch_us(changed_at) <= ts * 1000000
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY changed_at DESC, update_id DESC) = 1"""

INCREMENTAL_MODEL_REFRESH = f"""
WITH {REGULARIZED_MODEL}, {model(with_variant(_LOG_AND_FEED, "5"), "refreshed")}
SELECT n.term, n.level, n.n_ratings, n.effect, o.effect AS old_effect
FROM {describe_model("refreshed")} n
LEFT JOIN {describe_model()} o ON o.term = n.term AND o.level IS NOT DISTINCT FROM n.level"""

FOLD_IN_NEW_USERS = f"""
WITH {REGULARIZED_MODEL}
SELECT user_id, count(*) AS n_ratings, sum(rating - mu - coalesce(b_i, 0)) / (count(*) + 5) AS b_u
FROM {predicted(with_variant(EVENTS, "5"))} WHERE n_u IS NULL GROUP BY user_id"""

_CANDIDATE_ROWS = f"""(
    SELECT variant, user_id, movie_id, genres, rated_day, rating
    FROM (SELECT *, NULL::DATE AS week FROM {RATED} UNION ALL BY NAME FROM events)
    JOIN weeks ON week IS NULL OR week < week_start)"""

RETRAIN_AND_PROMOTE = f"""
WITH RECURSIVE events AS MATERIALIZED (
    SELECT *, date_trunc('week', make_timestamp(epoch_us(received_at)))::DATE AS week
    FROM {EVENTS}),
weeks AS MATERIALIZED (
    SELECT week AS week_start, row_number() OVER (ORDER BY week)::INTEGER AS variant
    FROM events GROUP BY week),
{model(_CANDIDATE_ROWS, penalties=("5",) * 4)},
errors AS MATERIALIZED (
    SELECT week_start, weeks.variant AS version, scored.variant AS model,
           coalesce(max(n_train), 0) AS n_train, count(*) AS n_events, {RMSE} AS rmse
    FROM {predicted("(FROM events, (SELECT variant FROM weeks))")} scored
    JOIN weeks ON week = week_start GROUP BY ALL),
duels AS MATERIALIZED (
    SELECT week_start, version, own.n_train, own.n_events, own.rmse AS candidate_rmse,
           other.model AS serving_version, other.rmse AS serving_rmse,
           coalesce(other.rmse - own.rmse > 0.001, false) AS promoted
    FROM errors own JOIN errors other USING (week_start, version) WHERE own.model = version),
decisions AS (
    FROM duels WHERE version = 1 AND serving_version = 1
    UNION ALL
    SELECT duels.* FROM decisions last JOIN duels ON duels.version = last.version + 1
     AND duels.serving_version = if(last.promoted, last.version, last.serving_version))
FROM decisions"""

_FEATURES = """unnest(['rating', 'movie', 'user', 'genres']) AS feature, unnest(
    [(rating + 0)::VARCHAR, movie_id::VARCHAR, user_id::VARCHAR, coalesce('=' || genres, '')]
) AS value"""

FEED_DRIFT_REPORT = f"""
WITH logged AS (
    SELECT feature, value, count(*) / (SELECT count(*) FROM {RATED}) AS p
    FROM (SELECT {_FEATURES} FROM {RATED}) GROUP BY feature, value),
live AS (
    SELECT week_start, feature, value, count(*) AS n,
           n / sum(n) OVER (PARTITION BY week_start, feature) AS q
    FROM (SELECT date_trunc('week', make_timestamp(epoch_us(received_at)))::DATE AS week_start,
                 {_FEATURES} FROM {EVENTS})
    GROUP BY week_start, feature, value),
shares AS (
    SELECT week_start, feature, n, coalesce(p, 0) AS p, coalesce(q, 0) AS q
    FROM (FROM logged, (SELECT DISTINCT week_start FROM live))
    FULL JOIN live USING (week_start, feature, value))
SELECT week_start, feature, sum(n)::BIGINT AS n_events, count(n) AS n_values,
       sum(if(p = 0, q, 0)) AS unseen_share, if(sum(p) > 0, max(abs(q - p)), NULL) AS max_gap,
       if(sum(p) > 0, sum(if(p = 0, 0, p * log2(2 * p / (p + q)))
                          + if(q = 0, 0, q * log2(2 * q / (p + q)))) / 2, NULL) AS divergence
FROM shares GROUP BY week_start, feature"""

_USER_ACTIVITY = " UNION ALL ".join(
    f"SELECT '{log}' AS stored_table, user_id, ts FROM {log}"
    for log in ("ratings", "probe_ratings", "rating_feed", "score_requests")
)

ERASE_INACTIVE_USERS = f"""
WITH inactive AS (
    SELECT user_id FROM ({_USER_ACTIVITY}) GROUP BY user_id HAVING max(ts) < epoch(DATE '2021-01-01')),
{REGULARIZED_MODEL},
{model(with_variant(f"(FROM {RATED} ANTI JOIN inactive USING (user_id))", "5"), "refitted")},
changes AS (
    SELECT stored_table, inactive.user_id IS NULL AS stays, NULL::DOUBLE AS shift
    FROM ({_USER_ACTIVITY}) LEFT JOIN inactive USING (user_id)
    UNION ALL
    SELECT o.term, n.term IS NOT NULL, abs(n.effect - o.effect)
    FROM {describe_model()} o
    LEFT JOIN {describe_model("refitted")} n ON o.term = n.term AND o.level IS NOT DISTINCT FROM n.level)
SELECT stored_table, count(stays) AS n_before, count(*) FILTER (stays) AS n_after,
       avg(shift) AS mean_shift, max(shift) AS max_shift
FROM (SELECT unnest(['ratings', 'probe_ratings', 'rating_feed', 'score_requests',
                     'movie', 'user', 'genres', 'day']) AS stored_table)
LEFT JOIN changes USING (stored_table) GROUP BY stored_table"""
