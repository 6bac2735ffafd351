"""DuckDB SQL equivalents of the jobs in ``recommendation``."""

from starweigh.plans.common_sql import (
    LABELS,
    PROBE,
    RATED,
    REGULARIZED_MODEL,
    REGULARIZED_PROBE_PREDICTIONS,
    REGULARIZED_TRAIN_PREDICTIONS,
)

TOP_MOVIES_PER_GENRE = f"""
WITH {REGULARIZED_MODEL}
SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, movie_id)::INTEGER
           AS place,
       movie_id, title, n_i AS n_ratings, score
FROM (SELECT *, mu + b_i AS score, unnest({LABELS}) AS genre
      FROM model_i JOIN model_mu USING (variant) JOIN movies USING (movie_id))
QUALIFY place <= 10"""

RECOMMEND_TOP_MOVIES = f"""
WITH {REGULARIZED_MODEL},
listed AS (
    SELECT DISTINCT variant, movie_id, mu, b_i + b_g AS appeal
    FROM {REGULARIZED_TRAIN_PREDICTIONS} SEMI JOIN movies USING (movie_id))
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(appeal, 9) DESC, movie_id)::INTEGER
           AS place,
       movie_id, mu + appeal + b_u AS score
FROM model_u JOIN listed USING (variant) ANTI JOIN model_rows USING (user_id, movie_id)
QUALIFY place <= 10"""

USER_GENRE_AFFINITY = f"""
WITH {REGULARIZED_MODEL}
SELECT user_id, genre, count(*) AS n_ratings, avg(rating) AS avg_rating,
       sum(rating - mu - b_i - b_u) / (count(*) + 5) AS affinity
FROM (SELECT *, unnest({LABELS}) AS genre FROM {REGULARIZED_TRAIN_PREDICTIONS}) GROUP BY ALL"""

_SIMILARITIES = f"""{REGULARIZED_MODEL},
residuals AS MATERIALIZED (
    SELECT user_id, movie_id, avg(rating - mu - b_i - b_u) AS e FROM {REGULARIZED_TRAIN_PREDICTIONS} GROUP BY ALL),
similarities AS (
    SELECT a.movie_id, b.movie_id AS other_id, count(*) AS n_common,
           sum(a.e * b.e) / sqrt(sum(a.e * a.e) * sum(b.e * b.e)) AS similarity
    FROM residuals a JOIN residuals b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL HAVING n_common >= 5 AND least(sum(a.e * a.e), sum(b.e * b.e)) >= 1e-9)"""

SIMILAR_MOVIES = f"""
WITH {_SIMILARITIES}
SELECT movie_id,
       row_number() OVER (
           PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, other_id)::INTEGER AS place,
       other_id, n_common, similarity
FROM similarities QUALIFY place <= 10"""

NEIGHBOR_PREDICTIONS = f"""
WITH {_SIMILARITIES},
probe AS {REGULARIZED_PROBE_PREDICTIONS},
corrections AS (
    SELECT probe_id, sum(similarity * e) / (1 + sum(similarity)) AS correction
    FROM probe p JOIN residuals r USING (user_id)
    JOIN similarities s ON s.movie_id = p.movie_id AND s.other_id = r.movie_id
    WHERE similarity > 0 GROUP BY probe_id)
SELECT probe_id, mu + coalesce(b_i, 0) + coalesce(b_u, 0) AS baseline,
       baseline + coalesce(correction, 0) AS prediction
FROM probe LEFT JOIN corrections USING (probe_id)"""

RECOMMENDER_EVALUATION = f"""
WITH pairs AS MATERIALIZED (
    SELECT user_id, movie_id, max(rating) >= 4 AS liked FROM {RATED} GROUP BY ALL),
popular AS (
    SELECT user_id, movie_id FROM (SELECT DISTINCT user_id FROM pairs)
    JOIN (SELECT movie_id, count(*) AS n FROM pairs GROUP BY movie_id) ON true
    ANTI JOIN pairs USING (user_id, movie_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, movie_id) <= 10),
neighbors AS (
    SELECT user_id, movie_id
    FROM (SELECT user_id, other_id AS movie_id, round(sum(similarity), 6) AS score
          FROM pairs JOIN ({SIMILAR_MOVIES}) USING (movie_id)
          WHERE liked AND similarity > 1e-6 GROUP BY user_id, other_id)
    ANTI JOIN pairs USING (user_id, movie_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) <= 10),
offers AS (
    SELECT 'effects' AS recommender, user_id, movie_id FROM ({RECOMMEND_TOP_MOVIES})
    UNION ALL SELECT 'popular', * FROM popular
    UNION ALL SELECT 'neighbors', * FROM neighbors),
targets AS MATERIALIZED (
    SELECT *, 1 / count(*) OVER (PARTITION BY user_id) AS share
    FROM (SELECT DISTINCT user_id, movie_id FROM {PROBE} WHERE rating >= 4)
    ANTI JOIN pairs USING (user_id, movie_id)
    WHERE user_id IN (SELECT user_id FROM pairs))
SELECT recommender, count(user_id) AS n_offered, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, count(share) AS hits,
       coalesce(sum(share), 0) / (SELECT nullif(count(DISTINCT user_id), 0) FROM targets) AS recall
FROM (SELECT unnest(['effects', 'popular', 'neighbors']) AS recommender)
LEFT JOIN offers USING (recommender) LEFT JOIN targets USING (user_id, movie_id)
GROUP BY recommender"""

LIKED_MOVIE_RULES = f"""
WITH RECURSIVE likes AS MATERIALIZED (
    SELECT DISTINCT user_id, movie_id FROM {RATED} WHERE rating >= 4),
held AS (
    SELECT user_id, [movie_id] AS liked FROM likes
    UNION ALL
    SELECT user_id, list_append(liked, movie_id) FROM held JOIN likes USING (user_id)
    WHERE movie_id > liked[-1] QUALIFY count(*) OVER (PARTITION BY liked, movie_id) >= 25),
sets AS MATERIALIZED (SELECT liked, count(*) AS n FROM held GROUP BY liked),
rules AS (
    SELECT list_filter(liked, lambda other: other <> movie_id) AS liked, movie_id, n AS n_users
    FROM (SELECT *, unnest(liked) AS movie_id FROM sets WHERE len(liked) > 1))
SELECT array_to_string(rules.liked, ',') AS liked_ids, movie_id,
       len(rules.liked)::INTEGER AS n_liked, n_users, n_users / given.n AS confidence,
       confidence / (alone.n / (SELECT count(DISTINCT user_id) FROM likes)) AS lift
FROM rules JOIN sets given USING (liked) JOIN sets alone ON alone.liked = [movie_id]
WHERE confidence >= 0.5"""
