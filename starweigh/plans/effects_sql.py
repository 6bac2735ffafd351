"""DuckDB reference queries for the jobs in ``effects``."""

from starweigh.plans.common_sql import (
    UNREGULARIZED_MODEL,
    UNREGULARIZED_PROBE_PREDICTIONS,
    PROBE,
    RATED,
    REQUESTS,
    REGULARIZED_MODEL,
    REGULARIZED_TRAIN_PREDICTIONS,
    describe_model,
    predicted,
    with_variant,
)

MEAN_MODEL = f"""
WITH training AS (SELECT avg(rating) AS mu, count(*) AS n_train FROM {RATED})
SELECT (SELECT mu FROM training) AS mu, (SELECT n_train FROM training) AS n_train,
       count(*) AS n_probe, sqrt(avg((rating - (SELECT mu FROM training)) ** 2)) AS rmse
FROM {PROBE}"""

MOVIE_EFFECT = (
    f"WITH {UNREGULARIZED_MODEL} SELECT movie_id, n_i AS n_ratings, b_i FROM model_i"
)
USER_EFFECT = (
    f"WITH {UNREGULARIZED_MODEL} SELECT user_id, n_u AS n_ratings, b_u FROM model_u"
)
GENRE_EFFECT = (
    f"WITH {UNREGULARIZED_MODEL} SELECT genres, n_g AS n_ratings, b_g FROM model_g"
)
DAY_EFFECT = (
    f"WITH {UNREGULARIZED_MODEL} SELECT rated_day, n_t AS n_ratings, b_t FROM model_t"
)

REGULARIZED_EFFECTS = f"WITH {REGULARIZED_MODEL} SELECT * FROM {describe_model()}"

RESIDUALS_BY_STAGE = f"""
WITH {UNREGULARIZED_MODEL}
SELECT rating_id, rating - mu AS centered, centered - b_i AS after_movie,
       after_movie - b_u AS after_user, after_user - b_g AS after_genres,
       after_genres - b_t AS after_day
FROM {predicted("model_rows")}"""

JOIN_EFFECTS = f"""
WITH {REGULARIZED_MODEL} SELECT rating_id, rating, b_i, b_u, b_g, b_t FROM {REGULARIZED_TRAIN_PREDICTIONS}"""

OUTLYING_RATINGS = f"""
SELECT rating_id, user_id, rating, avg(rating) OVER own AS avg_rating,
       (rating - avg_rating) / nullif(stddev_pop(rating) OVER own, 0) AS z_score
FROM {RATED} WINDOW own AS (PARTITION BY user_id) QUALIFY round(abs(z_score), 9) > 2.5"""

PREDICT_STRICT = f"""
WITH {UNREGULARIZED_MODEL}
SELECT probe_id, rating, mu + b_i AS pred_movie, pred_movie + b_u AS pred_user,
       pred_user + b_g AS pred_genres, pred_genres + b_t AS pred_day
FROM {UNREGULARIZED_PROBE_PREDICTIONS}"""

SCORE_WITH_SAVED_MODEL = f"""
WITH {REGULARIZED_MODEL}
SELECT request_id, user_id, movie_id, prediction,
       (4 - list_count([b_i, b_u, b_g, b_t]))::INTEGER AS n_unseen
FROM {predicted(with_variant(REQUESTS, "5"))}"""
