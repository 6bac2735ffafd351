"""DuckDB reference queries for the jobs in ``evaluation``."""

from starweigh.plans.common_sql import (
    PENALTY_GRID,
    UNREGULARIZED_MODEL,
    UNREGULARIZED_PROBE_PREDICTIONS,
    PROBE,
    RATED,
    RELEASE_YEAR,
    RMSE,
    REGULARIZED_MODEL,
    REGULARIZED_PROBE_PREDICTIONS,
    REGULARIZED_TRAIN_PREDICTIONS,
    UTC_DATE,
    is_best,
    model,
    predicted,
    predictions_by_stage,
    with_variant,
)

RMSE_BY_STAGE = f"""
WITH {UNREGULARIZED_MODEL}
SELECT n_effects::INTEGER AS n_effects, count(rating) AS n_probe,
       count(rating) - count(prediction) AS n_missing,
       CASE WHEN n_missing = 0 THEN {RMSE} END AS rmse, {RMSE} AS rmse_known
FROM range(5) stages(n_effects) LEFT JOIN {predictions_by_stage(UNREGULARIZED_PROBE_PREDICTIONS, strict=True)} USING (n_effects)
GROUP BY stages.n_effects"""


def errors_by_penalty(penalties_sql: str) -> str:
    """Build a query for (lam, rmse, is_best) on the probe set, per penalty in ``penalties_sql``."""
    return f"""
    WITH {model(with_variant(RATED, penalties_sql))},
    errors AS (
        SELECT variant AS lam, {RMSE} AS rmse
        FROM {predicted(with_variant(PROBE, penalties_sql))} GROUP BY variant)
    SELECT lam, rmse, {is_best("rmse", "lam")} AS is_best
    FROM (SELECT {penalties_sql} AS lam) LEFT JOIN errors USING (lam)"""


LAMBDA_SWEEP = errors_by_penalty(PENALTY_GRID)
FINE_LAMBDA_SWEEP = errors_by_penalty("unnest(range(401)) / 40")

_RATINGS_WITH_FOLD = (
    f"(SELECT *, (rating_id % 5 + 5) % 5 AS fold, {PENALTY_GRID} AS lam FROM {RATED})"
)
_OTHER_FOLDS = "unnest(list_filter(range(5), lambda other: other <> fold))"
_FOLD_TRAINING = with_variant(
    _RATINGS_WITH_FOLD, f"struct_pack(lam, fold := {_OTHER_FOLDS})"
)

KFOLD_LAMBDA_SEARCH = f"""
WITH {model(_FOLD_TRAINING, penalties=("variant.lam",) * 4)},
errors AS (
    SELECT lam, {RMSE} AS rmse
    FROM {predicted(with_variant(_RATINGS_WITH_FOLD, "struct_pack(lam, fold)"))} GROUP BY lam, fold)
SELECT *, {is_best("mean_rmse", "lam")} AS is_best
FROM (SELECT lam, avg(rmse) AS mean_rmse, min(rmse) AS min_rmse, max(rmse) AS max_rmse
      FROM (SELECT {PENALTY_GRID} AS lam) LEFT JOIN errors USING (lam) GROUP BY lam)"""

_PENALTY_PAIRS = "unnest(range(36))"
_PAIR_PENALTY_EXPRS = ("variant // 6 * 2", "variant % 6 * 2", "5", "5")

SEPARATE_PENALTY_SEARCH = f"""
WITH {model(with_variant(RATED, _PENALTY_PAIRS), penalties=_PAIR_PENALTY_EXPRS)},
errors AS (
    SELECT variant, {RMSE} AS rmse
    FROM {predicted(with_variant(PROBE, _PENALTY_PAIRS))} GROUP BY variant)
SELECT ({_PAIR_PENALTY_EXPRS[0]})::DOUBLE AS lam_movie, ({_PAIR_PENALTY_EXPRS[1]})::DOUBLE AS lam_user, rmse,
       {is_best("rmse", "variant")} AS is_best
FROM (SELECT {_PENALTY_PAIRS} AS variant) LEFT JOIN errors USING (variant)"""

_RATINGS_WITH_QUARTER = (
    f"(SELECT *, date_trunc('quarter', {UTC_DATE})::DATE AS quarter FROM {RATED})"
)
_EARLIER_QUARTERS = f"""(
    FROM {_RATINGS_WITH_QUARTER} JOIN (SELECT DISTINCT quarter AS variant FROM {_RATINGS_WITH_QUARTER})
    ON quarter < variant)"""

ROLLING_BACKTEST = f"""
WITH {model(_EARLIER_QUARTERS, penalties=("5",) * 4)}
SELECT quarter AS quarter_start, n_train, count(*) AS n_test,
       count(*) - count(b_i + b_u) AS n_cold, {RMSE} AS rmse,
       sqrt(avg((mu - rating) ** 2)) AS rmse_mean
FROM {predicted(with_variant(_RATINGS_WITH_QUARTER, "quarter"))} WHERE n_train > 0 GROUP BY ALL"""

_TERMS = ("movie", "user", "genres", "day")
_ABLATION_VARIANTS = f"unnest({['none', *_TERMS]})"
_ABLATION_PENALTIES = tuple(
    f"if(variant = '{term}', 'infinity'::DOUBLE, 5)" for term in _TERMS
)

EFFECT_ABLATION = f"""
WITH {model(with_variant(RATED, _ABLATION_VARIANTS), penalties=_ABLATION_PENALTIES)}
SELECT variant AS left_out, {RMSE} AS rmse, avg(abs(prediction - rating)) AS mae
FROM (SELECT {_ABLATION_VARIANTS} AS variant)
LEFT JOIN {predicted(with_variant(PROBE, _ABLATION_VARIANTS))} USING (variant) GROUP BY variant"""

RELEASE_YEAR_EFFECT = f"""
WITH {REGULARIZED_MODEL},
years AS (
    SELECT {RELEASE_YEAR} AS release_year, count(*) AS n_ratings,
           sum(rating - prediction) / (count(*) + 5) AS b_y
    FROM {REGULARIZED_TRAIN_PREDICTIONS} GROUP BY release_year)
SELECT release_year, n_ratings, b_y, count(rating) AS n_probe, {RMSE} AS rmse_before,
       sqrt(avg((prediction + b_y - rating) ** 2)) AS rmse_after
FROM years LEFT JOIN {REGULARIZED_PROBE_PREDICTIONS} ON release_year IS NOT DISTINCT FROM {RELEASE_YEAR}
GROUP BY ALL"""

_GRAINS = "unnest(['day', 'week', 'month', 'year']) AS grain"
_PERIODS = f"""{_GRAINS}, unnest([rated_day, date_trunc('week', {UTC_DATE}),
    date_trunc('month', {UTC_DATE}), date_trunc('year', {UTC_DATE})]) AS period"""

TIME_GRAIN_COMPARISON = f"""
WITH {REGULARIZED_MODEL},
periods AS (
    SELECT grain, period, sum(rating - mu - b_i - b_u - b_g) / (count(*) + 5) AS effect
    FROM (SELECT *, {_PERIODS} FROM {REGULARIZED_TRAIN_PREDICTIONS}) GROUP BY ALL),
scored AS (
    SELECT grain, rating, effect, prediction - coalesce(b_t, 0) + coalesce(effect, 0) AS prediction
    FROM (SELECT *, {_PERIODS} FROM {REGULARIZED_PROBE_PREDICTIONS}) LEFT JOIN periods USING (grain, period))
SELECT grain, (SELECT count(*) FROM periods WHERE periods.grain = grains.grain) AS n_periods,
       count(rating) - count(effect) AS n_unseen, {RMSE} AS rmse
FROM (SELECT {_GRAINS}) grains LEFT JOIN scored USING (grain) GROUP BY grain"""

_PENALTY_VARIANTS = "unnest([0, 5])"
_SUPPORT_BAND = (
    "list_max(list_filter([0, 1, 10, 100, 1000], lambda band: band <= coalesce({}, 0)))"
)

ERROR_BY_SUPPORT = f"""
WITH {model(with_variant(RATED, _PENALTY_VARIANTS))}
SELECT {_SUPPORT_BAND.format("n_u")} AS user_band, {_SUPPORT_BAND.format("n_i")} AS movie_band,
       count(*) FILTER (variant = 0) AS n_probe,
       sqrt(avg((prediction - rating) ** 2) FILTER (variant = 0)) AS rmse_plain,
       sqrt(avg((prediction - rating) ** 2) FILTER (variant = 5)) AS rmse_shrunk
FROM {predicted(with_variant(PROBE, _PENALTY_VARIANTS))} GROUP BY user_band, movie_band"""

PREDICTION_CALIBRATION = f"""
WITH {REGULARIZED_MODEL}
SELECT floor(round(prediction, 9) * 2) / 2 AS bin_start, count(*) AS n_probe,
       avg(prediction) AS avg_prediction, avg(rating) AS avg_rating, {RMSE} AS rmse,
       sqrt(avg((least(greatest(prediction, 0.5), 5) - rating) ** 2)) AS rmse_clipped
FROM {REGULARIZED_PROBE_PREDICTIONS} GROUP BY bin_start"""

WORST_PREDICTIONS = f"""
WITH {REGULARIZED_MODEL}
SELECT probe_id,
       row_number() OVER (ORDER BY round(abs(prediction - rating), 9) DESC, probe_id)::INTEGER
           AS place,
       user_id, movie_id, title, rating, prediction
FROM {REGULARIZED_PROBE_PREDICTIONS} QUALIFY place <= 100"""

RANKING_QUALITY = f"""
WITH {REGULARIZED_MODEL},
liked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY place) AS best_place
    FROM (SELECT user_id, rating, count(*) OVER (PARTITION BY user_id) AS n_probe,
                 row_number() OVER (
                     PARTITION BY user_id ORDER BY round(prediction, 9) DESC, probe_id) AS place
          FROM {REGULARIZED_PROBE_PREDICTIONS})
    WHERE rating >= 4)
SELECT user_id, n_probe, count(*) AS n_liked, count(*) FILTER (place <= 5) AS hits,
       sum(if(place <= 5, 1 / log2(place + 1), 0))
           / sum(if(best_place <= 5, 1 / log2(best_place + 1), 0)) AS ndcg
FROM liked GROUP BY ALL"""

_UNPIVOT_TERMS = f"""unnest({list(_TERMS)}) AS term,
    unnest([movie_id::VARCHAR, user_id::VARCHAR, genres, rated_day::VARCHAR]) AS level,
    coalesce(unnest([b_i, b_u, b_g, b_t]), 0) AS effect,
    rating - mu - list_sum(unnest([[0], [0, b_i], [0, b_i, b_u], [0, b_i, b_u, b_g]]))
        AS left_over"""

# 97.5% quantile of Student's t: lookup for up to 5 degrees of freedom, series expansion above that.
_STUDENT_QUANTILE = """coalesce([12.706, 4.303, 3.182, 2.776, 2.571][df],
    1.95996 + 2.37227 / df + 2.8225 / df ** 2 + 2.5558 / df ** 3)"""

EFFECT_SIGNIFICANCE = f"""
WITH {REGULARIZED_MODEL},
gains AS (
    SELECT term, user_id, left_over ** 2 - (left_over - effect) ** 2 AS gain,
           count(*) OVER (PARTITION BY term) AS n_probe,
           avg(gain) OVER (PARTITION BY term) AS mse_gain
    FROM (SELECT user_id, {_UNPIVOT_TERMS} FROM {REGULARIZED_PROBE_PREDICTIONS}))
SELECT term, coalesce(n_probe, 0) AS n_probe, mse_gain, standard_error,
       mse_gain > {_STUDENT_QUANTILE} * standard_error AS is_significant
FROM (SELECT unnest({list(_TERMS)}) AS term) LEFT JOIN (
    SELECT term, n_probe, mse_gain, nullif(count(*) - 1, 0) AS df,
           sqrt(sum(surplus ** 2) * count(*) / df) / n_probe AS standard_error
    FROM (SELECT term, n_probe, mse_gain, user_id, sum(gain - mse_gain) AS surplus
          FROM gains GROUP BY ALL)
    GROUP BY term, n_probe, mse_gain) USING (term)"""

ESTIMATED_PENALTIES = f"""
WITH {REGULARIZED_MODEL},
deviations AS (
    SELECT term, level, count(*) OVER of_group AS size,
           left_over - avg(left_over) OVER of_group AS from_group,
           avg(left_over) OVER of_group - avg(left_over) OVER (PARTITION BY term) AS from_mean
    FROM (SELECT {_UNPIVOT_TERMS} FROM {REGULARIZED_TRAIN_PREDICTIONS})
    WINDOW of_group AS (PARTITION BY term, level))
SELECT term, count(DISTINCT [level]) FILTER (size > 0) AS n_groups,
       sum(from_group ** 2) / (count(*) - n_groups) AS noise_variance,
       (sum(from_mean ** 2) - (n_groups - 1) * noise_variance) / (count(*) - avg(size))
           AS effect_variance,
       if(effect_variance > 0, noise_variance / effect_variance, NULL) AS lam
FROM (SELECT unnest({list(_TERMS)}) AS term) LEFT JOIN deviations USING (term) GROUP BY term"""

_PRIOR_ROWS_WINDOW = "ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

POINT_IN_TIME_EFFECTS = f"""
WITH with_movie AS (
    SELECT *, avg(rating) OVER ({_PRIOR_ROWS_WINDOW}) AS mu, count(*) OVER of_movie AS n_movie,
           sum(rating) OVER of_movie AS total
    FROM {RATED} WINDOW of_movie AS (PARTITION BY movie_id {_PRIOR_ROWS_WINDOW}))
SELECT rating_id, rating, mu, n_movie, count(*) OVER of_user AS n_user, b_i,
       coalesce(sum(rating - mu - b_i) OVER of_user, 0) / (n_user + 5) AS b_u,
       mu + b_i + b_u AS prediction
FROM (SELECT *, coalesce(total - n_movie * mu, 0) / (n_movie + 5) AS b_i FROM with_movie)
WINDOW of_user AS (PARTITION BY user_id {_PRIOR_ROWS_WINDOW})"""
