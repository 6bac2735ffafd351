"""DuckDB SQL equivalents of the jobs in ``study``."""

from starweigh.plans.common_sql import (
    FIRST_GENRE,
    PENALTY_GRID,
    PROBE,
    RATED,
    RMSE,
    describe_model,
    model,
    predicted,
    predictions_by_stage,
    with_variant,
)


def _stratified_sample_sql(
    relation: str, salt: str, sort_key: str, percent: int = 10
) -> str:
    return f"""(
        WITH quartiles AS (
            SELECT DISTINCT unnest(quantile_cont(rating, [0.25, 0.5, 0.75])) AS q,
                   min(rating) AS lowest
            FROM {relation})
        SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY {sort_key.format(salt=salt)})
                  <= ceil(count(*) OVER (PARTITION BY stratum) * {percent} / 100) AS drawn
        FROM (SELECT *, (SELECT count(*) FROM quartiles WHERE lowest < q AND q < rating) AS stratum
              FROM {relation}))"""


def _holdout_split_sql(relation: str, salt: str, sort_key: str, percent: int) -> str:
    return f"""(
        SELECT * EXCLUDE (stratum, drawn),
               drawn AND bool_or(NOT drawn) OVER (PARTITION BY user_id)
                     AND bool_or(NOT drawn) OVER (PARTITION BY movie_id) AS held_out
        FROM {_stratified_sample_sql(relation, salt, sort_key, percent)})"""


def _nested_split_ctes(
    relation: str, sort_key: str, seed: int = 1, percent: int = 10
) -> str:
    return f"""
    outer_pass AS MATERIALIZED {_holdout_split_sql(relation, f"{seed}:outer:", sort_key, percent)},
    validation AS (SELECT * EXCLUDE (held_out) FROM outer_pass WHERE held_out),
    development AS (SELECT * EXCLUDE (held_out) FROM outer_pass WHERE NOT held_out),
    inner_pass AS MATERIALIZED {_holdout_split_sql("development", f"{seed}:inner:", sort_key, percent)},
    test AS (SELECT * EXCLUDE (held_out) FROM inner_pass WHERE held_out),
    train AS (SELECT * EXCLUDE (held_out) FROM inner_pass WHERE NOT held_out)"""


def _tuning_ctes(
    name: str, train_relation: str, eval_relation: str, grid: str = PENALTY_GRID
) -> str:
    """Build CTEs fitting a model per penalty and for zero; ``<name>_best`` has the best (lam, rmse)."""
    train_variants = (
        f"(FROM {train_relation}, (SELECT {grid} AS variant UNION SELECT 0))"
    )
    return f"""{model(train_variants, name)},
    {name}_best AS MATERIALIZED (
        SELECT variant AS lam, {RMSE} AS rmse
        FROM (SELECT {grid} AS variant)
        LEFT JOIN {predicted(with_variant(eval_relation, grid), name)} USING (variant)
        GROUP BY variant ORDER BY round(rmse, 12), lam LIMIT 1)"""


def _in_sample_model_ctes(grid: str = PENALTY_GRID) -> str:
    refit_relation = with_variant("validation", "(SELECT lam FROM own_best)")
    return f"""{_tuning_ctes("own", "validation", "validation", grid)},
    {model(refit_relation, "refit", mu="(SELECT avg(rating) FROM train)")}"""


_RATING_ID_SORT_KEY = "md5('{salt}' || rating_id)"
_CONTENT_SORT_KEY = (
    "md5('{salt}' || concat_ws(':', user_id, movie_id, ts)), rating, genres NULLS FIRST"
)
_SPLIT_CTES = _nested_split_ctes(RATED, _RATING_ID_SORT_KEY)
_TUNING_CTES = _tuning_ctes("model", "train", "test")
_BEST_PENALTY = "(SELECT lam FROM model_best)"
_IN_SAMPLE_MODELS = _in_sample_model_ctes()

_LEADERBOARD = f"""
SELECT (n_effects + 1)::INTEGER AS step,
       ['just the average', 'adding movie effect', 'adding user effect', 'adding genre effect',
        'adding time effect'][n_effects + 1] AS method,
       0::DOUBLE AS lam, {RMSE} AS rmse
FROM range(5) stages(n_effects)
LEFT JOIN {predictions_by_stage(predicted(with_variant("test", "0")))} USING (n_effects)
GROUP BY n_effects
UNION ALL SELECT 6, 'regularisation', lam, rmse FROM model_best"""

_HOLD_OUT_SCORE = f"""
SELECT {_BEST_PENALTY} AS lam, (SELECT rmse FROM model_best) AS test_rmse,
       {RMSE} AS rmse, count(*) AS n_validation, {RMSE} < 0.8649 AS passed
FROM {predicted(with_variant("validation", _BEST_PENALTY))}"""

_IN_SAMPLE_SCORE = f"""
SELECT (SELECT lam FROM own_best) AS lam, (SELECT rmse FROM own_best) AS sweep_rmse,
       {RMSE} AS rmse, count(*) AS n_validation, {RMSE} < 0.8649 AS passed
FROM {predicted("refit_rows", "refit")}"""

STRATIFIED_DRAW = f"""
SELECT rating_id, rating, stratum::INTEGER AS stratum, drawn
FROM {_stratified_sample_sql(RATED, "1:outer:", _RATING_ID_SORT_KEY)}"""

COVERAGE_REPAIR = f"""
WITH training AS {RATED}
SELECT 'ratings' AS origin, rating_id AS row_id, user_id, movie_id, rating, ts, 'train' AS split
FROM training
UNION ALL
SELECT 'probe_ratings', probe_id, user_id, movie_id, rating, ts,
       if(user_id IN (SELECT user_id FROM training) AND movie_id IN (SELECT movie_id FROM training),
          'holdout', 'train')
FROM {PROBE}"""

NESTED_SPLIT = f"""
WITH {_SPLIT_CTES}
SELECT rating_id, user_id, movie_id, rating, ts, title, genres, split
FROM (SELECT *, 'train' AS split FROM train
      UNION ALL SELECT *, 'test' FROM test
      UNION ALL SELECT *, 'validation' FROM validation)"""

_SUMMARY_AGGREGATES = """count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
    count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating"""

EXPLORATION_REPORT = f"""
WITH {_SPLIT_CTES},
vocabulary AS (SELECT DISTINCT {FIRST_GENRE} AS genre FROM development WHERE genre <> '')
SELECT 'all' AS section, 'all' AS label, {_SUMMARY_AGGREGATES} FROM development
UNION ALL SELECT 'movie', movie_id::VARCHAR, {_SUMMARY_AGGREGATES} FROM development GROUP BY movie_id
UNION ALL SELECT 'user', user_id::VARCHAR, {_SUMMARY_AGGREGATES} FROM development GROUP BY user_id
UNION ALL SELECT 'day', rated_day::VARCHAR, {_SUMMARY_AGGREGATES} FROM development GROUP BY rated_day
UNION ALL SELECT 'genre', genre, {_SUMMARY_AGGREGATES}
FROM development JOIN vocabulary ON contains(genres, genre) GROUP BY genre"""

MODEL_LEADERBOARD = f"WITH {_SPLIT_CTES}, {_TUNING_CTES} {_LEADERBOARD}"

TUNED_MODEL = f"""
WITH {_SPLIT_CTES}, {_TUNING_CTES}
SELECT *, {_BEST_PENALTY} AS lam FROM {describe_model(variant=_BEST_PENALTY)}"""

VALIDATION_HOLDOUT = f"WITH {_SPLIT_CTES}, {_TUNING_CTES} {_HOLD_OUT_SCORE}"

VALIDATION_IN_SAMPLE = f"WITH {_SPLIT_CTES}, {_IN_SAMPLE_MODELS} {_IN_SAMPLE_SCORE}"

_STUDY_RESULTS = f"""
SELECT *, (SELECT count(*) FROM test) AS n_scored FROM ({_LEADERBOARD})
UNION ALL SELECT 7, 'validation in sample', lam, rmse, n_validation FROM ({_IN_SAMPLE_SCORE})
UNION ALL SELECT 8, 'validation hold-out', lam, rmse, n_validation FROM ({_HOLD_OUT_SCORE})"""


def study_results(relation: str) -> str:
    """Build the query for the study's eight results. The input needs genres and rated_day."""
    return f"WITH {_nested_split_ctes(relation, _CONTENT_SORT_KEY)}, {_TUNING_CTES}, {_IN_SAMPLE_MODELS} {_STUDY_RESULTS}"


def _study_run_sql(seed: int, percent: int, grid: str) -> str:
    return f"""
    SELECT {seed} AS run, {seed} AS seed, {percent} AS holdout_percent,
           * REPLACE (if(step < 6 OR rmse IS NOT NULL, lam, NULL) AS lam)
    FROM (WITH {_nested_split_ctes(RATED, _RATING_ID_SORT_KEY, seed, percent)},
          {_tuning_ctes("model", "train", "test", grid)}, {_in_sample_model_ctes(grid)} {_STUDY_RESULTS})"""


REPEATED_RATING_STUDY = f"""
SELECT *, max(rmse) OVER (PARTITION BY step) - min(rmse) OVER (PARTITION BY step) AS rmse_spread
FROM ({_study_run_sql(1, 10, PENALTY_GRID)}
      UNION ALL {_study_run_sql(2, 10, PENALTY_GRID)}
      UNION ALL {_study_run_sql(3, 20, "unnest(range(1, 41)) / 2")})"""

SEMI_JOIN_KNOWN = """
FROM probe_ratings p
WHERE EXISTS (FROM ratings r WHERE r.user_id IS NOT DISTINCT FROM p.user_id)
  AND EXISTS (FROM ratings r WHERE r.movie_id IS NOT DISTINCT FROM p.movie_id)"""

NATURAL_KEY_ANTI_JOIN = """
FROM ratings r
ANTI JOIN probe_ratings p
  ON p.user_id IS NOT DISTINCT FROM r.user_id AND p.movie_id IS NOT DISTINCT FROM r.movie_id
 AND p.rating IS NOT DISTINCT FROM r.rating AND p.ts IS NOT DISTINCT FROM r.ts"""

SPLIT_SUMMARY = f"""
SELECT split, count(rating) AS n_ratings, avg(rating) AS avg_rating,
       n_ratings / nullif(sum(n_ratings) OVER (), 0) AS share
FROM (SELECT unnest(['train', 'test', 'validation']) AS split)
LEFT JOIN ({NESTED_SPLIT}) USING (split) GROUP BY split"""
