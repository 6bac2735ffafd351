"""Experiments on the effects model. Each one fits all its variants in shared passes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    date_from_unix_date,
    expr,
    floor,
    inline,
    isnull,
    lit,
    stack,
    struct,
    unix_date,
)

from starweigh.functions.catalog import release_year
from starweigh.functions.dates import (
    SECONDS_PER_DAY,
    round_to_nearest_day,
    period_start,
)
from starweigh.functions.statistics import root_mean_square
from starweigh.models.candidates import (
    LEFT_OUT,
    SAMPLES_AT_A_TIME,
    Candidate,
    CandidateFits,
)
from starweigh.models.effects import (
    DEFAULT_PENALTY,
    GENRES,
    MOVIE,
    RELEASE_YEAR,
    TERMS,
    USER,
    fit_effects,
    fit_with_rows,
)
from starweigh.models.tuning import best_setting, shared_penalty
from starweigh.operators.joins import lookup
from starweigh.session import create_small_dataframe
from starweigh.storage.scratch import materialize, scratch_scope

SEPARATE_PENALTIES = (0.0, 2.0, 4.0, 6.0, 8.0, 10.0)
SUPPORT_BANDS = (0, 1, 10, 100, 1000)
CALENDAR_GRAINS = ("week", "month", "year")
_BACKTEST_SCHEMA = (
    "quarter_start date, n_train bigint, n_test bigint, n_cold bigint, "
    "rmse double, rmse_mean double"
)


def evaluate_penalty_pairs(
    train: DataFrame,
    test: DataFrame,
    catalog: DataFrame,
    penalties: Sequence[float] = SEPARATE_PENALTIES,
) -> DataFrame:
    """Grid-search the movie and user penalties and return the test RMSE for each pair."""
    pairs = list(product(penalties, repeat=2))
    candidates = (
        Candidate((*pair, DEFAULT_PENALTY, DEFAULT_PENALTY)) for pair in pairs
    )
    errors = dict(
        zip(pairs, CandidateFits(train, candidates, catalog).rmse(test), strict=True)
    )
    best_pair = best_setting(errors)
    rows = [(*pair, rmse, pair == best_pair) for pair, rmse in errors.items()]
    schema = "lam_movie double, lam_user double, rmse double, is_best boolean"
    return create_small_dataframe(train.sparkSession, rows, schema)


def run_ablation(
    train: DataFrame,
    test: DataFrame,
    catalog: DataFrame,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Return the test RMSE and MAE of the full model and of a refit without each term."""
    variants = {
        name: Candidate(
            tuple(LEFT_OUT if term.name == name else penalty for term in TERMS)
        )
        for name in ["none", *(term.name for term in TERMS)]
    }
    fits = CandidateFits(train, variants.values(), catalog)
    errors = {name: expr(fits.error_sql(variant)) for name, variant in variants.items()}
    scores = (
        struct(
            lit(name).alias("left_out"),
            root_mean_square(error).alias("rmse"),
            avg(F.abs(error)).alias("mae"),
        )
        for name, error in errors.items()
    )
    return (
        fits.with_tables(test)
        .agg(array(*scores).alias("scores"))
        .select(inline("scores"))
    )


def errors_by_support(
    train: DataFrame,
    test: DataFrame,
    catalog: DataFrame,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Return the test RMSE with and without regularisation, by user and movie support band."""
    baseline = shared_penalty(0.0)
    regularised = shared_penalty(penalty)
    fits = CandidateFits(train, [baseline, regularised], catalog)
    bands = []
    for term in (USER, MOVIE):
        bounds = (
            f"IF({fits.support_sql(baseline, term)} >= {n}, {n}, 0)"
            for n in SUPPORT_BANDS
        )
        bands.append(expr(f"greatest({', '.join(bounds)})").alias(f"{term.name}_band"))
    return (
        fits.with_tables(test)
        .groupBy(*bands)
        .agg(
            count("*").alias("n_probe"),
            root_mean_square(expr(fits.error_sql(baseline))).alias("rmse_plain"),
            root_mean_square(expr(fits.error_sql(regularised))).alias("rmse_shrunk"),
        )
    )


def backtest(
    ratings: DataFrame, catalog: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Score each quarter after the first with a model fitted on all earlier quarters.

    Quarters are fitted in bounded batches, so the width of a pass does not grow with the history.
    """
    spark, results = ratings.sparkSession, []
    df = ratings.withColumn("quarter", unix_date(period_start("ts", "quarter")))
    quarters = sorted(
        quarter for (quarter,) in df.select("quarter").distinct().collect()
    )
    for offset in range(1, len(quarters), SAMPLES_AT_A_TIME):
        batch = quarters[offset : offset + SAMPLES_AT_A_TIME]
        with scratch_scope(spark):
            results += _score_quarters(df, batch, catalog, penalty).collect()
    return create_small_dataframe(spark, results, _BACKTEST_SCHEMA)


def _score_quarters(
    df: DataFrame, quarters: list[int], catalog: DataFrame, penalty: float
) -> DataFrame:
    models = [
        Candidate((penalty,) * len(TERMS), f"quarter < {quarter}")
        for quarter in quarters
    ]
    train = df.filter(f"quarter < {quarters[-1]}")
    fits = CandidateFits(train, models, catalog, condition_columns=["quarter"])

    model_index = array_position(lit(quarters), col("quarter")).cast("int") - 1
    test = df.filter(col("quarter").isin(quarters)).withColumn("candidate", model_index)
    return (
        fits.predict_each(test, "candidate")
        .groupBy(date_from_unix_date("quarter").alias("quarter_start"), "n_train")
        .agg(
            count("*").alias("n_test"),
            expr(f"count_if({MOVIE.support} = 0 OR {USER.support} = 0) AS n_cold"),
            root_mean_square(expr("rating - prediction")).alias("rmse"),
            root_mean_square(expr("rating - mu")).alias("rmse_mean"),
        )
    )


def compare_time_grains(
    train: DataFrame,
    test: DataFrame,
    catalog: DataFrame,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Compare the test RMSE with the time effect fitted by day, week, month or year.

    The first three effects do not depend on the grain, so they are fitted once. Every period
    starts at midnight or noon, so their residuals are also pre-aggregated once, by half day.
    """
    half_day = SECONDS_PER_DAY // 2
    truncated = train.withColumn("ts", floor(col("ts") / half_day) * half_day)
    base_model, train_rows = fit_with_rows(
        truncated, catalog, terms=(MOVIE, USER, GENRES), penalty=penalty, keep=["ts"]
    )
    grains = {"day": round_to_nearest_day("ts")}
    grains |= {name: period_start("ts", name) for name in CALENDAR_GRAINS}
    periods = [
        column for name, start in grains.items() for column in (lit(name), start)
    ]
    stacked = stack(lit(len(grains)), *periods).alias("grain", "period")

    aggregates = (
        count("residual").alias("n_ratings"),
        F.sum("residual").alias("total"),
    )
    half_days = base_model.residuals(train_rows, catalog).groupBy("ts").agg(*aggregates)
    effect = (F.sum("total") / (F.sum("n_ratings") + penalty)).alias("effect")
    effects = materialize(
        half_days.select("*", stacked).groupBy("grain", "period").agg(effect)
    )
    test_residuals = base_model.residuals(test, catalog).select("residual", stacked)
    errors = (
        lookup(test_residuals, effects, on=["grain", "period"])
        .groupBy("grain")
        .agg(
            count_if(isnull("effect")).alias("n_unseen"),
            root_mean_square(expr("residual - coalesce(effect, 0)")).alias("rmse"),
        )
    )
    return (
        create_small_dataframe(
            train.sparkSession, [(name,) for name in grains], "grain string"
        )
        .join(
            effects.groupBy("grain").agg(count("*").alias("n_periods")), "grain", "left"
        )
        .join(errors, "grain", "left")
        .fillna(0, ["n_periods", "n_unseen"])
    )


def evaluate_release_year_effect(
    train: DataFrame,
    test: DataFrame,
    movies: DataFrame,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit release year as a fifth effect and report each year's test RMSE with and without it."""
    catalog = movies.select(
        "movie_id", "genres", release_year("title").alias(RELEASE_YEAR.key)
    )
    model = fit_effects(train, catalog, terms=(*TERMS, RELEASE_YEAR), penalty=penalty)
    errors = (
        model.residuals(test, catalog)
        .groupBy(col(RELEASE_YEAR.key).alias("scored_year"))
        .agg(
            count("*").alias("n_probe"),
            root_mean_square(col("rating") - model.prediction(len(TERMS))).alias(
                "rmse_before"
            ),
            root_mean_square("residual").alias("rmse_after"),
        )
    )
    years = model.effects[RELEASE_YEAR].join(
        errors, expr("release_year <=> scored_year"), "left"
    )
    return years.drop("scored_year").fillna(0, "n_probe")
