"""Weekly retraining that promotes a candidate only if it outperforms the serving model."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, count, expr, lit

from starweigh.functions.dates import period_start, seconds_floor
from starweigh.functions.statistics import root_mean_square
from starweigh.models.candidates import SAMPLES_AT_A_TIME, Candidate, CandidateFits
from starweigh.models.effects import DEFAULT_PENALTY, TERMS, EffectsModel
from starweigh.session import create_small_dataframe
from starweigh.storage.scratch import materialize, scratch_scope
from starweigh.storage.versions import VersionedFolder

# A candidate is promoted if it reduces the RMSE by more than this.
MIN_GAIN = 0.001

_DECISIONS_SCHEMA = (
    "week_start date, version int, n_train bigint, n_events bigint, candidate_rmse double, "
    "serving_version int, serving_rmse double, promoted boolean"
)


@dataclass(frozen=True)
class ModelRegistry:
    """Registry of all served models, in ``<output>/models``, and the promotion ``decisions``.

    The latest decisions commit identifies the serving model. A model is saved before any decision
    references it, so an interrupted run leaves the old model serving and a rerun finds the new
    one already saved.
    """

    spark: SparkSession
    output: str

    def decisions(self) -> DataFrame:
        """Return the promotion decisions, one row per evaluated week."""
        if self._folder("decisions").is_empty():
            return create_small_dataframe(self.spark, [], _DECISIONS_SCHEMA)
        return self._folder("decisions").read_all("decisions")

    def model(self, version: int | None = None) -> EffectsModel:
        """Load a model version that has served, defaulting to the current serving version."""
        version = version or self._state()["serving"]
        if saved := self._folder("models").find(_format_version_label(version)):
            return EffectsModel.load(saved)
        raise FileNotFoundError(f"Version {version} has not served in {self.output}")

    def decide(
        self,
        ratings: DataFrame,
        events: DataFrame,
        catalog: DataFrame,
        before: date = date.max,
    ) -> None:
        """Make a promotion decision for each unprocessed week starting earlier than ``before``.

        ``events`` must be deduplicated, and are assigned to weeks by arrival time. Each week's
        candidate is fitted on the ratings and all events from earlier weeks. The candidate and the
        serving model are then scored on that week, which is held out from both.
        """
        with scratch_scope(self.spark):
            week = period_start(seconds_floor("received_at"), "week")
            events = materialize(events.withColumn("week", week))
            last_processed_week = date.fromisoformat(self._state()["week"])
            weeks = (week for (week,) in events.select("week").distinct().collect())
            weeks = sorted(
                week for week in weeks if last_processed_week < week < before
            )
            for start in range(0, len(weeks), SAMPLES_AT_A_TIME):
                with scratch_scope(self.spark):
                    self._decide(
                        weeks[start : start + SAMPLES_AT_A_TIME],
                        ratings,
                        events,
                        catalog,
                    )

    def _decide(
        self,
        weeks: list[date],
        ratings: DataFrame,
        events: DataFrame,
        catalog: DataFrame,
    ) -> None:
        """Fit the candidates for a batch of weeks in shared passes and commit the decisions."""
        penalties = (DEFAULT_PENALTY,) * len(TERMS)
        candidates = [
            Candidate(penalties, f"nvl(week < DATE '{week}', true)") for week in weeks
        ]
        all_ratings = ratings.unionByName(events, allowMissingColumns=True)
        train = all_ratings.filter(candidates[-1].trains_on)
        fits = CandidateFits(train, candidates, catalog, condition_columns=["week"])

        test = events.filter(col("week").between(weeks[0], weeks[-1]))
        model_index = array_position(lit(weeks), col("week")).cast("int") - 1
        metrics = _collect_weekly_metrics(
            fits.predict_each(test.withColumn("own", model_index), "own")
        )
        state = self._state()
        rows = []
        serving_metrics = None
        version = state["version"]
        serving = state["serving"]
        for week, candidate in zip(weeks, candidates, strict=True):
            version += 1
            if version == 1:
                self._save(fits.model(candidate), version)
            if serving_metrics is None:
                remaining = test.filter(col("week") >= week)
                serving_metrics = _collect_weekly_metrics(
                    self.model(serving).predict(remaining, catalog)
                )
            (n_events, rmse), (_, serving_rmse) = metrics[week], serving_metrics[week]
            promoted = (
                None not in (rmse, serving_rmse) and serving_rmse - rmse > MIN_GAIN
            )
            n_train = fits.n_ratings(candidate)
            rows.append(
                (
                    week,
                    version,
                    n_train,
                    n_events,
                    rmse,
                    serving,
                    serving_rmse,
                    promoted,
                )
            )
            if promoted:
                self._save(fits.model(candidate), version)
                serving, serving_metrics = version, None
        decisions = create_small_dataframe(
            self.spark, rows, _DECISIONS_SCHEMA
        ).coalesce(1)
        state = {"week": weeks[-1].isoformat(), "version": version, "serving": serving}
        self._folder("decisions").commit({"decisions": decisions}, **state)

    def _save(self, model: EffectsModel, version: int) -> None:
        model.save(self._folder("models"), label=_format_version_label(version))

    def _state(self) -> dict:
        if self._folder("decisions").is_empty():
            return {"week": date.min.isoformat(), "version": 0, "serving": 1}
        return self._folder("decisions").latest().details

    def _folder(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.output}/{name}")


def _format_version_label(version: int) -> str:
    return f"version-{version}"


def _collect_weekly_metrics(
    predictions: DataFrame,
) -> dict[date, tuple[int, float | None]]:
    """Collect the row count and RMSE for each week."""
    rmse_expr = root_mean_square(expr("rating - prediction"))
    rows = predictions.groupBy("week").agg(count("*"), rmse_expr).collect()
    return {week: (n_rows, rmse) for week, n_rows, rmse in rows}
