"""Streaming jobs that serve a saved model and monitor its performance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from starweigh.functions.dates import SECONDS_PER_DAY, seconds_floor, utc_date
from starweigh.models.effects import EffectsModel
from starweigh.models.tuning import PASS_MARK
from starweigh.streaming.job import StreamJob, batch_label, deduplicate_event_stream

OUTCOME_WINDOW_SECONDS = 7 * SECONDS_PER_DAY


class RequestScorer(StreamJob):
    """Scores each request exactly once, writing the prediction and its component effects."""

    def start(
        self, requests: DataFrame, model: EffectsModel, catalog: DataFrame
    ) -> StreamingQuery:
        """Start or resume the query on a request stream. Effects for unseen keys default to 0."""
        effect_columns = [term.effect for term in model.terms]

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            predictions = model.predict(batch_df, catalog).select(
                "request_id", *effect_columns, "prediction"
            )
            self._folder().commit(
                {"answers": predictions.fillna(0.0, effect_columns)},
                batch_label(batch_id),
            )

        return self._each_batch(requests.dropDuplicates(["request_id"]), process_batch)

    def read(self) -> DataFrame:
        """Return the scored requests as (request_id, one column per effect, prediction)."""
        return self._folder().read_all("answers")


class ErrorMonitor(StreamJob):
    """Tracks a fixed model's prediction error on live ratings, grouped by arrival date."""

    def start(
        self, feed: DataFrame, model: EffectsModel, catalog: DataFrame
    ) -> StreamingQuery:
        """Start or resume the query. Each batch commits a full snapshot of the daily totals."""
        folder = self._folder()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            partial_sums = model.residuals(batch_df, catalog).select(
                utc_date(seconds_floor("received_at")).alias("received_day"),
                expr("1L AS n_ratings"),
                expr("-residual AS errors"),
                expr("residual * residual AS squares"),
            )
            if not folder.is_empty():
                partial_sums = partial_sums.unionByName(folder.latest().read("days"))
            daily_totals = (
                partial_sums.groupBy("received_day").sum().toDF(*partial_sums.columns)
            )
            folder.commit({"days": daily_totals}, batch_label(batch_id))

        return self._each_batch(deduplicate_event_stream(feed), process_batch)

    def read(self, rmse_threshold: float = PASS_MARK) -> DataFrame:
        """Return (received_day, n_ratings, bias, rmse, alert), alerting if rmse >= threshold."""
        daily_metrics = (
            self._folder()
            .latest()
            .read("days")
            .selectExpr(
                "received_day",
                "n_ratings",
                "errors / n_ratings AS bias",
                "sqrt(squares / n_ratings) AS rmse",
            )
        )
        return daily_metrics.withColumn("alert", col("rmse") >= rmse_threshold)


class RequestOutcomeJoiner(StreamJob):
    """Joins each score request to ratings for the same user and movie in the next seven days."""

    def start(self, requests: DataFrame, feed: DataFrame) -> StreamingQuery:
        """Start or resume the stream-stream join. Late rows on either side are still matched.

        The join key includes the week, and each request is exploded into the two weeks its window
        overlaps. This spreads hot user-movie keys across tasks and only compares rows that are
        close in time.
        """
        week_sql = f"floor(ts / {OUTCOME_WINDOW_SECONDS})"
        requests_by_week = (
            requests.dropna()
            .dropDuplicates(["request_id"])
            .selectExpr(
                "request_id",
                "user_id",
                "movie_id",
                "ts AS asked_at",
                f"explode(array({week_sql}, {week_sql} + 1)) AS week",
            )
        )
        ratings_by_week = (
            deduplicate_event_stream(feed)
            .drop("received_at")
            .withColumn("week", expr(week_sql))
        )
        outcomes = (
            requests_by_week.join(ratings_by_week, ["user_id", "movie_id", "week"])
            .withColumn("wait_seconds", expr("ts - asked_at"))
            .filter(col("wait_seconds").between(0, OUTCOME_WINDOW_SECONDS))
            .select(
                "request_id",
                "event_id",
                "user_id",
                "movie_id",
                "rating",
                "wait_seconds",
            )
        )
        return self._writer(outcomes).start(f"{self.output}/outcomes", "parquet")

    def read(self) -> DataFrame:
        """Return outcomes as (request_id, event_id, user_id, movie_id, rating, wait_seconds)."""
        return self.spark.read.parquet(f"{self.output}/outcomes")
