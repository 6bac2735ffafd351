"""Streaming jobs that maintain running rating statistics."""

from __future__ import annotations

from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from starweigh.models.effects import DEFAULT_PENALTY, effect_sql, with_day
from starweigh.operators.profile import rating_totals
from starweigh.operators.upserts import KeyedTable
from starweigh.streaming.job import StreamJob, batch_label, deduplicate_event_stream


class _RunningTotalsJob(StreamJob):
    """Aggregates rating counts and sums by key and upserts the groups updated in each batch."""

    key: ClassVar[str]

    def start(self, feed: DataFrame) -> StreamingQuery:
        """Start or resume the query on a streaming feed."""
        totals = rating_totals(with_day(deduplicate_event_stream(feed)), self.key)
        table = self._table()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.merge(batch_df, batch_label(batch_id))

        rating_stats = totals.withColumn("avg_rating", expr("total / n_ratings"))
        return self._each_batch(rating_stats, process_batch, "update")

    def _table(self) -> KeyedTable:
        return KeyedTable(self._folder(), [self.key], ["n_ratings"])


class DailyMeansJob(_RunningTotalsJob):
    """Maintains daily rating counts and means, with timestamps rounded to the nearest day."""

    key = "rated_day"

    def read(self) -> DataFrame:
        """Return the daily statistics as (rated_day, n_ratings, avg_rating)."""
        return self._table().read().drop("total")


class MovieEffectsJob(_RunningTotalsJob):
    """Maintains the regularized effect for each movie.

    Every event changes the global mean, and therefore every effect. Only aggregates are stored and
    effects are computed at read time, so each batch updates only the movies it contains.
    """

    key = "movie_id"

    def read(self, penalty: float = DEFAULT_PENALTY) -> DataFrame:
        """Return (movie_id, n_ratings, avg_rating, b_i) as of the last committed batch."""
        totals = self._table().read()
        (global_mean,) = totals.selectExpr("sum(total) / sum(n_ratings)").first()
        effect_expr = f"{effect_sql('total', 'n_ratings', global_mean, penalty)} AS b_i"
        return totals.selectExpr("movie_id", "n_ratings", "avg_rating", effect_expr)
