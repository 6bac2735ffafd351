"""Online learning from the live feed with prequential (test-then-train) evaluation."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from starweigh.models.effects import EffectsModel, Term, with_day
from starweigh.models.factors import FactorModel, pair_residuals
from starweigh.models.refresh import (
    update_effects_incrementally,
    update_factors_incrementally,
)
from starweigh.operators.joins import lookup
from starweigh.operators.upserts import KeyedTable
from starweigh.storage.scratch import materialize
from starweigh.streaming.job import StreamJob, batch_label, deduplicate_event_stream

_EFFECT, _FACTOR = "effect", "factor"
_STATE_KEY = ("kind", "term", "level")
_BEFORE_FIRST_BATCH = -1


class OnlineLearner(StreamJob):
    """Scores each batch of events with the current model, then trains the model on that batch.

    Effects and latent factors share one keyed table, so each batch reads and rewrites only the
    affected groups in a single commit. Predictions are committed before the model update. A
    replayed batch is therefore never scored by a model already trained on it, and its update is
    never applied twice.
    """

    def start(
        self,
        feed: DataFrame,
        effects: EffectsModel,
        factors: FactorModel,
        catalog: DataFrame,
    ) -> StreamingQuery:
        """Start the query from the given fitted models. Pass the same models when resuming."""
        state = self._state()
        if state.folder.is_empty():
            state.merge(_to_state(effects, factors, _BEFORE_FIRST_BATCH))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            label = batch_label(batch_id)
            if state.folder.find(label):
                return
            events = materialize(lookup(with_day(batch_df), catalog, on="movie_id"))
            affected_state = materialize(
                state.read(only=_state_keys(events, effects, factors))
            )
            old_effects, old_factors = _from_state(affected_state, effects, factors)

            scored_events = old_factors.with_taste(
                old_effects.predict(events), like=events
            )
            predictions = scored_events.selectExpr(
                "event_id",
                f"{batch_id}L AS batch_id",
                *("user_id", "movie_id", "rating"),
                "prediction + taste AS prediction",
            )
            self._folder().commit({"predictions": predictions}, label)

            new_effects = update_effects_incrementally(old_effects, events)
            residuals = materialize(pair_residuals(events, new_effects))
            new_factors = update_factors_incrementally(
                old_factors, residuals, "residual"
            )
            state.merge(_to_state(new_effects, new_factors, batch_id), label)

        return self._each_batch(deduplicate_event_stream(feed), process_batch)

    def read(self) -> DataFrame:
        """Return (event_id, batch_id, user_id, movie_id, rating, prediction) per scored event."""
        return self._folder().read_all("predictions")

    def learned(
        self, effects: EffectsModel, factors: FactorModel
    ) -> tuple[EffectsModel, FactorModel]:
        """Return copies of the initial models updated with the latest learned parameters."""
        return _from_state(materialize(self._state().read()), effects, factors)

    def _state(self) -> KeyedTable:
        return KeyedTable(self._folder("state"), _STATE_KEY, ["batch_id"])


def _list_model_tables(
    effects: EffectsModel, factors: FactorModel
) -> list[tuple[str, Term, DataFrame]]:
    tables_by_kind = {_EFFECT: effects.effects, _FACTOR: factors.factors}
    return [
        (kind, term, table)
        for kind, tables in tables_by_kind.items()
        for term, table in tables.items()
    ]


def _state_keys(
    events: DataFrame, effects: EffectsModel, factors: FactorModel
) -> DataFrame:
    model_tables = _list_model_tables(effects, factors)
    keys = [
        f"'{kind}', '{term.name}', string({term.key})" for kind, term, _ in model_tables
    ]
    return events.selectExpr(
        f"stack({len(keys)}, {', '.join(keys)}) AS ({', '.join(_STATE_KEY)})"
    )


def _to_state(effects: EffectsModel, factors: FactorModel, batch_id: int) -> DataFrame:
    state_dfs = (
        table.selectExpr(
            f"'{kind}' AS kind",
            f"'{term.name}' AS term",
            f"string({term.key}) AS level",
            f"{batch_id}L AS batch_id",
            "*",
        ).drop(term.key)
        for kind, term, table in _list_model_tables(effects, factors)
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), state_dfs
    )


def _from_state(
    state: DataFrame, effects: EffectsModel, factors: FactorModel
) -> tuple[EffectsModel, FactorModel]:
    """Rebuild the models from state rows, using the given models as templates."""
    tables: dict[str, dict[Term, DataFrame]] = {_EFFECT: {}, _FACTOR: {}}
    for kind, term, template in _list_model_tables(effects, factors):
        key = col("level").try_cast(template.schema[term.key].dataType)
        term_state = state.filter(f"kind = '{kind}' AND term = '{term.name}'")
        tables[kind][term] = term_state.withColumn(term.key, key).select(
            *template.columns
        )
    return replace(effects, effects=tables[_EFFECT]), replace(
        factors, factors=tables[_FACTOR]
    )
