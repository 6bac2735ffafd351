"""Erase users from stored logs and from the model fitted on them.

A user's ratings contribute to the fitted effects, so the model is refitted after erasure. The logs
and the model are committed atomically as one version, so readers never see a partial erasure.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit

from starweigh.functions.ratings import is_complete
from starweigh.models.effects import DEFAULT_PENALTY, EffectsModel, Term, fit_effects
from starweigh.operators.membership import KeySet
from starweigh.storage.scratch import materialize, scratch_scope
from starweigh.storage.versions import PendingVersion, Version, VersionedFolder

_log = logging.getLogger(__name__)

# The log that the model is fitted on.
TRAINING_LOG = "ratings"

_REPORT = "report"


def find_inactive_users(logs: Mapping[str, DataFrame], cutoff: int) -> DataFrame:
    """Return each ``user_id`` whose latest ``ts`` across logs is non-null and before ``cutoff``."""
    events = reduce(
        DataFrame.union, (log.select("user_id", "ts") for log in logs.values())
    )
    last_seen = (
        events.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(F.max("ts").alias("ts"))
    )
    return last_seen.filter(col("ts") < cutoff).select("user_id")


@dataclass(frozen=True)
class UserDataStore:
    """Versioned logs with ``user_id`` and ``ts`` columns, and an effects model fitted on one log."""

    folder: VersionedFolder
    catalog: DataFrame

    def load(
        self, logs: Mapping[str, DataFrame], penalty: float = DEFAULT_PENALTY
    ) -> None:
        """Store the unmodified logs and their fitted model if the folder is empty."""
        if self.folder.is_empty():
            with scratch_scope(self.folder.spark), self.folder.draft() as draft:
                self._write(draft, logs, penalty)

    def logs(self) -> dict[str, DataFrame]:
        """Return the current logs by name."""
        version = self.folder.latest()
        return {name: version.read(name) for name in version.details["logs"]}

    def erase_inactive(self, cutoff: int) -> DataFrame:
        """Erase the users from ``find_inactive_users``, refit the model, and report on each table.

        The report has ``n_before`` and ``n_after``, plus ``mean_shift`` and ``max_shift`` over each
        effect's remaining groups. The operation is idempotent: a rerun returns the same report.
        Stale tables are deleted only if this application wrote them. Those from earlier runs are
        listed by ``leftovers`` and logged as warnings.
        """
        label = f"erased-before-{cutoff}"
        version = self.folder.find(label) or self._erase(cutoff, label)
        for path in self.leftovers():
            if not self.folder.remove_own(path):
                _log.warning(
                    "An earlier run wrote %s. Remove it to complete the erasure.", path
                )
        return version.read(_REPORT)

    def leftovers(self) -> list[str]:
        """Return the paths of superseded and uncommitted tables, which may contain erased users."""
        return [
            path
            for path in self.folder.stale_tables()
            if not path.endswith(f"/{_REPORT}")
        ]

    def _erase(self, cutoff: int, label: str) -> Version:
        old_logs = self.logs()
        old_model = EffectsModel.load(self.folder.latest())
        with scratch_scope(self.folder.spark), self.folder.draft(label) as draft:
            inactive_users = materialize(find_inactive_users(old_logs, cutoff))
            inactive_keys = KeySet(inactive_users, is_stored_and_distinct=True)
            retained_logs = {
                name: inactive_keys.anti_join(log) for name, log in old_logs.items()
            }
            logs, model = self._write(draft, retained_logs, old_model.penalty)
            summaries = [
                _summarize_log_change(name, old_logs[name], logs[name]) for name in logs
            ]
            summaries += [
                _summarize_effect_change(term, old_model, model) for term in model.terms
            ]
            draft.write(_REPORT, reduce(DataFrame.union, summaries))
        return self.folder.latest()

    def _write(
        self, draft: PendingVersion, logs: Mapping[str, DataFrame], penalty: float
    ) -> tuple[dict[str, DataFrame], EffectsModel]:
        """Write the logs and a newly fitted model, and return both backed by the written tables."""
        stored = draft.write_all(logs)
        draft.details["logs"] = list(logs)
        ratings = stored[TRAINING_LOG].filter(is_complete())
        return stored, fit_effects(ratings, self.catalog, penalty=penalty).write(draft)


def _summarize_log_change(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    combined = before.selectExpr("true AS is_old").union(after.selectExpr("false"))
    return combined.agg(
        lit(name).alias("stored_table"),
        expr("count_if(is_old) AS n_before"),
        expr("count_if(NOT is_old) AS n_after"),
        *(
            lit(None).cast("double").alias(metric)
            for metric in ("mean_shift", "max_shift")
        ),
    )


def _summarize_effect_change(
    term: Term, before: EffectsModel, after: EffectsModel
) -> DataFrame:
    old_effects = before.effects[term].selectExpr(
        f"{term.key} AS level", f"{term.effect} AS old"
    )
    joined = old_effects.join(
        after.effects[term], expr(f"level <=> {term.key}"), "full"
    )
    shift = F.abs(col(term.effect) - col("old"))
    counts = (count("old"), count(term.effect))
    return joined.agg(lit(term.name), *counts, avg(shift), F.max(shift))
