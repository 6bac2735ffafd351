"""The additive model: rating = mu + movie effect + user effect + genres effect + day effect.

The effects are fitted once each, in order, on the residuals of the earlier effects:
``sum(residual) / (rows + penalty)`` per group. The penalty shrinks the effect of a group with few
ratings towards zero. With no penalty, the effect is the group's mean residual.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from starweigh.functions.columns import sql_double
from starweigh.functions.dates import round_to_nearest_day
from starweigh.operators.colocation import BucketedRows, exceeds_broadcast_limit
from starweigh.operators.joins import (
    ROW_IDS,
    SLICE,
    TwoPhaseLookup,
    max_broadcast_rows,
    can_broadcast,
    lookup,
    select_with_row_id,
)
from starweigh.session import create_small_dataframe
from starweigh.storage.scratch import is_small, materialize
from starweigh.storage.versions import Version, VersionedFolder

DEFAULT_PENALTY = 5.0


@dataclass(frozen=True)
class Term:
    """A model term with one value per distinct ``key``, stored in the ``effect`` column."""

    name: str
    key: str
    effect: str
    null_is_group: bool = False

    @property
    def support(self) -> str:
        """The name of the column holding the training row count of a scored row's group."""
        return f"{self.name}_support"


MOVIE = Term("movie", "movie_id", "b_i")
USER = Term("user", "user_id", "b_u")
GENRES = Term("genres", "genres", "b_g", null_is_group=True)
DAY = Term("day", "rated_day", "b_t")
RELEASE_YEAR = Term("release_year", "release_year", "b_y", null_is_group=True)
TERMS = (MOVIE, USER, GENRES, DAY)


@dataclass(frozen=True)
class FittedRows:
    """Training ratings bucketed by user during fitting, with the ``first`` term already joined."""

    by_user: BucketedRows
    first: Term


Rows = DataFrame | BucketedRows | FittedRows


@dataclass(frozen=True)
class EffectsModel:
    """The mean rating and, per term, a table of (key, n_ratings, effect).

    If the training data was empty, ``mu`` is None and every prediction is null.
    """

    mu: float | None
    n_ratings: int
    penalty: float
    effects: Mapping[Term, DataFrame]

    @property
    def terms(self) -> tuple[Term, ...]:
        """The terms in the order in which they were fitted."""
        return tuple(self.effects)

    def with_effects(self, rows: Rows, catalog: DataFrame | None = None) -> DataFrame:
        """Add each term's effect and support, null where the group was not seen in training.

        ``catalog`` is joined on movie_id to supply keys missing from the rows, such as genres.
        """
        tables = {
            term: table.withColumnRenamed("n_ratings", term.support)
            for term, table in self.effects.items()
        }
        return join_all_terms(rows, tables, catalog)

    def prediction(self, n_effects: int | None = None, strict: bool = False) -> Column:
        """Return the mean plus the first ``n_effects`` effects of a row from ``with_effects``.

        An unseen group contributes zero or, if ``strict``, makes the prediction null. The result is
        not clipped to the rating scale.
        """
        effects = [term.effect for term in self.terms[:n_effects]]
        summands = (
            effects if strict else [f"coalesce({effect}, 0D)" for effect in effects]
        )
        return expr(" + ".join([sql_double(self.mu), *summands]))

    def predict(self, rows: Rows, catalog: DataFrame | None = None) -> DataFrame:
        """Add the effect columns and the resulting ``prediction``."""
        return self.with_effects(rows, catalog).withColumn(
            "prediction", self.prediction()
        )

    def residuals(self, rows: Rows, catalog: DataFrame | None = None) -> DataFrame:
        """Add the effect columns, ``prediction`` and ``residual`` (rating minus prediction)."""
        return self.predict(rows, catalog).withColumn(
            "residual", expr("rating - prediction")
        )

    def effect_rows(self) -> DataFrame:
        """Return all effects as (term, level, n_ratings, effect), with keys cast to strings."""
        term_tables = (
            table.selectExpr(
                f"'{term.name}' AS term",
                f"CAST({term.key} AS string) AS level",
                "n_ratings",
                f"{term.effect} AS effect",
            )
            for term, table in self.effects.items()
        )
        return reduce(DataFrame.unionByName, term_tables)

    def describe(self) -> DataFrame:
        """Return ``effect_rows`` plus a row with term 'mu' for the mean."""
        effects = self.effect_rows()
        schema = "term string, level string, n_ratings bigint, effect double"
        mean = create_small_dataframe(
            effects.sparkSession, [("mu", None, self.n_ratings, self.mu)], schema
        )
        return mean.unionByName(effects)

    def save(
        self,
        folder: VersionedFolder,
        extra_tables: Mapping[str, DataFrame] | None = None,
        label: str | None = None,
        **details: Any,
    ) -> Version:
        """Commit the model as one version, together with any extra tables and metadata."""
        return folder.commit(
            {**self._tables, **(extra_tables or {})}, label, **self._details, **details
        )

    def write(self, draft: Draft) -> EffectsModel:
        """Write the model to a pending version and return a copy backed by the written tables."""
        draft.details.update(self._details)
        stored = draft.write_all(self._tables).values()
        return replace(self, effects=dict(zip(self.terms, stored, strict=True)))

    @property
    def _tables(self) -> dict[str, DataFrame]:
        return {f"{term.name}_effects": table for term, table in self.effects.items()}

    @property
    def _details(self) -> dict[str, Any]:
        terms = [asdict(term) for term in self.terms]
        return {
            "mu": self.mu,
            "n_ratings": self.n_ratings,
            "penalty": self.penalty,
            "terms": terms,
        }

    @classmethod
    def load(cls, version: Version) -> EffectsModel:
        """Load a model written by ``save``."""
        details = version.details
        terms = [Term(**fields) for fields in details["terms"]]
        effects = {term: version.read(f"{term.name}_effects") for term in terms}
        return cls(details["mu"], details["n_ratings"], details["penalty"], effects)


def fit_effects(
    ratings: DataFrame,
    catalog: DataFrame | None = None,
    *,
    terms: Sequence[Term] = TERMS,
    penalty: float = DEFAULT_PENALTY,
    mu: float | None = None,
) -> EffectsModel:
    """Fit the terms in order, with partially aggregated passes over the ratings.

    The movie and user terms take one pass each. For large tables, the remaining terms share a pass.
    If there are too many users to broadcast, the ratings are bucketed by user once, and the buckets
    are reused for the user aggregation and all later passes.

    Args:
        ratings: Complete rating rows.
        catalog: Per-movie keys missing from the ratings, such as genres. They are joined along
            with the movie effect, so the movie term must come before the terms that use them.
        mu: The value to centre on. Defaults to the mean of ``ratings``.
    """
    return fit_with_rows(
        ratings, catalog, terms=terms, penalty=penalty, mu=mu, keep=None
    )[0]


def fit_with_rows(
    ratings: DataFrame,
    catalog: DataFrame | None = None,
    *,
    terms: Sequence[Term] = TERMS,
    penalty: float = DEFAULT_PENALTY,
    mu: float | None = None,
    keep: Sequence[str] | None = (),
) -> tuple[EffectsModel, Rows]:
    """Fit like ``fit_effects`` and also return the ratings for ``with_effects`` or ``residuals``.

    Ratings that were bucketed during fitting stay bucketed, which avoids a second shuffle.

    Args:
        keep: Columns to retain besides the rating and the term keys, or None if the returned
            rows will not be used.
    """
    if penalty < 0:
        raise ValueError(f"The penalty must not be negative: {penalty}")
    extra_cols = [name for name in keep or () if name not in ROW_IDS]
    needs_ids = len(extra_cols) < len(keep or ())
    output_rows = ratings
    source = rows = select_training_columns(
        ratings, terms, *extra_cols
    ).withColumnRenamed("rating", "remainder")
    effects: dict[Term, DataFrame] = {}
    coarse_terms, n_ratings = get_low_cardinality_terms(terms, source), 0
    # Number of ratings per row: one, until rows are pre-aggregated by the low-cardinality keys.
    weight = "1"
    terms_to_join = terms[:-1] if keep is None else terms
    use_buckets = USER in terms_to_join and exceeds_broadcast_limit(source, USER.key)
    if use_buckets and max_broadcast_rows(ratings.sparkSession):
        # Skip pre-aggregation: buckets are reread without a shuffle and have too few rows per group.
        coarse_terms = ()
    by_user = None
    if use_buckets and terms[0] == USER:
        by_user = BucketedRows.of(rows, USER.key, needs_ids=False)
    for term in terms:
        if len(coarse_terms) > 1 and term == coarse_terms[0]:
            aggregated = rows.groupBy(
                *(coarse_term.key for coarse_term in coarse_terms)
            ).agg(F.count("*").alias("weight"), F.sum("remainder").alias("remainder"))
            source = rows = materialize(aggregated)
            weight = "weight"
        if by_user:
            sums = by_user.sums(n_ratings=lit(1), total=col("remainder"))
        else:
            sums = rows.groupBy(term.key).agg(
                expr(f"sum({weight}) AS n_ratings"), F.sum("remainder").alias("total")
            )
        totals = materialize(sums)
        if not effects:
            global_aggs = ("coalesce(sum(n_ratings), 0)", "sum(total) / sum(n_ratings)")
            n_ratings, mean = totals.selectExpr(*global_aggs).first()
            mu = mean if mu is None else mu
        effect = f"{effect_sql('total', 'n_ratings', mu, penalty)} AS {term.effect}"
        effects[term] = totals.selectExpr(term.key, "n_ratings", effect)
        if len(effects) < len(terms):
            passes_left = len(terms) - len(effects) - max(len(coarse_terms) - 1, 0)
            table = effects[term].drop("n_ratings")
            if by_user:
                rows = by_user.lookup(table).rows.drop(SLICE)
                by_user = None
            elif use_buckets and terms[len(effects)] == USER:
                if return_bucketed := keep is not None and len(effects) == 1:
                    table = effects[term].withColumnRenamed("n_ratings", term.support)
                by_user = join_term_bucketed(
                    rows, term, table, catalog, source, needs_ids=needs_ids
                )
                rows = by_user.rows
                if return_bucketed:
                    rating_rows = rows.withColumnRenamed("remainder", "rating")
                    output_rows = FittedRows(by_user.with_rows(rating_rows), term)
            else:
                rows = join_term(
                    rows, term, table, catalog, source, reused=passes_left > 1
                )
            residual = expr(f"remainder - {weight} * {term.effect}")
            rows = rows.withColumn("remainder", residual).drop(term.key, term.effect)
            by_user = by_user and by_user.with_rows(rows)
    return EffectsModel(mu, n_ratings, penalty, effects), output_rows


def get_low_cardinality_terms(
    terms: Sequence[Term], ratings: DataFrame
) -> Sequence[Term]:
    """Return the terms after movie and user, which can be aggregated in one shared pass.

    This avoids reshuffling the ratings. Small tables are not shuffled, so they return no terms.
    """
    if is_small(ratings):
        return ()
    start = max(
        (i + 1 for i, term in enumerate(terms) if term in (MOVIE, USER)), default=1
    )
    return terms[start:]


def effect_sql(total: str, count: str, mu: float | None, penalty: float) -> str:
    """Build SQL for a group's effect from its row count and rating sum net of earlier effects."""
    return f"try_divide({total} - {count} * {sql_double(mu)}, {count} + {sql_double(penalty)})"


def with_day(rows: DataFrame) -> DataFrame:
    """Derive ``rated_day`` from ``ts`` unless the column already exists."""
    return (
        rows
        if DAY.key in rows.columns
        else rows.withColumn(DAY.key, round_to_nearest_day("ts"))
    )


def select_training_columns(
    ratings: DataFrame, terms: Sequence[Term], *extra_cols: str
) -> DataFrame:
    """Select only the columns needed for fitting, so that nothing else is shuffled or stored."""
    rows = with_day(ratings) if DAY in terms else ratings
    return select_with_row_id(
        rows,
        *(term.key for term in terms if term.key in rows.columns),
        "rating",
        *extra_cols,
    )


def join_term(
    rows: DataFrame,
    term: Term,
    table: DataFrame,
    catalog: DataFrame | None,
    source: DataFrame,
    *,
    reused: bool = False,
) -> DataFrame:
    """Join one term's table to ``rows``, which are ``source`` after any earlier lookups.

    The catalog is combined with the movie term's table to avoid an extra join on the rows.
    """
    tables = _get_lookup_tables(term, table, catalog)
    reference = source if term.key in source.columns else rows
    return lookup(
        rows,
        *tables,
        on=term.key,
        null_safe=term.null_is_group,
        like=reference,
        reused=reused,
    )


def build_term_lookup(
    rows: DataFrame,
    term: Term,
    table: DataFrame,
    catalog: DataFrame | None,
    source: DataFrame,
    projections: Mapping[str, Column] | None = None,
) -> TwoPhaseLookup:
    """Build a two-phase ``join_term`` for rows that are shuffled by user between the phases."""
    tables = _get_lookup_tables(term, table, catalog)
    reference = source if term.key in source.columns else rows
    return TwoPhaseLookup(
        reference, *tables, on=term.key, null_safe=term.null_is_group, picks=projections
    )


def join_term_bucketed(
    rows: DataFrame,
    term: Term,
    table: DataFrame,
    catalog: DataFrame | None,
    source: DataFrame,
    *,
    needs_ids: bool = False,
) -> BucketedRows:
    """Join a term like ``join_term`` and bucket the rows by user.

    Broadcastable data is joined when the buckets are read, so it is neither shuffled nor stored.
    """
    term_lookup = build_term_lookup(rows, term, table, catalog, source)
    by_user = BucketedRows.of(
        term_lookup.before(rows), USER.key, source, needs_ids=needs_ids
    )
    return by_user.with_rows(term_lookup.after(by_user.rows))


def join_all_terms(
    rows: Rows, tables: Mapping[Term, DataFrame], catalog: DataFrame | None
) -> DataFrame:
    """Join one table per term. Rows bucketed by user start with a co-located user join.

    Rows that need a shuffle by user also join that table first, before other joins widen them.
    """
    tables = dict(tables)
    if isinstance(rows, FittedRows):
        del tables[rows.first]
        rows = rows.by_user
    source = joined = rows
    if isinstance(rows, BucketedRows):
        if rows.key == USER.key and USER in tables:
            joined = rows.lookup(tables.pop(USER))
        source, joined = rows.rows.drop(SLICE), joined.rows.drop(SLICE)
    if DAY in tables:
        source, joined = with_day(source), with_day(joined)
    join_order, columns, movie_lookup = list(tables), None, None
    if USER in join_order[1:] and not can_broadcast(tables[USER]):
        lookups = {
            term: _get_lookup_tables(term, table, catalog)
            for term, table in tables.items()
        }
        value_tables = (
            df.drop(term.key) for term in join_order for df in lookups[term]
        )
        columns = [name for df in (joined, *value_tables) for name in df.columns]
        join_order.sort(key=lambda term: term != USER)
        if MOVIE in tables:
            movie_lookup = build_term_lookup(
                joined, MOVIE, tables[MOVIE], catalog, source
            )
            joined = movie_lookup.before(joined)
    for term in join_order:
        if movie_lookup and term == MOVIE:
            joined = movie_lookup.after(joined)
        else:
            joined = join_term(joined, term, tables[term], catalog, source)
    return joined.select(*(f"`{name}`" for name in columns)) if columns else joined


def _get_lookup_tables(
    term: Term, table: DataFrame, catalog: DataFrame | None
) -> list[DataFrame]:
    return [table, catalog] if term == MOVIE and catalog is not None else [table]
