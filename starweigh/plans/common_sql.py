"""Shared SQL fragments for the DuckDB reference queries used to test the jobs.

The queries are brute-force implementations that share no code with the jobs. They read the
tables defined in ``starweigh.sources.tables`` through views of the same names.
"""

IS_COMPLETE = "user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL AND isfinite(rating)"
UTC_DATE = "(DATE '1970-01-01' + floor(ts / 86400)::INTEGER)"
NEAREST_DAY = "(DATE '1970-01-01' + floor((ts + 43200) / 86400)::INTEGER)"
FIRST_GENRE = "string_split(genres, '|')[1]"
LABELS = (
    "list_distinct(list_filter(string_split(genres, '|'), lambda label: label <> ''))"
)
RELEASE_YEAR = r"try_cast(regexp_extract(title, '\(([0-9]{4})\) *$', 1) AS INTEGER)"
PENALTY_GRID = "unnest(range(41)) / 4"
RMSE = "sqrt(avg((prediction - rating) ** 2))"


def with_keys(relation: str) -> str:
    """Build a subquery that adds the title, genres and nearest day to ``relation``."""
    return f"(SELECT *, {NEAREST_DAY} AS rated_day FROM {relation} LEFT JOIN movies USING (movie_id))"


RATED = with_keys(f"(FROM ratings WHERE {IS_COMPLETE})")
PROBE = with_keys(f"(FROM probe_ratings WHERE {IS_COMPLETE})")
EVENTS = with_keys(f"(SELECT DISTINCT * FROM rating_feed WHERE {IS_COMPLETE})")
REQUESTS = with_keys("(SELECT DISTINCT * FROM score_requests)")

_KEYS = {"i": "movie_id", "u": "user_id", "g": "genres", "t": "rated_day"}
_TERM_NAMES = {"i": "movie", "u": "user", "g": "genres", "t": "day"}


def with_variant(relation: str, variant: str) -> str:
    """Build a subquery that adds a ``variant`` column. One model is fitted per distinct value."""
    return f"(SELECT *, {variant} AS variant FROM {relation})"


def model(
    relation: str,
    prefix: str = "model",
    penalties: tuple[str, ...] = ("variant",) * 4,
    mu: str = "avg(rating)",
) -> str:
    """Build CTEs that fit one model per variant. By default, the variant is used as the penalty.

    The CTEs are ``<prefix>_mu``, and ``<prefix>_i``, ``_u``, ``_g`` and ``_t`` for the four effects.
    """
    ctes = [
        f"{prefix}_rows AS MATERIALIZED {relation}",
        f"""{prefix}_mu AS (
            SELECT variant, count(*) AS n_train, {mu} AS mu FROM {prefix}_rows GROUP BY variant)""",
    ]
    residual = "rating - mu"
    for n_fitted, ((term, key), penalty) in enumerate(
        zip(_KEYS.items(), penalties, strict=True)
    ):
        ctes.append(
            f"""{prefix}_{term} AS MATERIALIZED (
            SELECT x.variant, x.{key}, count(*) AS n_{term},
                   sum({residual}) / (count(*) + {penalty.replace("variant", "x.variant")})
                       AS b_{term}
            FROM {prefix}_rows x {_effect_joins(prefix, n_fitted)} GROUP BY x.variant, x.{key})"""
        )
        residual += f" - b_{term}"
    return ",\n".join(ctes)


def predicted(relation: str, prefix: str = "model") -> str:
    """Build a subquery adding mu, effects (null if unseen) and prediction for each row's variant."""
    return f"""(
        SELECT x.*, n_train, mu, n_i, n_u, b_i, b_u, b_g, b_t, mu + coalesce(b_i, 0)
               + coalesce(b_u, 0) + coalesce(b_g, 0) + coalesce(b_t, 0) AS prediction
        FROM {relation} x {_effect_joins(prefix, len(_KEYS))})"""


def predictions_by_stage(predictions: str, strict: bool = False) -> str:
    """Build a subquery that expands each row into one prediction per ``n_effects`` from 0 to 4."""
    effects = [f"b_{term}" if strict else f"coalesce(b_{term}, 0)" for term in _KEYS]
    stages = ", ".join(
        " + ".join(["mu", *effects[:n]]) for n in range(len(effects) + 1)
    )
    return f"""(
        SELECT rating, unnest(range(5))::INTEGER AS n_effects, unnest([{stages}]) AS prediction
        FROM {predictions})"""


def describe_model(prefix: str = "model", variant: str = "5") -> str:
    """Build a subquery listing a variant's mean and effects as (term, level, n_ratings, effect)."""
    queries = [
        f"""SELECT 'mu' AS term, NULL::VARCHAR AS level, coalesce(max(n_train), 0) AS n_ratings,
                   max(mu) AS effect
            FROM {prefix}_mu WHERE variant = {variant}"""
    ]
    for term, key in _KEYS.items():
        columns = f"'{_TERM_NAMES[term]}', {key}::VARCHAR, n_{term}, b_{term}"
        queries.append(
            f"SELECT {columns} FROM {prefix}_{term} WHERE variant = {variant}"
        )
    return f"({' UNION ALL '.join(queries)})"


def is_best(error: str, tiebreakers: str) -> str:
    """Build a predicate for the row with the lowest non-null error, then lowest ``tiebreakers``."""
    row_number = (
        f"row_number() OVER (ORDER BY round({error}, 12) NULLS LAST, {tiebreakers})"
    )
    return f"{error} IS NOT NULL AND {row_number} = 1"


def _effect_joins(prefix: str, n_terms: int) -> str:
    joins = [f"LEFT JOIN {prefix}_mu m ON m.variant = x.variant"]
    for term, key in list(_KEYS.items())[:n_terms]:
        join_condition = (
            f"{term}.variant = x.variant AND {term}.{key} IS NOT DISTINCT FROM x.{key}"
        )
        joins.append(f"LEFT JOIN {prefix}_{term} {term} ON {join_condition}")
    return "\n".join(joins)


UNREGULARIZED_MODEL = model(with_variant(RATED, "0"))
UNREGULARIZED_PROBE_PREDICTIONS = predicted(with_variant(PROBE, "0"))
REGULARIZED_MODEL = model(with_variant(RATED, "5"))
REGULARIZED_TRAIN_PREDICTIONS = predicted(with_variant(RATED, "5"))
REGULARIZED_PROBE_PREDICTIONS = predicted(with_variant(PROBE, "5"))
