"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starweigh.llm.tables import SCHEMAS
from starweigh.session import create_small_dataframe

DOCS_SCHEMA = "doc_id bigint, text string"

# Names of the operators' temporary columns, plus two names that require quoting.
CLASHING_COLUMNS = (
    *"id tie row salt _salt node root group part hash words passage host template piece".split(),
    "digest_0",
    "a.b",
    "c d",
)

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü va wi xo yu za".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words, some containing non-ASCII characters."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, very long text, a duplicate id, a duplicate row and min/max ids."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, generate_text(903, 60_000)),
        (904, generate_text(904, 40)),
        (904, generate_text(905, 40)),
        (906, generate_text(906, 40)),
        (906, generate_text(906, 40)),
        (None, generate_text(907, 40)),
        (None, None),
        (-(2**63), "ÀÉ İ K ΟΔΟΣ a b \x00 😀"),
        (2**63 - 1, generate_text(908, 40)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    return create_small_dataframe(spark, rows, schema).repartition(3)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the columns in ``CLASHING_COLUMNS`` and ``names``, each with its own name as the value."""
    return df.withColumns({name: lit(name) for name in (*CLASHING_COLUMNS, *names)})


def collect_checked(df: DataFrame) -> list[dict]:
    """Collect the rows, asserting that column names are unique and clashing columns are unchanged."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    rows = df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)
    return rows


def components_by_node(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[frozenset[int]]:
    """Return the connected component of each node."""
    components = [frozenset([node]) for node in range(n_nodes)]
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def run_corpus_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))
