"""Tests for concurrent materialization of intermediate tables."""

from pathlib import Path
from urllib.parse import unquote, urlparse

from starweigh.storage.scratch import materialize_all, scratch_scope


def get_table_folder(df) -> Path:
    return Path(unquote(urlparse(df.inputFiles()[0]).path)).parent


def test_materialize_all_preserves_order_and_registers_tables_with_scope(spark):
    with scratch_scope(spark) as scope:
        retained_df, released_df = materialize_all(spark.range(5), spark.range(2))
        assert (retained_df.count(), released_df.count()) == (5, 2)
        folders = [
            get_table_folder(scope.keep(retained_df)),
            get_table_folder(released_df),
        ]
    assert [folder.exists() for folder in folders] == [True, False]
