"""Helpers for splitting delimited text."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, split

from starweigh.functions.columns import ColumnOrName


def split_fixed(text: ColumnOrName, delimiter: str, n_fields: int) -> list[Column]:
    """Split into exactly ``n_fields`` columns. The last holds the remainder; missing ones are empty."""
    fields = split(text, re.escape(delimiter), n_fields)
    return [coalesce(get(fields, index), lit("")) for index in range(n_fields)]
