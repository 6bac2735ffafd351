"""Parse genres and release years from catalog text, without trimming, case-folding or normalising."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    lit,
    regexp_extract,
    split,
    substring_index,
)

from starweigh.functions.columns import ColumnOrName

GENRE_SEPARATOR = "|"


def primary_genre(genres: ColumnOrName) -> Column:
    """Return the text before the first separator, or all of it if there is none. May be empty."""
    return substring_index(genres, GENRE_SEPARATOR, 1)


def parse_genres(genres: ColumnOrName) -> Column:
    """Split a genre string into distinct non-empty labels. Null gives an empty array."""
    labels = split(coalesce(genres, lit("")), re.escape(GENRE_SEPARATOR))
    return array_distinct(array_remove(labels, ""))


def release_year(title: ColumnOrName) -> Column:
    """Extract the year from a title suffix like ``(1984)``, or null. Trailing spaces are allowed."""
    digits = regexp_extract(title, r"\(([0-9]{4})\) *\z", 1)
    return digits.try_cast("int")
