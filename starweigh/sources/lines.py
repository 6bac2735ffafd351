"""Parsers for headerless, '::'-delimited text files with no quoting or escaping."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    make_valid_utf8,
    size,
    split,
    substring_index,
    trim,
    when,
)

from starweigh.functions.dates import round_to_nearest_day
from starweigh.functions.text import split_fixed


class NumericField(NamedTuple):
    """A numeric field in a delimited line. Leading and trailing spaces are ignored."""

    name: str
    data_type: str
    pattern: str

    @property
    def padded(self) -> str:
        """The field's regex pattern, allowing leading and trailing spaces."""
        return f" *{self.pattern} *"

    def accepts(self, raw_value: Column) -> Column:
        """Check whether the entire string matches the field's pattern."""
        return raw_value.rlike(rf"\A{self.padded}\z")

    def value(self, raw_value: Column) -> Column:
        """Cast a validated string to the field's data type."""
        return trim(raw_value).try_cast(self.data_type).alias(self.name)


# A rating line is user_id::movie_id::rating::ts, and a catalog line is movie_id::title::genres.
DELIMITER = "::"
MOVIE_ID = NumericField("movie_id", "bigint", "[0-9]{1,18}")
RATING_FIELDS = (
    NumericField("user_id", "bigint", "[0-9]{1,18}"),
    MOVIE_ID,
    NumericField("rating", "double", "-?[0-9]{1,9}(?:[.][0-9]+)?"),
    NumericField("ts", "bigint", "-?[0-9]{1,10}"),
)


class ParseResult(NamedTuple):
    """Typed rows parsed from valid lines, and the raw rejected lines with a ``reason`` column."""

    rows: DataFrame
    rejected: DataFrame


def to_lines(text_df: DataFrame) -> DataFrame:
    """Select (file_name, line) from batch or streaming text. Invalid UTF-8 becomes U+FFFD."""
    return text_df.select("_metadata.file_name", make_valid_utf8("value").alias("line"))


def parse_ratings(lines: DataFrame, keep: Sequence[str] = ()) -> ParseResult:
    """Parse ``line`` into user_id, movie_id, rating and ts, passing through the ``keep`` columns.

    The rejection reason is 'blank', 'field_count' or the name of the first invalid field.
    """
    line = col("line")
    is_valid = line.rlike(
        rf"\A{DELIMITER.join(field.padded for field in RATING_FIELDS)}\z"
    )
    columns = (
        field.value(
            substring_index(substring_index(line, DELIMITER, position), DELIMITER, -1)
        )
        for position, field in enumerate(RATING_FIELDS, start=1)
    )
    tokens = split(line, DELIMITER)
    reason = when(trim(line) == "", "blank")
    reason = reason.when(size(tokens) != len(RATING_FIELDS), "field_count")
    for index, field in enumerate(RATING_FIELDS):
        reason = reason.when(~field.accepts(tokens[index]), field.name)
    rejected = lines.filter(~is_valid).withColumn("reason", reason)
    return ParseResult(lines.filter(is_valid).select(*columns, *keep), rejected)


def parse_movies(lines: DataFrame) -> ParseResult:
    """Parse the ``line`` column into movie_id, title and genres. Only movie_id is validated.

    Lines are split on the first two delimiters. Missing fields default to empty strings, and
    text fields are left unchanged.
    """
    movie_id, title, genres = split_fixed("line", DELIMITER, 3)
    is_valid = MOVIE_ID.accepts(movie_id)
    columns = (MOVIE_ID.value(movie_id), title.alias("title"), genres.alias("genres"))
    reason = when(trim("line") == "", "blank").otherwise(MOVIE_ID.name)
    rejected = lines.filter(~is_valid).withColumn("reason", reason)
    return ParseResult(lines.filter(is_valid).select(*columns), rejected)


def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of rating files, parse the valid lines and add ``rated_day``."""
    ratings = parse_ratings(to_lines(spark.read.text(folder))).rows
    return ratings.withColumn("rated_day", round_to_nearest_day("ts"))


def read_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of catalog files and parse the valid lines. Duplicate IDs are retained."""
    return parse_movies(to_lines(spark.read.text(folder))).rows
