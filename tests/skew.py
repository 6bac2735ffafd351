"""Helpers to generate data with hot keys and measure partition skew."""

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from starweigh.storage.scratch import materialize

N_ROWS, PARTITIONS = 120_000, 24


def skewed_rows(spark):
    """Return a DataFrame where a third of the rows have key 7 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 5000 END AS key"
    return materialize(spark.range(N_ROWS).selectExpr("id", key_expr))


def max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
