"""Predefined Spark jobs.

Most take ``(spark, data_dir)``, where ``data_dir`` contains the tables defined in
``starweigh.sources.tables``, and return a DataFrame. Jobs that write data also take an
``output`` folder, which defaults to a new folder under ``spark.checkpoint.dir``.

Each module has a companion ``*_sql.py`` with equivalent DuckDB queries. The tests validate the
jobs against these reference queries.
"""
