"""File utilities that use the Hadoop FileSystem API to support any path Spark can access."""

from __future__ import annotations

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

# Compresses ID-heavy tables much better than Spark's default codec.
COMPACT_CODEC = "zstd"


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a small folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def get_input_uris(df: DataFrame) -> DataFrame:
    """Return a DataFrame's input file URIs in a ``value`` column. The listing stays in the JVM."""
    spark = df.sparkSession
    uris = (
        _get_java_class(spark, "scala.Predef")
        .genericWrapArray(df._jdf.inputFiles())
        .toList()
    )
    string_encoder = _get_java_class(spark, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file. Fails if the file already exists."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def create_folder(spark: SparkSession, path: str, *, temporary: bool = False) -> str:
    """Create a folder and return its fully qualified path. Fails if the path already exists.

    If ``temporary`` is set, the folder is deleted when the application exits.
    """
    file_system, hadoop_path = _locate(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    if temporary:
        file_system.deleteOnExit(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder created by this application, if it still exists."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.delete(hadoop_path, True)
