"""Crawler-style discovery of the tables in a folder of Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_paths(spark: SparkSession, folder: str) -> list[str]:
    """Everything named ``TABLE.parquet`` directly under ``folder``, whether one
    file or a folder of part files, on any file system that Spark reads."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/*.parquet")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(status.getPath().toString() for status in found or [])


def discover_tables(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (table, column) of every ``TABLE.parquet`` in ``folder``.

    Types come from the Parquet footers, so the cost does not depend on the data
    volume; only one path per table reaches the Spark driver.
    """
    rows = []
    for path in table_paths(spark, folder):
        table = path.rsplit("/", 1)[-1].removesuffix(".parquet")
        for position, field in enumerate(spark.read.parquet(path).schema.fields, 1):
            rows.append((table, field.name, position, field.dataType.simpleString()))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string")
