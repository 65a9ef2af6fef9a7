"""Physical layouts that let Parquet readers skip data, in place of indexes.

* ``cluster_for_lookup`` range-partitions and sorts by the lookup columns, so
  every file and row group covers a narrow key range and an equality filter
  is answered from min/max statistics.
* ``partition_for_range`` writes one directory per period, so a range filter
  on the period column prunes whole directories before any file is opened.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cluster_for_lookup(df: DataFrame, columns: Sequence[str], path: str,
                       files: int | None = None) -> None:
    """Write ``df`` range-partitioned and sorted by ``columns``."""
    n = files or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    (df.repartitionByRange(int(n), *columns).sortWithinPartitions(*columns)
     .write.mode("errorifexists").parquet(path))


def write_partitioned(df: DataFrame, path: str, *columns: str, replace: bool = True) -> None:
    """Write ``df`` with one directory per value of ``columns``.

    Rows of one value come together, so a small value gives one file; adaptive
    execution splits a value that is too large for one task.  During the write it
    does not merge small shuffle partitions: one task would otherwise write
    hundreds of small directories in sequence.

    With ``replace`` the values in ``df`` replace their directories in an existing
    table and others stay; without it the table must not exist.
    """
    conf, merging = df.sparkSession.conf, "spark.sql.adaptive.coalescePartitions.enabled"
    before = conf.get(merging)
    conf.set(merging, "false")
    try:
        (df.hint("rebalance", *columns).write.mode("overwrite" if replace else "errorifexists")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path))
    finally:
        conf.set(merging, before)


def month_key(date_col: str) -> Column:
    """Partition value for a date: its month as 'yyyy-MM'."""
    return F.date_format(F.col(date_col), "yyyy-MM")


def partition_for_range(df: DataFrame, date_col: str, path: str,
                        partition_col: str = "order_month") -> None:
    """Write ``df`` with one directory per month of ``date_col``."""
    write_partitioned(df.withColumn(partition_col, month_key(date_col)), path, partition_col, replace=False)

