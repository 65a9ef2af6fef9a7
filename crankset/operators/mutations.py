"""Table changes as functions from one snapshot to the next.

Plain Parquet tables cannot be updated in place, so UPDATE, DELETE and MERGE
produce a new snapshot that is written to a fresh folder and read back.  A
path that is being read is never overwritten.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crankset.session import new_work_dir


def write_snapshot(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a new snapshot folder under the checkpoint root and
    return the table read back from it (lineage ends at the written files)."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def update_rows(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """``UPDATE df SET col = expr WHERE condition``; a null condition changes nothing."""
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns({name: F.when(hit, expr).otherwise(F.col(name))
                           for name, expr in assignments.items()})


def delete_rows(df: DataFrame, condition: Column | None = None) -> DataFrame:
    """``DELETE FROM df WHERE condition``; a null condition keeps the row.

    With no condition every row goes (``TRUNCATE``).
    """
    if condition is None:
        return df.limit(0)
    return df.where(~F.coalesce(condition, F.lit(False)))


def assert_unique_keys(df: DataFrame, keys: Sequence[str], what: str = "source") -> None:
    """Raise if any key occurs more than once (a MERGE source must be unique)."""
    repeated = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise ValueError(f"{what} key occurs more than once: {repeated[0].asDict()}")


def merge_rows(target: DataFrame, source: DataFrame, keys: Sequence[str],
               update: Mapping[str, Column], insert: Mapping[str, Column],
               delete_matched: Column | None = None,
               delete_inserted: Column | None = None, source_is_unique: bool = False) -> DataFrame:
    """``MERGE INTO target USING source ON keys``.

    Matched rows get ``update`` (then are dropped where ``delete_matched`` is
    true); source-only rows are inserted with ``insert`` (dropped where
    ``delete_inserted`` is true); target-only rows stay as they are.  Source
    columns other than the keys must not share names with target columns.
    The source keys must be unique, as in SQL MERGE; this is checked first unless
    the caller knows it, e.g. from grouping by them.
    """
    keys = list(keys)
    if not source_is_unique:
        assert_unique_keys(source, keys)
    joined = (target.withColumn("__in_target", F.lit(True))
              .join(source.withColumn("__in_source", F.lit(True)), keys, "full"))
    in_t = F.col("__in_target").isNotNull()
    in_s = F.col("__in_source").isNotNull()
    matched, source_only = in_t & in_s, ~in_t & in_s
    out = []
    for name in target.columns:
        if name in keys:
            out.append(F.col(name))
            continue
        expr = F.col(name)
        if name in update:
            expr = F.when(matched, update[name]).otherwise(expr)
        expr = F.when(source_only, insert.get(name, F.lit(None))).otherwise(expr)
        out.append(expr.cast(target.schema[name].dataType).alias(name))
    drop = F.lit(False)
    if delete_matched is not None:
        drop = drop | (matched & F.coalesce(delete_matched, F.lit(False)))
    if delete_inserted is not None:
        drop = drop | (source_only & F.coalesce(delete_inserted, F.lit(False)))
    result = joined.select(*out, drop.alias("__drop"))
    return result.where(~F.col("__drop")).drop("__drop")


def cascade_delete(parent: DataFrame, doomed: DataFrame, key: str,
                   children: Sequence[tuple[DataFrame, str, str | None]]
                   ) -> tuple[DataFrame, list[DataFrame], list[DataFrame]]:
    """Delete ``doomed`` keys from ``parent`` and, level by level, the child rows
    that reference them.

    ``children`` is a chain: each entry is (table, column referencing the
    previous level's key, this table's own key for the next level or None).
    Returns the new parent, the new child tables, and the deleted rows of
    each child.  Deletion is a left anti join on the deleted keys; the kept
    rows are never multiplied.
    """
    gone = doomed.select(F.col(key).alias("__k")).where(F.col("__k").isNotNull())
    new_parent = parent.join(gone, parent[key] == gone["__k"], "left_anti")
    new_children, deleted = [], []
    for table, ref_col, own_key in children:
        hit = table.join(gone, table[ref_col] == gone["__k"], "left_semi")
        new_children.append(table.join(gone, table[ref_col] == gone["__k"], "left_anti"))
        deleted.append(hit)
        if own_key is not None:
            gone = hit.select(F.col(own_key).alias("__k")).where(F.col("__k").isNotNull())
    return new_parent, new_children, deleted
