"""Relational building blocks that add semantics beyond a single Spark call.

Where Spark has a one-call primitive (``join``, ``union``, ``intersect``,
``rollup`` ...) the jobs call it directly; the helpers here exist because the
SQL meaning needs care: null-aware ``NOT IN``, ``> ALL`` with its
three-valued logic, ``TOP n PERCENT`` and paging.  ``dealt_by`` keeps the tasks
of joins on large tables small.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def paginate(df: DataFrame, order: Sequence[Column], page: int, page_size: int) -> DataFrame:
    """``ORDER BY ... OFFSET (page-1)*size ROWS FETCH NEXT size ROWS ONLY``.

    The order must be total (end it with a unique key) for pages to be stable.
    Spark plans the sort as a bounded top-n, not a full sort.
    """
    ordered = df.orderBy(*order)
    if page > 1:
        ordered = ordered.offset((page - 1) * page_size)
    return ordered.limit(page_size)


def top_percent(df: DataFrame, order: Sequence[Column], pct: float) -> DataFrame:
    """``TOP pct PERCENT``: the first ceil(n * pct / 100) rows in ``order``.

    The row count is read first (a metadata-only count for a plain scan); the
    rows themselves are then taken with a bounded top-n.
    """
    total = df.count()
    keep = int(math.ceil(total * pct / 100.0))
    return df.orderBy(*order).limit(keep)


def dealt_by(df: DataFrame, columns: Sequence[str], rows: int, rows_per_task: int = 1_000_000) -> DataFrame:
    """``df`` dealt to tasks by ``columns``, for joins, groups and repeats on them.

    ``rows`` says how many there are, about.  What the session's shuffle partitions
    cannot take with ``rows_per_task`` each gets more of them, so the memory of a task
    does not grow with the table.
    """
    tasks = math.ceil(rows / rows_per_task)
    if tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(*columns)
    return df.repartition(tasks, *columns)


def not_in(df: DataFrame, column: str, sub: DataFrame, sub_column: str) -> DataFrame:
    """``column NOT IN (SELECT sub_column FROM sub)`` with nulls removed from the
    subquery first, so one null never empties the result.

    Written as a left anti join on non-null keys: a plain hash or sort-merge
    anti join instead of the null-aware variant, which has to broadcast.
    """
    keys = sub.select(F.col(sub_column).alias("__key")).where(F.col("__key").isNotNull()).distinct()
    return df.join(keys, F.col(column) == F.col("__key"), "left_anti")


def greater_than_all(df: DataFrame, column: str, sub: DataFrame, sub_column: str) -> DataFrame:
    """``column > ALL (SELECT sub_column FROM sub)`` with SQL three-valued logic.

    True when the subquery is empty; unknown (so the row is dropped) when the
    subquery holds a null or the row's own value is null.  One global
    aggregate over the subquery gives max, row count and null count.
    """
    stats = sub.agg(F.max(sub_column).alias("top"), F.count(F.lit(1)).alias("rows"),
                    F.count(sub_column).alias("filled"))
    top, rows = stats.select("top").scalar(), stats.select("rows").scalar()
    filled = stats.select("filled").scalar()
    cond = (rows == 0) | ((filled == rows) & (F.col(column) > top))
    return df.where(F.col(column).isNotNull() & cond)


def union_distinct(*frames: DataFrame) -> DataFrame:
    """SQL ``UNION``: stacked by position, duplicates removed (nulls equal)."""
    out = frames[0]
    for other in frames[1:]:
        out = out.union(other)
    return out.distinct()


def union_all(*frames: DataFrame) -> DataFrame:
    """SQL ``UNION ALL``: stacked by position, duplicates kept."""
    out = frames[0]
    for other in frames[1:]:
        out = out.union(other)
    return out


def left_join_small_preserved(small: DataFrame, big: DataFrame, key: str) -> DataFrame:
    """``small LEFT JOIN big USING (key)`` when ``small`` is the small side.

    A left join must preserve ``small``, so Spark can neither broadcast it nor
    split a hot key of ``big``.  Written instead as ``big`` inner-joined to
    ``small`` (the small side broadcast from its measured size, ``big`` read
    once without a shuffle) plus the ``small`` rows whose key never occurs in
    ``big`` (an anti join against ``big``'s distinct keys, pre-aggregated).
    Rows and null padding are the same as the left join's.
    """
    matched = small.join(big, key)
    big_keys = big.select(key).where(F.col(key).isNotNull()).distinct()
    missing = small.join(big_keys, key, "left_anti")
    for name, dtype in big.dtypes:
        if name != key:
            missing = missing.withColumn(name, F.lit(None).cast(dtype))
    return matched.unionByName(missing)
