"""Window helpers that stay parallel when one group is very large.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task.
When a key can hold a large share of the data (the guest account, the
busiest symbol, a popular name), the helpers below split each key into
chunks of an ordered column, solve every chunk in its own task, and combine
the chunks through a small per-key summary.  This is the classic parallel
prefix computation: the per-chunk summary table has one row per
(key, chunk), so its own window is tiny compared with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(right, cond).drop(*[f"__r_{k}" for k in keys])


def chunked_row_number(df: DataFrame, keys: Sequence[str], order: str,
                       tie_breakers: Sequence[str] = (),
                       chunk_width: int = 1 << 16,
                       prefix_sums: dict[str, Column] | None = None) -> DataFrame:
    """Return ``df`` with ``__row`` = row number of each row within its key
    group, ordered by the integer column ``order`` and then ``tie_breakers``.

    ``prefix_sums`` maps output names to integer expressions whose running
    sum (up to and including the row, in the same order) is added as well.
    Keys are compared null-safe (a null key is a group of its own).  Every
    task handles at most ``chunk_width`` consecutive ``order`` values of one
    key, however large the key is.
    """
    keys = list(keys)
    sums = {"__row": F.lit(1), **(prefix_sums or {})}
    chunked = df.withColumn("__chunk", F.floor(F.col(order) / chunk_width))
    chunked = chunked.withColumns({f"__w_{n}": e.cast("long") for n, e in sums.items()})
    sizes = chunked.groupBy(*keys, "__chunk").agg(
        *[F.sum(f"__w_{n}").alias(f"__n_{n}") for n in sums])
    earlier = Window.partitionBy(*keys).orderBy("__chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           F.col("__chunk").alias("__r___chunk"),
                           *[F.coalesce(F.sum(f"__n_{n}").over(earlier), F.lit(0))
                             .alias(f"__o_{n}") for n in sums])
    upto = (Window.partitionBy(*keys, "__chunk").orderBy(order, *tie_breakers)
            .rowsBetween(Window.unboundedPreceding, 0))
    numbered = chunked.withColumns({f"__l_{n}": F.sum(f"__w_{n}").over(upto) for n in sums})
    joined = _null_safe_join(numbered, offsets, keys + ["__chunk"])
    joined = joined.withColumns({n: (F.col(f"__o_{n}") + F.col(f"__l_{n}")).cast("long")
                                 for n in sums})
    helpers = ["__chunk"] + [f"__{p}_{n}" for n in sums for p in ("w", "l", "o")]
    return joined.drop(*helpers)


def with_neighbour(df: DataFrame, keys: Sequence[str], row: str, columns: Sequence[str],
                   step: int, prefix: str) -> DataFrame:
    """Add the ``columns`` of the row ``step`` positions away in the same key
    (``step = -1``: previous, ``1``: next), as ``prefix + column``.

    A self join on (keys, row number): rows of one key spread over tasks by
    their row number, unlike ``lag``/``lead`` over a window of the key.
    """
    other = df.select(*keys, (F.col(row) - step).alias(row),
                      *[F.col(c).alias(prefix + c) for c in columns])
    return df.join(other, list(keys) + [row], "left")


def chunked_running_max(df: DataFrame, keys: Sequence[str], order: str, value: Column | str,
                        out: str, chunk_width: int, include_current: bool = False) -> DataFrame:
    """Add ``out`` = max of ``value`` over earlier rows of the same key in
    ``order`` (and the row itself when ``include_current``).

    ``order`` must be an integer column.  ``value`` may be any orderable
    expression, including a struct, which makes this also a "last non-null
    value so far" (max of ``struct(order, value)`` over non-null rows).
    """
    keys = list(keys)
    val = F.col(value) if isinstance(value, str) else value
    chunked = df.withColumn("__chunk", F.floor(F.col(order) / chunk_width)).withColumn("__v", val)
    summary = chunked.groupBy(*keys, "__chunk").agg(F.max("__v").alias("__cmax"))
    carry = F.max("__cmax").over(Window.partitionBy(*keys).orderBy("__chunk")
                                 .rowsBetween(Window.unboundedPreceding, -1))
    carries = summary.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                             F.col("__chunk").alias("__r___chunk"), carry.alias("__carry"))
    end = 0 if include_current else -1
    local = F.max("__v").over(Window.partitionBy(*keys, "__chunk").orderBy(order)
                              .rowsBetween(Window.unboundedPreceding, end))
    joined = _null_safe_join(chunked.withColumn("__local", local), carries, keys + ["__chunk"])
    return (joined.withColumn(out, F.greatest("__carry", "__local"))
            .drop("__chunk", "__v", "__local", "__carry"))
