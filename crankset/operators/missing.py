"""Handling missing values: drop, fill with a constant, fill with the group
mean, or carry the last known value forward."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crankset.operators.windows import chunked_running_max


def handle_missing(df: DataFrame, columns: Sequence[str], strategy: str, *,
                   value=None, group_by: Sequence[str] = (), order_by: str | None = None,
                   chunk_width: int = 1 << 20) -> DataFrame:
    """Return ``df`` with nulls in ``columns`` handled by ``strategy``:

    * ``drop``     - remove rows where any of the columns is null;
    * ``constant`` - replace nulls with ``value``;
    * ``mean``     - replace nulls with the mean of the column within
      ``group_by`` (a grouped aggregate joined back, so a large group is
      pre-aggregated rather than held by one task);
    * ``forward``  - replace nulls with the last non-null value before the row
      within ``group_by`` in the integer order ``order_by`` (chunked prefix
      scan); leading nulls stay null.
    """
    columns = list(columns)
    if strategy == "drop":
        return df.dropna(subset=columns)
    if strategy == "constant":
        return df.fillna({c: value for c in columns})
    if strategy == "mean":
        keys = list(group_by)
        means = df.groupBy(*keys).agg(*[F.avg(c).alias(f"__mean_{c}") for c in columns])
        joined = (df.join(means, keys, "left") if keys else
                  df.withColumns({f"__mean_{c}": means.select(f"__mean_{c}").scalar()
                                  for c in columns}))
        return joined.withColumns({
            c: F.coalesce(F.col(c), F.col(f"__mean_{c}").cast(df.schema[c].dataType))
            for c in columns}).drop(*[f"__mean_{c}" for c in columns]).select(*df.columns)
    if strategy == "forward":
        if order_by is None:
            raise ValueError("forward fill needs order_by")
        out = df
        for c in columns:
            reading = F.when(F.col(c).isNotNull(), F.struct(F.col(order_by), F.col(c)))
            out = chunked_running_max(out, list(group_by), order_by, reading, f"__last_{c}",
                                      chunk_width, include_current=True)
            out = out.withColumn(c, F.col(f"__last_{c}")[c]).drop(f"__last_{c}")
        return out.select(*df.columns)
    raise ValueError(f"unknown strategy {strategy}")
