"""Change-data-capture building blocks: cleaning a change feed, latest-change
winners (type 1), version history (type 2), time travel and table diffs.

Winners are found with a grouped ``max`` over ``struct(seq, change_id, ...)``:
an ordinary aggregate with partial (map-side) aggregation, so a customer
with very many changes does not end up in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crankset.functions.columns import trim_space
from crankset.operators.windows import chunked_row_number, with_neighbour
from crankset.session import checkpoint_root

TRACKED = ("first_name", "last_name", "email", "phone", "city", "state")


def clean_changes(changes: DataFrame, key: str = "change_id") -> DataFrame:
    """Trim and upper-case the op code, keep only I, U and D, and collapse
    exactly repeated change rows (copies share their ``change_id``)."""
    op = F.upper(trim_space("op"))
    return (changes.withColumn("op", op).where(F.col("op").isin("I", "U", "D"))
            .dropDuplicates([key]))


def latest_changes(changes: DataFrame, key: str, order: Sequence[str],
                   values: Sequence[str]) -> DataFrame:
    """Per ``key``: the change with the highest ``order`` tuple (e.g. seq, then
    change_id), with its ``op`` and ``values``."""
    winner = F.max(F.struct(*[F.col(c) for c in order], F.col("op"),
                            *[F.col(c) for c in values])).alias("__w")
    return changes.groupBy(key).agg(winner).select(
        key, *[F.col(f"__w.{c}").alias(c) for c in list(order) + ["op"] + list(values)])


def apply_type1(base: DataFrame, winners: DataFrame, key: str, values: Sequence[str],
                seq: str = "seq") -> DataFrame:
    """Overwrite ``base`` rows with the winning change of their key.

    A winning delete removes the row; an insert or update replaces ``values``
    (nulls included) and keeps the other base columns (null when the key is
    new).  ``last_<seq>`` holds the winning sequence number, null for rows
    the feed never touched.
    """
    w = winners.select(key, F.col("op").alias("__op"), F.col(seq).alias("__seq"),
                       *[F.col(c).alias(f"__new_{c}") for c in values])
    joined = base.join(w, key, "full")
    cols = []
    for c in base.columns:
        if c == key:
            cols.append(F.col(key))
        elif c in values:
            cols.append(F.when(F.col("__op").isNotNull(), F.col(f"__new_{c}"))
                        .otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return (joined.where(F.coalesce(F.col("__op"), F.lit("")) != "D")
            .select(*cols, F.col("__seq").alias(f"last_{seq}")))


def _same(values: Sequence[str], prefix: str) -> Column:
    cond = F.lit(True)
    for c in values:
        cond = cond & F.col(c).eqNullSafe(F.col(f"{prefix}{c}"))
    return cond


def type2_history(base: DataFrame, changes: DataFrame, key: str, values: Sequence[str],
                  ts: str = "changed_at") -> DataFrame:
    """Version history with ``valid_from``, ``valid_to``, ``version`` and
    ``is_current``.

    Every base row is version 1 (valid since the start).  Changes apply per
    key in (seq, change_id) order: an insert or update that repeats the open
    version's values is a no-op; otherwise it closes the open version and
    opens a new one; a delete closes the open version.

    Events are numbered per key with the chunked row number and compared
    with their neighbours through self joins on (key, row), so a key with a
    very long change history is still spread over many tasks.
    """
    values = list(values)
    first = F.lit(-(2 ** 62)).cast("bigint")
    events = (base.select(key, *values, F.lit(None).cast("timestamp").alias(ts),
                          F.lit("B").alias("op"), F.lit(None).cast("bigint").alias("seq"),
                          F.lit(None).cast("bigint").alias("change_id"),
                          first.alias("__ord"))
              .unionByName(changes.select(key, *values, ts, "op", "seq", "change_id",
                                          F.col("seq").alias("__ord"))))
    # Each numbered table is read twice (itself and its shifted copy); a
    # checkpoint to the shared folder materialises it once and ends lineage.
    checkpoint_root(events.sparkSession)
    numbered = chunked_row_number(events, [key], "__ord", ["change_id"]).checkpoint(eager=True)
    prev = with_neighbour(numbered, [key], "__row", ["op", *values], -1, "__prev_")
    is_open = F.col("__prev_op").isNotNull() & (F.col("__prev_op") != "D")
    upsert = F.col("op").isin("B", "I", "U")
    effective = (F.col("op") == "B") | (upsert & ~(is_open & _same(values, "__prev_"))) | (
        (F.col("op") == "D") & is_open)
    kept = (prev.where(effective)
            .drop("__row", *[c for c in prev.columns if c.startswith("__prev_")]))
    kept = chunked_row_number(kept, [key], "__ord", ["change_id"],
                              prefix_sums={"__version": (F.col("op") != "D").cast("int")}
                              ).checkpoint(eager=True)
    closed = with_neighbour(kept, [key], "__row", [ts], 1, "__next_")
    versions = closed.where(F.col("op") != "D").withColumnRenamed(f"__next_{ts}", "valid_to")
    return versions.select(key, F.col("__version").cast("int").alias("version"), *values,
                           F.col(ts).alias("valid_from"), "valid_to",
                           F.col("valid_to").isNull().alias("is_current"))


def as_of(history: DataFrame, instant: Column) -> DataFrame:
    """Versions alive at ``instant``: valid_from <= instant < valid_to, with
    open ends for nulls."""
    return history.where((F.col("valid_from").isNull() | (F.col("valid_from") <= instant)) &
                         (F.col("valid_to").isNull() | (instant < F.col("valid_to"))))


def table_diff(before: DataFrame, after: DataFrame, key: str,
               compared: Sequence[str]) -> DataFrame:
    """Insert, update and delete records between two snapshots of a table.

    Columns are compared null-safe; ``changed_columns`` lists the differing
    columns of an update in the given order (null for inserts and deletes).
    """
    b = before.select(key, *[F.col(c).alias(f"__b_{c}") for c in compared],
                      F.lit(True).alias("__in_b"))
    a = after.select(key, *[F.col(c).alias(f"__a_{c}") for c in compared],
                     F.lit(True).alias("__in_a"))
    j = b.join(a, key, "full")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"__b_{c}").eqNullSafe(F.col(f"__a_{c}")), F.lit(c)) for c in compared]))
    kind = (F.when(F.col("__in_b").isNull(), "insert")
            .when(F.col("__in_a").isNull(), "delete")
            .when(F.size(differing) > 0, "update"))
    return (j.select(key, kind.alias("change_type"),
                     F.when(kind == "update", differing).alias("changed_columns"))
            .where(F.col("change_type").isNotNull()))
