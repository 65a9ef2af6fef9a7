"""Declarative table rules and the jobs that check them.

Parquet tables do not enforce keys, NOT NULL or CHECK rules, so each rule
is a check over a DataFrame: row rules are one projection, key rules one
aggregation, reference rules one join against the parent's distinct keys.
``check_rules`` applies an ordered rule list and names the first rule each row
breaks.  As in SQL, only a FALSE check fails; an unknown (null) one passes.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """One named rule.

    kind is one of ``unique`` (``columns`` form a key that occurs once),
    ``not_null`` (none of ``columns`` is null), ``check`` (``predicate`` SQL
    is not false) or ``reference`` (non-null ``columns`` exist in
    ``parent`` under ``parent_columns``).
    """

    name: str
    kind: str
    columns: tuple[str, ...] = ()
    predicate: str | None = None
    parent: DataFrame | None = field(default=None, compare=False, hash=False)
    parent_columns: tuple[str, ...] = ()


def _fails(rule: Rule, flag: str | None) -> Column:
    if rule.kind == "not_null":
        cond = None
        for c in rule.columns:
            cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
        return cond
    if rule.kind == "check":
        return F.coalesce(~F.expr(rule.predicate), F.lit(False))
    if rule.kind in ("unique", "reference"):
        return F.col(flag)
    raise ValueError(f"unknown rule kind {rule.kind}")


def check_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``reason``: the name of the first rule the row fails, else null.

    Key repeats are found with one grouped count per unique rule; references
    with one left join per parent (a broadcast when the parent is small, a shuffle
    join whose hot keys adaptive execution can split otherwise).  As in SQL, the
    parent columns of a reference must be a key of the parent.
    """
    out = df
    flags: list[str | None] = []
    for i, rule in enumerate(rules):
        flag = None
        if rule.kind == "unique":
            flag = f"__dup{i}"
            counts = (df.groupBy(*rule.columns).agg(F.count(F.lit(1)).alias("__n"))
                      .where(F.col("__n") > 1)
                      .select(*rule.columns, F.lit(True).alias(flag)))
            out = out.join(counts, list(rule.columns), "left")
            out = out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
        elif rule.kind == "reference":
            flag = f"__ref{i}"
            parent_keys = (rule.parent.select(*[F.col(p).alias(f"__p{i}_{j}")
                                                for j, p in enumerate(rule.parent_columns)])
                           .withColumn(f"__hit{i}", F.lit(True)))
            cond = None
            for j, c in enumerate(rule.columns):
                c_eq = out[c] == parent_keys[f"__p{i}_{j}"]
                cond = c_eq if cond is None else cond & c_eq
            present = None
            for c in rule.columns:
                present = F.col(c).isNotNull() if present is None else present & F.col(c).isNotNull()
            out = (out.join(parent_keys, cond, "left")
                   .withColumn(flag, present & F.col(f"__hit{i}").isNull())
                   .drop(*[f"__p{i}_{j}" for j in range(len(rule.columns))], f"__hit{i}"))
        flags.append(flag)
    reason = None
    for rule, flag in zip(reversed(rules), reversed(flags)):
        fails = _fails(rule, flag)
        reason = F.when(fails, F.lit(rule.name)).otherwise(reason if reason is not None else F.lit(None))
    helper = [f for f in flags if f]
    return out.withColumn("reason", reason.cast("string")).drop(*helper)


def violations(df: DataFrame, rule: Rule) -> DataFrame:
    """Rows of ``df`` that break one rule."""
    return check_rules(df, [rule]).where(F.col("reason").isNotNull()).drop("reason")


def unique_violations(df: DataFrame, columns: Sequence[str], nulls_equal: bool = False
                      ) -> DataFrame:
    """Key values used by more than one row, with their counts.

    Null keys are ignored unless ``nulls_equal`` (then they form one group).
    """
    base = df
    if not nulls_equal:
        for c in columns:
            base = base.where(F.col(c).isNotNull())
    return (base.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


class RuleBook:
    """The active rules of one table, kept as a small JSON file in a folder.

    ``add`` records a new CHECK rule only when no existing row breaks it, as
    ``ALTER TABLE ... ADD CONSTRAINT`` does; it returns the breaking rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _path(self) -> str:
        return f"{self.folder}/rules.json"

    def active(self) -> list[dict]:
        try:
            rows = self.spark.read.json(self._path()).collect()
        except AnalysisException:
            return []
        return [r.asDict() for r in rows]

    def add(self, table: DataFrame, name: str, predicate: str) -> DataFrame:
        rule = Rule(name, "check", predicate=predicate)
        broken = violations(table, rule)
        if broken.limit(1).count() == 0:
            rules = self.active() + [{"name": name, "predicate": predicate}]
            payload = [json.dumps(r) for r in rules]
            (self.spark.createDataFrame([(p,) for p in payload], "value string")
             .coalesce(1).write.mode("overwrite").text(self._path()))
        return broken

    def check(self, batch: DataFrame) -> DataFrame:
        """Check a batch against every active rule."""
        rules = [Rule(r["name"], "check", predicate=r["predicate"]) for r in self.active()]
        if not rules:
            return batch.withColumn("reason", F.lit(None).cast("string"))
        return check_rules(batch, rules)
