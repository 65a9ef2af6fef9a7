"""Near-duplicate embeddings by counting collisions of projections.

Two vectors collide on a projection when one lies in a window around the other.
Near vectors collide on nearly all of many random projections, others on few,
so a count of collisions picks the pairs whose cosine is computed.  Vectors are
sorted into cells of one more projection, with cells as wide as its window, so
that only neighbouring cells need to be compared.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crankset.llm.nearest_vectors import packed_unit
from crankset.llm.vectors import directions, stacked
from crankset.operators.components import connected_components
from crankset.session import saved

SORTING, COUNTED = 1, 2  # seeds


def least_count(projections: int, collides: float, missed: float) -> int:
    """The highest count that a linked pair, which collides on each projection
    with probability ``collides``, stays under with probability ``missed`` at most."""
    under = 0.0
    for count in range(projections + 1):
        under += math.comb(projections, count) * collides ** count * (1 - collides) ** (projections - count)
        if under > missed:
            return count
    return projections


def linked_pairs(left: np.ndarray, right: np.ndarray, cosine: float, window: float,
                 projections: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs that collide often enough and have the cosine."""
    axes = directions(left.shape[1], projections, COUNTED)
    here, there = (left @ axes).astype(np.float32), (right @ axes).astype(np.float32)
    counts = np.zeros((len(left), len(right)), np.uint8)
    for i in range(projections):
        counts += np.abs(here[:, i, None] - there[None, :, i]) <= window
    a, b = np.nonzero(counts >= least)
    kept = np.concatenate([np.zeros(0, bool)] + [
        (left[a[s:s + 65536]] * right[b[s:s + 65536]]).sum(axis=1) >= cosine for s in range(0, len(a), 65536)])
    return a[kept], b[kept]


def spanning_roots(a: np.ndarray, b: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches over the pairs (a, b)."""
    roots = ids.copy()
    while True:
        before = roots.copy()
        lower = np.minimum(roots[a], roots[b])
        np.minimum.at(roots, a, lower)
        np.minimum.at(roots, b, lower)
        if (roots == before).all():
            return roots


def similar_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    label_column: str = "label", cosine: float = 0.98, projections: int = 32,
                    missed: float = 1e-6, block_rows: int = 1024) -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` and ``kept``.

    Vectors of equal, non-null label are linked when their cosine is at least
    ``cosine``.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest id that links reach, the own one included,
    and ``kept`` marks the vectors that carry it.  A pair exactly at the limit is
    missed about once in 1 / ``missed`` cases, closer ones far less often.

    Equal vectors count as one until the end.  A crowded cell is cut into blocks
    that are compared two by two; each comparison gives a count and a root for
    each row and no pairs.  Vectors that are null, empty or zero or hold null or
    non-finite components, null labels and null ids are linked with nothing;
    vectors of different lengths never meet.  Repeated rows are linked with each
    other.  An empty table gives an empty result; other columns are not read.
    """
    rows = saved(vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"),
                                packed_unit(F.col(vector_column)).alias("unit"))
                 .withColumn("print", F.when(F.expr("label is not null and unit is not null and id is not null"),
                                             F.sha2("unit", 256))))
    classes = saved(rows.where("print is not null").groupBy("label", "print")
                    .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("unit").alias("unit")))
    apart = math.sqrt(2 - 2 * cosine)

    @F.pandas_udf("long")
    def cell(packed: pd.Series) -> pd.Series:
        def of(unit: np.ndarray) -> int:
            # A difference of length ``apart`` has this projection: four standard deviations, its length at most.
            wide = apart * min(1.0, 5 / math.sqrt(len(unit))) + 1e-9
            return math.floor(unit @ directions(len(unit), 1, SORTING)[:, 0] / wide)
        return pd.Series([of(np.frombuffer(p)) for p in packed], dtype="int64")

    placed = classes.withColumns({"cell": cell("unit"), "size": F.length("unit")})
    crowd = placed.groupBy("label", "size", "cell").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    placed, crowd = saved(placed), saved(crowd)
    blocked = placed.join(crowd, ["label", "size", "cell"]) \
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    # The comparisons: blocks of one cell with each other, and with those of the next cell.
    after = crowd.select("label", "size", (F.col("cell") - 1).alias("cell"), F.col("blocks").alias("next_blocks"))
    own = F.col("cell").alias("cell_b")
    upto = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("a")
    within = crowd.select("*", upto).select("label", "size", "cell", "a", own, F.explode(F.sequence("a", F.col("blocks") - 1)).alias("b"))
    across = crowd.join(after, ["label", "size", "cell"]).select("*", upto).select(
        "label", "size", "cell", "a", (F.col("cell") + 1).alias("cell_b"),
        F.explode(F.sequence(F.lit(0), F.col("next_blocks") - 1)).alias("b"))
    tasks = saved(within.unionByName(across).withColumn("task", F.monotonically_increasing_id()))
    columns = ["task", "same", "id", "copies", "unit"]
    same = (F.col("cell") == F.col("cell_b")) & (F.col("a") == F.col("b"))
    left = tasks.withColumn("same", same).withColumnRenamed("a", "block") \
        .join(blocked, ["label", "size", "cell", "block"]).select(*columns)
    right = tasks.withColumn("same", same).where("not same").drop("cell").withColumnsRenamed({"cell_b": "cell", "b": "block"}) \
        .join(blocked, ["label", "size", "cell", "block"]).select(*columns).toDF(*[f"{c}_b" for c in columns])

    def compare(one: pd.DataFrame, two: pd.DataFrame) -> pd.DataFrame:
        if not len(one) or not (len(two) or one["same"].iloc[0]):
            return pd.DataFrame({"id": [], "links": [], "root": []}, dtype="int64")
        two = two.set_axis(columns, axis=1)
        here = stacked(one["unit"].tolist())
        there = here if one["same"].iloc[0] else stacked(two["unit"].tolist())
        window = apart * min(1.0, 2 / math.sqrt(here.shape[1])) + 1e-6
        a, b = linked_pairs(here, there, cosine, window, projections, least_count(projections, 0.95, missed))
        if one["same"].iloc[0]:
            a, b, both = a[a < b], b[a < b], one
        else:
            b, both = b + len(one), pd.concat([one, two], ignore_index=True)
        ids, copies = both["id"].to_numpy(), both["copies"].to_numpy()
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        out = pd.DataFrame({"id": ids, "links": links.astype("int64"), "root": spanning_roots(a, b, ids)})
        return out[out["links"] > 0]

    found = saved(left.groupBy("task").cogroup(right.groupBy("task_b"))
                  .applyInPandas(compare, "id long, links long, root long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))) \
        .withColumnRenamed("node", "id")
    known = saved(classes.select("label", "print", "id", "copies").join(links, "id", "left").join(roots, "id", "left")
                  .select("label", "print", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                          F.coalesce("root", "id").alias("component_id")))
    return (rows.select("id", "label", "print").join(known, ["label", "print"], "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id"))))
