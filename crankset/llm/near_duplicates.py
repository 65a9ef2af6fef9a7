"""Near-duplicate documents by MinHash, banding and exact verification.

A document is the set of its word shingles.  Fast similarity sketching fills
the coordinates of its sketch: in each round every shingle is thrown into one
coordinate with a value that grows with the round, and a coordinate keeps its
smallest value.  Later rounds therefore only fill what earlier ones left empty,
and a last series of rounds throws all shingles into each coordinate in turn,
so no coordinate stays empty however small the set.  Bands of coordinates are
the buckets in which similar documents meet; the full sets decide.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crankset.llm.common import in_slices, mix64, shingle_set
from crankset.operators.components import connected_components
from crankset.session import saved

_U = np.uint64
_VALUE_BITS = 40


def similarity_sketch(shingles: np.ndarray, size: int) -> np.ndarray:
    """``size`` coordinates of a non-empty set; two sets agree in a coordinate
    with a probability equal to their Jaccard similarity."""
    sketch = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    at_once = max(1, math.ceil(1.5 * size * math.log(size + 1) / len(shingles)))
    for first in range(0, size, at_once):
        rounds = np.arange(first, min(first + at_once, size), dtype=np.uint64)[:, None]
        thrown = mix64(shingles[None, :] + mix64(rounds + _U(1)))
        coordinate = ((thrown >> _U(_VALUE_BITS)) * _U(size)) >> _U(64 - _VALUE_BITS)
        value = (rounds << _U(_VALUE_BITS)) | (thrown & _U((1 << _VALUE_BITS) - 1))
        np.minimum.at(sketch, coordinate.ravel().astype(np.intp), value.ravel())
        if sketch.max() < np.iinfo(np.uint64).max:
            return sketch
    empty = np.flatnonzero(sketch == np.iinfo(np.uint64).max)
    rounds = (size + empty).astype(np.uint64)[:, None]
    lowest = mix64(shingles[None, :] + mix64(rounds + _U(1))).min(axis=1)
    sketch[empty] = (rounds[:, 0] << _U(_VALUE_BITS)) | (lowest >> _U(64 - _VALUE_BITS))
    return sketch


def band_keys(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One bucket key for each band of ``rows`` coordinates."""
    sketch = similarity_sketch(shingles, bands * rows).reshape(bands, rows)
    keys = np.arange(bands, dtype=np.uint64)
    for row in sketch.T:
        keys = mix64(keys * _U(0x9E3779B97F4A7C15) + row)
    return keys.view(np.int64)


def sketched(items: DataFrame, shingle_words: int, bands: int, rows: int) -> DataFrame:
    """``items`` (id, text) to (id, n, print, keys): size and 128-bit fingerprint
    of the shingle set and its band keys; an empty set has neither."""

    @F.pandas_udf("n long, print binary, keys array<long>")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in in_slices(batches):
            out = []
            for text in texts:
                s = shingle_set(text, shingle_words)
                out.append((len(s), xxhash.xxh3_128_digest(s.tobytes()), band_keys(s, bands, rows))
                           if len(s) else (0, None, None))
            yield pd.DataFrame(out, columns=["n", "print", "keys"])

    return items.select("id", sketch(F.col("text").cast("binary")).alias("s")).select("id", "s.*")


def _sets(items: DataFrame, ids: DataFrame, shingle_words: int) -> DataFrame:
    """The shingle sets (id, shingles) of the items whose id is in ``ids``."""

    @F.pandas_udf("array<long>")
    def shingles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in in_slices(batches):
            yield pd.Series([shingle_set(t, shingle_words).view(np.int64) for t in texts], dtype=object)

    return (items.join(ids, "id", "left_semi")
            .select("id", shingles(F.col("text").cast("binary")).alias("shingles")))


def _of(sets: DataFrame, side: str) -> DataFrame:
    return sets.select(F.col("id").alias(side), F.col("shingles").alias(f"set_{side}"))


def _similarity() -> Column:
    common = F.size(F.array_intersect("set_a", "set_b"))
    return common / (F.size("set_a") + F.size("set_b") - common)


def _at_least(percent: int) -> Column:
    """The exact test, in whole numbers."""
    common = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    return 100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)


BITS = 4  # of each coordinate, kept in a short sketch


@F.pandas_udf(T.ArrayType(T.LongType()))
def short_sketch(sets: pd.Series) -> pd.Series:
    """192 coordinates with a few bits each: what differs in a coordinate differs in
    half its bits, so the bits that differ estimate the similarity."""
    def of(shingles: np.ndarray) -> np.ndarray:
        low = (similarity_sketch(shingles.view(_U), 192) & _U((1 << BITS) - 1)).reshape(-1, 64 // BITS)
        return np.bitwise_or.reduce(low << (np.arange(64 // BITS, dtype=_U) * _U(BITS)), axis=1).view(np.int64)
    return pd.Series([of(np.asarray(s)) for s in sets], dtype=object)


def _may_be_similar(percent: int) -> Column:
    """Whether short sketches differ in no more bits than at the limit plus five
    standard deviations."""
    differ = sum((F.bit_count(F.col("bits_a")[i].bitwiseXOR(F.col("bits_b")[i])) for i in range(192 * BITS // 64)), F.lit(0))
    apart = 1 - percent / 100
    spread = math.sqrt(192 * apart * ((1 - apart) * (BITS / 2) ** 2 + BITS / 4))
    return differ <= 192 * apart * BITS / 2 + 5 * spread


def similar_links(buckets: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int,
                  large_sets: bool = True) -> DataFrame:
    """Links (a, b) that connect all similar members of ``buckets`` (id, key);
    ``sets_of`` gives the shingle sets (id, shingles) of a table of ids.

    Each bucket has a pivot: the member that shares most buckets with others,
    which among copies is the one closest to all.  Members are compared with
    their pivots first, so a bucket of n copies costs n comparisons.  Only
    members that this leaves outside their pivot's component are then held
    against the rest of its group, inside the join, which puts out links and not
    pairs; so no link between components is lost.  Two members that meet in several
    groups are compared in one, and ``large_sets`` only if their short sketches allow
    it.
    """
    shared = saved(buckets.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"))
                   .where("low < high").select("key"))
    members = saved(buckets.join(shared, "key").select("id", "key").distinct())
    central = saved(members.join(members.groupBy("key").count(), "key").groupBy("id").agg(F.sum("count").alias("met")))
    sets = saved(sets_of(central.select("id")))
    pivots = saved(members.join(central, "id").groupBy("key")
                   .agg(F.max(F.struct("met", F.negative("id").alias("less"))).alias("top"))
                   .select("key", F.negative("top.less").alias("a")))
    stars = (members.join(pivots, "key").where("id != a").select("a", F.col("id").alias("b")).distinct()
             .join(_of(sets, "a"), "a").join(_of(sets, "b"), "b"))
    compared = saved(stars.select("a", "b", _at_least(percent).alias("linked"),
                                  (1 - _similarity()).alias("distance")))
    links = compared.where("linked").select("a", "b")
    roots = saved(connected_components(links))

    def rooted(rows: DataFrame, column: str) -> DataFrame:
        return rows.join(roots.toDF(column, f"root_{column}"), column, "left") \
            .withColumn(f"root_{column}", F.coalesce(f"root_{column}", column))

    group = saved(rooted(rooted(compared, "a"), "b")
                  .withColumnsRenamed({"a": "pivot", "root_a": "root_pivot"}))
    # At most one pivot for each bucket that a member is in.
    group = group.join(group.groupBy("b").agg(F.collect_set("pivot").alias("pivots")), "b")
    outside = group.where("root_b != root_pivot").select(
        "pivot", F.col("b").alias("a"), F.col("root_b").alias("root_a"), F.col("distance").alias("distance_a"),
        F.col("pivots").alias("pivots_a"))
    rest = group.join(outside.select("pivot").distinct(), "pivot").select(
        "pivot", "b", "root_b", F.col("pivots").alias("pivots_b"), F.col("distance").alias("distance_b"), (F.col("root_b") != F.col("root_pivot")).alias("both"))
    # Jaccard distance is a metric: what lies at other distances from the pivot is too far apart.
    near = F.abs(F.col("distance_a") - F.col("distance_b")) <= 1 - percent / 100 + 1e-9
    once = F.array_min(F.array_intersect("pivots_a", "pivots_b")) == F.col("x.pivot")
    if large_sets:
        short = saved(sets.join(group.select(F.col("b").alias("id")).distinct(), "id")
                      .withColumn("bits", short_sketch("shingles")))
        near &= _may_be_similar(percent)
    else:
        short = sets.withColumn("bits", F.lit(None))

    def with_set(rows: DataFrame, side: str) -> DataFrame:
        return rows.join(short.toDF(side, f"set_{side}", f"bits_{side}"), side)

    late = with_set(outside, "a").alias("x").join(
        with_set(rest, "b").alias("y"),
        (F.col("x.pivot") == F.col("y.pivot")) & (F.col("root_a") != F.col("root_b"))
        & (~F.col("both") | (F.col("a") < F.col("b"))) & near & once & _at_least(percent))
    return saved(links.union(late.select("a", "b")))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 5, percent: int = 80,
                    bands: int = 32, rows: int = 6) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked when their sets of ``shingle_words``-word shingles
    share at least ``percent`` of their union.  ``component_id`` is the smallest
    id that links reach, the document's own included, and ``kept`` marks the
    documents that carry it.  With the default bands a pair at exactly 80 % is
    missed once in 10,000; anything closer less often.

    Null, empty and blank texts have no shingles and are linked with nothing.
    A text of fewer words is one shingle.  Texts with equal sets count as one
    class until the end, so thousands of copies cost one comparison.  A row
    without id takes the component of its copies, or null.  An empty table gives
    an empty result; other columns are not read.
    """
    items = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sketches = saved(sketched(items, shingle_words, bands, rows))
    classes = saved(sketches.where("n > 0").groupBy("print")
                    .agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("keys").alias("keys")))
    buckets = classes.where("id is not null").select("id", F.explode("keys").alias("key"))
    links = similar_links(buckets, lambda ids: _sets(items, ids, shingle_words), percent)
    roots = connected_components(links).withColumnRenamed("node", "id")
    placed = saved(classes.select("print", "id").join(roots, "id", "left")
                   .select("print", F.coalesce("root", "id").alias("root")))
    component = F.when(F.col("n") > 0, F.col("root")).otherwise(F.col("id"))
    return (sketches.select("id", "n", "print").join(placed, "print", "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    component.alias("component_id"))
            .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id"))))
