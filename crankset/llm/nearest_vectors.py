"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table hashes a vector to the cells that a few random projections fall into.
Near vectors often fall just across a cell's border, so a query also visits the
perturbed buckets next to its own, in the order of how close it lies to the
borders that must be crossed.  What the buckets of all tables hold is ranked by
exact distance.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crankset.llm.common import mix64
from crankset.llm.vectors import directions, stacked, unit_vector
from crankset.session import saved

_U = np.uint64


@F.pandas_udf(T.BinaryType())
def packed_unit(vectors: pd.Series) -> pd.Series:
    """Unit vectors in double precision as bytes; null where a vector can't be used."""
    return pd.Series([None if (u := unit_vector(v)) is None else u.tobytes() for v in vectors], dtype=object)


def bucket_keys(cells: np.ndarray, table: int, dimensions: int) -> np.ndarray:
    """One key for each row of cell numbers (last axis)."""
    keys = mix64(np.full(cells.shape[:-1], (table << 32) + dimensions, _U))
    for i in range(cells.shape[-1]):
        keys = mix64(keys + cells[..., i].astype(np.int64).view(_U))
    return keys.view(np.int64)


def visited_buckets(units: np.ndarray, tables: int, hashes: int, width: float, probes: int) -> np.ndarray:
    """Keys of the first ``probes`` buckets of every table for each row.

    The estimate for a bucket falls with the squared distances to the borders
    between it and the vector; the vector's own bucket comes first.
    """
    moves = np.array(list(itertools.product((0, -1, 1), repeat=hashes)))[None]
    dimensions, out = units.shape[1], []
    for table in range(tables):
        offsets = np.random.default_rng([table, dimensions]).uniform(size=hashes)
        places = units @ directions(dimensions, hashes, table) * (math.sqrt(dimensions) / width) + offsets
        cells = np.floor(places)
        inside = (places - cells)[:, None, :]
        cost = np.where(moves == 0, 0, np.where(moves < 0, inside, 1 - inside) ** 2).sum(axis=2)
        first = np.argsort(cost, axis=1, kind="stable")[:, :probes]
        out.append(bucket_keys(cells[:, None, :] + moves[0][first], table, dimensions))
    return np.concatenate(out, axis=1)


def nearest_of(queries: np.ndarray, query_ids: np.ndarray, units: np.ndarray, ids: np.ndarray,
               count: int) -> list[tuple[int, int, float]]:
    """The ``count`` nearest rows of ``units`` for each query, its own id left out.

    A matrix product finds them; their scores are then summed again row by row,
    so that equal vectors have equal scores and ties go to the smaller id.
    """
    out = []
    for query, own, rough in zip(queries, query_ids, queries @ units.T):
        rough[ids == own] = -np.inf
        last = np.partition(rough, len(rough) - count)[len(rough) - count] if len(rough) > count else -2
        close = np.flatnonzero(rough >= max(last, -2) - 1e-9)
        exact = (units[close] * query).sum(axis=1)
        best = np.lexsort((ids[close], -exact))[:count]
        out += [(own, *pair) for pair in zip(ids[close][best].tolist(), exact[best].tolist())]
    return out


def nearest_vectors(vectors: DataFrame, queries: DataFrame, id_column: str = "vec_id",
                    vector_column: str = "embedding", count: int = 5, tables: int = 4, hashes: int = 4,
                    width: float = 2.0, probes: int = 27, block_rows: int = 20_000) -> DataFrame:
    """The ``count`` nearest ``vectors`` found for each of ``queries``, by cosine.

    Columns: ``query_id``, ``rank`` from 1, the id and ``score``, the cosine in
    double precision; ties go to the smaller id.  ``width`` is the size of a cell
    in standard deviations of a random vector's projection.  The defaults find
    over 95 % of the true neighbours even among vectors without any clusters;
    fewer ``probes`` or more ``hashes`` read less and find less.

    A query whose buckets hold fewer than ``count`` vectors is compared with all of
    its length, so it gets as many as there are.

    A bucket with more than ``block_rows`` vectors is dealt in blocks of about that
    size, so a crowded one never meets in one task.  Vectors that are null, empty or zero or
    hold null or non-finite components take no part, and vectors of different
    lengths never meet.  Rows repeated under one id count once.  Empty tables
    give an empty result; other columns are not read.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(id_column).cast("long").alias("id"), packed_unit(F.col(vector_column)).alias("unit")) \
            .where("id is not null and unit is not null")

    def with_keys(rows: DataFrame, visits: int) -> DataFrame:
        @F.pandas_udf("array<long>")
        def keys(packed: pd.Series) -> pd.Series:
            out = pd.Series([None] * len(packed), dtype=object)
            for _, same in packed.groupby(packed.map(len)):
                found = visited_buckets(stacked(same.tolist()), tables, hashes, width, visits)
                out.loc[same.index] = pd.Series(list(found), index=same.index)
            return out

        return rows.withColumn("key", F.explode(keys("unit")))

    def in_blocks(stored: DataFrame, asked: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Both with a block of their key: a stored row has one, a query all of them."""
        crowd = saved(stored.groupBy("key").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks")))
        block = F.pmod(F.xxhash64("id"), "blocks").cast("int")
        every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        return tuple(rows.join(crowd, "key").select("id", "unit", "key", of.alias("block"))
                     for rows, of in ((stored, block), (asked, every)))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            units, ids = stacked(right["unit"].tolist()), right["id"].to_numpy()
            for start in range(0, len(left), 256):
                part = left.iloc[start:start + 256]
                found += nearest_of(stacked(part["unit"].tolist()), part["id"].to_numpy(), units, ids, count)
        return pd.DataFrame(found, columns=["query_id", "id", "score"])

    def nearest(stored: DataFrame, asked: DataFrame) -> DataFrame:
        stored, asked = in_blocks(stored, asked)
        return (asked.groupBy("key", "block").cogroup(stored.groupBy("key", "block"))
                .applyInPandas(compare, "query_id long, id long, score double")
                .where(F.col("score") > float("-inf"))
                .groupBy("query_id", "id").agg(F.max("score").alias("score")))

    found = saved(nearest(saved(with_keys(usable(vectors), 1)), with_keys(usable(queries), probes)))
    # Far from all others, or among few vectors, the buckets may hold too few.
    served = found.groupBy("query_id").count().where(F.col("count") >= count)
    short = saved(usable(queries).join(served, F.col("id") == F.col("query_id"), "left_anti"))
    if not short.isEmpty():
        size = F.octet_length("unit").alias("key")
        rest = nearest(usable(vectors).select("*", size), short.select("*", size))
        found = found.join(short, found["query_id"] == short["id"], "left_anti").union(rest)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))
