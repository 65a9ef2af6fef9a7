"""Operators on small rows built here, with a hot key, nulls and empty
inputs, against their plain Spark equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from crankset.operators.components import connected_components
from crankset.operators.relational import (greater_than_all, left_join_small_preserved, not_in,
                                           paginate, top_percent)
from crankset.operators.windows import chunked_row_number, chunked_running_max, with_neighbour
from tests.conftest import assert_same_rows, roots_of, rows_of


@pytest.fixture(scope="module")
def hot(spark):
    # One key holds most rows; another key is null; order values are sparse.
    rows = [("hot", i * 7, (i * 37) % 101) for i in range(300)]
    rows += [("cold", 5, 1), ("cold", 3, 9), (None, 1, 4), (None, 2, None)]
    return spark.createDataFrame(rows, "k string, o long, v int")


def test_chunked_row_number_equals_window(spark, hot):
    got = chunked_row_number(hot, ["k"], "o", chunk_width=16)
    want = hot.withColumn("__row", F.row_number().over(Window.partitionBy("k").orderBy("o"))
                          .cast("long"))
    assert_same_rows(rows_of(got), rows_of(want))


def test_chunked_row_number_tie_breakers(spark):
    df = spark.createDataFrame([(1, 10, 2), (1, 10, 1), (1, 3, 9), (2, 10, 1)],
                               "k int, o long, t int")
    got = {(r.k, r.o, r.t): r["__row"] for r in
           chunked_row_number(df, ["k"], "o", ["t"], chunk_width=4).collect()}
    assert got == {(1, 3, 9): 1, (1, 10, 1): 2, (1, 10, 2): 3, (2, 10, 1): 1}


@pytest.mark.parametrize("include_current", [False, True])
def test_chunked_running_max_equals_window(spark, hot, include_current):
    got = chunked_running_max(hot, ["k"], "o", "v", "m", chunk_width=16,
                              include_current=include_current)
    frame = Window.partitionBy("k").orderBy("o").rowsBetween(
        Window.unboundedPreceding, 0 if include_current else -1)
    want = hot.withColumn("m", F.max("v").over(frame))
    assert_same_rows(rows_of(got), rows_of(want))


def test_neighbours(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 3, "c"), (2, 1, "z")],
                               "k int, r long, x string")
    got = {(r.k, r.r): (r.p_x, r.n_x) for r in
           with_neighbour(with_neighbour(df, ["k"], "r", ["x"], -1, "p_"),
                          ["k"], "r", ["x"], 1, "n_").collect()}
    assert got == {(1, 1): (None, "b"), (1, 2): ("a", "c"), (1, 3): ("b", None),
                   (2, 1): (None, None)}


def test_left_join_small_preserved_equals_left_join(spark):
    small = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (None, "n")], "k int, s string")
    big = spark.createDataFrame([(1, 10), (1, 11), (1, 12), (3, 30), (4, 40), (None, 0)],
                                "k int, v int")
    assert_same_rows(rows_of(left_join_small_preserved(small, big, "k").select("k", "s", "v")),
                     rows_of(small.join(big, "k", "left").select("k", "s", "v")))


def test_not_in_ignores_nulls_in_subquery(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    sub = spark.createDataFrame([(1,), (None,)], "k int")
    assert sorted(r.k for r in not_in(df, "k", sub, "k").collect() if r.k is not None) == [2]


@pytest.mark.parametrize("sub_rows,expected", [
    ([], [1, 5]),            # empty subquery: every non-null value qualifies
    ([(2,), (3,)], [5]),
    ([(2,), (None,)], []),   # a null in the subquery makes every comparison unknown
])
def test_greater_than_all_three_valued(spark, sub_rows, expected):
    df = spark.createDataFrame([(1,), (5,), (None,)], "p int")
    sub = spark.createDataFrame(sub_rows, "q int")
    assert sorted(r.p for r in greater_than_all(df, "p", sub, "q").collect()) == expected


def test_paging_and_top_percent(spark):
    df = spark.range(1, 24).select(F.col("id").cast("int").alias("x"))
    assert [r.x for r in paginate(df, [F.desc("x")], 2, 10).collect()] == list(range(13, 3, -1))
    assert [r.x for r in paginate(df, [F.desc("x")], 3, 10).collect()] == [3, 2, 1]
    assert [r.x for r in top_percent(df, [F.asc("x")], 5).collect()] == [1, 2]


def test_handle_missing_strategies(spark):
    from crankset.operators.missing import handle_missing
    df = spark.createDataFrame([("a", 1, 10.0), ("a", 2, None), ("a", 3, 30.0), ("a", 4, None),
                                ("b", 1, None), ("b", 2, 5.0)], "g string, t long, v double")
    assert handle_missing(df, ["v"], "drop").count() == 3
    assert {r.v for r in handle_missing(df, ["v"], "constant", value=0.0).collect()} == \
        {10.0, 0.0, 30.0, 5.0}
    means = {(r.g, r.t): r.v for r in handle_missing(df, ["v"], "mean", group_by=["g"]).collect()}
    assert means[("a", 2)] == 20.0 and means[("b", 1)] == 5.0
    overall = {(r.g, r.t): r.v for r in handle_missing(df, ["v"], "mean").collect()}
    assert overall[("a", 2)] == 15.0
    fwd = {(r.g, r.t): r.v for r in
           handle_missing(df, ["v"], "forward", group_by=["g"], order_by="t").collect()}
    assert fwd == {("a", 1): 10.0, ("a", 2): 10.0, ("a", 3): 30.0, ("a", 4): 30.0,
                   ("b", 1): None, ("b", 2): 5.0}


def test_components_of_chains_stars_and_random_graphs(spark):
    rng = random.Random(3)
    chain = list(range(1000, 1040))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(7, i) for i in range(8, 60)] + [(500, 500)]
    links += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)]
    got = connected_components(spark.createDataFrame(links + links[:5] + [(None, 3)], "a long, b long"))
    assert dict(map(tuple, got.collect())) == roots_of({n for link in links for n in link}, links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
