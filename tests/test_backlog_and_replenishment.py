"""Orders that wait to be shipped, and what stores should buy."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from crankset.plans import fulfilment, store_supply
from crankset.sources.tables import Tables
from tests.conftest import check_against_sql, duck_for

CASES = [(fulfilment.daily_order_backlog, fulfilment.DAILY_ORDER_BACKLOG_SQL),
         (store_supply.replenishment_plan, store_supply.REPLENISHMENT_PLAN_SQL)]


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, size, query, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    check_against_sql(spark, duck_for(folder), folder, query, sql)


def test_backlog_of_few_orders(spark):
    def day(n):
        return n and dt.date(2018, 1, n)

    rows = [(1, 1, 2, 4, 10), (1, 2, 9, None, 5), (1, 3, 2, None, 1), (2, 4, 5, 5, 7)]
    schema = "store_id int, order_date date, required_date date, shipped_date date, amount int"
    waiting = spark.createDataFrame([(s, day(o), day(r), day(x), a) for s, o, r, x, a in rows], schema)
    last = spark.createDataFrame([(day(5),)], "last date")
    got = sorted((r[0], r[1].day, r[2], r[3], int(r[4]), r[5]) for r in fulfilment.backlog(waiting, last).collect())
    assert got == [(1, 1, 1, 0, 10, 0), (1, 2, 2, 0, 15, 0.5), (1, 3, 3, 2, 16, 1), (1, 4, 2, 1, 6, 1.5), (1, 5, 2, 1, 6, 2.5),
                   (2, 4, 1, 0, 7, 0), (2, 5, 0, 0, 0, None)]
    assert fulfilment.backlog(waiting.limit(0), last).count() == 0


def test_reorder_levels_of_steady_and_rare_demand(spark):
    rows = [(1, 1, w, 3, False) for w in range(26)] + [(1, 2, 4, 26, True), (1, 2, None, 5, True), (1, 3, None, 9, True)]
    lines = spark.createDataFrame(rows, "store_id int, product_id int, weeks_ago int, quantity int, open boolean")
    got = {r.product_id: r for r in store_supply.reorder_levels(lines).collect()}
    assert set(got) == {1, 2}
    assert (got[1].weekly_units, got[1].reorder_point, got[1].target, got[1].promised) == (3, 6, 9, 0)
    assert (got[2].weekly_units, got[2].promised) == (1, 31)
    assert got[2].reorder_point == 14  # 2 expected, and 1.65 standard deviations of 26 ** 0.5 * 2 ** 0.5


def test_demand_is_joined_in_many_tasks(spark, sf_dir):
    t = Tables(spark, sf_dir)
    until = dt.date(2018, 12, 31)
    few, many = (store_supply.demand_lines(t, until, rows) for rows in (10 ** 6, 1_000))
    tasks = many.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 40 and max(r["count"] for r in tasks) < 1_000
    assert sum(r["count"] for r in tasks) == few.count()


def test_reorder_points_cover_the_weeks_that_followed(spark):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    levels = store_supply.reorder_levels(store_supply.demand_lines(t, dt.date(2018, 10, 14)))
    later = store_supply.demand_lines(t, dt.date(2018, 10, 28)).where("weeks_ago < 2") \
        .groupBy("store_id", "product_id").agg(F.sum("quantity").alias("sold"))
    sold = F.coalesce("sold", F.lit(0))
    covered, by_mean = levels.join(later, ["store_id", "product_id"], "left").agg(
        F.avg((sold <= F.col("reorder_point")).cast("int")),
        F.avg((sold <= F.ceil(F.col("weekly_units") * 2)).cast("int"))).first()
    assert covered >= 0.95 and covered > by_mean
