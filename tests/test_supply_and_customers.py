"""Stock transfers, demand forecasts, customer scores and erased personal data."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from crankset.plans import customer_data as cd
from crankset.plans import store_supply as ss
from crankset.sources.tables import Tables
from tests.conftest import check_against_sql, duck_for

CASES = [
    (ss.stock_transfer_plan, ss.STOCK_TRANSFER_PLAN_SQL), (ss.weekly_demand_forecast, ss.WEEKLY_DEMAND_FORECAST_SQL),
    (cd.customer_rfm_scores, cd.CUSTOMER_RFM_SCORES_SQL), (cd.deleted_customer_erasure, cd.DELETED_CUSTOMER_ERASURE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    check_against_sql(spark, duck_for(folder), folder, query, sql)


def test_units_move_from_the_fullest_store_to_the_neediest(spark):
    schema = "product_id int, store_id int, amount long"
    needs = spark.createDataFrame([(1, 1, 5), (1, 2, 9), (1, 3, 5), (2, 1, 1), (3, 1, 4)], schema)
    spare = spark.createDataFrame([(1, 4, 6), (1, 5, 6), (2, 9, 10), (4, 1, 1)], schema)
    assert sorted(map(tuple, ss.transfers(needs, spare).collect())) == [
        (1, 4, 2, 6), (1, 5, 1, 3), (1, 5, 2, 3), (2, 9, 1, 1)]


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_repeating_the_last_week(spark, size):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], size)
    t = Tables(spark, data_dir)
    last = t.shop_orders.where("order_date between '2018-11-26' and '2018-12-02'").join(
        t.order_lines.distinct().where("quantity > 0"), "order_id").join(t.products, "product_id") \
        .groupBy("store_id", "category_id").agg(F.sum("quantity").alias("last"))
    ours, theirs = ss.weekly_demand_forecast(spark, data_dir).join(last, ["store_id", "category_id"], "left").agg(
        F.sum(F.abs(F.col("forecast_units") - F.col("actual_units"))),
        F.sum(F.abs(F.coalesce("last", F.lit(0)) - F.col("actual_units")))).first()
    assert ours <= theirs


def test_forecast_knows_nothing_of_later_orders(spark, sf_dir):
    early = ss.weekly_demand_forecast(spark, sf_dir, "2018-11-05").where(F.col("week") == dt.date(2018, 11, 5))
    assert early.count() == 25 * 12 and early.where("forecast_units is null or forecast_units < 0").isEmpty()


def test_many_lines_are_joined_in_many_tasks(spark):
    lines = spark.range(20_000).selectExpr("id div 4 as order_id", "cast(id % 4 as int) as item_id", "1 as product_id",
                                           "cast(id % 2 as int) as quantity")
    orders = spark.range(4_000).selectExpr("id as order_id", "7 as store_id")
    got = ss.lines_of(orders, lines.union(lines), rows_per_task=1_000)
    tasks = got.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 8_000 and len(tasks) > 30 and max(r["count"] for r in tasks) < 1_000


def test_scores_of_equal_and_single_customers(spark):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate([7, 7, -3, 10 ** 12, 7, 8, 9, 9, 9, 50])], "id int, v long")
    got = {r.id: r.score for r in cd.scored(rows, {"score": F.col("v")}, chunk_width=4).collect()}
    values = dict(map(tuple, rows.collect()))
    assert got == {i: 1 + 5 * sum(w < v for w in values.values()) // 10 for i, v in values.items()}
    assert [r.score for r in cd.scored(rows.limit(1), {"score": F.col("v")}).collect()] == [1]
    assert cd.scored(rows.limit(0), {"score": F.col("v")}).count() == 0
