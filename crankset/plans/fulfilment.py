"""How many orders wait to be shipped, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crankset.functions.columns import REVENUE_TYPE
from crankset.operators.revenue import order_totals
from crankset.session import saved
from crankset.sources.tables import Tables

# Completed orders without a shipping date left the store on an unknown day.
WAITED = """(order_status in (1, 2) or order_status = 4 and shipped_date is not null)
            and (shipped_date is null or shipped_date > order_date)"""


def backlog(waiting: DataFrame, last_day: DataFrame) -> DataFrame:
    """Open and overdue orders at the end of each day, per store.

    ``waiting`` has store_id, order_date, required_date, shipped_date (null while an
    order is open) and amount; ``last_day`` is one row with one date.  Each order adds
    to the day it opens and takes from the day it ships, so an order that waits for
    months costs three rows.  Only sums per store and day are ordered.
    """
    placed = F.unix_date("order_date")
    due = F.greatest("order_date", F.date_add("required_date", 1))
    late = F.coalesce(due < F.col("shipped_date"), F.lit(True)).cast("int")
    none = F.lit(0)

    def change(day, orders, placed, amount, overdue):
        return F.struct(day.alias("day"), orders.alias("orders"), placed.alias("placed"),
                        amount.cast(REVENUE_TYPE).alias("amount"), overdue.alias("overdue"))

    changes = F.array(change(F.col("order_date"), F.lit(1), placed, F.col("amount"), none),
                      change(due, none, none, none, late),
                      change(F.col("shipped_date"), F.lit(-1), -placed, -F.col("amount"), -late))
    sums = ["orders", "placed", "amount", "overdue"]
    daily = saved(waiting.select("store_id", F.inline(changes)).where("day is not null")
                  .groupBy("store_id", "day").agg(*[F.sum(c).alias(c) for c in sums]))
    days = daily.groupBy("store_id").agg(F.min("day").alias("first")).crossJoin(F.broadcast(last_day.toDF("last"))) \
        .where("first <= last").select("store_id", F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.partitionBy("store_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    level = days.join(daily, ["store_id", "day"], "left") \
        .select("store_id", "day", *[F.coalesce(F.sum(c).over(so_far), none).alias(c) for c in sums])
    age = F.try_divide(F.unix_date("day") * F.col("orders") - F.col("placed"), F.col("orders"))
    return level.select("store_id", "day", F.col("orders").alias("open_orders"), F.col("overdue").alias("overdue_orders"),
                        F.col("amount").cast(REVENUE_TYPE).alias("open_revenue"), age.alias("mean_age_days"))


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that each store had yet to ship at the end of every day: how many, how
    many past their required date, their revenue and mean age.

    Rejected orders and unknown status codes do not count.  A store's days run from
    its first order that waited to the last day with orders.
    """
    t = Tables(spark, data_dir)
    orders = t.shop_orders.where(WAITED).select("order_id", "store_id", "order_date", "required_date", "shipped_date")
    revenue = order_totals(t.order_lines.dropDuplicates(["order_id", "item_id"])).select("order_id", "amount")
    waiting = orders.join(revenue, "order_id", "left").fillna(0, ["amount"])
    return backlog(waiting, t.shop_orders.agg(F.max("order_date")))


DAILY_ORDER_BACKLOG_SQL = f"""
WITH r AS (SELECT order_id, SUM(quantity * list_price * (1 - discount)) AS amount
           FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id),
o AS (SELECT s.*, COALESCE(r.amount, 0) AS amount FROM shop_orders s LEFT JOIN r ON r.order_id = s.order_id WHERE {WAITED}),
d AS (SELECT store_id, CAST(UNNEST(generate_series(MIN(order_date), (SELECT MAX(order_date) FROM shop_orders),
                                                   INTERVAL 1 DAY)) AS DATE) AS day FROM o GROUP BY store_id)
SELECT d.store_id, d.day, COUNT(o.order_id) AS open_orders,
       COUNT(o.order_id) FILTER (WHERE o.required_date < d.day) AS overdue_orders,
       CAST(COALESCE(SUM(o.amount), 0) AS DECIMAL(38, 4)) AS open_revenue, AVG(d.day - o.order_date) AS mean_age_days
FROM d LEFT JOIN o ON o.store_id = d.store_id AND o.order_date <= d.day AND (o.shipped_date IS NULL OR o.shipped_date > d.day)
GROUP BY d.store_id, d.day
"""
