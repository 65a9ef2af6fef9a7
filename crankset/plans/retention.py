"""Customer retention cohorts, stock cover, sales-staff performance and late
shipments.

Both start from grouped aggregates (per customer and month, per store and
product), so hot customers and products are absorbed by partial
aggregation before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crankset.functions.columns import REVENUE_TYPE, first_of_month, full_name
from crankset.operators.revenue import orders_with_totals
from crankset.sources.tables import Tables


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers grouped by the month of their first order (cohort); for each
    later month, how many of them ordered again and what share that is.

    months_since = whole calendar months between the cohort month and the
    activity month (0 is the cohort month itself, where the share is 1).
    """
    orders = Tables(spark, data_dir).shop_orders
    active = (orders.select("customer_id", first_of_month("order_date").alias("month"))
              .groupBy("customer_id", "month").agg(F.lit(1).alias("__one")).drop("__one"))
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_since = F.months_between("month", "cohort_month").cast("int")
    counts = (active.join(cohorts, "customer_id")
              .groupBy("cohort_month", months_since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


CUSTOMER_RETENTION_COHORTS_SQL = """
WITH active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
                FROM shop_orders),
cohorts AS (SELECT customer_id, MIN(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       s.cohort_size, COUNT(*) AS active_customers,
       COUNT(*) / CAST(s.cohort_size AS DOUBLE) AS retention
FROM active a JOIN cohorts c ON a.customer_id = c.customer_id
JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, months_since, s.cohort_size
"""


def stock_cover_days(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """Days of stock left per store and product at the recent sales rate.

    daily_rate = units sold by the store over the last ``days`` days of orders
    (ending at the latest order date) divided by ``days``; cover_days =
    quantity / daily_rate, null when nothing sold or the quantity is null.
    Stock rows without sales in the window are listed with rate 0.
    """
    t = Tables(spark, data_dir)
    end = t.shop_orders.agg(F.max("order_date")).first()[0]
    stocks = t.stocks.select("store_id", "product_id", "quantity")
    if end is None:
        return stocks.select("*", F.lit(0.0).alias("daily_rate"),
                             F.lit(None).cast("double").alias("cover_days"))
    start = F.date_sub(F.lit(end), days - 1)
    recent = t.shop_orders.where((F.col("order_date") >= start) &
                                 (F.col("order_date") <= F.lit(end)))
    sold = (t.order_lines.select("order_id", "product_id", "quantity")
            .withColumnRenamed("quantity", "units")
            .join(recent.select("order_id", "store_id"), "order_id")
            .groupBy("store_id", "product_id").agg(F.sum("units").alias("units")))
    rate = (F.coalesce(F.col("units"), F.lit(0)) / F.lit(float(days))).alias("daily_rate")
    joined = stocks.join(sold, ["store_id", "product_id"], "left").select(
        "store_id", "product_id", "quantity", rate)
    return joined.withColumn("cover_days", F.try_divide(F.col("quantity").cast("double"),
                                                        F.nullif("daily_rate", F.lit(0.0))))


STOCK_COVER_DAYS_SQL = """
WITH e AS (SELECT MAX(order_date) AS d FROM shop_orders),
sold AS (SELECT o.store_id, l.product_id, SUM(l.quantity) AS units
         FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id, e
         WHERE o.order_date > e.d - INTERVAL 90 DAY AND o.order_date <= e.d
         GROUP BY 1, 2)
SELECT s.store_id, s.product_id, s.quantity,
       CAST(COALESCE(d.units, 0) AS DOUBLE) / 90 AS daily_rate,
       CAST(s.quantity AS DOUBLE) / NULLIF(CAST(COALESCE(d.units, 0) AS DOUBLE) / 90, 0)
         AS cover_days
FROM stocks s LEFT JOIN sold d ON s.store_id = d.store_id AND s.product_id = d.product_id
"""


def store_staff_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, sales person and order year: orders, net revenue, average
    order value and the person's share of the store's revenue that year.

    Orders without a staff member count under a null staff_id.  Lines are
    summed per order first; the store-year totals are a second aggregate of
    the same small table, joined back.
    """
    t = Tables(spark, data_dir)
    per_order = (orders_with_totals(t.order_lines, t.shop_orders, "store_id", "staff_id",
                                    "order_date")
                 .withColumn("order_year", F.year("order_date")))
    per_staff = (per_order.groupBy("store_id", "staff_id", "order_year")
                 .agg(F.count(F.lit(1)).alias("orders"),
                      F.sum("amount").cast(REVENUE_TYPE).alias("net_revenue")))
    per_store = (per_staff.groupBy("store_id", "order_year")
                 .agg(F.sum("net_revenue").alias("store_revenue")))
    names = t.staffs.select("staff_id", full_name().alias("staff_name"))
    return (per_staff.join(per_store, ["store_id", "order_year"])
            .join(names, "staff_id", "left")
            .select("store_id", "staff_id", "staff_name", "order_year", "orders", "net_revenue",
                    (F.col("net_revenue") / F.col("orders")).cast("decimal(38,4)")
                    .alias("avg_order_value"),
                    F.try_divide(F.col("net_revenue").cast("double"),
                                 F.col("store_revenue").cast("double")).alias("revenue_share")))


STORE_STAFF_PERFORMANCE_SQL = """
WITH per_order AS (
  SELECT o.order_id, o.store_id, o.staff_id, CAST(year(o.order_date) AS INTEGER) AS order_year,
         SUM(l.quantity * l.list_price * (1 - l.discount)) AS amount
  FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
  GROUP BY o.order_id, o.store_id, o.staff_id, o.order_date),
per_staff AS (SELECT store_id, staff_id, order_year, COUNT(*) AS orders,
                     CAST(SUM(amount) AS DECIMAL(38,4)) AS net_revenue
              FROM per_order GROUP BY 1, 2, 3),
per_store AS (SELECT store_id, order_year, SUM(net_revenue) AS store_revenue
              FROM per_staff GROUP BY 1, 2)
SELECT p.store_id, p.staff_id, s.first_name || ' ' || s.last_name AS staff_name, p.order_year,
       p.orders, p.net_revenue,
       CAST(p.net_revenue / p.orders AS DECIMAL(38,4)) AS avg_order_value,
       CAST(p.net_revenue AS DOUBLE) / NULLIF(CAST(t.store_revenue AS DOUBLE), 0) AS revenue_share
FROM per_staff p JOIN per_store t ON p.store_id = t.store_id AND p.order_year = t.order_year
LEFT JOIN staffs s ON p.staff_id = s.staff_id
"""


def late_shipments_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and order month: shipped orders, those shipped after their
    required date, their share, and the mean days late of the late ones.

    One grouped aggregate of conditional counts over the orders scan.
    """
    orders = Tables(spark, data_dir).shop_orders.where(F.col("shipped_date").isNotNull())
    days_late = F.datediff("shipped_date", "required_date")
    late = F.coalesce(days_late > 0, F.lit(False))
    return (orders.groupBy("store_id", first_of_month("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("shipped"), F.count_if(late).alias("late"),
                 F.avg(F.when(late, days_late)).alias("mean_days_late"))
            .withColumn("late_share", F.col("late") / F.col("shipped")))


LATE_SHIPMENTS_BY_STORE_SQL = """
SELECT store_id, CAST(date_trunc('month', order_date) AS DATE) AS month, COUNT(*) AS shipped,
       COUNT(*) FILTER (WHERE shipped_date > required_date) AS late,
       AVG(CASE WHEN shipped_date > required_date
                THEN date_diff('day', required_date, shipped_date) END) AS mean_days_late,
       COUNT(*) FILTER (WHERE shipped_date > required_date) / CAST(COUNT(*) AS DOUBLE) AS late_share
FROM shop_orders WHERE shipped_date IS NOT NULL GROUP BY 1, 2
"""
