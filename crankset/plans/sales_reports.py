"""Counting and revenue reports over orders, lines, shoppers and staff.

Each report is a declarative DataFrame plan: filters and projections reach
the Parquet scan, aggregations run partial-then-final (map-side combine), so
a hot key such as the guest account or store 1 is pre-aggregated in every
task before the shuffle.  Joins against the catalogue tables (products,
stores, staffs) are left to the planner, which broadcasts them from their
measured size; the large joins (lines to orders, orders to shoppers) shuffle
on their keys with adaptive skew splitting.

Each ``*_SQL`` constant states the same result in plain SQL over the tables
registered as views under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crankset.functions.columns import (REVENUE_TYPE, full_name,
                                        revenue_sum, round_half_up, year_range)
from crankset.operators.revenue import orders_with_totals
from crankset.sources.tables import Tables

# Line revenue in SQL, exact decimal: quantity * list_price * (1 - discount).
LINE_REVENUE_SQL = "(l.quantity * l.list_price * (1 - l.discount))"


# --- counts -----------------------------------------------------------------

def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per customer id (unknown customers included), most first."""
    t = Tables(spark, data_dir)
    return (t.shop_orders.groupBy("customer_id")
            .agg(F.count("*").alias("order_count"))
            .orderBy(F.desc("order_count"), "customer_id"))


ORDERS_PER_CUSTOMER_SQL = """
SELECT customer_id, COUNT(*) AS order_count
FROM shop_orders GROUP BY customer_id ORDER BY order_count DESC
"""


def orders_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return t.shop_orders.groupBy("store_id").agg(F.count("*").alias("total_orders"))


ORDERS_PER_STORE_SQL = """
SELECT store_id, COUNT(*) AS total_orders FROM shop_orders GROUP BY store_id
"""


def orders_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return (t.shop_orders.groupBy(F.year("order_date").alias("order_year"))
            .agg(F.count("*").alias("total_orders"))
            .orderBy("order_year"))


ORDERS_PER_YEAR_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year, COUNT(*) AS total_orders
FROM shop_orders GROUP BY 1 ORDER BY 1
"""


def frequent_customers(spark: SparkSession, data_dir: str, min_orders: int = 5) -> DataFrame:
    """Customers with strictly more than ``min_orders`` orders (a HAVING filter)."""
    t = Tables(spark, data_dir)
    return (t.shop_orders.groupBy("customer_id")
            .agg(F.count("*").alias("order_count"))
            .where(F.col("order_count") > min_orders))


FREQUENT_CUSTOMERS_SQL = """
SELECT customer_id, COUNT(*) AS order_count FROM shop_orders
GROUP BY customer_id HAVING COUNT(*) > 5
"""


def repeat_customers_in_year(spark: SparkSession, data_dir: str, year: int = 2017,
                             min_orders: int = 2) -> DataFrame:
    """Row filter before grouping, group filter after (WHERE then HAVING).

    The year test is a date range, so it is pushed into the Parquet scan.
    """
    t = Tables(spark, data_dir)
    return (t.shop_orders.where(year_range("order_date", year))
            .groupBy("customer_id")
            .agg(F.count("*").alias("order_count"))
            .where(F.col("order_count") >= min_orders)
            .select("customer_id", F.lit(year).alias("order_year"), "order_count"))


REPEAT_CUSTOMERS_IN_YEAR_SQL = """
SELECT customer_id, 2017 AS order_year, COUNT(*) AS order_count FROM shop_orders
WHERE year(order_date) = 2017 GROUP BY customer_id HAVING COUNT(*) >= 2
"""


def orders_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per customer city, cities compared exactly as stored.

    Orders are counted per customer first, so the join with the shoppers
    carries one row per customer whatever a hot customer's order count.
    """
    t = Tables(spark, data_dir)
    per_customer = t.shop_orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    shoppers = t.shoppers.select("customer_id", "city")
    return (per_customer.join(shoppers, "customer_id")
            .groupBy("city").agg(F.sum("n").alias("total_orders"))
            .orderBy(F.desc("total_orders"), "city"))


ORDERS_PER_CITY_SQL = """
SELECT c.city, COUNT(*) AS total_orders
FROM shop_orders o JOIN shoppers c ON o.customer_id = c.customer_id
GROUP BY c.city ORDER BY total_orders DESC
"""


def orders_per_staff_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per sales person's full name; namesakes are counted together."""
    t = Tables(spark, data_dir)
    staff = t.staffs.select("staff_id", full_name().alias("staff_name"))
    return (t.shop_orders.select("staff_id").join(staff, "staff_id")
            .groupBy("staff_name").agg(F.count("*").alias("order_count"))
            .orderBy(F.desc("order_count"), "staff_name"))


ORDERS_PER_STAFF_NAME_SQL = """
SELECT s.first_name || ' ' || s.last_name AS staff_name, COUNT(*) AS order_count
FROM shop_orders o JOIN staffs s ON o.staff_id = s.staff_id
GROUP BY 1 ORDER BY order_count DESC
"""


# --- revenue ----------------------------------------------------------------

def net_revenue_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue of every order id found in the lines, largest first."""
    t = Tables(spark, data_dir)
    return (t.order_lines.groupBy("order_id")
            .agg(revenue_sum().alias("net_revenue"))
            .orderBy(F.desc_nulls_last("net_revenue"), "order_id"))


NET_REVENUE_PER_ORDER_SQL = f"""
SELECT l.order_id, CAST(SUM({LINE_REVENUE_SQL}) AS DECIMAL(38,4)) AS net_revenue
FROM order_lines l GROUP BY l.order_id ORDER BY net_revenue DESC
"""


def high_spending_customers(spark: SparkSession, data_dir: str,
                            threshold: float = 10000) -> DataFrame:
    """Customers whose total net spend exceeds ``threshold``, biggest first.

    Lines are summed per order first (the lines-to-orders join then carries
    one row per order instead of one per line), orders per customer next, and
    only then are names attached to the small surviving set.
    """
    t = Tables(spark, data_dir)
    per_customer = (orders_with_totals(t.order_lines, t.shop_orders, "customer_id")
                    .groupBy("customer_id")
                    .agg(F.sum("amount").cast(REVENUE_TYPE).alias("total_spent"))
                    .where(F.col("total_spent") > F.lit(threshold)))
    names = t.shoppers.select("customer_id", full_name().alias("customer_name"))
    return (per_customer.join(names, "customer_id")
            .select("customer_id", "customer_name", "total_spent")
            .orderBy(F.desc("total_spent"), "customer_id"))


HIGH_SPENDING_CUSTOMERS_SQL = f"""
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       CAST(SUM({LINE_REVENUE_SQL}) AS DECIMAL(38,4)) AS total_spent
FROM shoppers c
JOIN shop_orders o ON o.customer_id = c.customer_id
JOIN order_lines l ON l.order_id = o.order_id
GROUP BY c.customer_id, c.first_name, c.last_name
HAVING SUM({LINE_REVENUE_SQL}) > 10000
ORDER BY total_spent DESC
"""


def store_years_above_revenue(spark: SparkSession, data_dir: str,
                              threshold: float = 1000000) -> DataFrame:
    """Store-years whose unrounded net revenue exceeds ``threshold``; rounded last."""
    t = Tables(spark, data_dir)
    joined = orders_with_totals(t.order_lines, t.shop_orders, "store_id", "order_date")
    return (joined.groupBy("store_id", F.year("order_date").alias("order_year"))
            .agg(F.sum("amount").alias("raw"))
            .where(F.col("raw") > F.lit(threshold))
            .select("store_id", "order_year",
                    round_half_up(F.col("raw"), 2).cast("decimal(38,2)").alias("total_revenue")))


STORE_YEARS_ABOVE_REVENUE_SQL = f"""
SELECT o.store_id, CAST(year(o.order_date) AS INTEGER) AS order_year,
       CAST(ROUND(SUM({LINE_REVENUE_SQL}), 2) AS DECIMAL(38,2)) AS total_revenue
FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
GROUP BY 1, 2 HAVING SUM({LINE_REVENUE_SQL}) > 1000000
"""
