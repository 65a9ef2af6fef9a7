"""Subquery and set-operation queries: IN, NOT IN, EXISTS, ALL, UNION,
INTERSECT, EXCEPT, common table expressions and a recursive walk.

``IN``/``EXISTS`` become left semi joins and ``NOT IN`` a left anti join on
non-null keys, so no row is multiplied and no null-aware broadcast is needed.
Set operations compare whole rows with nulls equal, as SQL does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crankset.functions.columns import year_range
from crankset.operators.hierarchy import walk_tree
from crankset.operators.relational import greater_than_all, not_in, union_all, union_distinct
from crankset.sources.tables import Tables


def orders_of_city_customers(spark: SparkSession, data_dir: str,
                             city: str = "Havendale") -> DataFrame:
    """All orders of customers living in ``city`` (``IN`` subquery as a semi join)."""
    t = Tables(spark, data_dir)
    city_people = t.shoppers.where(F.col("city") == city).select("customer_id")
    return t.shop_orders.join(city_people, "customer_id", "left_semi").select(
        *t.shop_orders.columns)


ORDERS_OF_CITY_CUSTOMERS_SQL = """
SELECT * FROM shop_orders
WHERE customer_id IN (SELECT customer_id FROM shoppers WHERE city = 'Havendale')
"""


def products_in_named_categories(spark: SparkSession, data_dir: str,
                                 names: tuple[str, ...] = ("Electric Bikes", "Road Bikes")
                                 ) -> DataFrame:
    t = Tables(spark, data_dir)
    chosen = t.categories.where(F.col("category_name").isin(list(names))).select("category_id")
    return (t.products.join(chosen, "category_id", "left_semi")
            .select("product_id", "product_name", "list_price"))


PRODUCTS_IN_NAMED_CATEGORIES_SQL = """
SELECT product_id, product_name, list_price FROM products
WHERE category_id IN (SELECT category_id FROM categories
                      WHERE category_name IN ('Electric Bikes', 'Road Bikes'))
"""


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return not_in(t.shoppers.select("customer_id", "first_name", "last_name"),
                  "customer_id", t.shop_orders, "customer_id")


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id, first_name, last_name FROM shoppers
WHERE customer_id NOT IN (SELECT customer_id FROM shop_orders WHERE customer_id IS NOT NULL)
"""


def recent_buyers_exists(spark: SparkSession, data_dir: str,
                         since: str = "2018-10-01") -> DataFrame:
    """Correlated ``EXISTS``: customers with an order on or after ``since``."""
    t = Tables(spark, data_dir)
    recent = t.shop_orders.where(F.col("order_date") >= F.lit(since).cast("date"))
    return (t.shoppers.select("customer_id", "first_name", "last_name")
            .join(recent.select("customer_id").distinct(), "customer_id", "left_semi"))


RECENT_BUYERS_EXISTS_SQL = """
SELECT c.customer_id, c.first_name, c.last_name FROM shoppers c
WHERE EXISTS (SELECT 1 FROM shop_orders o
              WHERE o.customer_id = c.customer_id AND o.order_date >= DATE '2018-10-01')
"""


def products_above_all_charged(spark: SparkSession, data_dir: str, ref: int = 417) -> DataFrame:
    """``list_price > ALL (prices charged for product ref)``."""
    t = Tables(spark, data_dir)
    charged = t.order_lines.where(F.col("product_id") == ref).select("list_price")
    return greater_than_all(t.products.select("product_id", "product_name", "list_price"),
                            "list_price", charged, "list_price")


PRODUCTS_ABOVE_ALL_CHARGED_SQL = """
SELECT product_id, product_name, list_price FROM products
WHERE list_price > ALL (SELECT list_price FROM order_lines WHERE product_id = 417)
"""


def contact_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """``UNION`` of staff and customer (first, last, email), distinct rows."""
    t = Tables(spark, data_dir)
    cols = ["first_name", "last_name", "email"]
    return union_distinct(t.staffs.select(*cols), t.shoppers.select(*cols))


CONTACT_UNION_SQL = """
SELECT first_name, last_name, email FROM staffs
UNION SELECT first_name, last_name, email FROM shoppers
"""


def people_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """``UNION ALL`` of staff and customer names, repeats kept."""
    t = Tables(spark, data_dir)
    cols = ["first_name", "last_name"]
    return union_all(t.staffs.select(*cols), t.shoppers.select(*cols))


PEOPLE_UNION_ALL_SQL = """
SELECT first_name, last_name FROM staffs
UNION ALL SELECT first_name, last_name FROM shoppers
"""


def states_with_store_and_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """``INTERSECT``: states present among both stores and shoppers."""
    t = Tables(spark, data_dir)
    return t.stores.select("state").intersect(t.shoppers.select("state").distinct())


STATES_WITH_STORE_AND_CUSTOMER_SQL = """
SELECT state FROM stores INTERSECT SELECT state FROM shoppers
"""


def stores_without_orders_in_year(spark: SparkSession, data_dir: str,
                                  year: int = 2016) -> DataFrame:
    """``EXCEPT``: stores minus the stores that took an order in ``year``."""
    t = Tables(spark, data_dir)
    active = t.shop_orders.where(year_range("order_date", year)).select("store_id")
    return t.stores.select("store_id").subtract(active.distinct())


STORES_WITHOUT_ORDERS_IN_YEAR_SQL = """
SELECT store_id FROM stores
EXCEPT SELECT store_id FROM shop_orders WHERE year(order_date) = 2016
"""


def staff_above_mean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chained CTEs: counts per staff member, their mean, then the comparison.

    The mean is a one-row aggregate used as a scalar subquery; the counts
    are compared exactly as ``count * staff > total``.
    """
    t = Tables(spark, data_dir)
    counts = (t.shop_orders.where(F.col("staff_id").isNotNull())
              .groupBy("staff_id").agg(F.count(F.lit(1)).alias("order_count")))
    stats = counts.agg(F.sum("order_count").alias("total"), F.count(F.lit(1)).alias("staff"))
    total, staff = stats.select("total").scalar(), stats.select("staff").scalar()
    return counts.where(F.col("order_count") * staff > total)


STAFF_ABOVE_MEAN_ORDERS_SQL = """
WITH counts AS (SELECT staff_id, COUNT(*) AS order_count FROM shop_orders
                WHERE staff_id IS NOT NULL GROUP BY staff_id),
     mean AS (SELECT AVG(CAST(order_count AS DECIMAL(18,6))) AS m FROM counts)
SELECT staff_id, order_count FROM counts, mean
WHERE order_count * (SELECT COUNT(*) FROM counts) > (SELECT SUM(order_count) FROM counts)
"""


def staff_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reporting tree from the top: depth and the id path of each person."""
    staffs = Tables(spark, data_dir).staffs
    return walk_tree(staffs, "staff_id", "manager_id")


STAFF_HIERARCHY_SQL = """
WITH RECURSIVE tree(staff_id, manager_id, depth, path) AS (
  SELECT staff_id, manager_id, 0, CAST(staff_id AS VARCHAR) FROM staffs WHERE manager_id IS NULL
  UNION ALL
  SELECT s.staff_id, s.manager_id, t.depth + 1, t.path || '/' || CAST(s.staff_id AS VARCHAR)
  FROM staffs s JOIN tree t ON s.manager_id = t.staff_id
  WHERE t.depth < 64)
SELECT staff_id, manager_id, CAST(depth AS INTEGER) AS depth, path FROM tree
"""
