"""Join queries: inner, outer, anti, self, cross and multi-way joins.

Catalogue tables (products, categories, brands, stores, staffs) have a fixed
size, so the planner broadcasts them from their file statistics and the large
side never shuffles for those joins.  Joins between two growing tables
(lines to orders, orders to shoppers) shuffle on the key; adaptive execution
splits a skewed key such as the guest account into several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crankset.functions.columns import full_name
from crankset.operators.relational import left_join_small_preserved
from crankset.sources.tables import Tables


def products_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return (t.products.select("product_name", "list_price", "category_id")
            .join(t.categories, "category_id")
            .select("product_name", "list_price", "category_name")
            .orderBy("product_name"))


PRODUCTS_WITH_CATEGORY_SQL = """
SELECT p.product_name, p.list_price, c.category_name
FROM products p JOIN categories c ON p.category_id = c.category_id
ORDER BY p.product_name
"""


def customer_order_names(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    names = t.shoppers.select("customer_id", full_name().alias("full_name"))
    return (t.shop_orders.select("order_id", "customer_id", "order_date")
            .join(names, "customer_id")
            .select("full_name", "order_id", "order_date")
            .orderBy(F.desc("order_date"), "order_id"))


CUSTOMER_ORDER_NAMES_SQL = """
SELECT c.first_name || ' ' || c.last_name AS full_name, o.order_id, o.order_date
FROM shop_orders o JOIN shoppers c ON o.customer_id = c.customer_id
ORDER BY o.order_date DESC
"""


def products_category_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return (t.products.select("product_name", "list_price", "category_id", "brand_id")
            .join(t.categories, "category_id")
            .join(t.brands, "brand_id")
            .select("product_name", "list_price", "category_name", "brand_name")
            .orderBy("brand_name", "product_name"))


PRODUCTS_CATEGORY_BRAND_SQL = """
SELECT p.product_name, p.list_price, c.category_name, b.brand_name
FROM products p JOIN categories c ON p.category_id = c.category_id
JOIN brands b ON p.brand_id = b.brand_id
ORDER BY b.brand_name, p.product_name
"""


def products_with_sales_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product with each line that sold it; unsold products padded with nulls.

    The lines stream past the broadcast products (no shuffle, so the hot
    product is no problem); unsold products come from an anti join.
    """
    t = Tables(spark, data_dir)
    lines = t.order_lines.select("product_id", "order_id", "item_id")
    return (left_join_small_preserved(t.products.select("product_id", "product_name"),
                                      lines, "product_id")
            .select("product_name", "order_id", "item_id")
            .orderBy(F.asc_nulls_first("order_id"), "item_id"))


PRODUCTS_WITH_SALES_LEFT_SQL = """
SELECT p.product_name, l.order_id, l.item_id
FROM products p LEFT JOIN order_lines l ON p.product_id = l.product_id
ORDER BY l.order_id NULLS FIRST
"""


def products_never_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products on no order line, as a left anti join (not outer join + IS NULL)."""
    t = Tables(spark, data_dir)
    return (t.products.select("product_id", "product_name")
            .join(t.order_lines.select("product_id").distinct(), "product_id", "left_anti"))


PRODUCTS_NEVER_ORDERED_SQL = """
SELECT p.product_id, p.product_name FROM products p
LEFT JOIN order_lines l ON p.product_id = l.product_id WHERE l.product_id IS NULL
"""


def stores_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every store with its orders; stores without orders padded with nulls
    (orders stream past the broadcast stores, so store 1's volume stays spread)."""
    t = Tables(spark, data_dir)
    orders = t.shop_orders.select("store_id", "order_id", "order_date")
    return (left_join_small_preserved(t.stores.select("store_id", "store_name"), orders,
                                      "store_id")
            .select("store_name", "store_id", "order_id", "order_date")
            .orderBy("store_id", "order_id"))


STORES_WITH_ORDERS_SQL = """
SELECT s.store_name, s.store_id, o.order_id, o.order_date
FROM stores s LEFT JOIN shop_orders o ON s.store_id = o.store_id
ORDER BY s.store_id
"""


def staff_with_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self join: each staff member beside their manager; roots drop out."""
    staffs = Tables(spark, data_dir).staffs
    worker = staffs.select(F.col("manager_id"), full_name().alias("staff_name"))
    boss = staffs.select(F.col("staff_id").alias("manager_id"),
                         full_name().alias("manager_name"))
    return worker.join(boss, "manager_id").select("staff_name", "manager_name")


STAFF_WITH_MANAGER_SQL = """
SELECT e.first_name || ' ' || e.last_name AS staff_name,
       m.first_name || ' ' || m.last_name AS manager_name
FROM staffs e JOIN staffs m ON e.manager_id = m.staff_id
"""


def store_brand_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cartesian product of two fixed-size catalogue tables (25 x 40 rows)."""
    t = Tables(spark, data_dir)
    return (t.stores.select("store_id", "store_name")
            .crossJoin(t.brands.select("brand_id", "brand_name")))


STORE_BRAND_PAIRS_SQL = """
SELECT s.store_id, s.store_name, b.brand_id, b.brand_name FROM stores s CROSS JOIN brands b
"""


def customer_order_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who bought what; the price is the one charged on the line.

    Join order: lines meet the (broadcast) products first, then their orders,
    and the customers last, so each shuffle carries only needed columns.
    """
    t = Tables(spark, data_dir)
    lines = (t.order_lines.select("order_id", "product_id", "list_price")
             .join(t.products.select("product_id", "product_name"), "product_id"))
    orders = t.shop_orders.select("order_id", "customer_id", "order_date")
    names = t.shoppers.select("customer_id", full_name().alias("full_name"))
    return (lines.join(orders, "order_id").join(names, "customer_id")
            .select("full_name", "order_id", "order_date", "product_name", "list_price")
            .orderBy("order_date", "full_name", "order_id"))


CUSTOMER_ORDER_PRODUCTS_SQL = """
SELECT c.first_name || ' ' || c.last_name AS full_name, o.order_id, o.order_date,
       p.product_name, l.list_price
FROM shoppers c JOIN shop_orders o ON c.customer_id = o.customer_id
JOIN order_lines l ON o.order_id = l.order_id
JOIN products p ON l.product_id = p.product_id
ORDER BY o.order_date, full_name
"""


def orders_customers_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of orders and customers for reconciliation.

    Written as (orders left join customers) plus (customers with no order):
    a left join can have a hot customer's orders split over several tasks by
    adaptive skew handling, which a full outer join cannot; the second part
    anti-joins against the distinct ordering customers (pre-aggregated).
    """
    t = Tables(spark, data_dir)
    people = t.shoppers.select(F.col("customer_id").alias("c_cust"))
    orders = t.shop_orders.select("customer_id", "order_id")
    matched = (orders.join(people, orders["customer_id"] == people["c_cust"], "left")
               .select("customer_id", "order_id",
                       F.col("c_cust").isNotNull().alias("known_customer")))
    ordering = orders.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    idle = (people.join(ordering, people["c_cust"] == ordering["customer_id"], "left_anti")
            .select(F.col("c_cust").alias("customer_id"),
                    F.lit(None).cast("bigint").alias("order_id"),
                    F.lit(True).alias("known_customer")))
    return matched.unionByName(idle)


ORDERS_CUSTOMERS_FULL_JOIN_SQL = """
SELECT COALESCE(o.customer_id, c.customer_id) AS customer_id, o.order_id,
       c.customer_id IS NOT NULL AS known_customer
FROM shop_orders o FULL OUTER JOIN shoppers c ON o.customer_id = c.customer_id
"""
