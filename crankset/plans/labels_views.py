"""Row-level labelling, contact cleaning and stored views.

Everything here is a projection (plus, for the views, joins against small
catalogue tables), so each query is a single scan without a shuffle apart
from the orders-to-shoppers join of the open-orders view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crankset.functions.columns import (trim_space, bands, coalesce_fallback, code_to_label, digits_only,
                                        full_name, title_case_words)
from crankset.sources.tables import Tables

ORDER_STATUS_LABELS = {1: "Pending", 2: "Processing", 3: "Rejected", 4: "Completed"}


def shipping_speed_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending / Fast (<= 2 days, negative included) / Normal (3-5) / Delayed."""
    orders = Tables(spark, data_dir).shop_orders
    days = F.datediff("shipped_date", "order_date")
    speed = bands(days, [(F.col("shipped_date").isNull(), "Pending"),
                         (days <= 2, "Fast"),
                         (days.between(3, 5), "Normal")], "Delayed")
    return orders.select("order_id", "order_date", "shipped_date", speed.alias("shipping_speed"))


SHIPPING_SPEED_BANDS_SQL = """
SELECT order_id, order_date, shipped_date,
  CASE WHEN shipped_date IS NULL THEN 'Pending'
       WHEN date_diff('day', order_date, shipped_date) <= 2 THEN 'Fast'
       WHEN date_diff('day', order_date, shipped_date) BETWEEN 3 AND 5 THEN 'Normal'
       ELSE 'Delayed' END AS shipping_speed
FROM shop_orders
"""


def stock_status_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out of Stock / Low Stock / Sufficient / Well Stocked (the catch-all)."""
    stocks = Tables(spark, data_dir).stocks
    qty = F.col("quantity")
    status = bands(qty, [(qty == 0, "Out of Stock"), (qty.between(1, 10), "Low Stock"),
                         (qty.between(11, 50), "Sufficient")], "Well Stocked")
    return (stocks.select("store_id", "product_id", "quantity", status.alias("stock_status"))
            .orderBy("store_id", "quantity", "product_id"))


STOCK_STATUS_BANDS_SQL = """
SELECT store_id, product_id, quantity,
  CASE WHEN quantity = 0 THEN 'Out of Stock' WHEN quantity BETWEEN 1 AND 10 THEN 'Low Stock'
       WHEN quantity BETWEEN 11 AND 50 THEN 'Sufficient' ELSE 'Well Stocked' END AS stock_status
FROM stocks ORDER BY store_id, quantity
"""


def contact_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone, else email, else 'No Contact Info'."""
    shoppers = Tables(spark, data_dir).shoppers
    return (shoppers.select("customer_id", full_name().alias("full_name"), "phone", "email",
                            coalesce_fallback(["phone", "email"], "No Contact Info")
                            .alias("contact"), "last_name", "first_name")
            .orderBy("last_name", "first_name", "customer_id")
            .drop("last_name", "first_name"))


CONTACT_FALLBACK_SQL = """
SELECT customer_id, first_name || ' ' || last_name AS full_name, phone, email,
       COALESCE(phone, email, 'No Contact Info') AS contact
FROM shoppers ORDER BY last_name, first_name
"""


def clean_contacts(df: DataFrame) -> DataFrame:
    """Trim names; title-case city; upper-case state; lower-case email; phone digits.

    Idempotent: cleaning a cleaned row changes nothing.
    """
    return df.select(
        "customer_id",
        trim_space("first_name").alias("first_name"),
        trim_space("last_name").alias("last_name"),
        title_case_words(trim_space("city")).alias("city"),
        F.upper(trim_space("state")).alias("state"),
        F.lower(trim_space("email")).alias("email"),
        digits_only(F.col("phone")).alias("phone_digits"))


def normalize_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_contacts(Tables(spark, data_dir).shoppers)


OPEN_ORDERS_VIEW_NAME = "open_orders"


def define_open_orders_view(spark: SparkSession, data_dir: str,
                            name: str = OPEN_ORDERS_VIEW_NAME) -> str:
    """Register the support view of pending and processing orders; returns its name."""
    t = Tables(spark, data_dir)
    open_orders = t.shop_orders.where(F.col("order_status").isin(1, 2))
    view = (open_orders.join(t.shoppers, "customer_id")
            .select("order_id", full_name().alias("full_name"), "phone", "email", "order_date",
                    code_to_label(F.col("order_status"), ORDER_STATUS_LABELS)
                    .alias("status_label")))
    view.createOrReplaceTempView(name)
    return name


def open_orders_view(spark: SparkSession, data_dir: str) -> DataFrame:
    name = define_open_orders_view(spark, data_dir)
    return spark.table(name)


OPEN_ORDERS_VIEW_SQL = """
SELECT o.order_id, c.first_name || ' ' || c.last_name AS full_name, c.phone, c.email,
       o.order_date, CASE o.order_status WHEN 1 THEN 'Pending' ELSE 'Processing' END AS status_label
FROM shop_orders o JOIN shoppers c ON o.customer_id = c.customer_id
WHERE o.order_status IN (1, 2)
"""

INVENTORY_VIEW_NAME = "inventory"


def define_inventory_view(spark: SparkSession, data_dir: str,
                          name: str = INVENTORY_VIEW_NAME) -> str:
    """Register stock rows with store, product, brand and category names."""
    t = Tables(spark, data_dir)
    view = (t.stocks
            .join(t.stores.select("store_id", "store_name"), "store_id")
            .join(t.products.select("product_id", "product_name", "brand_id", "category_id"),
                  "product_id")
            .join(t.brands, "brand_id")
            .join(t.categories, "category_id")
            .select("store_id", "product_id", "store_name", "product_name", "brand_name",
                    "category_name", "quantity"))
    view.createOrReplaceTempView(name)
    return name


def inventory_view(spark: SparkSession, data_dir: str, below: int = 3) -> DataFrame:
    """Rows of the inventory view with fewer than ``below`` units."""
    name = define_inventory_view(spark, data_dir)
    return spark.table(name).where(F.col("quantity") < below)


INVENTORY_VIEW_SQL = """
SELECT s.store_id, s.product_id, st.store_name, p.product_name, b.brand_name,
       c.category_name, s.quantity
FROM stocks s JOIN stores st ON s.store_id = st.store_id
JOIN products p ON s.product_id = p.product_id
JOIN brands b ON p.brand_id = b.brand_id
JOIN categories c ON p.category_id = c.category_id
WHERE s.quantity < 3
"""
