"""Subtotal reports: rollup, cube, grouping sets, pivot and unpivot.

The growing join (lines to orders, and products for the category) is first
reduced to the finest grouping the report needs (store x year, or store x
category).  The multi-level aggregation then runs over that small detail
table, so the row expansion of ``rollup``/``cube`` never touches line-level
data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crankset.functions.columns import REVENUE_TYPE
from crankset.operators.revenue import lines_with_orders, orders_with_totals
from crankset.sources.tables import Tables

LINE_REVENUE_SQL = "(l.quantity * l.list_price * (1 - l.discount))"


def _store_year_detail(t: Tables) -> DataFrame:
    return (orders_with_totals(t.order_lines, t.shop_orders, "store_id", "order_date")
            .groupBy(F.year("order_date").alias("order_year"), "store_id")
            .agg(F.sum("amount").alias("amount")))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue per (year, store), per year, and in total; ``level`` counts
    the rolled-up columns (0 detail, 1 year subtotal, 2 grand total)."""
    detail = _store_year_detail(Tables(spark, data_dir))
    return (detail.rollup("order_year", "store_id")
            .agg((F.grouping("order_year") + F.grouping("store_id")).cast("int").alias("level"),
                 F.sum("amount").cast(REVENUE_TYPE).alias("net_revenue"))
            .select("order_year", "store_id", "level", "net_revenue"))


REVENUE_ROLLUP_SQL = f"""
SELECT CAST(year(o.order_date) AS INTEGER) AS order_year, o.store_id,
       CAST(GROUPING(year(o.order_date)) + GROUPING(o.store_id) AS INTEGER) AS level,
       CAST(SUM({LINE_REVENUE_SQL}) AS DECIMAL(38,4)) AS net_revenue
FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
GROUP BY ROLLUP (year(o.order_date), o.store_id)
"""


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue for every combination of store and category subtotals.

    ``grouping`` is the bit mask of rolled-up columns (store = 2,
    category = 1), which tells a rolled-up null from a real null category.
    """
    t = Tables(spark, data_dir)
    lines = lines_with_orders(t.order_lines, t.shop_orders, "store_id").join(
        t.products.select("product_id", "category_id"), "product_id")
    detail = lines.groupBy("store_id", "category_id").agg(F.sum("amount").alias("amount"))
    return (detail.cube("store_id", "category_id")
            .agg(F.grouping_id("store_id", "category_id").cast("int").alias("grouping"),
                 F.sum("amount").cast(REVENUE_TYPE).alias("net_revenue"))
            .select("store_id", "category_id", "grouping", "net_revenue"))


REVENUE_CUBE_SQL = f"""
SELECT o.store_id, p.category_id,
       CAST(GROUPING(o.store_id, p.category_id) AS INTEGER) AS grouping,
       CAST(SUM({LINE_REVENUE_SQL}) AS DECIMAL(38,4)) AS net_revenue
FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
JOIN products p ON l.product_id = p.product_id
GROUP BY CUBE (o.store_id, p.category_id)
"""


def revenue_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, per year and overall totals only (no store x year rows)."""
    detail = _store_year_detail(Tables(spark, data_dir))
    set_name = (F.when(F.grouping_id("store_id", "order_year") == 1, "store")
                .when(F.grouping_id("store_id", "order_year") == 2, "year")
                .otherwise("total"))
    return (detail.groupingSets([["store_id"], ["order_year"], []], "store_id", "order_year")
            .agg(set_name.alias("set_name"),
                 F.sum("amount").cast(REVENUE_TYPE).alias("net_revenue"))
            .select("set_name", "store_id", "order_year", "net_revenue"))


REVENUE_GROUPING_SETS_SQL = f"""
SELECT CASE GROUPING(o.store_id, year(o.order_date)) WHEN 1 THEN 'store'
            WHEN 2 THEN 'year' ELSE 'total' END AS set_name,
       o.store_id, CAST(year(o.order_date) AS INTEGER) AS order_year,
       CAST(SUM({LINE_REVENUE_SQL}) AS DECIMAL(38,4)) AS net_revenue
FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
GROUP BY GROUPING SETS ((o.store_id), (year(o.order_date)), ())
"""


def yearly_revenue_pivot(spark: SparkSession, data_dir: str,
                         years: tuple[int, ...] = (2016, 2017, 2018)) -> DataFrame:
    """One row per store, one revenue column per year.

    The pivot values are given, which spares Spark a job to find them.
    """
    t = Tables(spark, data_dir)
    per_order = (orders_with_totals(t.order_lines, t.shop_orders, "store_id", "order_date")
                 .withColumn("order_year", F.year("order_date")))
    pivoted = (per_order.groupBy("store_id")
               .pivot("order_year", list(years))
               .agg(F.sum("amount").cast(REVENUE_TYPE)))
    return pivoted.select("store_id", *[F.col(str(y)).alias(f"y{y}") for y in years])


YEARLY_REVENUE_PIVOT_SQL = f"""
SELECT o.store_id,
  CAST(SUM(CASE WHEN year(o.order_date) = 2016 THEN {LINE_REVENUE_SQL} END) AS DECIMAL(38,4)) AS y2016,
  CAST(SUM(CASE WHEN year(o.order_date) = 2017 THEN {LINE_REVENUE_SQL} END) AS DECIMAL(38,4)) AS y2017,
  CAST(SUM(CASE WHEN year(o.order_date) = 2018 THEN {LINE_REVENUE_SQL} END) AS DECIMAL(38,4)) AS y2018
FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
GROUP BY o.store_id
"""


def store_contacts_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone, email and street columns turned into (kind, value) rows; nulls dropped."""
    stores = Tables(spark, data_dir).stores
    return (stores.unpivot(["store_id"], ["phone", "email", "street"],
                           "contact_kind", "contact_value")
            .where(F.col("contact_value").isNotNull()))


STORE_CONTACTS_UNPIVOT_SQL = """
SELECT store_id, contact_kind, contact_value FROM stores
UNPIVOT (contact_value FOR contact_kind IN (phone, email, street))
"""
