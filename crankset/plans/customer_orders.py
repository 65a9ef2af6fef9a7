"""Customers as persons, their orders as placed, and stock for open orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crankset.functions.columns import REVENUE_TYPE, trim_space
from crankset.operators.components import connected_components
from crankset.operators.mutations import write_snapshot
from crankset.operators.revenue import order_totals
from crankset.operators.windows import chunked_row_number
from crankset.plans.warehouse import scd2_history
from crankset.session import saved
from crankset.sources.tables import Tables


def _filled(column: Column) -> Column:
    return F.nullif(column, F.lit(""))


def match_customers(shoppers: DataFrame) -> DataFrame:
    """Every ``customer_id`` with the ``master_id`` of its person.

    Registrations match by email, or by name and phone.  Each is linked to the
    lowest id that shares its value, so a value that thousands share costs
    thousands of links and not their pairs; links then chain.
    """
    people = shoppers.select(
        "customer_id", _filled(F.lower(trim_space("email"))).alias("email"), trim_space("first_name").alias("first"),
        trim_space("last_name").alias("last"), _filled(trim_space("phone")).alias("phone"))
    links = None
    for keys in (["email"], ["first", "last", "phone"]):
        known = people.dropna(subset=keys)
        lowest = saved(known.groupBy(*keys).agg(F.min("customer_id").alias("b"), F.count(F.lit(1)).alias("n"))
                       .where("n > 1").drop("n"))
        found = known.join(lowest, keys).select(F.col("customer_id").alias("a"), "b")
        links = found if links is None else links.union(found)
    roots = connected_components(links).toDF("customer_id", "master_id")
    return shoppers.select("customer_id").join(roots, "customer_id", "left") \
        .select("customer_id", F.coalesce("master_id", "customer_id").alias("master_id"))


def customer_master_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person behind repeated registrations, with all their orders.

    Writes the cross-reference from customer to master id, and the orders pointed
    to the master ids.
    """
    t = Tables(spark, data_dir)
    masters = write_snapshot(match_customers(t.shoppers), "customer_masters")
    write_snapshot(t.shop_orders.join(masters, "customer_id", "left")
                   .withColumn("customer_id", F.coalesce("master_id", "customer_id"))
                   .select(*t.shop_orders.columns), "orders_by_master")

    def latest(column: Column) -> Column:
        value = _filled(column)
        return F.max(F.when(value.isNotNull(), F.struct("customer_id", value.alias("value"))))["value"]

    counts = saved(t.shop_orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders")))
    return (t.shoppers.select("customer_id", "email", "phone").join(masters, "customer_id")
            .join(counts, "customer_id", "left").groupBy("master_id")
            .agg(F.count(F.lit(1)).alias("records"), latest(F.lower(trim_space("email"))).alias("email"),
                 latest(trim_space("phone")).alias("phone"),
                 F.coalesce(F.sum("orders"), F.lit(0)).alias("orders")))


def allocate_open_orders(t: Tables) -> tuple[DataFrame, DataFrame]:
    """The lines of open orders with what they get, oldest first, and the stock left
    per store and product; both are written.

    Running demand is a prefix sum in chunks of a week, so the lines of a popular
    product do not meet in one task.
    """
    orders = t.shop_orders.where("order_status in (1, 2)").select("order_id", "store_id", "order_date")
    demand = saved(t.order_lines.dropDuplicates(["order_id", "item_id"]).where("quantity > 0")
                   .select("order_id", "item_id", "product_id", "quantity").join(orders, "order_id")
                   .withColumn("day", F.unix_date("order_date")))
    queued = chunked_row_number(demand, ["store_id", "product_id"], "day", ["order_id", "item_id"], 7,
                                {"upto": F.col("quantity")})
    stock = t.stocks.select("store_id", "product_id", F.greatest("quantity", F.lit(0)).alias("stock"))
    left = F.coalesce("stock", F.lit(0)) - (F.col("upto") - F.col("quantity"))
    allocated = F.greatest(F.lit(0), F.least("quantity", left)).cast("int")
    served = write_snapshot(
        queued.join(stock, ["store_id", "product_id"], "left").withColumn("allocated", allocated)
        .select("order_id", "item_id", "store_id", "product_id", "quantity", "allocated",
                (F.col("quantity") - F.col("allocated")).alias("shortage")), "order_allocations")
    taken = saved(served.groupBy("store_id", "product_id").agg(F.sum("allocated").alias("taken")))
    left = write_snapshot(stock.join(taken, ["store_id", "product_id"], "left").select(
        "store_id", "product_id", (F.col("stock") - F.coalesce("taken", F.lit(0))).cast("int").alias("quantity")),
        "stock_left")
    return served, left


def open_order_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store stock reserved for open orders, oldest first, and what stays short."""
    return allocate_open_orders(Tables(spark, data_dir))[0]


OPEN_ORDER_ALLOCATION_SQL = """
WITH d AS (SELECT l.*, o.store_id, o.order_date FROM (SELECT DISTINCT * FROM order_lines) l
           JOIN shop_orders o ON l.order_id = o.order_id WHERE o.order_status IN (1, 2) AND l.quantity > 0),
q AS (SELECT d.*, GREATEST(COALESCE(s.quantity, 0), 0) AS stock,
             COALESCE(SUM(d.quantity) OVER (PARTITION BY d.store_id, d.product_id
               ORDER BY d.order_date, d.order_id, d.item_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
      FROM d LEFT JOIN stocks s ON s.store_id = d.store_id AND s.product_id = d.product_id)
SELECT order_id, item_id, store_id, product_id, quantity,
       CAST(GREATEST(0, LEAST(quantity, stock - earlier)) AS INTEGER) AS allocated,
       CAST(quantity - GREATEST(0, LEAST(quantity, stock - earlier)) AS INTEGER) AS shortage FROM q
"""


def sales_fact_as_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with their revenue and with the customer as known at the end of the
    order's day (UTC), so that reports stay true after customers move.  Written as
    a fact table."""
    t = Tables(spark, data_dir)
    history = saved(scd2_history(t).select("customer_id", "version", "city", "state", "valid_from", "valid_to"))
    day_end = F.timestamp_seconds((F.unix_date("order_date") + 1) * 86400)
    placed = t.shop_orders.select("order_id", "order_date", "store_id", "customer_id", day_end.alias("at"))
    alive = (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("at"))) \
        & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("at")))
    version = placed.join(history, "customer_id").where(alive).groupBy("order_id") \
        .agg(F.max(F.struct("version", "city", "state")).alias("customer"))
    revenue = order_totals(t.order_lines.dropDuplicates(["order_id", "item_id"])).select("order_id", "amount")
    return write_snapshot(
        placed.join(version, "order_id", "left").join(revenue, "order_id", "left")
        .select("order_id", "order_date", "store_id", "customer_id",
                F.col("customer.version").alias("customer_version"), "customer.city", "customer.state",
                F.coalesce("amount", F.lit(0)).cast(REVENUE_TYPE).alias("net_revenue")), "sales_fact")
