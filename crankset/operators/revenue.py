"""Net revenue building blocks shared by the sales reports.

Most reports need revenue per order attribute (store, date, customer).  They
first sum the lines per ``order_id`` and only then join the orders: the
aggregation already hash-partitions the lines by ``order_id``, so the join
reuses that partitioning on the lines side and carries one row per order
instead of one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crankset.functions.columns import net_amount


def order_totals(order_lines: DataFrame) -> DataFrame:
    """Per ``order_id``: ``amount`` (sum of non-null line revenue, null if none),
    ``lines`` (stored lines, repeats included) and ``units`` (sum of quantity)."""
    return order_lines.groupBy("order_id").agg(
        F.sum(net_amount()).alias("amount"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"))


def orders_with_totals(order_lines: DataFrame, shop_orders: DataFrame,
                       *order_cols: str) -> DataFrame:
    """Orders that have lines, with their totals and the chosen order columns."""
    return order_totals(order_lines).join(
        shop_orders.select("order_id", *order_cols), "order_id")


def lines_with_orders(order_lines: DataFrame, shop_orders: DataFrame,
                      *order_cols: str) -> DataFrame:
    """Each line (inner-joined to its order) with its net ``amount``; for
    reports that group by a line attribute such as the product."""
    lines = order_lines.select("order_id", "product_id", "quantity",
                               net_amount().alias("amount"))
    return lines.join(shop_orders.select("order_id", *order_cols), "order_id")
