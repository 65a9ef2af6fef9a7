"""How products sell: around changes of their price, and together with others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crankset.functions.columns import REVENUE_TYPE, net_amount
from crankset.sources.tables import Tables


def price_change_impact(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Units and revenue of a product in the ``days`` before and after each change
    of its charged price.

    Lines are summed per product and day first.  The windows then hold one row per
    day of a product, however often it sells.
    """
    t = Tables(spark, data_dir)
    lines = t.order_lines.dropDuplicates(["order_id", "item_id"]).select(
        "order_id", "item_id", "product_id", "quantity", "list_price", net_amount().alias("amount"))
    daily = (lines.join(t.shop_orders.select("order_id", "order_date"), "order_id")
             .groupBy("product_id", "order_date")
             .agg(F.max_by("list_price", F.struct("order_id", "item_id")).alias("new_price"),
                  F.sum("quantity").alias("units"), F.sum("amount").alias("revenue"))
             .withColumn("day", F.unix_date("order_date")))
    by_day = Window.partitionBy("product_id").orderBy("day")
    before, after = by_day.rangeBetween(-days, -1), by_day.rangeBetween(0, days - 1)

    def total(column: str, period) -> Column:
        kind = "bigint" if column == "units" else REVENUE_TYPE
        return F.coalesce(F.sum(column).over(period), F.lit(0)).cast(kind)

    return (daily.select("product_id", F.col("order_date").alias("change_date"),
                         F.lag("new_price").over(by_day).alias("old_price"), "new_price",
                         total("units", before).alias("units_before"), total("units", after).alias("units_after"),
                         total("revenue", before).alias("revenue_before"),
                         total("revenue", after).alias("revenue_after"))
            .where("old_price != new_price"))


PRICE_CHANGE_IMPACT_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
j AS (SELECT l.*, o.order_date, l.quantity * l.list_price * (1 - l.discount) AS amount
      FROM l JOIN shop_orders o ON l.order_id = o.order_id),
p AS (SELECT product_id, order_date, list_price FROM j
      QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id, order_date ORDER BY order_id DESC, item_id DESC) = 1),
c AS (SELECT product_id, order_date AS change_date, list_price AS new_price,
             LAG(list_price) OVER (PARTITION BY product_id ORDER BY order_date) AS old_price FROM p)
SELECT c.product_id, c.change_date, c.old_price, c.new_price,
  CAST(COALESCE(SUM(j.quantity) FILTER (j.order_date < c.change_date), 0) AS BIGINT) AS units_before,
  CAST(COALESCE(SUM(j.quantity) FILTER (j.order_date >= c.change_date), 0) AS BIGINT) AS units_after,
  CAST(COALESCE(SUM(j.amount) FILTER (j.order_date < c.change_date), 0) AS DECIMAL(38,4)) AS revenue_before,
  CAST(COALESCE(SUM(j.amount) FILTER (j.order_date >= c.change_date), 0) AS DECIMAL(38,4)) AS revenue_after
FROM c JOIN j ON j.product_id = c.product_id
  AND j.order_date BETWEEN c.change_date - 30 AND c.change_date + 29
WHERE c.old_price <> c.new_price GROUP BY 1, 2, 3, 4
"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products in the same order: how often, as a share of either one's
    orders, and how much more often than by chance (lift).

    Pairs are formed within an order, whose lines are few, and counted with partial
    aggregation; a product in very many orders adds one row per order and partner.
    """
    baskets = (Tables(spark, data_dir).order_lines.where("quantity > 0")
               .select("order_id", "product_id").distinct())
    pairs = (baskets.withColumnRenamed("product_id", "product_a")
             .join(baskets.withColumnRenamed("product_id", "product_b"), "order_id")
             .where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("orders"))
    total = baskets.agg(F.countDistinct("order_id").alias("all_orders"))
    together = F.col("orders_together")
    return (pairs.join(orders.toDF("product_a", "of_a"), "product_a").join(orders.toDF("product_b", "of_b"), "product_b")
            .crossJoin(total)
            .select("product_a", "product_b", "orders_together", (together / F.col("of_a")).alias("share_of_a"),
                    (together / F.col("of_b")).alias("share_of_b"),
                    (together * F.col("all_orders") / (F.col("of_a") * F.col("of_b"))).alias("lift")))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE quantity > 0),
n AS (SELECT product_id, COUNT(*) AS orders FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT p.*, orders_together / a.orders AS share_of_a, orders_together / c.orders AS share_of_b,
       orders_together * (SELECT COUNT(DISTINCT order_id) FROM b) / (a.orders * c.orders) AS lift
FROM p JOIN n a ON a.product_id = product_a JOIN n c ON c.product_id = product_b
"""
