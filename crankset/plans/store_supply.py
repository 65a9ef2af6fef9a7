"""What stores need next: stock from other stores, expected sales, and purchases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crankset.operators.mutations import write_snapshot
from crankset.operators.relational import dealt_by
from crankset.plans.customer_orders import OPEN_ORDER_ALLOCATION_SQL, allocate_open_orders
from crankset.session import saved
from crankset.sources.tables import Tables


def laid_end_to_end(amounts: DataFrame, side: str) -> DataFrame:
    """(product_id, store_id, amount) as stretches of one line per product, largest
    first, then lowest store.  A product has one row per store at most."""
    order = Window.partitionBy("product_id").orderBy(F.desc("amount"), "store_id")
    upto = F.sum("amount").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return amounts.select("product_id", F.col("store_id").alias(side), upto.alias(f"{side}_end"),
                          (upto - F.col("amount")).alias(f"{side}_start"))


def transfers(needs: DataFrame, spare: DataFrame) -> DataFrame:
    """Who sends how much to whom: both are (product_id, store_id, amount).

    Needs and spare stock lie end to end on one line per product; where a need and
    a store's spare stock overlap, units move.
    """
    overlap = (F.col("from_store_start") < F.col("to_store_end")) & (F.col("to_store_start") < F.col("from_store_end"))
    units = F.least("from_store_end", "to_store_end") - F.greatest("from_store_start", "to_store_start")
    return laid_end_to_end(needs, "to_store").join(laid_end_to_end(spare, "from_store"), "product_id").where(overlap) \
        .select("product_id", "from_store", "to_store", units.cast("long").alias("units"))


def stock_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spare stock that should move to stores whose open orders are short of it.

    Open orders take their own store's stock first.  Writes the plan, and the units
    per store and product that no store can send.
    """
    lines, left = allocate_open_orders(Tables(spark, data_dir))
    needs = saved(lines.groupBy("product_id", "store_id").agg(F.sum("shortage").alias("amount")).where("amount > 0"))
    spare = left.where("quantity > 0").select("product_id", "store_id", F.col("quantity").cast("long").alias("amount"))
    plan = write_snapshot(transfers(needs, spare), "stock_transfers")
    sent = plan.groupBy("product_id", F.col("to_store").alias("store_id")).agg(F.sum("units").alias("sent"))
    missing = F.col("amount") - F.coalesce("sent", F.lit(0))
    write_snapshot(needs.join(sent, ["product_id", "store_id"], "left").where(missing > 0)
                   .select("store_id", "product_id", missing.alias("units")), "stock_needs_unfilled")
    return plan


STOCK_TRANSFER_PLAN_SQL = f"""
WITH a AS ({OPEN_ORDER_ALLOCATION_SQL}),
taken AS (SELECT store_id, product_id, SUM(allocated) AS units, SUM(shortage) AS short FROM a GROUP BY ALL),
need AS (SELECT product_id, store_id, short AS n, SUM(short) OVER w AS upto FROM taken WHERE short > 0
         WINDOW w AS (PARTITION BY product_id ORDER BY short DESC, store_id ROWS UNBOUNDED PRECEDING)),
stock_left AS (SELECT s.product_id, s.store_id, GREATEST(COALESCE(s.quantity, 0), 0) - COALESCE(t.units, 0) AS n
         FROM stocks s LEFT JOIN taken t ON t.store_id = s.store_id AND t.product_id = s.product_id),
spare AS (SELECT *, SUM(n) OVER (PARTITION BY product_id ORDER BY n DESC, store_id ROWS UNBOUNDED PRECEDING) AS upto
          FROM stock_left WHERE n > 0)
SELECT need.product_id, spare.store_id AS from_store, need.store_id AS to_store,
       CAST(LEAST(need.upto, spare.upto) - GREATEST(need.upto - need.n, spare.upto - spare.n) AS BIGINT) AS units
FROM need JOIN spare ON need.product_id = spare.product_id
WHERE need.upto - need.n < spare.upto AND spare.upto - spare.n < need.upto
"""


def lines_of(orders: DataFrame, order_lines: DataFrame, rows_per_task: int = 1_000_000) -> DataFrame:
    """The lines of ``orders`` that have a quantity, with the orders' columns; exact
    repeats count once.

    Lines are dealt by order once, for the join and for finding repeats.
    """
    lines = order_lines.where("quantity > 0").select("order_id", "item_id", "product_id", "quantity")
    return dealt_by(lines, ["order_id"], order_lines.count(), rows_per_task) \
        .join(orders, "order_id").dropDuplicates(["order_id", "item_id"])


HISTORY_WEEKS = 8
FORECAST_WEEKS = 4
YEAR = dt.timedelta(weeks=52)
# Added to each week's total of a year ago, so that the season of small tables counts less.
SEASON_UNITS = 200


def weekly_demand_forecast(spark: SparkSession, data_dir: str, cutoff: str = "2018-12-03") -> DataFrame:
    """Units that each store should sell of each category in the four weeks from
    the Monday ``cutoff`` on, next to what it sold.

    The forecast is the median of the last eight weeks, each as a share of what all
    stores sold in that week a year ago, times the same figure for the week to come.
    So it follows the season, and promotion days hardly move it.  Weeks without sales
    count as 0.  Only orders of these twelve weeks of both years are read with their
    lines.
    """
    t = Tables(spark, data_dir)
    start = dt.date.fromisoformat(cutoff)
    first, last = start - dt.timedelta(weeks=HISTORY_WEEKS), start + dt.timedelta(weeks=FORECAST_WEEKS)

    def between(begin: dt.date, end: dt.date) -> Column:
        return (F.col("order_date") >= F.lit(begin)) & (F.col("order_date") < F.lit(end))

    orders = t.shop_orders.where(between(first, last) | between(first - YEAR, last - YEAR)) \
        .select("order_id", "store_id", F.trunc("order_date", "week").alias("week"))
    sold = saved(lines_of(orders, t.order_lines)
                 .join(t.products.select("product_id", "category_id"), "product_id")
                 .groupBy("store_id", "category_id", "week").agg(F.sum("quantity").alias("units")))
    weeks = spark.range(HISTORY_WEEKS + FORECAST_WEEKS).select(F.date_add(F.lit(first), (F.col("id") * 7).cast("int")).alias("week"))
    year_ago = sold.groupBy(F.date_add("week", YEAR.days).alias("week")).agg(F.sum("units").alias("season"))
    season = weeks.join(year_ago, "week", "left") \
        .select("week", (F.coalesce("season", F.lit(0)) + SEASON_UNITS).alias("season"))
    known = t.stores.select("store_id").crossJoin(t.categories.select("category_id")).crossJoin(season) \
        .join(sold, ["store_id", "category_id", "week"], "left").fillna(0, ["units"])
    level = known.where(F.col("week") < F.lit(start)).groupBy("store_id", "category_id") \
        .agg(F.median(F.col("units") / F.col("season")).alias("level"))
    return known.where(F.col("week") >= F.lit(start)).join(level, ["store_id", "category_id"]) \
        .select("store_id", "category_id", "week", (F.col("level") * F.col("season")).alias("forecast_units"),
                F.col("units").alias("actual_units"))


WEEKLY_DEMAND_FORECAST_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines WHERE quantity > 0),
sold AS (SELECT o.store_id, p.category_id, CAST(date_trunc('week', o.order_date) AS DATE) AS week, SUM(l.quantity) AS units
         FROM l JOIN shop_orders o ON o.order_id = l.order_id JOIN products p ON p.product_id = l.product_id GROUP BY ALL),
season AS (SELECT CAST(w AS DATE) AS week, 200 + COALESCE((SELECT SUM(units) FROM sold WHERE sold.week = w - INTERVAL 364 DAY), 0) AS n
           FROM generate_series(DATE '2018-10-08', DATE '2018-12-24', INTERVAL 7 DAY) g(w)),
known AS (SELECT st.store_id, c.category_id, g.week, g.n, CAST(COALESCE(s.units, 0) AS BIGINT) AS units
          FROM stores st CROSS JOIN categories c CROSS JOIN season g
          LEFT JOIN sold s ON s.store_id = st.store_id AND s.category_id = c.category_id AND s.week = g.week),
f AS (SELECT store_id, category_id, median(units / n) AS level FROM known WHERE week < DATE '2018-12-03' GROUP BY ALL)
SELECT k.store_id, k.category_id, k.week, CAST(f.level * k.n AS DOUBLE) AS forecast_units, k.units AS actual_units
FROM known k JOIN f ON f.store_id = k.store_id AND f.category_id = k.category_id WHERE k.week >= DATE '2018-12-03'
"""

DEMAND_WEEKS = 26


def reorder_levels(lines: DataFrame, lead_weeks: int = 2, review_weeks: int = 1, safety: float = 1.65) -> DataFrame:
    """When to reorder and up to which stock, per store and product, and the units
    promised to open orders.

    ``lines`` is as from ``demand_lines``.  The reorder point covers the mean demand
    until a delivery comes, plus ``safety`` standard deviations of it; the target also
    covers the time to the next review.  Weeks without sales count as 0, and products
    without any are left out.
    """
    n = DEMAND_WEEKS
    weekly = lines.groupBy("store_id", "product_id", "weeks_ago").agg(
        F.sum(F.when(F.col("weeks_ago").isNotNull(), F.col("quantity"))).alias("units"),
        F.sum(F.when(F.col("open"), F.col("quantity"))).alias("promised"))
    demand = weekly.groupBy("store_id", "product_id").agg(
        F.sum("units").alias("units"), F.sum(F.col("units") * F.col("units")).alias("squares"),
        F.coalesce(F.sum("promised"), F.lit(0)).alias("promised")).where("units > 0")

    def covered(weeks: int) -> Column:
        spread = F.sqrt((F.col("squares") * n - F.col("units") * F.col("units")) * weeks / float(n * (n - 1)))
        return F.ceil(F.col("units") * weeks / float(n) + spread * safety)

    return demand.select("store_id", "product_id", (F.col("units") / float(n)).alias("weekly_units"), "promised",
                         covered(lead_weeks).alias("reorder_point"), covered(lead_weeks + review_weeks).alias("target"))


def demand_lines(t: Tables, until: dt.date | None, rows_per_task: int = 1_000_000) -> DataFrame:
    """Order lines by store, with ``weeks_ago`` (0 is the week up to ``until``; null
    outside of ``DEMAND_WEEKS`` weeks) and ``open``, whether they are yet to be shipped.

    Only recent and open orders are joined.
    """
    day = F.lit(until).cast("date")
    recent = (F.col("order_date") > F.date_sub(day, DEMAND_WEEKS * 7)) & (F.col("order_date") <= day)
    still_open = F.col("order_status").isin(1, 2)
    orders = t.shop_orders.where("order_status <> 3").where(recent | still_open).select(
        "order_id", "store_id", still_open.alias("open"),
        F.when(recent, F.floor(F.datediff(day, "order_date") / 7)).alias("weeks_ago"))
    return lines_of(orders, t.order_lines, rows_per_task)


def replenishment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each store should buy now: products whose free stock is at or under their
    reorder point, and the units that bring them to their target.

    Free stock is what open orders leave of it, and negative where they are short.
    Products that sold nothing for half a year, or that left the catalogue, are not
    bought.
    """
    t = Tables(spark, data_dir)
    levels = reorder_levels(demand_lines(t, t.shop_orders.agg(F.max("order_date")).first()[0]))
    key = ["store_id", "product_id"]
    stock = F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0))
    return (levels.join(t.products.select("product_id"), "product_id", "left_semi")
            .join(t.stocks.select(*key, "quantity"), key, "left").withColumn("free_stock", stock - F.col("promised"))
            .where("free_stock <= reorder_point and target > free_stock")
            .select(*key, "weekly_units", "free_stock", "reorder_point",
                    (F.col("target") - F.col("free_stock")).alias("order_units")))


REPLENISHMENT_PLAN_SQL = """
WITH l AS (SELECT o.store_id, o.order_date, o.order_status, l.product_id, l.quantity
           FROM (SELECT DISTINCT * FROM order_lines WHERE quantity > 0) l JOIN shop_orders o ON o.order_id = l.order_id),
w AS (SELECT store_id, product_id, (e.last - order_date) // 7 AS week, SUM(quantity) AS units
      FROM l, (SELECT MAX(order_date) AS last FROM shop_orders) e
      WHERE order_status <> 3 AND e.last - order_date < 182 GROUP BY ALL),
d AS (SELECT store_id, product_id, CAST(SUM(units) AS DOUBLE) AS s, CAST(SUM(units * units) AS DOUBLE) AS q FROM w GROUP BY ALL),
levels AS (SELECT store_id, product_id, s / 26 AS weekly_units,
                  CEIL(s * 2 / 26 + sqrt((q * 26 - s * s) * 2 / 650) * CAST(1.65 AS DOUBLE)) AS reorder_point,
                  CEIL(s * 3 / 26 + sqrt((q * 26 - s * s) * 3 / 650) * CAST(1.65 AS DOUBLE)) AS target FROM d),
p AS (SELECT store_id, product_id, SUM(quantity) AS units FROM l WHERE order_status IN (1, 2) GROUP BY ALL),
f AS (SELECT v.*, GREATEST(COALESCE(s.quantity, 0), 0) - COALESCE(p.units, 0) AS free_stock FROM levels v
      LEFT JOIN stocks s ON s.store_id = v.store_id AND s.product_id = v.product_id
      LEFT JOIN p ON p.store_id = v.store_id AND p.product_id = v.product_id
      WHERE v.product_id IN (SELECT product_id FROM products))
SELECT store_id, product_id, weekly_units, CAST(free_stock AS BIGINT) AS free_stock,
       CAST(reorder_point AS BIGINT) AS reorder_point, CAST(target - free_stock AS BIGINT) AS order_units
FROM f WHERE free_stock <= reorder_point AND target > free_stock
"""
