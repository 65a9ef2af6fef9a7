"""Window analytics: ranks, running totals, period comparisons and trends.

Windows run over pre-aggregated tables (per store and day, per product and
month, ...) wherever the question allows, so the sort behind a window sees
a small table instead of line-level data.  Per-group top-n filters on
``rank`` are planned with ``WindowGroupLimit``, which keeps only the best
rows of each group before the shuffle.  Where a window would have to hold a
whole raw-data group (duplicates by name and phone), the chunked helpers of
``crankset.operators.windows`` keep each task bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crankset.functions.columns import REVENUE_TYPE, first_of_month, year_range
from crankset.operators.revenue import lines_with_orders, orders_with_totals
from crankset.operators.windows import chunked_row_number
from crankset.session import checkpoint_root
from crankset.sources.tables import Tables

LINE_REVENUE_SQL = "(l.quantity * l.list_price * (1 - l.discount))"


def customer_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with its customer's first order date and the days since.

    The first date is a grouped minimum (partial aggregation absorbs hot
    customers) joined back to the orders, not a window over each customer.
    """
    orders = Tables(spark, data_dir).shop_orders.select("order_id", "customer_id", "order_date")
    # Adaptive execution splits a hot customer only between two plain inputs, so the minima are stored first.
    checkpoint_root(spark)
    firsts = orders.groupBy("customer_id").agg(F.min("order_date").alias("first_order_date")).checkpoint()
    return (orders.join(firsts, "customer_id")
            .select("order_id", "customer_id", "first_order_date",
                    F.datediff("order_date", "first_order_date").alias("days_since_first")))


CUSTOMER_FIRST_ORDER_SQL = """
SELECT order_id, customer_id, MIN(order_date) OVER (PARTITION BY customer_id) AS first_order_date,
       CAST(date_diff('day', MIN(order_date) OVER (PARTITION BY customer_id), order_date) AS INTEGER)
         AS days_since_first
FROM shop_orders
"""


def daily_store_revenue(t: Tables) -> DataFrame:
    """Net revenue and line count per (store_id, order_date) with joined lines."""
    return (orders_with_totals(t.order_lines, t.shop_orders, "store_id", "order_date")
            .groupBy("store_id", "order_date")
            .agg(F.sum("amount").cast(REVENUE_TYPE).alias("revenue"),
                 F.sum("lines").alias("lines")))


def running_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily store revenue with a running total and a trailing seven-day sum."""
    daily = daily_store_revenue(Tables(spark, data_dir))
    by_store = Window.partitionBy("store_id")
    running = F.sum("revenue").over(by_store.orderBy("order_date")
                                    .rowsBetween(Window.unboundedPreceding, 0))
    week = F.sum("revenue").over(by_store.orderBy(F.unix_date("order_date")).rangeBetween(-6, 0))
    return daily.select("store_id", "order_date", "revenue",
                        running.cast(REVENUE_TYPE).alias("running_total"),
                        week.cast(REVENUE_TYPE).alias("moving_7d"))


RUNNING_STORE_REVENUE_SQL = f"""
WITH d AS (SELECT o.store_id, o.order_date, SUM({LINE_REVENUE_SQL}) AS revenue
           FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
           GROUP BY o.store_id, o.order_date)
SELECT store_id, order_date, CAST(revenue AS DECIMAL(38,4)) AS revenue,
  CAST(SUM(revenue) OVER (PARTITION BY store_id ORDER BY order_date
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS running_total,
  CAST(SUM(revenue) OVER (PARTITION BY store_id ORDER BY order_date
       RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS moving_7d
FROM d
"""


def top_products_per_store(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Best-selling products of each store by units, competition rank <= n."""
    t = Tables(spark, data_dir)
    units = (lines_with_orders(t.order_lines, t.shop_orders, "store_id")
             .groupBy("store_id", "product_id")
             .agg(F.sum("quantity").cast("bigint").alias("total_quantity")))
    rank = F.rank().over(Window.partitionBy("store_id").orderBy(F.desc("total_quantity")))
    return units.withColumn("sales_rank", rank).where(F.col("sales_rank") <= n)


TOP_PRODUCTS_PER_STORE_SQL = """
SELECT store_id, product_id, total_quantity, CAST(sales_rank AS INTEGER) AS sales_rank FROM (
  SELECT o.store_id, l.product_id, CAST(SUM(l.quantity) AS BIGINT) AS total_quantity,
         RANK() OVER (PARTITION BY o.store_id ORDER BY SUM(l.quantity) DESC) AS sales_rank
  FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
  GROUP BY o.store_id, l.product_id)
WHERE sales_rank <= 2
"""


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every later copy of a (first name, last name, phone) group, the first
    (lowest id) excluded; ``copy_number`` is the row's position in its group."""
    shoppers = Tables(spark, data_dir).shoppers.select(
        "customer_id", "first_name", "last_name", "phone")
    numbered = chunked_row_number(shoppers, ["first_name", "last_name", "phone"], "customer_id")
    return (numbered.where(F.col("__row") > 1)
            .select("customer_id", "first_name", "last_name", "phone",
                    F.col("__row").cast("int").alias("copy_number")))


DUPLICATE_CUSTOMERS_SQL = """
SELECT customer_id, first_name, last_name, phone, CAST(rn AS INTEGER) AS copy_number FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY first_name, last_name, phone ORDER BY customer_id) AS rn
  FROM shoppers)
WHERE rn > 1
"""


def monthly_sales_change(spark: SparkSession, data_dir: str, year: int = 2017) -> DataFrame:
    """Net sales per month of ``year`` beside the previous calendar month's."""
    t = Tables(spark, data_dir)
    orders = t.shop_orders.where(year_range("order_date", year))
    monthly = (orders_with_totals(t.order_lines, orders, "order_date")
               .groupBy(F.month("order_date").alias("month"))
               .agg(F.sum("amount").cast(REVENUE_TYPE).alias("net_sales")))
    previous = monthly.select((F.col("month") + 1).alias("month"),
                              F.col("net_sales").alias("previous_month_sales"))
    return (monthly.join(previous, "month", "left")
            .select("month", "net_sales", "previous_month_sales",
                    (F.col("net_sales") - F.col("previous_month_sales")).cast(REVENUE_TYPE)
                    .alias("difference"))
            .orderBy("month"))


MONTHLY_SALES_CHANGE_SQL = f"""
WITH m AS (SELECT CAST(month(o.order_date) AS INTEGER) AS month, SUM({LINE_REVENUE_SQL}) AS s
           FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
           WHERE year(o.order_date) = 2017 GROUP BY 1)
SELECT a.month, CAST(a.s AS DECIMAL(38,4)) AS net_sales,
       CAST(b.s AS DECIMAL(38,4)) AS previous_month_sales,
       CAST(a.s - b.s AS DECIMAL(38,4)) AS difference
FROM m a LEFT JOIN m b ON b.month = a.month - 1
"""


def top_spenders_per_month(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    t = Tables(spark, data_dir)
    spend = (orders_with_totals(t.order_lines, t.shop_orders, "customer_id", "order_date")
             .groupBy(first_of_month("order_date").alias("month"), "customer_id")
             .agg(F.sum("amount").cast(REVENUE_TYPE).alias("total_spent")))
    rank = F.rank().over(Window.partitionBy("month").orderBy(F.desc_nulls_last("total_spent")))
    return spend.withColumn("spend_rank", rank).where(F.col("spend_rank") <= n)


TOP_SPENDERS_PER_MONTH_SQL = f"""
WITH s AS (SELECT date_trunc('month', o.order_date)::DATE AS month, o.customer_id,
                  CAST(SUM({LINE_REVENUE_SQL}) AS DECIMAL(38,4)) AS total_spent
           FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id GROUP BY 1, 2)
SELECT month, customer_id, total_spent, CAST(spend_rank AS INTEGER) AS spend_rank FROM (
  SELECT *, RANK() OVER (PARTITION BY month ORDER BY total_spent DESC NULLS LAST) AS spend_rank
  FROM s)
WHERE spend_rank <= 3
"""


def top_growth_products(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Products with the highest revenue growth in the latest month over the one before."""
    t = Tables(spark, data_dir)
    monthly = (lines_with_orders(t.order_lines, t.shop_orders, "order_date")
               .groupBy("product_id", first_of_month("order_date").alias("month"))
               .agg(F.sum("amount").alias("revenue"))
               .where(F.col("revenue").isNotNull()))
    latest = monthly.select(F.max("month")).scalar()
    current = monthly.where(F.col("month") == latest).select("product_id", "revenue")
    before = monthly.where(F.col("month") == F.add_months(latest, -1)).select(
        "product_id", F.col("revenue").alias("previous_revenue"))
    growth = F.try_divide((F.col("revenue") - F.col("previous_revenue")).cast("double"),
                          F.col("previous_revenue").cast("double"))
    scored = (current.join(before, "product_id")
              .where(F.col("previous_revenue") != 0)
              .select("product_id", F.col("revenue").cast(REVENUE_TYPE).alias("revenue"),
                      F.col("previous_revenue").cast(REVENUE_TYPE).alias("previous_revenue"),
                      growth.alias("growth")))
    return (scored.withColumn("growth_rank", F.rank().over(Window.orderBy(F.desc("growth"))))
            .where(F.col("growth_rank") <= n))


TOP_GROWTH_PRODUCTS_SQL = f"""
WITH m AS (SELECT l.product_id, date_trunc('month', o.order_date) AS month,
                  SUM({LINE_REVENUE_SQL}) AS revenue
           FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id GROUP BY 1, 2
           HAVING SUM({LINE_REVENUE_SQL}) IS NOT NULL),
     latest AS (SELECT MAX(month) AS mx FROM m),
     g AS (SELECT c.product_id, c.revenue, p.revenue AS previous_revenue,
                  CAST(c.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) AS growth
           FROM m c JOIN m p ON c.product_id = p.product_id, latest
           WHERE c.month = latest.mx AND p.month = latest.mx - INTERVAL 1 MONTH
             AND p.revenue <> 0)
SELECT product_id, CAST(revenue AS DECIMAL(38,4)) AS revenue,
       CAST(previous_revenue AS DECIMAL(38,4)) AS previous_revenue, growth,
       CAST(growth_rank AS INTEGER) AS growth_rank
FROM (SELECT *, RANK() OVER (ORDER BY growth DESC) AS growth_rank FROM g)
WHERE growth_rank <= 3
"""


def top_trend_products(spark: SparkSession, data_dir: str, days: int = 90, n: int = 3
                       ) -> DataFrame:
    """Products with the steepest positive least-squares daily revenue trend
    over the last ``days`` days of the data.

    The window's end date is read first, so the date range reaches the
    orders scan as a literal filter.
    """
    t = Tables(spark, data_dir)
    end = t.shop_orders.agg(F.max("order_date")).first()[0]
    if end is None:
        return spark.createDataFrame([], "product_id int, slope double, days int, trend_rank int")
    start = F.date_sub(F.lit(end), days - 1)
    orders = t.shop_orders.where((F.col("order_date") >= start) &
                                 (F.col("order_date") <= F.lit(end)))
    daily = (lines_with_orders(t.order_lines, orders, "order_date")
             .groupBy("product_id", "order_date")
             .agg(F.sum("amount").cast("double").alias("revenue"))
             .where(F.col("revenue").isNotNull()))
    day_no = F.unix_date("order_date").cast("double")
    fits = (daily.groupBy("product_id")
            .agg(F.regr_slope("revenue", day_no).alias("slope"),
                 F.count(F.lit(1)).cast("int").alias("days"))
            .where((F.col("days") >= 2) & (F.col("slope") > 0)))
    return (fits.withColumn("trend_rank", F.rank().over(Window.orderBy(F.desc("slope"))))
            .where(F.col("trend_rank") <= n))


TOP_TREND_PRODUCTS_SQL = f"""
WITH e AS (SELECT MAX(order_date) AS d FROM shop_orders),
d AS (SELECT l.product_id, o.order_date, CAST(SUM({LINE_REVENUE_SQL}) AS DOUBLE) AS revenue
      FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id, e
      WHERE o.order_date > e.d - INTERVAL 90 DAY AND o.order_date <= e.d
      GROUP BY 1, 2 HAVING SUM({LINE_REVENUE_SQL}) IS NOT NULL),
f AS (SELECT product_id,
             REGR_SLOPE(revenue, CAST(date_diff('day', DATE '1970-01-01', order_date) AS DOUBLE))
               AS slope, CAST(COUNT(*) AS INTEGER) AS days
      FROM d GROUP BY product_id HAVING COUNT(*) >= 2)
SELECT product_id, slope, days, CAST(trend_rank AS INTEGER) AS trend_rank FROM (
  SELECT *, RANK() OVER (ORDER BY slope DESC) AS trend_rank FROM f WHERE slope > 0)
WHERE trend_rank <= 3
"""


def revenue_outlier_days(spark: SparkSession, data_dir: str, days: int = 7,
                         ratio: float = 2.0) -> DataFrame:
    """Days whose revenue is more than ``ratio`` x away from the mean of the
    preceding ``days`` days.  The window runs over one row per day."""
    t = Tables(spark, data_dir)
    daily = (orders_with_totals(t.order_lines, t.shop_orders, "order_date")
             .groupBy("order_date").agg(F.sum("amount").cast(REVENUE_TYPE).alias("revenue")))
    trailing = F.avg(F.col("revenue").cast("double")).over(
        Window.orderBy(F.unix_date("order_date")).rangeBetween(-days, -1))
    rev = F.col("revenue").cast("double")
    return (daily.withColumn("moving_avg", trailing)
            .where(F.abs(rev - F.col("moving_avg")) > ratio * F.col("moving_avg"))
            .select("order_date", "revenue", "moving_avg",
                    F.try_divide(rev - F.col("moving_avg"), F.col("moving_avg"))
                    .alias("deviation")))


REVENUE_OUTLIER_DAYS_SQL = f"""
WITH d AS (SELECT o.order_date, CAST(SUM({LINE_REVENUE_SQL}) AS DECIMAL(38,4)) AS revenue
           FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id GROUP BY 1),
w AS (SELECT order_date, revenue,
             AVG(CAST(revenue AS DOUBLE)) OVER (ORDER BY order_date
               RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS moving_avg
      FROM d)
SELECT order_date, revenue, moving_avg,
       (CAST(revenue AS DOUBLE) - moving_avg) / moving_avg AS deviation
FROM w WHERE ABS(CAST(revenue AS DOUBLE) - moving_avg) > 2 * moving_avg
"""
