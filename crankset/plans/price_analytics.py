"""Catalogue price analytics: averages, statistics, bins, scaling and rankings.

``products`` is a catalogue table of fixed size, so its per-category windows
and one-row statistics are small; comparisons with an average are written
as exact decimal cross-multiplications (``price * n > total``) instead of
comparing with a rounded mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crankset.sources.tables import Tables


def _exact_mean(total: str, count: str):
    """sum / count in exact decimal arithmetic (Spark keeps 20 fractional digits)."""
    return F.col(total) / F.col(count).cast("decimal(20,0)")


def avg_price_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    products = Tables(spark, data_dir).products
    return (products.groupBy("category_id")
            .agg(F.sum("list_price").alias("total"), F.count("list_price").alias("n"))
            .select("category_id",
                    F.round(_exact_mean("total", "n"), 2).cast("decimal(12,2)").alias("avg_price")))


AVG_PRICE_PER_CATEGORY_SQL = """
SELECT category_id,
       CAST(ROUND(CAST(SUM(list_price) AS DECIMAL(38,10)) / COUNT(list_price), 2) AS DECIMAL(12,2))
         AS avg_price
FROM products GROUP BY category_id
"""


def pricey_categories(spark: SparkSession, data_dir: str, threshold: float = 1500) -> DataFrame:
    products = Tables(spark, data_dir).products
    return (products.groupBy("category_id")
            .agg(F.sum("list_price").alias("total"), F.count("list_price").alias("n"))
            .where(F.col("total") > F.lit(str(threshold)).cast("decimal(18,4)") * F.col("n"))
            .select("category_id", (F.col("total").cast("double") / F.col("n")).alias("avg_price")))


PRICEY_CATEGORIES_SQL = """
SELECT category_id, CAST(AVG(list_price) AS DOUBLE) AS avg_price FROM products
GROUP BY category_id HAVING AVG(list_price) > 1500
"""


def products_above_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products priced above the mean of all prices (a scalar subquery)."""
    products = Tables(spark, data_dir).products
    stats = products.agg(F.sum("list_price").alias("total"), F.count("list_price").alias("n"))
    total, n = stats.select("total").scalar(), stats.select("n").scalar()
    return (products.where(F.col("list_price") * n > total)
            .select("product_id", "product_name", "list_price"))


PRODUCTS_ABOVE_MEAN_PRICE_SQL = """
SELECT product_id, product_name, list_price FROM products
WHERE list_price > (SELECT AVG(list_price) FROM products)
"""


def products_above_category_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products above their own category's mean price, shown with that mean."""
    products = Tables(spark, data_dir).products.where(
        F.col("category_id").isNotNull() & F.col("list_price").isNotNull())
    per_category = products.groupBy("category_id").agg(
        F.sum("list_price").alias("total"), F.count("list_price").alias("n"))
    return (products.join(per_category, "category_id")
            .where(F.col("list_price") * F.col("n") > F.col("total"))
            .select("category_id", "product_name", "list_price",
                    F.round(_exact_mean("total", "n"), 2).cast("decimal(12,2)")
                    .alias("category_average")))


PRODUCTS_ABOVE_CATEGORY_AVERAGE_SQL = """
WITH avgs AS (SELECT category_id, SUM(list_price) AS total, COUNT(list_price) AS n
              FROM products WHERE category_id IS NOT NULL GROUP BY category_id)
SELECT p.category_id, p.product_name, p.list_price,
       CAST(ROUND(CAST(a.total AS DECIMAL(38,10)) / a.n, 2) AS DECIMAL(12,2)) AS category_average
FROM products p JOIN avgs a ON p.category_id = a.category_id
WHERE p.list_price * a.n > a.total
"""


def price_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, max, mean, sample deviation and exact median per category.

    The exact median holds each group's prices in memory; that is bounded
    here because the catalogue has a fixed size.
    """
    products = Tables(spark, data_dir).products
    return products.groupBy("category_id").agg(
        F.count("list_price").alias("priced"),
        F.min("list_price").alias("min_price"),
        F.max("list_price").alias("max_price"),
        (F.sum("list_price").cast("double") / F.nullif(F.count("list_price"), F.lit(0))).alias("mean_price"),
        F.stddev_samp(F.col("list_price").cast("double")).alias("stddev_price"),
        F.median(F.col("list_price").cast("double")).alias("median_price"))


PRICE_STATISTICS_SQL = """
SELECT category_id, COUNT(list_price) AS priced, MIN(list_price) AS min_price,
       MAX(list_price) AS max_price, CAST(AVG(list_price) AS DOUBLE) AS mean_price,
       STDDEV_SAMP(CAST(list_price AS DOUBLE)) AS stddev_price,
       CAST(MEDIAN(CAST(list_price AS DOUBLE)) AS DOUBLE) AS median_price
FROM products GROUP BY category_id
"""


def price_histogram(spark: SparkSession, data_dir: str, lo: float = 0, hi: float = 5000,
                    bins: int = 10) -> DataFrame:
    """Product counts per price bin; bin 0 below ``lo``, bin ``bins + 1`` at or
    above ``hi``; every bin is listed, empty ones with 0."""
    products = Tables(spark, data_dir).products
    width = (hi - lo) / bins
    counts = (products.where(F.col("list_price").isNotNull())
              .groupBy(F.width_bucket(F.col("list_price").cast("double"), F.lit(float(lo)),
                                      F.lit(float(hi)), F.lit(bins)).cast("int").alias("bin"))
              .agg(F.count(F.lit(1)).alias("products")))
    # The bin list comes from the parameters, not from the data: bins + 2 rows.
    all_bins = spark.range(0, bins + 2).select(F.col("id").cast("int").alias("bin"))
    b = F.col("bin")
    return (all_bins.join(counts, "bin", "left")
            .select("bin",
                    F.when(b == 0, None).otherwise(lo + (b - 1) * width).cast("double")
                    .alias("bin_lo"),
                    F.when(b == bins + 1, None).otherwise(lo + b * width).cast("double")
                    .alias("bin_hi"),
                    F.coalesce("products", F.lit(0)).cast("bigint").alias("products")))


PRICE_HISTOGRAM_SQL = """
WITH binned AS (
  SELECT CASE WHEN list_price < 0 THEN 0 WHEN list_price >= 5000 THEN 11
              ELSE CAST(FLOOR(list_price / 500) AS INTEGER) + 1 END AS bin
  FROM products WHERE list_price IS NOT NULL),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(0, 12))
SELECT b.bin,
       CAST(CASE WHEN b.bin = 0 THEN NULL ELSE (b.bin - 1) * 500 END AS DOUBLE) AS bin_lo,
       CAST(CASE WHEN b.bin = 11 THEN NULL ELSE b.bin * 500 END AS DOUBLE) AS bin_hi,
       COUNT(x.bin) AS products
FROM bins b LEFT JOIN binned x ON b.bin = x.bin GROUP BY b.bin
"""


def price_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scaling to 0..1 and z-scores of list prices.

    The four statistics come from one aggregate, used as scalar subqueries
    (Spark merges them into a single scan).
    """
    products = Tables(spark, data_dir).products
    price = F.col("list_price").cast("double")
    stats = products.agg(F.min(price).alias("mn"), F.max(price).alias("mx"),
                         F.avg(price).alias("mean"), F.stddev_samp(price).alias("sd"))
    mn, mx = stats.select("mn").scalar(), stats.select("mx").scalar()
    mean, sd = stats.select("mean").scalar(), stats.select("sd").scalar()
    return products.select(
        "product_id",
        F.try_divide(price - mn, F.nullif(mx - mn, F.lit(0.0))).alias("price_minmax"),
        F.try_divide(price - mean, F.nullif(sd, F.lit(0.0))).alias("price_z"))


PRICE_SCALING_SQL = """
WITH s AS (SELECT MIN(CAST(list_price AS DOUBLE)) AS mn, MAX(CAST(list_price AS DOUBLE)) AS mx,
                  AVG(CAST(list_price AS DOUBLE)) AS mean,
                  STDDEV_SAMP(CAST(list_price AS DOUBLE)) AS sd FROM products)
SELECT p.product_id,
       (CAST(p.list_price AS DOUBLE) - s.mn) / NULLIF(s.mx - s.mn, 0) AS price_minmax,
       (CAST(p.list_price AS DOUBLE) - s.mean) / NULLIF(s.sd, 0) AS price_z
FROM products p, s
"""


def second_priciest_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products at the second highest price level (dense rank 2) of each category."""
    products = Tables(spark, data_dir).products.where(
        F.col("category_id").isNotNull() & F.col("list_price").isNotNull())
    rank = F.dense_rank().over(Window.partitionBy("category_id").orderBy(F.desc("list_price")))
    return (products.select("category_id", "product_id", "product_name", "list_price",
                            rank.alias("price_rank"))
            .where(F.col("price_rank") == 2))


SECOND_PRICIEST_PER_CATEGORY_SQL = """
SELECT category_id, product_id, product_name, list_price, CAST(price_rank AS INTEGER) AS price_rank
FROM (SELECT *, DENSE_RANK() OVER (PARTITION BY category_id ORDER BY list_price DESC) AS price_rank
      FROM products WHERE category_id IS NOT NULL AND list_price IS NOT NULL)
WHERE price_rank = 2
"""


def next_lower_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product beside the next strictly lower price of its category.

    ``lead`` runs over the distinct price levels of a category, so equal
    prices share the same next level; the levels are joined back.
    """
    products = Tables(spark, data_dir).products.where(
        F.col("category_id").isNotNull() & F.col("list_price").isNotNull())
    levels = products.select("category_id", "list_price").distinct()
    following = F.lead("list_price").over(
        Window.partitionBy("category_id").orderBy(F.desc("list_price")))
    levels = levels.select("category_id", "list_price", following.alias("next_lower_price"))
    return (products.join(levels, ["category_id", "list_price"])
            .select("product_id", "category_id", "product_name", "list_price", "next_lower_price")
            .orderBy("category_id", F.desc("list_price"), "product_id"))


NEXT_LOWER_PRICE_SQL = """
SELECT p.product_id, p.category_id, p.product_name, p.list_price,
       (SELECT MAX(q.list_price) FROM products q
        WHERE q.category_id = p.category_id AND q.list_price < p.list_price) AS next_lower_price
FROM products p WHERE p.category_id IS NOT NULL AND p.list_price IS NOT NULL
ORDER BY p.category_id, p.list_price DESC
"""
