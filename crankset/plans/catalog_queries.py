"""Filtering, sorting, paging and distinct-value queries on shoppers and products.

Filters are plain column comparisons, so ``explain`` shows them as
``PushedFilters`` on the Parquet scan; projections prune the read schema.
Top-n and paging sort with ``TakeOrderedAndProject`` (per-partition top-n,
then a merge of n rows) rather than a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crankset.functions.columns import like_literal
from crankset.operators.relational import paginate, top_percent
from crankset.sources.tables import Tables


def customers_in_state_with_phone(spark: SparkSession, data_dir: str,
                                  state: str = "EK") -> DataFrame:
    """Shoppers of one state (exact text) with a phone on file."""
    t = Tables(spark, data_dir)
    return (t.shoppers.where((F.col("state") == state) & F.col("phone").isNotNull())
            .select("first_name", "last_name", "city", "phone"))


CUSTOMERS_IN_STATE_WITH_PHONE_SQL = """
SELECT first_name, last_name, city, phone FROM shoppers
WHERE state = 'EK' AND phone IS NOT NULL
"""


def products_by_year_and_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest model year first, then cheapest first (null prices first)."""
    t = Tables(spark, data_dir)
    return (t.products.select("product_id", "product_name", "model_year", "list_price")
            .orderBy(F.desc("model_year"), F.asc_nulls_first("list_price"), "product_id"))


PRODUCTS_BY_YEAR_AND_PRICE_SQL = """
SELECT product_id, product_name, model_year, list_price FROM products
ORDER BY model_year DESC, list_price ASC NULLS FIRST
"""


def dearest_products(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n most expensive products; null prices last, ties by id."""
    t = Tables(spark, data_dir)
    return (t.products.select("product_id", "product_name", "list_price")
            .orderBy(F.desc_nulls_last("list_price"), "product_id").limit(n))


DEAREST_PRODUCTS_SQL = """
SELECT product_id, product_name, list_price FROM products
ORDER BY list_price DESC NULLS LAST, product_id LIMIT 5
"""


def cheapest_percent_products(spark: SparkSession, data_dir: str, pct: float = 5) -> DataFrame:
    """The cheapest ``pct`` percent of products (row count rounded up)."""
    t = Tables(spark, data_dir)
    return top_percent(t.products, [F.asc_nulls_first("list_price"), F.asc("product_id")], pct)


CHEAPEST_PERCENT_PRODUCTS_SQL = """
SELECT * FROM products
ORDER BY list_price ASC NULLS FIRST, product_id
LIMIT (SELECT CAST(CEIL(COUNT(*) * 5 / 100.0) AS BIGINT) FROM products)
"""


def product_price_pages(spark: SparkSession, data_dir: str, pages: int = 3,
                        page_size: int = 10) -> DataFrame:
    """Pages 1..``pages`` of the price list (dearest first), with page numbers."""
    t = Tables(spark, data_dir)
    order = [F.desc_nulls_last("list_price"), F.asc("product_id")]
    first_rows = paginate(t.products.select("product_id", "product_name", "list_price"),
                          order, page=1, page_size=pages * page_size)
    # Numbering runs over at most pages * page_size rows, so one task is enough.
    position = F.row_number().over(Window.orderBy(*order))
    return first_rows.select(
        (F.floor((position - 1) / page_size) + 1).cast("int").alias("page"),
        "product_id", "product_name", "list_price")


PRODUCT_PRICE_PAGES_SQL = """
SELECT CAST(FLOOR((rn - 1) / 10) + 1 AS INTEGER) AS page, product_id, product_name, list_price
FROM (SELECT *, ROW_NUMBER() OVER (ORDER BY list_price DESC NULLS LAST, product_id) AS rn
      FROM products) WHERE rn <= 30
"""


def distinct_state_city(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return t.shoppers.select("state", "city").distinct().orderBy("state", "city")


DISTINCT_STATE_CITY_SQL = """
SELECT DISTINCT state, city FROM shoppers ORDER BY state, city
"""


def distinct_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct counts of states, cities and model years (one row)."""
    t = Tables(spark, data_dir)
    people = t.shoppers.agg(F.count_distinct("state").alias("states"),
                            F.count_distinct("city").alias("cities"))
    years = t.products.select(F.count_distinct("model_year")).scalar()
    return people.select("states", "cities", years.alias("model_years"))


DISTINCT_VALUE_COUNTS_SQL = """
SELECT (SELECT COUNT(DISTINCT state) FROM shoppers) AS states,
       (SELECT COUNT(DISTINCT city) FROM shoppers) AS cities,
       (SELECT COUNT(DISTINCT model_year) FROM products) AS model_years
"""


def products_price_band(spark: SparkSession, data_dir: str, lo: float = 500, hi: float = 1500,
                        years: tuple[int, ...] = (2018, 2019)) -> DataFrame:
    t = Tables(spark, data_dir)
    return (t.products
            .where(F.col("list_price").between(lo, hi) & F.col("model_year").isin(list(years)))
            .select("product_id", "product_name", "brand_id", "category_id", "list_price")
            .orderBy("list_price", "product_id"))


PRODUCTS_PRICE_BAND_SQL = """
SELECT product_id, product_name, brand_id, category_id, list_price FROM products
WHERE list_price BETWEEN 500 AND 1500 AND model_year IN (2018, 2019)
ORDER BY list_price
"""


def product_name_search(spark: SparkSession, data_dir: str, text: str = "Apex 1") -> DataFrame:
    """Products whose name contains ``text`` literally (wildcards escaped)."""
    t = Tables(spark, data_dir)
    return (t.products.where(like_literal(F.col("product_name"), text))
            .select("product_id", "product_name"))


PRODUCT_NAME_SEARCH_SQL = """
SELECT product_id, product_name FROM products WHERE strpos(product_name, 'Apex 1') > 0
"""


def second_highest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second largest distinct price; one row, null when there is none."""
    prices = Tables(spark, data_dir).products.select("list_price")
    top = prices.select(F.max("list_price")).scalar()
    return prices.where(F.col("list_price") < top).agg(
        F.max("list_price").alias("second_price"))


SECOND_HIGHEST_PRICE_SQL = """
SELECT MAX(list_price) AS second_price FROM products
WHERE list_price < (SELECT MAX(list_price) FROM products)
"""
