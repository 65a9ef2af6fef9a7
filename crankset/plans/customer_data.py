"""Customers by value, and the removal of personal data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crankset.functions.columns import REVENUE_TYPE
from crankset.operators.cdc import TRACKED, clean_changes
from crankset.operators.mutations import write_snapshot
from crankset.operators.revenue import order_totals
from crankset.operators.windows import chunked_row_number
from crankset.session import saved
from crankset.sources.tables import Tables

SCORES = 5


def scored(rows: DataFrame, measures: dict[str, Column], chunk_width: int = 1 << 24) -> DataFrame:
    """``rows`` with a score from 1 to 5 for each of ``measures`` (whole numbers): 1
    plus the fifths of all rows whose value is strictly lower.

    Values are counted, then numbered in chunks, so no task sorts all rows.  What
    comes of it are four limits per measure, which are compared with each row.
    """
    value = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), of.cast("long").alias("value"))
                                for name, of in measures.items()]))
    counts = rows.select(value.alias("v")).groupBy("v.measure", "v.value").agg(F.count(F.lit(1)).alias("rows"))
    ranked = chunked_row_number(counts, ["measure"], "value", (), chunk_width, {"upto": F.col("rows")}) \
        .crossJoin(F.broadcast(rows.agg(F.count(F.lit(1)).alias("all"))))

    def limit(name: str, part: int) -> Column:
        reached = SCORES * (F.col("upto") - F.col("rows")) >= part * F.col("all")
        return F.min(F.when((F.col("measure") == name) & reached, F.col("value"))).alias(f"__{name}_{part}")

    limits = ranked.agg(*[limit(name, part) for name in measures for part in range(1, SCORES)])

    def score(name: str, of: Column) -> Column:
        passed = [F.coalesce(of.cast("long") >= F.col(f"__{name}_{part}"), F.lit(False)).cast("int")
                  for part in range(1, SCORES)]
        return sum(passed, F.lit(1)).cast("int").alias(name)

    return rows.crossJoin(F.broadcast(limits)).select(*rows.columns, *[score(name, of) for name, of in measures.items()])


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer with orders, scored by how recently, how often and for how
    much they bought: 5 for the best fifth, 1 for the lowest.  Equal customers have
    equal scores."""
    t = Tables(spark, data_dir)
    totals = order_totals(t.order_lines.dropDuplicates(["order_id", "item_id"])).select("order_id", "amount")
    customers = saved(t.shop_orders.join(totals, "order_id", "left").groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"), F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(REVENUE_TYPE).alias("net_revenue")))
    return scored(customers, {"recency_score": F.unix_date("last_order"), "frequency_score": F.col("orders"),
                              "monetary_score": F.col("net_revenue") * 10000})


CUSTOMER_RFM_SCORES_SQL = """
WITH t AS (SELECT order_id, SUM(quantity * list_price * (1 - discount)) AS amount
           FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id),
c AS (SELECT o.customer_id, MAX(o.order_date) AS last_order, COUNT(*) AS orders,
             CAST(COALESCE(SUM(t.amount), 0) AS DECIMAL(38, 4)) AS net_revenue
      FROM shop_orders o LEFT JOIN t ON t.order_id = o.order_id GROUP BY o.customer_id)
SELECT *, CAST(1 + 5 * (RANK() OVER (ORDER BY last_order) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY orders) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY net_revenue) - 1) // COUNT(*) OVER () AS INTEGER) AS monetary_score
FROM c
"""


def last_deletes(changes: DataFrame) -> DataFrame:
    """(customer_id, deleted): place in the feed of each customer's last delete."""
    return clean_changes(changes).where("op = 'D'").groupBy("customer_id") \
        .agg(F.max(F.struct("seq", "change_id")).alias("deleted"))


def without_erased_data(changes: DataFrame, deletes: DataFrame) -> DataFrame:
    """The change feed, row by row, without personal data up to the last delete."""
    erased = F.coalesce(F.struct("seq", "change_id") <= F.col("deleted"), F.lit(False))
    return changes.join(deletes, "customer_id", "left") \
        .withColumns({c: F.when(~erased, F.col(c)) for c in TRACKED}).select(*changes.columns)


def deleted_customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed after deleted customers' names and contacts are removed.

    The log keeps all its rows, keys, codes and times.  What a customer gave after
    the last delete stays.  Writes the cleaned feed, and the customer table without
    the customers that have been deleted; those who came back are in the feed.
    Running it on its own results changes nothing.
    """
    t = Tables(spark, data_dir)
    deletes = saved(last_deletes(t.shopper_updates))
    write_snapshot(t.shoppers.join(deletes, "customer_id", "left_anti"), "customers_after_erasure")
    return write_snapshot(without_erased_data(t.shopper_updates, deletes), "changes_after_erasure")


DELETED_CUSTOMER_ERASURE_SQL = """
WITH d AS (SELECT customer_id, MAX(ROW(seq, change_id)) AS last FROM shopper_updates
           WHERE upper(trim(op, ' ' || chr(9) || chr(10) || chr(13))) = 'D' GROUP BY customer_id),
c AS (SELECT u.*, COALESCE(ROW(u.seq, u.change_id) <= d.last, FALSE) AS gone
      FROM shopper_updates u LEFT JOIN d ON d.customer_id = u.customer_id)
SELECT change_id, customer_id, op, seq, changed_at, batch_id,
       CASE WHEN NOT gone THEN first_name END AS first_name, CASE WHEN NOT gone THEN last_name END AS last_name,
       CASE WHEN NOT gone THEN email END AS email, CASE WHEN NOT gone THEN phone END AS phone,
       CASE WHEN NOT gone THEN city END AS city, CASE WHEN NOT gone THEN state END AS state FROM c
"""
