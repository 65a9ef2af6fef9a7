"""Table changes, constraint checks and data-quality reports.

Changes (update, delete, merge, cascade) write a new snapshot folder and
return it read back.  Checks return the offending rows or per-rule counts;
they are joins and aggregations over the whole tables, never driver loops.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crankset.operators.constraints import Rule, RuleBook, check_rules, unique_violations
from crankset.operators.mutations import (cascade_delete, delete_rows, merge_rows,
                                          update_rows, write_snapshot)
from crankset.session import new_work_dir
from crankset.sources.tables import Tables


def reprice_products_update(spark: SparkSession, data_dir: str, category: int = 5,
                            factor: str = "1.10") -> DataFrame:
    """Raise one category's prices by ``factor``, rounded half up to cents."""
    products = Tables(spark, data_dir).products
    new_price = F.round(F.col("list_price") * F.lit(factor).cast("decimal(6,4)"), 2)
    changed = update_rows(products, F.col("category_id") == category,
                          {"list_price": new_price.cast("decimal(10,2)")})
    return write_snapshot(changed, "products")


REPRICE_PRODUCTS_UPDATE_SQL = """
SELECT product_id, product_name, brand_id, category_id, model_year,
       CASE WHEN category_id = 5 THEN CAST(ROUND(list_price * 1.10, 2) AS DECIMAL(10,2))
            ELSE list_price END AS list_price
FROM products
"""


def purge_rejected_orders(spark: SparkSession, data_dir: str, status: int = 3) -> DataFrame:
    orders = Tables(spark, data_dir).shop_orders
    return write_snapshot(delete_rows(orders, F.col("order_status") == status), "shop_orders")


PURGE_REJECTED_ORDERS_SQL = """
SELECT * FROM shop_orders WHERE order_status IS DISTINCT FROM 3
"""


def stock_merge(spark: SparkSession, data_dir: str, start: str = "2018-12-01",
                end: str = "2018-12-31") -> DataFrame:
    """Merge units sold in [start, end] into store stock.

    Matched rows lose the units sold (deleted at zero); unknown pairs are
    inserted with a negative quantity (dropped if zero).
    """
    t = Tables(spark, data_dir)
    orders = t.shop_orders.where(F.col("order_date").between(F.lit(start).cast("date"),
                                                             F.lit(end).cast("date")))
    sold = (t.order_lines.select("order_id", "product_id", "quantity")
            .join(orders.select("order_id", "store_id"), "order_id")
            .groupBy("store_id", "product_id").agg(F.sum("quantity").alias("sold")))
    new_qty = F.coalesce(F.col("quantity"), F.lit(0)) - F.col("sold")
    merged = merge_rows(t.stocks, sold, ["store_id", "product_id"],
                        update={"quantity": new_qty}, insert={"quantity": -F.col("sold")},
                        delete_matched=new_qty == 0, delete_inserted=F.col("sold") == 0, source_is_unique=True)
    return write_snapshot(merged, "stocks")


STOCK_MERGE_SQL = """
WITH sold AS (SELECT o.store_id, l.product_id, SUM(l.quantity) AS sold
              FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
              WHERE o.order_date BETWEEN DATE '2018-12-01' AND DATE '2018-12-31'
              GROUP BY 1, 2),
m AS (SELECT COALESCE(s.store_id, d.store_id) AS store_id,
             COALESCE(s.product_id, d.product_id) AS product_id,
             CASE WHEN d.sold IS NULL THEN s.quantity
                  WHEN s.store_id IS NULL THEN -d.sold
                  ELSE COALESCE(s.quantity, 0) - d.sold END AS quantity,
             d.sold IS NOT NULL AS touched
      FROM stocks s FULL OUTER JOIN sold d
        ON s.store_id = d.store_id AND s.product_id = d.product_id)
SELECT store_id, product_id, CAST(quantity AS INTEGER) AS quantity FROM m
WHERE NOT (touched AND quantity = 0)
"""


def cascade_customer_delete(spark: SparkSession, data_dir: str, state: str = "PY") -> DataFrame:
    """Delete one state's customers and, by cascade, their orders and lines.

    The three new snapshots are written; the result reports the row counts
    before, deleted and after for each table.
    """
    t = Tables(spark, data_dir)
    doomed = t.shoppers.where(F.col("state") == state)
    new_people, (new_orders, new_lines), (gone_orders, gone_lines) = cascade_delete(
        t.shoppers, doomed, "customer_id",
        [(t.shop_orders, "customer_id", "order_id"), (t.order_lines, "order_id", None)])
    written = {"shoppers": write_snapshot(new_people, "shoppers"),
               "shop_orders": write_snapshot(new_orders, "shop_orders"),
               "order_lines": write_snapshot(new_lines, "order_lines")}
    deleted = {"shoppers": doomed, "shop_orders": gone_orders, "order_lines": gone_lines}
    rows = []
    for name in ("shoppers", "shop_orders", "order_lines"):
        before = t.__getattr__(name).select(F.count(F.lit(1))).scalar()
        gone = deleted[name].select(F.count(F.lit(1))).scalar()
        after = written[name].select(F.count(F.lit(1))).scalar()
        rows.append(F.struct(F.lit(name).alias("table_name"), before.alias("rows_before"),
                             gone.alias("rows_deleted"), after.alias("rows_after")))
    return spark.range(1).select(F.inline(F.array(*rows)))


CASCADE_CUSTOMER_DELETE_SQL = """
WITH dc AS (SELECT customer_id FROM shoppers WHERE state = 'PY'),
dor AS (SELECT order_id FROM shop_orders WHERE customer_id IN (SELECT customer_id FROM dc)),
dl AS (SELECT COUNT(*) AS n FROM order_lines WHERE order_id IN (SELECT order_id FROM dor))
SELECT 'shoppers' AS table_name, (SELECT COUNT(*) FROM shoppers) AS rows_before,
       (SELECT COUNT(*) FROM dc) AS rows_deleted,
       (SELECT COUNT(*) FROM shoppers) - (SELECT COUNT(*) FROM dc) AS rows_after
UNION ALL
SELECT 'shop_orders', (SELECT COUNT(*) FROM shop_orders), (SELECT COUNT(*) FROM dor),
       (SELECT COUNT(*) FROM shop_orders) - (SELECT COUNT(*) FROM dor)
UNION ALL
SELECT 'order_lines', (SELECT COUNT(*) FROM order_lines), (SELECT n FROM dl),
       (SELECT COUNT(*) FROM order_lines) - (SELECT n FROM dl)
"""


def duplicate_emails_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniqueness check on a nullable column: emails on more than one row."""
    return unique_violations(Tables(spark, data_dir).shoppers, ["email"])


DUPLICATE_EMAILS_CHECK_SQL = """
SELECT email, COUNT(*) AS occurrences FROM shoppers WHERE email IS NOT NULL
GROUP BY email HAVING COUNT(*) > 1
"""


def _flagged(df: DataFrame, parent: DataFrame, key: str, flag: str) -> DataFrame:
    """``flag`` rows whose ``key`` is not among the keys of ``parent``."""
    keys = parent.select(F.col(key).alias(f"__{flag}"))
    return (df.join(keys, df[key] == keys[f"__{flag}"], "left")
            .withColumn(flag, F.col(key).isNotNull() & F.col(f"__{flag}").isNull())
            .drop(f"__{flag}"))


def orders_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing-row counts for ten named rules over orders and lines.

    One aggregate per table counts the failures of all its row rules, with left
    joins to the parent keys; one more per table finds repeats.  The four one-row
    results are put side by side and turned into one row per rule.
    """
    t = Tables(spark, data_dir)
    orders = _flagged(_flagged(t.shop_orders, t.shoppers, "customer_id", "no_customer"),
                      t.stores, "store_id", "no_store")
    o = orders.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(~F.col("order_status").isin(1, 2, 3, 4)).alias("orders_status_invalid"),
        F.count_if(F.col("no_customer")).alias("orders_customer_unknown"),
        F.count_if(F.col("no_store")).alias("orders_store_unknown"),
        F.count_if(F.col("shipped_date") < F.col("order_date")).alias("orders_shipped_early"),
        F.count_if(F.col("staff_id").isNull()).alias("orders_staff_missing"))
    repeated_keys = (t.shop_orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
                     .where(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("orders_key_repeated")))
    lines = _flagged(_flagged(t.order_lines, t.shop_orders, "order_id", "no_order"),
                     t.products, "product_id", "no_product")
    ln = lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("no_order")).alias("lines_order_unknown"),
        F.count_if(F.col("no_product")).alias("lines_product_unknown"),
        F.count_if(F.col("quantity") <= 0).alias("lines_quantity_nonpositive"))
    distinct = t.order_lines.distinct().agg(F.count(F.lit(1)).alias("distinct_lines"))
    counts = o.crossJoin(repeated_keys).crossJoin(ln).crossJoin(distinct) \
        .withColumn("lines_repeated", F.col("lines") - F.col("distinct_lines"))
    rules = {"shop_orders": ("orders_key_repeated", "orders_status_invalid", "orders_customer_unknown",
                             "orders_store_unknown", "orders_shipped_early", "orders_staff_missing"),
             "order_lines": ("lines_repeated", "lines_order_unknown", "lines_product_unknown",
                             "lines_quantity_nonpositive")}
    checked = {"shop_orders": "orders", "order_lines": "lines"}
    rows = [F.struct(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"),
                     F.col(rule).cast("bigint").alias("failed"), F.col(checked[table]).alias("checked"))
            for table, names in rules.items() for rule in names]
    return counts.select(F.inline(F.array(*rows)))


ORDERS_QUALITY_REPORT_SQL = """
WITH o AS (SELECT COUNT(*) AS n FROM shop_orders), l AS (SELECT COUNT(*) AS n FROM order_lines)
SELECT 'orders_key_repeated' AS rule, 'shop_orders' AS table_name,
  (SELECT COALESCE(SUM(c), 0) FROM (SELECT COUNT(*) c FROM shop_orders GROUP BY order_id
   HAVING COUNT(*) > 1))::BIGINT AS failed, (SELECT n FROM o) AS checked
UNION ALL SELECT 'orders_status_invalid', 'shop_orders',
  (SELECT COUNT(*) FROM shop_orders WHERE order_status NOT IN (1, 2, 3, 4)), (SELECT n FROM o)
UNION ALL SELECT 'orders_customer_unknown', 'shop_orders',
  (SELECT COUNT(*) FROM shop_orders WHERE customer_id IS NOT NULL
     AND customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)),
  (SELECT n FROM o)
UNION ALL SELECT 'orders_store_unknown', 'shop_orders',
  (SELECT COUNT(*) FROM shop_orders WHERE store_id IS NOT NULL
     AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)), (SELECT n FROM o)
UNION ALL SELECT 'orders_shipped_early', 'shop_orders',
  (SELECT COUNT(*) FROM shop_orders WHERE shipped_date < order_date), (SELECT n FROM o)
UNION ALL SELECT 'orders_staff_missing', 'shop_orders',
  (SELECT COUNT(*) FROM shop_orders WHERE staff_id IS NULL), (SELECT n FROM o)
UNION ALL SELECT 'lines_repeated', 'order_lines',
  (SELECT n FROM l) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_lines)), (SELECT n FROM l)
UNION ALL SELECT 'lines_order_unknown', 'order_lines',
  (SELECT COUNT(*) FROM order_lines WHERE order_id IS NOT NULL
     AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)),
  (SELECT n FROM l)
UNION ALL SELECT 'lines_product_unknown', 'order_lines',
  (SELECT COUNT(*) FROM order_lines WHERE product_id IS NOT NULL
     AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)),
  (SELECT n FROM l)
UNION ALL SELECT 'lines_quantity_nonpositive', 'order_lines',
  (SELECT COUNT(*) FROM order_lines WHERE quantity <= 0), (SELECT n FROM l)
"""


def order_rules(t: Tables) -> list[Rule]:
    """The ordered rules an order must pass to be appended."""
    return [
        Rule("duplicate_key", "unique", ("order_id",)),
        Rule("not_null", "not_null", ("order_id", "customer_id", "order_date", "store_id")),
        Rule("status_range", "check", predicate="order_status BETWEEN 1 AND 4"),
        Rule("customer_fk", "reference", ("customer_id",), parent=t.shoppers,
             parent_columns=("customer_id",)),
        Rule("store_fk", "reference", ("store_id",), parent=t.stores,
             parent_columns=("store_id",)),
        Rule("ship_date", "check", predicate="shipped_date IS NULL OR shipped_date >= order_date"),
    ]


def orders_insert_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a batch of orders; append accepted rows, keep rejects with a reason."""
    t = Tables(spark, data_dir)
    checked = check_rules(t.shop_orders, order_rules(t))
    folder = new_work_dir(spark, "orders_insert")
    checked.cache()
    try:
        (checked.where(F.col("reason").isNull()).drop("reason")
         .write.mode("append").parquet(f"{folder}/orders"))
        checked.where(F.col("reason").isNotNull()).write.parquet(f"{folder}/rejected")
    finally:
        checked.unpersist()
    accepted = spark.read.parquet(f"{folder}/orders").select(
        "order_id", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"))
    rejected = spark.read.parquet(f"{folder}/rejected").select(
        "order_id", F.lit(False).alias("accepted"), "reason")
    return accepted.unionByName(rejected)


ORDERS_INSERT_CHECKED_SQL = """
WITH j AS (
  SELECT o.order_id,
    CASE WHEN COUNT(*) OVER (PARTITION BY o.order_id) > 1 THEN 'duplicate_key'
         WHEN o.order_id IS NULL OR o.customer_id IS NULL OR o.order_date IS NULL
              OR o.store_id IS NULL THEN 'not_null'
         WHEN NOT (o.order_status BETWEEN 1 AND 4) THEN 'status_range'
         WHEN o.customer_id NOT IN (SELECT customer_id FROM shoppers) THEN 'customer_fk'
         WHEN o.store_id NOT IN (SELECT store_id FROM stores) THEN 'store_fk'
         WHEN o.shipped_date < o.order_date THEN 'ship_date' END AS reason
  FROM shop_orders o)
SELECT order_id, reason IS NULL AS accepted, reason FROM j
"""

# The candidate cards of the loyalty-card exercise, inserted one by one in
# this order: (card_number, customer_id, points, tier, join_date).
LOYALTY_CANDIDATES = [
    (1001, 1, 500, "Gold", "2024-01-15"),
    (1002, 2, 150, "Silver", "2024-03-22"),
    (1003, 3, 0, "Bronze", "2024-06-01"),
    (1001, 4, 100, "Gold", "2024-07-01"),
    (1004, 1, -50, "Silver", "2024-08-01"),
    (1005, 5, 200, "Diamond", "2024-09-01"),
    (1006, -7, 10, "Gold", "2024-09-02"),
    (1007, 2, 10, "Gold", None),
]
LOYALTY_TIERS = ("Bronze", "Silver", "Gold")


def check_sequential_inserts(candidates: DataFrame, order: str, key: str,
                             row_rules: list[Rule]) -> DataFrame:
    """Check inserts as if run one statement at a time in ``order``.

    A candidate breaks the key when an earlier candidate with the same key
    was accepted; the first candidate of a key that passes the row rules is
    the accepted one.  Computed with one grouped minimum per key.
    """
    checked = check_rules(candidates, row_rules).withColumnRenamed("reason", "__row_reason")
    first_ok = (checked.where(F.col("__row_reason").isNull())
                .groupBy(key).agg(F.min(order).alias("__first_ok")))
    out = checked.join(first_ok, key, "left")
    reason = (F.when(F.col("__first_ok") < F.col(order), F.lit("duplicate_key"))
              .otherwise(F.col("__row_reason")))
    return out.withColumn("reason", reason).drop("__row_reason", "__first_ok")


def run_loyalty_inserts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Check the loyalty-card inserts, store the accepted cards, then delete
    customer 1 with a cascade to their cards.

    Returns the checked attempts and the card table after the delete.
    """
    t = Tables(spark, data_dir)
    schema = ("attempt int, card_number int, customer_id bigint, points int, tier string, "
              "join_date date")
    rows = [(i + 1, c, cust, pts, tier, None if d is None else dt.date.fromisoformat(d))
            for i, (c, cust, pts, tier, d) in enumerate(LOYALTY_CANDIDATES)]
    candidates = spark.createDataFrame(rows, schema)
    rules = [
        Rule("not_null", "not_null", ("customer_id", "points", "tier", "join_date")),
        Rule("points_check", "check", predicate="points >= 0"),
        Rule("tier_check", "check",
             predicate="tier IN (" + ", ".join(f"'{x}'" for x in LOYALTY_TIERS) + ")"),
        Rule("customer_fk", "reference", ("customer_id",), parent=t.shoppers,
             parent_columns=("customer_id",)),
    ]
    checked = check_sequential_inserts(candidates, "attempt", "card_number", rules)
    cards = write_snapshot(checked.where(F.col("reason").isNull())
                           .drop("reason", "attempt"), "loyalty_cards")
    after_delete = cascade_delete(t.shoppers, t.shoppers.where(F.col("customer_id") == 1),
                                  "customer_id", [(cards, "customer_id", None)])[1][0]
    final_cards = write_snapshot(after_delete, "loyalty_cards")
    attempts = checked.select("attempt", "card_number",
                             F.col("reason").isNull().alias("accepted"), "reason")
    return attempts.orderBy("attempt"), final_cards


def loyalty_card_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of each loyalty-card insert attempt (accepted, or the rule broken)."""
    return run_loyalty_inserts(spark, data_dir)[0]


def shipping_date_rule(spark: SparkSession, data_dir: str,
                       rules_folder: str | None = None) -> DataFrame:
    """Add rule ``chk_ship_date``; it is recorded only if no order breaks it.
    Returns the breaking orders with how many days early they shipped."""
    orders = Tables(spark, data_dir).shop_orders
    book = RuleBook(spark, rules_folder or new_work_dir(spark, "order_rules"))
    broken = book.add(orders, "chk_ship_date", "shipped_date IS NULL OR shipped_date >= order_date")
    return broken.select("order_id", "order_date", "shipped_date",
                         F.datediff("order_date", "shipped_date").alias("days_early"))


SHIPPING_DATE_RULE_SQL = """
SELECT order_id, order_date, shipped_date,
       CAST(date_diff('day', shipped_date, order_date) AS INTEGER) AS days_early
FROM shop_orders WHERE shipped_date < order_date
"""


def relationship_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the key columns of five table pairs relate (1:1, 1:N, N:1, N:M).

    Per pair: rows per non-null key value on each side (two grouped counts),
    joined on the values present on both sides, then the maxima.
    """
    t = Tables(spark, data_dir)
    pairs = [("shoppers", "customer_id", "shop_orders", "customer_id"),
             ("shop_orders", "order_id", "order_lines", "order_id"),
             ("products", "product_id", "order_lines", "product_id"),
             ("products", "product_id", "stocks", "product_id"),
             ("stores", "store_id", "staffs", "store_id")]
    out = None
    for lt, lc, rt, rc in pairs:
        left = (t.__getattr__(lt).where(F.col(lc).isNotNull()).groupBy(F.col(lc).alias("k"))
                .agg(F.count(F.lit(1)).alias("ln")))
        right = (t.__getattr__(rt).where(F.col(rc).isNotNull()).groupBy(F.col(rc).alias("k"))
                 .agg(F.count(F.lit(1)).alias("rn")))
        prof = left.join(right, "k").agg(F.max("ln").alias("left_max"),
                                         F.max("rn").alias("right_max"))
        prof = prof.select(F.lit(f"{lt}.{lc}").alias("left_column"),
                           F.lit(f"{rt}.{rc}").alias("right_column"), "left_max", "right_max")
        out = prof if out is None else out.unionByName(prof)
    lm, rm = F.col("left_max"), F.col("right_max")
    kind = (F.when((lm > 1) & (rm > 1), "N:M").when(lm > 1, "N:1").when(rm > 1, "1:N")
            .otherwise("1:1"))
    return out.withColumn("kind", kind)
