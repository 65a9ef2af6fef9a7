import pytest
from pyspark.sql import functions as F

from crankset.operators.mutations import merge_rows
from crankset.plans import table_changes as tc
from tests.conftest import check_against_sql, duck_for

CASES = [
    (tc.reprice_products_update, tc.REPRICE_PRODUCTS_UPDATE_SQL),
    (tc.purge_rejected_orders, tc.PURGE_REJECTED_ORDERS_SQL),
    (tc.stock_merge, tc.STOCK_MERGE_SQL),
    (tc.cascade_customer_delete, tc.CASCADE_CUSTOMER_DELETE_SQL),
    (tc.duplicate_emails_check, tc.DUPLICATE_EMAILS_CHECK_SQL),
    (tc.orders_quality_report, tc.ORDERS_QUALITY_REPORT_SQL),
    (tc.orders_insert_checked, tc.ORDERS_INSERT_CHECKED_SQL),
    (tc.shipping_date_rule, tc.SHIPPING_DATE_RULE_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql(spark, duck, sf_dir, query, sql):
    check_against_sql(spark, duck, sf_dir, query, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    check_against_sql(spark, duck_for(odd_dir), odd_dir, query, sql, allow_empty=True)


def test_loyalty_cards_follow_the_rules(spark, sf_dir):
    attempts, cards = tc.run_loyalty_inserts(spark, sf_dir)
    got = [(r.attempt, r.accepted, r.reason) for r in attempts.collect()]
    assert got == [(1, True, None), (2, True, None), (3, True, None),
                   (4, False, "duplicate_key"), (5, False, "points_check"),
                   (6, False, "tier_check"), (7, False, "customer_fk"), (8, False, "not_null")]
    assert sorted(r.card_number for r in cards.collect()) == [1002, 1003]


def test_shipping_rule_recorded_only_without_violations(spark, sf_dir, tmp_path):
    from crankset.operators.constraints import RuleBook
    orders = spark.read.parquet(f"{sf_dir}/shop_orders.parquet")
    book = RuleBook(spark, str(tmp_path / "rules"))
    broken = book.add(orders, "chk_ship_date", "shipped_date IS NULL OR shipped_date >= order_date")
    assert broken.count() > 0 and book.active() == []
    clean = orders.where("shipped_date IS NULL OR shipped_date >= order_date")
    assert book.add(clean, "chk_ship_date", "shipped_date IS NULL OR shipped_date >= order_date"
                    ).count() == 0
    assert [r["name"] for r in book.active()] == ["chk_ship_date"]
    checked = book.check(orders)
    assert checked.where(F.col("reason") == "chk_ship_date").count() == broken.count()


def test_merge_refuses_repeated_source_keys(spark):
    target = spark.createDataFrame([(1, 5)], "k int, v int")
    source = spark.createDataFrame([(1, 2), (1, 3)], "k int, d int")
    with pytest.raises(ValueError):
        merge_rows(target, source, ["k"], update={"v": F.col("d")}, insert={"v": F.col("d")})


def test_relationship_profile_kinds(spark, sf_dir):
    rows = {(r.left_column, r.right_column): r for r in tc.relationship_profile(spark, sf_dir).collect()}
    got = {pair: r.kind for pair, r in rows.items()}
    most = tc.Tables(spark, sf_dir).shop_orders.groupBy("customer_id").count().agg({"count": "max"}).first()[0]
    profile = rows["shoppers.customer_id", "shop_orders.customer_id"]
    assert (profile.left_max, profile.right_max) == (1, most)
    assert got[("shoppers.customer_id", "shop_orders.customer_id")] == "1:N"
    assert got[("shop_orders.order_id", "order_lines.order_id")] == "1:N"
    assert got[("products.product_id", "stocks.product_id")] == "1:N"
    assert len(got) == 5
