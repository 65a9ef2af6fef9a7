import pytest

from crankset.plans import sales_reports as sr
from tests.conftest import assert_same_rows, rows_of, sql_rows

CASES = [
    (sr.orders_per_customer, sr.ORDERS_PER_CUSTOMER_SQL),
    (sr.orders_per_store, sr.ORDERS_PER_STORE_SQL),
    (sr.orders_per_year, sr.ORDERS_PER_YEAR_SQL),
    (sr.frequent_customers, sr.FREQUENT_CUSTOMERS_SQL),
    (sr.repeat_customers_in_year, sr.REPEAT_CUSTOMERS_IN_YEAR_SQL),
    (sr.orders_per_city, sr.ORDERS_PER_CITY_SQL),
    (sr.orders_per_staff_name, sr.ORDERS_PER_STAFF_NAME_SQL),
    (sr.net_revenue_per_order, sr.NET_REVENUE_PER_ORDER_SQL),
    (sr.high_spending_customers, sr.HIGH_SPENDING_CUSTOMERS_SQL),
    (sr.store_years_above_revenue, sr.STORE_YEARS_ABOVE_REVENUE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, sf_dir, query, sql):
    result = query(spark, sf_dir)
    expected = sql_rows(duck, sql)
    actual = rows_of(result)
    assert len(expected) > 0
    assert_same_rows(actual, expected)


def test_high_spenders_sorted_descending(spark, sf_dir):
    spent = [r.total_spent for r in sr.high_spending_customers(spark, sf_dir).collect()]
    assert spent == sorted(spent, reverse=True)


def test_revenue_is_exact_decimal(spark, sf_dir):
    df = sr.net_revenue_per_order(spark, sf_dir)
    assert dict(df.dtypes)["net_revenue"] == "decimal(38,4)"
