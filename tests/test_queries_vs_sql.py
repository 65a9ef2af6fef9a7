"""Each query against its reference SQL, on the sf0.01 tables and on the
small table set with nulls, repeated rows and repeated keys."""

import pytest

from crankset.plans import (catalog_queries as cq, join_queries as jq, labels_views as lv,
                            price_analytics as pa, product_demand as pd, rankings as rk, retention as rt,
                            revenue_cubes as rc, subqueries as sq)
from tests.conftest import check_against_sql, duck_for

CASES = [
    (pd.price_change_impact, pd.PRICE_CHANGE_IMPACT_SQL),
    (pd.products_bought_together, pd.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (cq.customers_in_state_with_phone, cq.CUSTOMERS_IN_STATE_WITH_PHONE_SQL),
    (cq.products_by_year_and_price, cq.PRODUCTS_BY_YEAR_AND_PRICE_SQL),
    (cq.dearest_products, cq.DEAREST_PRODUCTS_SQL),
    (cq.cheapest_percent_products, cq.CHEAPEST_PERCENT_PRODUCTS_SQL),
    (cq.product_price_pages, cq.PRODUCT_PRICE_PAGES_SQL),
    (cq.distinct_state_city, cq.DISTINCT_STATE_CITY_SQL),
    (cq.distinct_value_counts, cq.DISTINCT_VALUE_COUNTS_SQL),
    (cq.products_price_band, cq.PRODUCTS_PRICE_BAND_SQL),
    (cq.product_name_search, cq.PRODUCT_NAME_SEARCH_SQL),
    (cq.second_highest_price, cq.SECOND_HIGHEST_PRICE_SQL),
    (jq.products_with_category, jq.PRODUCTS_WITH_CATEGORY_SQL),
    (jq.customer_order_names, jq.CUSTOMER_ORDER_NAMES_SQL),
    (jq.products_category_brand, jq.PRODUCTS_CATEGORY_BRAND_SQL),
    (jq.products_with_sales_left, jq.PRODUCTS_WITH_SALES_LEFT_SQL),
    (jq.products_never_ordered, jq.PRODUCTS_NEVER_ORDERED_SQL),
    (jq.stores_with_orders, jq.STORES_WITH_ORDERS_SQL),
    (jq.staff_with_manager, jq.STAFF_WITH_MANAGER_SQL),
    (jq.store_brand_pairs, jq.STORE_BRAND_PAIRS_SQL),
    (jq.customer_order_products, jq.CUSTOMER_ORDER_PRODUCTS_SQL),
    (jq.orders_customers_full_join, jq.ORDERS_CUSTOMERS_FULL_JOIN_SQL),
    (rc.revenue_rollup, rc.REVENUE_ROLLUP_SQL),
    (rc.revenue_cube, rc.REVENUE_CUBE_SQL),
    (rc.revenue_grouping_sets, rc.REVENUE_GROUPING_SETS_SQL),
    (rc.yearly_revenue_pivot, rc.YEARLY_REVENUE_PIVOT_SQL),
    (rc.store_contacts_unpivot, rc.STORE_CONTACTS_UNPIVOT_SQL),
    (pa.avg_price_per_category, pa.AVG_PRICE_PER_CATEGORY_SQL),
    (pa.pricey_categories, pa.PRICEY_CATEGORIES_SQL),
    (pa.products_above_mean_price, pa.PRODUCTS_ABOVE_MEAN_PRICE_SQL),
    (pa.products_above_category_average, pa.PRODUCTS_ABOVE_CATEGORY_AVERAGE_SQL),
    (pa.price_statistics, pa.PRICE_STATISTICS_SQL),
    (pa.price_histogram, pa.PRICE_HISTOGRAM_SQL),
    (pa.price_scaling, pa.PRICE_SCALING_SQL),
    (pa.second_priciest_per_category, pa.SECOND_PRICIEST_PER_CATEGORY_SQL),
    (pa.next_lower_price, pa.NEXT_LOWER_PRICE_SQL),
]
IDS = [c[0].__name__ for c in CASES]
# Results that are legitimately empty at the default parameters on these tables.
MAY_BE_EMPTY = {"pricey_categories"}


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql(spark, duck, sf_dir, query, sql):
    check_against_sql(spark, duck, sf_dir, query, sql,
                      allow_empty=query.__name__ in MAY_BE_EMPTY)


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck_for(odd_dir)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_duck, odd_dir, query, sql):
    check_against_sql(spark, odd_duck, odd_dir, query, sql, allow_empty=True)


SUBQUERY_CASES = [
    (pd.price_change_impact, pd.PRICE_CHANGE_IMPACT_SQL),
    (pd.products_bought_together, pd.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (sq.orders_of_city_customers, sq.ORDERS_OF_CITY_CUSTOMERS_SQL),
    (sq.products_in_named_categories, sq.PRODUCTS_IN_NAMED_CATEGORIES_SQL),
    (sq.customers_without_orders, sq.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (sq.recent_buyers_exists, sq.RECENT_BUYERS_EXISTS_SQL),
    (sq.products_above_all_charged, sq.PRODUCTS_ABOVE_ALL_CHARGED_SQL),
    (sq.contact_union, sq.CONTACT_UNION_SQL),
    (sq.people_union_all, sq.PEOPLE_UNION_ALL_SQL),
    (sq.states_with_store_and_customer, sq.STATES_WITH_STORE_AND_CUSTOMER_SQL),
    (sq.stores_without_orders_in_year, sq.STORES_WITHOUT_ORDERS_IN_YEAR_SQL),
    (sq.staff_above_mean_orders, sq.STAFF_ABOVE_MEAN_ORDERS_SQL),
    (sq.staff_hierarchy, sq.STAFF_HIERARCHY_SQL),
]
SUB_IDS = [c[0].__name__ for c in SUBQUERY_CASES]


@pytest.mark.parametrize("query,sql", SUBQUERY_CASES, ids=SUB_IDS)
def test_subqueries_match_sql(spark, duck, sf_dir, query, sql):
    check_against_sql(spark, duck, sf_dir, query, sql, allow_empty=True)


@pytest.mark.parametrize("query,sql", SUBQUERY_CASES, ids=SUB_IDS)
def test_subqueries_match_sql_on_odd_rows(spark, odd_duck, odd_dir, query, sql):
    check_against_sql(spark, odd_duck, odd_dir, query, sql, allow_empty=True)


MORE_CASES = [
    (pd.price_change_impact, pd.PRICE_CHANGE_IMPACT_SQL),
    (pd.products_bought_together, pd.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (lv.shipping_speed_bands, lv.SHIPPING_SPEED_BANDS_SQL),
    (lv.stock_status_bands, lv.STOCK_STATUS_BANDS_SQL),
    (lv.contact_fallback, lv.CONTACT_FALLBACK_SQL),
    (lv.open_orders_view, lv.OPEN_ORDERS_VIEW_SQL),
    (lv.inventory_view, lv.INVENTORY_VIEW_SQL),
    (rk.customer_first_order, rk.CUSTOMER_FIRST_ORDER_SQL),
    (rk.running_store_revenue, rk.RUNNING_STORE_REVENUE_SQL),
    (rk.top_products_per_store, rk.TOP_PRODUCTS_PER_STORE_SQL),
    (rk.duplicate_customers, rk.DUPLICATE_CUSTOMERS_SQL),
    (rk.monthly_sales_change, rk.MONTHLY_SALES_CHANGE_SQL),
    (rk.top_spenders_per_month, rk.TOP_SPENDERS_PER_MONTH_SQL),
    (rk.top_growth_products, rk.TOP_GROWTH_PRODUCTS_SQL),
    (rk.top_trend_products, rk.TOP_TREND_PRODUCTS_SQL),
    (rk.revenue_outlier_days, rk.REVENUE_OUTLIER_DAYS_SQL),
]
MORE_IDS = [c[0].__name__ for c in MORE_CASES]


@pytest.mark.parametrize("query,sql", MORE_CASES, ids=MORE_IDS)
def test_windows_and_labels_match_sql(spark, duck, sf_dir, query, sql):
    check_against_sql(spark, duck, sf_dir, query, sql, allow_empty=True)


@pytest.mark.parametrize("query,sql", MORE_CASES, ids=MORE_IDS)
def test_windows_and_labels_match_sql_on_odd_rows(spark, odd_duck, odd_dir, query, sql):
    check_against_sql(spark, odd_duck, odd_dir, query, sql, allow_empty=True)


ADDED_CASES = [
    (pd.price_change_impact, pd.PRICE_CHANGE_IMPACT_SQL),
    (pd.products_bought_together, pd.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (rt.customer_retention_cohorts, rt.CUSTOMER_RETENTION_COHORTS_SQL),
    (rt.stock_cover_days, rt.STOCK_COVER_DAYS_SQL),
    (rt.store_staff_performance, rt.STORE_STAFF_PERFORMANCE_SQL),
    (rt.late_shipments_by_store, rt.LATE_SHIPMENTS_BY_STORE_SQL),
]


@pytest.mark.parametrize("query,sql", ADDED_CASES, ids=[c[0].__name__ for c in ADDED_CASES])
def test_added_queries_match_sql(spark, duck, sf_dir, odd_duck, odd_dir, query, sql):
    check_against_sql(spark, duck, sf_dir, query, sql)
    check_against_sql(spark, odd_duck, odd_dir, query, sql, allow_empty=True)
