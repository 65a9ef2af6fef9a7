"""Persons behind registrations, stock allocation and orders as placed."""

import datetime as dt
import os

import pytest

from crankset.plans import customer_orders as co
from crankset.sources.tables import Tables
from tests.conftest import check_against_sql, duck_for


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_persons_match_a_plain_search(spark, folder):
    t = Tables(spark, folder)
    rows = sorted(t.shoppers.collect(), key=lambda r: r.customer_id)
    orders = dict(map(tuple, t.shop_orders.groupBy("customer_id").count().collect()))
    master, seen = {r.customer_id: r.customer_id for r in rows}, {}

    def root(i):
        while master[i] != i:
            i = master[i]
        return i

    def clean(text):
        return (text or "").strip() or None

    for r in rows:
        email, phone = clean((r.email or "").lower()), clean(r.phone)
        for key in ((email,) if email else None, (r.first_name.strip(), r.last_name.strip(), phone) if phone else None):
            if key:
                a, b = sorted((root(r.customer_id), root(seen.setdefault(key, r.customer_id))))
                master[b] = a
    want = {}
    for r in rows:
        records, email, phone, placed = want.get(root(r.customer_id), (0, None, None, 0))
        want[root(r.customer_id)] = (records + 1, clean((r.email or "").lower()) or email, clean(r.phone) or phone,
                                     placed + orders.get(r.customer_id, 0))
    got = {r.master_id: tuple(r)[1:] for r in co.customer_master_merge(spark, folder).collect()}
    assert got == want and len(got) < len(rows)


def test_allocation_matches_sql(spark, folder):
    check_against_sql(spark, duck_for(folder), folder, co.open_order_allocation, co.OPEN_ORDER_ALLOCATION_SQL)
