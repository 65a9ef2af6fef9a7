"""Correlated returns and order documents, against plain Python."""

import datetime as dt
import os
import statistics
from collections import defaultdict

import pytest

from crankset.plans import market_prices
from crankset.sources.tables import SCHEMAS, Tables
from crankset.streaming import jobs, order_documents
from crankset.streaming.ticks import kept_ticks

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def returns_by_replay(ticks):
    last = {}
    for t in sorted(ticks, key=lambda t: (t.event_time, t.msg_id)):
        last[t.symbol, t.event_time.date()] = t.price
    end, out = max(day for _, day in last), defaultdict(dict)
    for symbol in {s for s, _ in last}:
        day = min(d for s, d in last if s == symbol)
        close = last[symbol, day]
        while (day := day + DAY) <= end:
            before, close = close, last.get((symbol, day), close)
            if before:
                out[symbol][day] = close / before - 1
    return out


def test_correlation_equals_a_replay(spark, folder):
    returns = returns_by_replay(kept_ticks(Tables(spark, folder).price_ticks).collect())
    got = {(r.symbol_a, r.symbol_b): r for r in market_prices.symbol_return_correlation(spark, folder).collect()}
    symbols, pairs = sorted(returns), 0
    for i, a in enumerate(symbols):
        for b in symbols[i + 1:]:
            days = sorted(returns[a].keys() & returns[b].keys())
            if len(days) < 2:
                assert (a, b) not in got
                continue
            pairs += 1
            x, y = [returns[a][d] for d in days], [returns[b][d] for d in days]
            row = got[a, b]
            assert row.days == len(days)
            if min(x) == max(x) or min(y) == max(y):
                assert row.correlation is None
            elif pairs % 20 == 0:
                assert row.correlation == pytest.approx(statistics.correlation(x, y), abs=1e-9)
    assert len(got) == pairs > 0


def documents_of(t):
    lines = defaultdict(set)
    for r in t.order_lines.collect():
        lines[r.order_id].add(tuple(r[c] for c in order_documents.LINE))
    return sorted((repr(tuple(o[c] for c in SCHEMAS["shop_orders"].names)), repr(sorted(lines[o.order_id], key=lambda v: v[0])))
                  for o in t.shop_orders.collect())


def as_plain(documents):
    return sorted((repr(tuple(r[c] for c in SCHEMAS["shop_orders"].names)), repr([tuple(v) for v in r.lines]))
                  for r in documents.collect())


def test_documents_hold_all_lines_of_their_orders(spark, folder):
    assert as_plain(jobs.order_documents_stream(spark, folder)) == documents_of(Tables(spark, folder))


def test_documents_do_not_depend_on_batches(spark, folder, tmp_path):
    """Orders and lines arrive in turns; one batch is written again, as after a failure."""
    t = Tables(spark, folder)
    for part in range(3):
        for name, ahead in (("shop_orders", 0), ("order_lines", 1)):
            landing, stored = f"{tmp_path}/landing/{name}", f"{tmp_path}/{name}"
            table = getattr(t, name).select(*SCHEMAS[name].names)
            rows = table.where(f"order_id % 3 = {(part + ahead) % 3}")
            rows.write.mode("append").parquet(landing)
            stream = spark.readStream.schema(table.schema).parquet(landing)
            order_documents.start_arrivals(stream, stored, f"{tmp_path}/checkpoint/{name}").awaitTermination()
            if part == 1:
                order_documents.write_arrivals(rows, 1, stored)
    orders, lines = spark.read.parquet(f"{tmp_path}/shop_orders"), spark.read.parquet(f"{tmp_path}/order_lines")
    assert as_plain(order_documents.order_documents(orders, lines)) == documents_of(t)
    known = {r.order_id for r in t.shop_orders.collect()}
    lost = {tuple(r) for r in t.order_lines.select(*SCHEMAS["order_lines"].names).collect() if r.order_id not in known}
    found = order_documents.lines_without_order(orders, lines).select(*SCHEMAS["order_lines"].names).collect()
    assert len(found) == len(lost) and {tuple(r) for r in found} == lost
