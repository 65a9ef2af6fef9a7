"""Ingestion jobs: round trips against the source tables, layouts against
their plans, and payload parsing against plain Python parsing of the same
rows."""

import datetime as dt
import json
import os
import re

import pytest
from crankset.sources.catalog import discover_tables
from tests.conftest import assert_same_rows, rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


HREF = re.compile(r"""(?is)<a\s[^>]*?\bhref\s*=\s*("[^"]*"|'[^']*')""")
TITLE = re.compile(r"(?is)<title>(.*?)</title>")


# --- payloads, parsed with the json module ---------------------------------------------------

def _payloads(spark, folder, source):
    return [r for r in spark.read.parquet(f"{folder}/api_payloads.parquet").collect()
            if r.source == source]


def _loads(text):
    try:
        value = json.loads(text)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def python_weather(spark, folder):
    best = {}
    for r in _payloads(spark, folder, "weather"):
        body = _loads(r.body) if r.status_code == 200 else None
        hourly = (body or {}).get("hourly") or {}
        arrays = [hourly.get(k) for k in ("time", "temp_c", "precip_mm")]
        if body is None or not all(isinstance(a, list) for a in arrays) or \
                len({len(a) for a in arrays}) != 1:
            continue
        key = (r.request_key, r.requested_for)
        if key not in best or (r.fetched_at, r.payload_id) > best[key][0]:
            best[key] = ((r.fetched_at, r.payload_id), arrays)
    rows = []
    for (station, _), (_, (times, temps, precs)) in best.items():
        for tm, tc, pr in zip(times, temps, precs):
            obs = dt.datetime.strptime(tm, "%Y-%m-%dT%H:%M").isoformat()
            rows.append((station, obs, None if tc is None else float(tc),
                         None if pr is None else float(pr)))
    return rows


def python_rates(spark, folder):
    best = {}
    for r in _payloads(spark, folder, "fx"):
        body = _loads(r.body) if r.status_code == 200 else None
        if body is None or not isinstance(body.get("rates"), dict):
            continue
        for quote, rate in body["rates"].items():
            if rate is None:
                continue
            key = (r.request_key, quote, r.requested_for)
            cand = ((r.fetched_at, r.payload_id), float(rate), r.fetched_at)
            if key not in best or cand[0] > best[key][0]:
                best[key] = cand
    return {k: (v[1], v[2]) for k, v in best.items()}


def test_fx_upsert_is_idempotent(spark, sf_dir):
    from crankset.operators.payloads import fx_candidates, screen_fx, upsert_rates
    cands = fx_candidates(screen_fx(spark.read.parquet(f"{sf_dir}/api_payloads.parquet")))
    once = upsert_rates(None, cands)
    assert_same_rows(rows_of(upsert_rates(once, cands)), rows_of(once))


ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]00:?00)$")


def python_tick(body):
    obj = _loads(body)
    if obj is None:
        return "bad_json", None
    if not isinstance(obj.get("sym"), str):
        return "bad_symbol", None
    px = obj.get("px")
    if isinstance(px, bool) or not isinstance(px, (int, float)):
        return "bad_price", None
    qty = obj.get("qty")
    if isinstance(qty, bool) or not isinstance(qty, int):
        return "bad_qty", None
    ts = obj.get("ts")
    if not isinstance(ts, str) or not ISO.match(ts):
        return "bad_time", None
    when = dt.datetime.fromisoformat(ts.replace("Z", "+00:00")).astimezone(dt.timezone.utc)
    return None, (obj["sym"], float(px), qty, when.replace(tzinfo=None).isoformat())


def test_discovery_names_tables_by_file_or_folder(spark, tmp_path):
    spark.range(20).repartition(3).write.parquet(f"{tmp_path}/parts.parquet")
    part = next(p for p in (tmp_path / "parts.parquet").iterdir() if p.suffix == ".parquet")
    (tmp_path / "single.parquet").write_bytes(part.read_bytes())
    (tmp_path / "notes.txt").write_text("no table")
    assert rows_of(discover_tables(spark, str(tmp_path))) == [("parts", "id", 1, "bigint"), ("single", "id", 1, "bigint")]
