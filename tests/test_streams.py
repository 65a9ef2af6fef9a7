"""Stream jobs equal their batch forms, however the stream is cut, restarted or replayed."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from crankset.functions.parsing import parse_tick_fields
from crankset.sources.tables import Tables
from crankset.streaming import customers, jobs, sensors, ticks
from tests.conftest import assert_same_rows, rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_tick_messages_are_judged_by_their_own_fields(spark):
    good = '"px": 1.5, "qty": 3, "ts": "2018-10-01T10:00:00Z", "venue": "X"'
    # Messages written for this test, most of them broken on purpose.
    cases = {
        '{"sym": "A", %s}' % good: None,
        '{"sym": "A", "px": 2, "qty": 10.0, "ts": "2018-10-01T10:00:00.5Z"}': None,
        '{"sym": "A", %s} and more' % good: "bad_json",
        '{"sym": "A", %s}{"a": 1}' % good: "bad_json",
        '{"sym": "A", "px": 1.5': "bad_json",
        '[1]': "bad_json", '': "bad_json",
        '{"sym": 7, "inner": {"sym": "A"}, %s}' % good: "bad_symbol",
        '{"sym": "A", "px": "NaN", "qty": 3, "ts": "2018-10-01T10:00:00Z"}': "bad_price",
        '{"sym": "A", "px": "Infinity", "qty": 3, "ts": "2018-10-01T10:00:00Z"}': "bad_price",
        '{"sym": "A", "px": null, "qty": 3, "ts": "2018-10-01T10:00:00Z"}': "bad_price",
        '{"sym": "A", "px": 1, "qty": 10.5, "ts": "2018-10-01T10:00:00Z"}': "bad_qty",
        '{"sym": "A", "px": 1, "qty": 10, "ts": "yesterday"}': "bad_time",
    }
    got = {r.body: r for r in parse_tick_fields(spark.createDataFrame([(b,) for b in cases], "body string")).collect()}
    assert {b: r.reason for b, r in got.items()} == cases
    assert next(r.qty for b, r in got.items() if "10.0" in b) == 10


def test_tick_ingest_equals_batch_form_and_ignores_replays(spark, folder):
    raw = Tables(spark, folder).price_ticks
    work = jobs.ingest_ticks(spark, folder)
    want = rows_of(ticks.kept_ticks(raw))

    def kept():
        return rows_of(spark.read.parquet(f"{work}/ticks").select(*ticks.KEPT_COLUMNS))

    assert_same_rows(kept(), want)
    ticks.ingest_batch(raw.where("msg_id < 50"), 0, f"{work}/ticks", f"{work}/quarantine")
    assert_same_rows(kept(), want)


def test_ingest_reads_only_the_event_dates_of_the_batch(spark, sf_dir):
    work = jobs.ingest_ticks(spark, sf_dir)
    day = spark.read.parquet(f"{work}/ticks").where("event_date = '2018-11-20'")
    plan = ticks.earlier_bodies(spark, day, f"{work}/ticks", 3)._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^]]*event_date[^]]* = 2018-11-20", plan)


def minute_sums_after_backlog(spark, sf_dir):
    """Minute sums of a table that many tasks wrote, read a few files at a time,
    with one ingest batch rewritten and the stream restarted in between."""
    work = jobs.ingest_ticks(spark, sf_dir)
    table = f"{work}/backlog"
    stored = spark.read.parquet(f"{work}/ticks")
    stored.repartition(12).write.partitionBy("batch_id").parquet(table)

    def run():
        ticks.start_minute_sums(ticks.read_kept_stream(spark, table, files_per_batch=9), table, f"{work}/sums",
                                f"{work}/checkpoint_sums").awaitTermination()
    run()
    (stored.where("batch_id = 1").repartition(5).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table))
    run()
    return spark.read.parquet(f"{work}/sums")


def test_windows_count_every_tick_once(spark, sf_dir):
    sums = minute_sums_after_backlog(spark, sf_dir)
    kept = ticks.kept_ticks(Tables(spark, sf_dir).price_ticks)
    minute = F.date_trunc("minute", "event_time").alias("window_start")
    point = F.struct("event_time", "msg_id")
    assert_same_rows(rows_of(ticks.bars(sums)), rows_of(kept.groupBy("symbol", minute).agg(
        F.min_by("price", point), F.max("price"), F.min("price"), F.max_by("price", point), F.sum("qty"),
        F.count("*"))))
    windows = kept.groupBy("symbol", F.window("event_time", "5 minutes", "1 minute").alias("w")).agg(
        (F.try_divide(F.sum(F.col("price") * F.col("qty")), F.nullif(F.sum("qty"), F.lit(0)))).alias("vwap"),
        F.sum("qty").alias("volume"), F.count("*").alias("ticks"))
    assert_same_rows(rows_of(ticks.sliding_vwap(sums)), rows_of(windows.select("symbol", "w.start", "vwap", "volume", "ticks")))


def test_one_micro_batch_per_landing_batch(spark, sf_dir, tmp_path):
    t = Tables(spark, sf_dir)
    batches = [r[0] for r in t.shopper_updates.select("batch_id").distinct().orderBy("batch_id").limit(6).collect()]
    part = t.shopper_updates.where(F.col("batch_id").isin(batches))
    for i, batch_id in enumerate(batches):
        customers.write_batch(part.where(F.col("batch_id") == batch_id), i, f"{tmp_path}/log")
        customers.write_batch(part.where(F.col("batch_id") == batch_id), i, f"{tmp_path}/log")
    customers.write_batch(part, 0, f"{tmp_path}/at_once")
    assert_same_rows(rows_of(customers.current_customers(spark, t.shoppers, f"{tmp_path}/log")),
                     rows_of(customers.current_customers(spark, t.shoppers, f"{tmp_path}/at_once")))


def test_a_deleted_customer_stays_deleted_after_compaction(spark, sf_dir, tmp_path):
    t = Tables(spark, sf_dir)
    base = t.shoppers.where("customer_id in (2, 3)")
    some = t.shopper_updates.limit(1)

    def change(seq, op, customer, city):
        values = {"customer_id": customer, "seq": seq, "change_id": seq, "op": op, "city": city}
        return some.withColumns({c: F.lit(v).cast(some.schema[c].dataType) for c, v in values.items()})

    customers.write_batch(change(100, "D", 2, None).union(change(101, "U", 3, "Ulm")), 0, f"{tmp_path}/log")
    compacted = customers.compact(spark, base, f"{tmp_path}/log", f"{tmp_path}/base")
    assert [r.customer_id for r in customers.current_customers(spark, compacted, f"{tmp_path}/none").collect()] == [3]
    customers.write_batch(change(90, "U", 2, "Bonn").union(change(91, "U", 3, "Bonn")), 0, f"{tmp_path}/later")
    row, = customers.current_customers(spark, compacted, f"{tmp_path}/later").collect()
    assert (row.customer_id, row.city, row.last_seq) == (3, "Ulm", 101) and row.street == base.where(
        "customer_id = 3").first().street


def test_sensor_metrics_hold_every_reading(spark, sf_dir):
    events = Tables(spark, sf_dir).events
    got = jobs.city_sensor_stream(spark, sf_dir)
    assert got.agg(F.sum("readings")).first()[0] == events.count()
    want = sensors.window_metrics(sensors.window_parts(sensors.readings_from_events(events)))
    assert_same_rows(rows_of(got.drop("devices")), rows_of(want.drop("devices")))


def test_sensor_windows_show_before_they_close(spark):
    at = dt.datetime(2024, 1, 1, 10, 5)
    rows = [(1, 7, "heat", 2.0, at), (2, 8, "heat", 4.0, at), (3, 8, "heat", None, at)]
    table = spark.createDataFrame(rows, "reading_id int, device_id int, metric string, value double, event_time timestamp")
    row, = sensors.window_metrics(sensors.window_parts(table)).collect()
    assert (row.readings, row.devices, row.mean_value, row.min_value, row.max_value) == (3, 2, 3.0, 2.0, 4.0)
