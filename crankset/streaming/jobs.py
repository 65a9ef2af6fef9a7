"""Stream jobs over stored tables.

A message broker would deliver these rows over time.  Here a stored table is
landed part by part in the order of a column, and the stream is run after each
part until it has read everything.  Each run starts again from the checkpoint, as
a job does that is scheduled every few hours.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crankset.operators.mutations import write_snapshot
from crankset.session import new_work_dir
from crankset.sources.tables import SCHEMAS, Tables
from crankset.streaming import customers, order_documents, sensors, ticks


def replay(rows: DataFrame, order: str, folder: str, start: Callable[[DataFrame], StreamingQuery],
           parts: int = 4) -> None:
    """Land ``rows`` in ``parts`` ranges of the integer column ``order`` and run the
    stream that ``start`` makes of the landing folder after each of them."""
    spark = rows.sparkSession
    low, high = rows.agg(F.min(order), F.max(order)).first()
    step = 1 if low is None else (high - low) // parts + 1
    for part in range(parts if low is not None else 1):
        first = (low or 0) + part * step
        chunk = rows.where((F.col(order) >= first) & (F.col(order) < first + step))
        chunk.write.mode("append").parquet(folder)
        start(spark.readStream.schema(rows.schema).parquet(folder)).awaitTermination()


def ingest_ticks(spark: SparkSession, data_dir: str) -> str:
    """Run the tick ingest over all stored messages; returns the work folder."""
    work = new_work_dir(spark, "tick_stream")
    replay(Tables(spark, data_dir).price_ticks, "msg_id", f"{work}/landing",
           lambda raw: ticks.start_tick_ingest(raw, f"{work}/ticks", f"{work}/quarantine", f"{work}/checkpoint"))
    return work


def tick_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tick table: valid messages without producer retries."""
    return spark.read.parquet(f"{ingest_ticks(spark, data_dir)}/ticks").select(*ticks.KEPT_COLUMNS)


def _minute_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    work = ingest_ticks(spark, data_dir)
    ticks.start_minute_sums(ticks.read_kept_stream(spark, f"{work}/ticks"), f"{work}/ticks", f"{work}/sums",
                            f"{work}/checkpoint_sums").awaitTermination()
    return spark.read.parquet(f"{work}/sums")


def tick_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute bars per symbol."""
    return ticks.bars(_minute_sums(spark, data_dir))


def tick_sliding_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted average price of five minutes, every minute."""
    return ticks.sliding_vwap(_minute_sums(spark, data_dir))


def late_tick_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars that ticks over an hour late have changed, with and without these ticks."""
    work = ingest_ticks(spark, data_dir)
    ticks.start_late_ticks(ticks.read_kept_stream(spark, f"{work}/ticks"), f"{work}/ticks", f"{work}/late",
                           f"{work}/latest", f"{work}/checkpoint_late").awaitTermination()
    return ticks.corrected_bars(spark.read.parquet(f"{work}/ticks"), spark.read.parquet(f"{work}/late"))


def customer_cdc_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table after the change feed has been read as a stream."""
    t, work = Tables(spark, data_dir), new_work_dir(spark, "customer_cdc")
    replay(t.shopper_updates.select(*SCHEMAS["shopper_updates"].names), "batch_id", f"{work}/landing",
           lambda raw: customers.start_cdc_stream(raw, f"{work}/changelog", f"{work}/checkpoint"))
    return customers.current_customers(spark, t.shoppers, f"{work}/changelog")


def city_sensor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly metrics of the device readings in the events feed."""
    work = new_work_dir(spark, "sensors")
    replay(Tables(spark, data_dir).events, "event_id", f"{work}/landing",
           lambda raw: sensors.start_sensor_metrics(sensors.readings_from_events(raw), f"{work}/parts",
                                                    f"{work}/checkpoint"))
    return sensors.read_sensor_metrics(spark, f"{work}/parts")


def order_documents_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with their lines, after both have been read as streams of their own.

    Writes the lines whose order never came.
    """
    t, work = Tables(spark, data_dir), new_work_dir(spark, "order_documents")
    for name in ("order_lines", "shop_orders"):
        replay(getattr(t, name).select(*SCHEMAS[name].names), "order_id", f"{work}/landing/{name}",
               lambda raw: order_documents.start_arrivals(raw, f"{work}/{name}", f"{work}/checkpoint/{name}"))
    orders, lines = spark.read.parquet(f"{work}/shop_orders"), spark.read.parquet(f"{work}/order_lines")
    write_snapshot(order_documents.lines_without_order(orders, lines), "lines_without_order")
    return order_documents.order_documents(orders, lines)
