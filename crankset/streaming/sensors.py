"""Smart-city sensor metrics over a stream of device readings.

Readings carry a device, a metric name, a value and an event time.  Each
micro-batch stores what it adds to every window in its own partition; the parts
merge when they are read.  Windows therefore show from their first reading on,
late readings still count, and a replayed micro-batch replaces its own part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def readings_from_events(events: DataFrame) -> DataFrame:
    """Device readings from the events feed: ``user_id`` is the device,
    ``event_type`` the metric, ``value`` the reading and ``ts`` its time."""
    return events.select(F.col("event_id").alias("reading_id"),
                         F.col("user_id").alias("device_id"),
                         F.col("event_type").alias("metric"),
                         F.col("value").cast("double").alias("value"),
                         F.col("ts").cast("timestamp").alias("event_time"))


def window_parts(readings: DataFrame, window: str = "1 hour") -> DataFrame:
    """What readings add to each window of a metric; devices as a mergeable sketch."""
    return (readings.groupBy("metric", F.window("event_time", window).alias("w"))
            .agg(F.count(F.lit(1)).alias("readings"), F.hll_sketch_agg("device_id").alias("devices"),
                 F.count("value").alias("measured"), F.sum("value").alias("total"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value"))
            .select("metric", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "readings", "devices", "measured", "total", "min_value", "max_value"))


def window_metrics(parts: DataFrame) -> DataFrame:
    """Per metric and window: readings, devices (approximately), mean, min and max."""
    return (parts.groupBy("metric", "window_start", "window_end")
            .agg(F.sum("readings").alias("readings"),
                 F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("devices"),
                 F.try_divide(F.sum("total"), F.sum("measured")).alias("mean_value"),
                 F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value")))


def start_sensor_metrics(readings_stream: DataFrame, parts_dir: str, checkpoint_dir: str,
                         window: str = "1 hour", available_now: bool = True) -> StreamingQuery:
    def step(batch: DataFrame, batch_id: int) -> None:
        window_parts(batch, window).write.mode("overwrite").parquet(f"{parts_dir}/batch_id={batch_id}")

    writer = readings_stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_sensor_metrics(spark: SparkSession, parts_dir: str) -> DataFrame:
    return window_metrics(spark.read.parquet(parts_dir))
