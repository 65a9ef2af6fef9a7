"""Stock-tick streaming: ingest, one-minute bars, sliding VWAP and late ticks.

``start_tick_ingest`` consumes raw tick messages (any streaming source with
the ``price_ticks`` columns, e.g. files landed by a message consumer) and
runs one ``foreachBatch`` step per micro-batch:

1. parse and type the body; invalid messages go to a quarantine with a reason;
2. among valid messages with the same body keep the lowest ``msg_id``, both
   inside the batch and against ticks kept by earlier batches.  A retry repeats
   the body, so it has the same event date: only the event dates of the batch
   are read from the tick table;
3. append the kept ticks, partitioned by (event_date, batch_id).

Each write replaces only the partitions of its ``batch_id``, and a marker
is written once a batch is complete, so a micro-batch replayed after a
failure either skips (marker present) or rewrites exactly its own
partitions: a restart from the checkpoint neither loses nor repeats ticks.

The window jobs read the tick table as a stream.  For each ingest batch that new
files belong to they sum its ticks per symbol and minute, and store these sums in
the partition of that batch.  Sums merge when they are read, so a tick counts
however late it arrives, no state grows, and files that are read twice, or a few
at a time, lead to the same table.  Late ticks are found per ingest batch in the
same way, against the latest event times that earlier batches left.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crankset.functions.parsing import parse_tick_fields
from crankset.operators.windows import chunked_running_max
from crankset.sources.layouts import write_partitioned

KEPT_COLUMNS = ["msg_id", "symbol", "price", "qty", "event_time", "venue", "arrived_at"]


def typed_ticks(raw: DataFrame) -> DataFrame:
    """Raw messages with typed fields and ``reason`` (null when valid)."""
    return parse_tick_fields(raw.select("msg_id", "body", "arrived_at"))


def first_copies(valid: DataFrame) -> DataFrame:
    """Per distinct body, the message with the lowest ``msg_id`` (grouped min,
    partial aggregation)."""
    first = F.min(F.struct("msg_id", *[c for c in KEPT_COLUMNS if c != "msg_id"])).alias("f")
    return valid.groupBy("body").agg(first).select("body", "f.*")


def kept_ticks(raw: DataFrame) -> DataFrame:
    """Batch form of the ingest: valid, first copy of every body.

    The body alone decides what is valid, so copies go before anything is parsed.
    """
    first = raw.groupBy("body").agg(F.min(F.struct("msg_id", "arrived_at")).alias("f")).select("f.*", "body")
    return typed_ticks(first).where(F.col("reason").isNull()).select(*KEPT_COLUMNS)


def _has_rows(spark: SparkSession, path: str, condition) -> bool:
    try:
        return spark.read.parquet(path).where(condition).limit(1).count() > 0
    except AnalysisException:  # the table folder does not exist yet
        return False


def earlier_bodies(spark: SparkSession, fresh: DataFrame, tick_dir: str, batch_id: int) -> DataFrame:
    """Bodies that earlier batches kept on the event dates of ``fresh``.  Spark
    does not prune partitions through an anti join, so the few dates of a
    micro-batch are read first and become a partition filter."""
    dates = [r.event_date for r in fresh.select("event_date").distinct().collect()]
    return (spark.read.parquet(tick_dir)
            .where(F.col("event_date").isin(dates) & (F.col("batch_id") < batch_id))
            .select("event_date", "body"))


def ingest_batch(batch: DataFrame, batch_id: int, tick_dir: str, quarantine_dir: str) -> None:
    """Process one micro-batch of raw messages (see the module docstring).

    Both writes replace only this batch's partitions; a marker written after
    them lets a replay of a finished batch skip the work.
    """
    spark = batch.sparkSession
    marker = f"{tick_dir.rstrip('/')}_written/batch_id={batch_id}"
    if _has_rows(spark, marker, F.lit(True)):
        return
    typed = typed_ticks(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
    try:
        fresh = first_copies(typed.where(F.col("reason").isNull())).withColumn(
            "event_date", F.date_from_unix_date(
                F.floor(F.unix_seconds("event_time") / 86400).cast("int")))
        if _has_rows(spark, tick_dir, F.col("batch_id") < batch_id):
            fresh = fresh.join(earlier_bodies(spark, fresh, tick_dir, batch_id), ["event_date", "body"],
                               "left_anti")
        kept = fresh.select(*KEPT_COLUMNS, "body", "event_date",
                            F.lit(batch_id).cast("bigint").alias("batch_id"))
        write_partitioned(kept, tick_dir, "event_date", "batch_id")
        (typed.where(F.col("reason").isNotNull())
         .select("msg_id", "body", "reason", "arrived_at", "batch_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(quarantine_dir))
        spark.range(1).write.mode("overwrite").parquet(marker)
    finally:
        typed.unpersist()


def start_tick_ingest(raw_stream: DataFrame, tick_dir: str, quarantine_dir: str,
                      checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops when the
    source has no more data."""
    writer = (raw_stream.writeStream
              .foreachBatch(lambda df, bid: ingest_batch(df, bid, tick_dir, quarantine_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def tick_table_schema() -> str:
    return ("msg_id bigint, symbol string, price double, qty bigint, event_time timestamp, "
            "venue string, arrived_at timestamp, body string, event_date date, batch_id bigint")


def read_kept_stream(spark: SparkSession, tick_dir: str, files_per_batch: int | None = None
                     ) -> DataFrame:
    """The tick table as a stream of newly committed files.  Files that a replayed
    ingest batch has replaced since are skipped; their successors come as well."""
    reader = spark.readStream.schema(tick_table_schema()).option("ignoreMissingFiles", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(tick_dir)


# --- windowed aggregations -------------------------------------------------------------

MINUTE = ["symbol", "window_start"]


def minute_sums(ticks: DataFrame, *more_keys: str) -> DataFrame:
    """What one-minute windows need of each symbol's ticks, in a form that merges."""
    point = F.struct("event_time", "msg_id", "price")
    return (ticks.groupBy(*more_keys, "symbol", F.date_trunc("minute", "event_time").alias("window_start"))
            .agg(F.min(point).alias("first"), F.max(point).alias("last"), F.max("price").alias("high"),
                 F.min("price").alias("low"), F.sum("qty").alias("volume"),
                 F.sum(F.col("price") * F.col("qty")).alias("traded"), F.count(F.lit(1)).alias("ticks")))


def bars(sums: DataFrame) -> DataFrame:
    """One-minute OHLC bars per symbol from minute sums of any number of batches."""
    return (sums.groupBy(*MINUTE)
            .agg(F.min("first").alias("first"), F.max("high").alias("high"), F.min("low").alias("low"),
                 F.max("last").alias("last"), F.sum("volume").alias("volume"), F.sum("ticks").alias("ticks"))
            .select(*MINUTE, F.col("first.price").alias("open"), "high", "low",
                    F.col("last.price").alias("close"), "volume", "ticks"))


def sliding_vwap(sums: DataFrame, minutes: int = 5) -> DataFrame:
    """Volume-weighted average price of the ``minutes`` that start with each minute."""
    merged = sums.groupBy(*MINUTE).agg(*[F.sum(c).alias(c) for c in ("traded", "volume", "ticks")])
    back = F.explode(F.sequence(F.lit(0), F.lit(minutes - 1)))
    windows = merged.select("*", back.alias("back")).withColumn(
        "window_start", F.col("window_start") - F.make_dt_interval(mins=F.col("back")))
    return (windows.groupBy(*MINUTE).agg(*[F.sum(c).alias(c) for c in ("traded", "volume", "ticks")])
            .select(*MINUTE, F.try_divide("traded", F.nullif(F.col("volume"), F.lit(0))).cast("double")
                    .alias("vwap"), "volume", "ticks"))


def touched_batches(batch: DataFrame) -> list[int]:
    """The ingest batches that the new files of the tick table belong to."""
    return sorted(r.batch_id for r in batch.select("batch_id").distinct().collect())


def sum_batches(batch: DataFrame, tick_dir: str, sums_dir: str) -> None:
    """Store the minute sums of the ingest batches that ``batch`` has rows of,
    taken over all ticks these have in the table."""
    touched = touched_batches(batch)
    if touched:
        whole = batch.sparkSession.read.parquet(tick_dir).where(F.col("batch_id").isin(touched))
        write_partitioned(minute_sums(whole, "batch_id"), sums_dir, "batch_id")


def _start(stream: DataFrame, step, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_minute_sums(kept_stream: DataFrame, tick_dir: str, sums_dir: str, checkpoint_dir: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep the minute sums of the tick table current; ``bars`` and
    ``sliding_vwap`` read them."""
    return _start(kept_stream, lambda df, _: sum_batches(df, tick_dir, sums_dir), checkpoint_dir, available_now)


# --- late ticks ------------------------------------------------------------------------

def late_ticks(kept: DataFrame, delay_seconds: int = 3600, chunk_width: int = 1 << 16,
               seen_before: DataFrame | None = None) -> DataFrame:
    """Ticks whose event time is more than ``delay_seconds`` behind the latest
    event time already seen for the symbol (in ``msg_id`` arrival order), where
    ``seen_before`` (symbol, latest) holds what came before ``kept``.

    The running maximum is computed per symbol in ``msg_id`` chunks, so the
    busiest symbol is spread over many tasks.
    """
    seen = chunked_running_max(kept.select("msg_id", "symbol", "event_time"), ["symbol"],
                               "msg_id", "event_time", "latest_seen", chunk_width)
    if seen_before is not None:
        seen = seen.join(seen_before, "symbol", "left") \
            .withColumn("latest_seen", F.greatest("latest_seen", "latest")).drop("latest")
    lateness = (F.unix_micros("latest_seen") - F.unix_micros("event_time")) / 1e6
    return (seen.withColumn("lateness_seconds", lateness.cast("double"))
            .where(F.col("lateness_seconds") > delay_seconds)
            .select("msg_id", "symbol", "event_time", "latest_seen", "lateness_seconds"))


def flag_batches(batch: DataFrame, tick_dir: str, late_dir: str, latest_dir: str, delay_seconds: int) -> None:
    """Store the late ticks and the latest event times of the ingest batches that
    ``batch`` has rows of, each against the batches before it."""
    spark = batch.sparkSession
    for batch_id in touched_batches(batch):
        own = F.lit(batch_id).cast("bigint").alias("batch_id")
        whole = spark.read.parquet(tick_dir).where(F.col("batch_id") == batch_id)
        before = None
        if _has_rows(spark, latest_dir, F.col("batch_id") < batch_id):
            before = (spark.read.parquet(latest_dir).where(F.col("batch_id") < batch_id)
                      .groupBy("symbol").agg(F.max("latest").alias("latest")))
        write_partitioned(late_ticks(whole, delay_seconds, seen_before=before).select("*", own), late_dir, "batch_id")
        write_partitioned(whole.groupBy("symbol").agg(F.max("event_time").alias("latest")).select("*", own), latest_dir,
                          "batch_id")


def start_late_ticks(kept_stream: DataFrame, tick_dir: str, late_dir: str, latest_dir: str, checkpoint_dir: str,
                     delay_seconds: int = 3600, available_now: bool = True) -> StreamingQuery:
    """Append late ticks to the table ``late_dir`` as they arrive.  They are
    flagged and stay in the tick table.  Ingest batches come in ``msg_id`` order."""
    return _start(kept_stream, lambda df, _: flag_batches(df, tick_dir, late_dir, latest_dir, delay_seconds),
                  checkpoint_dir, available_now)


def corrected_bars(kept: DataFrame, late: DataFrame) -> DataFrame:
    """The one-minute bars that late ticks changed, with and without these ticks."""
    minute = F.date_trunc("minute", "event_time").alias("window_start")
    changed = late.groupBy("symbol", minute).agg(F.count(F.lit(1)).alias("late_ticks"))
    flagged = kept.select("*", minute).join(changed, MINUTE) \
        .join(late.select("msg_id", F.lit(True).alias("late")), "msg_id", "left")
    point = F.struct("event_time", "msg_id", "price")
    on_time = F.col("late").isNull()
    return (flagged.groupBy(*MINUTE, "late_ticks")
            .agg(F.max(F.when(on_time, point)).alias("before"), F.max(point).alias("after"),
                 F.coalesce(F.sum(F.when(on_time, F.col("qty"))), F.lit(0)).alias("on_time_volume"),
                 F.sum("qty").alias("volume"))
            .select(*MINUTE, "late_ticks", F.col("before.price").alias("on_time_close"),
                    F.col("after.price").alias("close"), "on_time_volume", "volume"))
