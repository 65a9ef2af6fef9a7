"""Keeping the customer table current from a change stream.

The table is stored as a base snapshot plus a changelog of per-batch
winners: each micro-batch keeps, per customer, its change with the highest
(seq, change_id) and writes those rows (deletes included, as tombstones that
carry their seq) to ``changelog/batch_id=N``; a replayed batch overwrites
its own partition.  Reading the table takes, per customer, the row with the
highest (seq, change_id) over base and changelog and drops tombstones, so a
late change with a lower seq can never revive or overwrite a newer state,
whatever order the batches arrive in.  Work per micro-batch is proportional
to the batch; ``compact`` folds the changelog into a new base that still holds
the sequence numbers and tombstones, so changes that arrive later are judged alike.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crankset.operators.cdc import TRACKED, clean_changes

BASE_COLUMNS = ["customer_id", "first_name", "last_name", "email", "phone", "street", "city",
                "state", "zip_code"]


def batch_winners(changes: DataFrame) -> DataFrame:
    """Per customer, the cleaned change with the highest (seq, change_id)."""
    cleaned = clean_changes(changes)
    best = F.max(F.struct("seq", "change_id", "op", *TRACKED)).alias("w")
    return cleaned.groupBy("customer_id").agg(best).select("customer_id", "w.*")


def write_batch(changes: DataFrame, batch_id: int, changelog_dir: str) -> None:
    (batch_winners(changes).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(changelog_dir))


def start_cdc_stream(changes_stream: DataFrame, changelog_dir: str, checkpoint_dir: str,
                     available_now: bool = True) -> StreamingQuery:
    writer = (changes_stream.writeStream
              .foreachBatch(lambda df, bid: write_batch(df, bid, changelog_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


STATE_COLUMNS = [*BASE_COLUMNS, "seq", "change_id", "op"]


def customer_state(spark: SparkSession, base: DataFrame, changelog_dir: str) -> DataFrame:
    """The newest version of every customer with its ``seq``, ``change_id`` and
    ``op`` ("B" for rows no change has touched), deleted ones included.

    ``base`` is a plain customer table or the result of ``compact``.
    """
    fresh = {"seq": F.lit(None).cast("bigint"), "change_id": F.lit(None).cast("bigint"), "op": F.lit("B")}
    rows = base.select(*BASE_COLUMNS, *[F.col(c) if c in base.columns else value.alias(c)
                                        for c, value in fresh.items()])
    try:
        changes = spark.read.parquet(changelog_dir)
        rows = rows.withColumn("stored", F.lit(True)).unionByName(
            changes.select("customer_id", *TRACKED, "seq", "change_id", "op").withColumn("stored", F.lit(False)),
            allowMissingColumns=True)
    except AnalysisException:  # no batch has been written yet
        return rows.select(*STATE_COLUMNS)
    order = [F.coalesce("seq", F.lit(-(2 ** 62))).alias("s"), F.coalesce("change_id", F.lit(-1)).alias("c")]
    newest = F.max(F.struct(*order, "op", *TRACKED, "seq", "change_id")).alias("n")
    # The feed carries no street and zip code; those of the stored row stay.
    address = F.max(F.when(F.col("stored"), F.struct("street", "zip_code"))).alias("address")
    merged = rows.groupBy("customer_id").agg(newest, address)
    return merged.select("customer_id", "n.*", "address.*").select(*STATE_COLUMNS)


def current_customers(spark: SparkSession, base: DataFrame, changelog_dir: str) -> DataFrame:
    """The customer table: stored rows overridden by the newest change per key,
    without deleted customers."""
    return customer_state(spark, base, changelog_dir).where("op != 'D'") \
        .select(*BASE_COLUMNS, F.col("seq").alias("last_seq"))


def compact(spark: SparkSession, base: DataFrame, changelog_dir: str, out_dir: str) -> DataFrame:
    """Fold base and changelog into a new base; a new changelog can then begin."""
    customer_state(spark, base, changelog_dir).write.parquet(out_dir)
    return spark.read.parquet(out_dir)
