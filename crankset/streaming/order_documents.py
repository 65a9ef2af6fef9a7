"""Order documents from two streams, orders and order lines.

Either may run ahead of the other by any time, so neither waits in a stream's
state.  Each micro-batch stores its rows in a partition of its own, which a
replayed batch replaces, and documents are put together when they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

LINE = ("item_id", "product_id", "quantity", "list_price", "discount")


def write_arrivals(rows: DataFrame, batch_id: int, folder: str) -> None:
    (rows.withColumn("arrival", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("arrival").parquet(folder))


def start_arrivals(stream: DataFrame, folder: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Store what a stream of orders or of order lines brings."""
    writer = stream.writeStream.foreachBatch(lambda rows, batch_id: write_arrivals(rows, batch_id, folder)) \
        .option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def order_documents(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order with its ``lines`` by ``item_id``, repeated ones once; an order
    without lines has an empty list."""
    documents = lines.groupBy("order_id").agg(F.array_sort(F.collect_set(F.struct(*LINE))).alias("lines"))
    nothing = F.array().cast(documents.schema["lines"].dataType)
    return orders.drop("arrival").join(documents, "order_id", "left").withColumn("lines", F.coalesce("lines", nothing))


def lines_without_order(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines whose order has not come, repeated ones once."""
    return lines.drop("arrival").join(orders.select("order_id"), "order_id", "left_anti").distinct()
