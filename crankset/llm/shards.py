"""Sharding a corpus by longest-processing-time scheduling.

Equal texts stay together.  Groups, largest first, go to the shard with the
least load so far, which a heap keeps at hand.  Only groups that matter for the
balance are scheduled one by one; the many small ones are first thrown into bins
by a hash, and a bin is scheduled like a group.  The schedule then has a bounded
number of entries, however many documents there are.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crankset.operators.windows import chunked_row_number
from crankset.session import saved

BINS_PER_SHARD = 256


def longest_first(loads: Iterable[tuple[int, int]], shards: int) -> dict[int, int]:
    """(unit, load) pairs to the shard of each unit; ties go by unit and shard number."""
    least = [(0, shard) for shard in range(shards)]
    placed = {}
    for unit, load in sorted(loads, key=lambda x: (-x[1], x[0])):
        total, shard = least[0]
        placed[unit] = shard
        heapq.heapreplace(least, (total + load, shard))
    return placed


def balanced_shards(documents: DataFrame, shards: int = 24, id_column: str = "doc_id",
                    text_column: str = "text", row_bytes: int = 8) -> DataFrame:
    """One row per document: id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the UTF-8 length of the text plus ``row_bytes``; shards get nearly
    equal sums of it.  Documents of equal text share a shard, null texts too.  A
    group larger than a shard's fair share has a shard nearly to itself.  ``slot``
    numbers the documents of a shard from 0 without gaps, in id order.

    Repeated rows get slots of their own.  A null text has only the row's bytes
    and no checksum.  An empty table gives an empty result; other columns are not
    read.
    """
    spark, text = documents.sparkSession, F.col(text_column)
    sized = saved(documents.select(
        F.col(id_column).alias("id"), (F.coalesce(F.octet_length(text), F.lit(0)) + row_bytes).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group")))
    groups = saved(sized.groupBy("group").agg(F.sum("size").alias("load")))
    bins = shards * BINS_PER_SHARD
    total = groups.agg(F.sum("load")).first()[0] or 0
    # At most ``bins`` groups can be this large, so both lists have a fixed bound.
    large = [tuple(r) for r in groups.where(F.col("load") * bins > total).select("group", "load").collect()]
    in_bin = F.pmod("group", F.lit(bins)).cast("long")
    small = [tuple(r) for r in groups.where(F.col("load") * bins <= total)
             .groupBy(in_bin.alias("bin")).agg(F.sum("load")).collect()]
    placed = longest_first([((0, unit), load) for unit, load in large] + [((1, unit), load) for unit, load in small],
                           shards)
    own = spark.createDataFrame([(u, s) for (kind, u), s in placed.items() if kind == 0], "group long, own int")
    shared = spark.createDataFrame([(u, s) for (kind, u), s in placed.items() if kind == 1], "bin long, shared int")
    sharded = saved(sized.withColumn("bin", in_bin).join(F.broadcast(own), "group", "left")
                    .join(F.broadcast(shared), "bin", "left")
                    .select("id", "size", "text_crc32", F.coalesce("own", "shared").alias("shard")))
    return (chunked_row_number(sharded, ["shard"], "id", ["text_crc32"], 4096)
            .select(F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("__row") - 1).alias("slot")))
