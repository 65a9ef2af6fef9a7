"""How stock prices move together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crankset.session import saved
from crankset.sources.tables import Tables
from crankset.streaming.ticks import kept_ticks


def daily_closes(ticks: DataFrame) -> DataFrame:
    """(symbol, day, close): the last price known at the end of each UTC day, from a
    symbol's first day to the last day of all symbols.  ``day`` counts from 1970.

    Ticks are reduced to one row per symbol and day before anything is ordered.
    """
    day = F.floor(F.unix_seconds("event_time") / 86400).cast("int")
    traded = saved(ticks.groupBy("symbol", day.alias("day"))
                   .agg(F.max(F.struct("event_time", "msg_id", "price")).alias("last")).select("symbol", "day", "last.price"))
    end = traded.agg(F.max("day").alias("end"))
    days = traded.groupBy("symbol").agg(F.min("day").alias("start")).crossJoin(F.broadcast(end)) \
        .select("symbol", F.explode(F.sequence("start", "end")).alias("day"))
    so_far = Window.partitionBy("symbol").orderBy("day")
    return days.join(traded, ["symbol", "day"], "left") \
        .select("symbol", "day", F.last("price", ignorenulls=True).over(so_far).alias("close"))


def daily_returns(closes: DataFrame) -> DataFrame:
    """(symbol, day, change): the close over the day before's, less 1; none on the
    first day and after a close of 0."""
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("day"))
    return closes.withColumn("change", F.try_divide("close", before) - 1).where("change is not null") \
        .select("symbol", "day", "change")


def symbol_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correlation of daily returns for every two symbols with two common days.

    It is null where one of the two never changes its return.  The pairs grow with
    the number of listed symbols and days, not with the ticks.
    """
    returns = saved(daily_returns(daily_closes(kept_ticks(Tables(spark, data_dir).price_ticks))))
    a = returns.toDF("symbol_a", "day", "a")
    b = returns.toDF("symbol_b", "day", "b")
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    spread = F.stddev_pop("a") * F.stddev_pop("b")
    return a.join(b, "day").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b").agg(
        F.count(F.lit(1)).alias("days"), F.when(varies, F.try_divide(F.covar_pop("a", "b"), spread)).alias("correlation")) \
        .where("days >= 2")
