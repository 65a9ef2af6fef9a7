"""Landed API responses to typed tables: hourly weather and exchange rates.

Bodies are parsed with ``from_json`` against a declared schema; payloads that
are not usable go to a quarantine with a reason.  "Latest fetch wins" is a
grouped ``max`` over ``struct(fetched_at, payload_id, ...)`` (partial
aggregation, no window), and the winners are exploded into rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


WEATHER_BODY_SCHEMA = ("station string, lat double, lon double, tz string, "
                       "hourly struct<time: array<string>, temp_c: array<double>, "
                       "precip_mm: array<double>>")
FX_BODY_SCHEMA = "base string, date string, rates map<string, double>"


def screen_weather(payloads: DataFrame) -> DataFrame:
    """Weather payloads with the parsed ``hourly`` arrays and a ``reason`` that
    is null for good payloads."""
    body = F.from_json("body", WEATHER_BODY_SCHEMA)
    hourly = body["hourly"]
    n = F.size(hourly["time"])
    arrays_ok = (hourly["time"].isNotNull() & hourly["temp_c"].isNotNull() &
                 hourly["precip_mm"].isNotNull() & (F.size(hourly["temp_c"]) == n) &
                 (F.size(hourly["precip_mm"]) == n))
    reason = (F.when(F.col("status_code") != 200, F.concat(F.lit("http_"),
                                                            F.col("status_code").cast("string")))
              .when(F.from_json("body", "map<string,string>").isNull(), "bad_json")
              .when(~arrays_ok, "bad_arrays"))
    return (payloads.where(F.col("source") == "weather")
            .select("payload_id", "request_key", "requested_for", "fetched_at", "status_code",
                    "body", hourly.alias("hourly"), reason.alias("reason")))


def weather_rows(checked: DataFrame) -> DataFrame:
    """One row per station and hour from the latest good payload of each
    (station, day) request."""
    good = checked.where(F.col("reason").isNull())
    latest = (good.groupBy("request_key", "requested_for")
              .agg(F.max(F.struct("fetched_at", "payload_id", "hourly")).alias("w")))
    points = latest.select(F.col("request_key").alias("station"),
                           F.explode(F.arrays_zip("w.hourly.time", "w.hourly.temp_c",
                                                  "w.hourly.precip_mm")).alias("p"))
    obs_text = F.col("p.time")
    return points.select(
        "station",
        F.concat(obs_text, F.lit(":00Z")).try_cast("timestamp").alias("obs_time"),
        F.col("p.temp_c").cast("double").alias("temp_c"),
        F.col("p.precip_mm").cast("double").alias("precip_mm"),
        F.substring(obs_text, 1, 10).try_cast("date").alias("obs_date"))


def screen_fx(payloads: DataFrame) -> DataFrame:
    body = F.from_json("body", FX_BODY_SCHEMA)
    reason = (F.when(F.col("status_code") != 200, F.concat(F.lit("http_"),
                                                            F.col("status_code").cast("string")))
              .when(F.from_json("body", "map<string,string>").isNull(), "bad_json")
              .when(body["rates"].isNull(), "no_rates"))
    return (payloads.where(F.col("source") == "fx")
            .select("payload_id", "request_key", "requested_for", "fetched_at", "status_code",
                    "body", body["rates"].alias("rates"), reason.alias("reason")))


def fx_candidates(checked: DataFrame) -> DataFrame:
    """One candidate rate per good payload and quote currency; null rates dropped."""
    good = checked.where(F.col("reason").isNull())
    return (good.select(F.col("request_key").alias("base"), F.col("requested_for")
                        .alias("rate_date"), "fetched_at", "payload_id",
                        F.explode("rates").alias("quote", "rate"))
            .where(F.col("rate").isNotNull()))


def upsert_rates(current: DataFrame | None, candidates: DataFrame) -> DataFrame:
    """Merge candidate rates into a rates table: per (base, quote, rate_date)
    the latest fetch wins (ties to the higher payload id).  Re-applying the
    same candidates changes nothing."""
    cols = ["base", "quote", "rate_date", "rate", "fetched_at", "payload_id"]
    both = candidates.select(*cols)
    if current is not None:
        both = current.select(*cols).unionByName(both)
    winner = F.max(F.struct("fetched_at", "payload_id", "rate")).alias("w")
    return (both.groupBy("base", "quote", "rate_date").agg(winner)
            .select("base", "quote", "rate_date", F.col("w.rate").alias("rate"),
                    F.col("w.fetched_at").alias("fetched_at"),
                    F.col("w.payload_id").alias("payload_id")))
