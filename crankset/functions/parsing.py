"""Safe parsing of landed text: JSON fields, ISO-8601 instants and typed casts.

Everything returns null instead of failing the job, so bad records can be
routed to a quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An ISO-8601 instant in UTC: date, 'T', time with optional fraction, then Z
# or a zero offset.
ISO_UTC_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]00:?00)$"


def iso_utc_instant(text: Column) -> Column:
    """The instant written by an ISO-8601 UTC string; null when it is not one."""
    return F.when(text.rlike(ISO_UTC_INSTANT), text.try_cast("timestamp"))


# Reject reasons of a tick message, in the order they are tested.
TICK_REASONS = ("bad_json", "bad_symbol", "bad_price", "bad_qty", "bad_time")


def parse_tick_fields(df: DataFrame, body: str = "body") -> DataFrame:
    """Add the typed tick fields and ``reason`` (first failing check or null).

    The body must be one JSON object and nothing else.  ``sym`` must be a JSON
    string, ``px`` and ``qty`` JSON numbers and ``qty`` a whole one (10 or 10.0),
    ``ts`` an ISO-8601 UTC instant.  Fields of nested objects do not count.

    The parser stops at the end of the first value, so the body is read inside an
    object whose last field only appears if nothing but the body stands before it.
    """
    wrapped = F.concat(F.lit('{"message":'), F.col(body), F.lit(',"end":true}'))
    parsed = df.select("*", F.try_parse_json(wrapped).alias("__v"))

    def field(name: str, kind: str) -> Column:
        return F.try_variant_get("__v", f"$.message{name}", kind)

    def json_type(name: str) -> Column:
        return F.coalesce(F.schema_of_variant(field(name, "variant")), F.lit(""))

    def number(name: str) -> Column:
        return F.when(json_type(name).rlike(r"^(BIGINT|DOUBLE|FLOAT|DECIMAL)"), field(name, "double"))

    amount = number(".qty")
    typed = parsed.select(
        *df.columns, F.when(json_type(".sym") == "STRING", field(".sym", "string")).alias("symbol"),
        number(".px").alias("price"), F.when(amount == F.floor(amount), field(".qty", "bigint")).alias("qty"),
        iso_utc_instant(field(".ts", "string")).alias("event_time"), field(".venue", "string").alias("venue"),
        (json_type("").startswith("OBJECT") & F.coalesce(F.try_variant_get("__v", "$.end", "boolean"), F.lit(False))
         ).alias("__whole"))
    reason = (F.when(~F.col("__whole"), "bad_json").when(F.col("symbol").isNull(), "bad_symbol")
              .when(F.col("price").isNull(), "bad_price").when(F.col("qty").isNull(), "bad_qty")
              .when(F.col("event_time").isNull(), "bad_time"))
    return typed.select("*", reason.alias("reason")).drop("__whole")
