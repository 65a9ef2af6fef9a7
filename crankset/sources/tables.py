"""The retail tables: declared schemas and a loader.

Every table is one Parquet dataset named ``<table>.parquet`` inside a data
folder.  Reads go through ``spark.read.parquet`` so that Catalyst prunes
columns and pushes filters into the scan; nothing here touches the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_INT = T.IntegerType()
_LONG = T.LongType()
_STR = T.StringType()
_DATE = T.DateType()
_TS = T.TimestampType()
_MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "brands": _schema(("brand_id", _INT), ("brand_name", _STR)),
    "categories": _schema(("category_id", _INT), ("category_name", _STR)),
    "stores": _schema(("store_id", _INT), ("store_name", _STR), ("phone", _STR),
                      ("email", _STR), ("street", _STR), ("city", _STR),
                      ("state", _STR), ("zip_code", _STR)),
    "staffs": _schema(("staff_id", _INT), ("first_name", _STR), ("last_name", _STR),
                      ("email", _STR), ("phone", _STR), ("active", T.ByteType()),
                      ("store_id", _INT), ("manager_id", _INT)),
    "products": _schema(("product_id", _INT), ("product_name", _STR), ("brand_id", _INT),
                        ("category_id", _INT), ("model_year", T.ShortType()),
                        ("list_price", _MONEY)),
    "stocks": _schema(("store_id", _INT), ("product_id", _INT), ("quantity", _INT)),
    "shoppers": _schema(("customer_id", _LONG), ("first_name", _STR), ("last_name", _STR),
                        ("phone", _STR), ("email", _STR), ("street", _STR),
                        ("city", _STR), ("state", _STR), ("zip_code", _STR)),
    "shop_orders": _schema(("order_id", _LONG), ("customer_id", _LONG),
                           ("order_status", T.ByteType()), ("order_date", _DATE),
                           ("required_date", _DATE), ("shipped_date", _DATE),
                           ("store_id", _INT), ("staff_id", _INT)),
    "order_lines": _schema(("order_id", _LONG), ("item_id", _INT), ("product_id", _INT),
                           ("quantity", _INT), ("list_price", _MONEY),
                           ("discount", T.DecimalType(4, 2))),
    "shopper_updates": _schema(("change_id", _LONG), ("customer_id", _LONG), ("op", _STR),
                               ("seq", _LONG), ("changed_at", _TS), ("batch_id", _LONG),
                               ("first_name", _STR), ("last_name", _STR), ("email", _STR),
                               ("phone", _STR), ("city", _STR), ("state", _STR)),
    "price_ticks": _schema(("msg_id", _LONG), ("partition_no", _INT), ("msg_key", _STR),
                           ("body", _STR), ("arrived_at", _TS)),
    "api_payloads": _schema(("payload_id", _LONG), ("source", _STR), ("request_key", _STR),
                            ("requested_for", _DATE), ("fetched_at", _TS),
                            ("status_code", _INT), ("body", _STR)),
}

RETAIL_TABLES = tuple(SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Attribute access to the tables of one data folder.

    ``Tables(spark, path).shop_orders`` is a lazy scan of
    ``path/shop_orders.parquet``.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)
