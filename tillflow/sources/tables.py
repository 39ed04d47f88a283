"""Declared schemas of the retail tables and readers for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The seven columns of a point-of-sale export, in export order.
SOURCE_COLUMNS = ["order_id", "customer_id", "product", "city", "amount", "quantity", "order_date"]

SALES_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("order_date", T.StringType()),
    ]
)

POS_ORDERS_SCHEMA = T.StructType(
    SALES_SCHEMA.fields
    + [
        T.StructField("batch_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)
POS_COLUMNS = [f.name for f in POS_ORDERS_SCHEMA.fields]

CLEAN_COLUMNS = SOURCE_COLUMNS + ["total_value", "order_size", "batch_id"]

CLEAN_SCHEMA = T.StructType(
    SALES_SCHEMA.fields
    + [
        T.StructField("total_value", T.DoubleType()),
        T.StructField("order_size", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

AGGREGATED_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("total_quantity", T.LongType()),
        T.StructField("order_count", T.LongType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_pos_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pos_orders").select(*POS_COLUMNS)


def read_city_list(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "city_list")


def read_product_list(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_list")
