"""One sales table from two channels: the landed orders and the raw CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.dates import parse_date_text
from tillflow.functions.money import cents
from tillflow.operators.cleaning import clean_transactions
from tillflow.operators.joins import bounded
from tillflow.sources.csv import ingest_export_lines
from tillflow.sources.tables import SOURCE_COLUMNS

SALES_COLUMNS = [*SOURCE_COLUMNS, "total_value", "order_size"]


def export_sales(rows: DataFrame, product_list: DataFrame) -> DataFrame:
    """Cleaned sales of parsed export rows, brought to the names of the landed orders.

    Rows equal in all source columns are one sale sent twice. City and product
    lose surrounding spaces, and a product takes the listed spelling that equals
    it but for case. A date text that can't be read becomes NULL.
    """
    product = F.trim("product")
    # Names that differ in case only would match twice; the first one counts.
    spellings = product_list.groupBy(F.lower("product_name").alias("_name")).agg(F.min("product_name").alias("_spelling"))
    named = (
        rows.select(*SOURCE_COLUMNS)
        .distinct()
        .withColumns({"city": F.trim("city"), "product": product})
        .join(bounded(spellings), F.lower("product") == F.col("_name"), "left")
        .withColumn("product", F.coalesce("_spelling", "product"))
    )
    return clean_transactions(named).withColumn("order_date", parse_date_text("order_date")).select(*SALES_COLUMNS)


def merge_sales_channels(current: DataFrame, lines: DataFrame, product_list: DataFrame, out: str) -> DataFrame:
    """Write current orders and export sales as one table and compare the channels by city and product.

    The table lies under ``out/sales``, partitioned by ``channel`` ('landed' or
    'export'); malformed export lines are kept under ``out/export``. NULL cities
    and products are groups of their own.
    """
    parsed, _ = ingest_export_lines(lines, f"{out}/export")
    landed = current.select(F.lit("landed").alias("channel"), *SALES_COLUMNS)
    exported = export_sales(parsed, product_list).select(F.lit("export").alias("channel"), *SALES_COLUMNS)
    landed.unionByName(exported).write.mode("overwrite").partitionBy("channel").parquet(f"{out}/sales")
    return compare_channels(current.sparkSession.read.schema(landed.schema).parquet(f"{out}/sales"))


def compare_channels(sales: DataFrame) -> DataFrame:
    """Revenue and orders of both channels per city and product, and the customers they share."""
    landed = F.col("channel") == "landed"
    # One row per customer first, so that no customer's rows are gathered to count them as one.
    customers = sales.groupBy("city", "product", "customer_id").agg(
        *[F.sum(F.when(side, cents("total_value"))).alias(f"{name}_cents") for name, side in (("landed", landed), ("export", ~landed))],
        *[F.count_if(side).alias(f"{name}_orders") for name, side in (("landed", landed), ("export", ~landed))],
    )
    shared = F.col("customer_id").isNotNull() & (F.col("landed_orders") > 0) & (F.col("export_orders") > 0)
    return customers.groupBy("city", "product").agg(
        *[(F.coalesce(F.sum(f"{name}_cents"), F.lit(0)) / 100).alias(f"{name}_revenue") for name in ("landed", "export")],
        *[F.sum(f"{name}_orders").alias(f"{name}_orders") for name in ("landed", "export")],
        F.count_if(shared).alias("shared_customers"),
    )
