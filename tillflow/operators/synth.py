"""Seeded stand-in sales tables of any size.

Every draw is a hash of (seed, column, order_id), so the rows do not depend on
the cluster size or the partition count. Products and cities are joined to the
rows by a drawn position in their lists, which may be of any length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.dates import date_offset_text
from tillflow.functions.draws import draw_cents, draw_index, draw_integer


def _numbered(accepted: DataFrame, columns: dict[str, str], index: str) -> DataFrame:
    """The distinct rows of an accepted list, numbered from 0 in their own order."""
    names = list(columns.values())
    rows = accepted.select(*(F.col(c).alias(n) for c, n in columns.items())).distinct()
    return rows.withColumn(index, (F.row_number().over(Window.orderBy(*names)) - 1).cast("long"))


def generate_sales(
    spark: SparkSession,
    product_list: DataFrame,
    city_list: DataFrame,
    n: int = 5000,
    seed: int = 42,
    customers: int = 1000,
    start: str = "2026-01-01",
    days: int = 181,
    partitions: int | None = None,
) -> DataFrame:
    """One row per order_id 1..n, each column drawn uniformly and independently.

    product from the product list, city from the city list, amount uniform in
    the product's listed price range at 2 places, customer_id in 1..customers,
    quantity in 1..5 and order_date over ``days`` days from ``start``.
    ``partitions`` only changes how the work is split, never the rows.
    """
    products = _numbered(product_list, {"product_name": "product", "price_low": "_low", "price_high": "_high"}, "_product")
    cities = _numbered(city_list, {"city_name": "city"}, "_city")
    ids = F.col("id")
    drawn = spark.range(1, n + 1, numPartitions=partitions).select(
        ids,
        draw_index(seed, "product", ids, products.count()).cast("long").alias("_product"),
        draw_index(seed, "city", ids, cities.count()).cast("long").alias("_city"),
    )
    base = drawn.join(products, "_product").join(cities, "_city")
    return base.select(
        F.col("id").alias("order_id"),
        draw_integer(seed, "customer_id", ids, 1, customers).alias("customer_id"),
        "product",
        "city",
        draw_cents(seed, "amount", ids, F.col("_low").cast("double"), F.col("_high").cast("double")).alias("amount"),
        draw_integer(seed, "quantity", ids, 1, 5).alias("quantity"),
        date_offset_text(start, draw_index(seed, "order_date", ids, days)).alias("order_date"),
    )
