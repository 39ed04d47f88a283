"""Star-schema building blocks: dense surrogate keys, dimensions and key lookups."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.dates import day_of, month_of, weekday_name, year_of
from tillflow.functions.money import mean_money
from tillflow.session import materialize

# Dimensions up to this many rows are broadcast to the fact join; larger ones
# are joined by shuffle (the row count is taken from the stored dimension).
BROADCAST_MAX_ROWS = 2_000_000


def dense_keys(
    keys: DataFrame,
    order: str | Sequence[Column],
    key_name: str,
    scratch: str,
    total_name: str | None = None,
) -> DataFrame:
    """Number the rows 1..n in ``order`` (a column name means ascending, NULL first), with no gaps.

    Works for dimensions of any size without a single-task sort: the rows are
    range-partitioned and sorted within partitions; each row's partition and
    position are stored under ``scratch`` so the boundaries stay fixed even if
    a task is recomputed; a key is then its partition's offset (a running sum
    over one row per partition) plus its position. With ``total_name`` the
    row count n is added as a column too.
    """
    sort = [F.asc_nulls_first(order)] if isinstance(order, str) else list(order)
    tagged = (
        keys.repartitionByRange(*sort)
        .sortWithinPartitions(*sort)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono"))
    )
    stored = materialize(tagged, scratch)
    sizes = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
        F.sum("_size").over(Window.partitionBy(F.lit(0))).alias("_total"),
    )
    # One row per range partition: bounded by the partition count.
    numbered = stored.join(F.broadcast(offsets), "_part").withColumn(
        key_name,
        (F.col("_offset") + F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33) + 1).cast("long"),
    )
    if total_name:
        numbered = numbered.withColumn(total_name, F.col("_total").cast("long"))
    return numbered.drop("_part", "_mono", "_offset", "_total")


def city_dimension(staged: DataFrame, scratch: str) -> DataFrame:
    """One row per distinct staged city (NULL included) with a dense city_id."""
    cities = staged.select(F.col("city").alias("city_name")).distinct()
    return dense_keys(cities, "city_name", "city_id", scratch).select("city_id", "city_name")


def product_dimension(staged: DataFrame, scratch: str) -> DataFrame:
    """One row per distinct product with a dense product_id and its mean unit price."""
    products = staged.groupBy(F.col("product").alias("product_name")).agg(
        mean_money("amount").alias("avg_price")
    )
    return dense_keys(products, "product_name", "product_id", scratch).select(
        "product_id", "product_name", "avg_price"
    )


def date_dimension(staged: DataFrame, scratch: str) -> DataFrame:
    """One row per observed order date (NULL included) with a dense date_id and calendar columns."""
    dates = staged.select("order_date").distinct()
    keyed = dense_keys(dates, "order_date", "date_id", scratch)
    return keyed.select(
        "date_id",
        "order_date",
        year_of("order_date").alias("year"),
        month_of("order_date").alias("month"),
        day_of("order_date").alias("day"),
        weekday_name("order_date").alias("day_of_week"),
    )


def lookup_key(
    fact: DataFrame, dim: DataFrame, fact_col: str, dim_col: str, key_col: str, dim_rows: int | None = None
) -> DataFrame:
    """Left-join a dimension key onto each fact row by plain equality.

    A NULL natural key matches nothing and keeps a NULL key, even when the
    dimension has a NULL row, so failed lookups stay visible. The dimension is
    broadcast when its known row count is within ``BROADCAST_MAX_ROWS``.
    """
    side = dim.select(F.col(dim_col).alias("_lookup"), F.col(key_col))
    if dim_rows is not None and dim_rows <= BROADCAST_MAX_ROWS:
        side = F.broadcast(side)
    return fact.join(side, fact[fact_col] == side["_lookup"], "left").drop("_lookup")


FACT_COLUMNS = [
    "order_id", "customer_id", "city_id", "product_id", "date_id",
    "amount", "quantity", "total_value", "order_size",
]


def fact_sales(
    staged: DataFrame,
    dim_city: DataFrame,
    dim_product: DataFrame,
    dim_date: DataFrame,
    dim_rows: dict[str, int] | None = None,
) -> DataFrame:
    """One fact row per staged row, with city, product and date replaced by keys."""
    rows = dim_rows or {}
    out = lookup_key(staged, dim_city, "city", "city_name", "city_id", rows.get("dim_city"))
    out = lookup_key(out, dim_product, "product", "product_name", "product_id", rows.get("dim_product"))
    out = lookup_key(out, dim_date, "order_date", "order_date", "date_id", rows.get("dim_date"))
    return out.select(*FACT_COLUMNS)


def referential_integrity(fact: DataFrame, dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per foreign key: NULL keys, orphan keys and dimension rows never referenced.

    ``dims`` maps a foreign-key column to (dimension, key column).
    """
    parts = []
    for fk, (dim, key) in dims.items():
        keys = dim.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        # Fact side: NULL and orphan keys in one pass over a left join.
        fact_side = (
            fact.select(F.col(fk).alias("_fk"))
            .join(keys, F.col("_fk") == F.col("_k"), "left")
            .agg(
                F.count_if(F.col("_fk").isNull()).alias("null_rows"),
                F.count_if(F.col("_fk").isNotNull() & F.col("_k").isNull()).alias("orphan_rows"),
                F.lit(None).cast("long").alias("unused_dim_rows"),
            )
        )
        used = fact.where(F.col(fk).isNotNull()).select(F.col(fk).alias("_k")).distinct()
        dim_side = (
            dim.select(F.col(key).alias("_k"))
            .join(used, "_k", "left_anti")
            .agg(
                F.lit(None).cast("long").alias("null_rows"),
                F.lit(None).cast("long").alias("orphan_rows"),
                F.count(F.lit(1)).alias("unused_dim_rows"),
            )
        )
        both = fact_side.unionByName(dim_side).agg(
            *[F.max(c).alias(c) for c in ("null_rows", "orphan_rows", "unused_dim_rows")]
        )
        parts.append(both.select(F.lit(fk).alias("fk_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "fk_name",
        F.col("null_rows").cast("long").alias("null_rows"),
        F.col("orphan_rows").cast("long").alias("orphan_rows"),
        F.col("unused_dim_rows").cast("long").alias("unused_dim_rows"),
        (F.col("orphan_rows") == 0).alias("passed"),
    )


def customer_keys(rows: DataFrame, scratch: str) -> DataFrame:
    """Dense customer_key per distinct non-NULL customer_id, with its row count and first landing.

    The per-customer aggregate is partial, so a customer holding a large
    share of rows is combined map-side before the shuffle.
    """
    per_customer = (
        rows.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("landed_at").alias("first_landed_at"))
    )
    keyed = dense_keys(per_customer, "customer_id", "customer_key", scratch)
    return keyed.select(
        "customer_id", "customer_key", F.col("rows").cast("long").alias("rows"), "first_landed_at"
    )


# DuckDB SQL formulation of the customer keys over the landed orders.
CUSTOMER_KEYS_SQL = """
SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_key, rows, first_landed_at
FROM (SELECT customer_id, count(*) AS rows, min(landed_at) AS first_landed_at
      FROM pos_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
"""
