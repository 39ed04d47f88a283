"""Row cleaning and the city-by-product sales summary."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.money import cents, line_total, mean_money, positive, sql_mean_money, sql_round2, sql_sum_money, sum_money
from tillflow.functions.text import upper_name
from tillflow.sources.tables import CLEAN_COLUMNS


def keep_positive(df: DataFrame, columns: Sequence[str] = ("amount", "quantity")) -> DataFrame:
    """Keep rows whose columns are all above 0; NULL or NaN drops the row."""
    cond = None
    for c in columns:
        cond = positive(c) if cond is None else cond & positive(c)
    return df.where(cond)


def order_size(quantity: str | Column) -> Column:
    """'bulk' from 4 units, 'medium' from 2, otherwise 'single' (NULL included)."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return F.when(q >= 4, "bulk").when(q >= 2, "medium").otherwise("single")


def clean_transactions(df: DataFrame) -> DataFrame:
    """Drop non-positive rows, upper-case the city, add total_value and order_size.

    Repeated rows stay; nothing is deduplicated. Filter and projection fuse
    into one codegen stage and the predicates reach the Parquet scan.
    """
    kept = keep_positive(df, ("amount", "quantity"))
    return kept.withColumns(
        {
            "city": upper_name("city"),
            "total_value": line_total("amount", "quantity"),
            "order_size": order_size("quantity"),
        }
    ).select(*[c for c in CLEAN_COLUMNS if c in kept.columns or c in ("total_value", "order_size")])


def aggregate_sales(clean: DataFrame, keys: Sequence[str] = ("city", "product")) -> DataFrame:
    """Revenue, mean unit price, units and order count per key.

    total_revenue is the exact sum of the rounded line totals; avg_price is the
    unweighted mean unit price, rounded half up; order_count counts non-NULL
    order ids, repeats included. NULL keys form their own group.
    """
    return clean.groupBy(*keys).agg(
        sum_money("total_value").alias("total_revenue"),
        mean_money("amount").alias("avg_price"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.count("order_id").cast("long").alias("order_count"),
    )


def batch_totals(clean: DataFrame, keys: Sequence[str] = ("city", "product")) -> DataFrame:
    """Exact sums and counts per batch and key, from which :func:`merge_totals` gets the summary of any set of batches."""
    return clean.groupBy("batch_id", *keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(cents("total_value")).alias("revenue_cents"),
        F.sum(F.col("amount").cast("decimal(18,6)")).alias("price_sum"),
        F.count("amount").alias("prices"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.count("order_id").alias("order_count"),
    )


def merge_totals(totals: DataFrame, keys: Sequence[str] = ("city", "product")) -> DataFrame:
    """The same summary as :func:`aggregate_sales`, from the totals of single batches."""
    # The types of an average over the rows themselves, so that both round alike.
    mean = F.sum("price_sum").cast("decimal(28,6)") / F.sum("prices").cast("decimal(20,0)")
    return totals.groupBy(*keys).agg(
        (F.sum("revenue_cents") / 100.0).cast("double").alias("total_revenue"),
        F.round(mean.cast("decimal(22,10)"), 2).cast("double").alias("avg_price"),
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("order_count").alias("order_count"),
    )


# DuckDB SQL formulation of clean_transactions over the landed orders.
CLEAN_TRANSACTIONS_SQL = f"""
SELECT order_id, customer_id, product, upper(city) AS city, amount, quantity, order_date,
       {sql_round2('amount * quantity')} AS total_value,
       CASE WHEN quantity >= 4 THEN 'bulk' WHEN quantity >= 2 THEN 'medium' ELSE 'single' END AS order_size,
       batch_id
FROM pos_orders
WHERE amount > 0 AND NOT isnan(amount) AND quantity > 0
"""

# DuckDB SQL formulation of aggregate_sales over all cleaned landed rows.
AGGREGATE_SALES_SQL = f"""
WITH c AS ({CLEAN_TRANSACTIONS_SQL})
SELECT city, product,
       {sql_sum_money('total_value')} AS total_revenue,
       {sql_mean_money('amount')} AS avg_price,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(order_id) AS order_count
FROM c GROUP BY city, product
"""

# DuckDB SQL formulation of keep_positive over the landed orders.
FILTER_POSITIVE_SQL = """
SELECT * FROM pos_orders
WHERE amount > 0 AND NOT isnan(amount) AND quantity > 0
"""
