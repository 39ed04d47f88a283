"""Exact medians and robust outlier scores from counted values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.current import CURRENT_CTES_SQL
from tillflow.operators.joins import bounded
from tillflow.session import materialize


def exact_median(counted: DataFrame, group: str, value: str | Column, count: str) -> DataFrame:
    """Exact median of ``value`` per non-NULL ``group`` (mean of the two middle values when even).

    ``counted`` states in ``count`` how many rows hold a value. A group is
    therefore as large as its number of different values, however many rows
    it has.
    """
    return counted.where(F.col(group).isNotNull()).groupBy(group).agg(F.percentile(value, 0.5, F.col(count)).alias("median"))


def price_outliers(cur: DataFrame, scratch: str, threshold: float = 5.0) -> DataFrame:
    """Orders whose unit price is far from their product's median by the MAD-based robust z.

    robust_z = (amount - median) / (1.4826 * MAD); NULL (never reported) when
    the MAD is 0. Both medians come from one count of the orders per product
    and price, which is small because prices are whole cents.
    """
    rows = materialize(cur.where(F.col("product").isNotNull()).select("order_id", "product", "amount"), f"{scratch}/orders")
    prices = materialize(rows.groupBy("product", "amount").agg(F.count(F.lit(1)).alias("orders")), f"{scratch}/prices")
    medians = exact_median(prices, "product", "amount", "orders").withColumnRenamed("median", "median_price")
    distance = F.abs(F.col("amount") - F.col("median_price"))
    mads = exact_median(prices.join(medians, "product"), "product", distance, "orders").withColumnRenamed("median", "mad")
    typical = materialize(medians.join(mads, "product"), f"{scratch}/typical")
    robust_z = F.when(F.col("mad") != 0, (F.col("amount") - F.col("median_price")) / (F.lit(1.4826) * F.col("mad")))
    scored = rows.join(bounded(typical), "product").withColumn("robust_z", robust_z)
    return scored.where(F.abs("robust_z") > threshold).select(
        "order_id", "product", "amount", "median_price", "mad", "robust_z"
    )


# DuckDB SQL formulation of the robust price outliers.
PRICE_OUTLIERS_SQL = (
    "WITH "
    + CURRENT_CTES_SQL
    + """,
rows AS (SELECT order_id, product, amount FROM cur WHERE product IS NOT NULL),
med AS (SELECT product, median(amount) AS median_price FROM rows GROUP BY product),
dev AS (SELECT rows.*, median_price, abs(amount - median_price) AS a FROM rows JOIN med USING (product)),
mad AS (SELECT product, median(a) AS mad FROM dev GROUP BY product),
scored AS (SELECT order_id, product, amount, median_price, mad,
                  CASE WHEN mad <> 0 THEN (amount - median_price) / (1.4826 * mad) END AS robust_z
           FROM dev JOIN mad USING (product))
SELECT * FROM scored WHERE abs(robust_z) > 5
"""
)
