"""Figures over time, from the intervals in which customers are active or order versions hold.

Each interval adds to the totals where it starts and takes off where it ends;
running sums over the calendar then give the state at every point. So neither a
customer nor an order is multiplied by the days or months that it spans.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.dates import month_start, strict_date, utc_day
from tillflow.functions.money import cents, line_total, positive
from tillflow.operators.current import CURRENT_CTES_SQL


def rolling_active_customers(orders: DataFrame, window_days: int = 30) -> DataFrame:
    """Per city and day, the distinct customers and the orders of the ``window_days`` days that end with it.

    Orders without a customer or date play no part; a NULL city is a series of
    its own. There is a row for each day whose window holds an order, up to the
    latest date of all cities.
    """
    # A customer's many orders of one day are one row from here on.
    days = (
        orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("city", "customer_id", F.col("order_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .withColumn("following", F.lead("day").over(Window.partitionBy("city", "customer_id").orderBy("day")))
    )
    over = F.date_add("day", window_days)
    # The customer counts from this day until the window has passed or the next order takes over.
    starts = F.struct("day", F.lit(1).alias("customers"), "orders")
    ends = F.struct(F.least(over, "following").alias("day"), F.lit(-1).alias("customers"), F.lit(0).cast("long").alias("orders"))
    leaves = F.struct(over.alias("day"), F.lit(0).alias("customers"), (-F.col("orders")).alias("orders"))
    changes = (
        days.select("city", F.explode(F.array(starts, ends, leaves)).alias("change"))
        .groupBy("city", "change.day")
        .agg(
            F.sum("change.customers").alias("customers"),
            F.sum("change.orders").alias("orders"),
            F.max(F.when(F.col("change.customers") > 0, F.col("change.day"))).alias("ordered"),
        )
    )
    # From here on there are at most as many rows as cities times days.
    cities = changes.groupBy("city").agg(F.min("day").alias("first_day"), F.max("day").alias("end_day"), F.max("ordered").alias("ordered"))
    cities = cities.withColumn("last_day", F.max("ordered").over(Window.partitionBy(F.lit(0))))
    calendar = cities.select("city", F.explode(F.sequence("first_day", F.least("end_day", "last_day"))).alias("day"))
    calendar = calendar.select("city", "day", F.lit(0).alias("customers"), F.lit(0).alias("orders"), F.lit(True).alias("listed"))
    both = changes.drop("ordered").withColumn("listed", F.lit(False)).unionByName(calendar)
    # Days after the latest order only hold what leaves the windows; they aren't listed.
    totals = both.groupBy("city", "day").agg(*[F.sum(c).alias(c) for c in ("customers", "orders")], F.max("listed").alias("listed"))
    so_far = Window.partitionBy("city").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = totals.select(
        "city", "day", F.sum("customers").over(so_far).alias("active_customers"), F.sum("orders").over(so_far).alias("orders"), "listed"
    )
    return state.where("orders > 0 AND listed").drop("listed")


def revenue_restatement(rows: DataFrame, first_landing: datetime, last_landing: datetime) -> DataFrame:
    """What was known of each month's revenue at every month-end close, and how it changed since the close before.

    ``rows`` are all versions of valid batches, ``first_landing`` and
    ``last_landing`` the landing times between which closes are reported. At the
    close, midnight UTC on the first of a month, an order has the values of its
    latest version landed before it, and is absent if those are invalid.
    """

    def close_after(time: Column) -> Column:
        return F.add_months(month_start(utc_day(time)), 1)

    versions = Window.partitionBy("order_id").orderBy("landed_at", "batch_id")
    valid = positive("amount") & positive("quantity")
    dated = rows.where("order_id IS NOT NULL").select(
        month_start(F.when(valid, strict_date("order_date"))).alias("sales_month"),
        cents(line_total("amount", "quantity")).alias("cents"),
        close_after(F.col("landed_at")).alias("known_from"),
        close_after(F.lead("landed_at").over(versions)).alias("known_until"),
    )
    held = dated.where("sales_month IS NOT NULL AND (known_until IS NULL OR known_from < known_until)")
    starts = F.struct(F.col("known_from").alias("close_date"), "cents", F.lit(1).alias("orders"))
    ends = F.struct(F.col("known_until").alias("close_date"), (-F.col("cents")).alias("cents"), F.lit(-1).alias("orders"))
    changes = (
        held.select("sales_month", F.explode(F.array(starts, ends)).alias("change"))
        .where("change.close_date IS NOT NULL")
        .groupBy("sales_month", "change.close_date")
        .agg(F.sum("change.cents").alias("cents"), F.sum("change.orders").alias("orders"))
    )
    # At most one row per pair of months from here on.
    closes = F.sequence(close_after(F.lit(first_landing)), close_after(F.lit(last_landing)), F.expr("INTERVAL 1 MONTH"))
    months = changes.select("sales_month").distinct().select("sales_month", F.explode(closes).alias("close_date"))
    every = changes.unionByName(months.select("sales_month", "close_date", F.lit(0).alias("cents"), F.lit(0).alias("orders")))
    totals = every.groupBy("sales_month", "close_date").agg(F.sum("cents").alias("cents"), F.sum("orders").alias("orders"))
    in_order = Window.partitionBy("sales_month").orderBy("close_date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = totals.select("sales_month", "close_date", F.sum("cents").over(so_far).alias("cents"), F.sum("orders").over(so_far).alias("orders"))
    before = F.when(F.lag("orders").over(in_order) > 0, F.lag("cents").over(in_order))
    return known.withColumn("before", before).where("orders > 0").select(
        "close_date",
        "sales_month",
        (F.col("cents") / 100).alias("revenue"),
        "orders",
        ((F.col("cents") - F.col("before")) / 100).alias("restated"),
    )


# DuckDB SQL formulation: every window counted by itself.
ROLLING_ACTIVE_CUSTOMERS_SQL = (
    "WITH "
    + CURRENT_CTES_SQL
    + """,
dated AS (SELECT city, customer_id, order_date FROM cur WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
cities AS (SELECT city, min(order_date) AS first_day, max(order_date) AS last_day FROM dated GROUP BY city),
days AS (SELECT city, CAST(unnest(generate_series(first_day, least(last_day + 29, (SELECT max(order_date) FROM dated)), INTERVAL 1 DAY)) AS DATE) AS day
         FROM cities)
SELECT y.city, y.day, count(DISTINCT d.customer_id) AS active_customers, count(*) AS orders
FROM days y JOIN dated d ON d.city IS NOT DISTINCT FROM y.city AND d.order_date BETWEEN y.day - 29 AND y.day
GROUP BY y.city, y.day
"""
)
