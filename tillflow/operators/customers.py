"""Customer-level reports: profiles, RFM scores, retention and buying cycles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.dates import month_of, month_start, year_of
from tillflow.functions.money import cents, sql_sum_money, sum_money
from tillflow.operators.current import CURRENT_CTES_SQL
from tillflow.operators.dimensional import dense_keys


def customer_summary(cur: DataFrame) -> DataFrame:
    """One profile row per customer: dates, orders, units, revenue and breadth."""
    return (
        cur.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.count(F.lit(1)).cast("long").alias("orders"),
            F.sum("quantity").cast("long").alias("units"),
            sum_money("total_value").alias("revenue"),
            F.count_distinct("product").cast("long").alias("products"),
            F.count_distinct("city").cast("long").alias("cities"),
            F.count_distinct("order_date").cast("long").alias("active_days"),
        )
    )


def ntile_of(position: Column, total: Column, groups: int = 5) -> Column:
    """Group 1..groups of a 1-based position among ``total`` rows, as SQL's NTILE splits them:
    consecutive groups as equal as possible, earlier groups larger by at most one."""
    q = F.floor(total / groups)
    r = total - q * groups
    big = r * (q + 1)
    return F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((position - big - 1) / q) + 1
    ).cast("long")


def customer_rfm(cur: DataFrame, scratch: str, as_of: str = "2026-06-30") -> DataFrame:
    """Recency, frequency and monetary scores 1..5 per customer (5 is best).

    Each score needs every customer's position in a global order. Positions
    come from :func:`dense_keys`, a range-partitioned numbering, so no step
    sorts all customers in one task.
    """
    per = (
        cur.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.datediff(F.to_date(F.lit(as_of)), F.max("order_date")).cast("long").alias("recency_days"),
            F.count(F.lit(1)).cast("long").alias("frequency"),
            F.sum(cents("total_value")).alias("_cents"),
        )
    )
    r = dense_keys(per, [F.desc("recency_days"), F.asc("customer_id")], "_pos", f"{scratch}/recency", "_n")
    r = r.select(*per.columns, ntile_of(F.col("_pos"), F.col("_n")).alias("r_score"))
    f = dense_keys(r, [F.asc("frequency"), F.asc("customer_id")], "_pos", f"{scratch}/frequency", "_n")
    f = f.select(*r.columns, ntile_of(F.col("_pos"), F.col("_n")).alias("f_score"))
    m = dense_keys(f, [F.asc("_cents"), F.asc("customer_id")], "_pos", f"{scratch}/monetary", "_n")
    m = m.select(*f.columns, ntile_of(F.col("_pos"), F.col("_n")).alias("m_score"))
    return m.select(
        "customer_id",
        "recency_days",
        "frequency",
        (F.col("_cents") / 100.0).alias("monetary"),
        "r_score",
        "f_score",
        "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")).alias("rfm"),
    )


def _customer_months(cur: DataFrame) -> DataFrame:
    """Distinct (customer, month) activity with the customer's first month.

    Deduplicating first bounds each customer's window partition by the
    number of months, however many orders a customer (such as a shared
    account) holds.
    """
    active = (
        cur.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", month_start("order_date").alias("month"))
        .distinct()
    )
    return active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))


def repeat_customer_rate(cur: DataFrame) -> DataFrame:
    """Per month: ordering customers, new ones (first month) and returning ones."""
    cm = _customer_months(cur)
    agg = cm.groupBy("month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("month") == F.col("cohort_month")).alias("new_customers"),
    )
    return agg.select(
        year_of("month").alias("year"),
        month_of("month").alias("month"),
        F.col("customers").cast("long").alias("customers"),
        F.col("new_customers").cast("long").alias("new_customers"),
        (F.col("customers") - F.col("new_customers")).cast("long").alias("returning_customers"),
        ((F.col("customers") - F.col("new_customers")) / F.col("customers")).alias("repeat_rate"),
    )


def cohort_retention(cur: DataFrame) -> DataFrame:
    """Active customers per first-order month cohort and months since, with retention."""
    cm = _customer_months(cur).withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("long")
    )
    active = cm.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = active.where(F.col("months_since") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size")
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        F.col("active_customers").cast("long").alias("active_customers"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def customer_order_gaps(cur: DataFrame, as_of: str = "2026-06-30") -> DataFrame:
    """Gaps in days between a customer's consecutive distinct order dates, summarised."""
    days = (
        cur.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", "order_date")
        .distinct()
    )
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("_gap", F.datediff("order_date", F.lag("order_date").over(w)))
    agg = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.avg("_gap").alias("mean_gap_days"),
        F.max("_gap").alias("max_gap_days"),
        F.max("order_date").alias("_last"),
    )
    return agg.where(F.col("active_days") >= 2).select(
        "customer_id",
        F.col("active_days").cast("long").alias("active_days"),
        F.col("mean_gap_days").cast("double").alias("mean_gap_days"),
        F.col("max_gap_days").cast("long").alias("max_gap_days"),
        F.datediff(F.to_date(F.lit(as_of)), "_last").cast("long").alias("days_since_last"),
    )


# DuckDB SQL formulations over the current orders.
_CUR = "WITH " + CURRENT_CTES_SQL

CUSTOMER_SUMMARY_SQL = _CUR + f"""
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(*) AS orders, sum(quantity) AS units, {sql_sum_money('total_value')} AS revenue,
       count(DISTINCT product) AS products, count(DISTINCT city) AS cities,
       count(DISTINCT order_date) AS active_days
FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_RFM_SQL = _CUR + f""",
per AS (SELECT customer_id, datediff('day', max(order_date), DATE '2026-06-30') AS recency_days,
               count(*) AS frequency, {sql_sum_money('total_value')} AS monetary
        FROM cur WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id),
scored AS (SELECT *, ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS r_score,
                     ntile(5) OVER (ORDER BY frequency, customer_id) AS f_score,
                     ntile(5) OVER (ORDER BY monetary, customer_id) AS m_score
           FROM per)
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm
FROM scored
"""

_CUSTOMER_MONTHS_SQL = """,
cm AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
       FROM cur WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM cm GROUP BY customer_id)
"""

REPEAT_CUSTOMER_RATE_SQL = _CUR + _CUSTOMER_MONTHS_SQL + """
SELECT year(month) AS year, month(month) AS month, count(*) AS customers,
       count(*) FILTER (WHERE month = cohort_month) AS new_customers,
       count(*) FILTER (WHERE month <> cohort_month) AS returning_customers,
       count(*) FILTER (WHERE month <> cohort_month) / count(*) AS repeat_rate
FROM cm JOIN cohorts USING (customer_id) GROUP BY ALL
"""

COHORT_RETENTION_SQL = _CUR + _CUSTOMER_MONTHS_SQL + """,
active AS (SELECT cohort_month, datediff('month', cohort_month, month) AS months_since, count(*) AS active_customers
           FROM cm JOIN cohorts USING (customer_id) GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, months_since, active_customers, cohort_size, active_customers / cohort_size AS retention
FROM active JOIN sizes USING (cohort_month)
"""

CUSTOMER_ORDER_GAPS_SQL = _CUR + """,
days AS (SELECT DISTINCT customer_id, order_date FROM cur WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
gaps AS (SELECT customer_id, order_date,
                datediff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date), order_date) AS gap
         FROM days)
SELECT customer_id, count(*) AS active_days, avg(gap) AS mean_gap_days, max(gap) AS max_gap_days,
       datediff('day', max(order_date), DATE '2026-06-30') AS days_since_last
FROM gaps GROUP BY customer_id HAVING count(*) >= 2
"""
