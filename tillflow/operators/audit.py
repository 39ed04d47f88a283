"""Audits of landed data: repeated orders, corrections, lateness, date and name hygiene."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.dates import parse_date_text, sql_parse_date_text, utc_day
from tillflow.functions.money import cents, line_total, present, sql_round2, sum_money
from tillflow.functions.text import match_key
from tillflow.operators.quality import BATCH_RULE_NAMES, GATE_CTES_SQL, reasons_column, with_unique_flag
from tillflow.operators.joins import bounded
from tillflow.sources.tables import SOURCE_COLUMNS

VERSION_COLUMNS = [c for c in SOURCE_COLUMNS if c != "order_id"]


def parse_order_dates(rows: DataFrame) -> DataFrame:
    """Each distinct non-NULL order_date text, the date it reads as (or NULL) and its rows."""
    per_text = (
        rows.where(F.col("order_date").isNotNull())
        .groupBy(F.col("order_date").alias("order_date_text"))
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
    )
    return per_text.select("order_date_text", parse_date_text("order_date_text").alias("parsed"), "rows")


def duplicate_order_report(rows: DataFrame) -> DataFrame:
    """Order ids held by more than one landed row: rows, batches, versions and landing span.

    A version is a distinct combination of the source columns, NULL equal to
    NULL and NaN to NaN (grouping semantics). Some batch holds the id twice
    exactly when the id has more rows than batches.

    Counting distinct values copies every row several times, so only the rows of
    ids that were found to be repeated get there.
    """
    known = rows.where(F.col("order_id").isNotNull())
    repeated = known.groupBy("order_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("order_id")
    per = (
        known.join(repeated.hint("shuffle_hash"), "order_id", "left_semi")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("batch_id").alias("batches"),
            F.count_distinct(F.struct(*VERSION_COLUMNS)).alias("versions"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    return per.select(
        "order_id",
        F.col("rows").cast("long").alias("rows"),
        F.col("batches").cast("long").alias("batches"),
        F.col("versions").cast("long").alias("versions"),
        "first_landed_at",
        "last_landed_at",
        (F.col("rows") > F.col("batches")).alias("within_batch"),
    )


def correction_audit(rows: DataFrame) -> DataFrame:
    """Orders with two or more versions: first versus latest values and the value change.

    Versions are ordered by landed_at, then batch_id; min_by and max_by are
    partial aggregates, so a frequently re-sent order is combined map-side.
    """
    version = F.struct(*VERSION_COLUMNS)
    when_landed = F.struct("landed_at", "batch_id")
    per = (
        rows.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min_by(version, when_landed).alias("_first"),
            F.max_by(version, when_landed).alias("_latest"),
        )
        .where(F.col("versions") >= 2)
    )
    changed = F.lit(False)
    for c in VERSION_COLUMNS:
        changed = changed | ~F.col(f"_first.{c}").eqNullSafe(F.col(f"_latest.{c}"))

    def value(prefix: str):
        a, q = F.col(f"{prefix}.amount"), F.col(f"{prefix}.quantity")
        return F.when(present(a) & q.isNotNull(), cents(line_total(a, q)))

    return per.select(
        "order_id",
        F.col("versions").cast("long").alias("versions"),
        F.col("_first.amount").alias("first_amount"),
        F.col("_first.quantity").alias("first_quantity"),
        F.col("_latest.amount").alias("latest_amount"),
        F.col("_latest.quantity").alias("latest_quantity"),
        changed.alias("changed"),
        ((value("_latest") - value("_first")) / 100.0).alias("value_change"),
    )


def batch_correction_rate(rows: DataFrame) -> DataFrame:
    """Per landing day (UTC) of their latest version: re-sent orders, and those with a corrected amount or quantity."""
    when_landed = F.struct("landed_at", "batch_id")
    values = F.struct("amount", "quantity", "landed_at")
    orders = (
        rows.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("versions"), F.min_by(values, when_landed).alias("first"), F.max_by(values, when_landed).alias("latest"))
        .where("versions >= 2")
    )
    same = F.col("first.amount").eqNullSafe(F.col("latest.amount")) & F.col("first.quantity").eqNullSafe(F.col("latest.quantity"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("latest.landed_at") / 86_400).cast("int"))
    return (
        orders.groupBy(day.alias("landing_day"))
        .agg(F.count(F.lit(1)).alias("resent_orders"), F.count_if(~same).alias("corrected_orders"))
        .withColumn("correction_rate", F.col("corrected_orders") / F.col("resent_orders"))
    )


def late_arrival_report(rows: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Per batch: rows, rows with readable dates, their landing lag in days and late rows."""
    parsed = parse_date_text("order_date")
    lag = F.datediff(utc_day("landed_at"), parsed)
    agg = rows.groupBy("batch_id").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count(parsed).alias("dated_rows"),
        F.max(lag).alias("max_lag_days"),
        F.avg(lag).alias("mean_lag_days"),
        F.count_if(lag > late_after_days).alias("late_rows"),
    )
    return agg.select(
        "batch_id",
        "landed_at",
        F.col("rows").cast("long").alias("rows"),
        F.col("dated_rows").cast("long").alias("dated_rows"),
        F.col("max_lag_days").cast("long").alias("max_lag_days"),
        F.col("mean_lag_days").cast("double").alias("mean_lag_days"),
        F.col("late_rows").cast("long").alias("late_rows"),
    )


def name_variants(rows: DataFrame, column: str, listing: DataFrame, listed: str) -> DataFrame:
    """Names that aren't in a list (``text``), the listed name each most plausibly means (``canonical``), and their rows.

    Rows are first reduced to one row per distinct text (a partial
    aggregation); only those distinct texts go through the normalizing UDF.
    """
    names = listing.select(F.col(listed).alias("name"))
    per_text = (
        rows.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("text"))
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
        .join(names, F.col("text") == F.col("name"), "left_anti")
    )
    keys = names.groupBy(match_key("name").alias("_key")).agg(F.min("name").alias("canonical"))
    keyed = per_text.withColumn("_key", match_key("text"))
    return keyed.join(bounded(keys), "_key", "left").select("text", "canonical", "rows")


def city_name_variants(rows: DataFrame, city_list: DataFrame) -> DataFrame:
    """Rejected city spellings, the listed city each most plausibly means, and their rows."""
    return name_variants(rows, "city", city_list, "city_name").withColumnRenamed("text", "city_text")


def gate_failures_by_day(gate: DataFrame, report: DataFrame, landings: DataFrame) -> DataFrame:
    """Per UTC landing day: batches, failed batches, rows, held-back rows and the top failing rule.

    ``landings`` holds one row per batch with its landed_at.
    """
    days = landings.groupBy("batch_id").agg(F.min("landed_at").alias("landed_at")).select(
        "batch_id", utc_day("landed_at").alias("landing_day")
    )
    per_day = (
        gate.join(days, "batch_id")
        .groupBy("landing_day")
        .agg(
            F.count(F.lit(1)).alias("batches"),
            F.count_if(~F.col("passed")).alias("failed_batches"),
            F.sum("row_count").alias("rows"),
            F.coalesce(F.sum(F.when(~F.col("passed"), F.col("row_count"))), F.lit(0)).alias("held_back_rows"),
        )
    )
    rule_days = (
        report.where(~F.col("passed"))
        .join(days, "batch_id")
        .groupBy("landing_day", "rule")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    best = Window.partitionBy("landing_day").orderBy(F.desc("_n"), F.asc("rule"))
    top = rule_days.withColumn("_r", F.row_number().over(best)).where("_r = 1").select(
        "landing_day", F.col("rule").alias("top_rule")
    )
    return per_day.join(top, "landing_day", "left").select(
        "landing_day",
        F.col("batches").cast("long").alias("batches"),
        F.col("failed_batches").cast("long").alias("failed_batches"),
        F.col("rows").cast("long").alias("rows"),
        F.col("held_back_rows").cast("long").alias("held_back_rows"),
        "top_rule",
    )


FACT_TESTS = ("order_id_unique", "order_id_not_null", "city_id_not_null", "product_id_not_null")


def fact_test_failing_rows(fact: DataFrame) -> DataFrame:
    """Fact rows failing a model test, each with the sorted names of the tests it fails."""
    flagged = with_unique_flag(fact, "order_id", [], "_dup")
    reasons = reasons_column(
        {
            "order_id_unique": F.col("_dup"),
            "order_id_not_null": F.col("order_id").isNull(),
            "city_id_not_null": F.col("city_id").isNull(),
            "product_id_not_null": F.col("product_id").isNull(),
        }
    )
    return (
        flagged.withColumn("failed_tests", reasons)
        .where(F.size("failed_tests") > 0)
        .select(*fact.columns, "failed_tests")
    )


def fact_aggregate_reconciliation(
    aggregated: DataFrame, fact: DataFrame, dim_city: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Revenue and units per (city, product) from the silver aggregate and from the star schema."""
    named = (
        fact.join(bounded(dim_city.select("city_id", F.col("city_name").alias("city"))), "city_id", "left")
        .join(
            bounded(dim_product.select("product_id", F.col("product_name").alias("product"))),
            "product_id",
            "left",
        )
        .groupBy("city", "product")
        .agg(sum_money("total_value").alias("fact_revenue"), F.sum("quantity").cast("long").alias("fact_quantity"))
    )
    a = aggregated.select(
        F.col("city").alias("_ac"),
        F.col("product").alias("_ap"),
        F.col("total_revenue").alias("aggregate_revenue"),
        F.col("total_quantity").alias("aggregate_quantity"),
    )
    joined = a.join(
        named,
        F.col("_ac").eqNullSafe(F.col("city")) & F.col("_ap").eqNullSafe(F.col("product")),
        "full_outer",
    )
    return joined.select(
        F.when(F.col("aggregate_revenue").isNotNull(), F.col("_ac")).otherwise(F.col("city")).alias("city"),
        F.when(F.col("aggregate_revenue").isNotNull(), F.col("_ap")).otherwise(F.col("product")).alias("product"),
        "aggregate_revenue",
        "fact_revenue",
        F.col("aggregate_quantity").cast("long").alias("aggregate_quantity"),
        "fact_quantity",
        F.coalesce(
            (F.col("aggregate_revenue") == F.col("fact_revenue"))
            & (F.col("aggregate_quantity") == F.col("fact_quantity")),
            F.lit(False),
        ).alias("agrees"),
    )


# DuckDB SQL formulations over the landed orders.
PARSE_ORDER_DATES_SQL = f"""
SELECT order_date AS order_date_text, {sql_parse_date_text('order_date')} AS parsed, count(*) AS rows
FROM pos_orders WHERE order_date IS NOT NULL GROUP BY order_date
"""

DUPLICATE_ORDER_REPORT_SQL = """
SELECT order_id, count(*) AS rows, count(DISTINCT batch_id) AS batches,
       count(DISTINCT (customer_id, product, city, amount, quantity, order_date)) AS versions,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       count(*) > count(DISTINCT batch_id) AS within_batch
FROM pos_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH d AS (SELECT *, {sql_parse_date_text('order_date')} AS parsed FROM pos_orders)
SELECT batch_id, min(landed_at) AS landed_at, count(*) AS rows, count(parsed) AS dated_rows,
       max(datediff('day', parsed, CAST(timezone('UTC', landed_at) AS DATE))) AS max_lag_days,
       avg(datediff('day', parsed, CAST(timezone('UTC', landed_at) AS DATE))) AS mean_lag_days,
       count(*) FILTER (WHERE datediff('day', parsed, CAST(timezone('UTC', landed_at) AS DATE)) > 3) AS late_rows
FROM d GROUP BY batch_id
"""

CORRECTION_AUDIT_SQL = (
    "WITH "
    + GATE_CTES_SQL
    + f""",
passing AS (SELECT * FROM pos_orders WHERE batch_id IN (SELECT batch_id FROM gate WHERE failed_rules = 0)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at, batch_id) AS up,
                     row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, batch_id DESC) AS down,
                     count(*) OVER (PARTITION BY order_id) AS versions
           FROM passing WHERE order_id IS NOT NULL)
SELECT f.order_id, f.versions, f.amount AS first_amount, f.quantity AS first_quantity,
       l.amount AS latest_amount, l.quantity AS latest_quantity,
       (f.customer_id IS DISTINCT FROM l.customer_id OR f.product IS DISTINCT FROM l.product
        OR f.city IS DISTINCT FROM l.city OR f.amount IS DISTINCT FROM l.amount
        OR f.quantity IS DISTINCT FROM l.quantity OR f.order_date IS DISTINCT FROM l.order_date) AS changed,
       CASE WHEN isnan(f.amount) OR isnan(l.amount) THEN NULL
            ELSE {sql_round2('l.amount * l.quantity')} - {sql_round2('f.amount * f.quantity')} END AS value_change
FROM ranked f JOIN ranked l ON f.order_id = l.order_id AND f.up = 1 AND l.down = 1
WHERE f.versions >= 2
"""
)

CITY_NAME_VARIANTS_SQL = """
WITH t AS (SELECT city AS city_text, count(*) AS rows FROM pos_orders
           WHERE city IS NOT NULL AND city NOT IN (SELECT city_name FROM city_list) GROUP BY city),
     k AS (SELECT lower(trim(nfc_normalize(city_name))) AS key, min(city_name) AS canonical
           FROM city_list GROUP BY ALL)
SELECT city_text, canonical, rows FROM t LEFT JOIN k ON lower(trim(nfc_normalize(city_text))) = k.key
"""

GATE_FAILURES_BY_DAY_SQL = (
    "WITH "
    + GATE_CTES_SQL
    + """,
days AS (SELECT batch_id, CAST(timezone('UTC', min(landed_at)) AS DATE) AS landing_day
         FROM pos_orders GROUP BY batch_id),
per_day AS (SELECT landing_day, count(*) AS batches, count(*) FILTER (WHERE failed_rules > 0) AS failed_batches,
                   sum(row_count) AS rows, coalesce(sum(row_count) FILTER (WHERE failed_rules > 0), 0) AS held_back_rows
            FROM gate JOIN days USING (batch_id) GROUP BY landing_day),
rule_fails AS (
"""
    + "\nUNION ALL\n".join(
        f"  SELECT batch_id, '{n}' AS rule FROM gate_sums WHERE {n} > 0" for n in BATCH_RULE_NAMES
    )
    + """),
rule_days AS (SELECT landing_day, rule, count(*) AS n FROM rule_fails JOIN days USING (batch_id) GROUP BY ALL),
top AS (SELECT landing_day, rule AS top_rule FROM (
          SELECT *, row_number() OVER (PARTITION BY landing_day ORDER BY n DESC, rule) AS r FROM rule_days)
        WHERE r = 1)
SELECT landing_day, batches, failed_batches, rows, held_back_rows, top_rule
FROM per_day LEFT JOIN top USING (landing_day)
"""
)
