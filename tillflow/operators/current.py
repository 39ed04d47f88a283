"""The current state of each order: its latest landed version, if valid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.dates import sql_parse_date_text, strict_date
from tillflow.functions.money import line_total, positive, sql_round2
from tillflow.functions.text import upper_name
from tillflow.operators.cleaning import order_size
from tillflow.operators.quality import GATE_CTES_SQL
from tillflow.sources.tables import SOURCE_COLUMNS

CURRENT_COLUMNS = [
    "order_id", "customer_id", "product", "city", "amount", "quantity", "order_date",
    "total_value", "order_size", "batch_id", "landed_at", "versions",
]


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per non-NULL order_id: its latest version and the version count.

    The latest version has the greatest landed_at, then the greatest batch_id.
    ``max_by`` folds an order's versions one by one, however many there are. Hardly
    any order has two versions in one task, so the rows are brought together
    before they are folded: folding them first would only sort them once more.
    The session's number of shuffle partitions is kept, as merged ones would be
    too large to be sorted and grouped in memory.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    payload = [c for c in SOURCE_COLUMNS if c != "order_id"] + ["batch_id", "landed_at"]
    latest = (
        rows.where(F.col("order_id").isNotNull())
        .repartition(parts, "order_id")
        .groupBy("order_id")
        .agg(
            F.max_by(F.struct(*payload), F.struct("landed_at", "batch_id")).alias("_v"),
            F.count(F.lit(1)).alias("versions"),
        )
    )
    return latest.select("order_id", *[F.col(f"_v.{c}").alias(c) for c in payload], "versions")


def current_orders(latest: DataFrame) -> DataFrame:
    """Typed current orders from latest versions: drop invalid versions, derive columns.

    An order whose latest version has a non-positive, NULL or NaN amount or
    quantity is absent even if an older version was valid. Unreadable order
    date text fails the query.
    """
    valid = latest.where(positive("amount") & positive("quantity"))
    return valid.select(
        "order_id",
        "customer_id",
        "product",
        upper_name("city").alias("city"),
        "amount",
        "quantity",
        strict_date("order_date").alias("order_date"),
        line_total("amount", "quantity").alias("total_value"),
        order_size("quantity").alias("order_size"),
        "batch_id",
        "landed_at",
        F.col("versions").cast("long").alias("versions"),
    )


def merge_latest(state: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Merge new order rows into a latest-version state (raw columns plus versions).

    The merge is associative: folding batches one at a time or all at once
    gives the same state, because the latest version is a maximum and the
    version count a sum.
    """
    incoming = latest_versions(new_rows)
    both = state.select(incoming.columns).unionByName(incoming)
    payload = [c for c in incoming.columns if c not in ("order_id", "versions")]
    merged = both.groupBy("order_id").agg(
        F.max_by(F.struct(*payload), F.struct("landed_at", "batch_id")).alias("_v"),
        F.sum("versions").alias("versions"),
    )
    return merged.select("order_id", *[F.col(f"_v.{c}").alias(c) for c in payload], "versions")


# DuckDB SQL formulation of the current orders, as common table
# expressions after the gate: passing rows, latest versions, typed current rows.
CURRENT_CTES_SQL = (
    GATE_CTES_SQL
    + """,
passing AS (SELECT * FROM pos_orders WHERE batch_id IN (SELECT batch_id FROM gate WHERE failed_rules = 0)),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, batch_id DESC) AS rn,
           count(*) OVER (PARTITION BY order_id) AS versions
    FROM passing WHERE order_id IS NOT NULL)
  WHERE rn = 1),
cur AS (
  SELECT order_id, customer_id, product, upper(city) AS city, amount, quantity,
         """
    + sql_parse_date_text("order_date")
    + """ AS order_date,
         """
    + sql_round2("amount * quantity")
    + """ AS total_value,
         CASE WHEN quantity >= 4 THEN 'bulk' WHEN quantity >= 2 THEN 'medium' ELSE 'single' END AS order_size,
         batch_id, landed_at, versions
  FROM latest
  WHERE amount > 0 AND NOT isnan(amount) AND quantity > 0)
"""
)

UPSERT_LATEST_ORDERS_SQL = "WITH " + CURRENT_CTES_SQL + "SELECT * FROM cur"
