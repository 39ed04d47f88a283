"""The full history of every order as dated versions, merged batch by batch.

The store only ever gains rows: the versions that each batch opened. When a
version was closed follows from the next one of the same order, so a merge
rewrites no history and reads only the orders that its batches touch.
"""

from __future__ import annotations

import uuid
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.operators.quality import GATE_CTES_SQL, Rule, passing_rows, quality_gate
from tillflow.session import materialize
from tillflow.sources import fs
from tillflow.sources.batch_log import mark_taken, not_taken, write_batches
from tillflow.sources.tables import SOURCE_COLUMNS

VALUES = [c for c in SOURCE_COLUMNS if c != "order_id"]
OPENED_SCHEMA = (
    "order_id long, version_no long, customer_id long, product string, city string, amount double, "
    "quantity long, order_date string, valid_from timestamp, batch_id long"
)


def opened_versions(spark: SparkSession, store: str) -> DataFrame:
    """All versions of all orders with the time and batch that opened them."""
    path = f"{store}/opened"
    return spark.read.schema(OPENED_SCHEMA).parquet(path) if fs.exists(spark, path) else spark.createDataFrame([], OPENED_SCHEMA)


def merge_history(spark: SparkSession, rows: DataFrame, rules: Sequence[Rule], store: str) -> None:
    """Add the versions that new passing batches open.

    A row opens a version unless it equals the order's row before it in all
    values, NULL being equal to NULL; a return to older values opens one too.
    Batches must be merged in landing order, one at a time or many at once.
    """
    log, scratch = f"{store}/_merged", f"{store}/_runs/{uuid.uuid4().hex}"
    new = not_taken(rows, log)
    gate = materialize(quality_gate(new, rules), f"{scratch}/gate")
    if gate.isEmpty():
        return
    landed = passing_rows(new, gate).select("order_id", F.lit(None).cast("long").alias("version_no"), *VALUES, F.col("landed_at").alias("valid_from"), "batch_id")
    # Batches of a stopped run are merged again; what they left behind plays no part.
    before = opened_versions(spark, store).join(gate.select("batch_id"), "batch_id", "left_anti")
    touched = before.join(landed.select("order_id").distinct(), "order_id", "left_semi")
    latest = touched.groupBy("order_id").agg(F.max_by(F.struct(*[c for c in touched.columns if c != "order_id"]), "version_no").alias("v")).select("order_id", "v.*")
    in_order = Window.partitionBy("order_id").orderBy(F.desc_nulls_last("version_no"), "valid_from", "batch_id")
    values = F.struct(*VALUES)
    changed = F.col("version_no").isNull() & (F.lag(values).over(in_order).isNull() | ~values.eqNullSafe(F.lag(values).over(in_order)))
    stepped = landed.unionByName(latest).withColumn("opens", changed)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = stepped.withColumn("number", F.coalesce(F.max("version_no").over(so_far), F.lit(0)) + F.count_if("opens").over(so_far))
    opened = numbered.where("opens").withColumn("version_no", F.col("number")).select(*[c.split()[0] for c in OPENED_SCHEMA.split(", ")])
    write_batches(opened, f"{store}/opened")
    mark_taken(gate, log)


def order_versions(spark: SparkSession, store: str) -> DataFrame:
    """Every version with the time from which and until which it held; the last one is still open."""
    following = F.lead("valid_from").over(Window.partitionBy("order_id").orderBy("version_no"))
    return opened_versions(spark, store).select(
        "order_id", "version_no", *VALUES, "valid_from", following.alias("valid_to"), following.isNull().alias("is_current")
    )


# DuckDB SQL formulation of the history of all passing batches.
ORDER_HISTORY_SQL = (
    "WITH "
    + GATE_CTES_SQL
    + f""",
passing AS (SELECT * FROM pos_orders WHERE batch_id IN (SELECT batch_id FROM gate WHERE failed_rules = 0)),
stepped AS (
  SELECT *, lag({{'v': ({', '.join(VALUES)})}}) OVER w IS DISTINCT FROM {{'v': ({', '.join(VALUES)})}} AS opens
  FROM passing WINDOW w AS (PARTITION BY order_id ORDER BY landed_at, batch_id)),
opened AS (SELECT *, row_number() OVER w AS version_no, lead(landed_at) OVER w AS valid_to
           FROM stepped WHERE opens WINDOW w AS (PARTITION BY order_id ORDER BY landed_at, batch_id))
SELECT order_id, version_no, {', '.join(VALUES)}, landed_at AS valid_from, valid_to, valid_to IS NULL AS is_current FROM opened
"""
)
