"""Bronze to silver: gate batches, clean passing rows, write both silver datasets.

``sales_clean`` is partitioned by batch_id so that single batches can be
appended or rebuilt without touching the others.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.money import sql_mean_money, sql_sum_money
from tillflow.operators.cleaning import CLEAN_TRANSACTIONS_SQL, aggregate_sales, batch_totals, clean_transactions, merge_totals
from tillflow.operators.quality import GATE_CTES_SQL, Rule, passing_rows, quality_gate
from tillflow.session import materialize, small_scans
from tillflow.sources import fs
from tillflow.sources.batch_log import of_batches, write_batches
from tillflow.sources.bronze import manifests, read_bronze
from tillflow.sources.tables import AGGREGATED_SCHEMA, CLEAN_COLUMNS, CLEAN_SCHEMA

_log = logging.getLogger(__name__)

TAKEN_SCHEMA = (
    "batch_id long, city string, product string, rows long, revenue_cents long, price_sum decimal(28,6), "
    "prices long, total_quantity long, order_count long"
)


@dataclass
class SilverResult:
    aggregated: DataFrame
    read_rows: int
    clean_rows: int
    aggregated_rows: int


def gate_report(rows: DataFrame, rules: Sequence[Rule], path: str) -> DataFrame:
    """Compute and store the per-batch gate report; returns the stored copy."""
    with small_scans(rows.sparkSession):
        return materialize(quality_gate(rows, rules), path)


def read_sales_clean(spark: SparkSession, path: str) -> DataFrame:
    """Read sales_clean (partitioned by batch_id) with its declared schema, even when empty."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CLEAN_COLUMNS)


def bronze_to_silver(
    spark: SparkSession, bronze_rows: DataFrame, gate: DataFrame, silver: str
) -> SilverResult:
    """Clean the rows of passing batches and write sales_clean and sales_aggregated in full.

    Row counts are taken with observations during the write instead of extra
    scans; the aggregate is computed from the written sales_clean.
    """
    read_obs, clean_obs = Observation("read"), Observation("clean")
    passing = passing_rows(bronze_rows, gate).observe(read_obs, F.count(F.lit(1)).alias("rows"))
    clean = clean_transactions(passing).observe(clean_obs, F.count(F.lit(1)).alias("rows"))
    clean.hint("rebalance", "batch_id").write.mode("overwrite").partitionBy("batch_id").parquet(f"{silver}/sales_clean")
    stored = read_sales_clean(spark, f"{silver}/sales_clean")
    aggregated = aggregate_sales(stored)
    aggregated.write.mode("overwrite").parquet(f"{silver}/sales_aggregated")
    agg_stored = spark.read.schema(AGGREGATED_SCHEMA).parquet(f"{silver}/sales_aggregated")
    result = SilverResult(
        aggregated=agg_stored,
        read_rows=int(read_obs.get.get("rows", 0)),
        clean_rows=int(clean_obs.get.get("rows", 0)),
        aggregated_rows=agg_stored.count(),
    )
    _log.info(
        "silver written: %d rows of passing batches read, %d clean rows written, %d aggregate rows written",
        result.read_rows,
        result.clean_rows,
        result.aggregated_rows,
    )
    return result


def gate_new_batches(spark: SparkSession, store: str, rules: Sequence[Rule], path: str) -> None:
    """Add the gate's decisions on the landed batches of a bronze store that it hasn't judged yet."""
    landed = manifests(spark, store).select("batch_id")
    judged = spark.read.parquet(path).select("batch_id") if fs.has_data(spark, path) else landed.limit(0)
    new = materialize(landed.join(judged, "batch_id", "left_anti"), f"{path}-new-{uuid.uuid4().hex}")
    quality_gate(of_batches(read_bronze(spark, store), new), rules).write.mode("append").parquet(path)


def taken_batches(spark: SparkSession, silver: str) -> DataFrame:
    """The log of batches taken into silver: each one's totals by city and product, or one row without ``rows``."""
    path = f"{silver}/_taken"
    return spark.read.schema(TAKEN_SCHEMA).parquet(path) if fs.has_data(spark, path) else spark.createDataFrame([], TAKEN_SCHEMA)


def clean_new_batches(spark: SparkSession, bronze_rows: DataFrame, gate: DataFrame, silver: str) -> None:
    """Take judged batches into silver that it doesn't hold yet, and bring sales_aggregated up to date.

    Only the partitions of new batches are written. Their totals are logged with
    them, so the summary is made from the log without reading older rows. A run
    stopped before the log takes the same batches again.
    """
    clean_path = f"{silver}/sales_clean"
    new = gate.join(taken_batches(spark, silver).select("batch_id").distinct(), "batch_id", "left_anti")
    new = materialize(new.select("batch_id", "passed"), f"{silver}/_runs/{uuid.uuid4().hex}")
    write_batches(clean_transactions(of_batches(bronze_rows, new.where("passed"))), clean_path, sorted_out=True)
    totals = batch_totals(of_batches(read_sales_clean(spark, clean_path), new))
    new.select("batch_id").join(totals, "batch_id", "left").coalesce(8).write.mode("append").parquet(f"{silver}/_taken")
    merge_totals(taken_batches(spark, silver).where("rows > 0")).write.mode("overwrite").parquet(f"{silver}/sales_aggregated")


def incremental_load(
    spark: SparkSession, rows: DataFrame, rules: Sequence[Rule], silver: str
) -> DataFrame:
    """Process only batches not processed before; append their clean rows to sales_clean.

    The processed-batch log is appended after the rows are written. A run
    stopped in between takes the same batches again and overwrites their
    partitions with the same rows, so no row is ever doubled.
    """
    log_path = f"{silver}/_processed"
    clean_path = f"{silver}/sales_clean"
    run_id = uuid.uuid4().hex
    if fs.exists(spark, log_path):
        done = spark.read.parquet(log_path).select("batch_id")
        new_rows = rows.join(done, "batch_id", "left_anti")
    else:
        new_rows = rows
    gate = materialize(quality_gate(new_rows, rules), f"{silver}/_runs/{run_id}/gate")
    clean = clean_transactions(passing_rows(new_rows, gate))
    (
        clean.hint("rebalance", "batch_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(clean_path)
    )
    (
        gate.select("batch_id", "passed", F.lit(run_id).alias("run_id"))
        .coalesce(1)
        .write.mode("append")
        .parquet(log_path)
    )
    return read_sales_clean(spark, clean_path)


def reprocess_batches(
    spark: SparkSession,
    rows: DataFrame,
    rules: Sequence[Rule],
    clean_path: str,
    batch_ids: Sequence[int],
    table: str,
    scratch: str,
) -> DataFrame:
    """Rebuild the sales_clean rows of the chosen batches from their current landed rows.

    Passing batches get their partitions overwritten; a chosen batch that now
    fails (or keeps no row) has its partition emptied with a static
    ``INSERT OVERWRITE ... PARTITION``, if it has rows there at all. Other batches are not touched.
    ``table`` is the catalog name under which the dataset is registered;
    ``scratch`` receives the rebuilt rows before they replace the partitions.
    """
    ids = [int(b) for b in batch_ids]
    chosen = rows.where(F.col("batch_id").isin(ids))
    gate = quality_gate(chosen, rules)
    clean = clean_transactions(passing_rows(chosen, gate))
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in CLEAN_SCHEMA.fields)
    spark.sql(
        f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY (batch_id) "
        f"OPTIONS (path '{clean_path}')"
    )
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    kept = materialize(clean, f"{scratch}/reprocess-{uuid.uuid4().hex}")
    kept_ids = {r[0] for r in kept.select("batch_id").distinct().collect()}
    held = read_sales_clean(spark, clean_path).where(F.col("batch_id").isin(ids)).select("batch_id").distinct()
    emptied = {r[0] for r in held.collect()} - kept_ids
    kept.createOrReplaceTempView("_tillflow_reprocess_rows")
    cols = ", ".join(c for c in CLEAN_COLUMNS if c != "batch_id")
    with_conf = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        if kept_ids:
            spark.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION (batch_id) "
                f"SELECT {cols}, batch_id FROM _tillflow_reprocess_rows"
            )
        for b in sorted(emptied):
            spark.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION (batch_id = {b}) "
                f"SELECT {cols} FROM _tillflow_reprocess_rows WHERE false"
            )
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", with_conf)
    spark.catalog.refreshTable(table)
    return read_sales_clean(spark, clean_path)


# DuckDB SQL formulation: sales_clean, the cleaned rows of passing batches.
SALES_CLEAN_CTES_SQL = (
    GATE_CTES_SQL
    + """,
passing AS (SELECT * FROM pos_orders WHERE batch_id IN (SELECT batch_id FROM gate WHERE failed_rules = 0)),
sales_clean AS ("""
    + CLEAN_TRANSACTIONS_SQL.replace("FROM pos_orders", "FROM passing")
    + ")\n"
)

SALES_CLEAN_SQL = "WITH " + SALES_CLEAN_CTES_SQL + "SELECT * FROM sales_clean"

# DuckDB SQL formulation of sales_aggregated over sales_clean.
SALES_AGGREGATED_SQL = (
    "WITH "
    + SALES_CLEAN_CTES_SQL
    + f"""
SELECT city, product, {sql_sum_money('total_value')} AS total_revenue, {sql_mean_money('amount')} AS avg_price,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(order_id) AS order_count
FROM sales_clean GROUP BY city, product
"""
)

PREVIEW_CLEAN_ROWS_SQL = (
    "WITH "
    + SALES_CLEAN_CTES_SQL
    + """
SELECT row_number() OVER (ORDER BY order_id NULLS FIRST, batch_id NULLS FIRST) AS position, *
FROM sales_clean ORDER BY order_id NULLS FIRST, batch_id NULLS FIRST LIMIT 10
"""
)
