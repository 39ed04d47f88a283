"""Publish the silver datasets as catalog tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillflow.plans.silver import read_sales_clean, taken_batches
from tillflow.session import materialize
from tillflow.sources.batch_log import mark_taken, not_taken, of_batches, write_batches
from tillflow.sources.catalog import ensure_namespace, load_table, quote
from tillflow.sources.tables import AGGREGATED_SCHEMA, CLEAN_SCHEMA

LOAD_REPORT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


def load_warehouse(spark: SparkSession, silver: str, namespace: str, location: str) -> DataFrame:
    """Load sales_clean and sales_aggregated into ``namespace``, replacing their rows.

    Returns one row per table with the rows now in it.
    """
    ensure_namespace(spark, namespace, f"{location}/{namespace}.db")
    counts = []
    for name, schema in (("sales_clean", CLEAN_SCHEMA), ("sales_aggregated", AGGREGATED_SCHEMA)):
        n = load_table(
            spark, f"{silver}/{name}", f"{namespace}.{name}", f"{location}/{namespace}.db/{name}", schema
        )
        counts.append((name, n))
    return spark.createDataFrame(counts, LOAD_REPORT_SCHEMA)


def load_new_batches(spark: SparkSession, silver: str, namespace: str, location: str) -> None:
    """Add the silver batches that the warehouse doesn't hold yet to its sales_clean, and replace sales_aggregated.

    The table of cleaned sales is partitioned by batch; older partitions stay as they are.
    """
    base = f"{location}/{namespace}.db"
    ensure_namespace(spark, namespace, base)
    table, log = f"{namespace}.sales_clean", f"{base}/_loaded"
    new = materialize(not_taken(taken_batches(spark, silver).select("batch_id").distinct(), log), f"{base}/_runs/{uuid.uuid4().hex}")
    write_batches(of_batches(read_sales_clean(spark, f"{silver}/sales_clean"), new), f"{base}/sales_clean", sorted_out=True)
    columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in CLEAN_SCHEMA.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(table)} ({columns}) USING parquet PARTITIONED BY (batch_id) LOCATION '{base}/sales_clean'")
    spark.sql(f"ALTER TABLE {quote(table)} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)
    load_table(spark, f"{silver}/sales_aggregated", f"{namespace}.sales_aggregated", f"{base}/sales_aggregated", AGGREGATED_SCHEMA)
    mark_taken(new, log)
