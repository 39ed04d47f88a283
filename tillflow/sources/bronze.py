"""The bronze store: landed batches kept unchanged, written once per batch.

Layout under the store folder:

* ``data/batch_id=N/`` - the batch's rows, exactly as received;
* ``_manifests/`` - one row per committed batch (batch_id, landed_at,
  row_count, run_id), appended only after the batch's data is committed.

A batch is visible only once its manifest row exists, so a run stopped
between the data write and the manifest leaves nothing half-landed: the next
run writes that batch again with a dynamic partition overwrite, which replaces
the partial files with the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.session import materialize, small_scans
from tillflow.sources import fs
from tillflow.sources.batch_log import write_batches
from tillflow.sources.tables import POS_COLUMNS, POS_ORDERS_SCHEMA

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("run_id", T.StringType()),
    ]
)


def manifests(spark: SparkSession, store: str) -> DataFrame:
    """Committed batches of the store (empty if nothing has landed)."""
    path = f"{store}/_manifests"
    if not fs.exists(spark, path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def read_bronze(spark: SparkSession, store: str) -> DataFrame:
    """Rows of every committed batch, with the landed columns and types."""
    path = f"{store}/data"
    if not fs.exists(spark, path):
        return spark.createDataFrame([], POS_ORDERS_SCHEMA)
    data = spark.read.schema(POS_ORDERS_SCHEMA).parquet(path)
    committed = manifests(spark, store).select("batch_id")
    return data.join(committed, "batch_id", "left_semi").select(*POS_COLUMNS)


def land_bronze(spark: SparkSession, rows: DataFrame, store: str, scratch: str) -> DataFrame:
    """Land every batch of ``rows`` not yet in the store; never rewrite a stored batch.

    Returns one row per batch_id of ``rows``: landed_at, row_count and
    newly_landed (true when this run stored the batch).
    """
    run_id = uuid.uuid4().hex
    stored = manifests(spark, store).select("batch_id", F.lit(True).alias("_stored"))
    # The rows are sorted by batch as they are written.
    with small_scans(spark):
        placed = rows.select("batch_id", "landed_at", F.spark_partition_id().alias("_part"))
        per_part = placed.groupBy("batch_id", "_part").agg(F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("row_count"))
        per_batch = per_part.groupBy("batch_id").agg(
            F.min("landed_at").alias("landed_at"), F.sum("row_count").alias("row_count"), F.count(F.lit(1)).alias("_parts")
        )
        decision = materialize(
            per_batch.join(stored, "batch_id", "left").select(
                "batch_id",
                "landed_at",
                F.col("row_count").cast("long").alias("row_count"),
                F.col("_stored").isNull().alias("newly_landed"),
                "_parts",
            ),
            f"{scratch}/land-decision-{run_id}",
        )
        new_ids = decision.where("newly_landed").select("batch_id")
        to_land = rows.join(new_ids, "batch_id", "left_semi").select(*POS_COLUMNS)
        # Every partition writes a file for each of its batches. Exports usually come
        # batch by batch, which gives few files without a shuffle.
        together = decision.where("newly_landed").agg(F.coalesce(F.sum("_parts") <= 2 * F.count(F.lit(1)), F.lit(True))).first()[0]
        write_batches(to_land, f"{store}/data", sorted_out=together)
    (
        decision.where("newly_landed")
        .select("batch_id", "landed_at", "row_count", F.lit(run_id).alias("run_id"))
        .coalesce(1)
        .write.mode("append")
        .parquet(f"{store}/_manifests")
    )
    return decision.drop("_parts")


# DuckDB SQL formulation of a first landing into an empty store.
LAND_BRONZE_SQL = """
SELECT batch_id, min(landed_at) AS landed_at, count(*) AS row_count, true AS newly_landed
FROM pos_orders GROUP BY batch_id
"""
