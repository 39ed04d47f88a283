"""A stored current-state table of orders, merged batch by batch.

The state keeps, per order_id, its latest version from the passing batches
and the number of versions seen. Each merge run takes only batches whose ids
are not in the merge log, gates them, folds them into the previous state and
writes a new state version; the log row for the run is written last, so a run
stopped half-way is simply redone. Because the latest version is a maximum and
the version count a sum, merging batches one at a time, repeatedly, or all at
once gives the same table.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.operators.current import current_orders, latest_versions, merge_latest
from tillflow.operators.quality import Rule, passing_rows, quality_gate
from tillflow.session import materialize
from tillflow.sources import fs

LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("version", T.StringType()),
    ]
)


def _log(spark: SparkSession, store: str) -> DataFrame:
    path = f"{store}/_merged"
    if not fs.exists(spark, path):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def merge_batches(spark: SparkSession, rows: DataFrame, rules: Sequence[Rule], store: str) -> DataFrame:
    """Merge every batch of ``rows`` not merged before into the state; return the current orders.

    State versions are numbered by completed runs, so a rerun after a stop
    rewrites the same version instead of adding one.
    """
    log = _log(spark, store)
    runs = log.where(F.col("batch_id").isNull()).select("version").collect()
    previous = max((r[0] for r in runs), default=None)
    version = f"{len(runs) + 1:08d}"
    merged_ids = log.where(F.col("batch_id").isNotNull()).select("batch_id")
    new_rows = rows.join(merged_ids, "batch_id", "left_anti")
    gate = materialize(quality_gate(new_rows, rules), f"{store}/_gates/v={version}")
    incoming = passing_rows(new_rows, gate)
    if previous is None:
        state = latest_versions(incoming)
    else:
        state = merge_latest(spark.read.parquet(f"{store}/state/v={previous}"), incoming)
    state.write.mode("overwrite").parquet(f"{store}/state/v={version}")
    merged = current_orders(spark.read.parquet(f"{store}/state/v={version}"))
    # An unreadable order date fails here, before the batches are logged as
    # merged, so they are merged anew once their source is corrected.
    merged.agg(F.max("order_date")).collect()
    entries = gate.select("batch_id", "passed", F.lit(version).alias("version")).unionByName(
        spark.createDataFrame([(None, None, version)], LOG_SCHEMA)
    )
    entries.coalesce(1).write.mode("append").parquet(f"{store}/_merged")
    return merged
