"""Logs of the landed batches that a job has taken in, so that each is taken once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.joins import bounded
from tillflow.sources import fs


def not_taken(rows: DataFrame, log: str) -> DataFrame:
    """The rows of batches that the log doesn't hold yet."""
    spark = rows.sparkSession
    if not fs.has_data(spark, log):
        return rows
    return rows.join(spark.read.schema("batch_id long").parquet(log), "batch_id", "left_anti")


def mark_taken(batches: DataFrame, log: str) -> None:
    """Add batches to the log. Written last by a job, so a run stopped before takes them again."""
    batches.select("batch_id").distinct().coalesce(1).write.mode("append").parquet(log)


def of_batches(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """The rows of the given batches.

    Batches are numbered as they land, so the range of their numbers already
    keeps most other partitions from being read.
    """
    least, greatest = batches.agg(F.min("batch_id"), F.max("batch_id")).first()
    if least is None:
        return rows.where(F.lit(False))
    return rows.where(F.col("batch_id").between(least, greatest)).join(bounded(batches.select("batch_id")), "batch_id", "left_semi")


def write_batches(rows: DataFrame, path: str, sorted_out: bool = False) -> None:
    """Write the rows of some batches, replacing what the same batches left before and nothing else.

    Rows read from a dataset that is partitioned by batch are ``sorted_out``: each of
    its files holds one batch, so they give few files again without a shuffle.
    """
    placed = rows if sorted_out else rows.hint("rebalance", F.col("batch_id"))
    (
        placed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )
