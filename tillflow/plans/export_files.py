"""Gate raw CSV export files as whole batches and land the passing ones."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.quality import Rule, quality_gate
from tillflow.session import materialize
from tillflow.sources.csv import ingest_export_lines


def gate_export_files(lines: DataFrame, rules: Sequence[Rule], out: str) -> DataFrame:
    """Parse each export file, apply the batch rules per file, pass or hold each file whole.

    Returns one row per file_name (data_rows, malformed_lines, failed_rules,
    passed), stored under ``out/gate``; the parsed rows of passing files are
    landed under ``out/bronze``, partitioned by file.
    """
    good, bad = ingest_export_lines(lines, out)
    gate = quality_gate(good, rules, ["file_name"])
    malformed = bad.groupBy("file_name").agg(F.count(F.lit(1)).alias("malformed_lines"))
    files = lines.select("file_name").distinct()
    decision = (
        files.join(gate, "file_name", "left")
        .join(malformed, "file_name", "left")
        .select(
            "file_name",
            F.coalesce("row_count", F.lit(0)).cast("long").alias("data_rows"),
            F.coalesce("malformed_lines", F.lit(0)).cast("long").alias("malformed_lines"),
            F.coalesce("failed_rules", F.lit(0)).cast("long").alias("failed_rules"),
        )
        .withColumn("passed", (F.col("failed_rules") == 0) & (F.col("malformed_lines") == 0))
    )
    stored = materialize(decision, f"{out}/gate")
    landed = good.join(stored.where("passed").select("file_name"), "file_name", "left_semi")
    (
        landed.hint("rebalance", "file_name")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_name")
        .parquet(f"{out}/bronze")
    )
    return stored
