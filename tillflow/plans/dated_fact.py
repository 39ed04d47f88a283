"""Store the sales fact in date order in evenly filled files, and read only the files of a date range."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.dimensional import dense_keys
from tillflow.operators.joins import bounded
from tillflow.session import materialize, small_scans


def store_by_date(fact: DataFrame, dim_date: DataFrame, store: str, rows_per_file: int = 50_000) -> DataFrame:
    """Store all fact rows in numbered files of ``rows_per_file`` rows, by ascending date, rows without one last.

    Rows of one date may fill several files, so a busy day makes no large file.
    Returns and stores one row per file: file_no, first_date, last_date, row_count.
    """
    # Keys of the date dimension ascend with the date, so the fact needs no join to be sorted.
    placed = dense_keys(fact, [F.asc_nulls_last("date_id")], "_place", f"{store}/_placed")
    numbered = placed.withColumn("file_no", F.expr(f"(_place - 1) DIV {rows_per_file} + 1")).drop("_place")
    # The placed rows are stored in order, so only files whose rows are read by several tasks have to be brought together.
    with small_scans(fact.sparkSession):
        tasks = numbered.select("file_no", F.spark_partition_id().alias("_task")).groupBy("file_no")
        seams = tasks.agg((F.min("_task") != F.max("_task")).alias("_seam")).where("_seam").select("file_no")
        seams = bounded(materialize(seams, f"{store}/_seams"))
        gathered = numbered.join(seams, "file_no", "left_semi").repartition("file_no")
        (
            numbered.join(seams, "file_no", "left_anti")
            .unionByName(gathered)
            .sortWithinPartitions("file_no", F.asc_nulls_last("date_id"))
            .write.mode("overwrite")
            .partitionBy("file_no")
            .parquet(f"{store}/fact")
        )
    dates = bounded(dim_date.select("date_id", "order_date"))
    files = (
        read_all(fact.sparkSession, store, fact)
        .groupBy("file_no", "date_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(dates, "date_id", "left")
        .groupBy("file_no")
        .agg(F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"), F.sum("rows").alias("row_count"))
    )
    return materialize(files, f"{store}/files")


def read_all(spark: SparkSession, store: str, like: DataFrame) -> DataFrame:
    """All stored rows with their file's number; ``like`` has the fact's columns."""
    return spark.read.schema(like.withColumn("file_no", F.lit(0).cast("long")).schema).parquet(f"{store}/fact")


def read_dates(spark: SparkSession, store: str, first: date, last: date) -> DataFrame:
    """The rows of the files that hold dates from ``first`` to ``last``; no other file is opened.

    Files are in date order, so the ones that are needed follow one another. A
    file at the edge also holds neighbouring dates.
    """
    files = spark.read.parquet(f"{store}/files").where((F.col("last_date") >= F.lit(first)) & (F.col("first_date") <= F.lit(last)))
    lowest, highest = files.agg(F.coalesce(F.min("file_no"), F.lit(1)), F.coalesce(F.max("file_no"), F.lit(0))).first()
    return spark.read.parquet(f"{store}/fact").where(F.col("file_no").between(lowest, highest))
