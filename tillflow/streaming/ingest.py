"""Streaming ingest: gate each landed batch as it arrives and keep silver and totals current.

The stream reads the bronze store's manifest folder: a manifest row appears
only after its batch's rows are committed, so every micro-batch names whole
batches. ``foreachBatch`` then gates those batches, appends their cleaned rows
to silver and stores each batch's own totals. Running totals are sums of these
in landing order, so they can be read as they stood after every batch, however
many batches arrived at once.

Exactly-once across restarts comes from idempotent sinks: all of them are
partitioned by batch_id and written with dynamic partition overwrite.
Structured Streaming replays an unfinished epoch with the same input after a
restart, so a replay rewrites the same files instead of adding rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions.dates import parse_date_text, sql_parse_date_text, utc_day
from tillflow.functions.money import cents, sql_sum_money
from tillflow.operators.cleaning import clean_transactions
from tillflow.operators.joins import bounded
from tillflow.operators.quality import Rule, passing_rows, quality_gate
from tillflow.plans.silver import SALES_CLEAN_CTES_SQL
from tillflow.session import few_listing_tasks, materialize, new_run_folder
from tillflow.sources import fs
from tillflow.sources.batch_log import write_batches
from tillflow.sources.bronze import MANIFEST_SCHEMA, read_bronze
from tillflow.sources.tables import CLEAN_COLUMNS, CLEAN_SCHEMA


@dataclass
class StreamLayout:
    root: str

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/sales_clean"

    @property
    def rejected(self) -> str:
        return f"{self.root}/rejected_batches"

    @property
    def totals(self) -> str:
        return f"{self.root}/totals/city_product"

    @property
    def daily(self) -> str:
        return f"{self.root}/totals/daily_city"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


BATCH = ["batch_id", "landed_at"]
TOTALS_KEYS = ["city", "product"]
# The totals of one batch.
TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("city", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("revenue_cents", T.LongType()),
        T.StructField("amount_sum", T.DecimalType(38, 6)),
        T.StructField("amount_count", T.LongType()),
        T.StructField("total_quantity", T.LongType()),
        T.StructField("order_count", T.LongType()),
    ]
)
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("city", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("revenue_cents", T.LongType()),
        T.StructField("orders", T.LongType()),
        T.StructField("late_rows", T.LongType()),
    ]
)
DAILY_KEYS = ["city", "order_date"]


def _overwrite_partitions(df: DataFrame, path: str, column: str) -> None:
    """Write a few rows for each value of ``column``, replacing what the same values left before.

    Every value gets a file. Making these takes longer than filling them, so they
    are dealt to a fixed number of tasks, which are not merged for being small.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        df.repartition(tasks, column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def totals_partials(clean: DataFrame) -> DataFrame:
    """Totals per batch, city and product that can be summed: cents, amount sum and count, units, orders."""
    return clean.groupBy(*BATCH, *TOTALS_KEYS).agg(
        F.sum(cents("total_value")).alias("revenue_cents"),
        F.sum(F.col("amount").cast("decimal(18,6)")).cast("decimal(38,6)").alias("amount_sum"),
        F.count("amount").alias("amount_count"),
        F.sum("quantity").alias("total_quantity"),
        F.count("order_id").alias("order_count"),
    )


def daily_partials(clean: DataFrame, allowed_lateness_days: int) -> DataFrame:
    """Per batch, city and order_date: counted revenue cents and orders, and rows dropped as late.

    A row counts when it landed before midnight UTC that starts day
    order_date + 1 + allowed_lateness_days.
    """
    dated = clean.withColumn("order_date", parse_date_text("order_date")).where(F.col("order_date").isNotNull())
    in_time = utc_day("landed_at") <= F.date_add("order_date", allowed_lateness_days)
    return dated.groupBy(*BATCH, *DAILY_KEYS).agg(
        F.coalesce(F.sum(F.when(in_time, cents("total_value"))), F.lit(0)).alias("revenue_cents"),
        F.count_if(in_time).alias("orders"),
        F.count_if(~in_time).alias("late_rows"),
    )


def ingest_batches(
    spark: SparkSession,
    store: str,
    rules: Sequence[Rule],
    layout: StreamLayout,
    allowed_lateness_days: int = 3,
    max_files_per_trigger: int | None = None,
) -> None:
    """Run the ingest stream until every manifest available now is processed, then stop.

    With ``max_files_per_trigger`` the manifests are taken in several
    micro-batches. Rerunning with the same layout resumes from the checkpoint.
    """
    reader = spark.readStream.schema(MANIFEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    manifests = reader.parquet(f"{store}/_manifests")

    def process(batch: DataFrame, epoch: int) -> None:
        scratch = new_run_folder(spark, "stream-epoch")
        landed = materialize(batch.select(*BATCH).distinct(), f"{scratch}/landed")
        # Broadcast batch ids let the bronze and silver scans prune to the micro-batch's partitions.
        taken = bounded(landed)
        rows = read_bronze(spark, store).join(taken, "batch_id", "left_semi")
        gate = materialize(quality_gate(rows, rules), f"{scratch}/gate")
        clean = clean_transactions(passing_rows(rows, gate)).select(*CLEAN_COLUMNS)
        write_batches(clean, layout.silver, sorted_out=True)
        _overwrite_partitions(
            gate.where(~F.col("passed")).select("batch_id", "row_count", "failed_rules", "failed_rows"),
            layout.rejected,
            "batch_id",
        )
        stored = spark.read.schema(CLEAN_SCHEMA).parquet(layout.silver).join(taken, "batch_id")
        _overwrite_partitions(totals_partials(stored), layout.totals, "batch_id")
        _overwrite_partitions(daily_partials(stored, allowed_lateness_days), layout.daily, "batch_id")

    writer = manifests.writeStream.foreachBatch(process).option("checkpointLocation", layout.checkpoint)
    writer = writer.trigger(availableNow=True)
    with few_listing_tasks(spark):
        query = writer.start()
        query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _stored_totals(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The totals of every batch taken in so far (none if the stream saw nothing)."""
    with few_listing_tasks(spark):
        return spark.read.schema(schema).parquet(path) if fs.exists(spark, path) else spark.createDataFrame([], schema)


_SUMMED = ["revenue_cents", "amount_sum", "amount_count", "total_quantity", "order_count"]


def city_product_totals(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Totals per (city, product) of all batches so far, in the columns of the silver aggregate."""
    batches = _stored_totals(spark, layout.totals, TOTALS_SCHEMA)
    return _as_aggregate(batches.groupBy(*TOTALS_KEYS).agg(*[F.sum(c).alias(c) for c in _SUMMED]), TOTALS_KEYS)


def city_product_history(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """How the totals per (city, product) stood after each batch that changed them, in landing order."""
    batches = _stored_totals(spark, layout.totals, TOTALS_SCHEMA)
    so_far = Window.partitionBy(*TOTALS_KEYS).orderBy("landed_at", "batch_id").rowsBetween(Window.unboundedPreceding, 0)
    keys = [*BATCH, *TOTALS_KEYS]
    return _as_aggregate(batches.select(*keys, *[F.sum(c).over(so_far).alias(c) for c in _SUMMED]), keys)


def _as_aggregate(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    return sums.select(
        *keys,
        (F.col("revenue_cents") / 100.0).alias("total_revenue"),
        F.round(F.col("amount_sum") / F.col("amount_count"), 2).cast("double").alias("avg_price"),
        F.col("total_quantity").cast("long").alias("total_quantity"),
        F.col("order_count").cast("long").alias("order_count"),
    )


def daily_city_revenue(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Event-time revenue per (city, order_date) of rows that arrived in time, with late rows."""
    batches = _stored_totals(spark, layout.daily, DAILY_SCHEMA)
    return batches.groupBy(*DAILY_KEYS).agg(
        (F.sum("revenue_cents") / 100.0).alias("revenue"),
        F.sum("orders").cast("long").alias("orders"),
        F.sum("late_rows").cast("long").alias("late_rows"),
    )


def silver_rows(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    return spark.read.schema(CLEAN_SCHEMA).parquet(layout.silver).select(*CLEAN_COLUMNS)


# DuckDB SQL formulation of the event-time daily revenue once drained.
DAILY_CITY_REVENUE_SQL = (
    "WITH "
    + SALES_CLEAN_CTES_SQL
    + f""",
dated AS (SELECT *, {sql_parse_date_text('order_date')} AS d FROM sales_clean),
timed AS (SELECT dated.*, CAST(timezone('UTC', p.landed_at) AS DATE) <= d + INTERVAL 3 DAY AS in_time
          FROM dated JOIN (SELECT DISTINCT batch_id, landed_at FROM pos_orders) p USING (batch_id)
          WHERE d IS NOT NULL)
SELECT city, d AS order_date,
       coalesce({sql_sum_money('CASE WHEN in_time THEN total_value END')}, 0) AS revenue,
       count(*) FILTER (WHERE in_time) AS orders, count(*) FILTER (WHERE NOT in_time) AS late_rows
FROM timed GROUP BY ALL
"""
)
