"""The whole chain as one rerunnable job: bronze, gate, silver, warehouse, gold.

Every stage up to the warehouse keeps a log of its batches and takes in only new
ones: it judges, cleans and loads their partitions and leaves all others as they
are. The star schema is then replaced in full, as its dense keys follow the order
of all values. A stage records a marker when it completes; a restart skips the
completed prefix and goes on from the first stage without a marker, so a run
stopped at any point finishes with the same tables as an uninterrupted one.
Markers belong to one set of landed batches: once new batches have arrived,
every stage runs again and takes them in.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.quality import Rule
from tillflow.plans.silver import SALES_CLEAN_CTES_SQL, clean_new_batches, gate_new_batches, taken_batches
from tillflow.plans.star import StarResult, build_star_schema
from tillflow.plans.warehouse import load_new_batches
from tillflow.session import few_listing_tasks, materialize
from tillflow.sources import fs
from tillflow.sources.bronze import land_bronze, read_bronze

STAGES = ("land_bronze", "quality_gate", "bronze_to_silver", "load_warehouse", "build_star_schema")


class StageFailed(RuntimeError):
    """A stage raised; no later stage was started."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage = stage


class RunStopped(RuntimeError):
    """The run was stopped on request after a stage (used to exercise restarts)."""


@dataclass
class MedallionLayout:
    root: str
    silver_namespace: str = "silver"
    gold_namespace: str = "gold"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def gate(self) -> str:
        return f"{self.root}/gate"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def warehouse(self) -> str:
        return f"{self.root}/warehouse"

    @property
    def scratch(self) -> str:
        return f"{self.root}/_scratch"

    @property
    def model_tests(self) -> str:
        return f"{self.scratch}/model-tests"

    def marker(self, stage: str, batches: str) -> str:
        return f"{self.root}/_stages/{batches}/{stage}"


@dataclass
class MedallionResult:
    per_batch: DataFrame
    star: StarResult | None = None
    ran: list[str] = field(default_factory=list)
    # Whether all model tests passed; failing tests leave the published tables in place.
    passed: bool = True


def _mark(spark: SparkSession, path: str) -> None:
    spark.createDataFrame([(1,)], "done int").coalesce(1).write.mode("overwrite").parquet(path)


def batch_set(pos_orders: DataFrame) -> str:
    """A short name for the set of batches in ``pos_orders``."""
    ids = pos_orders.select("batch_id").distinct()
    count, mark = ids.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(batch_id))")).first()
    return f"{count}-{(mark or 0) % 2**64:016x}"


def medallion_run(
    spark: SparkSession,
    pos_orders: DataFrame,
    rules: Sequence[Rule],
    layout: MedallionLayout,
    stop_after: str | None = None,
) -> MedallionResult:
    """Run (or resume) the chain; return landed rows, gate decision and clean rows per batch."""
    with few_listing_tasks(spark):
        return _run_stages(spark, pos_orders, rules, layout, stop_after)


def _run_stages(
    spark: SparkSession, pos_orders: DataFrame, rules: Sequence[Rule], layout: MedallionLayout, stop_after: str | None
) -> MedallionResult:
    star_holder: dict[str, StarResult] = {}

    def land() -> None:
        land_bronze(spark, pos_orders, layout.bronze, layout.scratch)

    def gate() -> None:
        gate_new_batches(spark, layout.bronze, rules, layout.gate)

    def silver() -> None:
        clean_new_batches(spark, read_bronze(spark, layout.bronze), spark.read.parquet(layout.gate), layout.silver)

    def warehouse() -> None:
        load_new_batches(spark, layout.silver, layout.silver_namespace, layout.warehouse)

    def gold() -> None:
        star_holder["star"] = build_star_schema(
            spark,
            f"{layout.silver_namespace}.sales_clean",
            layout.gold_namespace,
            layout.warehouse,
            layout.scratch,
        )

    steps: dict[str, Callable[[], None]] = {
        "land_bronze": land,
        "quality_gate": gate,
        "bronze_to_silver": silver,
        "load_warehouse": warehouse,
        "build_star_schema": gold,
    }
    ran: list[str] = []
    batches = batch_set(pos_orders)
    rerun_rest = False
    for stage in STAGES:
        if not rerun_rest and fs.has_data(spark, layout.marker(stage, batches)):
            continue
        try:
            steps[stage]()
        except Exception as exc:
            raise StageFailed(stage, exc) from exc
        _mark(spark, layout.marker(stage, batches))
        ran.append(stage)
        rerun_rest = True
        if stop_after == stage:
            raise RunStopped(stage)
    passed = spark.read.parquet(layout.model_tests).where(~F.col("passed")).isEmpty()
    return MedallionResult(batch_outcomes(spark, layout), star_holder.get("star"), ran, passed)


def run_status(spark: SparkSession, pos_orders: DataFrame, rules: Sequence[Rule], layout: MedallionLayout) -> DataFrame:
    """Run (or resume) the chain and report each stage, the model tests last, as passed, failed or skipped.

    ``problems`` counts held-back batches for the gate, which don't fail it, and
    failing tests for the model tests, which do; it is NULL for a stage that
    stopped with an error or was skipped. The rows are stored with the run.
    """
    try:
        medallion_run(spark, pos_orders, rules, layout)
        failed = len(STAGES)
    except StageFailed as error:
        failed = STAGES.index(error.stage)
    held_back = spark.read.parquet(layout.gate).where(~F.col("passed")).count() if failed > STAGES.index("quality_gate") else 0
    failing = spark.read.parquet(layout.model_tests).where(~F.col("passed")).count() if failed == len(STAGES) else 0
    rows = []
    for k, stage in enumerate([*STAGES, "model_tests"]):
        status = "passed" if k < failed else "failed" if k == failed else "skipped"
        problems = held_back if stage == "quality_gate" else 0
        if stage == "model_tests" and failed == len(STAGES):
            status, problems = ("failed" if failing else "passed"), failing
        elif k >= failed:
            problems = None
        rows.append((k + 1, stage, status, problems))
    status = spark.createDataFrame(rows, "position bigint, stage string, status string, problems bigint")
    return materialize(status, f"{layout.root}/_status")


def batch_outcomes(spark: SparkSession, layout: MedallionLayout) -> DataFrame:
    """Per batch: landed rows, gate decision and rows in sales_clean (0 when held back)."""
    gate = spark.read.parquet(layout.gate)
    clean = taken_batches(spark, layout.silver).groupBy("batch_id").agg(F.sum("rows").alias("clean_rows"))
    return gate.join(clean, "batch_id", "left").select(
        "batch_id",
        F.col("row_count").cast("long").alias("landed_rows"),
        "passed",
        F.coalesce(F.col("clean_rows"), F.lit(0)).cast("long").alias("clean_rows"),
    )



# DuckDB SQL formulation of the per-batch outcome of a full run.
MEDALLION_RUN_SQL = (
    "WITH "
    + SALES_CLEAN_CTES_SQL
    + """
SELECT g.batch_id, g.row_count AS landed_rows, g.failed_rules = 0 AS passed,
       coalesce((SELECT count(*) FROM sales_clean c WHERE c.batch_id = g.batch_id), 0) AS clean_rows
FROM gate g
"""
)

# DuckDB SQL formulation of the loaded row counts of the warehouse tables.
LOAD_WAREHOUSE_SQL = (
    "WITH "
    + SALES_CLEAN_CTES_SQL
    + """
SELECT 'sales_clean' AS table_name, (SELECT count(*) FROM sales_clean) AS row_count
UNION ALL SELECT 'sales_aggregated', (SELECT count(*) FROM (SELECT DISTINCT city, product FROM sales_clean))
"""
)
