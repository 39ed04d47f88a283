"""A run with new batches leaves the files of older ones alone and ends with the tables of a single run."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import bag, pos_frame, ts
from tillflow.operators.cleaning import aggregate_sales, batch_totals, clean_transactions, merge_totals
from tillflow.operators.quality import batch_rules
from tillflow.plans.medallion import MedallionLayout, RunStopped, medallion_run

TABLES = ["silver.sales_clean", "silver.sales_aggregated", "gold.stg_sales", "gold.dim_city", "gold.dim_product", "gold.dim_date", "gold.fact_sales"]


def landed(spark):
    """Made-up batches 1 to 5; batch 3 is held back, and batch 4 brings a city that sorts before the known one."""
    rows = [
        (10 * b + k, k, "Lamp" if k % 2 else "Cable", "Aach" if b == 4 else "Bonn", 1.0 + k / 3, k if b != 3 else -1, f"2026-01-0{b}", b, ts(b))
        for b in range(1, 6)
        for k in range(1, 5)
    ]
    return pos_frame(spark, rows)


def files(root):
    """All data files of single batches and of the gate, with their times."""
    found = [f for f in glob.glob(f"{root}/**/*.parquet", recursive=True) if "batch_id=" in f or "/gate/" in f]
    return {f: os.stat(f).st_mtime_ns for f in found}


def tables(spark, layout):
    names = {"silver": layout.silver_namespace, "gold": layout.gold_namespace}
    return {t: bag(spark.table(t.replace(t.split(".")[0], names[t.split(".")[0]], 1)).collect()) for t in TABLES}


@pytest.mark.parametrize("stopped", [None, "quality_gate", "load_warehouse"])
def test_only_new_batches_are_written(spark, scratch, stopped):
    rules = batch_rules(spark.createDataFrame([("Bonn",), ("Aach",)], "city_name string"), spark.createDataFrame([("Lamp",), ("Cable",)], "product_name string"))
    pos, grown = landed(spark), MedallionLayout(f"{scratch}/grown", f"silver_grown_{stopped}", f"gold_grown_{stopped}")
    medallion_run(spark, pos.where("batch_id <= 3"), rules, grown)
    before = files(grown.root)
    assert before
    if stopped:
        with pytest.raises(RunStopped):
            medallion_run(spark, pos.where("batch_id <= 4"), rules, grown, stop_after=stopped)
    outcomes = medallion_run(spark, pos, rules, grown).per_batch
    after = files(grown.root)
    assert {f: after.get(f) for f in before} == before
    new = {f for f in after if "batch_id=" in f} - set(before)
    assert new and all("batch_id=4" in f or "batch_id=5" in f for f in new)
    whole = MedallionLayout(f"{scratch}/whole", f"silver_at_once_{stopped}", f"gold_at_once_{stopped}")
    assert bag(outcomes.collect()) == bag(medallion_run(spark, pos, rules, whole).per_batch.collect())
    assert tables(spark, grown) == tables(spark, whole)


def test_merged_totals_equal_the_summary_of_all_rows(spark):
    # Means that end on half a cent or close to it.
    rows = spark.range(4000).select(
        F.col("id").alias("order_id"), (F.col("id") % 7).alias("customer_id"), F.concat(F.lit("p"), F.col("id") % 97).alias("product"),
        F.when(F.col("id") % 5 > 0, "Bonn").alias("city"), (F.pmod(F.hash("id"), F.lit(999)) / 200 + 0.005).alias("amount"),
        (F.col("id") % 4 + 1).alias("quantity"), F.lit(None).cast("string").alias("order_date"), (F.col("id") % 11).alias("batch_id"),
    )
    clean = clean_transactions(rows)
    assert bag(merge_totals(batch_totals(clean)).collect()) == bag(aggregate_sales(clean).collect())
