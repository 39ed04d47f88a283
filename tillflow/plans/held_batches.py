"""Repair batches that the gate holds back, so that their sound rows reach sales."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.money import sum_money
from tillflow.operators.audit import name_variants
from tillflow.operators.cleaning import clean_transactions
from tillflow.operators.joins import bounded
from tillflow.operators.quality import Rule, with_reasons
from tillflow.session import materialize, new_run_folder
from tillflow.sources.batch_log import of_batches, write_batches
from tillflow.sources.tables import CLEAN_COLUMNS, CLEAN_SCHEMA


def with_listed_names(rows: DataFrame, column: str, listing: DataFrame, listed: str, scratch: str) -> DataFrame:
    """Replace names that aren't in the list by the listed name they most plausibly mean, if there is one."""
    variants = name_variants(rows, column, listing, listed).where("canonical IS NOT NULL").select(F.col("text").alias("_text"), "canonical")
    # One row for each misspelling, stored as both the size check and the join read it.
    variants = bounded(materialize(variants, scratch))
    named = rows.join(variants, F.col(column) == F.col("_text"), "left").withColumn(column, F.coalesce("canonical", column))
    return named.select(*rows.columns)


def repair_held_batches(
    spark: SparkSession,
    rows: DataFrame,
    gate: DataFrame,
    rules: Sequence[Rule],
    city_list: DataFrame,
    product_list: DataFrame,
    store: str,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Repair the batches that failed the gate and release their sound rows.

    Misspelled cities and products get their listed names. Of rows of a batch that
    are then equal in all columns one stays. Rows that still break a rule or an
    ``extra`` check are written with their reasons to ``store``/quarantined, all
    others are cleaned and written to ``store``/released. Both are partitioned by
    batch and a batch's partition is replaced as a whole, so a repeated run adds
    nothing; ``rows`` and other batches are only read.

    Returns one row per repaired batch: ``landed_rows``, ``copies`` dropped,
    ``quarantined_rows``, ``released_rows`` before cleaning, and their ``revenue``.
    """
    scratch = new_run_folder(spark, "repair")
    held = of_batches(rows, gate.where(~F.col("passed")))
    named = with_listed_names(held, "city", city_list, "city_name", f"{scratch}/cities")
    named = with_listed_names(named, "product", product_list, "product_name", f"{scratch}/products")
    # Copies are counted before the shuffle, so a row repeated a million times is sent once per task.
    single = materialize(named.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_landed")), f"{scratch}/single")
    judged = materialize(with_reasons(single, rules, extra=extra), f"{scratch}/judged")

    sound = F.size("reasons") == 0
    write_batches(judged.where(~sound).drop("_landed"), f"{store}/quarantined")
    write_batches(clean_transactions(judged.where(sound).select(*rows.columns)), f"{store}/released")
    counts = judged.groupBy("batch_id").agg(
        F.sum("_landed").alias("landed_rows"),
        (F.sum("_landed") - F.count(F.lit(1))).alias("copies"),
        F.count_if(~sound).alias("quarantined_rows"),
        F.count_if(sound).alias("released_rows"),
    )
    released = of_batches(read_released(spark, store), counts)
    revenue = released.groupBy("batch_id").agg(sum_money("total_value").alias("revenue"))
    return counts.join(revenue, "batch_id", "left").withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))


def read_released(spark: SparkSession, store: str) -> DataFrame:
    """The cleaned rows of all repaired batches."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(f"{store}/released").select(*CLEAN_COLUMNS)
