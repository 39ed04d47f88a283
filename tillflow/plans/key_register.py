"""A star schema that grows batch by batch, with surrogate keys that never change.

Each dimension keeps a register of its members. A run numbers only the values
that are new to it, after the highest key given so far, so facts loaded earlier
stay as they are. The log of loaded batches is written last: a run stopped
before that takes the same batches again, finds their members registered and
writes the same fact partitions.
"""

from __future__ import annotations

import uuid
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.cleaning import clean_transactions
from tillflow.operators.dimensional import dense_keys, lookup_key
from tillflow.operators.quality import Rule, passing_rows, quality_gate
from tillflow.session import materialize
from tillflow.sources import fs
from tillflow.sources.batch_log import mark_taken, not_taken, write_batches

# Dimension, column of the cleaned rows, and type of its members.
DIMENSIONS = {"city": ("city", "string"), "product": ("product", "string"), "customer": ("customer_id", "long")}

FACT_SCHEMA = (
    "order_id long, city_key long, product_key long, customer_key long, amount double, quantity long, "
    "order_date string, total_value double, order_size string, batch_id long"
)


def read_register(spark: SparkSession, store: str, dimension: str) -> DataFrame:
    """The members of a dimension with their keys and the first batch that held them."""
    schema = f"member {DIMENSIONS[dimension][1]}, member_id long, first_batch_id long"
    path = f"{store}/{dimension}"
    return spark.read.schema(schema).parquet(path) if fs.has_data(spark, path) else spark.createDataFrame([], schema)


def read_facts(spark: SparkSession, store: str) -> DataFrame:
    """All loaded facts."""
    path = f"{store}/fact"
    return spark.read.schema(FACT_SCHEMA).parquet(path) if fs.exists(spark, path) else spark.createDataFrame([], FACT_SCHEMA)


def register_members(rows: DataFrame, landed: DataFrame, store: str, dimension: str, scratch: str) -> None:
    """Give the values that are new to a dimension the next keys; NULL is no member.

    New members are numbered in the order of the first batch that holds them,
    and by value within a batch. ``landed`` has the landing time of each batch.
    """
    column, _ = DIMENSIONS[dimension]
    known = read_register(rows.sparkSession, store, dimension)
    held = rows.select(F.col(column).alias("member"), "batch_id").where("member IS NOT NULL").distinct().join(landed, "batch_id")
    first = held.groupBy("member").agg(F.min(F.struct("landed_at", "batch_id")).alias("first")).join(known, "member", "left_anti")
    highest = known.agg(F.max("member_id")).first()[0] or 0
    order = [F.asc("first.landed_at"), F.asc("first.batch_id"), F.asc("member")]
    numbered = dense_keys(first, order, "place", f"{scratch}/{dimension}")
    new = numbered.select("member", (F.col("place") + highest).alias("member_id"), F.col("first.batch_id").alias("first_batch_id"))
    new.write.mode("append").parquet(f"{store}/{dimension}")


def load_new_batches(spark: SparkSession, rows: DataFrame, rules: Sequence[Rule], store: str) -> None:
    """Append the cleaned rows of passing batches that aren't loaded yet to the fact.

    Batches should be loaded in landing order; one run or many then give the
    same tables. A run without new batches writes nothing.
    """
    log, scratch = f"{store}/_loaded", f"{store}/_runs/{uuid.uuid4().hex}"
    new = not_taken(rows, log)
    gate = materialize(quality_gate(new, rules), f"{scratch}/gate")
    if gate.isEmpty():
        return
    clean = materialize(clean_transactions(passing_rows(new, gate)), f"{scratch}/clean")
    landed = materialize(new.groupBy("batch_id").agg(F.min("landed_at").alias("landed_at")), f"{scratch}/landed")
    fact = clean
    for dimension, (column, _) in DIMENSIONS.items():
        register_members(clean, landed, store, dimension, scratch)
        members = read_register(spark, store, dimension).withColumnRenamed("member_id", f"{dimension}_key")
        fact = lookup_key(fact, members, column, "member", f"{dimension}_key", members.count())
    write_batches(fact.select(*[c.split()[0] for c in FACT_SCHEMA.split(", ")]), f"{store}/fact")
    mark_taken(gate, log)


def member_report(spark: SparkSession, store: str) -> DataFrame:
    """Every member of the three dimensions with its key, first batch and number of facts."""
    facts, reports = read_facts(spark, store), []
    for dimension in DIMENSIONS:
        counts = facts.groupBy(F.col(f"{dimension}_key").alias("member_id")).agg(F.count(F.lit(1)).alias("fact_rows"))
        reports.append(
            read_register(spark, store, dimension)
            .join(counts, "member_id", "left")
            .select(
                F.lit(dimension).alias("dimension"),
                F.col("member").cast("string").alias("member"),
                "member_id",
                "first_batch_id",
                F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
            )
        )
    city, product, customer = reports
    return city.union(product).union(customer)
