"""Mergeable summaries: distinct counts, quantiles, heavy hitters, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.draws import draw_unit
from tillflow.session import materialize


def approx_distinct(df: DataFrame, group: str, value: str, lg_nominal_entries: int = 12) -> DataFrame:
    """Rows and estimated distinct non-NULL ``value`` per group, from theta sketches.

    A theta sketch keeps every hash until it holds 2**lg_nominal_entries of
    them, so small groups get their exact count; larger ones have a relative
    standard error near 1/sqrt(2**lg_nominal_entries) (1.6% at the default).
    Sketches merge across partitions, so this is a partial aggregation.
    """
    return df.groupBy(group).agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.theta_sketch_estimate(F.theta_sketch_agg(F.col(value), lg_nominal_entries))
        .cast("double")
        .alias("customers_estimate"),
    )


def approx_quantiles(
    df: DataFrame, group: str, value: str, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Count and approximate quantiles per group (rank error about 1/accuracy of n)."""
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    agg = df.groupBy(group).agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.percentile_approx(value, list(quantiles), accuracy).alias("_q"),
    )
    return agg.select(group, "orders", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, scratch: str, threshold: float = 0.01) -> DataFrame:
    """Keys holding at least ``threshold`` of the rows with a key, with their counts and shares.

    Rows are counted once per key and partition before they are shuffled, so a
    key that holds a third of all rows costs no more than any other. The counts
    are stored under ``scratch`` and serve both the total and the result.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(F.col(key).cast("long").alias(key)).agg(F.count(F.lit(1)).alias("orders"))
    counts = materialize(counts, scratch)
    total = counts.agg(F.sum("orders")).first()[0] or 0
    return counts.where(F.col("orders") >= F.lit(threshold * total)).select(
        key,
        F.col("orders").cast("double").alias("orders_estimate"),
        (F.col("orders") / F.lit(total)).alias("share_estimate"),
    )


def bernoulli_sample(df: DataFrame, key: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a hash of its key.

    The decision depends only on (seed, key), so the sample is the same at
    any partition count.
    """
    return df.where(draw_unit(seed, "sample", F.col(key)) < F.lit(float(fraction)))
