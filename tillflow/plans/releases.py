"""Publish several tables together as numbered releases.

A release is a folder with one dataset per table and, written last, a mark that
it is complete. Readers take the newest complete release, so all tables change
at the same moment, and a run that stops half-way changes nothing for them.
"""

from __future__ import annotations

from typing import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators.dimensional import city_dimension, date_dimension, fact_sales, product_dimension
from tillflow.plans.medallion import RunStopped
from tillflow.plans.star import staged_frame
from tillflow.sources import fs


def current_release(spark: SparkSession, store: str) -> int:
    """The number of the newest complete release, 0 if there is none."""
    numbers = [int(name.split("=")[1]) for name in fs.children(spark, store) if name.startswith("release=")]
    return max((n for n in numbers if fs.exists(spark, f"{store}/release={n}/_COMPLETE")), default=0)


def read_release(spark: SparkSession, store: str, table: str, release: int | None = None) -> DataFrame:
    """A table of one release, by default of the newest complete one."""
    return spark.read.parquet(f"{store}/release={release or current_release(spark, store)}/{table}")


def publish_release(spark: SparkSession, tables: Mapping[str, Callable[[], DataFrame]], store: str) -> int:
    """Store all tables as the next release and return its number.

    ``tables`` maps names to functions that give their rows; later ones may read
    earlier ones from the unfinished release with :func:`read_release`. A run that
    stopped before the end is repeated under the same number, replacing its parts.
    """
    release = current_release(spark, store) + 1
    for name, rows in tables.items():
        rows().write.mode("overwrite").parquet(f"{store}/release={release}/{name}")
    fs.touch(spark, f"{store}/release={release}/_COMPLETE")
    return release


STAR_TABLES = ("dim_city", "dim_product", "dim_date", "fact_sales")


def release_star(spark: SparkSession, sales_clean: DataFrame, store: str, scratch: str, stop_before: str | None = None) -> int:
    """Build the star schema from cleaned sales and publish its four tables as one release.

    ``stop_before`` names a table at which the run stops with :class:`RunStopped`,
    to exercise restarts.
    """
    staged = staged_frame(sales_clean)
    release = current_release(spark, store) + 1

    def fact() -> DataFrame:
        dimensions = [read_release(spark, store, name, release) for name in STAR_TABLES[:3]]
        return fact_sales(staged, *dimensions, {name: dim.count() for name, dim in zip(STAR_TABLES, dimensions)})

    builders = {
        "dim_city": lambda: city_dimension(staged, f"{scratch}/city"),
        "dim_product": lambda: product_dimension(staged, f"{scratch}/product"),
        "dim_date": lambda: date_dimension(staged, f"{scratch}/date"),
        "fact_sales": fact,
    }

    def stop() -> DataFrame:
        raise RunStopped(stop_before)

    return publish_release(spark, {name: stop if name == stop_before else build for name, build in builders.items()}, store)
