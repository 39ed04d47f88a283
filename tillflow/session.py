"""Session-level helpers: shared scratch folders and durable stage outputs."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint directory.

    Jobs that need somewhere to put stage outputs write under it, so that the
    files are visible to every executor and survive the loss of one.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no shared scratch folder: set spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the scratch root for one run of a job."""
    return f"{scratch_root(spark)}/tillflow/{label}-{uuid.uuid4().hex[:12]}"


# Most bytes of Parquet files for one task of a step that sorts or groups its rows before a
# shuffle or a write. Orders take about ten times as much memory as in a file.
SORTED_BYTES = 32 * 2**20
# Most tasks that list the folders of a store.
LISTING_TASKS = "64"
_UNITS = {"": 0, "b": 0, "k": 10, "m": 20, "g": 30, "t": 40}


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Hold a SQL setting of the session at ``value`` within a block."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def few_listing_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, the folders of a store are listed in few tasks.

    Every batch has a folder in each store, and a task for each folder costs more than listing it.
    """
    return setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", LISTING_TASKS)


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Within the block, files are read in pieces whose rows a task can sort in memory, so that it spills none."""
    name = "spark.sql.files.maxPartitionBytes"
    number, unit = re.fullmatch(r"(\d+)([bkmgt]?)b?", spark.conf.get(name).strip().lower()).groups()
    with setting(spark, name, str(min(SORTED_BYTES, int(number) << _UNITS[unit]))):
        yield


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a stage to Parquet and read it back, cutting the lineage.

    The written copy is reliable storage: a lost executor re-reads it instead
    of recomputing the whole plan.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
