"""Parquet datasets: scans and full replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet dataset with its embedded schema, or a declared one."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_parquet_parts(spark: SparkSession, folder: str, schema: T.StructType | None = None) -> DataFrame:
    """Read every ``*.parquet`` part under a folder as one table, ignoring other files.

    Partition folders (``key=value``) are discovered as columns.
    """
    reader = spark.read.option("pathGlobFilter", "*.parquet")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(folder)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write a dataset; ``overwrite`` replaces it, so a rerun gives the same rows."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
