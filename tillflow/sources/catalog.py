"""Catalog publishing: namespaces, loaded tables and views.

Tables are external (they carry an explicit location), so replacing one never
trips over a leftover managed directory, and a view over a replaced table sees
the new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create a database if it is missing."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(namespace)}{loc}")


def _location(spark: SparkSession, table: str) -> str | None:
    """Where a catalog table's files are; None if there is no such table."""
    if not spark.catalog.tableExists(table):
        return None
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(table)}").where("col_name = 'Location'").first()
    return described["data_type"] if described else None


def publish_table(df: DataFrame, table: str, path: str) -> int:
    """Store ``df`` as an external catalog table below ``path``, replacing it in full.

    The rows go to whichever of the folders ``a`` and ``b`` the table isn't using,
    and the catalog entry is switched to it last. Readers see the old rows until
    then, also if the load fails half-way; only a change of columns replaces the
    entry itself. Returns the number of rows written, observed during the write
    rather than by scanning the table again.
    """
    spark = df.sparkSession
    current = _location(spark, table)
    target = f"{path}/b" if current and current.rstrip("/").endswith("/a") else f"{path}/a"
    written = Observation(f"rows written to {table}")
    df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(target)
    stored = spark.read.parquet(target).schema
    if current and [(f.name, f.dataType) for f in spark.table(table).schema] == [(f.name, f.dataType) for f in stored]:
        spark.sql(f"ALTER TABLE {quote(table)} SET LOCATION '{target}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {quote(table)}")
        spark.catalog.createTable(table, path=target, source="parquet", schema=stored)
    spark.catalog.refreshTable(table)
    return int(written.get.get("rows", 0))


def load_table(spark: SparkSession, source: str, table: str, path: str, schema=None) -> int:
    """Copy every Parquet part under ``source`` into a catalog table, replacing its rows."""
    from tillflow.sources.parquet import read_parquet_parts

    return publish_table(read_parquet_parts(spark, source, schema), table, path)


def publish_view(spark: SparkSession, view: str, select_sql: str) -> None:
    """Publish a catalog view from SQL text; it follows its base tables."""
    spark.sql(f"CREATE OR REPLACE VIEW {quote(view)} AS {select_sql}")
