"""How landed batches are laid out in files."""

import re

from tests.helpers import bag, pos_frame, ts
from tillflow.sources.bronze import land_bronze, read_bronze


def _orders(spark, batch_of):
    return pos_frame(spark, [(k, 1, "a", "X", 1.0, 1, "2026-01-01", batch_of(k), ts(2)) for k in range(40)])


def _tasks(spark, store):
    """The number of the task that wrote each file."""
    return [int(re.search(r"part-(\d+)", name)[1]) for name in spark.read.parquet(f"{store}/data").inputFiles()]


def test_batches_that_lie_together_are_landed_where_they_are(spark, scratch):
    rows = _orders(spark, lambda k: k // 10).repartitionByRange(4, "batch_id")
    rows.write.parquet(f"{scratch}/export")
    export = spark.read.schema(rows.schema).parquet(f"{scratch}/export").repartitionByRange(4, "batch_id")
    land_bronze(spark, export, f"{scratch}/store", f"{scratch}/work")
    assert len(_tasks(spark, f"{scratch}/store")) == 4
    assert len(set(_tasks(spark, f"{scratch}/store"))) > 1  # a shuffle puts such small batches in one task
    assert bag(read_bronze(spark, f"{scratch}/store").collect()) == bag(rows.collect())


def test_scattered_batches_are_gathered_into_few_files(spark, scratch):
    rows = _orders(spark, lambda k: k % 4).repartition(8, "order_id")
    report = land_bronze(spark, rows, f"{scratch}/store", f"{scratch}/work")
    assert len(_tasks(spark, f"{scratch}/store")) == 4
    assert {(r.batch_id, r.row_count, r.newly_landed) for r in report.collect()} == {(b, 10, True) for b in range(4)}
    assert report.columns == ["batch_id", "landed_at", "row_count", "newly_landed"]
