"""Star schemas with lasting keys, whole releases, date-ordered files and tables replaced without a gap."""

import os
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.helpers import bag, pos_frame, ts
from tillflow.operators.cleaning import clean_transactions
from tillflow.operators.quality import batch_rules
from tillflow.plans import key_register, releases
from tillflow.plans.dated_fact import read_all, read_dates, store_by_date
from tillflow.plans.key_register import load_new_batches, member_report, read_facts
from tillflow.plans.medallion import RunStopped
from tillflow.sources.catalog import ensure_namespace, publish_table


def rules(spark):
    return batch_rules(
        spark.createDataFrame([("Bonn",), ("Ulm",), ("Aach",)], "city_name string"), spark.createDataFrame([("Lamp",), ("Cable",)], "product_name string")
    )


# Made-up batches; batch 9 lands before batch 3, and batch 4 is held back.
BATCHES = [
    (1, 70, "Lamp", "Ulm", 2.0, 1, None, 1, ts(1)),
    (2, 9, "Lamp", None, 2.0, 1, None, 1, ts(1)),
    (3, None, "Cable", "Bonn", 2.0, 1, None, 9, ts(2)),
    (4, 8, "Lamp", "Aach", 2.0, 1, None, 3, ts(3)),
    (5, 70, "Lamp", "Ulm", 2.0, 1, None, 3, ts(3)),
    (6, 1, "Lamp", "Rome", 2.0, 1, None, 4, ts(4)),
    (7, 2, "Lamp", "Bonn", -2.0, 1, None, 5, ts(5)),
]
MEMBERS = [
    ("city", "ULM", 1, 1, 2), ("city", "BONN", 2, 9, 1), ("city", "AACH", 3, 3, 1),
    ("product", "Lamp", 1, 1, 4), ("product", "Cable", 2, 9, 1),
    ("customer", "9", 1, 1, 1), ("customer", "70", 2, 1, 2), ("customer", "8", 3, 3, 1),
]


def before(spark, day):
    return pos_frame(spark, BATCHES).where(F.col("landed_at") < F.lit(ts(day, 0)))


@pytest.mark.parametrize("days", [[9], [2, 3, 4, 5, 9], [3, 3, 9, 9]])
def test_keys_are_the_same_in_one_load_or_many(spark, scratch, days):
    passing = batch_rules(spark.createDataFrame([("Bonn",), ("Ulm",), ("Aach",), (None,)], "city_name string"), spark.createDataFrame([("Lamp",), ("Cable",)], "product_name string"))
    for day in days:
        load_new_batches(spark, before(spark, day), passing, scratch)
    assert bag(member_report(spark, scratch).collect()) == bag(MEMBERS)
    assert bag(read_facts(spark, scratch).select("order_id", "city_key", "customer_key").collect()) == bag([(1, 1, 2), (2, None, 1), (3, 2, None), (4, 3, 3), (5, 1, 2)])


def test_a_stopped_load_gives_no_key_twice(spark, scratch, monkeypatch):
    load_new_batches(spark, before(spark, 2), rules(spark), scratch)
    files = sorted(os.listdir(f"{scratch}/fact/batch_id=1"))
    with monkeypatch.context() as patch:
        patch.setattr(key_register, "write_batches", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load_new_batches(spark, before(spark, 3), rules(spark), scratch)
    load_new_batches(spark, before(spark, 9), rules(spark), scratch)
    assert bag(member_report(spark, scratch).collect()) == bag(MEMBERS)
    assert sorted(os.listdir(f"{scratch}/fact/batch_id=1")) == files


def test_readers_see_whole_releases_only(spark, scratch):
    clean = clean_transactions(pos_frame(spark, BATCHES))
    seen = lambda: [(releases.read_release(spark, scratch, name).count()) for name in releases.STAR_TABLES]
    assert releases.release_star(spark, clean.where("batch_id = 1"), scratch, f"{scratch}/_1") == 1
    first = seen()
    assert first == [2, 1, 1, 2]
    for table in ("dim_product", "fact_sales"):
        with pytest.raises(RunStopped):
            releases.release_star(spark, clean, scratch, f"{scratch}/_2", stop_before=table)
        assert releases.current_release(spark, scratch) == 1 and seen() == first
    assert releases.release_star(spark, clean, scratch, f"{scratch}/_3") == 2
    assert seen() == [5, 2, 1, 6]


def test_fact_files_follow_the_dates(spark, scratch):
    rng = random.Random(3)
    rows = [(k, rng.choice([None, 2, 3, 3, 3, 3, 4, 5])) for k in range(95)]
    fact = spark.createDataFrame(rows + rows[:5], "order_id long, date_id long").repartition(7)
    dates = spark.createDataFrame([(1, None), *((k, date(2026, k, 1)) for k in (2, 3, 4, 5))], "date_id long, order_date date")
    files = store_by_date(fact, dates, scratch, rows_per_file=10).orderBy("file_no").collect()
    assert [(f.file_no, f.row_count) for f in files] == [(k, 10) for k in range(1, 11)]
    ends = [(f.first_date, f.last_date) for f in files if f.first_date]
    assert ends == sorted(ends) and all(a[1] <= b[0] for a, b in zip(ends, ends[1:]))
    assert bag(read_all(spark, scratch, fact).drop("file_no").collect()) == bag(fact.collect())
    for month in (2, 3, 5, 7):
        found = read_dates(spark, scratch, date(2026, month, 1), date(2026, month, 28))
        assert found.where(F.col("date_id") == month).count() == sum(r[1] == month for r in rows + rows[:5])
        needed = sum(a <= date(2026, month, 1) <= b for a, b in ends)
        assert found.select("file_no").distinct().count() == needed
        scan = found._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(file_no" in scan


def test_a_failed_load_leaves_the_old_rows(spark, scratch):
    ensure_namespace(spark, "gapless", f"{scratch}/gapless.db")
    numbers = spark.range(5)
    for count in (5, 3, 4):
        assert publish_table(numbers.where(F.col("id") < count), "gapless.numbers", f"{scratch}/numbers") == count
        with pytest.raises(Exception, match="made to fail"):
            publish_table(numbers.where(F.when(F.col("id") == 4, F.raise_error(F.lit("made to fail"))).otherwise(True)), "gapless.numbers", f"{scratch}/numbers")
        assert spark.table("gapless.numbers").count() == count
    assert publish_table(numbers.withColumn("more", F.lit(1)), "gapless.numbers", f"{scratch}/numbers") == 5
    assert spark.table("gapless.numbers").columns == ["id", "more"]
