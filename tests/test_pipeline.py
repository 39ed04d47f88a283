from pyspark.sql import functions as F

from tests.helpers import bag, pos_frame, ts
from tillflow.operators.quality import batch_rules
from tillflow.plans.medallion import MedallionLayout, RunStopped, batch_set, medallion_run
from tillflow.plans.silver import incremental_load, reprocess_batches
from tillflow.sources.bronze import land_bronze, read_bronze
from tillflow.streaming.ingest import StreamLayout, city_product_history, city_product_totals, daily_city_revenue, ingest_batches, silver_rows
from tillflow.operators.cleaning import aggregate_sales, clean_transactions

# Made-up landed batches: 1, 2 and 4 pass; 3 repeats an id and is held back.
ROWS = [
    (1, 10, "Glide Mouse", "Velmora", 100.0, 1, "2026-01-01", 1, ts(2)),
    (2, 11, "Glide Mouse", "Velmora", 50.25, 2, "2026-1-1", 1, ts(2)),
    (3, 11, "Cable, USB-C 2 m", "Ostrand", 20.0, None, None, 2, ts(3)),
    (4, 12, "Cable, USB-C 2 m", "Ostrand", 20.5, 4, "2026-01-02", 2, ts(3)),
    (5, 13, "Glide Mouse", "Velmora", 10.0, 1, "2026-01-02", 3, ts(4)),
    (5, 13, "Glide Mouse", "Velmora", 10.0, 1, "2026-01-02", 3, ts(4)),
    (1, 10, "Glide Mouse", "Velmora", 101.0, 1, "2025-12-01", 4, ts(20)),
]


def rules(spark):
    city = spark.createDataFrame([("Velmora",), ("Ostrand",)], "city_name string")
    product = spark.createDataFrame([("Glide Mouse",), ("Cable, USB-C 2 m",)], "product_name string")
    return batch_rules(city, product)


def test_bronze_is_write_once(spark, scratch):
    pos = pos_frame(spark, ROWS)
    first = {r.batch_id: r for r in land_bronze(spark, pos.where("batch_id <= 2"), f"{scratch}/b", f"{scratch}/s").collect()}
    assert all(r.newly_landed for r in first.values())
    second = {r.batch_id: r for r in land_bronze(spark, pos, f"{scratch}/b", f"{scratch}/s").collect()}
    assert not second[1].newly_landed and second[3].newly_landed and second[3].row_count == 2
    assert bag(read_bronze(spark, f"{scratch}/b").collect()) == bag(ROWS)


def test_restart_matches_uninterrupted_run(spark, scratch):
    pos = pos_frame(spark, ROWS)
    r = rules(spark)
    whole = MedallionLayout(f"{scratch}/whole", "silver_whole", "gold_whole")
    expected = bag(medallion_run(spark, pos, r, whole).per_batch.collect())
    stopped = MedallionLayout(f"{scratch}/stopped", "silver_stop", "gold_stop")
    for stage in ("land_bronze", "bronze_to_silver"):
        try:
            medallion_run(spark, pos, r, stopped, stop_after=stage)
        except RunStopped:
            pass
    result = medallion_run(spark, pos, r, stopped)
    assert bag(result.per_batch.collect()) == expected
    assert result.ran == ["load_warehouse", "build_star_schema"]
    per = {row.batch_id: row for row in result.per_batch.collect()}
    assert not per[3].passed and per[3].clean_rows == 0
    assert bag(spark.table("gold_stop.fact_sales").collect()) == bag(spark.table("gold_whole.fact_sales").collect())
    assert spark.table("gold_stop.fact_sales").count() == sum(x.clean_rows for x in per.values())
    assert bag(read_bronze(spark, stopped.bronze).collect()) == bag(ROWS)


def _expected_clean(spark):
    pos = pos_frame(spark, ROWS)
    return bag(clean_transactions(pos.where("batch_id <> 3")).collect())


def test_incremental_runs_never_double(spark, scratch):
    pos = pos_frame(spark, ROWS)
    r = rules(spark)
    incremental_load(spark, pos.where("batch_id <= 2"), r, f"{scratch}/silver")
    incremental_load(spark, pos, r, f"{scratch}/silver")
    final = incremental_load(spark, pos, r, f"{scratch}/silver")
    assert bag(final.collect()) == _expected_clean(spark)


def test_reprocess_only_touches_chosen_batches(spark, scratch):
    pos = pos_frame(spark, ROWS)
    r = rules(spark)
    incremental_load(spark, pos, r, f"{scratch}/silver")
    before = _expected_clean(spark)
    again = reprocess_batches(spark, pos, r, f"{scratch}/silver/sales_clean", [1, 3], "reprocess_t1", f"{scratch}/x")
    assert bag(again.collect()) == before
    # Batch 2 now breaks a rule: its rows leave silver, the others stay.
    broken = pos.withColumn("city", F.when(F.col("batch_id") == 2, F.lit("Atlantis")).otherwise(F.col("city")))
    after = reprocess_batches(spark, broken, r, f"{scratch}/silver/sales_clean", [2], "reprocess_t2", f"{scratch}/y")
    assert bag(after.collect()) == [row for row in before if row[-1] != 2]


def test_stream_restart_is_exactly_once(spark, scratch):
    pos = pos_frame(spark, ROWS)
    r = rules(spark)
    store = f"{scratch}/bronze"
    layout = StreamLayout(f"{scratch}/stream")
    # Batches land in three waves; the stream is stopped after each wave and
    # restarted from its checkpoint, and once more with nothing new.
    for wave, ids in enumerate(([1], [2, 3], [4])):
        land_bronze(spark, pos.where(F.col("batch_id").isin(ids)), store, f"{scratch}/s")
        ingest_batches(spark, store, r, layout, max_files_per_trigger=1)
        if wave == 0:
            assert {row.batch_id for row in silver_rows(spark, layout).collect()} == {1}
    ingest_batches(spark, store, r, layout, max_files_per_trigger=1)
    assert bag(silver_rows(spark, layout).collect()) == _expected_clean(spark)
    totals = bag(city_product_totals(spark, layout).collect())
    assert totals == bag(aggregate_sales(clean_transactions(pos.where("batch_id <> 3"))).collect())
    daily = {(row.city, str(row.order_date)): row for row in daily_city_revenue(spark, layout).collect()}
    # Order 1's re-send is dated 2025-12-01 and landed 2026-01-20: late.
    assert daily[("VELMORA", "2025-12-01")].late_rows == 1 and daily[("VELMORA", "2025-12-01")].orders == 0
    assert daily[("VELMORA", "2026-01-01")].revenue == 200.5


def test_stream_totals_after_every_batch_of_one_landing(spark, scratch):
    pos = pos_frame(spark, ROWS)
    layout, store = StreamLayout(f"{scratch}/stream"), f"{scratch}/bronze"
    for most in (3, 4):  # batches 1 to 3 land at once, batch 4 after a restart
        land_bronze(spark, pos.where(F.col("batch_id") <= most), store, f"{scratch}/s")
        ingest_batches(spark, store, rules(spark), layout)
    got = {(r.batch_id, r.city): (r.total_revenue, r.order_count) for r in city_product_history(spark, layout).collect()}
    assert got == {(1, "VELMORA"): (200.5, 2), (2, "OSTRAND"): (82.0, 1), (4, "VELMORA"): (301.5, 3)}


def test_files_per_batch_do_not_grow_with_tasks(spark, scratch):
    import glob

    land_bronze(spark, pos_frame(spark, ROWS * 20).repartition(16), f"{scratch}/b", f"{scratch}/s")
    assert all(len(glob.glob(f"{scratch}/b/data/batch_id={k}/*.parquet")) == 1 for k in (1, 2, 3, 4))


def test_current_state_merges_are_order_free(spark, scratch):
    from tillflow.operators.current import current_orders, latest_versions
    from tillflow.operators.quality import passing_rows, quality_gate
    from tillflow.plans.current_state import merge_batches

    pos = pos_frame(spark, ROWS)
    r = rules(spark)
    store = f"{scratch}/state"
    merge_batches(spark, pos.where("batch_id = 1"), r, store)
    merge_batches(spark, pos.where("batch_id <= 3"), r, store)
    merge_batches(spark, pos, r, store)
    final = bag(merge_batches(spark, pos, r, store).collect())
    at_once = current_orders(latest_versions(passing_rows(pos, quality_gate(pos, r))))
    assert final == bag(at_once.collect())
    by_id = {row[0]: row for row in final}
    # Order 1 was re-sent in batch 4 with an older order date: the latest version wins.
    assert str(by_id[1][6]) == "2025-12-01" and by_id[1][-1] == 2


def test_stage_error_stops_the_run(spark, scratch):
    import pytest

    from tillflow.plans.medallion import StageFailed
    from tillflow.sources import fs

    # A passing batch whose order date is not date text: the star build fails.
    bad = ROWS[:2] + [(9, 19, "Glide Mouse", "Velmora", 5.0, 1, "2026/01/09", 5, ts(9))]
    layout = MedallionLayout(f"{scratch}/bad", "silver_bad", "gold_bad")
    with pytest.raises(StageFailed, match="build_star_schema"):
        medallion_run(spark, pos_frame(spark, bad), rules(spark), layout)
    assert fs.has_data(spark, layout.marker("load_warehouse", batch_set(pos_frame(spark, bad))))
    assert not fs.has_data(spark, layout.marker("build_star_schema", batch_set(pos_frame(spark, bad))))
    assert not spark.catalog.tableExists("gold_bad.fact_sales")
