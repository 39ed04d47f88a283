"""Physical-plan properties that matter at scale."""

import os

from tests.conftest import data_dir
from tests.helpers import bag, pos_frame, ts
from tillflow import queries as q
from tillflow.functions.dates import parse_date_text
from tillflow.functions.money import cents
from tillflow.operators.cleaning import clean_transactions
from tillflow.operators.dimensional import lookup_key
from tillflow.sources.batch_log import write_batches
from tillflow.sources.tables import read_pos_orders
from tillflow.streaming.ingest import _overwrite_partitions


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_filters_reach_the_scan(spark):
    df = clean_transactions(read_pos_orders(spark, data_dir("sf0.001"))).select("city", "total_value")
    text = plan(df)
    pushed = text[text.index("PushedFilters: [") :].split("]")[0]
    for f in ("IsNotNull(amount)", "GreaterThan(amount,0.0)", "IsNotNull(quantity)", "GreaterThan(quantity,0)"):
        assert f in pushed
    assert "ReadSchema: struct<city:string,amount:double,quantity:bigint>" in text


def test_core_jobs_stay_in_the_jvm(spark):
    folder = data_dir("sf0.001")
    for job in (q.aggregate_sales, q.quality_report, q.current, q.revenue_by_city_month, q.correction_audit):
        text = plan(job(spark, folder))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, job.__name__


def test_latest_versions_aggregate_partially(spark):
    from tillflow.operators.current import latest_versions

    text = plan(latest_versions(read_pos_orders(spark, data_dir("sf0.001"))))
    assert "partial_max_by" in text
    assert "Window" not in text


def test_top_k_does_not_sort_everything(spark):
    text = plan(q.top_customers_by_revenue(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in text


def test_small_dimension_lookup_is_broadcast(spark):
    fact = pos_frame(spark, [(1, 1, "a", "X", 1.0, 1, "2026-01-01", 1, ts(2))])
    dim = spark.createDataFrame([("X", 1)], "city_name string, city_id long")
    joined = lookup_key(fact, dim, "city", "city_name", "city_id", dim_rows=1)
    assert "BroadcastHashJoin" in plan(joined)


def test_distinct_values_are_counted_for_repeated_orders_only(spark):
    text = plan(q.duplicate_order_report(spark, data_dir("sf0.001")))
    # The copies of rows that counting distinct values makes are above the join that leaves the others out.
    assert "LeftSemi" in text[text.index("Expand") :]


def test_batches_that_are_sorted_out_are_written_without_a_shuffle(spark, scratch, monkeypatch):
    rows = pos_frame(spark, [(k, 1, "a", "X", 1.0, 1, "2026-01-01", k % 3, ts(2)) for k in range(30)])
    write_batches(rows, f"{scratch}/first")
    hints, hint = [], type(rows).hint
    monkeypatch.setattr(type(rows), "hint", lambda frame, name, *values: hints.append(name) or hint(frame, name, *values))
    stored = spark.read.parquet(f"{scratch}/first")
    write_batches(stored, f"{scratch}/second", sorted_out=True)
    again = spark.read.parquet(f"{scratch}/second")
    assert not hints and len(again.inputFiles()) <= len(stored.inputFiles()) and bag(again.collect()) == bag(stored.collect())


def test_dates_and_cents_take_no_detour_through_formats_and_decimals(spark):
    text = plan(read_pos_orders(spark, data_dir("sf0.001")).select(parse_date_text("order_date"), cents("amount"))).lower()
    assert "gettimestamp" not in text and "round(" not in text


def test_small_totals_of_many_batches_are_written_by_several_tasks(spark, scratch):
    rows = spark.range(64).selectExpr("id AS batch_id", "id * 2 AS revenue_cents")
    for _ in range(2):
        _overwrite_partitions(rows, f"{scratch}/totals", "batch_id")
    stored = spark.read.parquet(f"{scratch}/totals")
    assert len({os.path.basename(name).split("-")[1] for name in stored.inputFiles()}) == 4
    assert bag(stored.select(*rows.columns).collect()) == bag(rows.collect()) and len(stored.inputFiles()) == 64
