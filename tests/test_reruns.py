"""Runs that are repeated after new batches, failing model tests or corrected sources."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import bag, pos_frame, ts
from tillflow.operators.audit import batch_correction_rate
from tillflow.operators.quality import batch_rules
from tillflow.operators.reports import product_city_matrix, revenue_by_weekday
from tillflow.operators.synth import generate_sales
from tillflow.plans.current_state import merge_batches
from tillflow.plans.medallion import MedallionLayout, RunStopped, medallion_run, run_status
from tillflow.sources.csv import read_csv, strip_cr


def lists(spark):
    cities = spark.createDataFrame([("Bonn",), ("Ulm",)], "city_name string")
    products = spark.createDataFrame([("Lamp", 1.0, 9.0)], "product_name string, price_low double, price_high double")
    return cities, products


def order(order_id, batch, amount=2.0, date="2026-01-02", quantity=1):
    return (order_id, 7, "Lamp", "Bonn", amount, quantity, date, batch, ts(batch))


@pytest.mark.parametrize("stopped", [None, "land_bronze", "bronze_to_silver"])
def test_new_batches_are_taken_in_on_a_rerun(spark, scratch, stopped):
    rules = batch_rules(*lists(spark))
    early, late = [order(1, 1), order(2, 2)], [order(3, 3), order(4, 4, amount=-1.0)]
    layout = MedallionLayout(f"{scratch}/days", f"silver_days_{stopped}", f"gold_days_{stopped}")
    try:
        medallion_run(spark, pos_frame(spark, early), rules, layout, stop_after=stopped)
    except RunStopped:
        pass
    result = medallion_run(spark, pos_frame(spark, early + late), rules, layout)
    assert bag(result.per_batch.collect()) == [(1, 1, True, 1), (2, 1, True, 1), (3, 1, True, 1), (4, 1, False, 0)]
    assert spark.table(f"{layout.gold_namespace}.fact_sales").count() == 3
    assert medallion_run(spark, pos_frame(spark, early + late), rules, layout).ran == []


def test_failing_model_tests_fail_the_run_and_stay_failed(spark, scratch):
    layout = MedallionLayout(f"{scratch}/status", "silver_status", "gold_status")
    resent = pos_frame(spark, [order(1, 1), order(1, 2)])  # one order in two batches: its id repeats in the fact
    for _ in range(2):
        rows = run_status(spark, resent, batch_rules(*lists(spark)), layout).orderBy("position").collect()
        assert [r.status for r in rows] == ["passed"] * 5 + ["failed"] and rows[5].problems >= 1
    assert spark.table("gold_status.fact_sales").count() == 2


def test_a_corrected_date_can_be_merged(spark, scratch):
    rules = batch_rules(*lists(spark))
    with pytest.raises(Exception):
        merge_batches(spark, pos_frame(spark, [order(1, 1, date="soon")]), rules, scratch).collect()
    assert merge_batches(spark, pos_frame(spark, [order(1, 1)]), rules, scratch).count() == 1


def test_correction_rate(spark):
    rows = [order(1, 1), order(1, 3, amount=5.0), order(2, 1), order(2, 3), order(3, 1), order(4, 1, quantity=None), order(4, 2)]
    found = {str(r.landing_day): tuple(r)[1:] for r in batch_correction_rate(pos_frame(spark, rows)).collect()}
    assert found == {"2026-01-03": (2, 1, 0.5), "2026-01-02": (1, 1, 1.0)}


def test_half_cent_means_round_up(spark):
    rows = spark.sql("SELECT DATE'2026-01-05' AS order_date, CAST(id = 0 AS double) * 0.15 AS total_value FROM range(6)")
    assert revenue_by_weekday(rows).first().avg_order_value == 0.03


def test_city_matrix_fills_missing_cities(spark):
    rows = spark.createDataFrame([("Lamp", "ULM", 3), ("Lamp", "ROME", 2), ("Cable", None, 1)], "product string, city string, quantity long")
    found = {r["product"]: tuple(r)[1:] for r in product_city_matrix(rows, lists(spark)[0]).collect()}
    assert found == {"Lamp": ('{"Bonn":0,"Ulm":3}', 2, 5), "Cable": ('{"Bonn":0,"Ulm":0}', 1, 1)}


def test_long_lists_can_be_drawn_from(spark):
    cities = spark.range(12_000).selectExpr("concat('c', id) AS city_name")
    assert generate_sales(spark, lists(spark)[1], cities, n=2000).select("city").distinct().count() > 1500


def test_csv_files_with_another_header_fail(spark, scratch):
    for name, text in (("a.csv", "a,b\n1,2\n"), ("b.csv", "b,a\n3,4\n")):
        with open(f"{scratch}/{name}", "w") as file:
            file.write(text)
    schema = spark.sql("SELECT 'x' AS a, 'y' AS b").schema
    with pytest.raises(Exception):
        read_csv(spark, scratch, schema).collect()


def test_one_carriage_return_is_dropped(spark):
    assert spark.createDataFrame([("x\r\r",)], "line string").select(strip_cr(F.col("line"))).first()[0] == "x\r"


def test_orders_without_a_city_get_a_forecast(spark):
    from tillflow.operators.models import forecast_next_week

    daily = spark.sql("SELECT city, date_add(DATE'2026-01-05', CAST(id AS int)) AS order_date, 10.0D + id AS daily_revenue FROM range(14), VALUES (NULL), ('ULM') AS c(city)")
    found = {(r.city, r.forecast_date.day): r.forecast_revenue for r in forecast_next_week(daily).collect()}
    assert found == {(city, 19 + k): 24.0 + k for city in (None, "ULM") for k in range(7)}
