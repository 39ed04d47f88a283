"""Rolling customers, restated revenue and order histories against working them out directly."""

import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.helpers import bag, pos_frame, ts
from tillflow.operators.backtest import forecast_backtest
from tillflow.operators.current import current_orders, latest_versions
from tillflow.operators.intervals import revenue_restatement, rolling_active_customers
from tillflow.operators.models import forecast_next_week
from tillflow.operators.quality import batch_rules
from tillflow.operators.reports import daily_revenue_running_total
from tillflow.plans.order_history import merge_history, order_versions


def rules(spark):
    return batch_rules(spark.createDataFrame([("Bonn",), ("Ulm",)], "city_name string"), spark.createDataFrame([("Lamp",)], "product_name string"))


@pytest.mark.parametrize("window", [1, 7, 30])
def test_rolling_customers_equal_counting_each_window(spark, window):
    rng = random.Random(window)
    days = [date(2026, 1, 1) + timedelta(d) for d in (*range(0, 40, 3), 70, 71, 120)]
    rows = [(rng.choice(["BONN", "BONN", "ULM", None]), rng.choice([1, 1, 1, 2, 3, 4, None]), rng.choice([*days, None])) for _ in range(300)]
    rows.append(("ROME", 9, date(2026, 1, 5)))
    found = rolling_active_customers(spark.createDataFrame(rows, "city string, customer_id long, order_date date"), window)
    counted, last = [r for r in rows if None not in r[1:]], max(r[2] for r in rows if r[1] and r[2])
    expected = []
    for city in {r[0] for r in counted}:
        for k in range(200):
            day = date(2026, 1, 1) + timedelta(k)
            inside = [r[1] for r in counted if r[0] == city and day - timedelta(window) < r[2] <= day]
            if inside and day <= last:
                expected.append((city, day, len(set(inside)), len(inside)))
    assert bag(found.collect()) == bag(expected)
    assert window != 1 or found.agg(F.sum("orders")).first()[0] == len(counted)


def landing(month, day, hour=0):
    return datetime(2026, month, day, hour, tzinfo=timezone.utc)


def test_restated_revenue_equals_recomputing_each_close(spark):
    rng, rows = random.Random(6), []
    for batch in range(1, 40):
        for order_id in rng.sample(range(30), 6):
            ordered = rng.choice(["2026-01-05", "2026-2-7", "2026-03-09", None])
            rows.append((order_id, 1, "Lamp", "Bonn", rng.choice([2.5, 1.005, -1.0]), rng.choice([1, 2, 0]), ordered, batch, landing(1 + batch // 10, 1 + batch % 10 * 3)))
    rows.append((50, 1, "Lamp", "Bonn", 9.0, 1, "2026-01-05", 90, landing(5, 1)))  # lands exactly at a close: not yet known there
    frame = pos_frame(spark, rows)
    found = bag(revenue_restatement(frame, min(r[8] for r in rows), max(r[8] for r in rows)).collect())
    expected, before = [], {}
    for month in (2, 3, 4, 5, 6):
        known = current_orders(latest_versions(frame.where(F.col("landed_at") < F.lit(landing(month, 1)))))
        months = known.where("order_date IS NOT NULL").groupBy(F.trunc("order_date", "month").alias("month"))
        now = {r["month"]: (r["revenue"], r["orders"]) for r in months.agg(F.sum("total_value").alias("revenue"), F.count("*").alias("orders")).collect()}
        expected += [(date(2026, month, 1), m, x, n, x - before[m][0] if m in before else None) for m, (x, n) in now.items()]
        before = now
    assert found == bag(expected)


def test_backtest_equals_forecasting_at_each_close(spark, scratch):
    rng, rows = random.Random(8), []
    for day in range(1, 29):
        for order_id in {rng.randrange(200) for _ in range(12)}:
            ordered = rng.choice([f"2026-01-{rng.randint(max(1, day - 9), day):02}", None])
            rows.append((order_id, 1, "Lamp", rng.choice(["Bonn", "Ulm", None]), rng.choice([2.5, 1.005, -1.0]), rng.choice([1, 2]), ordered, day, landing(1, day, day % 3)))
    rows.append((500, 1, "Lamp", "Bonn", 90.0, 1, "2026-01-11", 90, landing(1, 12)))  # lands exactly at a close: not yet known there
    frame = pos_frame(spark, rows)
    found = forecast_backtest(frame, min(r[8] for r in rows), max(r[8] for r in rows), scratch)
    daily = lambda known: daily_revenue_running_total(current_orders(latest_versions(known)))
    actual = {(r.city, r.order_date): r.daily_revenue for r in daily(frame).collect()}
    week = lambda revenue, city, first: sum(revenue.get((city, first + timedelta(k)), 0) for k in range(7))
    expected = []
    for close in (date(2026, 1, d) for d in (5, 12, 19, 26)):
        known = daily(frame.where(F.col("landed_at") < F.lit(landing(1, close.day))))
        past = {(r.city, r.order_date): r.daily_revenue for r in known.collect()}
        forecast = {(r.city, r.forecast_date): r.forecast_revenue for r in forecast_next_week(known).collect()}
        first = min(day for _, day in forecast)
        if first + timedelta(6) <= max(day for _, day in actual):
            for city in {city for city, _ in forecast}:
                expected.append((close, city, first, *(round(x, 2) for x in (week(forecast, city, first), week(actual, city, first), week(past, city, first - timedelta(7))))))
    assert found.columns == ["close_date", "city", "first_day", "forecast_revenue", "actual_revenue", "naive_revenue"]
    assert len(expected) == 9 and bag(found.collect()) == bag(expected)


# Made-up versions: order 1 changes, repeats and returns to its first values; batch 5 repeats an id and is held back.
SENT = [
    (1, 7, "Lamp", "Bonn", 2.0, 1, None, 1, ts(1)),
    (2, 7, "Lamp", "Ulm", 3.0, 1, "2026-01-01", 1, ts(1)),
    (1, 7, "Lamp", "Bonn", 2.5, 1, None, 2, ts(2)),
    (1, 7, "Lamp", "Bonn", 2.5, 1, None, 3, ts(3)),
    (2, 7, "Lamp", "Ulm", 3.0, 1, "2026-1-1", 3, ts(3)),
    (1, 7, "Lamp", "Bonn", 2.0, 1, None, 4, ts(4)),
    (2, 7, "Lamp", "Ulm", 8.0, 1, None, 5, ts(5)),
    (2, 7, "Lamp", "Ulm", 9.0, 1, None, 5, ts(5)),
]


@pytest.mark.parametrize("waves", [[6], [1, 2, 3, 4, 5, 6], [2, 2, 4, 6, 6]])
def test_history_is_the_same_in_one_merge_or_many(spark, scratch, waves):
    for most in waves:
        merge_history(spark, pos_frame(spark, SENT).where(F.col("batch_id") < most), rules(spark), scratch)
    found = order_versions(spark, scratch).select("order_id", "version_no", "amount", "order_date", "valid_from", "valid_to", "is_current")
    assert bag(found.collect()) == bag(
        [
            (1, 1, 2.0, None, ts(1), ts(2), False),
            (1, 2, 2.5, None, ts(2), ts(4), False),
            (1, 3, 2.0, None, ts(4), None, True),
            (2, 1, 3.0, "2026-01-01", ts(1), ts(3), False),
            (2, 2, 3.0, "2026-1-1", ts(3), None, True),
        ]
    )


def test_a_stopped_merge_is_repeated(spark, scratch, monkeypatch):
    from tillflow.plans import order_history

    frame = pos_frame(spark, SENT)
    merge_history(spark, frame.where("batch_id < 3"), rules(spark), f"{scratch}/stopped")
    with monkeypatch.context() as patch:
        patch.setattr(order_history, "mark_taken", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merge_history(spark, frame.where("batch_id < 4"), rules(spark), f"{scratch}/stopped")
    merge_history(spark, frame, rules(spark), f"{scratch}/stopped")
    merge_history(spark, frame, rules(spark), f"{scratch}/whole")
    assert bag(order_versions(spark, f"{scratch}/stopped").collect()) == bag(order_versions(spark, f"{scratch}/whole").collect())
