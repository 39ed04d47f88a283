import datetime
import json
from collections import Counter

from tests.helpers import bag
from tillflow.operators.models import customer_segments, daily_trend, forecast_next_week
from tillflow.operators.quality import batch_rules, quality_gate
from tillflow.operators.reports import product_city_matrix
from tillflow.operators.synth import generate_sales
from tillflow.sources.tables import POS_ORDERS_SCHEMA

CITIES = [("Velmora",), ("Ostrand",), ("Île Verdane",)]
PRODUCTS = [("Glide Mouse", 80.0, 420.0), ("Cable, USB-C 2 m", 25.0, 140.0), ("Aero Book 14", 7400.0, 15800.0)]


def test_generator_is_seeded_valid_and_uniform(spark):
    cities = spark.createDataFrame(CITIES, "city_name string")
    products = spark.createDataFrame(PRODUCTS, "product_name string, price_low double, price_high double")
    a = generate_sales(spark, products, cities, n=6000, seed=42, partitions=2)
    b = generate_sales(spark, products, cities, n=6000, seed=42, partitions=9)
    c = generate_sales(spark, products, cities, n=6000, seed=7, partitions=2)
    rows = a.collect()
    assert bag(rows) == bag(b.collect())
    assert bag(rows) != bag(c.collect())
    assert sorted(r.order_id for r in rows) == list(range(1, 6001))
    bounds = {p: (lo, hi) for p, lo, hi in PRODUCTS}
    for r in rows:
        lo, hi = bounds[r.product]
        assert lo <= r.amount <= hi and round(r.amount, 2) == r.amount
        assert 1 <= r.customer_id <= 1000 and 1 <= r.quantity <= 5
        assert datetime.date(2026, 1, 1) <= datetime.date.fromisoformat(r.order_date) <= datetime.date(2026, 6, 30)
    n = len(rows)
    for column, k in (("product", 3), ("city", 3), ("quantity", 5)):
        counts = Counter(getattr(r, column) for r in rows)
        assert len(counts) == k
        p = 1 / k
        se = (n * p * (1 - p)) ** 0.5
        assert all(abs(v - n * p) <= 5 * se for v in counts.values())
    landed = a.selectExpr("*", "1L AS batch_id", "current_timestamp() AS landed_at")
    assert [f.name for f in landed.schema.fields] == [f.name for f in POS_ORDERS_SCHEMA.fields]
    gate = quality_gate(landed, batch_rules(cities, products.select("product_name"))).collect()
    assert gate[0].passed


def test_product_city_matrix_brute_force(spark):
    rows = [
        ("Glide Mouse", "VELMORA", 2), ("Glide Mouse", "ÎLE VERDANE", 3), ("Glide Mouse", "ATLANTIS", 4),
        ("Glide Mouse", None, 1), ("Cable, USB-C 2 m", "OSTRAND", 5), (None, "OSTRAND", 9),
    ]
    cur = spark.createDataFrame(rows, "product string, city string, quantity long")
    cities = spark.createDataFrame(CITIES, "city_name string")
    got = {r.product: r for r in product_city_matrix(cur, cities).collect()}
    assert set(got) == {"Glide Mouse", "Cable, USB-C 2 m"}
    mouse = json.loads(got["Glide Mouse"].units_json)
    assert list(mouse) == sorted(c for (c,) in CITIES)
    assert mouse == {"Ostrand": 0, "Velmora": 2, "Île Verdane": 3}
    assert got["Glide Mouse"].other_units == 5 and got["Glide Mouse"].total_units == 10
    assert " " not in got["Cable, USB-C 2 m"].units_json.replace("Île Verdane", "")


def test_trend_segments_and_forecast(spark):
    days = [datetime.date(2026, 1, 1) + datetime.timedelta(days=i) for i in range(28)]
    daily = spark.createDataFrame(
        [("A", d, 100.0 + 2 * i) for i, d in enumerate(days)] + [("B", days[0], 50.0)],
        "city string, order_date date, daily_revenue double",
    )
    trend = {r.city: r for r in daily_trend(daily).collect()}
    assert abs(trend["A"].slope - 2.0) < 1e-9 and abs(trend["A"].intercept - 100.0) < 1e-9
    assert abs(trend["A"].r2 - 1.0) < 1e-9
    assert trend["B"].slope is None and trend["B"].r2 is None and trend["B"].days == 1
    forecast = forecast_next_week(daily).collect()
    a = sorted((r.forecast_date, r.forecast_revenue) for r in forecast if r.city == "A")
    assert len(a) == 7 and a[0][0] == days[-1] + datetime.timedelta(days=1)
    assert abs(a[0][1] - (100.0 + 2 * 28)) < 0.01
    rfm = spark.createDataFrame(
        [(i, 1 + (i % 3) * 60, 1 + i % 7, float(10 * (i % 5) + 1)) for i in range(60)],
        "customer_id long, recency_days long, frequency long, monetary double",
    )
    segments = customer_segments(rfm, k=3).collect()
    assert len(segments) == 60 and {r.segment for r in segments} <= {0, 1, 2}
