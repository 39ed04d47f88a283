import datetime

import pytest
from pyspark.sql import functions as F

from tests.helpers import bag, pos_frame, ts
from tillflow.operators.cleaning import aggregate_sales, clean_transactions
from tillflow.operators.dimensional import (
    city_dimension,
    date_dimension,
    fact_sales,
    product_dimension,
    referential_integrity,
)
from tillflow.plans.star import UnreadableDateError, build_star_schema, staged_frame
from tillflow.sources.catalog import ensure_namespace, publish_table

# Edge rows: bucket boundaries, wrong case, the strict bound, NULL amount,
# negative and NULL quantity, a rounding tie, a NULL key, a repeated id with an
# unknown product and a NULL date, and a NULL id.
EDGE = [
    (1, 10, "Mouse", "Jakarta", 100.10, 1, "2026-01-01"),
    (2, 11, "Mouse", "Jakarta", 200.30, 2, "2026-01-01"),
    (3, 10, "Laptop", "Bandung", 9000.00, 3, "2026-02-28"),
    (4, 12, "Laptop", "jakarta", 8000.50, 4, "2026-06-30"),
    (5, 13, "Mouse", "Medan", 0.00, 1, "2026-01-02"),
    (6, 13, "Mouse", "Medan", None, 1, "2026-01-02"),
    (7, 14, "Webcam", "Medan", 500.00, -1, "2026-01-03"),
    (8, 14, "Webcam", "Medan", 500.00, None, "2026-01-03"),
    (9, 15, "Webcam", None, 1.005, 1, "2026-01-04"),
    (3, 16, "Tablet", "Bandung", 300.00, 5, None),
    (None, 17, "Mouse", "Jakarta", 150.20, 1, "2026-01-01"),
]


def edge_frame(spark):
    return pos_frame(spark, [r + (1, ts(5)) for r in EDGE])


def test_clean_and_aggregate(spark):
    clean = clean_transactions(edge_frame(spark))
    assert clean.count() == 7
    got = bag(aggregate_sales(clean).collect())
    want = bag(
        [
            (None, "Webcam", 1.01, 1.01, 1, 1),
            ("BANDUNG", "Laptop", 27000.00, 9000.00, 3, 1),
            ("BANDUNG", "Tablet", 1500.00, 300.00, 5, 1),
            ("JAKARTA", "Laptop", 32002.00, 8000.50, 4, 1),
            ("JAKARTA", "Mouse", 650.90, 150.20, 4, 2),
        ]
    )
    assert got == want


def test_dimensions_and_fact(spark, scratch):
    staged = staged_frame(clean_transactions(edge_frame(spark)))
    dim_city = city_dimension(staged, f"{scratch}/c")
    dim_product = product_dimension(staged, f"{scratch}/p")
    dim_date = date_dimension(staged, f"{scratch}/d")
    assert sorted(dim_city.collect(), key=lambda r: r.city_id) == [
        (1, None),
        (2, "BANDUNG"),
        (3, "JAKARTA"),
    ]
    assert [tuple(r) for r in dim_product.orderBy("product_id").collect()] == [
        (1, "Laptop", 8500.25),
        (2, "Mouse", 150.20),
        (3, "Tablet", 300.00),
        (4, "Webcam", 1.01),
    ]
    dates = [(r.date_id, r.order_date, r.day_of_week) for r in dim_date.orderBy("date_id").collect()]
    assert dates == [
        (1, None, None),
        (2, datetime.date(2026, 1, 1), "Thursday"),
        (3, datetime.date(2026, 1, 4), "Sunday"),
        (4, datetime.date(2026, 2, 28), "Saturday"),
        (5, datetime.date(2026, 6, 30), "Tuesday"),
    ]
    fact = fact_sales(staged, dim_city, dim_product, dim_date, {"dim_city": 3, "dim_product": 4, "dim_date": 5})
    want = [
        (1, 10, 3, 2, 2, 100.10, 1, 100.10, "single"),
        (2, 11, 3, 2, 2, 200.30, 2, 400.60, "medium"),
        (3, 10, 2, 1, 4, 9000.00, 3, 27000.00, "medium"),
        (3, 16, 2, 3, None, 300.00, 5, 1500.00, "bulk"),
        (4, 12, 3, 1, 5, 8000.50, 4, 32002.00, "bulk"),
        (9, 15, None, 4, 3, 1.005, 1, 1.01, "single"),
        (None, 17, 3, 2, 2, 150.20, 1, 150.20, "single"),
    ]
    assert bag(fact.collect()) == bag(want)
    ri = {r.fk_name: r for r in referential_integrity(
        fact,
        {"city_id": (dim_city, "city_id"), "product_id": (dim_product, "product_id"), "date_id": (dim_date, "date_id")},
    ).collect()}
    assert (ri["city_id"].null_rows, ri["city_id"].orphan_rows, ri["city_id"].unused_dim_rows) == (1, 0, 1)
    assert (ri["date_id"].null_rows, ri["date_id"].unused_dim_rows) == (1, 1)
    assert all(r.passed for r in ri.values())


def _load(spark, rows, namespace, root):
    ensure_namespace(spark, namespace, f"{root}/{namespace}.db")
    clean = clean_transactions(pos_frame(spark, rows))
    publish_table(clean, f"{namespace}.sales_clean", f"{root}/{namespace}.db/sales_clean")


def test_build_is_repeatable_and_tested(spark, scratch):
    rows = [r + (1, ts(5)) for r in EDGE]
    _load(spark, rows, "star_edge_src", scratch)
    first = build_star_schema(spark, "star_edge_src.sales_clean", "star_edge", scratch, f"{scratch}/s1")
    fact_1 = bag(spark.table("star_edge.fact_sales").collect())
    second = build_star_schema(spark, "star_edge_src.sales_clean", "star_edge", scratch, f"{scratch}/s2")
    assert bag(spark.table("star_edge.fact_sales").collect()) == fact_1
    report = {(r.table_name, r.column_name, r.test): r.failures for r in second.report.collect()}
    assert report[("fact_sales", "order_id", "unique")] == 1
    assert report[("fact_sales", "order_id", "not_null")] == 1
    assert report[("fact_sales", "city_id", "not_null")] == 1
    assert report[("fact_sales", "product_id", "not_null")] == 0
    assert report[("dim_city", "city_id", "unique")] == 0
    assert not first.passed
    assert spark.table("star_edge.stg_sales").count() == 7


def test_unreadable_date_publishes_nothing(spark, scratch):
    rows = [(1, 10, "Mouse", "Jakarta", 1.0, 1, "2026/01/01", 1, ts(5))]
    _load(spark, rows, "star_bad_src", scratch)
    with pytest.raises(UnreadableDateError):
        build_star_schema(spark, "star_bad_src.sales_clean", "star_bad", scratch, f"{scratch}/s")
    assert not spark.catalog.tableExists("star_bad.dim_city")
    assert not spark.catalog.tableExists("star_bad.stg_sales")
