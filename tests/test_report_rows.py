"""Reports over a few made-up current orders, compared with results worked out by hand."""

from datetime import date

import pytest

from tests.helpers import bag
from tillflow.operators import customers, reports

COLUMNS = (
    "order_id long, customer_id long, product string, city string, amount double, quantity int, "
    "order_date date, total_value double, order_size string"
)
JAN31, FEB1, FEB9, FEB16 = date(2026, 1, 31), date(2026, 2, 1), date(2026, 2, 9), date(2026, 2, 16)

# Month and week edges, the shared walk-in account 1000, an order without a
# customer and a date, one without a product and a city, and two customers
# with equal revenue.
ORDERS = [
    (1, 10, "Lamp", "OSTRAND", 10.0, 1, JAN31, 10.0, "single"),
    (2, 10, "Lamp", "OSTRAND", 12.5, 2, FEB1, 25.0, "medium"),
    (3, 11, "Mat", "OSTRAND", 5.0, 4, FEB1, 20.0, "bulk"),
    (4, 1000, "Mat", "VELMORA", 5.05, 1, FEB9, 5.05, "single"),
    (5, None, "Lamp", "VELMORA", 10.0, 1, None, 10.0, "single"),
    (6, 11, None, None, 7.5, 2, FEB9, 15.0, "medium"),
    (7, 1000, "Mat", "VELMORA", 5.0, 1, FEB16, 5.0, "single"),
]

EXPECTED = {
    reports.revenue_by_city_month: [
        ("OSTRAND", 2026, 1, 10.0, 1, 1, 1),
        ("OSTRAND", 2026, 2, 45.0, 6, 2, 2),
        ("VELMORA", 2026, 2, 10.05, 2, 2, 1),
        ("VELMORA", None, None, 10.0, 1, 1, 0),
        (None, 2026, 2, 15.0, 2, 1, 1),
    ],
    reports.revenue_by_weekday: [
        ("Saturday", 6, 10.0, 1, 10.0),
        ("Sunday", 7, 45.0, 2, 22.5),
        ("Monday", 1, 25.05, 3, 8.35),
    ],
    reports.product_monthly_price: [
        ("Lamp", 2026, 1, 1, 10.0, 10.0, 10.0),
        ("Lamp", 2026, 2, 1, 12.5, 12.5, 12.5),
        ("Mat", 2026, 2, 3, 5.02, 5.0, 5.05),
        (None, 2026, 2, 1, 7.5, 7.5, 7.5),
    ],
    reports.top_customers_by_revenue: [(1, 10, 35.0, 2, 3), (2, 11, 35.0, 2, 6), (3, 1000, 10.05, 2, 2)],
    reports.daily_revenue_running_total: [
        ("OSTRAND", JAN31, 10.0, 10.0, 1),
        ("OSTRAND", FEB1, 45.0, 55.0, 2),
        ("VELMORA", FEB9, 5.05, 5.05, 1),
        ("VELMORA", FEB16, 5.0, 10.05, 1),
        (None, FEB9, 15.0, 15.0, 1),
    ],
    reports.city_product_share: [
        ("OSTRAND", "Lamp", 35.0, 55.0, 35 / 55, 1),
        ("OSTRAND", "Mat", 20.0, 55.0, 20 / 55, 2),
        ("VELMORA", "Mat", 10.05, 20.05, 10.05 / 20.05, 1),
        ("VELMORA", "Lamp", 10.0, 20.05, 10 / 20.05, 2),
        (None, None, 15.0, 15.0, 1.0, 1),
    ],
    reports.order_size_mix: [("OSTRAND", 1, 1, 1, 1 / 3), ("VELMORA", 3, 0, 0, 0.0), (None, 0, 1, 0, 0.0)],
    reports.walk_in_share_by_city: [
        ("OSTRAND", 3, 0, 55.0, 0.0, 0.0),
        ("VELMORA", 3, 2, 20.05, 10.05, 10.05 / 20.05),
        (None, 1, 0, 15.0, 0.0, 0.0),
    ],
    reports.city_weekly_growth: [
        ("OSTRAND", date(2026, 1, 26), 55.0, None, None),
        ("VELMORA", FEB9, 5.05, None, None),
        ("VELMORA", FEB16, 5.0, 5.05, -0.05 / 5.05),
        (None, FEB9, 15.0, None, None),
    ],
    customers.customer_summary: [
        (10, JAN31, FEB1, 2, 3, 35.0, 1, 1, 2),
        (11, FEB1, FEB9, 2, 6, 35.0, 1, 1, 2),
        (1000, FEB9, FEB16, 2, 2, 10.05, 1, 1, 2),
    ],
    customers.repeat_customer_rate: [(2026, 1, 1, 1, 0, 0.0), (2026, 2, 3, 2, 1, 1 / 3)],
}


@pytest.fixture(scope="module")
def orders(spark):
    return spark.createDataFrame(ORDERS, COLUMNS)


@pytest.mark.parametrize("report", EXPECTED, ids=lambda f: f.__name__)
def test_report_rows(orders, report):
    assert bag(report(orders).collect()) == bag(EXPECTED[report])


def test_revenue_by_region_keeps_unlisted_cities_and_products(spark, orders):
    cities = spark.createDataFrame([("Ostrand", "North")], "city_name string, region string")
    products = spark.createDataFrame([("Lamp", "Light"), ("Mat", "Floor")], "product_name string, category string")
    assert bag(reports.category_revenue_by_region(orders, cities, products).collect()) == bag([
        ("North", "Light", 35.0, 3, 2),
        ("North", "Floor", 20.0, 4, 1),
        (None, "Floor", 10.05, 2, 2),
        (None, "Light", 10.0, 1, 1),
        (None, None, 15.0, 2, 1),
    ])


def test_prices_at_the_bounds_are_in_range(spark, orders):
    products = spark.createDataFrame(
        [("Lamp", 10.0, 12.0), ("Mat", 5.02, 5.05)], "product_name string, price_low double, price_high double"
    )
    assert bag(reports.price_out_of_range(orders, products).collect()) == bag([
        (2, "Lamp", 12.5, 10.0, 12.0, 0.5),
        (3, "Mat", 5.0, 5.02, 5.05, -0.02),
        (7, "Mat", 5.0, 5.02, 5.05, -0.02),
    ])


def test_rfm_directions_and_ties(spark, scratch):
    # Seven customers make groups of 2, 2, 1, 1 and 1; ties go by customer id.
    june = [(1, 1, 5.0), (1, 1, 5.0), (2, 1, 10.0), (3, 1, 10.0), (4, 10, 40.0), (5, 11, 30.0), (6, 12, 20.0), (7, 13, 10.0)]
    rows = [(k, c, "Lamp", "OSTRAND", v, 1, date(2026, 6, d), v, "single") for k, (c, d, v) in enumerate(june)]
    got = customers.customer_rfm(spark.createDataFrame(rows, COLUMNS), f"{scratch}/rfm").collect()
    assert {r.customer_id: r.rfm for r in got} == {1: "151", 2: "111", 3: "212", 4: "225", 5: "324", 6: "433", 7: "542"}
    assert {r.customer_id: r.recency_days for r in got}[7] == 17
