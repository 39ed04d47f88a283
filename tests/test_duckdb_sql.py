"""Compare jobs with their DuckDB SQL formulations on the smallest scale."""

import duckdb
import pytest

from tests.conftest import data_dir
from tests.helpers import bag
from tillflow import queries as q
from tillflow.operators import audit, cleaning, current, customers, quality, reports, robust
from tillflow.plans import medallion, silver, star

CASES = {
    "aggregate_sales": (q.aggregate_sales, cleaning.AGGREGATE_SALES_SQL),
    "quality_report": (q.quality_report, quality.QUALITY_REPORT_SQL),
    "quality_gate": (q.quality_gate, quality.QUALITY_GATE_SQL),
    "quarantine_bad_rows": (q.quarantine_bad_rows, quality.QUARANTINE_SQL),
    "check_unique_order_id": (q.check_unique_order_id, quality.UNIQUE_ORDER_ID_SQL),
    "upsert_latest_orders": (q.upsert_latest_orders, current.UPSERT_LATEST_ORDERS_SQL),
    "revenue_by_city_month": (q.revenue_by_city_month, reports.REVENUE_BY_CITY_MONTH_SQL),
    "city_product_share": (q.city_product_share, reports.CITY_PRODUCT_SHARE_SQL),
    "basket_pairs": (q.basket_pairs, reports.BASKET_PAIRS_SQL),
    "missing_sale_dates": (q.missing_sale_dates, reports.MISSING_SALE_DATES_SQL),
    "customer_rfm": (q.customer_rfm, customers.CUSTOMER_RFM_SQL),
    "cohort_retention": (q.cohort_retention, customers.COHORT_RETENTION_SQL),
    "price_outliers": (q.price_outliers, robust.PRICE_OUTLIERS_SQL),
    "duplicate_order_report": (q.duplicate_order_report, audit.DUPLICATE_ORDER_REPORT_SQL),
    "correction_audit": (q.correction_audit, audit.CORRECTION_AUDIT_SQL),
    "gate_failures_by_day": (q.gate_failures_by_day, audit.GATE_FAILURES_BY_DAY_SQL),
    "dim_product": (q.dim_product, star.DIM_PRODUCT_SQL),
    "preview_clean_rows": (q.preview_clean_rows, silver.PREVIEW_CLEAN_ROWS_SQL),
    "medallion_run": (q.medallion_run, medallion.MEDALLION_RUN_SQL),
}


@pytest.fixture(scope="module")
def duck():
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in ("pos_orders", "city_list", "product_list"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir('sf0.001')}/{name}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, duck, name):
    job, sql = CASES[name]
    got = bag(job(spark, data_dir("sf0.001")).collect())
    want = bag(duck.sql(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
