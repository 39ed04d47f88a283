"""Build and test the star schema: staging view, three dimensions and the fact."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.dates import DATE_TEXT_PATTERN, parse_date_text, sql_parse_date_text
from tillflow.functions.money import sql_mean_money, sql_sum_money
from tillflow.plans.silver import SALES_CLEAN_CTES_SQL
from tillflow.operators.dimensional import city_dimension, date_dimension, fact_sales, product_dimension
from tillflow.operators.quality import ModelTest, model_test_report
from tillflow.session import materialize
from tillflow.sources.catalog import ensure_namespace, publish_table, publish_view, quote

# The staging model: nine columns, order_date typed and moved last. Unreadable
# date text raises an error when the view is read.
STG_SALES_SELECT = f"""
SELECT order_id, customer_id, product, city, amount, quantity, total_value, order_size,
       CASE WHEN order_date IS NOT NULL
              THEN coalesce(CASE WHEN order_date RLIKE r'{DATE_TEXT_PATTERN}' THEN try_cast(order_date AS DATE) END,
                            CAST(raise_error(concat('unreadable order_date text: ', order_date)) AS DATE))
       END AS order_date
FROM {{source}}
"""

# The eight key tests run on the built star schema.
MODEL_TESTS = [
    ModelTest("fact_sales", "order_id", "unique"),
    ModelTest("fact_sales", "order_id", "not_null"),
    ModelTest("fact_sales", "city_id", "not_null"),
    ModelTest("fact_sales", "product_id", "not_null"),
    ModelTest("dim_city", "city_id", "unique"),
    ModelTest("dim_city", "city_id", "not_null"),
    ModelTest("dim_product", "product_id", "unique"),
    ModelTest("dim_product", "product_id", "not_null"),
]


class UnreadableDateError(ValueError):
    """Raised before publishing when staged rows hold unreadable date text."""


@dataclass
class StarResult:
    report: DataFrame
    row_counts: dict[str, int]
    passed: bool


def check_dates(sales_clean: DataFrame) -> None:
    """Fail before anything is published if any non-NULL order_date is unreadable."""
    bad = sales_clean.where(F.col("order_date").isNotNull() & parse_date_text("order_date").isNull())
    sample = bad.select("order_date").limit(1).collect()
    if sample:
        raise UnreadableDateError(f"unreadable order_date text: {sample[0][0]!r}")


def stage_sales(spark: SparkSession, source_table: str, view: str) -> DataFrame:
    """Publish the staging view over a loaded sales_clean table and return it."""
    check_dates(spark.table(source_table))
    publish_view(spark, view, STG_SALES_SELECT.replace("{source}", quote(source_table)))
    return spark.table(view)


def staged_frame(sales_clean: DataFrame) -> DataFrame:
    """The staging model applied to a DataFrame instead of a catalog table."""
    check_dates(sales_clean)
    sales_clean.createOrReplaceTempView("_tillflow_sales_clean")
    return sales_clean.sparkSession.sql(STG_SALES_SELECT.replace("{source}", "_tillflow_sales_clean"))


def build_star_schema(
    spark: SparkSession, source_table: str, namespace: str, location: str, scratch: str
) -> StarResult:
    """Publish stg_sales as a view and store dim_city, dim_product, dim_date and fact_sales.

    Dimensions are stored first and the fact joins the stored dimensions, so
    keys are computed once. The eight model tests run after publishing and
    undo nothing.
    """
    ensure_namespace(spark, namespace, f"{location}/{namespace}.db")
    base = f"{location}/{namespace}.db"
    stg = stage_sales(spark, source_table, f"{namespace}.stg_sales")
    counts: dict[str, int] = {}
    builders = {
        "dim_city": city_dimension,
        "dim_product": product_dimension,
        "dim_date": date_dimension,
    }
    for name, build in builders.items():
        counts[name] = publish_table(build(stg, f"{scratch}/{name}-keys"), f"{namespace}.{name}", f"{base}/{name}")
    dims = {name: spark.table(f"{namespace}.{name}") for name in builders}
    fact = fact_sales(stg, dims["dim_city"], dims["dim_product"], dims["dim_date"], counts)
    counts["fact_sales"] = publish_table(fact, f"{namespace}.fact_sales", f"{base}/fact_sales")
    tables = {name: spark.table(f"{namespace}.{name}") for name in [*builders, "fact_sales"]}
    report = materialize(model_test_report(tables, MODEL_TESTS), f"{scratch}/model-tests")
    passed = report.where(~F.col("passed")).limit(1).count() == 0
    return StarResult(report=report, row_counts=counts, passed=passed)


# DuckDB SQL formulations of the star schema built from sales_clean.
_STAR_CTES_SQL = (
    SALES_CLEAN_CTES_SQL
    + """,
stg AS (SELECT order_id, customer_id, product, city, amount, quantity, total_value, order_size,
               """
    + sql_parse_date_text("order_date")
    + """ AS order_date FROM sales_clean),
dim_city AS (SELECT row_number() OVER (ORDER BY city_name NULLS FIRST) AS city_id, city_name
             FROM (SELECT DISTINCT city AS city_name FROM stg)),
dim_product AS (SELECT row_number() OVER (ORDER BY product_name NULLS FIRST) AS product_id, product_name, avg_price
                FROM (SELECT product AS product_name, """
    + sql_mean_money("amount")
    + """ AS avg_price FROM stg GROUP BY product)),
dim_date AS (SELECT row_number() OVER (ORDER BY order_date NULLS FIRST) AS date_id, order_date,
                    year(order_date) AS year, month(order_date) AS month, day(order_date) AS day,
                    dayname(order_date) AS day_of_week
             FROM (SELECT DISTINCT order_date FROM stg)),
fact AS (SELECT s.order_id, s.customer_id, c.city_id, p.product_id, d.date_id, s.amount, s.quantity,
                s.total_value, s.order_size
         FROM stg s LEFT JOIN dim_city c ON s.city = c.city_name
         LEFT JOIN dim_product p ON s.product = p.product_name
         LEFT JOIN dim_date d ON s.order_date = d.order_date)
"""
)

STG_SALES_SQL = "WITH " + _STAR_CTES_SQL + "SELECT * FROM stg"
DIM_CITY_SQL = "WITH " + _STAR_CTES_SQL + "SELECT * FROM dim_city"
DIM_PRODUCT_SQL = "WITH " + _STAR_CTES_SQL + "SELECT * FROM dim_product"
DIM_DATE_SQL = "WITH " + _STAR_CTES_SQL + "SELECT * FROM dim_date"
FACT_SALES_SQL = "WITH " + _STAR_CTES_SQL + "SELECT * FROM fact"

MODEL_TEST_REPORT_SQL = (
    "WITH "
    + _STAR_CTES_SQL
    + """
SELECT 'fact_sales' AS table_name, 'order_id' AS column_name, 'unique' AS test,
       (SELECT count(*) FROM (SELECT order_id FROM fact WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'fact_sales', 'order_id', 'not_null', (SELECT count(*) FROM fact WHERE order_id IS NULL)
UNION ALL SELECT 'fact_sales', 'city_id', 'not_null', (SELECT count(*) FROM fact WHERE city_id IS NULL)
UNION ALL SELECT 'fact_sales', 'product_id', 'not_null', (SELECT count(*) FROM fact WHERE product_id IS NULL)
UNION ALL SELECT 'dim_city', 'city_id', 'unique',
       (SELECT count(*) FROM (SELECT city_id FROM dim_city WHERE city_id IS NOT NULL GROUP BY city_id HAVING count(*) > 1))
UNION ALL SELECT 'dim_city', 'city_id', 'not_null', (SELECT count(*) FROM dim_city WHERE city_id IS NULL)
UNION ALL SELECT 'dim_product', 'product_id', 'unique',
       (SELECT count(*) FROM (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1))
UNION ALL SELECT 'dim_product', 'product_id', 'not_null', (SELECT count(*) FROM dim_product WHERE product_id IS NULL)
"""
)
MODEL_TEST_REPORT_SQL = (
    "SELECT table_name, column_name, test, failures, failures = 0 AS passed FROM ("
    + MODEL_TEST_REPORT_SQL
    + ")"
)

FACT_TEST_FAILING_ROWS_SQL = (
    "WITH "
    + _STAR_CTES_SQL
    + """,
dup AS (SELECT order_id FROM fact WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1),
flagged AS (
  SELECT f.*, list_filter([
      CASE WHEN city_id IS NULL THEN 'city_id_not_null' END,
      CASE WHEN f.order_id IS NULL THEN 'order_id_not_null' END,
      CASE WHEN f.order_id IN (SELECT order_id FROM dup) THEN 'order_id_unique' END,
      CASE WHEN product_id IS NULL THEN 'product_id_not_null' END], lambda x: x IS NOT NULL) AS failed_tests
  FROM fact f)
SELECT * FROM flagged WHERE len(failed_tests) > 0
"""
)

REFERENTIAL_INTEGRITY_SQL = (
    "WITH "
    + _STAR_CTES_SQL
    + "\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{fk}' AS fk_name,
       (SELECT count(*) FROM fact WHERE {fk} IS NULL) AS null_rows,
       (SELECT count(*) FROM fact WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {fk} FROM {dim})) AS orphan_rows,
       (SELECT count(*) FROM {dim} WHERE {fk} IS NULL OR {fk} NOT IN (SELECT {fk} FROM fact WHERE {fk} IS NOT NULL)) AS unused_dim_rows,
       (SELECT count(*) FROM fact WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {fk} FROM {dim})) = 0 AS passed"""
        for fk, dim in (("city_id", "dim_city"), ("product_id", "dim_product"), ("date_id", "dim_date"))
    )
)

FACT_AGGREGATE_RECONCILIATION_SQL = (
    "WITH "
    + _STAR_CTES_SQL
    + f""",
agg AS (SELECT city, product, {sql_sum_money('total_value')} AS aggregate_revenue,
               CAST(sum(quantity) AS BIGINT) AS aggregate_quantity FROM sales_clean GROUP BY ALL),
named AS (SELECT c.city_name AS city, p.product_name AS product, {sql_sum_money('f.total_value')} AS fact_revenue,
                 CAST(sum(f.quantity) AS BIGINT) AS fact_quantity
          FROM fact f LEFT JOIN dim_city c ON f.city_id = c.city_id
          LEFT JOIN dim_product p ON f.product_id = p.product_id GROUP BY ALL)
SELECT CASE WHEN a.aggregate_revenue IS NOT NULL THEN a.city ELSE n.city END AS city,
       CASE WHEN a.aggregate_revenue IS NOT NULL THEN a.product ELSE n.product END AS product,
       aggregate_revenue, fact_revenue, aggregate_quantity, fact_quantity,
       coalesce(aggregate_revenue = fact_revenue AND aggregate_quantity = fact_quantity, false) AS agrees
FROM agg a FULL OUTER JOIN named n
  ON a.city IS NOT DISTINCT FROM n.city AND a.product IS NOT DISTINCT FROM n.product
"""
)

STAGE_ROW_COUNTS_SQL = (
    "WITH "
    + _STAR_CTES_SQL
    + """
SELECT 'landed' AS stage, (SELECT count(*) FROM pos_orders) AS row_count
UNION ALL SELECT 'passing', (SELECT count(*) FROM passing)
UNION ALL SELECT 'clean', (SELECT count(*) FROM sales_clean)
UNION ALL SELECT 'aggregated', (SELECT count(*) FROM (SELECT DISTINCT city, product FROM sales_clean))
UNION ALL SELECT 'fact', (SELECT count(*) FROM fact)
UNION ALL SELECT 'dim_city', (SELECT count(*) FROM dim_city)
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product)
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM dim_date)
"""
)

BUILD_STAR_SCHEMA_SQL = MODEL_TEST_REPORT_SQL
