"""Sales reports over current orders.

Money sums are exact (whole cents), so results do not depend on partitioning.
Every grouping is a partial aggregation: a hot city or product is combined
map-side before the shuffle. Windows run only over already-aggregated rows
whose per-partition size is bounded by the calendar (dates or weeks per city).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.dates import iso_weekday, month_of, week_start, weekday_name, year_of
from tillflow.functions.money import (
    cents,
    mean_money,
    round2,
    safe_ratio,
    sql_mean_money,
    sql_round2,
    sql_sum_money,
    sum_money,
)
from tillflow.operators.current import CURRENT_CTES_SQL
from tillflow.operators.joins import bounded
from tillflow.session import materialize, new_run_folder

WALK_IN_CUSTOMER = 1000


def revenue_by_city_month(cur: DataFrame) -> DataFrame:
    """Revenue, units, orders and distinct customers per city and calendar month."""
    return cur.groupBy(
        "city", year_of("order_date").alias("year"), month_of("order_date").alias("month")
    ).agg(
        sum_money("total_value").alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.count_distinct("customer_id").cast("long").alias("customers"),
    )


def revenue_by_weekday(cur: DataFrame) -> DataFrame:
    """Revenue, orders and mean order value per weekday of the order date."""
    dated = cur.where(F.col("order_date").isNotNull())
    agg = dated.groupBy(
        weekday_name("order_date").alias("day_of_week"), iso_weekday("order_date").alias("weekday_number")
    ).agg(F.sum(cents("total_value")).alias("_cents"), F.count(F.lit(1)).alias("orders"))
    return agg.select(
        "day_of_week",
        "weekday_number",
        (F.col("_cents") / 100.0).alias("revenue"),
        F.col("orders").cast("long").alias("orders"),
        # Divided as decimals: a mean on a half cent must round up.
        F.round(F.col("_cents").cast("decimal(20,0)") / (F.col("orders") * 100).cast("decimal(20,0)"), 2).cast("double").alias("avg_order_value"),
    )


def product_monthly_price(cur: DataFrame) -> DataFrame:
    """Mean, lowest and highest unit price and order count per product and month."""
    dated = cur.where(F.col("order_date").isNotNull())
    return dated.groupBy(
        "product", year_of("order_date").alias("year"), month_of("order_date").alias("month")
    ).agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        mean_money("amount").alias("avg_price"),
        F.min("amount").alias("min_price"),
        F.max("amount").alias("max_price"),
    )


def preview_rows(df: DataFrame, n: int, order: list) -> DataFrame:
    """The first n rows in a repeatable order, numbered 1..n in ``position``.

    A top-n (each partition keeps its first n before the merge), not a sort
    of the whole table.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"), *df.columns)


def top_customers_by_revenue(cur: DataFrame, k: int = 20) -> DataFrame:
    """The k customers with the highest revenue, ties by customer_id; one row per rank.

    Uses a top-k (each partition keeps its best k before the merge) instead of
    a global sort of all customers.
    """
    per = cur.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum(cents("total_value")).alias("_cents"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").alias("units"),
    )
    order = [F.desc("_cents"), F.asc("customer_id")]
    top = per.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
        "customer_id",
        (F.col("_cents") / 100.0).alias("revenue"),
        F.col("orders").cast("long").alias("orders"),
        F.col("units").cast("long").alias("units"),
    )


def daily_revenue(cur: DataFrame) -> DataFrame:
    """Revenue (exact cents) and orders per city and order date."""
    return (
        cur.where(F.col("order_date").isNotNull())
        .groupBy("city", "order_date")
        .agg(F.sum(cents("total_value")).alias("_cents"), F.count(F.lit(1)).alias("orders"))
    )


def daily_revenue_running_total(cur: DataFrame) -> DataFrame:
    """Daily revenue per city with its running total over the season."""
    daily = daily_revenue(cur)
    w = Window.partitionBy("city").orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "city",
        "order_date",
        (F.col("_cents") / 100.0).alias("daily_revenue"),
        (F.sum("_cents").over(w) / 100.0).alias("running_revenue"),
        F.col("orders").cast("long").alias("orders"),
    )


def city_product_share(cur: DataFrame) -> DataFrame:
    """Each product's share of its city's revenue and its rank within the city."""
    per = cur.groupBy("city", "product").agg(F.sum(cents("total_value")).alias("_cents"))
    by_city = Window.partitionBy("city")
    ranked = Window.partitionBy("city").orderBy(F.desc("_cents"), F.asc_nulls_last("product"))
    return per.select(
        "city",
        "product",
        (F.col("_cents") / 100.0).alias("revenue"),
        (F.sum("_cents").over(by_city) / 100.0).alias("city_revenue"),
        safe_ratio(F.col("_cents"), F.sum("_cents").over(by_city)).alias("share"),
        F.row_number().over(ranked).cast("long").alias("rank_in_city"),
    )


def order_size_mix(cur: DataFrame) -> DataFrame:
    """Single, medium and bulk order counts per city and the bulk share."""
    agg = cur.groupBy("city").agg(
        F.count_if(F.col("order_size") == "single").alias("single_orders"),
        F.count_if(F.col("order_size") == "medium").alias("medium_orders"),
        F.count_if(F.col("order_size") == "bulk").alias("bulk_orders"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return agg.select(
        "city",
        F.col("single_orders").cast("long").alias("single_orders"),
        F.col("medium_orders").cast("long").alias("medium_orders"),
        F.col("bulk_orders").cast("long").alias("bulk_orders"),
        (F.col("bulk_orders") / F.col("_rows")).alias("bulk_share"),
    )


def city_lookup(city_list: DataFrame, columns: list[str]) -> DataFrame:
    """The city list keyed by upper-cased name (how current orders spell cities)."""
    return city_list.select(F.upper("city_name").alias("_city_key"), *columns)


def category_revenue_by_region(cur: DataFrame, city_list: DataFrame, product_list: DataFrame) -> DataFrame:
    """Revenue, units and orders per sales region and product category."""
    cities = bounded(
        city_list.groupBy(F.upper("city_name").alias("_city_key")).agg(F.min("region").alias("region"))
    )
    products = bounded(
        product_list.groupBy(F.col("product_name").alias("_product_key")).agg(F.min("category").alias("category"))
    )
    joined = cur.join(cities, cur["city"] == cities["_city_key"], "left").join(
        products, cur["product"] == products["_product_key"], "left"
    )
    return joined.groupBy("region", "category").agg(
        sum_money("total_value").alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
        F.count(F.lit(1)).cast("long").alias("orders"),
    )


def price_out_of_range(cur: DataFrame, product_list: DataFrame) -> DataFrame:
    """Current orders priced outside their product's listed range, with the deviation."""
    products = bounded(product_list.select(F.col("product_name"), "price_low", "price_high"))
    joined = cur.join(products, cur["product"] == products["product_name"], "inner")
    out = joined.where((F.col("amount") < F.col("price_low")) | (F.col("amount") > F.col("price_high")))
    return out.select(
        "order_id",
        "product",
        "amount",
        "price_low",
        "price_high",
        F.when(F.col("amount") > F.col("price_high"), F.col("amount") - F.col("price_high"))
        .otherwise(F.col("amount") - F.col("price_low"))
        .alias("deviation"),
    )


def missing_sale_dates(
    cur: DataFrame, city_list: DataFrame, season_start: str = "2026-01-01", season_end: str = "2026-06-30"
) -> DataFrame:
    """Days from a city's opening (or the season start) to the season end with no order.

    The calendar is generated per listed city, so its size is the list size
    times the season length, independent of the order volume.
    """
    start = F.greatest(F.to_date(F.lit(season_start)), F.col("opened_on"))
    calendar = city_list.where(start <= F.to_date(F.lit(season_end))).select(
        "city_name",
        F.upper("city_name").alias("_city_key"),
        F.explode(F.sequence(start, F.to_date(F.lit(season_end)))).alias("missing_date"),
    )
    seen = (
        cur.where(F.col("order_date").isNotNull())
        .select(F.col("city").alias("_city_key"), F.col("order_date").alias("missing_date"))
        .distinct()
    )
    return calendar.join(seen, ["_city_key", "missing_date"], "left_anti").select("city_name", "missing_date")


def basket_pairs(cur: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Product pairs bought by the same customer on the same day: support, confidence, lift.

    Baskets are reduced to their product sets and counted per distinct set
    first; pairs are then enumerated once per distinct set, never per basket,
    so the work after the first aggregation depends on the variety of baskets,
    not on their number. The walk-in account is left out: it pools unrelated
    shoppers.
    """
    items = cur.where(
        F.col("customer_id").isNotNull()
        & F.col("product").isNotNull()
        & F.col("order_date").isNotNull()
        & (F.col("customer_id") != WALK_IN_CUSTOMER)
    )
    baskets = items.groupBy("customer_id", "order_date").agg(
        F.array_sort(F.collect_set("product")).alias("items")
    )
    # Stored, as the total, the single products and the pairs all read it.
    patterns = materialize(baskets.groupBy("items").agg(F.count(F.lit(1)).alias("n")), new_run_folder(cur.sparkSession, "baskets"))
    total = patterns.agg(F.sum("n")).collect()[0][0] or 0
    singles = (
        patterns.select(F.explode("items").alias("product"), "n")
        .groupBy("product")
        .agg(F.sum("n").alias("holding"))
    )
    pairs = (
        patterns.select(F.posexplode("items").alias("i", "product_a"), "items", "n")
        .select("i", "product_a", F.posexplode("items").alias("j", "product_b"), "n")
        .where(F.col("i") < F.col("j"))
        .groupBy("product_a", "product_b")
        .agg(F.sum("n").alias("baskets"))
        .where(F.col("baskets") >= min_baskets)
    )
    a = singles.select(F.col("product").alias("product_a"), F.col("holding").alias("_a"))
    b = singles.select(F.col("product").alias("product_b"), F.col("holding").alias("_b"))
    joined = pairs.join(a, "product_a").join(b, "product_b").withColumn("total", F.lit(total))
    return joined.select(
        "product_a",
        "product_b",
        F.col("baskets").cast("long").alias("baskets"),
        (F.col("baskets") / F.col("total")).alias("support"),
        (F.col("baskets") / F.col("_a")).alias("confidence"),
        ((F.col("baskets") / F.col("_a")) / (F.col("_b") / F.col("total"))).alias("lift"),
    )


def walk_in_share_by_city(cur: DataFrame) -> DataFrame:
    """Orders and revenue booked on the shared walk-in account, per city."""
    walk_in = F.col("customer_id") == WALK_IN_CUSTOMER
    agg = cur.groupBy("city").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(walk_in).alias("walk_in_orders"),
        F.sum(cents("total_value")).alias("_cents"),
        F.coalesce(F.sum(F.when(walk_in, cents("total_value"))), F.lit(0)).alias("_walk_cents"),
    )
    return agg.select(
        "city",
        F.col("orders").cast("long").alias("orders"),
        F.col("walk_in_orders").cast("long").alias("walk_in_orders"),
        (F.col("_cents") / 100.0).alias("revenue"),
        (F.col("_walk_cents") / 100.0).alias("walk_in_revenue"),
        safe_ratio(F.col("_walk_cents"), F.col("_cents")).alias("walk_in_share"),
    )


def city_weekly_growth(cur: DataFrame) -> DataFrame:
    """Revenue per city and Monday-started week, with the previous week's and the growth."""
    weekly = (
        cur.where(F.col("order_date").isNotNull())
        .groupBy("city", week_start("order_date").alias("week_start"))
        .agg(F.sum(cents("total_value")).alias("_cents"))
    )
    w = Window.partitionBy("city").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev_cents = F.lag("_cents").over(w)
    with_prev = weekly.select(
        "city",
        "week_start",
        (F.col("_cents") / 100.0).alias("revenue"),
        F.when(prev_week == F.date_sub("week_start", 7), prev_cents / 100.0).alias("prev_revenue"),
    )
    return with_prev.withColumn(
        "growth", safe_ratio(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue"))
    )


def product_city_matrix(cur: DataFrame, city_list: DataFrame) -> DataFrame:
    """Units per product and listed city, as JSON in the order of the city names, plus other and total units."""
    names = sorted(r[0] for r in city_list.select("city_name").distinct().collect())
    cities = bounded(city_list.select(F.upper("city_name").alias("_city_key"), "city_name"))
    rows = cur.where(F.col("product").isNotNull())
    joined = rows.join(cities, rows["city"] == cities["_city_key"], "left")
    per = joined.groupBy("product", "city_name").agg(F.sum("quantity").alias("_units"))
    listed = F.col("city_name").isNotNull()
    sold = per.groupBy("product").agg(
        F.map_from_entries(F.collect_list(F.when(listed, F.struct("city_name", "_units")))).alias("_sold"),
        F.sum(F.when(~listed, F.col("_units"))).alias("_other"),
        F.sum("_units").alias("_total"),
    )
    units = F.transform(F.lit(names), lambda n: F.coalesce(F.try_element_at("_sold", n), F.lit(0)).cast("long"))
    return sold.select(
        "product",
        F.to_json(F.map_from_arrays(F.lit(names), units)).alias("units_json"),
        F.coalesce(F.col("_other"), F.lit(0)).cast("long").alias("other_units"),
        F.col("_total").cast("long").alias("total_units"),
    )


# DuckDB SQL formulations over the current orders.
_CUR = "WITH " + CURRENT_CTES_SQL

REVENUE_BY_CITY_MONTH_SQL = _CUR + f"""
SELECT city, year(order_date) AS year, month(order_date) AS month,
       {sql_sum_money('total_value')} AS revenue, sum(quantity) AS units, count(*) AS orders,
       count(DISTINCT customer_id) AS customers
FROM cur GROUP BY ALL
"""

REVENUE_BY_WEEKDAY_SQL = _CUR + f"""
SELECT dayname(order_date) AS day_of_week, isodow(order_date) AS weekday_number,
       {sql_sum_money('total_value')} AS revenue, count(*) AS orders,
       {sql_round2(sql_sum_money('total_value') + ' / count(*)')} AS avg_order_value
FROM cur WHERE order_date IS NOT NULL GROUP BY ALL
"""

PRODUCT_MONTHLY_PRICE_SQL = _CUR + f"""
SELECT product, year(order_date) AS year, month(order_date) AS month, count(*) AS orders,
       {sql_mean_money('amount')} AS avg_price, min(amount) AS min_price, max(amount) AS max_price
FROM cur WHERE order_date IS NOT NULL GROUP BY ALL
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = _CUR + f"""
SELECT row_number() OVER (ORDER BY revenue DESC, customer_id) AS rank, customer_id, revenue, orders, units
FROM (SELECT customer_id, {sql_sum_money('total_value')} AS revenue, count(*) AS orders, sum(quantity) AS units
      FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id)
ORDER BY rank LIMIT 20
"""

DAILY_REVENUE_RUNNING_TOTAL_SQL = _CUR + f"""
SELECT city, order_date, daily_revenue,
       round(sum(daily_revenue) OVER (PARTITION BY city ORDER BY order_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS running_revenue,
       orders
FROM (SELECT city, order_date, {sql_sum_money('total_value')} AS daily_revenue, count(*) AS orders
      FROM cur WHERE order_date IS NOT NULL GROUP BY ALL)
"""

CITY_PRODUCT_SHARE_SQL = _CUR + f"""
SELECT city, product, revenue,
       round(sum(revenue) OVER (PARTITION BY city), 2) AS city_revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY city) <> 0
            THEN revenue / sum(revenue) OVER (PARTITION BY city) END AS share,
       row_number() OVER (PARTITION BY city ORDER BY revenue DESC, product ASC NULLS LAST) AS rank_in_city
FROM (SELECT city, product, {sql_sum_money('total_value')} AS revenue FROM cur GROUP BY ALL)
"""

ORDER_SIZE_MIX_SQL = _CUR + """
SELECT city, count(*) FILTER (WHERE order_size = 'single') AS single_orders,
       count(*) FILTER (WHERE order_size = 'medium') AS medium_orders,
       count(*) FILTER (WHERE order_size = 'bulk') AS bulk_orders,
       count(*) FILTER (WHERE order_size = 'bulk') / count(*) AS bulk_share
FROM cur GROUP BY city
"""

CATEGORY_REVENUE_BY_REGION_SQL = _CUR + f"""
SELECT cl.region, pl.category, {sql_sum_money('total_value')} AS revenue,
       sum(quantity) AS units, count(*) AS orders
FROM cur
LEFT JOIN city_list cl ON upper(cl.city_name) = cur.city
LEFT JOIN product_list pl ON pl.product_name = cur.product
GROUP BY ALL
"""

PRICE_OUT_OF_RANGE_SQL = _CUR + """
SELECT order_id, product, amount, price_low, price_high,
       CASE WHEN amount > price_high THEN amount - price_high ELSE amount - price_low END AS deviation
FROM cur JOIN product_list ON product = product_name
WHERE amount < price_low OR amount > price_high
"""

MISSING_SALE_DATES_SQL = _CUR + """
SELECT city_name, CAST(d AS DATE) AS missing_date
FROM city_list,
     generate_series(CAST(greatest(DATE '2026-01-01', opened_on) AS TIMESTAMP),
                     TIMESTAMP '2026-06-30', INTERVAL 1 DAY) AS g(d)
WHERE greatest(DATE '2026-01-01', opened_on) <= DATE '2026-06-30'
  AND NOT EXISTS (SELECT 1 FROM cur WHERE cur.city = upper(city_name) AND cur.order_date = CAST(d AS DATE))
"""

BASKET_PAIRS_SQL = _CUR + """,
items AS (SELECT DISTINCT customer_id, order_date, product FROM cur
          WHERE customer_id IS NOT NULL AND product IS NOT NULL AND order_date IS NOT NULL
            AND customer_id <> 1000),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, order_date FROM items)),
singles AS (SELECT product, count(*) AS holding FROM items GROUP BY product),
pairs AS (SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets
          FROM items a JOIN items b ON a.customer_id = b.customer_id AND a.order_date = b.order_date
           AND a.product < b.product
          GROUP BY ALL)
SELECT product_a, product_b, baskets, baskets / total.n AS support, baskets / sa.holding AS confidence,
       (baskets / sa.holding) / (sb.holding / total.n) AS lift
FROM pairs, total, singles sa, singles sb
WHERE sa.product = product_a AND sb.product = product_b AND baskets >= 2
"""

WALK_IN_SHARE_BY_CITY_SQL = _CUR + f"""
SELECT city, count(*) AS orders, count(*) FILTER (WHERE customer_id = 1000) AS walk_in_orders,
       {sql_sum_money('total_value')} AS revenue,
       coalesce({sql_sum_money('CASE WHEN customer_id = 1000 THEN total_value END')}, 0) AS walk_in_revenue,
       CASE WHEN {sql_sum_money('total_value')} <> 0 THEN
         coalesce({sql_sum_money('CASE WHEN customer_id = 1000 THEN total_value END')}, 0)
         / {sql_sum_money('total_value')} END AS walk_in_share
FROM cur GROUP BY city
"""

CITY_WEEKLY_GROWTH_SQL = _CUR + f"""
SELECT w.city, w.week_start, w.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN (w.revenue - p.revenue) / p.revenue END AS growth
FROM (SELECT city, CAST(date_trunc('week', order_date) AS DATE) AS week_start,
             {sql_sum_money('total_value')} AS revenue
      FROM cur WHERE order_date IS NOT NULL GROUP BY ALL) w
LEFT JOIN (SELECT city, CAST(date_trunc('week', order_date) AS DATE) AS week_start,
                  {sql_sum_money('total_value')} AS revenue
           FROM cur WHERE order_date IS NOT NULL GROUP BY ALL) p
  ON w.city IS NOT DISTINCT FROM p.city AND p.week_start = w.week_start - INTERVAL 7 DAY
"""


def product_launch_uptake(cur: DataFrame, product_list: DataFrame) -> DataFrame:
    """Orders, units and revenue per listed product and whole weeks since its launch day."""
    products = bounded(product_list.select(F.col("product_name"), "launched_on"))
    dated = cur.where(F.col("order_date").isNotNull())
    joined = dated.join(products, dated["product"] == products["product_name"], "inner")
    weeks = F.floor(F.datediff("order_date", "launched_on") / 7).cast("long")
    return joined.groupBy("product", weeks.alias("weeks_since_launch")).agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum("quantity").cast("long").alias("units"),
        sum_money("total_value").alias("revenue"),
    )


def store_opening_gaps(cur: DataFrame, city_list: DataFrame) -> DataFrame:
    """Per listed city: opening day, first current order date, days between, and orders.

    A city without current orders keeps a row with NULL first order and 0 orders.
    """
    per_city = (
        cur.groupBy(F.col("city").alias("_city_key"))
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.count(F.lit(1)).alias("orders"),
        )
    )
    cities = city_list.select("city_name", "opened_on", F.upper("city_name").alias("_city_key"))
    joined = cities.join(per_city, "_city_key", "left")
    return joined.select(
        "city_name",
        "opened_on",
        "first_order_date",
        F.datediff("first_order_date", "opened_on").cast("long").alias("days_to_first_order"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
    )


PRODUCT_LAUNCH_UPTAKE_SQL = _CUR + f"""
SELECT product, CAST(floor(datediff('day', launched_on, order_date) / 7) AS BIGINT) AS weeks_since_launch,
       count(*) AS orders, sum(quantity) AS units, {sql_sum_money('total_value')} AS revenue
FROM cur JOIN product_list ON product = product_name
WHERE order_date IS NOT NULL
GROUP BY ALL
"""

STORE_OPENING_GAPS_SQL = _CUR + """
SELECT city_name, opened_on, first_order_date, datediff('day', opened_on, first_order_date) AS days_to_first_order,
       coalesce(orders, 0) AS orders
FROM city_list
LEFT JOIN (SELECT city, min(order_date) AS first_order_date, count(*) AS orders FROM cur GROUP BY city) c
  ON c.city = upper(city_name)
"""
