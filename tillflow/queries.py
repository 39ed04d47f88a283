"""Ready-to-run jobs over a folder of the retail tables.

Each function takes a SparkSession and the folder holding ``pos_orders``,
``city_list`` and ``product_list`` (as ``<name>.parquet``) and returns the
job's result as a DataFrame. Jobs that store intermediate tables write them
under a fresh folder below the session's shared scratch root.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.dates import parse_date_text
from tillflow.operators import audit, backtest, customers, intervals, models, reports, robust, sketches
from tillflow.operators.cleaning import aggregate_sales as _aggregate_sales
from tillflow.operators.cleaning import clean_transactions as _clean_transactions
from tillflow.operators.current import current_orders, latest_versions
from tillflow.operators.dimensional import customer_keys, referential_integrity
from tillflow.operators.quality import (
    batch_rules,
    null_counts,
    passing_rows,
    quality_gate as _quality_gate,
    quality_report as _quality_report,
    quarantine,
    repeated_value_counts,
)
from tillflow.plans import channels, held_batches, releases
from tillflow.plans.dated_fact import store_by_date
from tillflow.plans.key_register import load_new_batches, member_report
from tillflow.plans.medallion import MedallionLayout, RunStopped, medallion_run as _medallion_run, run_status
from tillflow.plans.order_history import merge_history, order_versions
from tillflow.plans.silver import bronze_to_silver as _bronze_to_silver
from tillflow.plans.silver import gate_report, incremental_load, reprocess_batches as _reprocess
from tillflow.plans.warehouse import load_warehouse as _load_warehouse
from tillflow.session import materialize, new_run_folder
from tillflow.sources.bronze import land_bronze as _land_bronze
from tillflow.sources.bronze import read_bronze
from tillflow.sources.tables import read_city_list, read_pos_orders, read_product_list

_log = logging.getLogger(__name__)


def _rules(spark: SparkSession, folder: str):
    return batch_rules(read_city_list(spark, folder), read_product_list(spark, folder))


def _passing(spark: SparkSession, folder: str) -> DataFrame:
    pos = read_pos_orders(spark, folder)
    # Stored once: the size check and the filter both read it.
    gate = gate_report(pos, _rules(spark, folder), new_run_folder(spark, "gate"))
    return passing_rows(pos, gate)


def current(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders: the latest valid version of each order of the passing batches."""
    return current_orders(latest_versions(_passing(spark, folder)))


def _sales_clean(spark: SparkSession, folder: str) -> DataFrame:
    return _clean_transactions(_passing(spark, folder))


def _landed_before(day: str) -> Column:
    """Whether a row landed before a day began, in UTC."""
    return F.unix_micros("landed_at") < F.lit(int(datetime.fromisoformat(f"{day}T00:00:00+00:00").timestamp()) * 10**6)


def _unique_namespace(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


# --- cleaning and silver -------------------------------------------------

def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """All landed rows (no gate) cleaned: positive rows, upper-case city, line total, size."""
    return _clean_transactions(read_pos_orders(spark, folder))


def aggregate_sales(spark: SparkSession, folder: str) -> DataFrame:
    """City-by-product revenue, mean price, units and orders of all cleaned rows (no gate)."""
    return _aggregate_sales(_clean_transactions(read_pos_orders(spark, folder)))


def bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Land, gate, clean and aggregate; write both silver datasets; return the aggregate."""
    root = new_run_folder(spark, "silver")
    pos = read_pos_orders(spark, folder)
    _land_bronze(spark, pos, f"{root}/bronze", f"{root}/_scratch")
    bronze = read_bronze(spark, f"{root}/bronze")
    gate = gate_report(bronze, _rules(spark, folder), f"{root}/gate")
    return _bronze_to_silver(spark, bronze, gate, f"{root}/silver").aggregated


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver, then load both datasets as catalog tables; return loaded row counts."""
    root = new_run_folder(spark, "warehouse")
    pos = read_pos_orders(spark, folder)
    gate = gate_report(pos, _rules(spark, folder), f"{root}/gate")
    _bronze_to_silver(spark, pos, gate, f"{root}/silver")
    return _load_warehouse(spark, f"{root}/silver", _unique_namespace("silver"), f"{root}/warehouse")


def land_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Land every batch write-once into a fresh bronze store; report what was landed."""
    root = new_run_folder(spark, "bronze")
    return _land_bronze(spark, read_pos_orders(spark, folder), f"{root}/bronze", f"{root}/_scratch")


def incremental_batch_load(spark: SparkSession, folder: str) -> DataFrame:
    """Process batches in landing-day waves, then once more with nothing new; return sales_clean."""
    root = new_run_folder(spark, "incremental")
    pos = read_pos_orders(spark, folder)
    rules = _rules(spark, folder)
    days = pos.select(F.to_date("landed_at").alias("d"))
    cut = days.agg(F.percentile_approx("d", 0.5)).collect()[0][0]
    incremental_load(spark, pos.where(F.to_date("landed_at") <= F.lit(cut)), rules, f"{root}/silver")
    incremental_load(spark, pos, rules, f"{root}/silver")
    return incremental_load(spark, pos, rules, f"{root}/silver")


def reprocess_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver, then rebuild the rows of every third batch; return sales_clean."""
    root = new_run_folder(spark, "reprocess")
    pos = read_pos_orders(spark, folder)
    rules = _rules(spark, folder)
    gate = gate_report(pos, rules, f"{root}/gate")
    _bronze_to_silver(spark, pos, gate, f"{root}/silver")
    ids = [r[0] for r in gate.select("batch_id").orderBy("batch_id").collect()][::3]
    table = f"{_unique_namespace('reprocess')}"
    return _reprocess(spark, pos, rules, f"{root}/silver/sales_clean", ids, table, f"{root}/_scratch")


def preview_clean_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first n cleaned passing rows by order_id, then batch_id, with their position."""
    clean = _sales_clean(spark, folder)
    preview = reports.preview_rows(clean, n, [F.asc_nulls_first("order_id"), F.asc_nulls_first("batch_id")])
    _log.info("preview columns: %s", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in preview.schema.fields))
    return preview


# --- quality ---------------------------------------------------------------

def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Failing row count of each of the seven batch rules, per batch."""
    return _quality_report(read_pos_orders(spark, folder), _rules(spark, folder))


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Pass or hold back each batch whole; the gate report is stored."""
    pos = read_pos_orders(spark, folder)
    return gate_report(pos, _rules(spark, folder), f"{new_run_folder(spark, 'gate')}/gate")


def _unreadable_date() -> Column:
    return F.col("order_date").isNotNull() & parse_date_text("order_date").isNull()


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed row breaking a batch rule or holding unreadable date text, with reasons."""
    from tillflow.session import materialize

    pos = read_pos_orders(spark, folder)
    rows = quarantine(pos, _rules(spark, folder), extra={"order_date_invalid": _unreadable_date()})
    return materialize(rows, f"{new_run_folder(spark, 'quarantine')}/quarantine")


def repair_held_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the batches that the gate holds back, release their sound rows and report each batch."""
    pos, rules, store = read_pos_orders(spark, folder), _rules(spark, folder), new_run_folder(spark, "held_batches")
    gate = gate_report(pos, rules, f"{store}/gate")
    cities, products = read_city_list(spark, folder), read_product_list(spark, folder)
    return held_batches.repair_held_batches(spark, pos, gate, rules, cities, products, store, {"order_date_invalid": _unreadable_date()})


def check_not_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the landed orders."""
    return null_counts(read_pos_orders(spark, folder))


def check_unique_order_id(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated order ids per batch and over the whole table (batch_id NULL)."""
    pos = read_pos_orders(spark, folder)
    per_batch = repeated_value_counts(pos, "order_id", ["batch_id"])
    whole = repeated_value_counts(pos, "order_id", []).select(F.lit(None).cast("long").alias("batch_id"), "*")
    return per_batch.unionByName(whole)


def parse_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    return audit.parse_order_dates(read_pos_orders(spark, folder))


def duplicate_order_report(spark: SparkSession, folder: str) -> DataFrame:
    return audit.duplicate_order_report(read_pos_orders(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return audit.late_arrival_report(read_pos_orders(spark, folder))


def city_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return audit.city_name_variants(read_pos_orders(spark, folder), read_city_list(spark, folder))


def correction_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audit.correction_audit(_passing(spark, folder))


def batch_correction_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing day, the share of re-sent orders whose amount or quantity was corrected."""
    return audit.batch_correction_rate(_passing(spark, folder))


def gate_failures_by_day(spark: SparkSession, folder: str) -> DataFrame:
    pos = read_pos_orders(spark, folder)
    rules = _rules(spark, folder)
    return audit.gate_failures_by_day(_quality_gate(pos, rules), _quality_report(pos, rules), pos.select("batch_id", "landed_at"))


# --- star schema ---------------------------------------------------------

def _star_object(spark: SparkSession, folder: str, name: str) -> DataFrame:
    layout, _ = _run_medallion(spark, folder, name)
    return spark.table(f"{layout.gold_namespace}.{name}")


def stg_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The published staging view over the loaded sales_clean table."""
    return _star_object(spark, folder, "stg_sales")


def dim_city(spark: SparkSession, folder: str) -> DataFrame:
    """The stored city dimension of a full run."""
    return _star_object(spark, folder, "dim_city")


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """The stored product dimension of a full run."""
    return _star_object(spark, folder, "dim_product")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The stored date dimension of a full run."""
    return _star_object(spark, folder, "dim_date")


def _medallion(spark: SparkSession, label: str, stop_after: str | None = None):
    layout = MedallionLayout(
        new_run_folder(spark, label), _unique_namespace("silver"), _unique_namespace("gold")
    )
    return layout


def _run_medallion(spark: SparkSession, folder: str, label: str):
    layout = _medallion(spark, label)
    result = _medallion_run(spark, read_pos_orders(spark, folder), _rules(spark, folder), layout)
    return layout, result


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Run the chain and return the stored fact table."""
    layout, _ = _run_medallion(spark, folder, "fact")
    return spark.table(f"{layout.gold_namespace}.fact_sales")


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Run the chain (which builds and tests the star) and return the model test report."""
    _, result = _run_medallion(spark, folder, "star")
    return result.star.report


def model_test_report(spark: SparkSession, folder: str) -> DataFrame:
    return build_star_schema(spark, folder)


def fact_test_failing_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audit.fact_test_failing_rows(fact_sales(spark, folder))


def referential_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    layout, _ = _run_medallion(spark, folder, "integrity")
    g = layout.gold_namespace
    fact = spark.table(f"{g}.fact_sales")
    return referential_integrity(
        fact,
        {
            "city_id": (spark.table(f"{g}.dim_city"), "city_id"),
            "product_id": (spark.table(f"{g}.dim_product"), "product_id"),
            "date_id": (spark.table(f"{g}.dim_date"), "date_id"),
        },
    )


def fact_aggregate_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    layout, _ = _run_medallion(spark, folder, "reconcile")
    g = layout.gold_namespace
    return audit.fact_aggregate_reconciliation(
        spark.read.parquet(f"{layout.silver}/sales_aggregated"),
        spark.table(f"{g}.fact_sales"),
        spark.table(f"{g}.dim_city"),
        spark.table(f"{g}.dim_product"),
    )


def medallion_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole chain over the landed batches; per batch landed rows, decision and clean rows."""
    _, result = _run_medallion(spark, folder, "medallion")
    return result.per_batch


def medallion_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Run the chain, stop it after silver, restart it; returns the finished run's result."""
    layout = _medallion(spark, "restart")
    pos = read_pos_orders(spark, folder)
    rules = _rules(spark, folder)
    try:
        _medallion_run(spark, pos, rules, layout, stop_after="bronze_to_silver")
    except RunStopped:
        pass
    return _medallion_run(spark, pos, rules, layout).per_batch


def medallion_rerun(spark: SparkSession, folder: str, first_until: str = "2026-04-01") -> DataFrame:
    """Run the chain over the batches landed before a day (UTC), then again over all; says which run landed each batch."""
    layout, pos, rules = _medallion(spark, "rerun"), read_pos_orders(spark, folder), _rules(spark, folder)
    early = _landed_before(first_until)
    _medallion_run(spark, pos.where(early), rules, layout)
    result = _medallion_run(spark, pos, rules, layout).per_batch
    landed = pos.groupBy("batch_id").agg(F.when(F.min(early), 1).otherwise(2).cast("bigint").alias("run"))
    return result.join(landed, "batch_id").select("batch_id", "run", "landed_rows", "passed", "clean_rows")


def medallion_exit_status(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole chain and report which of its stages and model tests passed."""
    return run_status(spark, read_pos_orders(spark, folder), _rules(spark, folder), _medallion(spark, "status"))


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts at each stage of one run, from landed rows to the star schema."""
    layout, result = _run_medallion(spark, folder, "stages")
    g = layout.gold_namespace
    per_batch = result.per_batch
    sums = per_batch.agg(
        F.sum("landed_rows").alias("landed"),
        F.sum(F.when(F.col("passed"), F.col("landed_rows")).otherwise(0)).alias("passing"),
        F.sum("clean_rows").alias("clean"),
    ).collect()[0]
    counts = [
        ("landed", sums["landed"]),
        ("passing", sums["passing"]),
        ("clean", sums["clean"]),
        ("aggregated", spark.read.parquet(f"{layout.silver}/sales_aggregated").count()),
        ("fact", spark.table(f"{g}.fact_sales").count()),
        ("dim_city", spark.table(f"{g}.dim_city").count()),
        ("dim_product", spark.table(f"{g}.dim_product").count()),
        ("dim_date", spark.table(f"{g}.dim_date").count()),
    ]
    return spark.createDataFrame([(s, int(n or 0)) for s, n in counts], "stage string, row_count bigint")


def customer_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return customer_keys(read_pos_orders(spark, folder), new_run_folder(spark, "customer_keys"))


def _in_two_waves(pos: DataFrame) -> list[DataFrame]:
    """The batches of the first half of all landings, then all of them, and all once more."""
    cut = pos.agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    return [pos.where(F.col("landed_at") <= F.lit(cut)), pos, pos]


def incremental_star_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the batches in two waves into a star schema whose keys never change; return its members."""
    store, rules = new_run_folder(spark, "star_load"), _rules(spark, folder)
    for wave in _in_two_waves(read_pos_orders(spark, folder)):
        load_new_batches(spark, wave, rules, store)
    return member_report(spark, store)


def order_history_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the batches in two waves into a history of all orders; return every dated version."""
    store, rules = new_run_folder(spark, "order_history"), _rules(spark, folder)
    for wave in _in_two_waves(read_pos_orders(spark, folder)):
        merge_history(spark, wave, rules, store)
    return order_versions(spark, store)


def merge_sales_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Landed orders and CSV exports in one sales table, compared by city and product."""
    out = new_run_folder(spark, "channels")
    return channels.merge_sales_channels(current(spark, folder), _csv_lines(spark, folder), read_product_list(spark, folder), out)


def publish_star_release(spark: SparkSession, folder: str, first_until: str = "2026-04-01") -> DataFrame:
    """Publish the star schema of the batches landed before a day (UTC), then of all, with a stop in between.

    Returns what a reader finds after the first run, after the stop and after the restart.
    """
    root = new_run_folder(spark, "releases")
    store, clean, found = f"{root}/star", _clean_transactions(_passing(spark, folder).where(_landed_before(first_until))), []

    def look(moment: str) -> None:
        release = releases.current_release(spark, store)
        found.extend((moment, name, release, releases.read_release(spark, store, name).count()) for name in releases.STAR_TABLES)

    releases.release_star(spark, clean, store, f"{root}/first")
    look("first_run")
    clean = _sales_clean(spark, folder)
    try:
        releases.release_star(spark, clean, store, f"{root}/stopped", stop_before="fact_sales")
    except RunStopped:
        look("stopped")
    releases.release_star(spark, clean, store, f"{root}/restarted")
    look("restarted")
    return spark.createDataFrame(found, "moment string, table_name string, release bigint, row_count bigint")


def compact_sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Store the sales fact in date order in evenly filled files; return the dates and rows of each."""
    layout, _ = _run_medallion(spark, folder, "compact")
    fact, dates = (spark.table(f"{layout.gold_namespace}.{name}") for name in ("fact_sales", "dim_date"))
    return store_by_date(fact, dates, f"{layout.root}/fact_by_date")


# --- current-order reports ---------------------------------------------------

def upsert_latest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the batches into a stored current-state table in two waves by landing time,
    then merge everything again (which changes nothing); return the current orders."""
    from tillflow.plans.current_state import merge_batches

    store = new_run_folder(spark, "current_state")
    pos = read_pos_orders(spark, folder)
    rules = _rules(spark, folder)
    cut = pos.agg(F.percentile_approx("landed_at", 0.5)).collect()[0][0]
    merge_batches(spark, pos.where(F.col("landed_at") <= F.lit(cut)), rules, store)
    merge_batches(spark, pos, rules, store)
    return merge_batches(spark, pos, rules, store)


def revenue_by_city_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_city_month(current(spark, folder))


def revenue_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_weekday(current(spark, folder))


def product_monthly_price(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_monthly_price(current(spark, folder))


def top_customers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers_by_revenue(current(spark, folder))


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_summary(current(spark, folder))


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_rfm(current(spark, folder), new_run_folder(spark, "rfm"))


def repeat_customer_rate(spark: SparkSession, folder: str) -> DataFrame:
    return customers.repeat_customer_rate(current(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.cohort_retention(current(spark, folder))


def daily_revenue_running_total(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_revenue_running_total(current(spark, folder))


def city_product_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.city_product_share(current(spark, folder))


def order_size_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_size_mix(current(spark, folder))


def category_revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_revenue_by_region(
        current(spark, folder), read_city_list(spark, folder), read_product_list(spark, folder)
    )


def price_out_of_range(spark: SparkSession, folder: str) -> DataFrame:
    return reports.price_out_of_range(current(spark, folder), read_product_list(spark, folder))


def missing_sale_dates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.missing_sale_dates(current(spark, folder), read_city_list(spark, folder))


def basket_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return reports.basket_pairs(current(spark, folder))


def walk_in_share_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return reports.walk_in_share_by_city(current(spark, folder))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return robust.price_outliers(current(spark, folder), new_run_folder(spark, "outliers"))


def city_weekly_growth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.city_weekly_growth(current(spark, folder))


def product_city_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_city_matrix(current(spark, folder), read_city_list(spark, folder))


def customer_order_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_order_gaps(current(spark, folder))


def approx_distinct_customers_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct(current(spark, folder), "city", "customer_id")


def approx_price_quantiles_by_product(spark: SparkSession, folder: str) -> DataFrame:
    cur = current(spark, folder).where(F.col("product").isNotNull())
    return sketches.approx_quantiles(cur, "product", "amount")


def heavy_hitter_customers(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitters(current(spark, folder), "customer_id", new_run_folder(spark, "heavy"))


def sampled_orders(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.bernoulli_sample(current(spark, folder), "order_id", fraction=0.01, seed=42)


def rolling_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers and orders of the last 30 days, for every city and day."""
    return intervals.rolling_active_customers(current(spark, folder))


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's revenue as known at every month-end close, with its change since the close before."""
    first, last = read_pos_orders(spark, folder).agg(F.min("landed_at"), F.max("landed_at")).first()
    return intervals.revenue_restatement(_passing(spark, folder), first, last)


def daily_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    return models.daily_trend(reports.daily_revenue_running_total(current(spark, folder)))


def customer_segments_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    rfm = customers.customer_rfm(current(spark, folder), new_run_folder(spark, "segments"))
    return models.customer_segments(rfm)


def revenue_forecast_next_week(spark: SparkSession, folder: str) -> DataFrame:
    return models.forecast_next_week(reports.daily_revenue_running_total(current(spark, folder)))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly forecast made anew at every past Monday, beside the revenue that came."""
    first, last = read_pos_orders(spark, folder).agg(F.min("landed_at"), F.max("landed_at")).first()
    return backtest.forecast_backtest(_passing(spark, folder), first, last, new_run_folder(spark, "backtest"))


# --- CSV exports and the generator ---------------------------------------

def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write all landed orders as headered CSV (twice, the second replacing the first) and read them back."""
    from tillflow.sources.csv import read_csv, write_csv
    from tillflow.sources.tables import POS_ORDERS_SCHEMA

    root = new_run_folder(spark, "csv_export")
    pos = read_pos_orders(spark, folder)
    write_csv(pos.where(F.col("batch_id") % 2 == 0), f"{root}/orders_csv")
    write_csv(pos, f"{root}/orders_csv")
    return read_csv(spark, f"{root}/orders_csv", POS_ORDERS_SCHEMA)


def _csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    from tillflow.sources.tables import read_table

    return read_table(spark, folder, "csv_drops")


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw export lines by their file's header; store rows and quarantined lines as Parquet."""
    from tillflow.sources.csv import ingest_export_lines

    root = new_run_folder(spark, "csv_ingest")
    rows, _ = ingest_export_lines(_csv_lines(spark, folder), root)
    return rows


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read all export files as one table without a declared schema; report what kinds of values each column holds."""
    from tillflow.sources.csv import scan_export_lines

    _, kinds = scan_export_lines(_csv_lines(spark, folder), new_run_folder(spark, "csv_scan"))
    return kinds


def csv_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    from tillflow.sources.csv import schema_drift

    return schema_drift(_csv_lines(spark, folder))


def csv_file_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Gate each export file as one batch; land the rows of passing files in bronze."""
    from tillflow.plans.export_files import gate_export_files

    root = new_run_folder(spark, "csv_gate")
    return gate_export_files(_csv_lines(spark, folder), _rules(spark, folder), root)


def generate_sales(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded stand-in sales table of 5,000 rows over the accepted products and cities."""
    from tillflow.operators.synth import generate_sales as _generate

    return _generate(spark, read_product_list(spark, folder), read_city_list(spark, folder))


# --- streaming -------------------------------------------------------------

def _stream(spark: SparkSession, folder: str, label: str):
    """Land the batches in three waves by landing time; after each wave the stream
    is restarted from its checkpoint and takes the new batches, one manifest per
    micro-batch."""
    from tillflow.streaming.ingest import StreamLayout, ingest_batches

    root = new_run_folder(spark, label)
    store = f"{root}/bronze"
    pos = read_pos_orders(spark, folder)
    rules = _rules(spark, folder)
    cuts = pos.agg(F.percentile_approx("landed_at", [1 / 3, 2 / 3])).collect()[0][0]
    bounds = [None, *cuts, None]
    layout = StreamLayout(f"{root}/stream")
    for lo, hi in zip(bounds, bounds[1:]):
        wave = pos
        if lo is not None:
            wave = wave.where(F.col("landed_at") > F.lit(lo))
        if hi is not None:
            wave = wave.where(F.col("landed_at") <= F.lit(hi))
        _land_bronze(spark, wave, store, f"{root}/_scratch")
        ingest_batches(spark, store, rules, layout, max_files_per_trigger=1)
    return layout


def stream_landed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows appended by the streaming ingest after a stop and restart."""
    from tillflow.streaming.ingest import silver_rows

    return silver_rows(spark, _stream(spark, folder, "stream_orders"))


def stream_city_product_totals(spark: SparkSession, folder: str) -> DataFrame:
    from tillflow.streaming.ingest import city_product_totals

    return city_product_totals(spark, _stream(spark, folder, "stream_totals"))


def stream_daily_city_revenue(spark: SparkSession, folder: str) -> DataFrame:
    from tillflow.streaming.ingest import daily_city_revenue

    return daily_city_revenue(spark, _stream(spark, folder, "stream_daily"))


# --- storage building blocks -----------------------------------------------

def csv_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Export the landed orders as CSV, convert the CSV to Parquet, and read the Parquet back."""
    from tillflow.sources.csv import read_csv, write_csv
    from tillflow.sources.parquet import read_parquet, write_parquet
    from tillflow.sources.tables import POS_ORDERS_SCHEMA

    root = new_run_folder(spark, "csv_to_parquet")
    write_csv(read_pos_orders(spark, folder), f"{root}/csv")
    write_parquet(read_csv(spark, f"{root}/csv", POS_ORDERS_SCHEMA), f"{root}/parquet")
    return read_parquet(spark, f"{root}/parquet")


def parquet_glob_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Land the orders by batch, then read every Parquet part under the store as one table."""
    from tillflow.sources.parquet import read_parquet_parts

    root = new_run_folder(spark, "glob_scan")
    _land_bronze(spark, read_pos_orders(spark, folder), f"{root}/bronze", f"{root}/_scratch")
    from tillflow.sources.tables import POS_COLUMNS, POS_ORDERS_SCHEMA

    return read_parquet_parts(spark, f"{root}/bronze/data", POS_ORDERS_SCHEMA).select(*POS_COLUMNS)


def truncate_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed orders into a catalog table twice; the second load replaces the first."""
    from tillflow.sources.catalog import ensure_namespace, load_table, publish_table

    root = new_run_folder(spark, "truncate_load")
    ns = _unique_namespace("raw")
    ensure_namespace(spark, ns, f"{root}/{ns}.db")
    publish_table(read_pos_orders(spark, folder).where(F.col("batch_id") % 2 == 0), f"{ns}.pos_orders", f"{root}/t")
    n = load_table(spark, f"{folder.rstrip('/')}/pos_orders.parquet", f"{ns}.pos_orders", f"{root}/t")
    return spark.createDataFrame([("pos_orders", n)], "table_name string, row_count bigint")


def filter_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows whose amount and quantity are both above zero (NULL or NaN drops the row)."""
    from tillflow.operators.cleaning import keep_positive

    return keep_positive(read_pos_orders(spark, folder))


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct city texts of the landed rows, NULL included, with their rows."""
    return read_pos_orders(spark, folder).groupBy("city").agg(F.count(F.lit(1)).alias("rows"))


def product_launch_uptake(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_launch_uptake(current(spark, folder), read_product_list(spark, folder))


def store_opening_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_opening_gaps(current(spark, folder), read_city_list(spark, folder))
