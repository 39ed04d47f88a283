"""Test the weekly revenue forecast on past weeks, with only what was known by then."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.dates import strict_date, utc_day
from tillflow.functions.money import cents, line_total, positive, round2
from tillflow.functions.text import upper_name
from tillflow.operators.current import current_orders, latest_versions
from tillflow.operators.models import forecast_next_week
from tillflow.operators.reports import daily_revenue
from tillflow.session import materialize


def close_after(landed: Column) -> Column:
    """The first weekly close, midnight UTC at the start of a Monday, at which a landing is known."""
    return F.next_day(utc_day(landed), "Mon")


def daily_revenue_at_closes(rows: DataFrame, first_landing: datetime, last_landing: datetime) -> DataFrame:
    """Each city's daily revenue as known at every weekly close between two landing times.

    ``rows`` are all versions of valid batches. A version adds to its day from the
    first close after its landing until a later version is known, so no order is
    multiplied by the closes. Returns ``close_date``, ``city``, ``order_date`` and
    ``cents``, for days with orders.
    """
    versions = Window.partitionBy("order_id").orderBy("landed_at", "batch_id")
    dated = rows.where("order_id IS NOT NULL").select(
        upper_name("city").alias("city"),
        F.when(positive("amount") & positive("quantity"), strict_date("order_date")).alias("order_date"),
        cents(line_total("amount", "quantity")).alias("cents"),
        close_after(F.col("landed_at")).alias("known_from"),
        close_after(F.lead("landed_at").over(versions)).alias("known_until"),
    )
    held = dated.where("order_date IS NOT NULL AND (known_until IS NULL OR known_from < known_until)")
    starts = F.struct(F.col("known_from").alias("close_date"), "cents", F.lit(1).alias("orders"))
    ends = F.struct(F.col("known_until").alias("close_date"), (-F.col("cents")).alias("cents"), F.lit(-1).alias("orders"))
    day = ("city", "order_date")
    changes = (
        held.select(*day, F.explode(F.array(starts, ends)).alias("change"))
        .where("change.close_date IS NOT NULL")
        .groupBy(*day, "change.close_date")
        .agg(F.sum("change.cents").alias("cents"), F.sum("change.orders").alias("orders"))
    )
    # From here on there are at most as many rows as cities times days times weeks.
    # Each state of a day holds until the close before its next change.
    in_order = Window.partitionBy(*day).orderBy("close_date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = F.coalesce(F.lead("close_date").over(in_order), F.date_add(utc_day(F.lit(last_landing)), 1))
    states = changes.select(*day, "close_date", after.alias("after"), F.sum("cents").over(so_far).alias("cents"), F.sum("orders").over(so_far).alias("orders"))
    lasting = states.where("orders > 0 AND close_date < after")
    closes = F.sequence("close_date", F.date_sub("after", 1), F.expr("INTERVAL 7 DAYS"))
    at_closes = lasting.select(F.explode(closes).alias("close_date"), *day, "cents")
    return at_closes.where(F.col("close_date") > utc_day(F.lit(first_landing)))


def forecast_backtest(rows: DataFrame, first_landing: datetime, last_landing: datetime, scratch: str) -> DataFrame:
    """Per weekly close and city, next week's forecast beside what came, and beside the week before.

    Returns ``close_date``, ``city``, ``first_day`` of the forecast week, its
    ``forecast_revenue``, the ``actual_revenue`` of all current orders of that week
    whenever they landed, and ``naive_revenue``, that of the seven days before as
    known at the close. Closes whose forecast week isn't over by the latest order
    date are left out. A NULL city is a series of its own.
    """
    known = materialize(daily_revenue_at_closes(rows, first_landing, last_landing), f"{scratch}/known")
    actual = materialize(daily_revenue(current_orders(latest_versions(rows))), f"{scratch}/actual")
    series = known.select("close_date", "city", "order_date", (F.col("cents") / 100).alias("daily_revenue"))
    last_day = actual.agg(F.max("order_date")).first()[0]
    weeks = (
        forecast_next_week(series, by=("close_date",))
        .groupBy("close_date", "city")
        .agg(F.min("forecast_date").alias("first_day"), F.sum(cents("forecast_revenue")).alias("forecast"))
        .where(F.date_add("first_day", 6) <= F.lit(last_day))
    )

    def week_total(days: DataFrame, name: str, first: Column, *also: Column) -> DataFrame:
        """Per forecast, the cents of the seven days from ``first`` on."""
        wanted = weeks.select("close_date", "city", F.explode(F.sequence(first, F.date_add(first, 6))).alias("day"))
        same = [wanted.city.eqNullSafe(days.city), wanted.day == days.order_date, *also]
        return wanted.join(days, same).groupBy(wanted.close_date, wanted.city).agg(F.sum("cents").alias(name)).toDF("close", "of", name)

    came = week_total(actual.withColumnRenamed("_cents", "cents"), "actual", F.col("first_day"))
    before = week_total(known.withColumnRenamed("close_date", "known_at"), "naive", F.date_sub("first_day", 7), F.col("close_date") == F.col("known_at"))
    for totals in (came, before):
        same = (F.col("close_date") == F.col("close")) & F.col("city").eqNullSafe(F.col("of"))
        weeks = weeks.join(totals, same, "left").drop("close", "of")
    money = [round2(F.coalesce(F.col(c), F.lit(0)) / 100).alias(f"{c}_revenue") for c in ("forecast", "actual", "naive")]
    return weeks.select("close_date", "city", "first_day", *money)
