"""Strict order-date text parsing and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date text accepted by the pipeline: a four-digit year, a month of one or two
# digits and a day of one or two digits, separated by '-', nothing else. Texts of
# this form are cast, which is much faster than parsing them by a format.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(c: str | Column) -> Column:
    """The date a text denotes under the strict rule, else NULL.

    Unpadded month or day are accepted (``2026-3-9``); any other character,
    another separator, another field order or an impossible day gives NULL.
    """
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT_PATTERN), c.try_cast("date"))


def is_date_text(c: str | Column) -> Column:
    """True when the text is non-NULL and reads as a date under the strict rule."""
    return parse_date_text(c).isNotNull()


def strict_date(c: str | Column, what: str = "order_date") -> Column:
    """Parse date text, failing the query on unreadable text.

    NULL stays NULL and a column that is already a date passes through.
    """
    c = _col(c)
    parsed = parse_date_text(c)
    return F.when(c.isNull(), F.lit(None).cast("date")).when(
        parsed.isNotNull(), parsed
    ).otherwise(
        F.raise_error(F.concat(F.lit(f"unreadable {what} text: '"), c, F.lit("'"))).cast("date")
    )


def year_of(c: str | Column) -> Column:
    return F.year(_col(c)).cast("long")


def month_of(c: str | Column) -> Column:
    return F.month(_col(c)).cast("long")


def day_of(c: str | Column) -> Column:
    return F.dayofmonth(_col(c)).cast("long")


def weekday_name(c: str | Column) -> Column:
    """Full English weekday name, such as 'Thursday'."""
    return F.date_format(_col(c), "EEEE")


def iso_weekday(c: str | Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.weekday(_col(c)) + 1).cast("long")


def week_start(c: str | Column) -> Column:
    """The Monday that starts the date's Monday-to-Sunday week."""
    c = _col(c)
    return F.date_sub(c, F.weekday(c))


def month_start(c: str | Column) -> Column:
    return F.trunc(_col(c), "month")


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def date_offset_text(start: str, days: Column) -> Column:
    """ISO text of ``start`` plus ``days`` days."""
    return F.date_format(F.date_add(F.to_date(F.lit(start)), days.cast("int")), "yyyy-MM-dd")


def sql_parse_date_text(expr: str) -> str:
    """DuckDB SQL for :func:`parse_date_text`."""
    return (
        f"CASE WHEN regexp_full_match(({expr}), '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN CAST(try_strptime(({expr}), '%Y-%m-%d') AS DATE) END"
    )
