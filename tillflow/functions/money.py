"""Money arithmetic: half-up rounding and exact cent sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(c: str | Column) -> Column:
    """Round to 2 places, halves away from zero, on the value's shortest decimal text.

    Spark's ``round`` on a double goes through the decimal text of the double,
    so ``1.005`` rounds to ``1.01``.
    """
    return F.round(_col(c), 2)


def positive(c: str | Column) -> Column:
    """Non-NULL, not NaN and above zero. ``NaN > 0`` is true in Spark, hence the check."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (c > 0)


def present(c: str | Column) -> Column:
    """Neither NULL nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def line_total(amount: str | Column, quantity: str | Column) -> Column:
    """Unit price times quantity, rounded to 2 places half up."""
    return round2(_col(amount) * _col(quantity))


def cents(c: str | Column) -> Column:
    """A 2-place money value as whole cents (long), exact for rounded inputs.

    ``rint`` stays in binary, where ``round`` would go through the decimal text of every value.
    """
    return F.rint(_col(c) * 100).cast("long")


def sum_money(c: str | Column) -> Column:
    """Exact sum of 2-place money values, as a double rounded to 2 places.

    Summing whole cents keeps the result independent of row order and
    partitioning, which a plain double sum is not.
    """
    return (F.sum(cents(c)) / 100.0).cast("double")


def mean_money(c: str | Column, scale: int = 6) -> Column:
    """Mean of money values rounded to 2 places half up, computed in decimal.

    Values are taken at ``scale`` decimal places and averaged exactly, so a
    mean that lands on a half cent rounds up, which a double mean may miss.
    """
    return F.round(F.avg(_col(c).cast(f"decimal(18,{scale})")), 2).cast("double")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def sql_round2(expr: str) -> str:
    """DuckDB SQL that rounds like :func:`round2`: half away from zero on the shortest decimal text."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE)"


def sql_sum_money(expr: str) -> str:
    """DuckDB SQL for :func:`sum_money`: an exact sum of 2-place values."""
    return f"CAST(sum(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38, 2))) AS DOUBLE)"


def sql_mean_money(expr: str) -> str:
    """DuckDB SQL for :func:`mean_money`: exact mean of positive values, rounded half up."""
    units = f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38, 6)) * 1000000) AS HUGEINT)"
    return (
        f"CAST(floor((2 * sum({units}) + count({expr}) * 10000) / (2 * count({expr}) * 10000)) AS DOUBLE) / 100"
    )
