"""Join helpers that broadcast only behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast-hint a small side after checking it holds at most ``max_rows`` rows.

    Larger sides are returned unhinted and joined by shuffle (adaptive
    execution may still broadcast them from measured sizes).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
