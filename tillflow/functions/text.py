"""Text helpers for store and product names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_name(c: str | Column) -> Column:
    """Full Unicode upper-case form, no trimming or normalization (``ß`` → ``SS``)."""
    return F.upper(_col(c))


@pandas_udf(StringType())
def _match_key(s: pd.Series) -> pd.Series:
    return s.map(
        lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().casefold()
    )


def match_key(c: str | Column) -> Column:
    """NFC-normalized, stripped and case-folded text, for matching misspelled names.

    Spark has no Unicode normalization function, so this is a vectorized
    pandas UDF. Apply it to distinct values, not to every row.
    """
    return _match_key(_col(c))
