"""Seeded, partition-independent random draws derived from a row id.

``F.rand(seed)`` changes with the partition layout. Here each draw is a hash of
(seed, column name, row id), so the same id always gets the same value on any
cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK = (1 << 53) - 1


def draw_bits(seed: int, name: str, row_id: Column) -> Column:
    """A non-negative 53-bit integer, uniform and independent per (seed, name, id)."""
    return F.xxhash64(F.lit(int(seed)), F.lit(name), row_id).bitwiseAND(F.lit(_MASK))


def draw_unit(seed: int, name: str, row_id: Column) -> Column:
    """Uniform double in [0, 1)."""
    return draw_bits(seed, name, row_id).cast("double") / float(1 << 53)


def draw_integer(seed: int, name: str, row_id: Column, lo: int | Column, hi: int | Column) -> Column:
    """Uniform integer in lo..hi, both included."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return (lo_c + F.pmod(draw_bits(seed, name, row_id), hi_c - lo_c + 1)).cast("long")


def draw_index(seed: int, name: str, row_id: Column, n: int | Column) -> Column:
    """Uniform index in 0..n-1."""
    n_c = n if isinstance(n, Column) else F.lit(n)
    return F.pmod(draw_bits(seed, name, row_id), n_c).cast("int")


def draw_cents(seed: int, name: str, row_id: Column, lo: Column, hi: Column) -> Column:
    """Uniform 2-place price between lo and hi, bounds included."""
    lo_c = F.round(lo * 100).cast("long")
    hi_c = F.round(hi * 100).cast("long")
    return (lo_c + F.pmod(draw_bits(seed, name, row_id), hi_c - lo_c + 1)).cast("double") / 100.0
