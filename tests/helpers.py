"""Small row builders shared by the tests."""

import datetime
import math

from tillflow.sources.tables import POS_ORDERS_SCHEMA

UTC = datetime.timezone.utc


def ts(day: int, hour: int = 10) -> datetime.datetime:
    return datetime.datetime(2026, 1, day, hour, 0, 0, tzinfo=UTC)


def pos_frame(spark, rows):
    """pos_orders rows: (order_id, customer_id, product, city, amount, quantity, order_date, batch_id, landed_at)."""
    return spark.createDataFrame(rows, POS_ORDERS_SCHEMA)


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(UTC).replace(tzinfo=None)
    return v


def bag(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
