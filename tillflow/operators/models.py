"""Fitted models over aggregated sales: linear trends, customer segments, forecasts."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.money import round2, sql_sum_money
from tillflow.operators.current import CURRENT_CTES_SQL


def linear_trend(points: DataFrame, group: str, x: str, y: str) -> DataFrame:
    """Ordinary least squares y = intercept + slope*x per group, with r2.

    slope and intercept are NULL with fewer than two distinct x; r2 is NULL
    when y does not vary. Built from Spark's regression aggregates, which are
    partial aggregations.
    """
    agg = points.groupBy(group).agg(
        F.count(F.lit(1)).alias("days"),
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
        F.regr_r2(F.col(y), F.col(x)).alias("_r2"),
        F.var_pop(F.col(y)).alias("_vy"),
        F.count_distinct(F.col(x)).alias("_nx"),
    )
    return agg.select(
        group,
        F.col("days").cast("long").alias("days"),
        F.when(F.col("_nx") >= 2, F.col("slope")).alias("slope"),
        F.when(F.col("_nx") >= 2, F.col("intercept")).alias("intercept"),
        F.when((F.col("_vy") > 0) & (F.col("_nx") >= 2), F.col("_r2")).alias("r2"),
    )


def daily_trend(daily: DataFrame, origin: str = "2026-01-01") -> DataFrame:
    """Trend of each city's daily revenue; x is days since ``origin``."""
    points = daily.select(
        "city",
        F.datediff("order_date", F.to_date(F.lit(origin))).cast("double").alias("x"),
        F.col("daily_revenue").alias("y"),
    )
    return linear_trend(points, "city", "x", "y")


def customer_segments(rfm: DataFrame, k: int = 4, seed: int = 42, max_iter: int = 20) -> DataFrame:
    """K-means segments over standardized recency, frequency and spend.

    Spark ML's k-means (k-means|| initialization) runs distributed; each
    iteration is one pass that aggregates per-centre sums.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    features = rfm.select(
        "customer_id",
        F.col("recency_days").cast("double").alias("recency_days"),
        F.col("frequency").cast("double").alias("frequency"),
        F.col("monetary").cast("double").alias("monetary"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["recency_days", "frequency", "monetary"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed, maxIter=max_iter),
        ]
    )
    if features.limit(1).count() == 0:
        return features.select(
            "customer_id",
            F.col("recency_days").cast("long").alias("recency_days"),
            F.col("frequency").cast("long").alias("frequency"),
            "monetary",
            F.lit(None).cast("long").alias("segment"),
        )
    model = pipeline.fit(features)
    return model.transform(features).select(
        "customer_id",
        F.col("recency_days").cast("long").alias("recency_days"),
        F.col("frequency").cast("long").alias("frequency"),
        "monetary",
        F.col("segment").cast("long").alias("segment"),
    )


def forecast_next_week(daily: DataFrame, horizon: int = 7, origin: str = "2026-01-01", by: Sequence[str] = ()) -> DataFrame:
    """Per city, forecast daily revenue for the ``horizon`` days after the last order date.

    The forecast is the city's linear trend at the day plus the city's mean
    residual for that weekday (a trend-plus-weekly-seasonality model), never
    below zero. All steps are aggregations per city. With ``by``, each value of
    these columns is forecast by itself, from its own last order date on.
    """
    x = F.datediff("order_date", F.to_date(F.lit(origin))).cast("double")
    # Cities inside a struct are equal when both are NULL, so orders without a city get a forecast too.
    points = daily.select(F.struct(*by, "city").alias("series"), "order_date", x.alias("x"), F.col("daily_revenue").alias("y"))
    trend = linear_trend(points, "series", "x", "y")
    resid = (
        points.join(trend, "series", "left")
        .select(
            "series",
            F.dayofweek("order_date").alias("dow"),
            (F.col("y") - F.coalesce(F.col("intercept") + F.col("slope") * F.col("x"), F.col("y"))).alias("r"),
        )
        .groupBy("series", "dow")
        .agg(F.avg("r").alias("seasonal"))
    )
    means = points.groupBy("series").agg(F.avg("y").alias("_mean"), F.max("order_date").alias("_last"))
    # One row per series: small enough for one task.
    together = Window.partitionBy(*[F.col(f"series.{c}") for c in by] or [F.lit(0)])
    means = means.withColumn("_last", F.max("_last").over(together))
    days_ahead = F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon))
    grid = trend.join(means, "series").select("*", F.explode(days_ahead).alias("forecast_date"))
    fx = F.datediff("forecast_date", F.to_date(F.lit(origin))).cast("double")
    base = F.coalesce(F.col("intercept") + F.col("slope") * fx, F.col("_mean"))
    out = grid.withColumn("dow", F.dayofweek("forecast_date")).join(resid, ["series", "dow"], "left")
    # The last digits of a fit depend on the order of its sums; without them a forecast on a half cent always rounds alike.
    forecast = F.round(F.greatest(base + F.coalesce(F.col("seasonal"), F.lit(0.0)), F.lit(0.0)), 8)
    return out.select(
        *[f"series.{c}" for c in by],
        "series.city",
        "forecast_date",
        round2(forecast).alias("forecast_revenue"),
    )


# DuckDB SQL formulation of the daily revenue trend per city.
DAILY_REVENUE_TREND_SQL = (
    "WITH "
    + CURRENT_CTES_SQL
    + f""",
daily AS (SELECT city, order_date, {sql_sum_money('total_value')} AS y FROM cur
          WHERE order_date IS NOT NULL GROUP BY ALL),
pts AS (SELECT city, CAST(datediff('day', DATE '2026-01-01', order_date) AS DOUBLE) AS x, y FROM daily)
SELECT city, count(*) AS days,
       CASE WHEN count(DISTINCT x) >= 2 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(DISTINCT x) >= 2 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(DISTINCT x) >= 2 AND var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM pts GROUP BY city
"""
)
