import datetime

from pyspark.sql import functions as F

from tillflow.functions.dates import parse_date_text, utc_day, week_start
from tillflow.functions.draws import draw_integer, draw_unit
from tillflow.functions.money import cents, line_total, mean_money, positive, sum_money
from tillflow.functions.text import match_key, upper_name
from tillflow.operators.cleaning import order_size


def test_date_text_rule(spark):
    cases = {
        "2026-3-9": datetime.date(2026, 3, 9),
        "2026-03-09": datetime.date(2026, 3, 9),
        "2026-02-30": None,
        " 2026-03-09": None,
        "2026-03-09 ": None,
        "2026-03-09T10:00": None,
        "2026/03/09": None,
        "09-03-2026": None,
        "20260309": None,
        "N/A": None,
        "": None,
        "2026-003-09": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r.t: r.d for r in df.select("t", parse_date_text("t").alias("d")).collect()}
    for text, want in cases.items():
        assert got[text] == want, text
    assert got[None] is None


def test_money_rounding_and_sums(spark):
    df = spark.createDataFrame(
        [(1.005, 1), (61.68, 1), (61.69, 1), (0.1, 3), (float("nan"), 1), (None, 2), (-1.0, 1)],
        "amount double, quantity long",
    )
    totals = [r[0] for r in df.select(line_total("amount", "quantity")).collect()]
    assert totals[0] == 1.01
    assert totals[3] == 0.3
    kept = df.where(positive("amount") & positive("quantity"))
    assert kept.count() == 4
    two = df.where(F.col("amount").isin(61.68, 61.69))
    # The exact mean 61.685 is a half cent: it rounds up.
    assert two.agg(mean_money("amount")).collect()[0][0] == 61.69
    assert two.agg(sum_money("amount")).collect()[0][0] == 123.37
    assert df.select(cents(F.lit(2064.84))).collect()[0][0] == 206484


def test_order_size_and_upper(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (60,), (None,)], "q long")
    sizes = [r[0] for r in df.select(order_size("q")).collect()]
    assert sizes == ["single", "medium", "medium", "bulk", "bulk", "single"]
    names = spark.createDataFrame([("straße",), ("Île Verdane",), ("  port aurel ",)], "c string")
    assert [r[0] for r in names.select(upper_name("c")).collect()] == ["STRASSE", "ÎLE VERDANE", "  PORT AUREL "]


def test_match_key_normalizes(spark):
    decomposed = "I\u0302le Verdane"
    df = spark.createDataFrame([(decomposed,), ("  VELMORA ",), (None,)], "c string")
    keys = [r[0] for r in df.select(match_key("c")).collect()]
    assert keys == ["île verdane", "velmora", None]


def test_week_start_and_utc_day(spark):
    df = spark.createDataFrame([(datetime.date(2026, 1, 7),)], "d date")
    assert df.select(week_start("d")).collect()[0][0] == datetime.date(2026, 1, 5)
    t = spark.createDataFrame([(datetime.datetime(2026, 1, 5, 23, 30, tzinfo=datetime.timezone.utc),)], "t timestamp")
    assert t.select(utc_day("t")).collect()[0][0] == datetime.date(2026, 1, 5)


def test_draws_ignore_partitioning(spark):
    def draws(parts):
        ids = spark.range(0, 2000, numPartitions=parts)
        return ids.select("id", draw_integer(7, "x", F.col("id"), 1, 5).alias("v"), draw_unit(7, "u", F.col("id")).alias("u"))

    a = sorted(draws(1).collect())
    b = sorted(draws(13).collect())
    assert a == b
    values = {r.v for r in a}
    assert values == {1, 2, 3, 4, 5}
    assert all(0 <= r.u < 1 for r in a)
