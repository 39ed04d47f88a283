import random

from pyspark.sql import functions as F

from tests.helpers import bag, pos_frame, ts
from tillflow.operators.current import current_orders, latest_versions, merge_latest
from tillflow.operators.customers import customer_rfm, ntile_of
from tillflow.operators.dimensional import dense_keys
from tillflow.operators.robust import exact_median


def test_dense_keys_match_a_sort(spark, scratch):
    rng = random.Random(5)
    values = [rng.randrange(0, 5000) for _ in range(3000)] + [None]
    distinct = sorted(set(v for v in values if v is not None))
    df = spark.createDataFrame([(v,) for v in set(values)], "k long").repartition(7)
    got = {r.k: r.key for r in dense_keys(df, "k", "key", f"{scratch}/k").collect()}
    assert got[None] == 1
    assert [got[v] for v in distinct] == list(range(2, len(distinct) + 2))


def test_ntile_positions_match_sql_ntile(spark):
    for total in (1, 4, 5, 7, 23):
        rows = [(p, total) for p in range(1, total + 1)]
        df = spark.createDataFrame(rows, "p long, n long")
        got = [r[0] for r in df.orderBy("p").select(ntile_of(F.col("p"), F.col("n"))).collect()]
        q, r = divmod(total, 5)
        want = []
        for g in range(1, 6):
            want += [g] * (q + (1 if g <= r else 0))
        assert got == want, total


def test_exact_median_against_python(spark):
    rng = random.Random(9)
    rows = [("a", float(rng.randrange(1, 100))) for _ in range(501)] + [("b", float(v)) for v in (4, 1, 3, 2)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: r.median for r in exact_median(df.groupBy("g", "v").count(), "g", "v", "count").collect()}
    a = sorted(v for g, v in rows if g == "a")
    assert got["a"] == a[250]
    assert got["b"] == 2.5


# Made-up re-sent orders: order 1 is corrected in batch 2 and then sent with
# a zero quantity in batch 3, so it must drop out; order 2 is re-sent unchanged.
VERSIONS = [
    (1, 10, "Glide Mouse", "Velmora", 100.0, 1, "2026-01-01", 1, ts(2)),
    (2, 11, "Glide Mouse", "Velmora", 50.0, 2, "2026-1-3", 1, ts(2)),
    (1, 10, "Glide Mouse", "Velmora", 110.0, 1, "2026-01-01", 2, ts(3)),
    (2, 11, "Glide Mouse", "Velmora", 50.0, 2, "2026-1-3", 3, ts(4)),
    (1, 10, "Glide Mouse", "Velmora", 110.0, 0, "2026-01-01", 3, ts(4)),
    (3, 12, "Glide Mouse", "Ostrand", 20.0, 5, None, 2, ts(3)),
]


def test_latest_versions_and_merge_are_order_free(spark):
    rows = pos_frame(spark, VERSIONS)
    at_once = latest_versions(rows)
    state = latest_versions(rows.where("batch_id = 1"))
    for b in (2, 3):
        state = merge_latest(state, rows.where(F.col("batch_id") == b))
    assert bag(state.collect()) == bag(at_once.collect())
    cur = {r.order_id: r for r in current_orders(at_once).collect()}
    assert set(cur) == {2, 3}
    assert cur[2].versions == 2 and cur[2].batch_id == 3
    assert str(cur[2].order_date) == "2026-01-03"
    assert cur[3].order_date is None and cur[3].order_size == "bulk" and cur[3].total_value == 100.0


def test_rfm_scores(spark, scratch):
    rows = pos_frame(spark, VERSIONS)
    cur = current_orders(latest_versions(rows))
    got = {r.customer_id: r for r in customer_rfm(cur, f"{scratch}/rfm").collect()}
    # Only customer 11 has a dated current order; it is alone in every group.
    assert set(got) == {11}
    assert got[11].rfm == "111"
    assert got[11].recency_days == 178
