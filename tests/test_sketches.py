import random
from collections import Counter
from statistics import median

import pytest

from tillflow.operators.reports import basket_pairs
from tillflow.operators.robust import price_outliers
from tillflow.operators.sketches import approx_distinct, approx_quantiles, bernoulli_sample, heavy_hitters


@pytest.mark.parametrize("threshold", [0.01, 0.0004])
def test_heavy_hitters_bounds(spark, scratch, threshold):
    rng = random.Random(3)
    # One key holds about a third of the rows, a few hold 1-3%, the rest are rare.
    keys = [1] * 3000 + [2] * 300 + [3] * 150 + [4] * 60 + [rng.randrange(100, 5000) for _ in range(5500)]
    rng.shuffle(keys)
    n = len(keys)
    df = spark.createDataFrame([(k,) for k in keys] + [(None,)] * 50, "customer_id long").repartition(6)
    got = {r.customer_id: r for r in heavy_hitters(df, "customer_id", f"{scratch}/hh", threshold).collect()}
    exact = Counter(keys)
    for k, c in exact.items():
        if c >= threshold * n:
            assert k in got
        if c < threshold / 2 * n:
            assert k not in got
    for k, r in got.items():
        assert abs(r.orders_estimate - exact[k]) <= 0.001 * n
        assert abs(r.share_estimate - r.orders_estimate / n) < 1e-12


def test_price_outliers_against_brute_force(spark, scratch):
    rng = random.Random(4)
    rows = [(k, "A", rng.randrange(900, 1100) / 100) for k in range(400)]  # even count
    rows += [(k, "B", rng.choice([5.0, 5.5, 6.0, 6.5])) for k in range(400, 701)]  # odd count, many ties
    rows += [(k, "C", 3.0) for k in range(701, 720)] + [(720, "C", 90.0)]  # MAD 0: never reported
    rows += [(721, "A", 99.0), (722, "A", 0.01), (723, "B", 50.0), (724, None, 1000.0)]
    df = spark.createDataFrame(rows, "order_id long, product string, amount double").repartition(5)
    got = {tuple(r) for r in price_outliers(df, f"{scratch}/outliers").collect()}
    want = set()
    for product in "ABC":
        prices = [(k, a) for k, p, a in rows if p == product]
        middle = median(a for _, a in prices)
        mad = median(abs(a - middle) for _, a in prices)
        for k, a in prices:
            if mad and abs((a - middle) / (1.4826 * mad)) > 5:
                want.add((k, product, a, middle, mad, (a - middle) / (1.4826 * mad)))
    assert {r[0] for r in want} == {721, 722, 723}
    assert got == want


def test_approx_distinct_is_exact_for_small_groups(spark):
    rows = [("a", i % 37) for i in range(500)] + [("b", None), ("b", 1)] + [("c", i) for i in range(20000)]
    df = spark.createDataFrame(rows, "city string, customer_id long")
    got = {r.city: r for r in approx_distinct(df, "city", "customer_id").collect()}
    assert got["a"].customers_estimate == 37 and got["a"].orders == 500
    assert got["b"].customers_estimate == 1
    assert abs(got["c"].customers_estimate - 20000) <= 2000


def test_approx_quantiles_rank_error(spark):
    values = list(range(1, 1001))
    df = spark.createDataFrame([("p", float(v)) for v in values], "product string, amount double")
    r = approx_quantiles(df, "product", "amount").collect()[0]
    assert r.orders == 1000
    assert 490 <= r.p50 <= 510 and 890 <= r.p90 <= 910 and 980 <= r.p99 <= 1000
    assert r.p50 <= r.p90 <= r.p99


def test_sample_is_seeded_and_partition_free(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "order_id")
    a = {r.order_id for r in bernoulli_sample(df.repartition(3), "order_id", 0.05, seed=1).collect()}
    b = {r.order_id for r in bernoulli_sample(df.repartition(11), "order_id", 0.05, seed=1).collect()}
    c = {r.order_id for r in bernoulli_sample(df, "order_id", 0.05, seed=2).collect()}
    assert a == b and a != c
    assert abs(len(a) - 1000) <= 4 * (20000 * 0.05 * 0.95) ** 0.5


def test_basket_pairs_against_brute_force(spark):
    import datetime

    d1, d2 = datetime.date(2026, 1, 1), datetime.date(2026, 1, 2)
    rows = [
        (1, d1, "A"), (1, d1, "B"), (1, d1, "B"), (1, d2, "A"), (1, d2, "C"),
        (2, d1, "A"), (2, d1, "B"), (2, d1, "C"), (3, d1, "B"), (3, d1, "C"),
        (1000, d1, "A"), (1000, d1, "B"), (4, None, "A"), (4, d1, None),
    ]
    df = spark.createDataFrame(rows, "customer_id long, order_date date, product string")
    got = {(r.product_a, r.product_b): r for r in basket_pairs(df, min_baskets=1).collect()}
    baskets = {}
    for c, d, p in rows:
        if c != 1000 and d is not None and p is not None:
            baskets.setdefault((c, d), set()).add(p)
    total = len(baskets)
    for (a, b), r in got.items():
        both = sum(1 for s in baskets.values() if a in s and b in s)
        has_a = sum(1 for s in baskets.values() if a in s)
        has_b = sum(1 for s in baskets.values() if b in s)
        assert r.baskets == both
        assert abs(r.support - both / total) < 1e-12
        assert abs(r.lift - (both / has_a) / (has_b / total)) < 1e-12
    assert set(got) == {("A", "B"), ("A", "C"), ("B", "C")}
