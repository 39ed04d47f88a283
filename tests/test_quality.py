from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.helpers import pos_frame, ts
from tillflow.functions.dates import parse_date_text
from tillflow.operators.quality import (
    batch_rules,
    null_counts,
    quality_gate,
    quality_report,
    quarantine,
    repeated_value_counts,
)

CITIES = ["Velmora", "Île Verdane"]
PRODUCTS = ["Glide Mouse", "Cable, USB-C 2 m"]

# Made-up landed rows: batch 1 is clean, batch 2 breaks several rules,
# batch 3 holds only a NULL-id row and a NaN amount.
ROWS = [
    (1, 10, "Glide Mouse", "Velmora", 100.5, 1, "2026-01-01", 1, ts(2)),
    (2, 11, "Cable, USB-C 2 m", "Île Verdane", 30.0, 2, "2026-1-2", 1, ts(2)),
    (3, 12, "Glide Mouse", None, 90.0, None, None, 1, ts(2)),
    (5, 13, "Glide Mouse", "velmora", 100.0, 1, "2026-01-03", 2, ts(4)),
    (5, 13, "Glide Mouse", "velmora", 100.0, 1, "2026-01-03", 2, ts(4)),
    (6, 14, "glide mouse", "Velmora ", 0.0, 0, "2026/01/03", 2, ts(4)),
    (7, 15, "Glide Mouse", "Velmora", -5.0, -1, "2026-02-30", 2, ts(4)),
    (None, 16, "Glide Mouse", "Velmora", None, 1, "2026-01-03", 2, ts(4)),
    (None, 17, None, None, float("nan"), 2, "2026-01-05", 3, ts(6)),
]


def lists(spark):
    city = spark.createDataFrame([(c,) for c in CITIES], "city_name string")
    product = spark.createDataFrame([(p,) for p in PRODUCTS], "product_name string")
    return city, product


def brute_force_flags(rows):
    """Per row, the set of rules it fails, computed in plain Python."""
    counts = Counter((r[7], r[0]) for r in rows if r[0] is not None)
    out = []
    for r in rows:
        oid, _, product, city, amount, qty, _, batch, _ = r
        missing_amount = amount is None or amount != amount
        fails = set()
        if oid is None:
            fails.add("order_id_not_null")
        if oid is not None and counts[(batch, oid)] > 1:
            fails.add("order_id_unique")
        if missing_amount:
            fails.add("amount_not_null")
        if not missing_amount and amount <= 0:
            fails.add("amount_positive")
        if qty is not None and qty <= 0:
            fails.add("quantity_positive")
        if city is not None and city not in CITIES:
            fails.add("city_in_list")
        if product is not None and product not in PRODUCTS:
            fails.add("product_in_list")
        out.append(fails)
    return out


def test_report_and_gate_match_brute_force(spark):
    df = pos_frame(spark, ROWS)
    rules = batch_rules(*lists(spark))
    flags = brute_force_flags(ROWS)
    want_report = defaultdict(int)
    want_failed_rows = Counter()
    want_rows = Counter()
    for r, f in zip(ROWS, flags):
        want_rows[r[7]] += 1
        want_failed_rows[r[7]] += bool(f)
        for name in f:
            want_report[(r[7], name)] += 1
    report = quality_report(df, rules).collect()
    assert len(report) == 3 * 7
    for row in report:
        assert row.failed_count == want_report[(row.batch_id, row.rule)], (row.batch_id, row.rule)
        assert row.row_count == want_rows[row.batch_id]
        assert row.passed == (row.failed_count == 0)
    gate = {r.batch_id: r for r in quality_gate(df, rules).collect()}
    assert gate[1].passed and gate[1].failed_rules == 0
    assert not gate[2].passed
    assert gate[2].failed_rows == want_failed_rows[2]
    assert gate[3].failed_rules == 2
    assert gate[2].failed_rules == len({n for (b, n) in want_report if b == 2})


def test_quarantine_lists_every_reason(spark):
    df = pos_frame(spark, ROWS)
    rules = batch_rules(*lists(spark))
    bad_date = F.col("order_date").isNotNull() & parse_date_text("order_date").isNull()
    out = quarantine(df, rules, extra={"order_date_invalid": bad_date}).collect()
    flags = brute_force_flags(ROWS)
    want = []
    for r, f in zip(ROWS, flags):
        if r[6] in ("2026/01/03", "2026-02-30"):
            f = f | {"order_date_invalid"}
        if f:
            want.append((r[0], r[7], tuple(sorted(f))))
    got = [(r.order_id, r.batch_id, tuple(r.reasons)) for r in out]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    # Repeated rows are each listed.
    assert sum(1 for g in got if g[0] == 5) == 2


def test_null_counts_treat_nan_as_missing(spark):
    df = pos_frame(spark, ROWS)
    got = {r.column_name: r for r in null_counts(df).collect()}
    assert got["amount"].null_count == 2
    assert got["order_id"].null_count == 2
    assert got["batch_id"].passed
    assert got["city"].row_count == len(ROWS)


def test_repeated_values_per_scope(spark):
    rows = [(3, 1), (3, 1), (4, 1), (4, 2), (None, 2), (None, 2)]
    df = spark.createDataFrame(rows, "order_id long, batch_id long")
    per_batch = {r.batch_id: r for r in repeated_value_counts(df, "order_id", ["batch_id"]).collect()}
    assert (per_batch[1].repeated_values, per_batch[1].repeated_rows) == (1, 2)
    assert (per_batch[2].repeated_values, per_batch[2].repeated_rows) == (0, 0)
    whole = repeated_value_counts(df, "order_id", []).collect()[0]
    assert (whole.repeated_values, whole.repeated_rows) == (2, 4)


def test_enforce_rejects_a_failing_table_whole(spark):
    import pytest

    from tillflow.operators.quality import GateFailed, enforce

    rules = batch_rules(*lists(spark))
    clean = pos_frame(spark, ROWS[:2])
    assert enforce(clean, rules) is clean
    with pytest.raises(GateFailed, match="order_id_unique"):
        enforce(pos_frame(spark, ROWS), rules)
