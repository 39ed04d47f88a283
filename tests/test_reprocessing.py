"""Only batches whose rows disappear need a statement of their own when silver is rebuilt."""

from tests.helpers import bag, pos_frame, ts
from tillflow.operators.cleaning import clean_transactions
from tillflow.operators.quality import Between
from tillflow.plans.silver import bronze_to_silver, gate_report, reprocess_batches


def test_held_back_batches_cost_no_statement(spark, scratch, monkeypatch):
    # Made-up batches: the odd ones are held back from the start, and batch 2 turns bad later.
    row = lambda b, quantity: (b, 1, "Lamp", "Bonn", 2.0, quantity, "2026-01-01", b, ts(2))
    before = pos_frame(spark, [row(b, -1 if b % 2 else 1) for b in range(1, 9)])
    after = pos_frame(spark, [row(b, -1 if b % 2 or b == 2 else 1) for b in range(1, 9)])
    rules = [Between("quantity_positive", "quantity", min_value=0, strict_min=True)]
    bronze_to_silver(spark, before, gate_report(before, rules, f"{scratch}/gate"), f"{scratch}/silver")
    statements, sql = [], type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda session, text, *values: statements.append(text) or sql(session, text, *values))
    rebuilt = reprocess_batches(spark, after, rules, f"{scratch}/silver/sales_clean", range(1, 9), "reprocessed_sales", f"{scratch}/work")
    assert bag(rebuilt.collect()) == bag(clean_transactions(after.where("batch_id IN (4, 6, 8)")).select(*rebuilt.columns).collect())
    assert len([s for s in statements if "PARTITION (batch_id = " in s]) == 1
