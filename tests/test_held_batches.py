"""Repair of held-back batches, with rows worked out by hand."""

from pyspark.sql import functions as F

from tests.helpers import bag, pos_frame, ts
from tillflow.functions.dates import parse_date_text
from tillflow.operators.quality import batch_rules, quality_gate
from tillflow.plans.held_batches import read_released, repair_held_batches

NAN = float("nan")

# Made-up rows. Batch 1 passes; batch 2 has misspelled names, copies and bad rows; batch 3 has no sound row.
LANDED = [
    (1, 7, "Lamp", "Bonn", 2.0, 1, "2026-01-01", 1, ts(1)),
    (1, 7, "Lamp", " bonn", 2.0, 2, "2026-01-01", 2, ts(2)),
    (1, 7, "LAMP ", "Bonn", 2.0, 2, "2026-01-01", 2, ts(2)),  # the same row once both are repaired
    (2, None, "Lamp", None, 1.005, 1, None, 2, ts(2)),
    (3, 7, "Lamp", "Atlantis", 1.0, 1, None, 2, ts(2)),
    (4, 7, "Lamp", "Ulm", 1.0, 1, None, 2, ts(2)),
    (4, 7, "Lamp", "Ulm", 1.5, 1, None, 2, ts(2)),  # one id for two different rows: both are unsound
    (5, 7, "Lamp", "Ulm", 1.0, 1, "soon", 2, ts(2)),
    (6, 7, "Lamp", "Ulm", 1.0, None, None, 2, ts(2)),  # breaks no rule, but cleaning drops it
    (7, 7, "Lamp", "Ulm", NAN, 1, None, 3, ts(3)),
    (7, 7, "Lamp", "Ulm", NAN, 1, None, 3, ts(3)),
]


def test_sound_rows_of_held_batches_are_released(spark, scratch):
    cities, products = spark.createDataFrame([("Bonn",), ("Ulm",)], "city_name string"), spark.createDataFrame([("Lamp",)], "product_name string")
    rows, rules = pos_frame(spark, LANDED), batch_rules(cities, products)
    gate = quality_gate(rows, rules)
    extra = {"order_date_invalid": F.col("order_date").isNotNull() & parse_date_text("order_date").isNull()}
    for _ in range(2):  # a second run changes nothing
        report = repair_held_batches(spark, rows, gate, rules, cities, products, scratch, extra)
        assert report.columns == ["batch_id", "landed_rows", "copies", "quarantined_rows", "released_rows", "revenue"]
        assert bag(report.collect()) == bag([(2, 8, 1, 4, 3, 5.01), (3, 2, 1, 1, 0, 0.0)])
        assert bag(read_released(spark, scratch).select("order_id", "city", "product").collect()) == bag([(1, "BONN", "Lamp"), (2, None, "Lamp")])
        reasons = spark.read.parquet(f"{scratch}/quarantined").select("order_id", "reasons").collect()
        twice = (4, ["order_id_unique"])
        assert bag(reasons) == bag([(3, ["city_in_list"]), twice, twice, (5, ["order_date_invalid"]), (7, ["amount_not_null"])])


def test_nothing_held_back(spark, scratch):
    cities, products = spark.createDataFrame([("Bonn",)], "city_name string"), spark.createDataFrame([("Lamp",)], "product_name string")
    for rows in (pos_frame(spark, LANDED[:1]), pos_frame(spark, [])):
        rules = batch_rules(cities, products)
        assert repair_held_batches(spark, rows, quality_gate(rows, rules), rules, cities, products, scratch).count() == 0
