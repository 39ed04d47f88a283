"""How much a task reads, sorts and shuffles."""

from tests.helpers import bag, pos_frame, ts
from tillflow.operators.current import latest_versions
from tillflow.plans import dated_fact
from tillflow.session import SORTED_BYTES, small_scans
from tillflow.sources import bronze

SCAN = "spark.sql.files.maxPartitionBytes"


def _orders(spark, n):
    return pos_frame(spark, [(k, 1, "a", "X", 1.0, 1, "2026-01-01", k // 10, ts(2)) for k in range(n)])


def test_small_scans_never_enlarge_a_setting_and_restore_it(spark):
    before = spark.conf.get(SCAN)
    try:
        for chosen, held in (("128MB", SORTED_BYTES), ("1m", 2**20), ("4096", 4096)):
            spark.conf.set(SCAN, chosen)
            with small_scans(spark):
                assert int(spark.conf.get(SCAN)) == held
            assert spark.conf.get(SCAN) == chosen
    finally:
        spark.conf.set(SCAN, before)


def test_landing_sorts_small_pieces(spark, scratch, monkeypatch):
    seen, write = [], bronze.write_batches
    monkeypatch.setattr(bronze, "write_batches", lambda *a, **k: seen.append(int(spark.conf.get(SCAN))) or write(*a, **k))
    bronze.land_bronze(spark, _orders(spark, 20), f"{scratch}/store", f"{scratch}/work")
    assert seen == [SORTED_BYTES]


def test_latest_versions_sort_their_rows_once(spark):
    plan = latest_versions(_orders(spark, 20))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "partial_max_by" in plan[: plan.index("Exchange")]


def test_only_files_at_a_seam_are_shuffled(spark, scratch, monkeypatch):
    fact = spark.range(1000).selectExpr("id AS order_id", "id DIV 10 AS date_id")
    dates = spark.range(100).selectExpr("id AS date_id", "date_add(DATE'2026-01-01', CAST(id AS INT)) AS order_date")
    shuffled, repartition = [], type(fact).repartition
    monkeypatch.setattr(type(fact), "repartition", lambda frame, *by: shuffled.append(frame.count()) or repartition(frame, *by))
    files = dated_fact.store_by_date(fact, dates, scratch, rows_per_file=20)
    assert sum(shuffled) <= 200
    assert sorted((r.file_no, r.row_count) for r in files.collect()) == [(k, 20) for k in range(1, 51)]
    stored = dated_fact.read_all(spark, scratch, fact)
    assert len(stored.inputFiles()) == 50 and bag(stored.drop("file_no").collect()) == bag(fact.collect())
