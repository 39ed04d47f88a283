import csv
import datetime
import io

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.helpers import bag, pos_frame
from tillflow.sources.csv import parse_export_lines, read_csv, scan_export_lines, schema_drift, split_fields, write_csv
from tillflow.sources.tables import POS_ORDERS_SCHEMA, read_table

UTC = datetime.timezone.utc


def test_round_trip_keeps_every_value(spark, scratch):
    # Made-up rows with values that CSV writers commonly lose.
    rows = [
        (1, 1, None, "", 1.5, 1, "2026-01-01", 1, datetime.datetime(2026, 1, 2, 3, 4, 5, 123456, tzinfo=UTC)),
        (2, None, "  spaced  ", 'say "hi", ok', float("nan"), None, "", 1, None),
        (3, 3, "Kühl Pad", "line\r\nbreak", 0.1 + 0.2, -1, "\r", 2, datetime.datetime(2026, 1, 2, tzinfo=UTC)),
        (3, 3, "Kühl Pad", "line\r\nbreak", 0.1 + 0.2, -1, "\r", 2, datetime.datetime(2026, 1, 2, tzinfo=UTC)),
        (None, 4, '""', "NA", -0.0, 2, None, 2, None),
    ]
    df = pos_frame(spark, rows)
    path = f"{scratch}/csv"
    write_csv(df.limit(1), path)
    write_csv(df, path)
    back = read_csv(spark, path, POS_ORDERS_SCHEMA).collect()
    assert bag(back) == bag(rows)
    by_id = {r.order_id: r for r in back}
    assert by_id[1].city == "" and by_id[1].product is None
    assert str(by_id[None].amount) == "-0.0"


def _brute_force(lines):
    """Parse export lines with Python's csv module, applying the same rules."""
    files = {}
    for f, n, line in lines:
        files.setdefault(f, {})[n] = line
    good, bad = {}, set()
    tokens = {"", "NA", "N/A", "NaN", "null", "None"}
    import re

    for f, by_no in files.items():
        head = by_no.get(1)
        header = None
        if head is not None:
            head = head[:-1] if head.endswith("\r") else head
            head = head[1:] if head.startswith("\ufeff") else head
            header = next(csv.reader(io.StringIO(head)))
        for n, line in by_no.items():
            if n == 1:
                continue
            text = line[:-1] if line.endswith("\r") else line
            if text == "":
                continue
            fields = next(csv.reader(io.StringIO(text))) if text else [""]
            if header is None or len(fields) != len(header):
                bad.add((f, n))
                continue
            values = {h: (None if v in tokens else v) for h, v in zip(header, fields)}
            ok = all(
                values.get(c) is None or re.fullmatch(r"[+-]?[0-9]+", values[c])
                for c in ("order_id", "customer_id", "quantity")
            ) and (values.get("amount") is None or re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", values["amount"]))
            if ok:
                good[(f, n)] = values
            else:
                bad.add((f, n))
    return good, bad


def test_export_lines_parse_like_python_csv(spark):
    lines = read_table(spark, data_dir("sf0.001"), "csv_drops")
    rows, malformed = parse_export_lines(lines)
    want_good, want_bad = _brute_force([tuple(r) for r in lines.collect()])
    got = {(r.file_name, r.line_no): r for r in rows.collect()}
    assert set(got) == set(want_good)
    assert {(r.file_name, r.line_no) for r in malformed.collect()} == want_bad
    for key, values in list(want_good.items())[:2000]:
        r = got[key]
        assert r.product == values.get("product") and r.city == values.get("city")
        assert r.order_date == values.get("order_date")
        assert (r.amount is None) == (values.get("amount") is None)


def test_schema_drift_flags(spark):
    # Made-up export files: one standard with CRLF and a BOM, one reordered.
    lines = [
        ("a.csv", 1, "\ufefforder_id,customer_id,product,city,amount,quantity,order_date\r"),
        ("a.csv", 2, "1,2,X,Y,1.0,1,2026-01-01\r"),
        ("a.csv", 3, "\r"),
        ("b.csv", 1, "quantity,amount,order_id,order_date,city,customer_id,product"),
        ("b.csv", 2, ""),
        ("b.csv", 3, "1,2.5,7,2026-01-01,Velmora,3,\"Cable, USB-C 2 m\""),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    got = {r.file_name: r for r in schema_drift(df).collect()}
    assert got["a.csv"].has_bom and got["a.csv"].crlf and got["a.csv"].standard_order
    assert (got["a.csv"].data_lines, got["a.csv"].blank_lines) == (1, 1)
    assert not got["b.csv"].standard_order and not got["b.csv"].has_bom
    rows, bad = parse_export_lines(df)
    parsed = {r.file_name: r for r in rows.collect()}
    assert parsed["b.csv"].product == "Cable, USB-C 2 m" and parsed["b.csv"].order_id == 7
    assert parsed["b.csv"].amount == 2.5 and parsed["b.csv"].customer_id == 3
    assert bad.count() == 0


def test_export_files_are_gated_whole(spark, scratch):
    from tillflow.operators.quality import batch_rules
    from tillflow.plans.export_files import gate_export_files

    header = "order_id,customer_id,product,city,amount,quantity,order_date"
    # Made-up export files: good.csv passes, bad_line.csv has a malformed line,
    # bad_rule.csv repeats an order id.
    lines = [
        ("good.csv", 1, header), ("good.csv", 2, "1,5,Glide Mouse,Velmora,10.5,1,2026-01-01"),
        ("bad_line.csv", 1, header), ("bad_line.csv", 2, "2,5,Glide Mouse,Velmora,abc,1,2026-01-01"),
        ("bad_line.csv", 3, "3,5,Glide Mouse,Velmora,1.0,1,2026-01-01"),
        ("bad_rule.csv", 1, header), ("bad_rule.csv", 2, "4,5,Glide Mouse,Velmora,1.0,1,2026-01-01"),
        ("bad_rule.csv", 3, "4,6,Glide Mouse,Velmora,2.0,1,2026-01-02"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    rules = batch_rules(
        spark.createDataFrame([("Velmora",)], "city_name string"),
        spark.createDataFrame([("Glide Mouse",)], "product_name string"),
    )
    got = {r.file_name: r for r in gate_export_files(df, rules, f"{scratch}/files").collect()}
    assert got["good.csv"].passed and got["good.csv"].data_rows == 1
    assert not got["bad_line.csv"].passed and got["bad_line.csv"].malformed_lines == 1
    assert got["bad_line.csv"].data_rows == 1 and got["bad_line.csv"].failed_rules == 0
    assert not got["bad_rule.csv"].passed and got["bad_rule.csv"].failed_rules == 1
    landed = spark.read.parquet(f"{scratch}/files/bronze").collect()
    assert [(r.file_name, r.order_id) for r in landed] == [("good.csv", 1)]


def test_types_are_inferred_over_all_files(spark, scratch):
    # Made-up exports: 'code' turns into text in the last file, and 'count' has blanks and tokens for missing values.
    files = {"a.csv": 'code,count,price\n1,2,3\n2,,"4.5"\n', "b.csv": "code,count,price\n3,NA,NaN\n4,-7,null\n", "c.csv": 'code,count,price\nx5,,""\n'}
    for name, text in files.items():
        with open(f"{scratch}/{name}", "w") as file:
            file.write(text)
        if name != "a.csv":
            continue
        assert dict(read_csv(spark, scratch).dtypes) == {"code": "bigint", "count": "bigint", "price": "double"}
    found = read_csv(spark, scratch)
    assert found.dtypes == [("code", "string"), ("count", "bigint"), ("price", "double")]
    assert bag(found.collect()) == bag([("1", 2, 3.0), ("2", None, 4.5), ("3", None, None), ("4", -7, None), ("x5", None, None)])


def test_scan_of_export_lines_without_a_schema(spark, scratch):
    lines = [
        ("a", 1, "id,name,amount"), ("a", 2, "1,Lamp,2"), ("a", 3, "2,NA,99999999999999999999"), ("a", 4, ""), ("a", 5, "1,2"), ("a", 6, '+3,"7",.5\r'),
        ("b", 1, "﻿amount,id"), ("b", 2, "None,4"), ("b", 3, "1.,4"), ("c", 2, "5"),
    ]
    rows, kinds = scan_export_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"), scratch)
    # Column, type, whole numbers, other decimal numbers, texts and missing values.
    assert bag(kinds.collect()) == bag([("id", "bigint", 5, 0, 0, 0), ("name", "string", 1, 0, 1, 3), ("amount", "double", 1, 3, 0, 1)])
    assert rows.dtypes == [("amount", "double"), ("id", "bigint"), ("name", "string")]
    assert bag(rows.collect()) == bag([(2.0, 1, "Lamp"), (1e20, 2, None), (0.5, 3, "7"), (None, 4, None), (1.0, 4, None)])
    assert bag(spark.read.parquet(f"{scratch}/quarantine").select("file_name", "line_no").collect()) == [("a", 5), ("c", 2)]
    empty, kinds = scan_export_lines(spark.createDataFrame([], "file_name string, line_no long, line string"), f"{scratch}/none")
    assert empty.count() == kinds.count() == 0


def test_quotes_inside_fields_guard_commas(spark):
    lines = ['ab"c,d"e,2', '"a ""b"", c",2', 'open" quote,2', '"a"b,', ",", 'x,"', "y" * 30_000 + ",2"]
    found = spark.createDataFrame([(line,) for line in lines], "line string").select(split_fields(F.col("line")).alias("f")).collect()
    assert [r.f for r in found] == [['ab"c,d"e', "2"], ['a "b", c', "2"], ['open" quote,2'], ['"a"b', ""], ["", ""], ["x", '"'], ["y" * 30_000, "2"]]


def test_texts_of_nul_characters_survive(spark, scratch):
    rows = [("\0",), ("\0\0",), ("",), (None,), ("a\0",)]
    write_csv(spark.createDataFrame([(r[0], 1) for r in rows], "t string, n int"), scratch)
    back = read_csv(spark, scratch, spark.createDataFrame([], "t string, n int").schema)
    assert bag(back.select("t").collect()) == bag(rows)


def test_written_files_are_bounded(spark, scratch, monkeypatch):
    """A file is read by one task, so a large table must not end in a few large files."""
    monkeypatch.setattr("tillflow.sources.csv.ROWS_PER_FILE", 10)
    write_csv(spark.range(95).coalesce(1), f"{scratch}/csv")
    back = read_csv(spark, f"{scratch}/csv")
    assert len(back.inputFiles()) == 10 and back.count() == 95
