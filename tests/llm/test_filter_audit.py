"""Filter orders against applying the filters one after another."""

from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tillflow.llm.filter_audit import audit_filter_orders, audit_text_filters

SCHEMA = "doc_id long, text string, source string, quality string, id int, part int"


def fails(row, rows):
    """The filters that a text fails, judged by itself."""
    text = row[1] or ""
    for space in "\t\n\x0b\x0c\r":
        text = text.replace(space, " ")
    words = [w for w in text.split(" ") if w]
    text = row[1] or ""
    found = "A" if len(words) < 200 else ""
    found += "B" if 100 * len(set(words)) < 50 * len(words) else ""
    found += "C" if 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text) else ""
    found += "D" if any(c in "#$%&*|" for c in text) else ""
    earlier = row[0] is not None and any(r[0] is not None and r[0] < row[0] and (r[1] or "") == text for r in rows)
    return found + ("E" if earlier else "")


def by_hand(rows, labels):
    """Apply the filters in every order and count."""
    judged = [(r[2] or "", fails(r, rows), *labels.get(r[0], (0, 0))) for r in rows]
    found = {}
    for part in {j[0] for j in judged}:
        members = [j for j in judged if j[0] == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                out = [j for j in left if name in j[1]]
                left = [j for j in left if name not in j[1]]
                failing = [j for j in members if name in j[1]]
                shapley[name] += len(out)
                found[part, "".join(order), step] = [
                    len(left), len(out), len(failing) - len(out), sum(j[1] == name for j in members), sum(j[2] for j in out), sum(j[3] for j in out),
                ]
        for (p, order, step), numbers in found.items():
            if p == part:
                numbers.append(shapley[order[step - 1]])
    return {key: tuple(numbers) for key, numbers in found.items()}


def some_texts():
    long = " ".join(f"word{k}" for k in range(220))
    texts = [None, "", "", "few words", long, long, long + " 50%", "one two " * 150, "SHOUT " * 230, long.upper(), "a b\x1cc " * 201, "日本 #" * 9, long]
    sources = ["a", None, "", "b", "a", "b", "b", "a", "a", "b", "c", "c", "b"]
    rows = [(k, text, source, "q", 1, 2) for k, (text, source) in enumerate(zip(texts, sources))]
    return rows + [rows[4], (None, long, "a", "q", 1, 2), (4, "few words", "b", "q", 1, 2)]


def test_orders_equal_applying_the_filters(spark):
    rows = some_texts()
    labels = {4: (1, 0), 5: (1, 1), 3: (0, 1), 6: (1, 0)}
    table = spark.createDataFrame([(i, *flags) for i, flags in labels.items()] + [(99, 1, 1), (7, None, None), (4, 0, None)], "doc_id long, quality int, toxic int")
    result = audit_text_filters(spark.createDataFrame(rows, SCHEMA), table, "doc_id", "text", "source")
    assert result.columns == "part filter_order step kept removed redundant unique_fails good_lost toxic_lost shapley".split()
    found = {tuple(r)[:3]: tuple(r)[3:] for r in result.collect()}
    assert result.count() == len(found) == 600 * 4
    assert found == by_hand(rows, labels)


def test_other_numbers_of_filters(spark):
    rows = spark.createDataFrame([("s", True, None), ("s", True, True), ("s", None, False)], "source string, a boolean, b boolean")
    both = {"x": F.col("a"), "y": F.col("b")}
    found = sorted(tuple(r) for r in audit_filter_orders(rows, "source", both, {}).collect())
    # Order, step, kept, removed, redundant, failing this filter only, removed over all orders.
    assert found == [("s", "xy", 1, 1, 2, 0, 1, 3), ("s", "xy", 2, 1, 0, 1, 0, 1), ("s", "yx", 1, 2, 1, 0, 0, 1), ("s", "yx", 2, 1, 1, 1, 1, 3)]
    with pytest.raises(ValueError):
        audit_filter_orders(rows, "source", {}, {})


def test_empty_tables(spark):
    documents = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_text_filters(documents, labels, "doc_id", "text", "source").count() == 0
    one = audit_text_filters(spark.createDataFrame(some_texts()[:1], SCHEMA), labels, "doc_id", "text", "source")
    assert one.where("removed > 0").count() == 120
