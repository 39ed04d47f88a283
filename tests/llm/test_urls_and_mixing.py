"""URL rules and source mixing."""

import pytest

from tillflow.llm.mixing import mix_sources, repeat_to_mix
from tillflow.llm.queries import URL_RULES
from tillflow.llm.urls import judge_urls

RULES = [*URL_RULES, ("a.b.org", "/x", "block"), ("A.b.org", "/x/y/z", "allow")]

VERDICTS = {
    "https://www.example.net/en/1?q=/de/": ("www.example.net", "/en/1", "example.net/en/", "allow"),
    "http://example.net/en": ("example.net", "/en", "net/", "block"),
    "http://EXAMPLE.com/de/#x": ("example.com", "/de/", "example.com/de/", "block"),
    "http://myexample.com/de/": ("myexample.com", "/de/", None, "allow"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://x.a.b.org/xyz": ("x.a.b.org", "/xyz", "a.b.org/x", "block"),
    "http://a.b.org/x/y/z?": ("a.b.org", "/x/y/z", "a.b.org/x/y/z", "allow"),
    "x://y://net/": ("y:", "//net/", None, "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_url_verdicts(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = [(i, u, "h", "r") for i, u in enumerate(VERDICTS)] * 2
    rows = judge_urls(spark.createDataFrame(pages, "page_id long, url string, host string, rule string"), rules, "page_id", "url").collect()
    assert len(rows) == 2 * len(VERDICTS)
    for row in rows:
        assert tuple(row)[1:] == list(VERDICTS.values())[row.page_id]


def mix_table(spark, sources):
    rows = [(s, " ".join(["w"] * n)) for s, sizes in sources.items() for n in sizes]
    return spark.createDataFrame([(i, s, t, 9) for i, (s, t) in enumerate(rows)], "doc_id long, source string, text string, copies int")


@pytest.fixture(scope="module")
def sources():
    return {"a": [5 + k % 40 for k in range(3000)], "b": [7, 20, 300, 4, 5, 9, 0], None: [10] * 50, "c": [3] * 400, "d": [0]}


def test_mix_meets_targets(spark, sources):
    rows = mix_sources(mix_table(spark, sources), "doc_id", "text", "source").collect()
    assert len(rows) == sum(map(len, sources.values()))
    names = [s for s, sizes in sources.items() for _ in sizes]
    size = {s: sum(x) for s, x in sources.items()}
    # Small sources stop at three times their size; "a" (weight 1) takes all that is left.
    expected = {"b": 3 * size["b"], "c": 3 * size["c"], None: 3 * size[None], "d": 0.0}
    expected["a"] = sum(size.values()) - sum(expected.values())
    taken = dict.fromkeys(sources, 0)
    for row in rows:
        source = names[row.doc_id]
        assert row.source_size == size[source] and row.target == pytest.approx(expected[source])
        assert row.taken % max(row["size"], 1) == 0 and row.taken <= 3 * row["size"]
        taken[source] += row.taken
    for source, words in taken.items():
        assert abs(words - expected[source]) <= 5


def test_mix_is_repeatable_and_repeats_rows(spark, sources):
    table = mix_table(spark, sources)
    first = {r.doc_id: r for r in mix_sources(table, "doc_id", "text", "source").collect()}
    again = {r.doc_id: r for r in mix_sources(table.repartition(7), "doc_id", "text", "source").collect()}
    assert first == again
    mixed = repeat_to_mix(table, "doc_id", "text", "source")
    assert mixed.columns == table.columns
    words = {r.doc_id: r.n for r in mixed.selectExpr("doc_id", "size(filter(split(text, ' '), w -> w != '')) AS w").groupBy("doc_id").agg({"w": "sum"}).toDF("doc_id", "n").collect()}
    assert all(words.get(i, 0) == r.taken for i, r in first.items())


def test_documents_are_taken_as_often_as_their_chances_say(spark):
    sizes = [1] * 120 + [10] * 120 + [60] * 60
    table = mix_table(spark, {"a": [2050, 2050, 2050], "b": sizes}).cache()
    source_size, runs = sum(sizes), 12
    taken = {1: 0, 10: 0, 60: 0}
    for seed in range(runs):
        rows = mix_sources(table, "doc_id", "text", "source", seed).filter("source_size = %d" % source_size).collect()
        for row in rows:
            taken[row.size] += row.taken // row.size
    factor = rows[0].target / source_size
    chance, mean = factor % 1, source_size / len(sizes)
    grown = {n: n / (n + mean) for n in taken}
    mean_growth = sum(grown[n] * n for n in sizes) / source_size
    for n, times in taken.items():
        expected = factor // 1 + chance * (1 + (1 - chance) * (grown[n] - mean_growth) / 2)
        assert times / runs / sizes.count(n) == pytest.approx(expected, abs=0.06)
    assert taken[60] / 60 > taken[10] / 120 > taken[1] / 120
    assert sum(n * times for n, times in taken.items()) / runs == pytest.approx(rows[0].target, rel=0.01)


def test_empty_mix(spark):
    assert mix_sources(mix_table(spark, {}), "doc_id", "text", "source").count() == 0
