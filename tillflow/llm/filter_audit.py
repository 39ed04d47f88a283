"""What each of several filters removes, for every order in which they can be applied.

Orders are numbered as they stand in a sorted list. All orders that begin alike
are neighbours in it, and whether a row has been removed after some steps
depends on that beginning alone. So a row's fate is told by a few intervals of
order numbers, and rows that fail the same filters share them: their number is
added where an interval starts and taken off where it ends, and running sums
then give the totals for every order.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial
from typing import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.session import materialize, new_run_folder

MOST_FILTERS = 7  # 5,040 orders


def removal_intervals(filters: int) -> Iterator[tuple[int, int, int, int]]:
    """For each set of failed filters the intervals of orders in which a step removes the row.

    Yields the bits of the set, the step (from 0), the first order of the
    interval and the first after it.
    """
    for step in range(filters):
        for place, begun in enumerate(permutations(range(filters), step + 1)):
            alike = factorial(filters - step - 1)
            *passed, failed = begun
            free = [f for f in range(filters) if f not in begun]
            for bits in range(1 << len(free)):
                failures = 1 << failed | sum(1 << f for k, f in enumerate(free) if bits >> k & 1)
                yield failures, step, place * alike, (place + 1) * alike


def audit_filter_orders(rows: DataFrame, part: str, filters: Mapping[str, Column], marks: Mapping[str, Column]) -> DataFrame:
    """Report every step of every order of ``filters``, separately for each value of ``part``.

    ``filters`` names each filter with one character and says which rows fail it;
    ``marks`` are conditions whose rows are counted when removed. NULL counts as
    false in both, and a NULL part is taken as the empty string. One row per part,
    ``filter_order`` and ``step``, zeros included: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing its filter, but removed earlier),
    ``unique_fails`` (failing its filter only), for each mark ``<mark>_lost``
    (removed here) and ``shapley`` (what the step's filter removes, summed over
    all orders). Repeated rows count each time. An empty table has no parts.
    """
    names = sorted(filters)
    if not 0 < len(names) <= MOST_FILTERS or any(len(name) != 1 for name in names):
        raise ValueError(f"name 1 to {MOST_FILTERS} filters with one character each")
    orders = ["".join(order) for order in permutations(names)]
    intervals = np.array(list(removal_intervals(len(names))))
    step_filters = np.array(list(permutations(range(len(names))))).T  # the filter of each step and order
    lost = [f"{mark}_lost" for mark in marks]

    def holds(condition: Column) -> Column:
        return F.coalesce(condition.cast("int"), F.lit(0))

    def steps_of(counts: pd.DataFrame) -> pd.DataFrame:
        """All steps of one part, from its counts for each set of failed filters: at most 128 rows."""
        by_failures = np.zeros((1 + len(lost), 1 << len(names)), np.int64)
        by_failures[:, counts["failures"]] = counts[["rows", *lost]].to_numpy().T
        failures, step, start, end = intervals.T
        changes = np.zeros((1 + len(lost), len(names), len(orders) + 1), np.int64)
        for amounts, counted in zip(changes, by_failures):
            np.add.at(amounts, (step, start), counted[failures])
            np.subtract.at(amounts, (step, end), counted[failures])
        removed, *marked = changes.cumsum(axis=2)[:, :, :-1]
        failing = np.array([by_failures[0, [s for s in range(1 << len(names)) if s >> f & 1]].sum() for f in range(len(names))])
        alone = by_failures[0, 1 << np.arange(len(names))]
        over_all_orders = np.zeros(len(names), np.int64)
        np.add.at(over_all_orders, step_filters, removed)
        return pd.DataFrame(
            {
                "part": counts["part"].iloc[0],
                "filter_order": np.tile(orders, len(names)),
                "step": np.repeat(np.arange(1, len(names) + 1, dtype=np.int32), len(orders)),
                "kept": (by_failures[0].sum() - removed.cumsum(axis=0)).ravel(),
                "removed": removed.ravel(),
                "redundant": (failing[step_filters] - removed).ravel(),
                "unique_fails": alone[step_filters].ravel(),
                **{name: amounts.ravel() for name, amounts in zip(lost, marked)},
                "shapley": over_all_orders[step_filters].ravel(),
            }
        )

    counts = (
        rows.select(
            F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
            sum((holds(filters[name]) * (1 << k) for k, name in enumerate(names)), F.lit(0)).alias("failures"),
            *[holds(condition).alias(name) for name, condition in zip(lost, marks.values())],
        )
        .groupBy("part", "failures")
        .agg(F.count(F.lit(1)).alias("rows"), *[F.sum(name).alias(name) for name in lost])
    )
    numbers = ["kept", "removed", "redundant", "unique_fails", *lost, "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"`{name}` long" for name in numbers)
    return counts.groupBy("part").applyInPandas(steps_of, schema)


# A word is a run of anything but spaces, tabs and line ends.
WORD = r"[^\x20\x09-\x0D]+"


def audit_text_filters(documents: DataFrame, labels: DataFrame, id_column: str, text_column: str, part: str) -> DataFrame:
    """Audit five common filters over whole texts, separately for each value of ``part``.

    A text fails A with under 200 words, B if fewer than half of its words are
    distinct, C if more than 2% of its characters are capitals A-Z, D if it holds
    one of ``#$%&*|``, and E if a row with a smaller id anywhere in the table has
    the same text. NULL is taken as an empty text; a row without an id passes E.
    ``labels`` (with the same id column, ``quality`` and ``toxic``) says which
    removed rows were good or toxic; rows without a label are neither. Returns
    the columns of :func:`audit_filter_orders`.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    texts = documents.select(F.col(id_column).alias("id"), F.col(part).alias("part"), text.alias("text")).withColumn("words", words)
    judged = materialize(
        texts.select(
            "id",
            "part",
            F.unhex(F.sha2("text", 256)).alias("digest"),
            (F.size("words") < 200).alias("few_words"),
            (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("repetitive"),
            (100 * F.regexp_count("text", F.lit("[A-Z]")) > 2 * F.char_length("text")).alias("capitals"),
            F.col("text").rlike("[#$%&*|]").alias("marks"),
        ),
        new_run_folder(spark, "filter-audit"),
    )
    # Joined by id and digest, not by digest alone, so that the copies of one text are spread over all tasks.
    firsts = judged.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    labelled = labels.groupBy(F.col(id_column).alias("id")).agg(*[F.max(F.col(c) == 1).alias(c) for c in ("quality", "toxic")])
    rows = judged.join(firsts, ["id", "digest"], "left").join(labelled, "id", "left")
    failures = {
        "A": F.col("few_words"),
        "B": F.col("repetitive"),
        "C": F.col("capitals"),
        "D": F.col("marks"),
        "E": F.col("id").isNotNull() & F.col("first").isNull(),
    }
    return audit_filter_orders(rows, "part", failures, {"good": F.col("quality"), "toxic": F.col("toxic")})
