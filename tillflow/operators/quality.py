"""Declarative data-quality rules, the per-batch gate and the row quarantine.

A rule names a column and yields a failing-row predicate. All row rules of a
suite are evaluated in one scan; the uniqueness rule needs a count per
(batch, key), which is computed as a partial aggregation, so a hot key (for
example a NULL id holding a third of a batch) is combined map-side before the
shuffle instead of being sent to one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions.dates import sql_parse_date_text
from tillflow.operators.joins import bounded

# Largest accepted-value list that is inlined into the plan as a literal set.
# Longer lists are matched with a join instead.
MAX_INLINE_VALUES = 50_000


@dataclass(frozen=True)
class Rule:
    name: str
    column: str

    def failing(self, df: DataFrame) -> Column:
        raise NotImplementedError


def _is_floating(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType))


@dataclass(frozen=True)
class NotNull(Rule):
    """Fails on a missing value; NaN counts as missing in floating columns."""

    def failing(self, df: DataFrame) -> Column:
        c = F.col(self.column)
        return (c.isNull() | F.isnan(c)) if _is_floating(df, self.column) else c.isNull()


@dataclass(frozen=True)
class Between(Rule):
    """Fails on a present value below ``min_value`` (or at it, when strict).

    Missing values (NULL, NaN) are left to :class:`NotNull`.
    """

    min_value: float | None = None
    strict_min: bool = False
    max_value: float | None = None
    strict_max: bool = False

    def failing(self, df: DataFrame) -> Column:
        c = F.col(self.column)
        present = c.isNotNull()
        if _is_floating(df, self.column):
            present = present & ~F.isnan(c)
        bad = F.lit(False)
        if self.min_value is not None:
            bad = bad | ((c <= self.min_value) if self.strict_min else (c < self.min_value))
        if self.max_value is not None:
            bad = bad | ((c >= self.max_value) if self.strict_max else (c > self.max_value))
        return present & bad


@dataclass(frozen=True)
class InSet(Rule):
    """Fails on a non-NULL value that is not exactly one of the accepted values.

    The comparison is code point for code point: case, spaces and Unicode
    composition all count.
    """

    values: tuple | None = None
    lookup: DataFrame | None = None
    lookup_column: str | None = None

    def failing(self, df: DataFrame) -> Column:
        if self.values is None:
            raise ValueError("InSet with a lookup table is resolved by flag_rows")
        c = F.col(self.column)
        return c.isNotNull() & ~c.isin(list(self.values))


@dataclass(frozen=True)
class Unique(Rule):
    """Fails every row of a non-NULL value held by more than one row of its batch."""


def in_list(name: str, column: str, list_df: DataFrame, list_column: str) -> InSet:
    """An :class:`InSet` rule over the values of a lookup table's column.

    The list is inlined as a literal set when its size is within
    ``MAX_INLINE_VALUES`` (checked here); otherwise it is kept as a table and
    matched with a join.
    """
    values = list_df.select(list_column).where(F.col(list_column).isNotNull()).distinct()
    head = values.limit(MAX_INLINE_VALUES + 1).collect()
    if len(head) <= MAX_INLINE_VALUES:
        return InSet(name, column, values=tuple(sorted(r[0] for r in head)))
    return InSet(name, column, lookup=values, lookup_column=list_column)


def batch_rules(city_list: DataFrame, product_list: DataFrame) -> list[Rule]:
    """The seven batch rules every landed batch must pass."""
    return [
        NotNull("order_id_not_null", "order_id"),
        Unique("order_id_unique", "order_id"),
        NotNull("amount_not_null", "amount"),
        Between("amount_positive", "amount", min_value=0, strict_min=True),
        Between("quantity_positive", "quantity", min_value=0, strict_min=True),
        in_list("city_in_list", "city", city_list, "city_name"),
        in_list("product_in_list", "product", product_list, "product_name"),
    ]


def _flag(rule: Rule) -> str:
    return f"_fail__{rule.name}"


def flag_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add one boolean failing-flag column per row rule (uniqueness excluded)."""
    out = df
    for rule in rules:
        if isinstance(rule, Unique):
            continue
        if isinstance(rule, InSet) and rule.values is None:
            marker = f"_in__{rule.name}"
            lookup = rule.lookup.select(
                F.col(rule.lookup_column).alias(f"_key__{rule.name}"), F.lit(True).alias(marker)
            )
            out = out.join(lookup, out[rule.column] == lookup[f"_key__{rule.name}"], "left")
            out = out.withColumn(
                _flag(rule), F.col(rule.column).isNotNull() & F.col(marker).isNull()
            ).drop(marker, f"_key__{rule.name}")
        else:
            out = out.withColumn(_flag(rule), F.coalesce(rule.failing(df), F.lit(False)))
    return out


def _split(rules: Sequence[Rule]) -> tuple[list[Rule], Unique | None]:
    uniques = [r for r in rules if isinstance(r, Unique)]
    if len(uniques) > 1:
        raise ValueError("a rule suite may hold at most one uniqueness rule")
    return [r for r in rules if not isinstance(r, Unique)], (uniques[0] if uniques else None)


def batch_summary(df: DataFrame, rules: Sequence[Rule], batch_cols: Sequence[str]) -> DataFrame:
    """One row per batch: row_count, failing rows per rule and failed_rows.

    failed_rows counts each row once, however many rules it breaks.
    """
    row_rules, unique = _split(rules)
    flagged = flag_rows(df, row_rules)
    flags = [F.col(_flag(r)) for r in row_rules]
    any_row = reduce(lambda a, b: a | b, flags) if flags else F.lit(False)
    rule_sums = [F.sum(F.col(_flag(r)).cast("long")).alias(_flag(r)) for r in row_rules]
    if unique is None:
        return flagged.groupBy(*batch_cols).agg(
            F.count(F.lit(1)).alias("row_count"),
            *rule_sums,
            F.sum(any_row.cast("long")).alias("failed_rows"),
        )
    per_key = flagged.groupBy(*batch_cols, unique.column).agg(
        F.count(F.lit(1)).alias("_n"),
        *rule_sums,
        F.sum(any_row.cast("long")).alias("_any"),
    )
    dup = F.col(unique.column).isNotNull() & (F.col("_n") > 1)
    return per_key.groupBy(*batch_cols).agg(
        F.sum("_n").alias("row_count"),
        *[F.sum(_flag(r)).alias(_flag(r)) for r in row_rules],
        F.sum(F.when(dup, F.col("_n")).otherwise(0)).alias(_flag(unique)),
        F.sum(F.when(dup, F.col("_n")).otherwise(F.col("_any"))).alias("failed_rows"),
    )


def quality_report(df: DataFrame, rules: Sequence[Rule], batch_cols: Sequence[str] = ("batch_id",)) -> DataFrame:
    """One row per batch and rule: row_count, failed_count, passed.

    Every rule runs on every batch; none stops early.
    """
    summary = batch_summary(df, rules, batch_cols)
    entries = F.array(
        *[
            F.struct(
                F.lit(r.name).alias("rule"),
                F.lit(r.column).alias("column_name"),
                F.col(_flag(r)).cast("long").alias("failed_count"),
            )
            for r in rules
        ]
    )
    return (
        summary.select(*batch_cols, "row_count", F.inline(entries))
        .select(
            *batch_cols,
            "rule",
            "column_name",
            F.col("row_count").cast("long").alias("row_count"),
            "failed_count",
            (F.col("failed_count") == 0).alias("passed"),
        )
    )


def quality_gate(df: DataFrame, rules: Sequence[Rule], batch_cols: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Pass or hold back each batch whole: one row per batch.

    Columns: row_count, failed_rules (rules with a failing row), failed_rows
    (rows failing any rule, counted once) and passed.
    """
    summary = batch_summary(df, rules, batch_cols)
    failed_rules = reduce(
        lambda a, b: a + b, [(F.col(_flag(r)) > 0).cast("long") for r in rules]
    )
    return summary.select(
        *batch_cols,
        F.col("row_count").cast("long").alias("row_count"),
        failed_rules.alias("failed_rules"),
        F.col("failed_rows").cast("long").alias("failed_rows"),
        (failed_rules == 0).alias("passed"),
    )


# Most passing batches whose ids are broadcast to the row filter; beyond
# that the filter is a shuffled semi join.
MAX_BROADCAST_BATCHES = 1_000_000


def passing_rows(df: DataFrame, gate: DataFrame, batch_cols: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Rows of the batches the gate passed; held-back batches contribute nothing.

    The gate holds one row per batch, so the semi join's build side grows with
    the batch count, not the row count. It is broadcast after its size is
    checked, so a batch holding a large share of the rows is never shuffled
    into one task.
    """
    passed = bounded(gate.where(F.col("passed")).select(*batch_cols), MAX_BROADCAST_BATCHES)
    return df.join(passed, list(batch_cols), "left_semi")


class GateFailed(ValueError):
    """Raised by :func:`enforce` when a rule fails on the checked table."""


def enforce(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Check the whole table as one batch; raise if any rule fails, else return it unchanged.

    Only the one-row-per-rule report reaches the driver.
    """
    report = quality_report(df, rules, batch_cols=())
    failing = [(r.rule, r.failed_count) for r in report.where(~F.col("passed")).collect()]
    if failing:
        raise GateFailed("rules failed: " + ", ".join(f"{name} ({n} rows)" for name, n in failing))
    return df


def with_unique_flag(df: DataFrame, column: str, scope: Sequence[str], flag: str) -> DataFrame:
    """Add ``flag``: the row's non-NULL ``column`` value occurs more than once in its scope.

    Rows with a NULL value skip the join, so a large NULL group never lands in
    one join partition.
    """
    keyed = df.where(F.col(column).isNotNull())
    repeated = (
        keyed.groupBy(*scope, column)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(*scope, column, F.lit(True).alias(flag))
    )
    with_keys = keyed.join(repeated, [*scope, column], "left").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False))
    )
    nulls = df.where(F.col(column).isNull()).withColumn(flag, F.lit(False))
    return with_keys.unionByName(nulls)


def reasons_column(flags: dict[str, Column]) -> Column:
    """Ascending names of the checks whose flag is true."""
    names = sorted(flags)
    return F.array_compact(F.array(*[F.when(flags[n], F.lit(n)) for n in names]))


def with_reasons(
    df: DataFrame,
    rules: Sequence[Rule],
    batch_cols: Sequence[str] = ("batch_id",),
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Every row with the sorted names of the rules and extra checks it fails, as ``reasons``."""
    row_rules, unique = _split(rules)
    out = flag_rows(df, row_rules)
    flags = {r.name: F.col(_flag(r)) for r in row_rules}
    if unique is not None:
        out = with_unique_flag(out, unique.column, batch_cols, _flag(unique))
        flags[unique.name] = F.col(_flag(unique))
    for name, cond in (extra or {}).items():
        flags[name] = F.coalesce(cond, F.lit(False))
    return out.select(*df.columns, reasons_column(flags).alias("reasons"))


def quarantine(
    df: DataFrame,
    rules: Sequence[Rule],
    batch_cols: Sequence[str] = ("batch_id",),
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Every row failing a rule or an extra check, with the sorted names of all its reasons."""
    return with_reasons(df, rules, batch_cols, extra).where(F.size("reasons") > 0)


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: row_count, null_count (NaN counts in floating columns), passed.

    All columns are counted in one scan.
    """
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        aggs.append(F.sum(NotNull("", c).failing(df).cast("long")).alias(f"_null__{c}"))
    totals = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(f"_null__{c}"), F.lit(0)).alias("null_count"))
            for c in columns
        ]
    )
    return totals.select(F.col("_rows").alias("row_count"), F.inline(entries)).select(
        "column_name",
        F.col("row_count").cast("long").alias("row_count"),
        F.col("null_count").cast("long").alias("null_count"),
        (F.col("null_count") == 0).alias("passed"),
    )


def repeated_value_counts(df: DataFrame, column: str, scope: Sequence[str]) -> DataFrame:
    """Per scope: repeated_values (distinct non-NULL values held more than once)
    and repeated_rows (rows holding such a value), plus passed."""
    per_value = df.groupBy(*scope, column).agg(F.count(F.lit(1)).alias("_n"))
    rep = F.col(column).isNotNull() & (F.col("_n") > 1)
    grouped = per_value.groupBy(*scope) if scope else per_value.groupBy()
    return grouped.agg(
        F.count_if(rep).cast("long").alias("repeated_values"),
        F.coalesce(F.sum(F.when(rep, F.col("_n"))), F.lit(0)).cast("long").alias("repeated_rows"),
    ).withColumn("passed", F.col("repeated_values") == 0)


@dataclass(frozen=True)
class ModelTest:
    """A key test on a built table: ``unique`` or ``not_null``."""

    table_name: str
    column_name: str
    test: str


def model_test_report(tables: dict[str, DataFrame], tests: Sequence[ModelTest]) -> DataFrame:
    """One row per test: failures and passed.

    unique counts distinct non-NULL values held by more than one row;
    not_null counts rows where the column is NULL. The not_null tests of a
    table share one scan.
    """
    parts = []
    by_table: dict[str, list[ModelTest]] = {}
    for t in tests:
        by_table.setdefault(t.table_name, []).append(t)
    for name, ts in by_table.items():
        df = tables[name]
        nn = [t for t in ts if t.test == "not_null"]
        if nn:
            counts = df.agg(*[F.count_if(F.col(t.column_name).isNull()).alias(t.column_name) for t in nn])
            entries = F.array(
                *[
                    F.struct(
                        F.lit(name).alias("table_name"),
                        F.lit(t.column_name).alias("column_name"),
                        F.lit("not_null").alias("test"),
                        F.col(t.column_name).cast("long").alias("failures"),
                    )
                    for t in nn
                ]
            )
            parts.append(counts.select(F.inline(entries)))
        for t in ts:
            if t.test == "unique":
                rep = repeated_value_counts(df, t.column_name, [])
                parts.append(
                    rep.select(
                        F.lit(name).alias("table_name"),
                        F.lit(t.column_name).alias("column_name"),
                        F.lit("unique").alias("test"),
                        F.col("repeated_values").alias("failures"),
                    )
                )
            elif t.test != "not_null":
                raise ValueError(f"unknown model test {t.test!r}")
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", F.col("failures") == 0)


# DuckDB SQL formulation of the seven batch rules over pos_orders,
# as common table expressions: per-row flags, per-batch sums and the gate.
BATCH_RULE_NAMES = [
    "order_id_not_null", "order_id_unique", "amount_not_null", "amount_positive",
    "quantity_positive", "city_in_list", "product_in_list",
]
BATCH_RULE_COLUMNS = ["order_id", "order_id", "amount", "amount", "quantity", "city", "product"]

GATE_CTES_SQL = (
    """
flags AS (
  SELECT *,
    order_id IS NULL AS f_order_id_not_null,
    (order_id IS NOT NULL AND count(*) OVER (PARTITION BY batch_id, order_id) > 1) AS f_order_id_unique,
    (amount IS NULL OR isnan(amount)) AS f_amount_not_null,
    (amount IS NOT NULL AND NOT isnan(amount) AND amount <= 0) AS f_amount_positive,
    (quantity IS NOT NULL AND quantity <= 0) AS f_quantity_positive,
    (city IS NOT NULL AND city NOT IN (SELECT city_name FROM city_list)) AS f_city_in_list,
    (product IS NOT NULL AND product NOT IN (SELECT product_name FROM product_list)) AS f_product_in_list
  FROM pos_orders),
gate_sums AS (
  SELECT batch_id, count(*) AS row_count,
"""
    + ",\n".join(f"    sum(CAST(f_{n} AS BIGINT)) AS {n}" for n in BATCH_RULE_NAMES)
    + ",\n    sum(CAST(("
    + " OR ".join(f"f_{n}" for n in BATCH_RULE_NAMES)
    + """) AS BIGINT)) AS failed_rows
  FROM flags GROUP BY batch_id),
gate AS (
  SELECT batch_id, row_count, """
    + " + ".join(f"CAST({n} > 0 AS BIGINT)" for n in BATCH_RULE_NAMES)
    + """ AS failed_rules, failed_rows
  FROM gate_sums)
"""
)

QUALITY_GATE_SQL = (
    "WITH " + GATE_CTES_SQL
    + "SELECT batch_id, row_count, failed_rules, failed_rows, failed_rules = 0 AS passed FROM gate"
)

QUALITY_REPORT_SQL = "WITH " + GATE_CTES_SQL + "\nUNION ALL\n".join(
    f"SELECT batch_id, '{n}' AS rule, '{c}' AS column_name, row_count, {n} AS failed_count, "
    f"{n} = 0 AS passed FROM gate_sums"
    for n, c in zip(BATCH_RULE_NAMES, BATCH_RULE_COLUMNS)
)

# DuckDB SQL formulation of the quarantine: failing rows with their sorted reasons.
QUARANTINE_SQL = (
    "WITH "
    + GATE_CTES_SQL
    + """
SELECT order_id, customer_id, product, city, amount, quantity, order_date, batch_id, landed_at, reasons
FROM (
  SELECT *, list_sort(list_filter([
"""
    + ",\n".join(
        f"    CASE WHEN {cond} THEN '{name}' END"
        for name, cond in sorted(
            [(n, f"f_{n}") for n in BATCH_RULE_NAMES]
            + [("order_date_invalid", f"order_date IS NOT NULL AND ({sql_parse_date_text('order_date')}) IS NULL")]
        )
    )
    + """
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM flags)
WHERE len(reasons) > 0
"""
)

# DuckDB SQL formulation of the missing-value counts over the nine landed columns.
NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, "
    f"count(*) - count({c}) {'+ count(*) FILTER (WHERE isnan(amount))' if c == 'amount' else ''} AS null_count, "
    f"(count(*) - count({c}) {'+ count(*) FILTER (WHERE isnan(amount))' if c == 'amount' else ''}) = 0 AS passed "
    f"FROM pos_orders"
    for c in ["order_id", "customer_id", "product", "city", "amount", "quantity", "order_date", "batch_id", "landed_at"]
)

# DuckDB SQL formulation of the repeated order id counts, per batch and overall.
UNIQUE_ORDER_ID_SQL = """
WITH per_batch AS (SELECT batch_id, order_id, count(*) AS n FROM pos_orders GROUP BY batch_id, order_id),
     whole AS (SELECT order_id, count(*) AS n FROM pos_orders GROUP BY order_id)
SELECT batch_id,
       count(*) FILTER (WHERE order_id IS NOT NULL AND n > 1) AS repeated_values,
       coalesce(sum(n) FILTER (WHERE order_id IS NOT NULL AND n > 1), 0) AS repeated_rows,
       count(*) FILTER (WHERE order_id IS NOT NULL AND n > 1) = 0 AS passed
FROM per_batch GROUP BY batch_id
UNION ALL
SELECT NULL AS batch_id,
       count(*) FILTER (WHERE order_id IS NOT NULL AND n > 1),
       coalesce(sum(n) FILTER (WHERE order_id IS NOT NULL AND n > 1), 0),
       count(*) FILTER (WHERE order_id IS NOT NULL AND n > 1) = 0
FROM whole
"""
