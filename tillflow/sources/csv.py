"""CSV sinks and sources.

Writing and reading back is lossless: NULL is an unquoted empty field and an
empty string a quoted one (``""``); quotes are doubled; strings keep their
spaces, commas, quotes, line breaks and non-ASCII letters; doubles are written
in round-trip form (``NaN`` included); timestamps keep microseconds and zone.

Raw export lines (one row per line, as received) are parsed with built-in
string functions, so the parsing runs in the JVM and is spread over all tasks.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.session import materialize
from tillflow.sources.tables import SOURCE_COLUMNS

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# A file whose values may hold line breaks is read by one task, so files are kept small.
ROWS_PER_FILE = 500_000
# Stand-in the reader returns for a quoted empty field. Texts of this character
# alone are written with one more of it, and every such text loses one on reading.
_EMPTY = "\u0000"
_ONLY_EMPTY = r"^\x00+\z"

_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "timestampFormat": TIMESTAMP_FORMAT,
}

_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "emptyValue": _EMPTY,
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write headered, comma-separated UTF-8 CSV files of bounded size, replacing the folder's content."""
    texts = {f.name: F.col(f"`{f.name}`") for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    escaped = {name: F.when(c.rlike(_ONLY_EMPTY), F.concat(c, F.lit(_EMPTY))).otherwise(c) for name, c in texts.items()}
    df.withColumns(escaped).write.mode("overwrite").options(**_WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headered CSV files, binding columns by header name, and type them by ``schema``.

    The columns may be in any order, but it must be the same in all files of the
    folder: a file with another header fails the read instead of swapping values.
    Without a schema, missing-value tokens become NULL and each column gets the
    narrowest type that holds all its values (see :func:`value_kinds`).
    """
    raw = spark.read.options(**_READ_OPTIONS, enforceSchema=False).csv(path)
    if schema is None:
        names = raw.columns
        values = raw.select(F.array(*[present_value(_typed(F.col(f"`{name}`"), T.StringType())) for name in names]).alias("values"))
        return with_types(values, {r["column_name"]: r["inferred_type"] for r in value_kinds(values, names).collect()})
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV header lacks columns: {missing}")
    return raw.select(*[_typed(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in schema.fields])


def _typed(c: Column, dtype: T.DataType) -> Column:
    text = F.when(c.rlike(_ONLY_EMPTY), F.substring(c, 2, 2**31 - 1)).otherwise(c)
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.TimestampType):
        return F.to_timestamp(text, TIMESTAMP_FORMAT)
    return text.cast(dtype)


# Field tokens that stand for a missing value in raw export lines.
MISSING_TOKENS = ["", "NA", "N/A", "NaN", "null", "None"]
# The standard export header, in export order.
STANDARD_HEADER = "order_id,customer_id,product,city,amount,quantity,order_date"

_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# One field and its separator. Commas between two double quotes belong to the field,
# wherever in it the quotes stand; a quote without a second one reaches to the line's end.
# Matching fields one after another, without stepping back, keeps the parse linear.
_FIELD = r'([^",]*+(?:"[^"]*+(?:"|$)[^",]*+)*+)(?:,|$)'
_QUOTED = r'^"[^"]*+(?:""[^"]*+)*+"\z'
_BOM = "\ufeff"


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """Split at commas outside double quotes; unquote quoted fields and undouble inner quotes.

    A scan for fields also matches an empty field at the very end of a line
    whose last field is not empty; that extra match is dropped.
    """
    found = F.regexp_extract_all(line, F.lit(_FIELD), 1)
    extra = (F.length(line) > 0) & ~line.endswith(",")
    fields = F.when(extra, F.slice(found, 1, F.size(found) - 1)).otherwise(found)
    return F.transform(
        fields,
        lambda f: F.when(
            f.rlike(_QUOTED),
            F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def header_layout(lines: DataFrame) -> DataFrame:
    """Per file: line 1 without BOM and trailing CR, BOM and CRLF flags, and its column names."""
    first = lines.where(F.col("line_no") == 1)
    no_bom = F.when(F.col("line").startswith(_BOM), F.expr("substring(line, 2)")).otherwise(F.col("line"))
    return first.select(
        "file_name",
        strip_cr(no_bom).alias("column_order"),
        F.col("line").startswith(_BOM).alias("has_bom"),
        F.col("line").endswith("\r").alias("crlf"),
    )


def present_value(text: Column) -> Column:
    """The text of a field, NULL if it stands for a missing value."""
    return F.when(~text.isin(MISSING_TOKENS), text)


def _fields_by_header(lines: DataFrame) -> DataFrame:
    """Every non-empty data line with its fields and its file's column names.

    The header table holds one row per file. A single large input file is
    spread over all cores before parsing, which is the expensive step.
    """
    spark = lines.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < parallelism:
        lines = lines.repartition(parallelism)
    headers = header_layout(lines).select(
        "file_name", split_fields(F.col("column_order")).alias("_header")
    )
    body = lines.where(F.col("line_no") > 1).withColumn("_text", strip_cr(F.col("line"))).where(F.col("_text") != "")
    return body.join(headers, "file_name", "left").withColumn("_fields", split_fields(F.col("_text")))


def _field(name: str) -> Column:
    """The present value of a named column in a split line; NULL if its file lacks the column."""
    pos = F.array_position(F.col("_header"), name)
    return present_value(F.when(pos > 0, F.try_element_at(F.col("_fields"), pos.cast("int"))))


def check_export_lines(lines: DataFrame) -> DataFrame:
    """Parse raw export lines by each file's header, without dropping any line.

    One row per non-empty data line: file_name, line_no, line, the seven
    source columns typed (order_date as text) and ``reasons``, the sorted
    names of what makes the line malformed (empty when well formed).
    """
    parsed = _fields_by_header(lines)
    values = {c: _field(c) for c in SOURCE_COLUMNS}
    problems = {
        "field_count": F.size("_fields") != F.size("_header"),
        "missing_header": F.col("_header").isNull(),
    }
    for c in ("order_id", "customer_id", "quantity"):
        v = values[c]
        problems[f"bad_{c}"] = v.isNotNull() & (~v.rlike(_INTEGER) | v.try_cast("long").isNull())
    problems["bad_amount"] = values["amount"].isNotNull() & ~values["amount"].rlike(_DECIMAL)
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in sorted(problems.items())]))
    return parsed.select(
        "file_name",
        F.col("line_no").cast("long").alias("line_no"),
        "line",
        values["order_id"].try_cast("long").alias("order_id"),
        values["customer_id"].try_cast("long").alias("customer_id"),
        values["product"].alias("product"),
        values["city"].alias("city"),
        values["amount"].try_cast("double").alias("amount"),
        values["quantity"].try_cast("long").alias("quantity"),
        values["order_date"].alias("order_date"),
        reasons.alias("reasons"),
    )


PARSED_COLUMNS = ["file_name", "line_no", *SOURCE_COLUMNS]


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Well-formed rows and malformed lines (file_name, line_no, line, reason) of checked lines."""
    good = checked.where(F.size("reasons") == 0).select(*PARSED_COLUMNS)
    bad = checked.where(F.size("reasons") > 0).select(
        "file_name", "line_no", "line", F.array_join("reasons", ",").alias("reason")
    )
    return good, bad


def parse_export_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse raw export lines: (well-formed typed rows, malformed lines with reasons).

    Both results are lazy views of one parse; for large inputs use
    :func:`ingest_export_lines`, which parses once and stores the result.
    """
    return split_checked(check_export_lines(lines))


def ingest_export_lines(lines: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Parse raw export lines once, store them as Parquet, return (rows, quarantine).

    Every line is written once under ``out/lines``, partitioned by whether it
    is well formed, so the rows and the quarantined lines are two partitions
    of one write and the parse is not repeated for each output.
    """
    checked = check_export_lines(lines).withColumn("well_formed", F.size("reasons") == 0)
    checked.write.mode("overwrite").partitionBy("well_formed").parquet(f"{out}/lines")
    stored = lines.sparkSession.read.schema(
        T.StructType(checked.schema.fields)
    ).parquet(f"{out}/lines")
    return split_checked(stored)


def value_kinds(values: DataFrame, names: Sequence[str]) -> DataFrame:
    """Count what kinds of values each column holds, and name the type that fits all of them.

    ``values`` has one array of texts per row, NULL where a value is missing, in
    the order of ``names``. All columns are counted in one partial aggregation, so
    neither the order of rows and files nor missing values play a part. One row
    per column: column_name, inferred_type ('bigint' for whole numbers of 64
    bits, 'double' if there are other decimal numbers, else 'string'),
    whole_numbers, decimal_numbers, texts and missing.
    """
    value = F.col("value")
    whole = value.rlike(_INTEGER) & value.try_cast("long").isNotNull()
    decimal = value.rlike(_DECIMAL) & ~whole
    counts = (
        values.select(F.posexplode("values").alias("place", "value"))
        .groupBy("place")
        .agg(
            F.count_if(whole).alias("whole_numbers"),
            F.count_if(decimal).alias("decimal_numbers"),
            F.count_if(value.isNotNull() & ~value.rlike(_DECIMAL)).alias("texts"),
            F.count_if(value.isNull()).alias("missing"),
        )
    )
    columns = values.sparkSession.createDataFrame(list(enumerate(names)), "place int, column_name string")
    kinds = ["whole_numbers", "decimal_numbers", "texts", "missing"]
    counted = columns.join(counts, "place", "left").select("column_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in kinds])
    numeric = (F.col("texts") == 0) & (F.col("whole_numbers") + F.col("decimal_numbers") > 0)
    inferred = F.when(~numeric, "string").when(F.col("decimal_numbers") > 0, "double").otherwise("bigint")
    return counted.select("column_name", inferred.alias("inferred_type"), *kinds)


def with_types(values: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Turn each row's array of texts into columns of the given names and types, in that order."""
    return values.select(*[F.col("values")[k].try_cast(kind).alias(name) for k, (name, kind) in enumerate(types.items())])


def scan_export_lines(lines: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Read raw export lines as one table without a declared schema: (rows, value kinds per column).

    Columns are bound by header name over all files; their number is the only
    thing that reaches the driver. The lines are parsed once. Rows are stored
    with the inferred types under ``out/rows``, and lines whose number of fields
    differs from their header's under ``out/quarantine``.
    """
    header = F.explode(split_fields(F.col("column_order"))).alias("name")
    names = [r["name"] for r in header_layout(lines).select(header).distinct().orderBy("name").collect()]
    well_formed = F.coalesce(F.size("_fields") == F.size("_header"), F.lit(False))
    array = F.array(*map(_field, names)) if names else F.array().cast("array<string>")
    parsed = _fields_by_header(lines).select("file_name", "line_no", "line", well_formed.alias("well_formed"), array.alias("values"))
    stored = materialize(parsed, f"{out}/_parsed")
    quarantined = stored.where("NOT well_formed").select("file_name", "line_no", "line", F.lit("field_count").alias("reason"))
    quarantined.write.mode("overwrite").parquet(f"{out}/quarantine")
    rows = stored.where("well_formed").select("values")
    kinds = materialize(value_kinds(rows, names), f"{out}/_kinds")
    types = {r["column_name"]: r["inferred_type"] for r in kinds.orderBy("column_name").collect()}
    if not types:
        return rows.select(), kinds
    return materialize(with_types(rows, types), f"{out}/rows"), kinds


def schema_drift(lines: DataFrame) -> DataFrame:
    """Per file: header layout, BOM and CRLF flags, standard order, data and blank line counts."""
    layout = header_layout(lines)
    counts = (
        lines.where(F.col("line_no") > 1)
        .groupBy("file_name")
        .agg(
            F.count_if(strip_cr(F.col("line")) != "").alias("data_lines"),
            F.count_if(strip_cr(F.col("line")) == "").alias("blank_lines"),
        )
    )
    files = lines.select("file_name").distinct()
    return (
        files.join(layout, "file_name", "left")
        .join(counts, "file_name", "left")
        .select(
            "file_name",
            "column_order",
            F.coalesce("has_bom", F.lit(False)).alias("has_bom"),
            F.coalesce("crlf", F.lit(False)).alias("crlf"),
            F.coalesce(F.col("column_order") == STANDARD_HEADER, F.lit(False)).alias("standard_order"),
            F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
            F.coalesce("blank_lines", F.lit(0)).cast("long").alias("blank_lines"),
        )
    )


# DuckDB SQL formulation of a lossless CSV round trip: the landed rows themselves.
CSV_ROUND_TRIP_SQL = "SELECT * FROM pos_orders"
