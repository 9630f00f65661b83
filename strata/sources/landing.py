"""Landing CSV files held as text lines: ``(file_name, line_no, line)``.

Line 1 of each file is its header; every later non-empty line is one record.
Records are split with Spark's CSV parser (``from_csv``): commas inside
double quotes are literal and a doubled quote is one quote; nothing is
trimmed. Fields equal to a null token become null. Column types are inferred
over all records in one aggregate: bigint when every present value is an
integer, else double when every one is a number, else string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import NULL_TOKENS
from strata.operators.joins import lookup_join
from strata.operators.ordinals import file_order_row_id
from strata.sources.tables import MissingInputError

CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def first_file(lines: DataFrame, file_col: str = "file_name") -> str:
    """Name of the first file in byte order; fails clearly when there is none."""
    name = lines.agg(F.min(file_col)).first()[0]
    if name is None:
        raise MissingInputError("The landing folder holds no CSV file.")
    return name


def _headers(lines: DataFrame) -> tuple[DataFrame, list[str]]:
    """One header per file, and the union of column names in first-seen order.

    Distinct headers are few (one per file layout), so their names are read
    on the driver to fix the output schema.
    """
    heads = lines.where(F.col("line_no") == 1).select(
        "file_name", F.split(F.col("line"), ",").alias("_header"))
    layouts = heads.select("_header").distinct().collect()
    names: list[str] = []
    for row in layouts:
        for n in row["_header"]:
            if n not in names:
                names.append(n)
    return heads, names


def _typed(col: Column, kind: str) -> Column:
    if kind == "bigint":
        return col.try_cast("long")
    if kind == "double":
        return col.try_cast("double")
    return col


def infer_types(records: DataFrame, columns: list[str]) -> dict[str, str]:
    """bigint / double / string per column from one pass over the records."""
    checks = []
    for c in columns:
        v = F.col(c)
        checks.append(F.count_if(v.isNotNull() & ~(v.rlike(INTEGER_PATTERN) & v.try_cast("long").isNotNull()))
                      .alias(f"{c}__not_int"))
        checks.append(F.count_if(v.isNotNull() & v.try_cast("double").isNull()).alias(f"{c}__not_num"))
    row = records.agg(*checks).first()
    kinds = {}
    for c in columns:
        if row[f"{c}__not_int"] == 0:
            kinds[c] = "bigint"
        elif row[f"{c}__not_num"] == 0:
            kinds[c] = "double"
        else:
            kinds[c] = "string"
    return kinds


def parse_landing(lines: DataFrame, run_at: str) -> DataFrame:
    """Typed records of every file with ``_row_id``, ``_source_file`` and ``_ingested_at``.

    ``_row_id`` numbers records by file name (byte order), then line number.
    Columns are matched by each file's own header.
    """
    if lines.limit(1).count() == 0:
        raise MissingInputError("The landing folder holds no CSV file.")
    heads, names = _headers(lines)
    width = max(len(names), 1)
    schema = ", ".join(f"_f{i} string" for i in range(width + 1))
    records = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    parsed = records.select(
        "file_name", "line_no",
        F.from_csv(F.col("line"), schema, CSV_OPTIONS).alias("_r"))
    fields = F.array(*[F.col(f"_r._f{i}") for i in range(width + 1)])
    with_head = lookup_join(parsed, heads, ["file_name"])
    values = with_head.select(
        "file_name", "line_no",
        *[F.try_element_at(fields, F.array_position(F.col("_header"), F.lit(n)).cast("int")).alias(n)
          for n in names])
    cleaned = values.select(
        "file_name", "line_no",
        *[F.when(~F.col(n).isin(*NULL_TOKENS), F.col(n)).alias(n) for n in names])
    kinds = infer_types(cleaned, names)
    typed = cleaned.select("file_name", "line_no", *[_typed(F.col(n), kinds[n]).alias(n) for n in names])
    numbered = file_order_row_id(typed, "file_name", "line_no")
    return numbered.select(
        F.col("_row_id").cast("long"), *names,
        F.col("file_name").alias("_source_file"), F.lit(run_at).alias("_ingested_at"))


def parse_first_file(lines: DataFrame, run_at: str) -> DataFrame:
    """As ``parse_landing`` for the first file by name only (the single-file ingest)."""
    name = first_file(lines)
    return parse_landing(lines.where(F.col("file_name") == F.lit(name)), run_at)
