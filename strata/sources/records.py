"""CSV records that run over several lines, put together by many tasks.

Whether a line begins inside a quoted field depends on all quotes before it in
its file. Files are therefore cut into runs of lines. Each run counts its
quotes and, for either state at its beginning, the records that start in it;
a running sum over this small table then tells every run the state it really
begins in and how many records came before. Only the lines of records that do
run over a line break are grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import NULL_TOKENS
from strata.sources.tables import InvalidInputError, MissingInputError

# Lines numbered inside one task.
LINES_PER_RUN = 1 << 18
# A field after its comma: stretches without quotes or commas, and quoted stretches.
_FIELD = r',((?:[^",]++|"[^"]*+")*+)'


def _quotes() -> Column:
    return F.regexp_count("line", F.lit('"'))


def _first_line() -> Column:
    """The first line of a group that isn't empty."""
    return F.min_by("line", F.when(F.col("line") != "", F.col("line_no")))


def _runs(lines: DataFrame) -> DataFrame:
    """One row per run of lines: whether it begins inside quotes, and the records and headers before it."""
    runs = lines.groupBy("file_name", "run").agg(
        F.sum("quotes").alias("quotes"),
        F.count_if(F.col("open_even")).alias("starts_even"), F.count_if(F.col("open_odd")).alias("starts_odd"),
        _first_line().alias("first_line"))
    in_file = Window.partitionBy("file_name").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    # One row per run, so one task can add them up.
    overall = Window.orderBy("file_name", "run").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        runs.withColumn("inside", F.coalesce(F.sum("quotes").over(in_file), F.lit(0)) % 2 == 1)
        .withColumn("starts", F.when(F.col("inside"), F.col("starts_odd")).otherwise(F.col("starts_even")))
        .withColumn("in_file", F.coalesce(F.sum("starts").over(in_file), F.lit(0)))
        .withColumn("header", ((F.col("starts") > 0) & (F.col("in_file") == 0)).cast("long"))
    )
    whole_file = in_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return placed.select("file_name", "run", "inside", "in_file",
                         F.first("first_line", ignorenulls=True).over(whole_file).alias("header_line"),
                         F.coalesce(F.sum("starts").over(overall), F.lit(0)).alias("before"),
                         (F.coalesce(F.sum("header").over(overall), F.lit(0)) + F.col("header")).alias("headers"))


def assemble_records(lines: DataFrame, lines_per_run: int = LINES_PER_RUN) -> DataFrame:
    """The records of CSV files given as lines (file_name, line_no, line).

    Returns file_name, header_line (the file's first line that isn't empty),
    ``place`` (1 for the file's first record, its header), ``_row_id``
    (position among all records but headers, by file name and line) and
    record. A line break inside double quotes belongs to the record; empty
    lines outside quotes are skipped. Every quote must be closed.
    """
    in_run = Window.partitionBy("file_name", "run").orderBy("line_no")
    before = in_run.rowsBetween(Window.unboundedPreceding, -1)
    counted = (
        lines.select("file_name", "line_no", "line", F.floor(F.col("line_no") / lines_per_run).alias("run"),
                     _quotes().alias("quotes"))
        .withColumn("turned", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1)
        .withColumn("open_even", ~F.col("turned") & (F.col("line") != ""))
        .withColumn("open_odd", F.col("turned") & (F.col("line") != ""))
        .withColumn("even", F.count_if("open_even").over(in_run))
        .withColumn("odd", F.count_if("open_odd").over(in_run))
    )
    inside = F.col("turned") != F.col("inside")
    number = F.when(F.col("inside"), F.col("odd")).otherwise(F.col("even"))
    located = counted.join(_runs(counted), ["file_name", "run"]).where(inside | (F.col("line") != "")).select(
        "file_name", "header_line", "line_no", "line", (F.col("in_file") + number).alias("place"),
        (F.col("before") + number - F.col("headers")).alias("_row_id"),
        (~inside & (F.col("quotes") % 2 == 0)).alias("whole"))
    key = ["file_name", "header_line", "place", "_row_id"]
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    joined = located.where("NOT whole").groupBy(*key).agg(F.array_join(parts["line"], "\n").alias("record"))
    return located.where("whole").select(*key, F.col("line").alias("record")).unionByName(joined)


def split_fields(record: Column) -> Column:
    """The fields of a record: split at commas outside double quotes, quotes removed and doubled ones made single."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD))

    def unquoted(field: Column) -> Column:
        quoted = F.startswith(field, F.lit('"')) & F.endswith(field, F.lit('"'))
        inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.when(quoted, inner).otherwise(F.replace(field, F.lit('"')))

    return F.transform(fields, unquoted)


def _check_files(lines: DataFrame, columns: dict[str, str]) -> None:
    """Fail on the first file by name that ends inside quotes or whose header isn't the declared columns."""
    declared = F.array(*[F.lit(c) for c in sorted(columns)])
    files = lines.groupBy("file_name").agg(F.sum(_quotes()).alias("quotes"), _first_line().alias("header_line"))
    fault = (F.when(F.col("quotes") % 2 == 1, "a quote is never closed")
             .when(F.array_sort(split_fields(F.col("header_line"))) != declared,
                   F.concat(F.lit("the header isn't the declared columns: "), "header_line")))
    wrong = files.agg(F.min(F.concat("file_name", F.lit(": "), fault)), F.count(F.lit(1))).first()
    if not wrong[1]:
        raise MissingInputError("The landing folder holds no CSV file.")
    if wrong[0]:
        raise InvalidInputError(wrong[0])


def typed_records(lines: DataFrame, columns: dict[str, str], run_at: str,
                  lines_per_run: int = LINES_PER_RUN) -> DataFrame:
    """Rows of CSV files under a declared schema, with row id, lineage and ``_problem``.

    Columns are matched by each file's header, in any order. Fields missing at
    a record's end and null tokens are null. ``_problem`` names the file and
    the first thing in a record that doesn't fit (surplus fields, or a value
    of another type); it is null for a sound row. An empty folder, a header
    other than the declared columns and an unclosed quote fail at once.
    """
    lines = lines.select("file_name", "line_no", F.coalesce("line", F.lit("")).alias("line"))
    _check_files(lines, columns)
    records = assemble_records(lines, lines_per_run).where("place > 1").select(
        "_row_id", "file_name", split_fields(F.col("record")).alias("fields"),
        split_fields(F.col("header_line")).alias("header"))

    def named(name: str) -> Column:
        value = F.try_element_at("fields", F.array_position("header", F.lit(name)).cast("int"))
        return F.when(~value.isin(*NULL_TOKENS), value)

    texts = records.select("_row_id", "file_name", F.size("fields").alias("_width"), *[named(c).alias(c) for c in columns])
    faults = [F.when(F.col("_width") > len(columns), F.lit("surplus fields"))]
    faults += [F.when(F.col(c).isNotNull() & F.col(c).try_cast(kind).isNull(), F.lit(f"{c} is no {kind}"))
               for c, kind in columns.items() if kind != "string"]
    return texts.select(
        F.col("_row_id").cast("long"), *[F.col(c).try_cast(kind).alias(c) for c, kind in columns.items()],
        F.col("file_name").alias("_source_file"), F.lit(run_at).alias("_ingested_at"),
        F.concat("file_name", F.lit(": "), F.coalesce(*faults), F.lit(" in record "), F.col("_row_id").cast("string"))
        .alias("_problem"))
