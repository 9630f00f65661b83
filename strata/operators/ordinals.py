"""Dense 1..N numbering in a data-defined order, without a global sort.

A global ``row_number()`` moves every row into one task. Instead the ordered
rows are cut into buckets that are contiguous in the order and bounded in
size; each bucket numbers its own rows, and a running sum over the (small)
table of bucket sizes gives each bucket its offset. Hot values never put more
than one bucket's worth of rows in a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.dedup import keep_first
from strata.session import shared_root

# Rows numbered inside one task when building positions.
BUCKET_SIZE = 1 << 20
# Copies of one row generated inside one task when re-expanding repeated rows.
COPIES_PER_TASK = 1 << 20
# Lines of a file that are looked up together when rows get their file-order number.
LINES_PER_SPAN = 1 << 10
# Most runs of consecutive lines that are sent to every task.
MAX_RUNS = 2_000_000


def _sort(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc() if isinstance(c, str) else c for c in cols]


def assign_ordinals(
    df: DataFrame,
    order: Sequence[Column | str],
    bucket_cols: Sequence[str],
    out_col: str,
    weight_col: str | None = None,
    bucket_order: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Add ``out_col``: the 1-based position of each row's first unit.

    Rows must be totally ordered by ``order`` (names sort ascending).
    ``bucket_cols`` are columns already on ``df`` that cut the order into
    contiguous runs of bounded size (for example a line number divided by a
    constant); ``bucket_order`` sorts the buckets the same way the rows run
    (ascending by default). With ``weight_col`` each row stands for that many
    units, so the next row starts after this one's weight.
    """
    weight = F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")
    sized = df.withColumn("_ord_w", weight)
    totals = sized.groupBy(*bucket_cols).agg(F.sum("_ord_w").alias("_ord_total"))
    # One row per bucket: this table grows with rows / BUCKET_SIZE only.
    before = Window.orderBy(*_sort(bucket_order or bucket_cols)).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *bucket_cols, F.coalesce(F.sum("_ord_total").over(before), F.lit(0)).alias("_ord_offset")
    )
    within = (
        Window.partitionBy(*bucket_cols)
        .orderBy(*_sort(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = sized.withColumn("_ord_run", F.sum("_ord_w").over(within))
    return (
        join_null_safe(running, F.broadcast(offsets), bucket_cols)
        .withColumn(out_col, F.col("_ord_offset") + F.col("_ord_run") - F.col("_ord_w") + 1)
        .drop("_ord_w", "_ord_run", "_ord_offset")
    )


def join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` where null matches null; keeps one copy of ``cols``."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols],
                     *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in cols])


def number_rows(
    df: DataFrame,
    copy_key: Sequence[str],
    order: Sequence[Column | str],
    buckets: dict[str, Column],
    bucket_order: Sequence[Column | str],
    out_col: str,
    sort_cols: Sequence[str] = (),
    copies_per_task: int = COPIES_PER_TASK,
) -> DataFrame:
    """Number every row 1..N in ``order``, copies included, without a global sort.

    Rows equal in ``copy_key`` must be identical copies; they get consecutive
    numbers. ``sort_cols`` are the other columns ``order`` and ``buckets``
    read. Copies are counted by a map-side combined aggregate over the key
    columns, one representative per group is kept by a group limit, and the
    copies are generated again at the end; a group of copies holding a large
    share of all rows is generated in blocks spread over many tasks, never in
    one.
    """
    group = list(dict.fromkeys([*copy_key, *sort_cols]))
    counts = df.select(*group).groupBy(*group).agg(F.count(F.lit(1)).alias("_copies"))
    starts = assign_ordinals(
        counts.withColumns(buckets), order, list(buckets), "_start", "_copies", bucket_order
    ).select(F.struct(*group).alias("_copy_of"), "_start", "_copies")

    # The block-wise expansion is only planned when a hot group exists; the
    # check reads the narrow count table only.
    crowded = counts.where(F.col("_copies") > copies_per_task).limit(1).count() > 0
    return _number_copies(df, group, starts, out_col, crowded, copies_per_task)


def _number_copies(df: DataFrame, group: Sequence[str], starts: DataFrame, out_col: str, crowded: bool,
                   copies_per_task: int) -> DataFrame:
    """Number rows that are copies of each other within ``group``, from the first number and size of each group.

    ``starts`` has ``_copy_of`` (a struct of the group columns), ``_start`` and ``_copies``; ``crowded`` tells
    whether a group has more copies than one task should make.
    """
    data_cols = [c for c in df.columns if c not in group]
    # One representative per group of copies; planned as a group limit, so each
    # task forwards at most one copy per group across the shuffle. The group is
    # one struct column, in which null equals null, so the join finds the rows
    # already dealt by its key and whole rows are shuffled once.
    grouped = df.withColumn("_copy_of", F.struct(*group))
    firsts = keep_first(grouped, ["_copy_of"], ["_copy_of"]) if data_cols else grouped.distinct()
    placed = firsts.join(starts, "_copy_of").drop("_copy_of")

    few = placed.where(F.col("_copies") <= copies_per_task).withColumn(
        "_copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1))
    )
    if not crowded:
        return few.withColumn(out_col, F.col("_start") + F.col("_copy")).select(out_col, *df.columns)
    many = (
        placed.where(F.col("_copies") > copies_per_task)
        .withColumn(
            "_block",
            F.explode(F.sequence(F.lit(0).cast("long"),
                                 F.floor((F.col("_copies") - 1) / F.lit(copies_per_task)))),
        )
        .repartition(*[F.col(c) for c in group], F.col("_block"))
        .withColumn(
            "_copy",
            F.explode(
                F.sequence(
                    F.col("_block") * copies_per_task,
                    F.least(F.col("_copies"), (F.col("_block") + 1) * copies_per_task) - 1,
                )
            ),
        )
        .drop("_block")
    )
    return (
        few.unionByName(many)
        .withColumn(out_col, F.col("_start") + F.col("_copy"))
        .select(out_col, *df.columns)
    )


def file_order_row_id(
    df: DataFrame,
    file_col: str,
    line_col: str,
    out_col: str = "_row_id",
    bucket_size: int = BUCKET_SIZE,
    max_runs: int = MAX_RUNS,
) -> DataFrame:
    """Number rows 1..N by file name (byte order), then line number.

    Rows with the same file and line must be identical copies; they get
    consecutive numbers. Buckets are runs of ``bucket_size`` lines of one
    file, so a file holding a large share of all rows is still numbered by
    many tasks.

    Lines mostly follow one another, and within such a run the number is the
    line plus a constant. The runs are sent to every task, so rows are numbered
    where they are read, and only repeated lines are shuffled. With more than
    ``max_runs`` runs all rows are shuffled instead.
    """
    runs = _line_runs(df, file_col, line_col, bucket_size)
    if runs.count() > max_runs:
        return number_rows(
            df,
            copy_key=[file_col, line_col],
            order=[file_col, line_col],
            buckets={"_file": F.col(file_col), "_chunk": F.floor(F.col(line_col) / F.lit(bucket_size))},
            bucket_order=["_file", "_chunk"],
            out_col=out_col,
        )
    def last_run(line: Column) -> Column:
        return F.try_element_at(F.filter("_runs", lambda r: r["_run_line"] <= line), F.lit(-1))["_shift"]

    # Most words of 64 lines lie in one run: their rows find its shift by position and search no list.
    def word_shift(i: Column) -> Column:
        first = F.col("_span") * LINES_PER_SPAN + i * 64
        return F.when(~F.exists("_runs", lambda r: r["_run_line"].between(first + 1, first + 63)), last_run(first))

    spans = runs.groupBy("_run_file", "_span").agg(
        F.sort_array(F.collect_list(F.struct("_run_line", "_shift"))).alias("_runs")).withColumn(
        "_word_shifts", F.transform(F.sequence(F.lit(0), F.lit(LINES_PER_SPAN // 64 - 1)), word_shift))
    placed = df.withColumns({"_run_file": F.col(file_col), "_span": F.floor(F.col(line_col) / F.lit(LINES_PER_SPAN))})
    word = F.pmod(F.floor(F.col(line_col) / F.lit(64)), F.lit(LINES_PER_SPAN // 64)).cast("int")
    placed = join_null_safe(placed, F.broadcast(spans), ["_run_file", "_span"], "left").withColumn(
        "_shift", F.coalesce(F.get("_word_shifts", word), last_run(F.col(line_col))))
    single = placed.where("_shift IS NOT NULL").select((F.col(line_col) + F.col("_shift")).alias(out_col), *df.columns)

    copies = runs.where("_shift IS NULL").select(
        F.struct(F.col("_run_file").alias(file_col), F.col("_run_line").alias(line_col)).alias("_copy_of"),
        "_start", "_copies")
    crowded = copies.where(F.col("_copies") > COPIES_PER_TASK).limit(1).count() > 0
    repeated = placed.where("_shift IS NULL").select(*df.columns)
    return single.unionByName(
        _number_copies(repeated, [file_col, line_col], copies, out_col, crowded, COPIES_PER_TASK))


def _words_of(df: DataFrame, file_col: str, line_col: str) -> DataFrame:
    """File, line and word of 64 lines of each row."""
    line = F.col(line_col).cast("long")
    return df.select(F.col(file_col).alias("_run_file"), line.alias("_run_line"), F.shiftright(line, 6).alias("_word"))


def line_words(df: DataFrame, file_col: str, line_col: str) -> DataFrame:
    """Lines of each file in words of 64: rows, first and last line, and one bit for each line that occurs.

    A word with fewer bits than rows has repeated lines.
    """
    return _words_of(df, file_col, line_col).groupBy("_run_file", "_word").agg(
        F.count(F.lit(1)).alias("_size"), F.min("_run_line").alias("_low"), F.max("_run_line").alias("_high"),
        F.bit_or(F.expr("shiftleft(1L, cast(_run_line & 63 as int))")).alias("_bits"))


def _line_runs(df: DataFrame, file_col: str, line_col: str, bucket_size: int) -> DataFrame:
    """First lines of the runs in which a row's number is its line plus ``_shift``.

    A repeated line is a run of its own without a shift. A run also ends where
    a span of ``LINES_PER_SPAN`` lines does. Only words with repeated lines
    are counted line by line; tasks hold and shuffle a small part of the others.
    """
    shared_root(df.sparkSession)
    lines, words = _words_of(df, file_col, line_col), line_words(df, file_col, line_col).checkpoint()
    whole = F.coalesce(F.bit_count("_bits") == F.col("_size"), F.lit(False))

    gapless = F.col("_high") - F.col("_low") + 1 == F.col("_size")
    places = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit("_bits", i) == 1)
    pieces = F.when(gapless, F.array(F.struct(F.col("_low").alias("_run_line"), "_size"))).otherwise(
        F.transform(places, lambda i: F.struct((F.col("_word") * 64 + i).alias("_run_line"), F.lit(1).cast("long").alias("_size"))))
    unrepeated = words.where(whole).select("_run_file", F.explode(pieces).alias("_piece")).select(
        "_run_file", "_piece.*", F.lit(True).alias("_single"))

    mixed = words.where(~whole).select("_run_file", "_word")
    if mixed.count() <= MAX_RUNS // 2:
        mixed = F.broadcast(mixed)
    counted = (join_null_safe(lines, mixed, ["_run_file", "_word"], "left_semi").groupBy("_run_file", "_run_line")
               .agg(F.count(F.lit(1)).alias("_size")).withColumn("_single", F.col("_size") == 1))

    pieces = unrepeated.unionByName(counted).withColumns({
        "_chunk": F.floor(F.col("_run_line") / F.lit(bucket_size)),
        "_span": F.floor(F.col("_run_line") / F.lit(LINES_PER_SPAN))})
    order = ["_run_file", "_run_line"]
    starts = assign_ordinals(pieces, order, ["_run_file", "_chunk"], "_start", "_size").withColumn(
        "_shift", F.when(F.col("_single"), F.col("_start") - F.col("_run_line")))
    before = F.lag(F.struct("_span", "_shift")).over(Window.partitionBy("_run_file", "_chunk").orderBy(*order))
    return (starts.withColumn("_before", before)
            .where(F.col("_shift").isNull() | ~F.struct("_span", "_shift").eqNullSafe(F.col("_before")))
            .select(*order, "_span", "_shift", "_start", F.col("_size").alias("_copies")).checkpoint())


def first_appearance_key(
    df: DataFrame,
    value_cols: Sequence[str],
    order_col: str,
    key_col: str,
    keep_nulls: bool = False,
    bucket_size: int = BUCKET_SIZE,
    known: DataFrame | None = None,
    last_key: int = 0,
) -> DataFrame:
    """Distinct values of ``value_cols`` with a dense 1..K surrogate key.

    Keys follow first appearance: the value whose smallest ``order_col`` is
    lowest gets 1. Null is a value of its own when ``keep_nulls`` is set
    (null equals null); otherwise rows with a null in any value column are
    left out. The per-value minimum is a map-side combined aggregate, so a
    value shared by a large share of rows costs no more than any other.

    To extend a dimension, pass the rows it has as ``known`` and its highest
    key as ``last_key``: only values not yet known are returned, with the keys
    that follow.
    """
    src = df if keep_nulls else df.dropna(subset=list(value_cols))
    firsts = src.groupBy(*value_cols).agg(F.min(order_col).alias("_first"))
    if known is not None:
        firsts = join_null_safe(firsts, known.select(*value_cols), value_cols, "left_anti")
    keyed = assign_ordinals(
        firsts.withColumn("_bucket", F.floor(F.col("_first") / F.lit(bucket_size))),
        order=["_first"],
        bucket_cols=["_bucket"],
        out_col=key_col,
    )
    return keyed.select((F.col(key_col) + F.lit(last_key)).cast("long").alias(key_col), *value_cols)


def position_by(df: DataFrame, order: Sequence[Column], out_col: str) -> DataFrame:
    """1-based position of every row in a total order, for a bounded result.

    Only for inputs whose size is bounded by construction (top-k lists,
    one row per group of a small grouping): it numbers the rows in one task.
    """
    return df.withColumn(out_col, F.row_number().over(Window.orderBy(*order)))
