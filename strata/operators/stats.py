"""Column statistics computed on the executors.

Exact quantiles use linear interpolation between the sorted values at
positions floor(p(n-1)) and ceil(p(n-1)). Spark's ``percentile`` is exact
but keeps every distinct value of a column in one buffer, merged in one
task. Here the wanted positions are found by distributed selection: each
pass counts the values of the current bracket in a fixed number of
equal-width buckets (a map-side combined aggregate with a bounded result),
keeps the bucket that holds the wanted position, and stops once a bracket
holds few enough values to rank them directly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.numeric import nan_to_null
from strata.session import shared_root

# A bracket is ranked value by value once it holds at most this many values.
MAX_BRACKET_VALUES = 1 << 20
# Buckets per refinement pass.
SELECTION_BUCKETS = 1 << 12
MAX_PASSES = 64


def _session(df: DataFrame) -> SparkSession:
    return df.sparkSession


def to_long(df: DataFrame, columns: Sequence[str], name_col: str = "column_name",
            value_col: str = "value") -> DataFrame:
    """Unpivot numeric columns into (name, value) rows, skipping null and NaN."""
    pairs = F.explode(
        F.array(*[
            F.struct(F.lit(c).alias(name_col), nan_to_null(F.col(c).cast("double")).alias(value_col))
            for c in columns
        ])
    )
    return df.select(pairs.alias("_p")).select("_p.*").where(F.col(value_col).isNotNull())


def exact_positions(df: DataFrame, columns: Sequence[str], wanted: dict[str, list[int]],
                    stats: dict[str, tuple[int, float, float]],
                    max_values: int = MAX_BRACKET_VALUES,
                    buckets: int = SELECTION_BUCKETS) -> dict[tuple[str, int], float]:
    """The value at each wanted 0-based position of each column's sorted non-null values.

    ``stats`` holds (count, min, max) per column. Returns {(column, position): value}.
    """
    spark = _session(df)
    long = to_long(df, columns)
    # Each target: column, position, and its bracket [lo, hi] with the number
    # of values below it and inside it.
    targets = {}
    for c, positions in wanted.items():
        n, lo, hi = stats[c]
        for pos in positions:
            targets[(c, pos)] = [lo, hi, 0, n]

    for _ in range(MAX_PASSES):
        open_brackets = sorted({(c, b[0], b[1]) for (c, _), b in targets.items()
                                if b[3] > max_values and b[0] < b[1]})
        if not open_brackets:
            break
        table = spark.createDataFrame(
            [(i, c, float(lo), float(hi)) for i, (c, lo, hi) in enumerate(open_brackets)],
            "bid int, column_name string, lo double, hi double")
        width = (F.col("hi") - F.col("lo")) / F.lit(buckets)
        bucket = F.least(F.floor((F.col("value") - F.col("lo")) / width), F.lit(buckets - 1)).cast("int")
        # One row per open bracket and bucket: bounded by brackets × buckets.
        counted = (long.join(F.broadcast(table), "column_name")
                   .where(F.col("value").between(F.col("lo"), F.col("hi")))
                   .groupBy("bid", bucket.alias("bucket"))
                   .agg(F.count(F.lit(1)).alias("cnt"), F.min("value").alias("vmin"),
                        F.max("value").alias("vmax"))
                   .collect())
        per_bracket: dict[int, list] = {}
        for r in counted:
            per_bracket.setdefault(r["bid"], []).append((r["bucket"], r["cnt"], r["vmin"], r["vmax"]))
        index = {b: i for i, b in enumerate(open_brackets)}
        for (c, pos), b in targets.items():
            i = index.get((c, b[0], b[1]))
            if i is None or b[3] <= max_values:
                continue
            seen = b[2]
            for _, cnt, vmin, vmax in sorted(per_bracket.get(i, [])):
                if pos < seen + cnt:
                    targets[(c, pos)] = [vmin, vmax, seen, cnt]
                    break
                seen += cnt

    done = {k: b[0] for k, b in targets.items() if b[0] == b[1]}
    rest = {k: b for k, b in targets.items() if b[0] != b[1]}
    if rest:
        brackets = sorted({(c, b[0], b[1], b[2]) for (c, _), b in rest.items()})
        bids = {br: i for i, br in enumerate(brackets)}
        table = spark.createDataFrame(
            [(i, c, float(lo), float(hi), int(below)) for (c, lo, hi, below), i in bids.items()],
            "bid int, column_name string, lo double, hi double, below long")
        want = spark.createDataFrame(
            [(bids[(c, b[0], b[1], b[2])], c, int(pos)) for (c, pos), b in rest.items()],
            "bid int, column_name string, pos long")
        values = (long.join(F.broadcast(table), "column_name")
                  .where(F.col("value").between(F.col("lo"), F.col("hi")))
                  .groupBy("bid", "below", "value").agg(F.count(F.lit(1)).alias("cnt")))
        w = Window.partitionBy("bid").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = values.withColumn("_end", F.col("below") + F.sum("cnt").over(w)).withColumn(
            "_start", F.col("_end") - F.col("cnt"))
        picked = (ranked.join(F.broadcast(want), "bid")
                  .where((F.col("_start") <= F.col("pos")) & (F.col("pos") < F.col("_end")))
                  .select("column_name", "pos", "value").collect())
        for r in picked:
            done[(r["column_name"], r["pos"])] = r["value"]
    return done


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact, linearly interpolated quantiles of each column.

    Returns one row per column: ``column_name``, ``n`` (non-null count) and one
    double column ``q<i>`` per probability (null when the column is empty).
    """
    spark = _session(df)
    clean = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    row = clean.agg(*[F.struct(F.count(c).alias("n"), F.min(c).alias("lo"), F.max(c).alias("hi")).alias(c)
                      for c in columns]).first()
    stats = {c: (row[c]["n"], row[c]["lo"], row[c]["hi"]) for c in columns}
    wanted = {}
    for c in columns:
        n = stats[c][0]
        if n:
            wanted[c] = sorted({k for p in probs for k in (math.floor(p * (n - 1)), math.ceil(p * (n - 1)))})
    values = exact_positions(clean, [c for c in columns if c in wanted], wanted, stats) if wanted else {}
    out = []
    for c in columns:
        n = stats[c][0]
        qs = []
        for p in probs:
            if not n:
                qs.append(None)
                continue
            h = p * (n - 1)
            lo_v, hi_v = values[(c, math.floor(h))], values[(c, math.ceil(h))]
            qs.append(lo_v + (h - math.floor(h)) * (hi_v - lo_v))
        out.append((c, int(n), *qs))
    schema = T.StructType([
        T.StructField("column_name", T.StringType()),
        T.StructField("n", T.LongType()),
        *[T.StructField(f"q{j}", T.DoubleType()) for j in range(len(probs))],
    ])
    return spark.createDataFrame(out, schema)


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Quantiles from a mergeable sketch: each value is a real value of the column
    whose rank is within n / ``accuracy`` of the requested rank."""
    row = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.percentile_approx(nan_to_null(F.col(c).cast("double")), list(probs), accuracy).alias("qs"))
        for c in columns
    ]))
    return df.agg(row.alias("_r")).select("_r.*").select(
        "column_name", *[F.col("qs")[j].alias(f"q{j}") for j in range(len(probs))]
    )


def iqr_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Quartiles, median, IQR and the k·IQR fences of each column (exact)."""
    q = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    iqr = F.col("q2") - F.col("q0")
    return q.select(
        "column_name",
        F.col("q0").alias("q1"),
        F.col("q1").alias("median"),
        F.col("q2").alias("q3"),
        iqr.alias("iqr"),
        (F.col("q0") - F.lit(k) * iqr).alias("lower_fence"),
        (F.col("q2") + F.lit(k) * iqr).alias("upper_fence"),
    )


def fence_map(fences: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """Fences as driver-side literals: one small row per column."""
    return {r["column_name"]: (r["lower_fence"], r["upper_fence"]) for r in fences.collect()}


def outside(col: Column, lower: float | None, upper: float | None) -> Column:
    """Strictly outside the fences; false for null values or undefined fences."""
    if lower is None or upper is None:
        return F.lit(False)
    return F.coalesce((col < F.lit(lower)) | (col > F.lit(upper)), F.lit(False))


def boxplot_stats(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (furthest values inside the fences) and outlier count."""
    fences = iqr_fences(df, columns, k)
    fmap = fence_map(fences)
    aggs = []
    for c in columns:
        lo, hi = fmap.get(c, (None, None))
        x = nan_to_null(F.col(c).cast("double"))
        if lo is None:
            aggs += [F.lit(None).cast("double"), F.lit(None).cast("double"), F.lit(0).cast("long")]
        else:
            aggs += [
                F.min(F.when(x >= F.lit(lo), x)),
                F.max(F.when(x <= F.lit(hi), x)),
                F.count_if((x < F.lit(lo)) | (x > F.lit(hi))),
            ]
    packed = df.agg(F.array(*[
        F.struct(F.lit(c).alias("column_name"), aggs[3 * i].alias("lower_whisker"),
                 aggs[3 * i + 1].alias("upper_whisker"), aggs[3 * i + 2].cast("long").alias("outliers"))
        for i, c in enumerate(columns)
    ]).alias("_a")).select(F.explode("_a").alias("_r")).select("_r.*")
    return fences.join(packed, "column_name").select(
        "column_name", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of each column."""
    q = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    basic = df.agg(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.count(x).alias("count"),
            F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std"),
            F.min(x).alias("min"),
            F.max(x).alias("max"),
        )
        for c in columns
        for x in [nan_to_null(F.col(c).cast("double"))]
    ]).alias("_a")).select(F.explode("_a").alias("_r")).select("_r.*")
    return basic.join(q, "column_name").select(
        "column_name", F.col("count").cast("long").alias("count"), "mean", "std", "min",
        F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max")


def corr_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are present.

    Null when fewer than two such rows exist or a column is constant over
    them; the diagonal is 1 wherever defined. Each row is expanded into one
    entry per unordered pair and aggregated by pair (map-side combined, so
    the shuffle carries one partial per pair and task).
    """
    spark = _session(df)
    xs = {c: nan_to_null(F.col(c).cast("double")) for c in columns}
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    entries = F.explode(F.array(*[
        F.struct(F.lit(a).alias("col_x"), F.lit(b).alias("col_y"),
                 F.when(xs[b].isNotNull(), xs[a]).alias("x"), F.when(xs[a].isNotNull(), xs[b]).alias("y"))
        for a, b in pairs
    ]))
    per_pair = (df.select(entries.alias("_e")).select("_e.*")
                .groupBy("col_x", "col_y")
                .agg(F.try_divide(F.covar_samp("x", "y"), F.stddev_samp("x") * F.stddev_samp("y")).alias("corr")))
    # Every ordered pair appears, even without data: len(columns)² rows.
    grid = spark.createDataFrame([(a, b, a if i <= j else b, b if i <= j else a)
                                  for i, a in enumerate(columns) for j, b in enumerate(columns)],
                                 "col_x string, col_y string, _px string, _py string")
    joined = grid.join(per_pair.withColumnRenamed("col_x", "_px").withColumnRenamed("col_y", "_py"),
                       ["_px", "_py"], "left")
    return joined.select(
        "col_x", "col_y",
        F.when(F.col("col_x") == F.col("col_y"), F.when(F.col("corr").isNotNull(), F.lit(1.0)))
        .otherwise(F.col("corr")).alias("corr"))


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width bin counts from minimum to maximum, empty bins included.

    A constant column spans its value ± 0.5. The bin of x is
    floor(bins·(x − lo)/(hi − lo)). Close to an edge, where rounding could
    matter, exact decimal arithmetic decides, so that a value on an edge goes to
    the upper bin; the maximum is counted in the last bin. Columns without
    values give no rows.
    """
    spark = _session(df)
    dec = T.DecimalType(24, 8)
    ranges = df.agg(*[
        F.struct(F.min(x).alias("lo"), F.max(x).alias("hi")).alias(c)
        for c in columns for x in [nan_to_null(F.col(c).cast("double"))]
    ]).first()
    bounds = []
    for c in columns:
        lo, hi = ranges[c]["lo"], ranges[c]["hi"]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        bounds.append((c, float(lo), float(hi)))
    if not bounds:
        return spark.createDataFrame([], "column_name string, bin int, lower double, upper double, count long")
    # One expression for the values of all columns: one for each column makes
    # code too long for the JVM to compile.
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(c).cast("double")).alias("x"),
                 F.lit(lo).alias("lo"), F.lit(hi).alias("hi"))
        for c, lo, hi in bounds
    ])).alias("_v")).select("_v.*").where("x IS NOT NULL")
    x, lo, hi = F.col("x"), F.col("lo"), F.col("hi")
    position = F.lit(bins) * (x - lo) / (hi - lo)
    guess = F.floor(position).cast("int")
    # More than the rounding of doubles and of the eight decimals can shift a position.
    margin = F.lit(1e-9) + F.lit(bins) * (F.lit(4e-8) + (F.abs(lo) + F.abs(hi)) * F.lit(1e-15)) / (hi - lo)
    clear = (position - guess > margin) & (guess + 1 - position > margin)
    # An integer guess leaves all eight decimals to the products below.
    # Correct the floating-point guess by one step either way, exactly;
    # values too large for the decimal type keep the guess.
    span = hi.try_cast(dec) - lo.try_cast(dec)
    scaled = (x.try_cast(dec) - lo.try_cast(dec)) * F.lit(bins)
    exact = (F.when(clear, guess)
             .when(scaled.isNull() | span.isNull(), guess)
             .when(scaled >= (guess + 1) * span, guess + 1)
             .when(scaled < guess * span, guess - 1)
             .otherwise(guess))
    counted = (values.groupBy("column_name", F.least(exact, F.lit(bins - 1)).cast("int").alias("bin"))
               .agg(F.count(F.lit(1)).alias("count")))
    # All bins of all columns: len(columns) × bins rows, built on the driver.
    grid = spark.createDataFrame(
        [(c, b, lo + b * ((hi - lo) / bins), (hi - lo) / bins) for c, lo, hi in bounds for b in range(bins)],
        "column_name string, bin int, lower double, width double",
    )
    return grid.join(counted, ["column_name", "bin"], "left").select(
        "column_name", "bin", "lower", (F.col("lower") + F.col("width")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Nulls per column (NaN counts as null in floating columns), in column order."""
    columns = list(columns or df.columns)
    types = dict(df.dtypes)

    def missing(c: str) -> Column:
        if types[c] in ("double", "float"):
            return F.col(c).isNull() | F.isnan(F.col(c))
        return F.col(c).isNull()

    return df.agg(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.count_if(missing(c)).cast("long").alias("nulls"))
        for c in columns
    ]).alias("_a")).select(F.explode("_a").alias("_r")).select("_r.*")


def column_profile(df: DataFrame) -> DataFrame:
    """Position, name, Spark type name and non-null count of each column."""
    return df.agg(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 F.lit(t).alias("data_type"), F.count(F.col(c)).cast("long").alias("non_null"))
        for i, (c, t) in enumerate(df.dtypes)
    ]).alias("_a")).select(F.explode("_a").alias("_r")).select("_r.*")


def duplicate_summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """rows, distinct_rows and duplicate_rows (rows repeating an earlier row).

    Nulls compare equal and so does NaN; the distinct count is a map-side
    combined aggregate, so heavily repeated rows cost no more than others. Rows
    are told apart by the first half of the SHA-256 digest of their values, which
    takes far less of a task's memory than the values.
    """
    columns = list(columns or df.columns)
    floating = {c for c, kind in df.dtypes if kind in ("double", "float")}
    # Adding zero makes -0.0 equal to 0.0.
    values = F.to_json(F.struct(*[(F.col(c) + F.lit(0.0) if c in floating else F.col(c)).alias(c) for c in columns]))
    per_row = df.groupBy(F.substring(F.unhex(F.sha2(values, 256)), 1, 16).alias("_digest")).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    ).select(
        F.coalesce("rows", F.lit(0)).alias("rows"),
        "distinct_rows",
        (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).alias("duplicate_rows"),
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency of each non-null value per column, ranked by count then value.

    Ranks come from a distributed sort rather than one window per column, so
    a column with a huge number of distinct values is ranked by many tasks:
    the counted values are range-partitioned in rank order, each row's
    position inside its sorted partition is recorded, the result is
    checkpointed (so every later use sees the same partitions), and each
    partition's offset comes from a running sum over the small table of
    partition sizes.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ]))
    counted = (
        df.select(pairs.alias("_p")).select("_p.*").where(F.col("value").isNotNull())
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("long").alias("count"))
    )
    order = [F.col("column_name").asc(), F.col("count").desc(), F.col("value").asc()]
    shared_root(df.sparkSession)
    located = (
        counted.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
        .checkpoint(eager=True)
    )
    # One row per partition.
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    placed = located.join(F.broadcast(offsets), "_part").withColumn("_pos", F.col("_offset") + F.col("_local"))
    # One row per column.
    starts = placed.groupBy("column_name").agg(F.min("_pos").alias("_first"))
    return placed.join(F.broadcast(starts), "column_name").select(
        "column_name", "value", "count", (F.col("_pos") - F.col("_first") + 1).cast("int").alias("rank"))
