"""Column statistics on made-up values."""

from pyspark.sql import functions as F

from strata.operators.stats import duplicate_summary, histogram


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().treeString()


def test_histogram_decides_edges_in_one_expression(spark):
    df = spark.range(11).select((F.col("id") / 10).alias("a"), (F.col("id") / 10 + 5).alias("b"), F.col("id").alias("c"))
    counts = {c: [r["count"] for r in histogram(df, [c], 10).orderBy("bin").collect()] for c in df.columns}
    assert set(map(tuple, counts.values())) == {(1,) * 9 + (2,)}
    decimals = [_plan(histogram(df, cols, 10)).count("decimal(24,8)") for cols in (["a"], ["a", "b", "c"])]
    assert decimals[0] == decimals[1] > 0


def test_duplicate_count_keeps_digests_instead_of_rows(spark):
    rows = [("a", None, 0.0), ("a", None, -0.0), (None, "a", 0.0), ("a", None, float("nan")), ("a", None, float("nan")),
            ("a", "", None), ("a", None, None), ("NaN", None, None)]
    df = spark.createDataFrame(rows, "x string, y string, z double")
    summary = duplicate_summary(df)
    assert tuple(summary.first()) == (8, 6, 2)
    assert "Exchange hashpartitioning" in _plan(summary) and "Exchange hashpartitioning(x" not in _plan(summary)
