"""Row numbers in file order."""

import random

import pytest
from pyspark.sql import functions as F

from strata.operators.ordinals import file_order_row_id, line_words


@pytest.mark.parametrize("max_runs", [1_000_000, 0])
def test_row_ids_with_gaps_and_repeated_lines(spark, max_runs):
    # Made-up lines of three files: some missing, some repeated, some beyond the first span.
    rnd = random.Random(5)
    lines = [(f, n) for f in ("b", "a", "c") for n in range(990, 1060) if rnd.random() > 0.2
             for _ in range(rnd.choice([1, 1, 1, 1, 3]))]
    rnd.shuffle(lines)
    df = spark.createDataFrame([(f, n, f"{f}{n}") for f, n in lines], "f string, l long, v string")
    out = file_order_row_id(df, "f", "l", bucket_size=16, max_runs=max_runs).orderBy("_row_id").collect()
    assert [tuple(r) for r in out] == [(i + 1, f, n, f"{f}{n}") for i, (f, n) in enumerate(sorted(lines))]


def test_unrepeated_lines_are_numbered_where_they_are_read(spark):
    df = spark.range(5000).select(F.lit("a").alias("f"), (F.col("id") + 2).alias("l"), F.spark_partition_id().alias("read_by"))
    numbered = file_order_row_id(df, "f", "l").withColumn("task", F.spark_partition_id()).collect()
    assert len(numbered) == 5000 and all(r["_row_id"] == r["l"] - 1 and r["task"] == r["read_by"] for r in numbered)



def test_lines_are_gathered_in_words(spark):
    # Made-up lines of one file, one of them repeated.
    df = spark.range(2, 6402).select(F.lit("a").alias("f"), F.col("id").alias("l"))
    words = line_words(df.unionByName(df.where("l = 700")), "f", "l")
    assert words.count() == 101
    assert [r["_word"] for r in words.where("bit_count(_bits) <> _size").collect()] == [700 // 64]


def test_missing_lines_are_numbered_first(spark):
    # Made-up lines; some name no file or no line.
    lines = [("a", 1), (None, 3), ("a", None), ("a", 130), ("b", 2), (None, 3), ("b", 3)]
    df = spark.createDataFrame(lines, "f string, l long")
    out = file_order_row_id(df, "f", "l").orderBy("_row_id").collect()
    expected = [(None, 3), (None, 3), ("a", None), ("a", 1), ("a", 130), ("b", 2), ("b", 3)]
    assert [tuple(r) for r in out] == [(i + 1, *r) for i, r in enumerate(expected)]


def test_repeated_and_missing_lines_at_the_edges_of_words_and_spans(spark):
    lines = [n for n in range(2, 2200) if n not in (5, 64, 128, 191, 1100, 2047)]
    lines = sorted(lines + [2, 63, 63, 127, 192, 1023, 1024, 2048, 2199])
    rows = spark.createDataFrame([("a.csv", n) for n in reversed(lines)], "f string, n long")
    numbered = file_order_row_id(rows, "f", "n").orderBy("_row_id").collect()
    assert [(r["_row_id"], r["n"]) for r in numbered] == list(enumerate(lines, 1))
