"""Real CSV files: the folder reader agrees with the landing-text parser on the same content."""

import os
import tempfile

import pandas as pd
import pytest

from strata.sources.csv_files import read_csv_folder, read_first_csv
from strata.sources.landing import parse_first_file, parse_landing
from strata.sources.tables import MissingInputError
from tests.helpers import data_dir


def _write_files(lines: pd.DataFrame) -> str:
    folder = tempfile.mkdtemp(prefix="strata-csv-test-")
    for name, part in lines.groupby("file_name"):
        text = "\n".join(part.sort_values("line_no")["line"]) + "\n"
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    return folder


def _rows(df):
    return [tuple(r) for r in df.orderBy("_row_id").collect()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_folder_reader_matches_text_parser(spark, scale):
    lines = pd.read_parquet(os.path.join(data_dir(scale), "landing_lines.parquet"))
    folder = _write_files(lines)
    text = spark.createDataFrame(lines)
    assert _rows(read_csv_folder(spark, folder, "t")) == _rows(parse_landing(text, "t"))
    assert _rows(read_first_csv(spark, folder, "t")) == _rows(parse_first_file(text, "t"))


def test_empty_folder_fails_clearly(spark):
    with pytest.raises(MissingInputError, match="No CSV file"):
        read_first_csv(spark, tempfile.mkdtemp(prefix="strata-csv-empty-"), "t")


def test_row_ids_follow_line_order_across_many_splits(spark):
    folder = tempfile.mkdtemp(prefix="strata-csv-splits-")
    with open(os.path.join(folder, "b.csv"), "w") as fh:
        fh.write("k,v\n" + "".join(f"{i},row {i}\n" for i in range(3000)))
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("k,v\n" + "".join(f"{i},first {i}\n" for i in range(500)))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.option("header", True).csv(folder).rdd.getNumPartitions() > 4
        df = read_csv_folder(spark, folder, "t")
        rows = [(r["_row_id"], r["_source_file"], r["k"]) for r in df.orderBy("_row_id").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    expected = [("a.csv", i) for i in range(500)] + [("b.csv", i) for i in range(3000)]
    assert rows == [(n + 1, f, k) for n, (f, k) in enumerate(expected)]
