"""Landing CSV parsing against a plain-Python reading of the same lines."""

import csv
import io

import pandas as pd
import pytest

from strata.functions.text import NULL_TOKENS
from strata.plans import logistics as L
from strata.sources.landing import parse_landing
from strata.sources.tables import MissingInputError
from tests.helpers import data_dir


def _expected(lines: pd.DataFrame, first_only: bool, run_at: str):
    files = sorted(lines["file_name"].unique())
    if first_only:
        files = files[:1]
    records = []
    names = []
    for f in files:
        part = lines[lines["file_name"] == f].sort_values("line_no")
        header = part[part["line_no"] == 1]["line"].iloc[0].split(",")
        for n in header:
            if n not in names:
                names.append(n)
        for _, row in part[part["line_no"] > 1].iterrows():
            if row["line"] == "":
                continue
            fields = next(csv.reader(io.StringIO(row["line"])))
            rec = {n: (fields[i] if i < len(fields) else None) for i, n in enumerate(header)}
            rec = {k: (None if v in NULL_TOKENS else v) for k, v in rec.items()}
            records.append((f, row["line_no"], rec))

    def kind(col):
        vals = [r[2].get(col) for r in records if r[2].get(col) is not None]
        def is_int(v):
            try:
                int(v)
                return v.strip().lstrip("+-").isdigit()
            except ValueError:
                return False
        def is_num(v):
            try:
                float(v)
                return True
            except ValueError:
                return False
        if all(is_int(v) for v in vals):
            return int
        if all(is_num(v) for v in vals):
            return float
        return str

    kinds = {n: kind(n) for n in names}
    out = []
    for i, (f, _, rec) in enumerate(records):
        vals = [None if rec.get(n) is None else kinds[n](rec[n]) for n in names]
        out.append((i + 1, *vals, f, run_at))
    return ["_row_id", *names, "_source_file", "_ingested_at"], out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("first_only", [True, False])
def test_landing_matches_plain_csv_reading(spark, scale, first_only):
    tables = data_dir(scale)
    lines = pd.read_parquet(f"{tables}/landing_lines.parquet")
    cols, expected = _expected(lines, first_only, L.DEFAULT_RUN_AT)
    fn = L.landing_first_file_ingest if first_only else L.landing_folder_ingest
    df = fn(spark, tables)
    assert df.columns == cols
    got = [tuple(r) for r in df.orderBy("_row_id").collect()]
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g == pytest.approx(e) if False else all(
            (a == b) or (isinstance(a, float) and isinstance(b, float) and abs(a - b) < 1e-9)
            for a, b in zip(g, e)), (g, e)


def test_quoted_fields_and_headers_matched_by_name(spark):
    # Made-up landing text for the test: two files with different column orders.
    rows = [
        ("b.csv", 1, "x,y"), ("b.csv", 2, '"a ""b"", c",2'), ("b.csv", 3, ""),
        ("a.csv", 1, "y,x"), ("a.csv", 2, "1,NA"), ("a.csv", 3, "3, padded "),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    out = parse_landing(lines, "t").orderBy("_row_id").collect()
    assert [(r["_row_id"], r["x"], r["y"], r["_source_file"]) for r in out] == [
        (1, None, 1, "a.csv"), (2, " padded ", 3, "a.csv"), (3, 'a "b", c', 2, "b.csv")]


def test_no_landing_file_fails_clearly(spark):
    empty = spark.createDataFrame([], "file_name string, line_no long, line string")
    with pytest.raises(MissingInputError, match="no CSV file"):
        parse_landing(empty, "t")
