"""CSV records over several lines, and loads that must fit the declared schema. All landing text here is made up."""

import csv
import io
import os
import random
import tempfile

import pytest

from strata.functions.text import NULL_TOKENS
from strata.plans.logistics import landing_folder_ingest, landing_schema_ingest, load_landing_records
from strata.sources.records import typed_records
from strata.sources.shipments import SHIPMENT_COLUMNS, check_schema
from strata.sources.tables import InvalidInputError, MissingInputError
from tests.helpers import data_dir

COLUMNS = {"name": "string", "size": "double", "note": "string", "n": "bigint"}


def as_lines(spark, files):
    rows = [(name, i, line) for name, text in files.items() for i, line in enumerate(text.split("\n"), 1)]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def made_up_file(seed):
    draw, out = random.Random(seed), io.StringIO()
    header = draw.sample(list(COLUMNS), len(COLUMNS))
    writer = csv.writer(out, lineterminator="\n")
    writer.writerow(header)
    for _ in range(60):
        row = {"name": draw.choice(["a", 'say "x"', "two\nlines", 'a\n\n"b",\n', "", " pad ", '"', ","]),
               "size": draw.choice(["1.5", "NA", "", "2"]), "note": draw.choice(["\n", "z", "None"]), "n": str(draw.randint(0, 9))}
        writer.writerow([row[c] for c in header])
        out.write("\n" * draw.choice([0, 0, 1]))
    return out.getvalue()


@pytest.mark.parametrize("lines_per_run", [1, 7, 1 << 18])
def test_equals_a_csv_reader(spark, lines_per_run):
    files = {f"f{i}.csv": made_up_file(i) for i in range(3)}
    expected = []
    for name in sorted(files):
        for record in csv.DictReader(io.StringIO(files[name], newline="")):
            v = {k: None if x in NULL_TOKENS else x for k, x in record.items()}
            expected.append((len(expected) + 1, v["name"], v["size"] and float(v["size"]), v["note"], int(v["n"]), name))
    rows = typed_records(as_lines(spark, files), COLUMNS, "t", lines_per_run).orderBy("_row_id").collect()
    assert [tuple(r)[:6] for r in rows] == expected
    assert all(r["_problem"] is None for r in rows)


HEADER = ",".join(SHIPMENT_COLUMNS)
GOOD = "2024-01-01 08:00:00,T1,1,2,3,Delivered,4,5,Clear,6,7,8,\"flat\ntyre\",9,10,1"


def test_a_bad_file_is_named_and_keeps_the_table(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="strata-test-"), "bronze")
    loaded = load_landing_records(as_lines(spark, {"a.csv": f"{HEADER}\n{GOOD}\n\n2024-01-02 08:00:00,T2"}), path).orderBy("_row_id")
    rows = loaded.collect()
    assert [(r["_row_id"], r["Asset_ID"], r["Logistics_Delay_Reason"], r["Logistics_Delay"]) for r in rows] == [
        (1, "T1", "flat\ntyre", 1), (2, "T2", None, None)]
    faults = {
        "surplus fields": f"{HEADER}\n{GOOD},",
        "never closed": f'{HEADER}\n{GOOD}\n"',
        "the header": f"{HEADER},more\n{GOOD}",
        "Latitude is no double": f"{HEADER}\n{GOOD.replace(',1,', ',north,', 1)}",
        "Logistics_Delay is no bigint": f"{HEADER}\n{GOOD}.5",
    }
    for message, text in faults.items():
        with pytest.raises(InvalidInputError, match=f"b.csv.*{message}"):
            load_landing_records(as_lines(spark, {"a.csv": f"{HEADER}\n{GOOD}", "b.csv": text}), path)
        assert spark.read.parquet(path).orderBy("_row_id").collect() == rows
    with pytest.raises(MissingInputError, match="no CSV file"):
        load_landing_records(as_lines(spark, {"a.csv": ""}).limit(0), path)


def test_files_without_line_breaks_load_as_before(spark):
    tables = data_dir("sf0.01")
    old = landing_folder_ingest(spark, tables)
    new = landing_schema_ingest(spark, tables)
    assert dict(new.dtypes) == {"_row_id": "bigint", **SHIPMENT_COLUMNS, "_source_file": "string", "_ingested_at": "string"}
    old = old.select(*[old[c].cast(kind) for c, kind in new.dtypes])
    assert old.exceptAll(new).isEmpty() and new.exceptAll(old).isEmpty()


def test_a_changed_column_type_is_noticed(spark):
    rows = spark.createDataFrame([], ", ".join(f"{c} {k}" for c, k in SHIPMENT_COLUMNS.items()))
    assert check_schema(rows) is rows
    with pytest.raises(InvalidInputError, match="Latitude is string, not double"):
        check_schema(rows.withColumn("Latitude", rows["Latitude"].cast("string")))
