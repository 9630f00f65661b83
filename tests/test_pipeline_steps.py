"""Each layer runs alone from the previous one and fails clearly when it is missing."""

import os
import tempfile

import pytest

from strata.plans import logistics as L
from strata.plans.medallion import LayerPaths, run_bronze, run_gold, run_silver
from strata.sources.tables import MissingInputError, read_table
from tests.helpers import data_dir


def test_missing_layers_name_the_step_to_run_first(spark):
    paths = LayerPaths(tempfile.mkdtemp(prefix="strata-layers-"))
    with pytest.raises(MissingInputError, match="Run the bronze step first"):
        run_silver(spark, paths)
    with pytest.raises(MissingInputError, match="Run the silver step first"):
        run_gold(spark, paths)


def test_missing_input_table_fails_clearly(spark):
    with pytest.raises(MissingInputError, match="shipment_events"):
        read_table(spark, tempfile.mkdtemp(prefix="strata-empty-"), "shipment_events")


def test_layers_run_one_by_one_and_rerun_identically(spark):
    tables = data_dir("sf0.001")
    paths = LayerPaths(tempfile.mkdtemp(prefix="strata-layers-"))
    rows = read_table(spark, tables, "shipment_events")
    run_bronze(rows, paths, L.DEFAULT_RUN_AT)
    first_silver = run_silver(spark, paths)
    first_gold = {r["table_name"]: r["rows"] for r in run_gold(spark, paths).collect()}
    fact_before = sorted(tuple(r) for r in spark.read.parquet(paths.gold("fact_envio_evento")).collect())
    run_bronze(rows, paths, L.DEFAULT_RUN_AT)
    assert run_silver(spark, paths) == first_silver
    assert {r["table_name"]: r["rows"] for r in run_gold(spark, paths).collect()} == first_gold
    fact_after = sorted(tuple(r) for r in spark.read.parquet(paths.gold("fact_envio_evento")).collect())
    assert fact_before == fact_after
    assert os.path.exists(os.path.join(paths.dq_report, "_SUCCESS"))
    csv_files = [f for f in os.listdir(paths.dq_report) if f.endswith(".csv")]
    assert len(csv_files) == 1
    with open(os.path.join(paths.dq_report, csv_files[0])) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "check,count" and len(lines) == 28
