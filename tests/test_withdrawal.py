"""Landing files taken back out of silver and the star."""

import pytest
from pyspark.sql import functions as F

from strata.plans import logistics_sql
from strata.plans.logistics import ensure_silver
from strata.plans.medallion import FACT, LayerPaths
from strata.plans.withdrawal import landing_file_withdrawal, without_files
from strata.session import join_path
from tests.helpers import assert_same_rows, data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_silver_and_star_without_the_files(spark, scale):
    tables = data_dir(scale)
    rows = landing_file_withdrawal(spark, tables)
    assert_same_rows(rows, logistics_sql.LANDING_FILE_WITHDRAWAL, tables)
    star = LayerPaths(join_path(ensure_silver(spark, tables).root, "without_files"))
    fact = spark.read.parquet(star.gold(FACT))
    assert sorted(r[0] for r in fact.select("_row_id").collect()) == sorted(r[0] for r in rows.select("_row_id").collect())


def test_one_by_one_and_together_give_the_same_rows(spark):
    layers = ensure_silver(spark, data_dir("odd"))
    silver, bronze = spark.read.parquet(layers.silver), spark.read.parquet(layers.bronze)
    names = [r[0] for r in bronze.select("_source_file").distinct().orderBy("_source_file").collect()]
    first, both = F.col("_source_file").isin(names[::3]), F.col("_source_file").isin(names[::3] + names[1::3])
    together = without_files(silver, bronze, both)
    stepwise = without_files(without_files(silver, bronze, first), bronze, both)
    again = without_files(together, bronze, both)
    expected = sorted(map(str, together.collect()))
    assert expected and sorted(map(str, stepwise.collect())) == expected == sorted(map(str, again.collect()))
