"""Plan checks: every query stays JVM-side (no Python UDF anywhere in its plan)."""

import pytest

from strata.plans import dashboard as dash
from strata.plans import logistics, pharmacy, pizza, shapes
from tests.helpers import data_dir

QUERIES = [
    logistics.monthly_trend, logistics.dashboard_measures, logistics.measures_by_asset, logistics.geo_points,
    logistics.waiting_time_outliers, logistics.shipment_null_counts, logistics.shipment_duplicate_count,
    logistics.active_assets_by_month_approx, logistics.late_arrival_profile, logistics.quality_by_landing_day,
    logistics.landing_folder_ingest, logistics.gold_fact_events,
    pizza.pizza_clean, pizza.pizza_rank_by_total_price, pizza.pizza_revenue_by_month_category,
    shapes.shapes_mean_size_by_color, pharmacy.units_by_branch_month, pharmacy.sales_rollup_branch_period,
    pharmacy.sales_by_classification, pharmacy.branch_product_mix,
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_in_plan(spark, query):
    plan = query(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_fact_scan_reads_only_needed_columns(spark):
    plan = logistics.measures_by_asset(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    # The fact is the only table holding both the asset and the delay key.
    fact_scans = [line for line in plan.splitlines()
                  if "FileScan" in line and "asset_key" in line and "delay_key" in line]
    assert fact_scans, plan
    for line in fact_scans:
        assert "Temperature" not in line and "Humidity" not in line and "Latitude" not in line, line


def test_the_fact_is_summed_before_dimensions_are_joined(spark):
    star = logistics.star(spark, data_dir("sf0.001"))
    plan = dash.monthly_trend(star)._jdf.queryExecution().optimizedPlan().toString()
    # Plans print from the top down.
    assert plan.index("Join LeftOuter") < plan.index("Aggregate [time_id"), plan


def test_the_whole_page_reads_the_fact_once(spark):
    page = logistics.dashboard_page(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and "asset_key" in line and "delay_key" in line for line in page.splitlines()) == 1, page
