"""Each logistics query against its reference SQL, on the small and the dirty tables."""

import pytest

from strata.plans import logistics as L
from strata.plans import logistics_sql as Q
from tests.helpers import assert_same_rows, data_dir

CASES = [
    (L.bronze_ingest, Q.BRONZE_INGEST),
    (L.silver_clean, Q.SILVER_CLEAN),
    (L.silver_dq_report, Q.SILVER_DQ_REPORT),
    (L.gold_dim_time, Q.GOLD_DIM_TIME),
    (L.gold_dim_asset, Q.GOLD_DIM_ASSET),
    (L.gold_dim_shipment_status, Q.GOLD_DIM_SHIPMENT_STATUS),
    (L.gold_dim_traffic, Q.GOLD_DIM_TRAFFIC),
    (L.gold_dim_delay, Q.GOLD_DIM_DELAY),
    (L.gold_fact_events, Q.GOLD_FACT_EVENTS),
    (L.gold_star_publish, Q.GOLD_STAR_PUBLISH),
    (L.gold_fk_check, Q.GOLD_FK_CHECK),
    (L.layered_refresh_counts, Q.LAYERED_REFRESH_COUNTS),
    (L.dashboard_measures, Q.DASHBOARD_MEASURES),
    (L.sliced_measures, Q.SLICED_MEASURES),
    (L.measures_by_asset, Q.MEASURES_BY_ASSET),
    (L.measures_by_month_status, Q.MEASURES_BY_MONTH_STATUS),
    (L.dashboard_page, Q.DASHBOARD_PAGE),
    (L.status_transitions, Q.STATUS_TRANSITIONS),
    (L.monthly_trend, Q.MONTHLY_TREND),
    (L.fleet_summary, Q.FLEET_SUMMARY),
    (L.delay_breakdown, Q.DELAY_BREAKDOWN),
    (L.traffic_share, Q.TRAFFIC_SHARE),
    (L.kpi_cards, Q.KPI_CARDS),
    (L.geo_points, Q.GEO_POINTS),
    (L.delay_by_weekday_hour, Q.DELAY_BY_WEEKDAY_HOUR),
    (L.reason_mismatch_by_asset, Q.REASON_MISMATCH_BY_ASSET),
    (L.shipment_null_counts, Q.SHIPMENT_NULL_COUNTS),
    (L.shipment_duplicate_count, Q.SHIPMENT_DUPLICATE_COUNT),
    (L.measure_quantiles, Q.MEASURE_QUANTILES),
    (L.measure_boxplot_stats, Q.MEASURE_BOXPLOT_STATS),
    (L.shipment_describe_measures, Q.SHIPMENT_DESCRIBE_MEASURES),
    (L.measure_corr_matrix, Q.MEASURE_CORR_MATRIX),
    (L.measure_histogram, Q.MEASURE_HISTOGRAM),
    (L.waiting_time_outliers, Q.WAITING_TIME_OUTLIERS),
    (L.top_waiting_outliers, Q.TOP_WAITING_OUTLIERS),
    (L.shipment_value_counts, Q.SHIPMENT_VALUE_COUNTS),
    (L.late_arrival_profile, Q.LATE_ARRIVAL_PROFILE),
    (L.asset_daily_activity, Q.ASSET_DAILY_ACTIVITY),
    (L.quality_by_landing_day, Q.QUALITY_BY_LANDING_DAY),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, scale, query, sql):
    tables = data_dir(scale)
    assert_same_rows(query(spark, tables), sql, tables, rel_tol=1e-9, abs_tol=1e-7)
