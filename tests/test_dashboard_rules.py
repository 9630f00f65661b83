"""Dashboard filter rules, status changes, baskets and consolidation on small made-up tables."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from strata.operators.sequences import consecutive_values
from strata.plans import dashboard as dash
from strata.plans.medallion import build_dimensions, build_fact, build_silver
from strata.plans.pharmacy import consolidate_sales
from strata.plans.pizza import bought_together

EVENTS = [  # time, truck, status, traffic, delayed, reason, waiting time
    ("2025-01-05 08:00:00", "A", "Delivered", "Clear", 0, "None", 10.0),
    ("2025-01-06 08:00:00", "A", "Delayed", "Heavy", 1, "Weather", 30.0),
    ("2025-01-07 08:00:00", "B", "In Transit", None, 0, "Traffic", None),
    ("2025-02-01 08:00:00", "B", "Delivered", "Clear", 0, "None", 20.0),
    ("2024-01-01 08:00:00", "B", "Delivered", "Clear", 1, "None", 40.0),
    ("bad", "C", "Delivered", "Clear", 0, "None", 50.0),
]


@pytest.fixture(scope="module")
def star(spark):
    rows = [(i + 1, t, a, 1.0, 2.0, 3.0, s, 4.0, 5.0, tr, w, 6.0, 7.0, r, 8.0, 9.0, d)
            for i, (t, a, s, tr, d, r, w) in enumerate(EVENTS)]
    bronze = spark.createDataFrame(rows, (
        "_row_id long, Timestamp string, Asset_ID string, Latitude double, Longitude double, Inventory_Level double, "
        "Shipment_Status string, Temperature double, Humidity double, Traffic_Status string, Waiting_Time double, "
        "User_Transaction_Amount double, User_Purchase_Frequency double, Logistics_Delay_Reason string, "
        "Asset_Utilization double, Demand_Forecast double, Logistics_Delay long"))
    silver = build_silver(bronze, len(rows)).silver
    dims = build_dimensions(silver)
    return dash.Star(build_fact(silver, dims), dims)


def test_status_counts_replace_every_status_filter(star):
    slicers = dash.Slicers(statuses=["Delivered", "Delayed"], years=[2025])
    rows = dash.measures_by(star, ["year", "month", "Shipment_Status"], slicers).collect()
    found = {(r["month"], r["Shipment_Status"]): (r["total_events"], r["avg_wait"], r["delayed_events"], r["delivered_events"],
                                                  r["in_transit_events"], r["delayed_status_events"]) for r in rows}
    assert found == {(1, "Delivered"): (1, 10.0, 0, 1, 1, 1), (1, "Delayed"): (1, 30.0, 1, 1, 1, 1),
                     (2, "Delivered"): (1, 20.0, 0, 1, 0, 0)}
    by_status = {r["Shipment_Status"]: r["delivered_events"] for r in dash.measures_by(star, ["Shipment_Status"]).collect()}
    assert by_status == {"Delivered": 4, "Delayed": 4, "In Transit": 4}


def page(star, **slicers):
    rows = dash.dashboard_page(star, dash.Slicers(**slicers)).collect()
    assert len({r[:3] for r in rows}) == len(rows)
    return {r[:3]: r["value"] for r in rows}


def test_all_panels_obey_the_slicers(star):
    got = page(star, statuses=["Delivered", "In Transit"], assets=["A", "B"], months=[1])
    assert got["fleet", None, "total_assets"] == 2 and got["fleet", None, "delayed_status_events"] == 1
    assert (got["delivery", None, "delayed_events"], got["delivery", None, "undelayed_events"]) == (1, 2)
    assert got["kpi", None, "avg_wait"] == 25.0
    assert {k[1]: v for k, v in got.items() if k[0] == "traffic" and k[2] == "events"} == {"Clear": 2, None: 1}
    assert got["traffic", "Clear", "share"] == pytest.approx(2 / 3)
    assert {k[1:]: v for k, v in got.items() if k[0] == "trend"} == {("1", "avg_wait"): 25.0, ("1", "avg_demand"): 9.0}
    points = dash.geo_points(star, dash.Slicers(statuses=["Delivered"], years=[2025])).collect()
    assert sorted(r["_row_id"] for r in points) == [1, 4]
    # Both years' Januaries are one member; the event without a time has none.
    assert page(star)["trend", "1", "avg_wait"] == pytest.approx(80 / 3)


def test_single_panels_stay_when_nothing_matches(star):
    got = page(star, years=[1999])
    assert {k[0] for k in got} == {"fleet", "delivery", "kpi"} and len(got) == 12
    assert got["kpi", None, "avg_wait"] is None and got["delivery", None, "delayed_events"] == 0


def test_steps_across_spans_and_busy_keys(spark):
    draw = random.Random(4)
    rows = [(k, i, draw.choice("xyz")) for k, n in (("busy", 500), ("one", 1), ("calm", 9)) for i in draw.sample(range(5000), n)]
    expected = {}
    for key in ("busy", "calm"):
        values = [v for _, _, v in sorted(r for r in rows if r[0] == key)]
        for step in zip(values, values[1:]):
            expected[key, *step] = expected.get((key, *step), 0) + 1
    table = spark.createDataFrame(rows, "k string, t long, v string")
    for width in (1, 40, 10000):
        steps = consecutive_values(table, "k", "t", F.floor(F.col("t") / width), "v")
        assert {tuple(r)[:3]: r["times"] for r in steps.collect()} == expected


def test_baskets_with_repeated_lines_and_single_pizzas(spark):
    lines = [(1, "a"), (1, "b"), (1, "b"), (2, "a"), (2, "b"), (2, "c"), (3, "a"), (3, "a"), (4, "B")]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in bought_together(spark.createDataFrame(lines, "order_id long, pizza_name string")).collect()}
    assert found == {("a", "b"): (2, 3, 2, 2 * 4 / 6), ("a", "c"): (1, 3, 1, 4 / 3), ("b", "c"): (1, 2, 1, 2.0)}


def test_consolidated_sales_add_up(spark):
    branches = spark.createDataFrame([(1, "n", "X", "P"), (2, "n", "X", "Q"), (3, "n", "Y", "P")],
                                     "id_sucursal long, nombre_sucursal string, ciudad string, provincia string")
    sales = [(datetime(2024, m, 3, 9), b, u) for m, b, u in [(1, 1, 5), (2, 1, -1), (4, 3, 2), (1, 2, 7), (1, 99, 11)]]
    table = spark.createDataFrame(sales, "fecha_venta timestamp, id_sucursal long, unidades int").withColumn(
        "monto_vendido", F.col("unidades").cast("decimal(18,2)"))
    found = {tuple(r)[:7]: r["unidades"] for r in consolidate_sales(table, branches).collect()}
    assert found["chain", None, None, "year", 2024, None, None] == 24
    assert found["province", "P", None, "year", 2024, None, None] == 6 == found["city", "P", "X", "year", 2024, None, None] + 2
    assert found["city", None, None, "month", 2024, 1, 1] == found["province", None, None, "quarter", 2024, 1, None] == 11
    assert found["city", "Q", "X", "quarter", 2024, 1, None] == 7 and found["city", "P", "X", "quarter", 2024, 1, None] == 4
