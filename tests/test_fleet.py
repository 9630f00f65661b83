"""The current row of each truck, over batches that repeat and arrive late."""

from strata.streaming.fleet import FleetMerge

SCHEMA = ("_landing_file string, _line long, Timestamp string, Asset_ID string, Latitude double, Longitude double, "
          "Inventory_Level double, Shipment_Status string, Temperature double, Humidity double, Traffic_Status string, "
          "Waiting_Time double, User_Transaction_Amount double, User_Purchase_Frequency double, "
          "Logistics_Delay_Reason string, Asset_Utilization double, Demand_Forecast double, Logistics_Delay long")


def _batch(spark, file, *events):
    # Made-up events: time, truck, waiting time.
    return spark.createDataFrame(
        [(file, i, time, truck, None, None, None, "Delayed", None, None, "Clear", wait, None, None, None, None, None, 1)
         for i, (time, truck, wait) in enumerate(events)], SCHEMA)


def test_late_and_repeated_batches_keep_the_latest_event(spark, tmp_path):
    merge = FleetMerge(str(tmp_path))
    first = _batch(spark, "a", ("2024-05-02 10:00:00", "T1", 1.0), ("2024-05-01 10:00:00", "T2", 2.0),
                   ("2024-05-01 10:00:00", None, 3.0), ("no time", "T3", 4.0))
    late = _batch(spark, "b", ("2024-05-01 09:00:00", "T1", 5.0), ("2024-05-03 10:00:00", "T2", None),
                  ("2024-05-02 10:00:00", "T1", 6.0))
    merge(first, 0)
    for _ in range(2):  # the second run stands for a batch repeated after a failure
        merge(late, 1)
        now = {r["Asset_ID"]: (str(r["Timestamp"]), r["Waiting_Time"]) for r in merge.current(spark).collect()}
        assert now == {"T1": ("2024-05-02 10:00:00", 1.0), "T2": ("2024-05-03 10:00:00", None)}
