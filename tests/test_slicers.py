"""Dashboard slicer rules under several slicer combinations, against SQL over the same star."""

import pytest

from strata.plans import logistics as L
from strata.plans import logistics_sql as Q
from tests.helpers import assert_same_rows, data_dir


def _sql(assets, statuses, years, months):
    def cond(col, values):
        if values is None:
            return "TRUE"
        quoted = ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in values)
        return f"COALESCE({col} IN ({quoted}), FALSE)"

    others = " AND ".join([cond("Asset_ID", assets), cond("year", years), cond("month", months)])
    s = cond("Shipment_Status", statuses)
    asset_dim = "TRUE" if assets is None else cond("Asset_ID", assets)
    return "WITH " + Q.GOLD_CTES + f""",
sliced AS (SELECT *, {s} AS s_ok FROM events WHERE {others})
SELECT count(*) FILTER (WHERE s_ok) AS total_events,
  avg(Waiting_Time) FILTER (WHERE s_ok) AS avg_wait,
  sum(User_Transaction_Amount) FILTER (WHERE s_ok) AS transaction_amount,
  avg(Asset_Utilization) FILTER (WHERE s_ok) AS avg_utilization,
  avg(Inventory_Level) FILTER (WHERE s_ok) AS avg_inventory,
  sum(Demand_Forecast) FILTER (WHERE s_ok) AS total_demand,
  avg(Demand_Forecast) FILTER (WHERE s_ok) AS avg_demand,
  count(*) FILTER (WHERE s_ok AND Logistics_Delay) AS delayed_events,
  CASE WHEN count(*) FILTER (WHERE s_ok) > 0 THEN count(*) FILTER (WHERE s_ok AND Logistics_Delay) / count(*) FILTER (WHERE s_ok) END AS delay_rate,
  count(*) FILTER (WHERE s_ok) - count(*) FILTER (WHERE s_ok AND Logistics_Delay) AS undelayed_events,
  count(*) FILTER (WHERE s_ok AND NOT Logistics_Delay AND length(Logistics_Delay_Reason) > 0) AS reason_mismatch_events,
  count(*) FILTER (WHERE Shipment_Status = 'Delivered') AS delivered_events,
  count(*) FILTER (WHERE Shipment_Status = 'In Transit') AS in_transit_events,
  count(*) FILTER (WHERE Shipment_Status = 'Delayed') AS delayed_status_events,
  (SELECT count(*) FROM dim_activo WHERE {asset_dim}) AS total_assets
FROM sliced"""


CASES = [
    (["TRK-000-0007", "TRK-000-0005"], None, None, [1, 2]),
    (None, ["Delivered", "In Transit"], [2024], None),
    (["TRK-000-0007"], ["Delayed"], [2024, 2025], [6]),
    (["no such truck"], None, None, None),
]


@pytest.mark.parametrize("assets,statuses,years,months", CASES)
def test_slicers_match_sql(spark, assets, statuses, years, months):
    tables = data_dir("odd")
    df = L.sliced_measures(spark, tables, assets=assets, statuses=statuses, years=years, months=months)
    assert_same_rows(df, _sql(assets, statuses, years, months), tables, abs_tol=1e-7)
