"""The declared schema of shipment files, and a check that a table follows it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.sources.tables import InvalidInputError

# The source columns of a shipment file in their usual order, with their types.
SHIPMENT_COLUMNS = {
    "Timestamp": "string",
    "Asset_ID": "string",
    "Latitude": "double",
    "Longitude": "double",
    "Inventory_Level": "double",
    "Shipment_Status": "string",
    "Temperature": "double",
    "Humidity": "double",
    "Traffic_Status": "string",
    "Waiting_Time": "double",
    "User_Transaction_Amount": "double",
    "User_Purchase_Frequency": "double",
    "Logistics_Delay_Reason": "string",
    "Asset_Utilization": "double",
    "Demand_Forecast": "double",
    "Logistics_Delay": "bigint",
}


def check_schema(rows: DataFrame, expected: dict[str, str] = SHIPMENT_COLUMNS) -> DataFrame:
    """The same rows, if they have the expected columns with the expected types; otherwise fail naming those that differ."""
    found = dict(rows.dtypes)
    wrong = [f"{name} is {found.get(name, 'missing')}, not {kind}" for name, kind in expected.items() if found.get(name) != kind]
    if wrong:
        raise InvalidInputError("The shipment table doesn't fit its declared schema: " + "; ".join(wrong))
    return rows
