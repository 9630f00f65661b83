"""Dashboard measures over the gold star.

An event is a fact row; its attributes come from the dimensions through the
surrogate keys. Measures are kept as sums that can be merged: the fact is
first summed per surrogate key, so the dimensions that a query reads are
joined to the sums and not to every event, and the sums are then merged per
attribute value.

Filter rules follow the dashboard: the shipment-status counts replace any
status slicer with their own status (they see every status), and the asset
count reads the asset dimension, so only the asset slicer reaches it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import is_non_empty
from strata.operators.joins import lookup_join

# Dimension each attribute lives in, with the fact key that reaches it.
ATTRIBUTE_HOME = {
    "Timestamp": ("dim_tiempo", "time_id"),
    "date": ("dim_tiempo", "time_id"),
    "year": ("dim_tiempo", "time_id"),
    "month": ("dim_tiempo", "time_id"),
    "day": ("dim_tiempo", "time_id"),
    "hour": ("dim_tiempo", "time_id"),
    "weekday": ("dim_tiempo", "time_id"),
    "is_weekend": ("dim_tiempo", "time_id"),
    "Asset_ID": ("dim_activo", "asset_key"),
    "Shipment_Status": ("dim_estado_envio", "shipment_status_key"),
    "Traffic_Status": ("dim_trafico", "traffic_status_key"),
    "Logistics_Delay": ("dim_demora", "delay_key"),
    "Logistics_Delay_Reason": ("dim_demora", "delay_key"),
}

# Shipment statuses counted on the fleet panel, with their measure names.
STATUS_MEASURES = {
    "delivered_events": "Delivered",
    "in_transit_events": "In Transit",
    "delayed_status_events": "Delayed",
}


def _in(name: str, values: Sequence | None) -> Column:
    return F.lit(True) if values is None else F.coalesce(F.col(name).isin(*values), F.lit(False))


@dataclass
class Star:
    """The gold tables: the event fact and its dimensions by table name."""

    fact: DataFrame
    dims: dict[str, DataFrame]

    def events(self, attributes: Sequence[str]) -> DataFrame:
        """Fact rows with the named dimension attributes attached (left joins)."""
        needed: dict[str, list[str]] = {}
        for a in attributes:
            table, key = ATTRIBUTE_HOME[a]
            needed.setdefault(table, [key])
            if a not in needed[table]:
                needed[table].append(a)
        out = self.fact
        for table, cols in needed.items():
            out = lookup_join(out, self.dims[table].select(*cols), [cols[0]])
        return out


@dataclass
class Slicers:
    """Dashboard slicers; ``None`` means everything is selected."""

    assets: Sequence[str] | None = None
    statuses: Sequence[str] | None = None
    years: Sequence[int] | None = None
    months: Sequence[int] | None = None

    def needs(self) -> list[str]:
        out = []
        if self.assets is not None:
            out.append("Asset_ID")
        if self.statuses is not None:
            out.append("Shipment_Status")
        if self.years is not None:
            out.append("year")
        if self.months is not None:
            out.append("month")
        return out

    def status(self) -> Column:
        """Condition of the status slicer; a null status matches no selection."""
        return _in("Shipment_Status", self.statuses)

    def all_but_status(self) -> Column:
        """Condition of the other slicers."""
        return _in("Asset_ID", self.assets) & _in("year", self.years) & _in("month", self.months)


# Fact columns that the measures sum or average.
SUMMED = ["Waiting_Time", "User_Transaction_Amount", "Asset_Utilization", "Inventory_Level", "Demand_Forecast"]


def event_cells(star: Star, attributes: Sequence[str], slicers: Slicers | None = None) -> DataFrame:
    """Mergeable sums of the events per value of ``attributes``, under all slicers but the one on status.

    Columns: events, delayed, mismatched (undelayed with a reason), and for
    each summed fact column its sum and its number of values.
    """
    s = slicers or Slicers()
    needed = list(dict.fromkeys([*attributes, "Logistics_Delay", "Logistics_Delay_Reason",
                                 *[a for a in s.needs() if a != "Shipment_Status"]]))
    keys = list(dict.fromkeys(ATTRIBUTE_HOME[a][1] for a in needed))
    per_key = star.fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("events"),
        *[F.sum(c).alias(f"sum_{c}") for c in SUMMED], *[F.count(c).alias(f"n_{c}") for c in SUMMED])
    named = Star(per_key, star.dims).events(needed).where(s.all_but_status())
    reason = is_non_empty(F.col("Logistics_Delay_Reason"))
    return named.groupBy(*attributes).agg(
        F.sum("events").alias("events"),
        F.sum(F.when(F.col("Logistics_Delay"), F.col("events"))).alias("delayed"),
        F.sum(F.when(~F.col("Logistics_Delay") & reason, F.col("events"))).alias("mismatched"),
        *[F.sum(f"{kind}_{c}").alias(f"{kind}_{c}") for c in SUMMED for kind in ("sum", "n")])


def merged_measures(keep: Column | None = None) -> list[Column]:
    """The event measures as aggregates over cells; ``keep`` restricts the cells they see."""
    seen = F.lit(True) if keep is None else keep

    def total(name: str) -> Column:
        return F.sum(F.when(seen, F.col(name)))

    def count(name: str) -> Column:
        return F.coalesce(total(name), F.lit(0))

    def mean(name: str) -> Column:
        return F.try_divide(total(f"sum_{name}"), total(f"n_{name}"))

    return [
        count("events").alias("total_events"),
        mean("Waiting_Time").alias("avg_wait"),
        total("sum_User_Transaction_Amount").alias("transaction_amount"),
        mean("Asset_Utilization").alias("avg_utilization"),
        mean("Inventory_Level").alias("avg_inventory"),
        total("sum_Demand_Forecast").alias("total_demand"),
        mean("Demand_Forecast").alias("avg_demand"),
        count("delayed").alias("delayed_events"),
        F.try_divide(count("delayed"), count("events")).alias("delay_rate"),
        (count("events") - count("delayed")).alias("undelayed_events"),
        count("mismatched").alias("reason_mismatch_events"),
    ]


def status_counts() -> list[Column]:
    """Events of each shipment status as aggregates over cells, whatever status is sliced."""
    return [F.coalesce(F.sum(F.when(F.col("Shipment_Status") == F.lit(v), F.col("events"))), F.lit(0)).alias(name)
            for name, v in STATUS_MEASURES.items()]


def asset_count(star: Star, assets: Sequence[str] | None = None) -> DataFrame:
    """Rows of the asset dimension under the asset slicer only."""
    dim = star.dims["dim_activo"]
    if assets is not None:
        dim = dim.where(F.col("Asset_ID").isin(*assets))
    return dim.agg(F.count(F.lit(1)).cast("long").alias("total_assets"))


def dashboard_measures(star: Star, slicers: Slicers | None = None) -> DataFrame:
    """All fifteen measures in one row, under optional slicers."""
    s = slicers or Slicers()
    cells = event_cells(star, ["Shipment_Status"], s)
    measures = cells.agg(*merged_measures(s.status()), *status_counts())
    return measures.withColumn("total_assets", asset_count(star, s.assets).scalar())


def measures_by(star: Star, group_attrs: Sequence[str], slicers: Slicers | None = None) -> DataFrame:
    """Event measures per value of the given attributes, null being a value, where any event matches the slicers.

    The status counts replace every filter on status, that of the row
    included: they are taken over the row's other attributes, so all statuses
    of, say, one month show the same three counts.
    """
    s = slicers or Slicers()
    others = [a for a in group_attrs if a != "Shipment_Status"]
    cells = event_cells(star, [*others, "Shipment_Status"], s)
    any_status = Window.partitionBy(*others)
    counted = cells.withColumns({
        name: F.sum(F.when(F.col("Shipment_Status") == F.lit(v), F.col("events")).otherwise(0)).over(any_status)
        for name, v in STATUS_MEASURES.items()})
    return counted.where(s.status()).groupBy(*group_attrs).agg(
        *merged_measures(), *[F.first(name).alias(name) for name in STATUS_MEASURES])


def fleet_summary(star: Star, slicers: Slicers | None = None, target: float = 80.0) -> DataFrame:
    """Mean utilization against a target, asset count and the three status counts."""
    return dashboard_measures(star, slicers).select(
        "avg_utilization", F.lit(float(target)).alias("utilization_target"), "total_assets", *STATUS_MEASURES)


def delay_breakdown(star: Star, slicers: Slicers | None = None) -> DataFrame:
    """Delayed and undelayed event counts and the delay rate."""
    return dashboard_measures(star, slicers).select("delayed_events", "undelayed_events", "delay_rate")


def traffic_share(star: Star, slicers: Slicers | None = None) -> DataFrame:
    """Events per traffic status and each status's share of all of them."""
    s = slicers or Slicers()
    per = event_cells(star, ["Traffic_Status", "Shipment_Status"], s).where(s.status()).groupBy("Traffic_Status").agg(
        F.sum("events").alias("events"))
    # The grouped table has one row per traffic status, so one window over it is small.
    return per.withColumn("share", F.col("events") / F.sum("events").over(Window.partitionBy()))


def kpi_cards(star: Star, slicers: Slicers | None = None) -> DataFrame:
    """Mean waiting time, mean inventory and mean forecast demand."""
    return dashboard_measures(star, slicers).select("avg_wait", "avg_inventory", "avg_demand")


def monthly_trend(star: Star, slicers: Slicers | None = None, by_year: bool = True) -> DataFrame:
    """Events, mean wait and mean demand by year and month, or by calendar month (null time is one group)."""
    s, period = slicers or Slicers(), ["year", "month"] if by_year else ["month"]
    cells = event_cells(star, [*period, "Shipment_Status"], s).where(s.status())
    return cells.groupBy(*period).agg(*merged_measures()).select(
        *period, F.col("total_events").alias("events"), "avg_wait", "avg_demand")


# Measures of the dashboard's panels; the first three have one row each.
PANELS = {
    "fleet": ["avg_utilization", "utilization_target", "total_assets", *STATUS_MEASURES],
    "delivery": ["delayed_events", "undelayed_events", "delay_rate"],
    "kpi": ["avg_wait", "avg_inventory", "avg_demand"],
    "traffic": ["events", "share"],
    "trend": ["avg_wait", "avg_demand"],
}


def dashboard_page(star: Star, slicers: Slicers | None = None, target: float = 80.0) -> DataFrame:
    """Every panel of the page under one choice of slicers: panel, member, measure, value.

    All panels are grouping sets of one table of cells, so the fact is read
    once. Traffic statuses and calendar months without sliced events have no rows.
    """
    s = slicers or Slicers()
    cells = event_cells(star, ["Traffic_Status", "month", "Shipment_Status"], s)
    # An empty cell keeps the single-row panels when no event matches.
    cells = cells.unionByName(star.fact.sparkSession.range(1).select(F.lit(0).cast("long").alias("events")), True)
    sets = cells.groupingSets([[], ["Traffic_Status"], ["month"]], "Traffic_Status", "month").agg(
        F.grouping("Traffic_Status").alias("no_traffic"), F.grouping("month").alias("no_month"),
        *merged_measures(s.status()), *status_counts())
    sets = sets.withColumns({
        "total_assets": asset_count(star, s.assets).scalar(), "utilization_target": F.lit(float(target)),
        "events": F.col("total_events"),
        "share": F.try_divide("total_events", F.sum("total_events").over(Window.partitionBy("no_traffic", "no_month")))})

    def rows(panels: Sequence[str], member: Column) -> Column:
        return F.array(*[F.struct(F.lit(p).alias("panel"), member.cast("string").alias("member"), F.lit(m).alias("measure"),
                                  F.col(m).cast("double").alias("value")) for p in panels for m in PANELS[p]])

    has_events = F.col("total_events") > 0
    return sets.select(F.explode(
        F.when((F.col("no_traffic") == 1) & (F.col("no_month") == 1), rows(["fleet", "delivery", "kpi"], F.lit(None)))
        .when((F.col("no_month") == 1) & has_events, rows(["traffic"], F.col("Traffic_Status")))
        .when((F.col("no_traffic") == 1) & has_events & F.col("month").isNotNull(), rows(["trend"], F.col("month")))
    ).alias("row")).select("row.*")


def geo_points(star: Star, slicers: Slicers | None = None) -> DataFrame:
    """Position of each located event with its shipment status."""
    s = slicers or Slicers()
    located = star.fact.where(F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull())
    events = Star(located, star.dims).events(list(dict.fromkeys(["Shipment_Status", *s.needs()])))
    return events.where(s.all_but_status() & s.status()).select("_row_id", "Latitude", "Longitude", "Shipment_Status")


def delay_by_weekday_hour(star: Star) -> DataFrame:
    """Events, delayed events, delay rate and mean wait by weekday and hour."""
    timed = Star(star.fact.where(F.col("time_id").isNotNull()), star.dims)
    ev = timed.events(["hour", "weekday", "Logistics_Delay"])
    delayed = F.count_if(F.col("Logistics_Delay"))
    return ev.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("events"),
        delayed.alias("delayed_events"),
        (delayed / F.count(F.lit(1))).alias("delay_rate"),
        F.avg("Waiting_Time").alias("avg_wait"),
    )


def reason_mismatch_by_asset(star: Star) -> DataFrame:
    """Per asset: events, undelayed events with a reason, and their share."""
    ev = star.events(["Asset_ID", "Logistics_Delay", "Logistics_Delay_Reason"])
    mism = F.count_if(~F.col("Logistics_Delay") & is_non_empty(F.col("Logistics_Delay_Reason")))
    return ev.groupBy("Asset_ID").agg(
        F.count(F.lit(1)).alias("events"),
        mism.alias("reason_mismatch_events"),
        (mism / F.count(F.lit(1))).alias("mismatch_share"),
    )


def asset_daily_activity(star: Star) -> DataFrame:
    """Events, mean utilization and mean waiting time per truck and event day.

    Events without a truck or without a time are left out.
    """
    known = star.fact.where(F.col("asset_key").isNotNull() & F.col("time_id").isNotNull())
    ev = Star(known, star.dims).events(["date", "Asset_ID"])
    return ev.groupBy("Asset_ID", "date").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("Asset_Utilization").alias("avg_utilization"),
        F.avg("Waiting_Time").alias("avg_wait"),
    )
