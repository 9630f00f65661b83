"""The logistics pipeline: landing rows -> bronze -> silver -> gold star.

* bronze keeps every landed row untouched and adds a file-order row id, the
  source file and the run time;
* silver types the values, keeps the first-landed row per asset and event
  time, and flags (never fixes) rows that break the delay/reason rule or lie
  outside the interquartile fences; a quality report counts every problem;
* gold is a star: five dimensions with first-appearance surrogate keys and
  an event fact that carries their keys and the ten measures.

Each layer reads the previous one from storage, so each also runs alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import (
    calendar_parts,
    flag_from_int,
    nan_to_null,
    null_tokens_to_null,
    parse_event_timestamp,
    strip_whitespace,
)
from strata.operators.dedup import rows_with_ids
from strata.operators.joins import lookup_join
from strata.operators.ordinals import file_order_row_id, first_appearance_key
from strata.operators.quality import flag_iqr_outliers, flag_rule, reason_without_delay
from strata.sources.layers import read_layer, write_csv_report, write_layer, write_layer_counted
from strata.session import join_path

# The ten numeric measures of a logistics event.
MEASURES = [
    "Latitude",
    "Longitude",
    "Inventory_Level",
    "Temperature",
    "Humidity",
    "Waiting_Time",
    "User_Transaction_Amount",
    "User_Purchase_Frequency",
    "Asset_Utilization",
    "Demand_Forecast",
]
# The four text attributes of an event.
CATEGORICAL = ["Asset_ID", "Shipment_Status", "Traffic_Status", "Logistics_Delay_Reason"]
EVENT_GRAIN = ["Asset_ID", "Timestamp"]
RULE_FLAG = "_dq_delay_reason_mismatch"
OUTLIER_PREFIX = "_dq_outlier_"

# Surrogate key and natural values of each dimension.
DIMENSION_VALUES = {
    "dim_tiempo": ("time_id", ["Timestamp"]),
    "dim_activo": ("asset_key", ["Asset_ID"]),
    "dim_estado_envio": ("shipment_status_key", ["Shipment_Status"]),
    "dim_trafico": ("traffic_status_key", ["Traffic_Status"]),
    "dim_demora": ("delay_key", ["Logistics_Delay", "Logistics_Delay_Reason"]),
}
DIMENSIONS = list(DIMENSION_VALUES)
FACT = "fact_envio_evento"
FACT_KEYS = ["_row_id", "time_id", "asset_key", "shipment_status_key", "traffic_status_key", "delay_key"]


def utc_now_iso() -> str:
    """The current UTC instant as ISO-8601 text, the lineage stamp of a run."""
    return datetime.now(timezone.utc).isoformat()


# ---------------------------------------------------------------- bronze

def build_bronze(rows: DataFrame, run_at: str, file_col: str = "_landing_file",
                 line_col: str = "_line") -> DataFrame:
    """Landed rows with ``_row_id`` (file, then line order), ``_source_file`` and ``_ingested_at``.

    Source columns pass through unchanged: no trimming, no null tokens
    replaced, NaN kept.
    """
    source_cols = [c for c in rows.columns if c not in (file_col, line_col)]
    numbered = file_order_row_id(rows, file_col, line_col)
    return numbered.select(
        F.col("_row_id").cast("long"),
        *source_cols,
        F.col(file_col).alias("_source_file"),
        F.lit(run_at).alias("_ingested_at"),
    )


# ---------------------------------------------------------------- silver

def convert_types(df: DataFrame) -> DataFrame:
    """Typing in one projection.

    Text attributes: a null token becomes null, then edge whitespace is
    stripped (a blank becomes ""), case is kept. Timestamp: lenient parse.
    Logistics_Delay: 0 is false, anything else (null included) true. NaN
    measures become null.
    """
    changes = {}
    if "Timestamp" in df.columns:
        changes["Timestamp"] = parse_event_timestamp(F.col("Timestamp"))
    if "Logistics_Delay" in df.columns:
        changes["Logistics_Delay"] = flag_from_int(F.col("Logistics_Delay"))
    for c in CATEGORICAL:
        if c in df.columns:
            changes[c] = strip_whitespace(null_tokens_to_null(F.col(c)))
    for c in MEASURES:
        if c in df.columns:
            changes[c] = nan_to_null(F.col(c).cast("double"))
    return df.withColumns(changes)


def first_landed(df: DataFrame) -> DataFrame:
    """Asset, event time and smallest ``_row_id`` of each event."""
    return df.groupBy(*EVENT_GRAIN).agg(F.min("_row_id").alias("_row_id"))


def deduplicate(df: DataFrame) -> DataFrame:
    """Keep the first-landed row (smallest ``_row_id``) per asset and event time."""
    return rows_with_ids(df, first_landed(df), "_row_id")


def flag_delay_reason(df: DataFrame) -> DataFrame:
    """Mark undelayed rows that still carry a reason; the values stay as they are."""
    return flag_rule(df, RULE_FLAG, reason_without_delay(F.col("Logistics_Delay"), F.col("Logistics_Delay_Reason")))


@dataclass
class SilverResult:
    silver: DataFrame
    report: DataFrame
    fences: DataFrame


def build_silver(bronze: DataFrame, bronze_rows: int | None = None) -> SilverResult:
    """Typing, dedup, rule flag and outlier flags, in that order, plus the report.

    Which rows stay is found once, from the event keys alone. The fences and
    the flags then read bronze again, each only the columns that it needs.
    """
    kept = flag_delay_reason(deduplicate(convert_types(bronze)))
    flagged, fences = flag_iqr_outliers(kept, MEASURES, OUTLIER_PREFIX)
    if bronze_rows is None:
        bronze_rows = bronze.count()
    report = quality_report(flagged, bronze_rows)
    return SilverResult(flagged, report, fences)


def quality_report(silver: DataFrame, bronze_rows: int) -> DataFrame:
    """``(check, count)``: duplicates removed (bronze rows minus silver rows),
    rule mismatches, unparseable timestamps, nulls and outliers per measure,
    nulls per text attribute; one aggregate pass over silver."""
    checks = [
        ("duplicates_removed", None),
        ("delay_reason_rule_mismatches", F.col(RULE_FLAG)),
        ("timestamp_unparseable", F.col("Timestamp").isNull()),
    ]
    for c in MEASURES:
        if c in silver.columns:
            checks.append((f"nulls_{c}", F.col(c).isNull()))
            checks.append((f"outliers_{c}", F.col(f"{OUTLIER_PREFIX}{c}")))
    for c in CATEGORICAL:
        if c in silver.columns:
            checks.append((f"nulls_{c}", F.col(c).isNull()))
    counts = [
        (F.lit(bronze_rows) - F.count(F.lit(1))) if cond is None else F.count_if(cond)
        for _, cond in checks
    ]
    return silver.agg(F.array(*[
        F.struct(F.lit(name).alias("check"), cnt.cast("long").alias("count"))
        for (name, _), cnt in zip(checks, counts)
    ]).alias("_a")).select(F.explode("_a").alias("_r")).select("_r.*")


# ---------------------------------------------------------------- gold

def build_dimensions(silver: DataFrame, known: dict[str, DataFrame] | None = None,
                     last_keys: dict[str, int] | None = None) -> dict[str, DataFrame]:
    """The five dimensions, each keyed 1..K by first appearance in silver.

    With the dimensions as they stand (``known``) and their highest keys, only
    the members that silver adds are returned, keyed onwards.
    """
    known, last_keys = known or {}, last_keys or {}
    dims = {
        table: first_appearance_key(silver, values, "_row_id", key, keep_nulls=table == "dim_demora",
                                    known=known.get(table), last_key=last_keys.get(table, 0))
        for table, (key, values) in DIMENSION_VALUES.items()
    }
    parts = calendar_parts(F.col("Timestamp"))
    dims["dim_tiempo"] = dims["dim_tiempo"].select("time_id", "Timestamp", *[v.alias(k) for k, v in parts.items()])
    return dims


def build_fact(silver: DataFrame, dims: dict[str, DataFrame], dim_rows: dict[str, int] | None = None) -> DataFrame:
    """One row per silver row: natural values swapped for the five surrogate keys.

    A null natural value gives a null key and the row stays; the delay pair
    matches null to null, so its key is never null. ``dim_rows`` (row counts
    of the dimensions, when known) lets small dimensions be broadcast.
    """
    n = dim_rows or {}
    f = silver.select("_row_id", "Timestamp", *CATEGORICAL, "Logistics_Delay", *MEASURES)
    f = lookup_join(f, dims["dim_activo"], ["Asset_ID"], dim_rows=n.get("dim_activo"))
    f = lookup_join(f, dims["dim_estado_envio"], ["Shipment_Status"], dim_rows=n.get("dim_estado_envio"))
    f = lookup_join(f, dims["dim_trafico"], ["Traffic_Status"], dim_rows=n.get("dim_trafico"))
    f = lookup_join(f, dims["dim_demora"], ["Logistics_Delay", "Logistics_Delay_Reason"], null_safe=True,
                    dim_rows=n.get("dim_demora"))
    # Last, as it is the largest: rows shuffled for it then carry keys instead of texts.
    f = lookup_join(f, dims["dim_tiempo"].select("Timestamp", "time_id"), ["Timestamp"],
                    dim_rows=n.get("dim_tiempo"))
    return f.select(*FACT_KEYS, *MEASURES)


# ---------------------------------------------------------------- jobs

@dataclass(frozen=True)
class LayerPaths:
    """Where each layer of one pipeline lives."""

    root: str

    @property
    def bronze(self) -> str:
        return join_path(self.root, "bronze", "shipments")

    @property
    def silver(self) -> str:
        return join_path(self.root, "silver", "shipments")

    @property
    def dq_report(self) -> str:
        return join_path(self.root, "silver", "dq_report")

    def gold(self, table: str) -> str:
        return join_path(self.root, "gold", table)


def run_bronze(rows: DataFrame, paths: LayerPaths, run_at: str | None = None) -> str:
    """Write the bronze layer from landed rows; returns its path."""
    write_layer(build_bronze(rows, run_at or utc_now_iso()), paths.bronze)
    return paths.bronze


def run_silver(spark: SparkSession, paths: LayerPaths) -> int:
    """Read bronze, write silver and its quality report (CSV with a header).

    Returns the number of silver rows written.
    """
    bronze = read_layer(spark, paths.bronze, "bronze")
    bronze_rows = bronze.count()
    result = build_silver(bronze, bronze_rows)
    written = write_layer_counted(result.silver, paths.silver)
    write_csv_report(quality_report(spark.read.parquet(paths.silver), bronze_rows), paths.dq_report)
    return written


def read_dq_report(spark: SparkSession, paths: LayerPaths) -> DataFrame:
    return (spark.read.option("header", True).schema("check string, count long")
            .csv(paths.dq_report))


def run_gold(spark: SparkSession, paths: LayerPaths) -> DataFrame:
    """Write the five dimensions, then the fact built from the dimensions as
    written; returns ``(table_name, rows)`` of the stored tables."""
    silver = read_layer(spark, paths.silver, "silver")
    rows = {name: write_layer_counted(dim, paths.gold(name)) for name, dim in build_dimensions(silver).items()}
    stored = {name: spark.read.parquet(paths.gold(name)) for name in DIMENSIONS}
    rows[FACT] = write_layer_counted(build_fact(silver, stored, rows), paths.gold(FACT))
    return spark.createDataFrame([(n, rows[n]) for n in [*DIMENSIONS, FACT]], "table_name string, rows long")


def run_all(spark: SparkSession, rows: DataFrame, paths: LayerPaths, run_at: str | None = None) -> DataFrame:
    """Full refresh: bronze, silver (with report) and gold, in order.

    Returns ``(layer, table_name, rows)`` for every written table. An error
    stops the run and leaves the layers written before it in place.
    """
    bronze_rows = write_layer_counted(build_bronze(rows, run_at or utc_now_iso()), paths.bronze)
    silver_rows = run_silver(spark, paths)
    gold = run_gold(spark, paths).collect()
    counts = [
        ("bronze", "bronze", bronze_rows),
        ("silver", "silver", silver_rows),
        ("silver", "dq_report", read_dq_report(spark, paths).count()),
        *[("gold", r["table_name"], r["rows"]) for r in gold],
    ]
    return spark.createDataFrame(counts, "layer string, table_name string, rows long")
