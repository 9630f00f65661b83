"""Logistics queries over a folder of input tables.

Every function here takes ``(spark, tables_dir)``: it reads the
``shipment_events`` table of that folder, runs (or reuses) the pipeline
layers, and returns its result as a DataFrame. Layers are stored under the
session's shared folder (``spark.checkpoint.dir``), keyed by the identity of
the input, so dashboards reuse the published star instead of rebuilding it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.quality import orphan_count, repeated_keys
from strata.operators.sequences import consecutive_values
from strata.operators.stats import (
    approx_quantiles,
    boxplot_stats,
    column_profile,
    corr_matrix,
    describe,
    duplicate_summary,
    histogram,
    iqr_fences,
    null_counts,
    value_counts,
)
from strata.operators.ordinals import position_by
from strata.plans import dashboard as dash
from strata.plans.medallion import (
    CATEGORICAL,
    DIMENSIONS,
    DIMENSION_VALUES,
    FACT,
    FACT_KEYS,
    MEASURES,
    LayerPaths,
    build_dimensions,
    read_dq_report,
    run_all,
    run_bronze,
    run_gold,
    run_silver,
)
from strata.session import join_path, shared_root
from strata.sources.layers import read_layer, replace_if_valid, write_layer
from strata.sources.records import typed_records
from strata.sources.shipments import SHIPMENT_COLUMNS, check_schema
from strata.sources.storage import is_committed
from strata.sources.tables import fingerprint, read_table

SHIPMENTS = "shipment_events"
# Lineage time stamped on bronze by these queries. A fixed run time makes
# repeated runs produce identical tables; pass ``run_at`` for a live run.
DEFAULT_RUN_AT = "2027-01-01T00:00:00+00:00"

# Dimension tables and the surrogate key each holds.
DIMENSION_KEYS = {table: key for table, (key, _) in DIMENSION_VALUES.items()}


def layer_paths(spark: SparkSession, tables_dir: str, run_at: str = DEFAULT_RUN_AT) -> LayerPaths:
    """Layer folders for the shipments of ``tables_dir`` under the shared folder."""
    ident = fingerprint(spark, tables_dir, [SHIPMENTS], run_at)
    return LayerPaths(join_path(shared_root(spark), "strata", "logistics", ident))


def shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_schema(read_table(spark, tables_dir, SHIPMENTS))


def ensure_bronze(spark: SparkSession, tables_dir: str, run_at: str = DEFAULT_RUN_AT) -> LayerPaths:
    paths = layer_paths(spark, tables_dir, run_at)
    if not is_committed(spark, paths.bronze):
        run_bronze(shipments(spark, tables_dir), paths, run_at)
    return paths


def ensure_silver(spark: SparkSession, tables_dir: str) -> LayerPaths:
    paths = ensure_bronze(spark, tables_dir)
    if not (is_committed(spark, paths.silver) and is_committed(spark, paths.dq_report)):
        run_silver(spark, paths)
    return paths


def ensure_gold(spark: SparkSession, tables_dir: str) -> LayerPaths:
    paths = ensure_silver(spark, tables_dir)
    if not all(is_committed(spark, paths.gold(t)) for t in [*DIMENSIONS, FACT]):
        run_gold(spark, paths)
    return paths


def silver_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_layer(spark, ensure_silver(spark, tables_dir).silver, "silver")


def star(spark: SparkSession, tables_dir: str) -> dash.Star:
    paths = ensure_gold(spark, tables_dir)
    return dash.Star(
        fact=spark.read.parquet(paths.gold(FACT)),
        dims={t: spark.read.parquet(paths.gold(t)) for t in DIMENSIONS},
    )


# ------------------------------------------------------------ pipeline steps

def bronze_ingest(spark: SparkSession, tables_dir: str, run_at: str = DEFAULT_RUN_AT) -> DataFrame:
    """Land every shipment row as bronze (row id in file/line order, source file, run time)."""
    paths = layer_paths(spark, tables_dir, run_at)
    run_bronze(shipments(spark, tables_dir), paths, run_at)
    return spark.read.parquet(paths.bronze)


def silver_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, deduplicate and quality-flag bronze into silver (writes silver and its report)."""
    paths = ensure_bronze(spark, tables_dir)
    run_silver(spark, paths)
    return spark.read.parquet(paths.silver)


def silver_dq_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 27-row quality report written next to silver."""
    return read_dq_report(spark, ensure_silver(spark, tables_dir))


def _dimension(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    paths = ensure_silver(spark, tables_dir)
    silver = spark.read.parquet(paths.silver)
    write_layer(build_dimensions(silver)[table], paths.gold(table))
    return spark.read.parquet(paths.gold(table))


def gold_dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time dimension: one row per distinct event timestamp, first-appearance key, calendar parts."""
    return _dimension(spark, tables_dir, "dim_tiempo")


def gold_dim_asset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asset dimension: distinct trucks with a first-appearance key."""
    return _dimension(spark, tables_dir, "dim_activo")


def gold_dim_shipment_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipment-status dimension with a first-appearance key."""
    return _dimension(spark, tables_dir, "dim_estado_envio")


def gold_dim_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic-status dimension with a first-appearance key."""
    return _dimension(spark, tables_dir, "dim_trafico")


def gold_dim_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay dimension: observed (delay, reason) pairs, null reasons kept."""
    return _dimension(spark, tables_dir, "dim_demora")


def gold_star_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the five dimensions, then the fact; row count of each stored table."""
    return run_gold(spark, ensure_silver(spark, tables_dir))


def gold_fact_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event fact: silver rows with five surrogate keys and ten measures."""
    paths = ensure_gold(spark, tables_dir)
    return spark.read.parquet(paths.gold(FACT))


def layered_refresh_counts(spark: SparkSession, tables_dir: str, run_at: str = DEFAULT_RUN_AT) -> DataFrame:
    """Full refresh from landed rows to the star; row count of every written table."""
    return run_all(spark, shipments(spark, tables_dir), layer_paths(spark, tables_dir, run_at), run_at)


def gold_fk_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and orphan foreign keys of the fact, repeated keys of each dimension."""
    s = star(spark, tables_dir)
    fact = s.fact
    nulls = fact.agg(F.array(*[
        F.struct(F.lit(f"nulls_{k}").alias("check"), F.count_if(F.col(k).isNull()).cast("long").alias("count"))
        for k in FACT_KEYS[1:]
    ]).alias("_a")).select(F.explode("_a").alias("_r")).select("_r.*")
    parts = [nulls]
    for table, key in DIMENSION_KEYS.items():
        parts.append(orphan_count(fact, key, s.dims[table]).select(F.lit(f"orphans_{key}").alias("check"), "count"))
    for table, key in DIMENSION_KEYS.items():
        parts.append(repeated_keys(s.dims[table], key).select(F.lit(f"duplicate_keys_{table}").alias("check"), "count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ dashboard

def dashboard_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All fifteen dashboard measures over every event, in one row."""
    return dash.dashboard_measures(star(spark, tables_dir))


def sliced_measures(spark: SparkSession, tables_dir: str, assets=None, statuses=("Delayed",),
                    years=(2025,), months=None) -> DataFrame:
    """Dashboard measures under asset, status, year and month slicers (default: status
    Delayed in 2025)."""
    sl = dash.Slicers(assets=assets, statuses=list(statuses) if statuses is not None else None,
                      years=list(years) if years is not None else None, months=months)
    return dash.dashboard_measures(star(spark, tables_dir), sl)


def measures_by_asset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event measures per truck; events without a truck form their own group."""
    return dash.measures_by(star(spark, tables_dir), ["Asset_ID"])


def measures_by_month_status(spark: SparkSession, tables_dir: str, assets=None, statuses=("Delivered", "Delayed"),
                             years=(2025,), months=None) -> DataFrame:
    """All measures by month and shipment status under slicers (default: two statuses in 2025).

    The three status counts ignore the status slicer and the row's own status.
    """
    s = star(spark, tables_dir)
    rows = dash.measures_by(s, ["year", "month", "Shipment_Status"], dash.Slicers(assets, statuses, years, months))
    return rows.withColumn("total_assets", dash.asset_count(s, assets).scalar())


def dashboard_page(spark: SparkSession, tables_dir: str, assets=None, statuses=("Delivered", "In Transit"),
                   years=(2025,), months=None) -> DataFrame:
    """The dashboard's panels under one choice of slicers (default: two statuses in 2025).

    The map panel's points under the same slicers are written beside the star as ``dashboard_map``.
    """
    s, slicers = star(spark, tables_dir), dash.Slicers(assets, statuses, years, months)
    write_layer(dash.geo_points(s, slicers), layer_paths(spark, tables_dir).gold("dashboard_map"))
    return dash.dashboard_page(s, slicers)


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per truck, how often its shipment status changed from one value to another between consecutive events."""
    known = silver_rows(spark, tables_dir).dropna(subset=["Asset_ID", "Timestamp", "Shipment_Status"])
    steps = consecutive_values(known, "Asset_ID", "Timestamp", F.date_trunc("month", "Timestamp"), "Shipment_Status")
    return steps.where("before <> after").groupBy(
        "Asset_ID", F.col("before").alias("from_status"), F.col("after").alias("to_status")).agg(
        F.sum("times").alias("transitions"))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, mean wait and mean demand by year and month of the event."""
    return dash.monthly_trend(star(spark, tables_dir))


def fleet_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet panel: mean utilization against a target of 80, asset count, status counts."""
    return dash.fleet_summary(star(spark, tables_dir))


def delay_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery panel: delayed and undelayed counts and the delay rate."""
    return dash.delay_breakdown(star(spark, tables_dir))


def traffic_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per traffic status with each status's share."""
    return dash.traffic_share(star(spark, tables_dir))


def kpi_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean waiting time, mean inventory and mean forecast demand."""
    return dash.kpi_cards(star(spark, tables_dir))


def geo_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map panel: each located event with its shipment status."""
    return dash.geo_points(star(spark, tables_dir))


def delay_by_weekday_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay rate and mean waiting time by weekday and hour of the event."""
    return dash.delay_by_weekday_hour(star(spark, tables_dir))


def reason_mismatch_by_asset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per truck, undelayed events that still carry a delay reason."""
    return dash.reason_mismatch_by_asset(star(spark, tables_dir))


# ------------------------------------------------------------ profiling

def shipment_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls (and NaN) per column of the raw shipment rows; text tokens are values here."""
    return null_counts(shipments(spark, tables_dir))


def shipment_duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows repeating an earlier row in all sixteen source columns."""
    raw = shipments(spark, tables_dir)
    source = [c for c in raw.columns if c not in ("_landing_file", "_line")]
    return duplicate_summary(raw, source)


def shipment_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each silver column with its type and non-null count."""
    return column_profile(silver_rows(spark, tables_dir))


def shipment_describe_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of each measure after cleaning."""
    return describe(silver_rows(spark, tables_dir), MEASURES)


def shipment_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency and rank of each value of the four text attributes."""
    return value_counts(silver_rows(spark, tables_dir), CATEGORICAL)


def measure_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles, IQR and fences of each measure (the fences silver flags with)."""
    return iqr_fences(silver_rows(spark, tables_dir), MEASURES)


def measure_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based quartiles (rank error at most n/1000) for very large inputs."""
    q = approx_quantiles(silver_rows(spark, tables_dir), MEASURES, [0.25, 0.5, 0.75], accuracy=1000)
    return q.select("column_name", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))


def measure_corr_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of measures over complete pairs."""
    return corr_matrix(silver_rows(spark, tables_dir), MEASURES)


def measure_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty equal-width bin counts of each measure."""
    return histogram(silver_rows(spark, tables_dir), MEASURES, 30)


def measure_boxplot_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of each measure."""
    return boxplot_stats(silver_rows(spark, tables_dir), MEASURES)


def waiting_time_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows whose waiting time lies outside the IQR fences (silver's own flag)."""
    return (silver_rows(spark, tables_dir).where(F.col("_dq_outlier_Waiting_Time"))
            .select("_row_id", "Asset_ID", "Timestamp", "Waiting_Time"))


def top_waiting_outliers(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k largest waiting-time outliers, ties by smaller row id."""
    top = waiting_time_outliers(spark, tables_dir).orderBy(
        F.col("Waiting_Time").desc(), F.col("_row_id").asc()).limit(k)
    ranked = position_by(top, [F.col("Waiting_Time").desc(), F.col("_row_id").asc()], "rank")
    return ranked.select("rank", "_row_id", "Asset_ID", "Timestamp", "Waiting_Time")


def active_assets_by_month_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct trucks reporting per month (HyperLogLog, ~1% error)."""
    s = silver_rows(spark, tables_dir).where(F.col("Timestamp").isNotNull())
    return s.groupBy(F.year("Timestamp").alias("year"), F.month("Timestamp").alias("month")).agg(
        F.approx_count_distinct("Asset_ID", 0.01).cast("long").alias("active_assets"))


# ------------------------------------------------------------ landing text

LANDING = "landing_lines"


def _landing_bronze(spark: SparkSession, tables_dir: str, first_only: bool, run_at: str) -> DataFrame:
    from strata.sources.landing import parse_first_file, parse_landing

    lines = read_table(spark, tables_dir, LANDING)
    parsed = (parse_first_file if first_only else parse_landing)(lines, run_at)
    root = join_path(shared_root(spark), "strata", "landing", fingerprint(spark, tables_dir, [LANDING]))
    path = join_path(root, "bronze_first_file" if first_only else "bronze_folder")
    write_layer(parsed, path)
    return spark.read.parquet(path)


def landing_first_file_ingest(spark: SparkSession, tables_dir: str, run_at: str = DEFAULT_RUN_AT) -> DataFrame:
    """Parse the first landing CSV file by name into typed bronze rows with lineage."""
    return _landing_bronze(spark, tables_dir, True, run_at)


def landing_folder_ingest(spark: SparkSession, tables_dir: str, run_at: str = DEFAULT_RUN_AT) -> DataFrame:
    """Parse every landing CSV file into one typed bronze table with a folder-wide row id."""
    return _landing_bronze(spark, tables_dir, False, run_at)


def load_landing_records(lines: DataFrame, path: str, run_at: str = DEFAULT_RUN_AT) -> DataFrame:
    """Replace the bronze table at ``path`` by the records of the landing lines, under the declared schema.

    On data that doesn't fit, the run fails naming the file, and the table stays as it was.
    """
    replace_if_valid(typed_records(lines, SHIPMENT_COLUMNS, run_at), path, f"{path}-{uuid.uuid4().hex}")
    return lines.sparkSession.read.parquet(path)


def landing_schema_ingest(spark: SparkSession, tables_dir: str, run_at: str = DEFAULT_RUN_AT) -> DataFrame:
    """Every landing CSV file as bronze with the declared schema; quoted text may hold line breaks."""
    root = join_path(shared_root(spark), "strata", "landing", fingerprint(spark, tables_dir, [LANDING]))
    return load_landing_records(read_table(spark, tables_dir, LANDING), join_path(root, "bronze_records"), run_at)


# ------------------------------------------------------------ arrival lateness

# Landing files are named logistics_YYYYMMDD_NNN.csv after their arrival day.
LANDING_DATE_PATTERN = r"_(\d{8})_\d+\.csv$"


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event month: silver events, how many landed after their event day, and by how much.

    The arrival day comes from the landing file name. This sizes the
    lateness a streaming job must accept (events counted in their own month).
    """
    s = silver_rows(spark, tables_dir).where(F.col("Timestamp").isNotNull())
    landed = F.try_to_date(F.regexp_extract("_source_file", LANDING_DATE_PATTERN, 1), "yyyyMMdd")
    days = F.datediff(landed, F.to_date("Timestamp"))
    late = days > 0
    return s.groupBy(F.year("Timestamp").alias("year"), F.month("Timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(late).alias("late_events"),
        (F.count_if(late) / F.count(F.lit(1))).alias("late_share"),
        F.avg(F.when(late, days)).alias("avg_days_late"),
        F.max(F.when(late, days)).alias("max_days_late"),
    )


def asset_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, mean utilization and mean waiting time per truck and event day."""
    return dash.asset_daily_activity(star(spark, tables_dir))


def quality_by_landing_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver quality checks counted per landing day, to see when bad data arrived.

    Per arrival day (from the landing file name): bronze and silver rows, the
    duplicates removed between them, rule mismatches, unparseable event times
    and rows with at least one outlier flag.
    """
    paths = ensure_silver(spark, tables_dir)
    day = F.try_to_date(F.regexp_extract("_source_file", LANDING_DATE_PATTERN, 1), "yyyyMMdd").alias("landing_date")
    bronze = spark.read.parquet(paths.bronze).groupBy(day).agg(F.count(F.lit(1)).alias("bronze_rows"))
    silver = spark.read.parquet(paths.silver)
    any_outlier = F.lit(False)
    for m in MEASURES:
        any_outlier = any_outlier | F.col(f"_dq_outlier_{m}")
    per_day = silver.groupBy(day).agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_if(F.col("_dq_delay_reason_mismatch")).alias("rule_mismatches"),
        F.count_if(F.col("Timestamp").isNull()).alias("timestamp_unparseable"),
        F.count_if(any_outlier).alias("outlier_rows"),
    )
    # Both sides hold one row per landing day.
    joined = bronze.join(per_day, bronze["landing_date"].eqNullSafe(per_day["landing_date"]), "left").drop(
        per_day["landing_date"])
    return joined.select(
        "landing_date", "bronze_rows",
        F.coalesce("silver_rows", F.lit(0)).alias("silver_rows"),
        (F.col("bronze_rows") - F.coalesce("silver_rows", F.lit(0))).alias("duplicates_removed"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ["rule_mismatches", "timestamp_unparseable", "outlier_rows"]],
    )
