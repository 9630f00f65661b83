"""Reference SQL (DuckDB dialect) for the logistics queries.

Each constant states, as plain SQL over the raw ``shipment_events`` table, what
the matching query in ``strata.plans.logistics`` returns. The tests run both
and compare; the SQL sorts whole tables in one process, so it is a check,
not a way to run at scale.
"""

# Whitespace stripped from text edges (same set as strata.functions.text).
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_TOKENS = ("'', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', "
           "'#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'")
_MEASURES = ["Latitude", "Longitude", "Inventory_Level", "Temperature", "Humidity", "Waiting_Time",
             "User_Transaction_Amount", "User_Purchase_Frequency", "Asset_Utilization", "Demand_Forecast"]


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _text(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {_strip(col)} END AS {col}"


def _measure(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE CAST({col} AS DOUBLE) END AS {col}"


_TS = _strip('"Timestamp"')

SILVER_CTES = f"""
bronze AS (
  SELECT row_number() OVER (ORDER BY _landing_file, _line) AS _row_id,
         * EXCLUDE (_landing_file, _line),
         _landing_file AS _source_file,
         '2027-01-01T00:00:00+00:00' AS _ingested_at
  FROM shipment_events
),
typed AS (
  SELECT _row_id,
    CASE WHEN regexp_matches({_TS}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?$')
              AND CAST(substr({_TS}, 12, 2) AS INTEGER) < 24
         THEN TRY_CAST(replace({_TS}, 'T', ' ') AS TIMESTAMP) END AS "Timestamp",
    {_text('Asset_ID')},
    {_measure('Latitude')}, {_measure('Longitude')}, {_measure('Inventory_Level')},
    {_text('Shipment_Status')},
    {_measure('Temperature')}, {_measure('Humidity')},
    {_text('Traffic_Status')},
    {_measure('Waiting_Time')}, {_measure('User_Transaction_Amount')}, {_measure('User_Purchase_Frequency')},
    {_text('Logistics_Delay_Reason')},
    {_measure('Asset_Utilization')}, {_measure('Demand_Forecast')},
    COALESCE(Logistics_Delay <> 0, TRUE) AS Logistics_Delay,
    _source_file, _ingested_at
  FROM bronze
),
kept AS (
  SELECT *, COALESCE(NOT Logistics_Delay AND Logistics_Delay_Reason IS NOT NULL
                     AND length(Logistics_Delay_Reason) > 0, FALSE) AS _dq_delay_reason_mismatch
  FROM typed
  QUALIFY row_number() OVER (PARTITION BY Asset_ID, "Timestamp" ORDER BY _row_id) = 1
),
fences AS (
  SELECT {", ".join(
      f"quantile_cont({m}, 0.25) AS q1_{m}, quantile_cont({m}, 0.75) AS q3_{m}" for m in _MEASURES)}
  FROM kept
),
silver AS (
  SELECT kept.* EXCLUDE (_dq_delay_reason_mismatch), _dq_delay_reason_mismatch,
    {", ".join(
        f"COALESCE({m} < q1_{m} - 1.5 * (q3_{m} - q1_{m}) OR {m} > q3_{m} + 1.5 * (q3_{m} - q1_{m}), FALSE)"
        f" AS _dq_outlier_{m}" for m in _MEASURES)}
  FROM kept, fences
)"""

GOLD_CTES = SILVER_CTES + """,
dim_tiempo AS (
  SELECT row_number() OVER (ORDER BY first_row) AS time_id, "Timestamp",
         CAST("Timestamp" AS DATE) AS date, CAST(year("Timestamp") AS INTEGER) AS year,
         CAST(month("Timestamp") AS INTEGER) AS month, CAST(day("Timestamp") AS INTEGER) AS day,
         CAST(hour("Timestamp") AS INTEGER) AS hour, dayname("Timestamp") AS weekday,
         isodow("Timestamp") >= 6 AS is_weekend
  FROM (SELECT "Timestamp", min(_row_id) AS first_row FROM silver
        WHERE "Timestamp" IS NOT NULL GROUP BY 1)
),
dim_activo AS (
  SELECT row_number() OVER (ORDER BY first_row) AS asset_key, Asset_ID
  FROM (SELECT Asset_ID, min(_row_id) AS first_row FROM silver WHERE Asset_ID IS NOT NULL GROUP BY 1)
),
dim_estado_envio AS (
  SELECT row_number() OVER (ORDER BY first_row) AS shipment_status_key, Shipment_Status
  FROM (SELECT Shipment_Status, min(_row_id) AS first_row FROM silver
        WHERE Shipment_Status IS NOT NULL GROUP BY 1)
),
dim_trafico AS (
  SELECT row_number() OVER (ORDER BY first_row) AS traffic_status_key, Traffic_Status
  FROM (SELECT Traffic_Status, min(_row_id) AS first_row FROM silver
        WHERE Traffic_Status IS NOT NULL GROUP BY 1)
),
dim_demora AS (
  SELECT row_number() OVER (ORDER BY first_row) AS delay_key, Logistics_Delay, Logistics_Delay_Reason
  FROM (SELECT Logistics_Delay, Logistics_Delay_Reason, min(_row_id) AS first_row FROM silver GROUP BY 1, 2)
),
fact AS (
  SELECT s._row_id, t.time_id, a.asset_key, e.shipment_status_key, r.traffic_status_key, d.delay_key,
         s.Latitude, s.Longitude, s.Inventory_Level, s.Temperature, s.Humidity, s.Waiting_Time,
         s.User_Transaction_Amount, s.User_Purchase_Frequency, s.Asset_Utilization, s.Demand_Forecast
  FROM silver s
  LEFT JOIN dim_tiempo t ON s."Timestamp" = t."Timestamp"
  LEFT JOIN dim_activo a ON s.Asset_ID = a.Asset_ID
  LEFT JOIN dim_estado_envio e ON s.Shipment_Status = e.Shipment_Status
  LEFT JOIN dim_trafico r ON s.Traffic_Status = r.Traffic_Status
  LEFT JOIN dim_demora d ON s.Logistics_Delay IS NOT DISTINCT FROM d.Logistics_Delay
                        AND s.Logistics_Delay_Reason IS NOT DISTINCT FROM d.Logistics_Delay_Reason
),
events AS (
  SELECT f.*, t.year, t.month, t.hour, t.weekday, a.Asset_ID, e.Shipment_Status, r.Traffic_Status,
         d.Logistics_Delay, d.Logistics_Delay_Reason
  FROM fact f
  LEFT JOIN dim_tiempo t USING (time_id)
  LEFT JOIN dim_activo a USING (asset_key)
  LEFT JOIN dim_estado_envio e USING (shipment_status_key)
  LEFT JOIN dim_trafico r USING (traffic_status_key)
  LEFT JOIN dim_demora d USING (delay_key)
)"""

_EVENT_MEASURES = """
  count(*) AS total_events,
  avg(Waiting_Time) AS avg_wait,
  sum(User_Transaction_Amount) AS transaction_amount,
  avg(Asset_Utilization) AS avg_utilization,
  avg(Inventory_Level) AS avg_inventory,
  sum(Demand_Forecast) AS total_demand,
  avg(Demand_Forecast) AS avg_demand,
  count_if(Logistics_Delay) AS delayed_events,
  CASE WHEN count(*) > 0 THEN count_if(Logistics_Delay) / count(*) END AS delay_rate,
  count(*) - count_if(Logistics_Delay) AS undelayed_events,
  count_if(NOT Logistics_Delay AND length(Logistics_Delay_Reason) > 0) AS reason_mismatch_events,
  count_if(Shipment_Status = 'Delivered') AS delivered_events,
  count_if(Shipment_Status = 'In Transit') AS in_transit_events,
  count_if(Shipment_Status = 'Delayed') AS delayed_status_events"""

BRONZE_INGEST = "WITH " + SILVER_CTES + "\nSELECT * FROM bronze"

SILVER_CLEAN = "WITH " + SILVER_CTES + "\nSELECT * FROM silver"

SILVER_DQ_REPORT = "WITH " + SILVER_CTES + """
SELECT 'duplicates_removed' AS "check", (SELECT count(*) FROM bronze) - (SELECT count(*) FROM silver) AS "count"
UNION ALL SELECT 'delay_reason_rule_mismatches', count_if(_dq_delay_reason_mismatch) FROM silver
UNION ALL SELECT 'timestamp_unparseable', count_if("Timestamp" IS NULL) FROM silver
""" + "".join(
    f"UNION ALL SELECT 'nulls_{m}', count_if({m} IS NULL) FROM silver\n"
    f"UNION ALL SELECT 'outliers_{m}', count_if(_dq_outlier_{m}) FROM silver\n" for m in _MEASURES
) + "".join(
    f"UNION ALL SELECT 'nulls_{c}', count_if({c} IS NULL) FROM silver\n"
    for c in ["Asset_ID", "Shipment_Status", "Traffic_Status", "Logistics_Delay_Reason"]
)

GOLD_DIM_TIME = "WITH " + GOLD_CTES + "\nSELECT * FROM dim_tiempo"
GOLD_DIM_ASSET = "WITH " + GOLD_CTES + "\nSELECT * FROM dim_activo"
GOLD_DIM_SHIPMENT_STATUS = "WITH " + GOLD_CTES + "\nSELECT * FROM dim_estado_envio"
GOLD_DIM_TRAFFIC = "WITH " + GOLD_CTES + "\nSELECT * FROM dim_trafico"
GOLD_DIM_DELAY = "WITH " + GOLD_CTES + "\nSELECT * FROM dim_demora"
GOLD_FACT_EVENTS = "WITH " + GOLD_CTES + "\nSELECT * FROM fact"

GOLD_STAR_PUBLISH = "WITH " + GOLD_CTES + """
SELECT 'dim_tiempo' AS table_name, count(*) AS rows FROM dim_tiempo
UNION ALL SELECT 'dim_activo', count(*) FROM dim_activo
UNION ALL SELECT 'dim_estado_envio', count(*) FROM dim_estado_envio
UNION ALL SELECT 'dim_trafico', count(*) FROM dim_trafico
UNION ALL SELECT 'dim_demora', count(*) FROM dim_demora
UNION ALL SELECT 'fact_envio_evento', count(*) FROM fact"""

LAYERED_REFRESH_COUNTS = "WITH " + GOLD_CTES + """
SELECT 'bronze' AS layer, 'bronze' AS table_name, count(*) AS rows FROM bronze
UNION ALL SELECT 'silver', 'silver', count(*) FROM silver
UNION ALL SELECT 'silver', 'dq_report', 27
UNION ALL SELECT 'gold', 'dim_tiempo', count(*) FROM dim_tiempo
UNION ALL SELECT 'gold', 'dim_activo', count(*) FROM dim_activo
UNION ALL SELECT 'gold', 'dim_estado_envio', count(*) FROM dim_estado_envio
UNION ALL SELECT 'gold', 'dim_trafico', count(*) FROM dim_trafico
UNION ALL SELECT 'gold', 'dim_demora', count(*) FROM dim_demora
UNION ALL SELECT 'gold', 'fact_envio_evento', count(*) FROM fact"""

GOLD_FK_CHECK = "WITH " + GOLD_CTES + "\n" + "\nUNION ALL ".join(
    [f"SELECT 'nulls_{k}' AS \"check\", count_if({k} IS NULL) AS \"count\" FROM fact"
     for k in ["time_id", "asset_key", "shipment_status_key", "traffic_status_key", "delay_key"]]
    + [f"SELECT 'orphans_{k}', count(*) FROM fact WHERE {k} IS NOT NULL AND {k} NOT IN (SELECT {k} FROM {t})"
       for k, t in [("time_id", "dim_tiempo"), ("asset_key", "dim_activo"),
                    ("shipment_status_key", "dim_estado_envio"), ("traffic_status_key", "dim_trafico"),
                    ("delay_key", "dim_demora")]]
    + [f"SELECT 'duplicate_keys_{t}', count(*) FROM (SELECT {k} FROM {t} GROUP BY 1 HAVING count(*) > 1)"
       for k, t in [("time_id", "dim_tiempo"), ("asset_key", "dim_activo"),
                    ("shipment_status_key", "dim_estado_envio"), ("traffic_status_key", "dim_trafico"),
                    ("delay_key", "dim_demora")]]
)

DASHBOARD_MEASURES = "WITH " + GOLD_CTES + f"""
SELECT {_EVENT_MEASURES},
  (SELECT count(*) FROM dim_activo) AS total_assets
FROM events"""

SLICED_MEASURES = "WITH " + GOLD_CTES + """,
sliced AS (SELECT * FROM events WHERE year IN (2025))
SELECT
  count_if(Shipment_Status = 'Delayed') AS total_events,
  avg(Waiting_Time) FILTER (WHERE Shipment_Status = 'Delayed') AS avg_wait,
  sum(User_Transaction_Amount) FILTER (WHERE Shipment_Status = 'Delayed') AS transaction_amount,
  avg(Asset_Utilization) FILTER (WHERE Shipment_Status = 'Delayed') AS avg_utilization,
  avg(Inventory_Level) FILTER (WHERE Shipment_Status = 'Delayed') AS avg_inventory,
  sum(Demand_Forecast) FILTER (WHERE Shipment_Status = 'Delayed') AS total_demand,
  avg(Demand_Forecast) FILTER (WHERE Shipment_Status = 'Delayed') AS avg_demand,
  count_if(Shipment_Status = 'Delayed' AND Logistics_Delay) AS delayed_events,
  CASE WHEN count_if(Shipment_Status = 'Delayed') > 0
       THEN count_if(Shipment_Status = 'Delayed' AND Logistics_Delay) / count_if(Shipment_Status = 'Delayed') END
       AS delay_rate,
  count_if(Shipment_Status = 'Delayed') - count_if(Shipment_Status = 'Delayed' AND Logistics_Delay)
       AS undelayed_events,
  count_if(Shipment_Status = 'Delayed' AND NOT Logistics_Delay AND length(Logistics_Delay_Reason) > 0)
       AS reason_mismatch_events,
  count_if(Shipment_Status = 'Delivered') AS delivered_events,
  count_if(Shipment_Status = 'In Transit') AS in_transit_events,
  count_if(Shipment_Status = 'Delayed') AS delayed_status_events,
  (SELECT count(*) FROM dim_activo) AS total_assets
FROM sliced"""

MEASURES_BY_ASSET = "WITH " + GOLD_CTES + f"""
SELECT Asset_ID, {_EVENT_MEASURES}
FROM events GROUP BY asset_key, Asset_ID"""

MONTHLY_TREND = "WITH " + GOLD_CTES + """
SELECT year, month, count(*) AS events, avg(Waiting_Time) AS avg_wait, avg(Demand_Forecast) AS avg_demand
FROM events GROUP BY year, month"""

FLEET_SUMMARY = "WITH " + GOLD_CTES + """
SELECT avg(Asset_Utilization) AS avg_utilization, 80.0::DOUBLE AS utilization_target,
  (SELECT count(*) FROM dim_activo) AS total_assets,
  count_if(Shipment_Status = 'Delivered') AS delivered_events,
  count_if(Shipment_Status = 'In Transit') AS in_transit_events,
  count_if(Shipment_Status = 'Delayed') AS delayed_status_events
FROM events"""

DELAY_BREAKDOWN = "WITH " + GOLD_CTES + """
SELECT count_if(Logistics_Delay) AS delayed_events, count(*) - count_if(Logistics_Delay) AS undelayed_events,
  CASE WHEN count(*) > 0 THEN count_if(Logistics_Delay) / count(*) END AS delay_rate
FROM events"""

TRAFFIC_SHARE = "WITH " + GOLD_CTES + """
SELECT Traffic_Status, count(*) AS events, count(*) / (SELECT count(*) FROM events) AS share
FROM events GROUP BY traffic_status_key, Traffic_Status"""

KPI_CARDS = "WITH " + GOLD_CTES + """
SELECT avg(Waiting_Time) AS avg_wait, avg(Inventory_Level) AS avg_inventory, avg(Demand_Forecast) AS avg_demand
FROM events"""

GEO_POINTS = "WITH " + GOLD_CTES + """
SELECT _row_id, Latitude, Longitude, Shipment_Status FROM events
WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL"""

DELAY_BY_WEEKDAY_HOUR = "WITH " + GOLD_CTES + """
SELECT weekday, hour, count(*) AS events, count_if(Logistics_Delay) AS delayed_events,
  count_if(Logistics_Delay) / count(*) AS delay_rate, avg(Waiting_Time) AS avg_wait
FROM events WHERE time_id IS NOT NULL GROUP BY weekday, hour"""

REASON_MISMATCH_BY_ASSET = "WITH " + GOLD_CTES + """
SELECT Asset_ID, count(*) AS events,
  count_if(NOT Logistics_Delay AND length(Logistics_Delay_Reason) > 0) AS reason_mismatch_events,
  count_if(NOT Logistics_Delay AND length(Logistics_Delay_Reason) > 0) / count(*) AS mismatch_share
FROM events GROUP BY asset_key, Asset_ID"""

SHIPMENT_NULL_COUNTS = "\nUNION ALL ".join(
    [f"SELECT '{c}' AS column_name, count_if({c} IS NULL) AS nulls FROM shipment_events"
     for c in ["_landing_file", "_line", '"Timestamp"', "Asset_ID"]]
    + [f"SELECT '{c}', count_if({c} IS NULL OR isnan({c})) FROM shipment_events"
       for c in ["Latitude", "Longitude", "Inventory_Level"]]
    + ["SELECT 'Shipment_Status', count_if(Shipment_Status IS NULL) FROM shipment_events"]
    + [f"SELECT '{c}', count_if({c} IS NULL OR isnan({c})) FROM shipment_events"
       for c in ["Temperature", "Humidity"]]
    + ["SELECT 'Traffic_Status', count_if(Traffic_Status IS NULL) FROM shipment_events"]
    + [f"SELECT '{c}', count_if({c} IS NULL OR isnan({c})) FROM shipment_events"
       for c in ["Waiting_Time", "User_Transaction_Amount", "User_Purchase_Frequency"]]
    + ["SELECT 'Logistics_Delay_Reason', count_if(Logistics_Delay_Reason IS NULL) FROM shipment_events"]
    + [f"SELECT '{c}', count_if({c} IS NULL OR isnan({c})) FROM shipment_events"
       for c in ["Asset_Utilization", "Demand_Forecast"]]
    + ["SELECT 'Logistics_Delay', count_if(Logistics_Delay IS NULL) FROM shipment_events"]
).replace("'\"Timestamp\"'", "'Timestamp'")

SHIPMENT_DUPLICATE_COUNT = """
SELECT count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (_landing_file, _line) FROM shipment_events)) AS distinct_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (_landing_file, _line) FROM shipment_events))
    AS duplicate_rows
FROM shipment_events"""

_Q_UNION = "\nUNION ALL ".join(
    f"SELECT '{m}' AS column_name, quantile_cont({m}, 0.25) AS q1, quantile_cont({m}, 0.5) AS median, "
    f"quantile_cont({m}, 0.75) AS q3 FROM silver" for m in _MEASURES
)

MEASURE_QUANTILES = "WITH " + SILVER_CTES + f""",
q AS ({_Q_UNION})
SELECT column_name, q1, median, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence,
  q3 + 1.5 * (q3 - q1) AS upper_fence
FROM q"""

MEASURE_BOXPLOT_STATS = "WITH " + SILVER_CTES + f""",
q AS ({_Q_UNION}),
v AS ({"\nUNION ALL ".join(f"SELECT '{m}' AS column_name, {m} AS x FROM silver WHERE {m} IS NOT NULL"
                          for m in _MEASURES)})
SELECT q.column_name, q1, median, q3,
  min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count_if(x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN v USING (column_name) GROUP BY q.column_name, q1, median, q3"""

SHIPMENT_DESCRIBE_MEASURES = "WITH " + SILVER_CTES + "\n" + "\nUNION ALL ".join(
    f"SELECT '{m}' AS column_name, count({m}) AS count, avg({m}) AS mean, stddev_samp({m}) AS std, "
    f"min({m}) AS min, quantile_cont({m}, 0.25) AS q25, quantile_cont({m}, 0.5) AS q50, "
    f"quantile_cont({m}, 0.75) AS q75, max({m}) AS max FROM silver" for m in _MEASURES
)

MEASURE_CORR_MATRIX = "WITH " + SILVER_CTES + "\n" + "\nUNION ALL ".join(
    (f"SELECT '{a}' AS col_x, '{b}' AS col_y, "
     + (f"CASE WHEN count({a}) >= 2 AND stddev_samp({a}) > 0 THEN 1.0 END AS corr FROM silver" if a == b else
        f"CASE WHEN isnan(corr({a}, {b})) THEN NULL ELSE corr({a}, {b}) END AS corr FROM silver"))
    for a in _MEASURES for b in _MEASURES
)

MEASURE_HISTOGRAM = "WITH " + SILVER_CTES + f""",
v AS ({"\nUNION ALL ".join(f"SELECT '{m}' AS column_name, {m} AS x FROM silver WHERE {m} IS NOT NULL"
                          for m in _MEASURES)}),
r AS (
  SELECT column_name, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v GROUP BY column_name
),
b AS (
  -- Exact bin: integer floor division on values scaled to 8 decimals.
  SELECT column_name,
    least(CAST((30 * (CAST(CAST(CAST(x AS VARCHAR) AS DECIMAL(24, 8)) * 100000000 AS HUGEINT)
                      - CAST(CAST(CAST(lo AS VARCHAR) AS DECIMAL(24, 8)) * 100000000 AS HUGEINT)))
               // (CAST(CAST(CAST(hi AS VARCHAR) AS DECIMAL(24, 8)) * 100000000 AS HUGEINT)
                   - CAST(CAST(CAST(lo AS VARCHAR) AS DECIMAL(24, 8)) * 100000000 AS HUGEINT)) AS INTEGER), 29) AS bin
  FROM v JOIN r USING (column_name)
),
grid AS (SELECT column_name, lo, hi, CAST(g AS INTEGER) AS bin FROM r, range(30) t(g))
SELECT grid.column_name, grid.bin, lo + grid.bin * ((hi - lo) / 30) AS lower,
  lo + grid.bin * ((hi - lo) / 30) + (hi - lo) / 30 AS upper,
  (SELECT count(*) FROM b WHERE b.column_name = grid.column_name AND b.bin = grid.bin) AS count
FROM grid"""

WAITING_TIME_OUTLIERS = "WITH " + SILVER_CTES + """
SELECT _row_id, Asset_ID, "Timestamp", Waiting_Time FROM silver WHERE _dq_outlier_Waiting_Time"""

TOP_WAITING_OUTLIERS = "WITH " + SILVER_CTES + """
SELECT CAST(row_number() OVER (ORDER BY Waiting_Time DESC, _row_id) AS INTEGER) AS rank,
  _row_id, Asset_ID, "Timestamp", Waiting_Time
FROM silver WHERE _dq_outlier_Waiting_Time
ORDER BY Waiting_Time DESC, _row_id LIMIT 5"""

SHIPMENT_VALUE_COUNTS = "WITH " + SILVER_CTES + """,
v AS (
  SELECT 'Asset_ID' AS column_name, Asset_ID AS value FROM silver
  UNION ALL SELECT 'Shipment_Status', Shipment_Status FROM silver
  UNION ALL SELECT 'Traffic_Status', Traffic_Status FROM silver
  UNION ALL SELECT 'Logistics_Delay_Reason', Logistics_Delay_Reason FROM silver
)
SELECT column_name, value, count(*) AS count,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS INTEGER) AS rank
FROM v WHERE value IS NOT NULL GROUP BY column_name, value"""

LATE_ARRIVAL_PROFILE = "WITH " + SILVER_CTES + """,
d AS (
  SELECT "Timestamp",
    date_diff('day', CAST("Timestamp" AS DATE),
              CAST(strptime(regexp_extract(_source_file, '_([0-9]{8})_[0-9]+\\.csv$', 1), '%Y%m%d') AS DATE)) AS days
  FROM silver WHERE "Timestamp" IS NOT NULL
)
SELECT CAST(year("Timestamp") AS INTEGER) AS year, CAST(month("Timestamp") AS INTEGER) AS month,
  count(*) AS events, count_if(days > 0) AS late_events, count_if(days > 0) / count(*) AS late_share,
  avg(days) FILTER (WHERE days > 0) AS avg_days_late, max(days) FILTER (WHERE days > 0) AS max_days_late
FROM d GROUP BY 1, 2"""

ASSET_DAILY_ACTIVITY = "WITH " + GOLD_CTES + """,
dated AS (SELECT e.*, t.date FROM events e JOIN dim_tiempo t USING (time_id))
SELECT Asset_ID, date, count(*) AS events, avg(Asset_Utilization) AS avg_utilization, avg(Waiting_Time) AS avg_wait
FROM dated WHERE asset_key IS NOT NULL GROUP BY Asset_ID, date"""

QUALITY_BY_LANDING_DAY = "WITH " + SILVER_CTES + """,
b AS (
  SELECT CAST(strptime(regexp_extract(_source_file, '_([0-9]{8})_[0-9]+\\.csv$', 1), '%Y%m%d') AS DATE) AS landing_date,
    count(*) AS bronze_rows
  FROM bronze GROUP BY 1
),
s AS (
  SELECT CAST(strptime(regexp_extract(_source_file, '_([0-9]{8})_[0-9]+\\.csv$', 1), '%Y%m%d') AS DATE) AS landing_date,
    count(*) AS silver_rows,
    count(*) FILTER (WHERE _dq_delay_reason_mismatch) AS rule_mismatches,
    count(*) FILTER (WHERE "Timestamp" IS NULL) AS timestamp_unparseable,
    count(*) FILTER (WHERE """ + " OR ".join(f"_dq_outlier_{m}" for m in _MEASURES) + """) AS outlier_rows
  FROM silver GROUP BY 1
)
SELECT b.landing_date, bronze_rows, COALESCE(silver_rows, 0) AS silver_rows,
  bronze_rows - COALESCE(silver_rows, 0) AS duplicates_removed,
  COALESCE(rule_mismatches, 0) AS rule_mismatches, COALESCE(timestamp_unparseable, 0) AS timestamp_unparseable,
  COALESCE(outlier_rows, 0) AS outlier_rows
FROM b LEFT JOIN s USING (landing_date)"""

MEASURES_BY_MONTH_STATUS = "WITH " + GOLD_CTES + f""",
sliced AS (SELECT * FROM events WHERE year IN (2025)),
months AS (
  SELECT year, month, count_if(Shipment_Status = 'Delivered') AS delivered_events,
    count_if(Shipment_Status = 'In Transit') AS in_transit_events,
    count_if(Shipment_Status = 'Delayed') AS delayed_status_events
  FROM sliced GROUP BY ALL
),
per AS (
  SELECT year, month, Shipment_Status, {_EVENT_MEASURES}
  FROM sliced WHERE Shipment_Status IN ('Delivered', 'Delayed') GROUP BY year, month, Shipment_Status
)
SELECT per.* EXCLUDE (delivered_events, in_transit_events, delayed_status_events),
  months.delivered_events, months.in_transit_events, months.delayed_status_events,
  (SELECT count(*) FROM dim_activo) AS total_assets
FROM per JOIN months USING (year, month)"""

DASHBOARD_PAGE = "WITH " + GOLD_CTES + """,
in_year AS (SELECT * FROM events WHERE year = 2025),
sliced AS (SELECT * FROM in_year WHERE Shipment_Status IN ('Delivered', 'In Transit')),
totals AS (
  SELECT avg(Asset_Utilization) AS avg_utilization, avg(Waiting_Time) AS avg_wait,
    avg(Inventory_Level) AS avg_inventory, avg(Demand_Forecast) AS avg_demand,
    count_if(Logistics_Delay) AS delayed, count(*) AS events FROM sliced
)
SELECT 'fleet' AS panel, NULL::VARCHAR AS member, 'avg_utilization' AS measure, avg_utilization AS value FROM totals
UNION ALL SELECT 'fleet', NULL, 'utilization_target', 80
UNION ALL SELECT 'fleet', NULL, 'total_assets', count(*) FROM dim_activo
UNION ALL SELECT 'fleet', NULL, 'delivered_events', count_if(Shipment_Status = 'Delivered') FROM in_year
UNION ALL SELECT 'fleet', NULL, 'in_transit_events', count_if(Shipment_Status = 'In Transit') FROM in_year
UNION ALL SELECT 'fleet', NULL, 'delayed_status_events', count_if(Shipment_Status = 'Delayed') FROM in_year
UNION ALL SELECT 'delivery', NULL, 'delayed_events', delayed FROM totals
UNION ALL SELECT 'delivery', NULL, 'undelayed_events', events - delayed FROM totals
UNION ALL SELECT 'delivery', NULL, 'delay_rate', CASE WHEN events > 0 THEN delayed / events END FROM totals
UNION ALL SELECT 'kpi', NULL, 'avg_wait', avg_wait FROM totals
UNION ALL SELECT 'kpi', NULL, 'avg_inventory', avg_inventory FROM totals
UNION ALL SELECT 'kpi', NULL, 'avg_demand', avg_demand FROM totals
UNION ALL SELECT 'traffic', Traffic_Status, 'events', count(*) FROM sliced GROUP BY Traffic_Status
UNION ALL SELECT 'traffic', Traffic_Status, 'share', count(*) / (SELECT events FROM totals) FROM sliced GROUP BY Traffic_Status
UNION ALL SELECT 'trend', month::VARCHAR, 'avg_wait', avg(Waiting_Time) FROM sliced GROUP BY month
UNION ALL SELECT 'trend', month::VARCHAR, 'avg_demand', avg(Demand_Forecast) FROM sliced GROUP BY month"""

STATUS_TRANSITIONS = "WITH " + SILVER_CTES + """,
steps AS (
  SELECT Asset_ID, Shipment_Status AS to_status,
    lag(Shipment_Status) OVER (PARTITION BY Asset_ID ORDER BY "Timestamp") AS from_status
  FROM silver WHERE Asset_ID IS NOT NULL AND "Timestamp" IS NOT NULL AND Shipment_Status IS NOT NULL
)
SELECT Asset_ID, from_status, to_status, count(*) AS transitions
FROM steps WHERE from_status <> to_status GROUP BY ALL"""

_EVENT = """"Timestamp", Asset_ID, Latitude, Longitude, Inventory_Level, Shipment_Status, Temperature, Humidity,
  Traffic_Status, Waiting_Time, User_Transaction_Amount, User_Purchase_Frequency, Logistics_Delay_Reason,
  Asset_Utilization, Demand_Forecast, Logistics_Delay"""

FLEET_LIVE_STATE = "WITH " + SILVER_CTES + f""",
live AS (
  SELECT {_EVENT} FROM silver WHERE Asset_ID IS NOT NULL AND "Timestamp" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Asset_ID ORDER BY "Timestamp" DESC) = 1
)
SELECT Asset_ID, * EXCLUDE (Asset_ID) FROM live"""

LANDING_FILE_WITHDRAWAL = "WITH " + SILVER_CTES + f"""
SELECT _row_id, {_EVENT},
  NOT Logistics_Delay AND coalesce(Logistics_Delay_Reason, '') <> '' AS _dq_delay_reason_mismatch
FROM typed WHERE NOT regexp_matches(_source_file, '^logistics_[0-9]{{6}}15_[0-9]{{3}}[.]csv$')
QUALIFY row_number() OVER (PARTITION BY Asset_ID, "Timestamp" ORDER BY _row_id) = 1"""
