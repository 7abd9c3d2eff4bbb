"""Reference SQL (DuckDB dialect) stating what each named query returns.

Each constant is one standalone query over the input tables registered as
views under their own names (``position_reports``, ``weather_responses``,
``port_zones``, ``sea_routes``). The SQL favours the plainest statement of the
rule over speed (for example a self-join for the smoothed risk), so it serves
as an independent check of the Spark plans. Wall-clock columns
(``ingestion_time``, ``emitted_at``) are left out.
"""

from __future__ import annotations

TIME_PATTERN = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?"

_RAW = f"""
raw AS (
  SELECT *,
    CASE WHEN regexp_full_match(base_date_time, '{TIME_PATTERN}')
         THEN TRY_CAST(replace(base_date_time, 'T', ' ') AS TIMESTAMP) END AS ts,
    CASE
      WHEN mmsi IS NULL THEN 'missing_vessel'
      WHEN NOT coalesce(regexp_full_match(base_date_time, '{TIME_PATTERN}'), false)
           OR TRY_CAST(replace(base_date_time, 'T', ' ') AS TIMESTAMP) IS NULL THEN 'bad_time'
      WHEN lat IS NULL OR isnan(lat) OR lon IS NULL OR isnan(lon) THEN 'missing_position'
      WHEN sog IS NULL OR isnan(sog) OR sog < 0 THEN 'bad_speed'
    END AS reason
  FROM position_reports
)"""

_CLEAN = """
clean AS (
  SELECT mmsi AS vessel_id, ts AS "timestamp", lat AS latitude, lon AS longitude, sog AS speed,
         'AIS' AS source, date_trunc('hour', ts) AS "time"
  FROM raw WHERE reason IS NULL
)"""

_LABELLED = """
labelled AS (
  SELECT c.*, coalesce((
    SELECT z.port_id FROM port_zones z
    WHERE z.lat_min <= c.latitude AND c.latitude <= z.lat_max
    ORDER BY z.priority, z.port_id LIMIT 1), 'SEA') AS port_id
  FROM clean c
)"""

_ZONED = """
zoned AS (SELECT * FROM labelled WHERE port_id <> 'SEA')"""

_WEATHER = """
wj AS (SELECT *, try(json(payload)) AS j FROM weather_responses),
wparsed AS (
  SELECT response_id, port_id, latitude, longitude,
    CAST(timezone('UTC', fetched_at) AS TIMESTAMP) AS fetched_at,
    coalesce(json_type(j) = 'OBJECT', false) AS is_object,
    coalesce(json_type(j) = 'OBJECT' AND json_type(j -> 'wind') = 'OBJECT', false) AS usable,
    CASE WHEN json_type(j -> 'wind' -> 'speed') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(j -> 'wind' -> 'speed' AS DOUBLE) ELSE 0.0 END AS ws,
    CASE WHEN json_type(j -> 'rain' -> '1h') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(j -> 'rain' -> '1h' AS DOUBLE) ELSE 0.0 END AS r1,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j -> 'message') = 'VARCHAR'
         THEN j ->> 'message' END AS message
  FROM wj
),
wcand AS (
  SELECT port_id, date_trunc('hour', fetched_at) AS "time", latitude, longitude,
         least(ws / 20 + r1 / 10, 1.0) AS weather_score, fetched_at, response_id
  FROM wparsed WHERE usable
),
weather AS (
  SELECT port_id, latitude, longitude, "time", weather_score, fetched_at, response_id FROM (
    SELECT *, row_number() OVER (PARTITION BY port_id, "time" ORDER BY fetched_at DESC, response_id DESC) AS rk
    FROM wcand) WHERE rk = 1
)"""

_DWELL = """
gaps AS (
  SELECT vessel_id, "timestamp", "time", speed, port_id, latitude, longitude,
    (epoch_us("timestamp") // 1000000)
      - lag(epoch_us("timestamp") // 1000000) OVER (PARTITION BY vessel_id ORDER BY "timestamp", speed, port_id)
      AS time_diff
  FROM zoned
),
dwell AS (
  SELECT g.port_id, g.vessel_id, g."timestamp", g."time", g.speed,
    coalesce(w.weather_score, 0.0) AS weather_score,
    g.time_diff, g.time_diff / 3600.0 AS time_diff_hours,
    CASE WHEN g.speed < 1 THEN 1 ELSE 0 END AS is_stationary,
    CASE WHEN g.speed < 1 THEN g.time_diff / 3600.0 ELSE 0.0 END AS dwell_time
  FROM gaps g LEFT JOIN weather w ON w.port_id = g.port_id AND w."time" = g."time"
)"""

_FEATURES = """
fagg AS (
  SELECT port_id, "time", avg(dwell_time) AS avg_dwell, count(*) AS vessel_count,
         avg(weather_score) AS weather_score
  FROM dwell GROUP BY port_id, "time"
),
fstats AS (SELECT avg(avg_dwell) AS m, stddev_samp(avg_dwell) AS s FROM fagg),
features AS (
  SELECT port_id, "time", avg_dwell, vessel_count, weather_score,
    CASE WHEN s <> 0 THEN (avg_dwell - m) / s END AS anomaly_score
  FROM fagg, fstats
)"""

_LATEST = """
latest0 AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY port_id ORDER BY "time" DESC) AS rk FROM features) WHERE rk = 1
),
latest AS (
  SELECT port_id, "time", avg_dwell, vessel_count, weather_score, anomaly_score,
    vessel_count / max(vessel_count) OVER () AS normalized_load
  FROM latest0
)"""

_ROUTES = """
active AS (
  SELECT DISTINCT src_port, dst_port FROM sea_routes
  WHERE src_port IN (SELECT port_id FROM latest) AND dst_port IN (SELECT port_id FROM latest)
),
edges AS (
  SELECT a.src_port, a.dst_port, l.normalized_load AS weight, l.anomaly_score AS src_risk
  FROM active a JOIN latest l ON l.port_id = a.src_port
)"""


def _step(prev: str, name: str, gamma: str = "0.75", edges: str = "edges", key: str = "") -> str:
    on_key = f" AND u.{key} = v.{key}" if key else ""
    sel_key = f"v.{key}, " if key else ""
    grp_key = f"v.{key}, " if key else ""
    edge_key = f" AND e.{key} = v.{key}" if key else ""
    return f"""
{name} AS (
  SELECT {sel_key}v.port_id,
    CASE WHEN v.risk IS NULL OR coalesce(bool_or(e.src_port IS NOT NULL AND u.risk IS NULL), false) THEN NULL
         ELSE v.risk + {gamma} * coalesce(sum(e.weight * u.risk), 0.0) END AS risk
  FROM {prev} v
  LEFT JOIN {edges} e ON e.dst_port = v.port_id{edge_key}
  LEFT JOIN {prev} u ON u.port_id = e.src_port{on_key}
  GROUP BY {grp_key}v.port_id, v.risk
)"""


_GRAPH = (
    """
r0 AS (SELECT port_id, anomaly_score AS risk FROM latest),"""
    + _step("r0", "r1")
    + ","
    + _step("r1", "r2")
    + ","
    + _step("r2", "r3")
    + """,
graph AS (SELECT port_id, risk AS final_risk FROM r3)"""
)

_REPORT = """
rj AS (SELECT f.*, g.final_risk AS graph_risk FROM features f LEFT JOIN graph g USING (port_id)),
mm AS (
  SELECT min(anomaly_score) AS amin, max(anomaly_score) AS amax, min(graph_risk) AS gmin,
         max(graph_risk) AS gmax, min(weather_score) AS emin, max(weather_score) AS emax FROM rj
),
rn AS (
  SELECT rj.*,
    (anomaly_score - amin) / (amax - amin + 1e-6) AS A_norm,
    (graph_risk - gmin) / (gmax - gmin + 1e-6) AS G_norm,
    (weather_score - emin) / (emax - emin + 1e-6) AS E_norm
  FROM rj, mm
),
rb AS (
  SELECT *, 0.5 * A_norm + 0.2 * E_norm AS baseline_risk,
         0.5 * A_norm + 0.3 * G_norm + 0.2 * E_norm AS total_system_risk FROM rn
),
rd AS (SELECT *, total_system_risk - baseline_risk AS risk_delta FROM rb),
q AS (
  SELECT count(total_system_risk) AS n,
    quantile_cont(total_system_risk, 0.33) AS q33, quantile_cont(total_system_risk, 0.66) AS q66,
    quantile_cont(total_system_risk, 0.9) AS q90 FROM rd
),
rf AS (
  SELECT rd.*, coalesce(total_system_risk > q90, false) AS high_risk_flag,
    CASE WHEN total_system_risk > q66 THEN 'CRITICAL' WHEN total_system_risk > q33 THEN 'ELEVATED'
         ELSE 'STABLE' END AS final_status
  FROM rd, q
),
ri AS (SELECT *, row_number() OVER (PARTITION BY port_id ORDER BY "time") AS t FROM rf),
ew AS (
  SELECT a.port_id, a."time",
    sum(power(0.7, a.t - b.t) * b.total_system_risk) / sum(power(0.7, a.t - b.t)) AS temporal_risk
  FROM ri a JOIN ri b ON a.port_id = b.port_id AND b.t <= a.t AND b.total_system_risk IS NOT NULL
  GROUP BY a.port_id, a."time"
),
report AS (
  SELECT ri.port_id, ri."time", avg_dwell, vessel_count, weather_score, anomaly_score, graph_risk,
    A_norm, G_norm, E_norm, baseline_risk, total_system_risk, risk_delta, high_risk_flag, final_status,
    ew.temporal_risk
  FROM ri LEFT JOIN ew USING (port_id, "time")
)"""

_VISITS = """
lab AS (
  SELECT *, lag(port_id) OVER (PARTITION BY vessel_id ORDER BY "timestamp", speed, port_id) AS prev_port
  FROM labelled
),
runs AS (
  SELECT *, sum(CASE WHEN prev_port IS NULL OR prev_port <> port_id THEN 1 ELSE 0 END)
    OVER (PARTITION BY vessel_id ORDER BY "timestamp", speed, port_id ROWS UNBOUNDED PRECEDING) AS run
  FROM lab
),
visits AS (
  SELECT vessel_id, any_value(port_id) AS port_id, min("timestamp") AS arrival, max("timestamp") AS departure,
    count(*) AS pings,
    (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 / 3600.0 AS duration_hours
  FROM runs WHERE port_id <> 'SEA' GROUP BY vessel_id, run
),
moves AS (
  SELECT vessel_id, lag(port_id) OVER (PARTITION BY vessel_id ORDER BY arrival, port_id) AS from_port,
         port_id AS to_port
  FROM visits
),
transitions AS (
  SELECT from_port, to_port, count(*) AS transitions, count(DISTINCT vessel_id) AS vessels
  FROM moves WHERE from_port IS NOT NULL GROUP BY from_port, to_port
)"""


def _with(*parts: str) -> str:
    *ctes, select = parts
    return "WITH " + ",".join(ctes) + "\n" + select.strip() + "\n"


_UP_TO_CLEAN = (_RAW, _CLEAN)
_UP_TO_ZONED = (*_UP_TO_CLEAN, _LABELLED, _ZONED)
_UP_TO_DWELL = (*_UP_TO_ZONED, _WEATHER, _DWELL)
_UP_TO_FEATURES = (*_UP_TO_DWELL, _FEATURES)
_UP_TO_GRAPH = (*_UP_TO_FEATURES, _LATEST, _ROUTES, _GRAPH)
_UP_TO_REPORT = (*_UP_TO_GRAPH, _REPORT)

# ---------------------------------------------------------------- ingestion
CLEAN_POSITIONS_SQL = _with(
    *_UP_TO_CLEAN, 'SELECT vessel_id, "timestamp", latitude, longitude, speed, source, "time" FROM clean'
)
POSITION_QUARANTINE_SQL = _with(
    _RAW,
    "SELECT mmsi, base_date_time, lon, lat, sog, CAST(timezone('UTC', received_at) AS TIMESTAMP) AS received_at, "
    "source_file, reason FROM raw WHERE reason IS NOT NULL",
)
INGEST_QUALITY_BY_FILE_SQL = _with(
    _RAW,
    "SELECT source_file, count(*) AS total_rows, count(*) FILTER (WHERE reason IS NULL) AS clean_rows, "
    "count(*) FILTER (WHERE reason IS NOT NULL) AS dropped_rows FROM raw GROUP BY source_file",
)
DUPLICATE_MESSAGES_SQL = """
SELECT mmsi, base_date_time, lon, lat, sog, count(*) AS copies, count(DISTINCT source_file) AS files
FROM position_reports GROUP BY mmsi, base_date_time, lon, lat, sog HAVING count(*) > 1
"""

# ---------------------------------------------------------------- zones and dwell
ZONE_PINGS_SQL = _with(
    *_UP_TO_ZONED, 'SELECT vessel_id, "timestamp", "time", latitude, longitude, speed, port_id FROM zoned'
)
ZONE_PING_COUNTS_SQL = _with(*_UP_TO_ZONED, "SELECT port_id, count(*) AS pings FROM labelled GROUP BY port_id")
VESSEL_PING_GAPS_SQL = _with(
    *_UP_TO_ZONED,
    _DWELL.split(",\ndwell AS")[0],
    'SELECT vessel_id, "timestamp", port_id, speed, time_diff, time_diff / 3600.0 AS time_diff_hours FROM gaps',
)
DWELL_PINGS_SQL = _with(*_UP_TO_DWELL, "SELECT * FROM dwell")
VESSEL_ACTIVITY_SUMMARY_SQL = _with(
    *_UP_TO_ZONED,
    """SELECT vessel_id, count(*) AS pings, count(*) FILTER (WHERE port_id <> 'SEA') AS port_pings,
  min("timestamp") AS first_seen, max("timestamp") AS last_seen,
  count(DISTINCT port_id) FILTER (WHERE port_id <> 'SEA') AS ports_visited
FROM labelled GROUP BY vessel_id""",
)
VESSEL_PORT_VISITS_SQL = _with(
    *_UP_TO_ZONED, _VISITS, "SELECT vessel_id, port_id, arrival, departure, pings, duration_hours FROM visits"
)
PORT_TRANSITIONS_SQL = _with(*_UP_TO_ZONED, _VISITS, "SELECT * FROM transitions")
ROUTE_USAGE_SQL = _with(
    *_UP_TO_ZONED,
    _VISITS,
    """
pairs AS (
  SELECT src_port, dst_port, bool_or(declared) AS declared FROM (
    SELECT src_port, dst_port, true AS declared FROM sea_routes WHERE src_port IS NOT NULL AND dst_port IS NOT NULL
    UNION ALL
    SELECT from_port, to_port, false FROM transitions WHERE from_port <> to_port)
  GROUP BY src_port, dst_port
)""",
    """SELECT p.src_port, p.dst_port, p.declared, coalesce(t.transitions, 0) AS transitions
FROM pairs p LEFT JOIN transitions t ON t.from_port = p.src_port AND t.to_port = p.dst_port""",
)

# ---------------------------------------------------------------- weather
PARSE_WEATHER_PAYLOADS_SQL = _with(
    *_WEATHER.split(",\nwcand AS")[:1],
    """SELECT response_id, port_id, fetched_at, usable,
  CASE WHEN usable THEN ws END AS wind_speed, CASE WHEN usable THEN r1 END AS rain_1h, message
FROM wparsed""",
)
WEATHER_REJECTS_SQL = _with(
    *_WEATHER.split(",\nwcand AS")[:1],
    """SELECT response_id, port_id, fetched_at,
  CASE WHEN is_object AND message IS NOT NULL THEN message WHEN is_object THEN 'No wind data'
       ELSE 'invalid JSON' END AS reason
FROM wparsed WHERE NOT usable""",
)
WEATHER_SCORES_SQL = _with(_WEATHER, 'SELECT port_id, latitude, longitude, "time", weather_score FROM weather')
WEATHER_STATE_SQL = _with(
    _WEATHER, 'SELECT port_id, "time", latitude, longitude, weather_score, fetched_at, response_id FROM weather'
)
LATEST_WEATHER_BY_PORT_SQL = _with(
    _WEATHER,
    """SELECT port_id, "time", weather_score FROM (
  SELECT *, row_number() OVER (PARTITION BY port_id ORDER BY "time" DESC) AS rk FROM weather) WHERE rk = 1""",
)
WEATHER_COVERAGE_SQL = _with(
    *_UP_TO_ZONED,
    _WEATHER,
    """SELECT h.port_id, count(*) AS port_hours, count(w.port_id) AS weather_hours, sum(h.n) AS pings,
  coalesce(sum(h.n) FILTER (WHERE w.port_id IS NOT NULL), 0) AS pings_with_weather
FROM (SELECT port_id, "time", count(*) AS n FROM zoned GROUP BY port_id, "time") h
LEFT JOIN weather w ON w.port_id = h.port_id AND w."time" = h."time"
GROUP BY h.port_id""",
)

# ---------------------------------------------------------------- features and congestion
PORT_HOUR_FEATURES_SQL = _with(*_UP_TO_FEATURES, "SELECT * FROM features")
TOP_DWELL_ANOMALIES_SQL = _with(
    *_UP_TO_FEATURES,
    """SELECT CAST(row_number() OVER (ORDER BY anomaly_score DESC, "time", port_id) AS INTEGER) AS rank,
  port_id, "time", avg_dwell, vessel_count, anomaly_score
FROM features WHERE anomaly_score IS NOT NULL
ORDER BY anomaly_score DESC, "time", port_id LIMIT 20""",
)
PORT_HOUR_DISTINCT_VESSELS_SQL = _with(
    *_UP_TO_ZONED,
    'SELECT port_id, "time", count(DISTINCT vessel_id) AS vessels, count(*) AS pings FROM zoned GROUP BY 1, 2',
)
PORT_DAILY_CONGESTION_SQL = _with(
    *_UP_TO_DWELL,
    """SELECT port_id, CAST("timestamp" AS DATE) AS day, count(*) AS pings, count(DISTINCT vessel_id) AS vessels,
  count(*) FILTER (WHERE is_stationary = 1) AS stationary_pings, avg(dwell_time) AS avg_dwell
FROM dwell GROUP BY 1, 2""",
)
BUSIEST_PORT_HOURS_SQL = _with(
    *_UP_TO_FEATURES,
    """SELECT port_id, CAST(rank AS INTEGER) AS rank, "time", vessel_count FROM (
  SELECT *, row_number() OVER (PARTITION BY port_id ORDER BY vessel_count DESC, "time") AS rank FROM features)
WHERE rank <= 3""",
)
TOP_DWELLING_VESSELS_SQL = _with(
    *_UP_TO_DWELL,
    """SELECT port_id, CAST(rank AS INTEGER) AS rank, vessel_id, dwell_hours FROM (
  SELECT *, row_number() OVER (PARTITION BY port_id ORDER BY dwell_hours DESC, vessel_id) AS rank
  FROM (SELECT port_id, vessel_id, sum(dwell_time) AS dwell_hours FROM dwell
        WHERE dwell_time IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 5""",
)

# ---------------------------------------------------------------- graph
LATEST_PORT_STATE_SQL = _with(*_UP_TO_FEATURES, _LATEST, "SELECT * FROM latest")
TOPOLOGY_NODES_SQL = """
SELECT DISTINCT port_id FROM (SELECT src_port AS port_id FROM sea_routes UNION ALL SELECT dst_port FROM sea_routes)
WHERE port_id IS NOT NULL
"""
ACTIVE_ROUTES_SQL = _with(*_UP_TO_FEATURES, _LATEST, _ROUTES, "SELECT src_port, dst_port FROM active")
ROUTE_GRAPH_EDGES_SQL = _with(*_UP_TO_FEATURES, _LATEST, _ROUTES, "SELECT * FROM edges")
PORT_GRAPH_RISK_SQL = _with(*_UP_TO_GRAPH, "SELECT port_id, final_risk FROM graph")
PROPAGATION_STEPS_SQL = _with(
    *_UP_TO_GRAPH,
    """SELECT port_id, 0 AS step, risk FROM r0 UNION ALL SELECT port_id, 1, risk FROM r1
UNION ALL SELECT port_id, 2, risk FROM r2 UNION ALL SELECT port_id, 3, risk FROM r3""",
)
GRAPH_RISK_SENSITIVITY_SQL = _with(
    *_UP_TO_FEATURES,
    _LATEST,
    _ROUTES,
    """
gammas AS (SELECT unnest([0.0, 0.25, 0.5, 0.75, 1.0]) AS gamma),
ge AS (SELECT e.*, g.gamma FROM edges e, gammas g),
s0 AS (SELECT g.gamma, l.port_id, l.anomaly_score AS risk FROM latest l, gammas g),"""
    + _step("s0", "s1", gamma="v.gamma", edges="ge", key="gamma")
    + ","
    + _step("s1", "s2", gamma="v.gamma", edges="ge", key="gamma")
    + ","
    + _step("s2", "s3", gamma="v.gamma", edges="ge", key="gamma"),
    "SELECT port_id, gamma, risk AS final_risk FROM s3",
)
TRANSITION_GRAPH_RISK_SQL = _with(
    *_UP_TO_FEATURES,
    _LATEST,
    _VISITS,
    """
tedges AS (
  SELECT DISTINCT t.from_port AS src_port, t.to_port AS dst_port, l.normalized_load AS weight
  FROM transitions t JOIN latest l ON l.port_id = t.from_port
  WHERE t.from_port <> t.to_port AND t.to_port IN (SELECT port_id FROM latest)
),
t0 AS (SELECT port_id, anomaly_score AS risk FROM latest),"""
    + _step("t0", "t1", edges="tedges")
    + ","
    + _step("t1", "t2", edges="tedges")
    + ","
    + _step("t2", "t3", edges="tedges"),
    "SELECT port_id, risk AS final_risk FROM t3",
)

# ---------------------------------------------------------------- report
PORT_RISK_REPORT_SQL = _with(*_UP_TO_REPORT, "SELECT * FROM report")
POSITIONS_TO_REPORT_SQL = PORT_RISK_REPORT_SQL
EXPORT_REPORT_CSV_SQL = PORT_RISK_REPORT_SQL
RISK_QUANTILES_SQL = _with(*_UP_TO_REPORT, "SELECT n, q33, q66, q90 FROM q")
STATUS_DISTRIBUTION_SQL = _with(
    *_UP_TO_REPORT,
    "SELECT final_status, count(*) AS rows, count(*) FILTER (WHERE high_risk_flag) AS flagged "
    "FROM report GROUP BY final_status",
)
DETECTION_TIMES_SQL = _with(
    *_UP_TO_REPORT,
    """SELECT port_id, min("time") AS first_seen, min("time") FILTER (WHERE high_risk_flag) AS first_detection,
  (epoch(min("time") FILTER (WHERE high_risk_flag)) - epoch(min("time"))) / 3600.0 AS hours_to_detection
FROM report GROUP BY port_id HAVING bool_or(high_risk_flag)""",
)
PORT_RISK_SUMMARY_SQL = _with(
    *_UP_TO_REPORT,
    "SELECT port_id, avg(baseline_risk) AS mean_baseline_risk, avg(total_system_risk) AS mean_total_risk, "
    "avg(risk_delta) AS mean_risk_delta FROM report GROUP BY port_id",
)
CURRENT_PORT_STATUS_SQL = _with(
    *_UP_TO_REPORT,
    """SELECT port_id, "time", total_system_risk, final_status, high_risk_flag, temporal_risk FROM (
  SELECT *, row_number() OVER (PARTITION BY port_id ORDER BY "time" DESC) AS rk FROM report) WHERE rk = 1""",
)
STATUS_EPISODES_SQL = _with(
    *_UP_TO_REPORT,
    """
st AS (
  SELECT port_id, "time", final_status,
    lag(final_status) OVER (PARTITION BY port_id ORDER BY "time") AS prev_status FROM report
),
sr AS (
  SELECT *, sum(CASE WHEN prev_status IS NULL OR prev_status <> final_status THEN 1 ELSE 0 END)
    OVER (PARTITION BY port_id ORDER BY "time" ROWS UNBOUNDED PRECEDING) AS run FROM st
)""",
    """SELECT port_id, any_value(final_status) AS final_status, min("time") AS start_time, max("time") AS end_time,
  count(*) AS rows FROM sr GROUP BY port_id, run""",
)
TOP_RISK_ROWS_SQL = _with(
    *_UP_TO_REPORT,
    """SELECT CAST(row_number() OVER (ORDER BY total_system_risk DESC NULLS LAST, "time", port_id) AS INTEGER) AS rank,
  port_id, "time", total_system_risk, final_status
FROM report ORDER BY total_system_risk DESC NULLS LAST, "time", port_id LIMIT 10""",
)
PORT_STATUS_COUNTS_SQL = _with(
    *_UP_TO_REPORT,
    """SELECT port_id, count(*) FILTER (WHERE final_status = 'STABLE') AS stable_hours,
  count(*) FILTER (WHERE final_status = 'ELEVATED') AS elevated_hours,
  count(*) FILTER (WHERE final_status = 'CRITICAL') AS critical_hours,
  count(*) FILTER (WHERE high_risk_flag) AS flagged_hours
FROM report GROUP BY port_id""",
)
RISK_ALERTS_SQL = _with(
    *_UP_TO_REPORT,
    """SELECT "time", port_id, total_system_risk, final_status,
  CASE WHEN risk_delta > 0.2 AND NOT isnan(risk_delta) THEN 'CASCADING RISK' ELSE 'NORMAL' END AS threat
FROM report WHERE "time" IS NOT NULL""",
)
NETWORK_INDUCED_RISKS_SQL = _with(
    *_UP_TO_REPORT,
    "SELECT DISTINCT port_id, round(total_system_risk, 6) AS total_system_risk, round(risk_delta, 6) AS risk_delta "
    "FROM report WHERE risk_delta > 0.2",
)
REPORT_KPIS_SQL = _with(
    *_UP_TO_REPORT,
    """SELECT (SELECT count(*) FROM report) AS data_points, t.port_id AS top_port, t.total_system_risk AS top_risk
FROM (SELECT 1) LEFT JOIN (
  SELECT port_id, total_system_risk FROM report
  ORDER BY total_system_risk DESC NULLS LAST, "time", port_id LIMIT 1) t ON true""",
)
NODE_SEVERITY_SQL = _with(
    *_UP_TO_REPORT,
    """
nodes AS (
  SELECT DISTINCT port_id FROM (SELECT src_port AS port_id FROM sea_routes UNION ALL SELECT dst_port FROM sea_routes)
  WHERE port_id IS NOT NULL
),
peaks AS (
  SELECT n.port_id, CASE WHEN count(r.port_id) = 0 THEN 0.0 ELSE max(r.total_system_risk) END AS peak_risk
  FROM nodes n LEFT JOIN report r ON r.port_id = n.port_id GROUP BY n.port_id
)""",
    """SELECT port_id, peak_risk,
  CASE WHEN peak_risk > 0.5 THEN 'HIGH' WHEN peak_risk > 0.3 THEN 'MEDIUM' ELSE 'LOW' END AS severity FROM peaks""",
)
RISK_TREND_SQL = _with(
    *_UP_TO_REPORT,
    """SELECT "time", port_id, temporal_risk,
  avg(temporal_risk) OVER (ORDER BY "time", port_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS smoothed_signal
FROM report""",
)
PORT_RISK_TREND_SQL = _with(
    *_UP_TO_REPORT,
    """SELECT port_id, "time", temporal_risk,
  avg(temporal_risk) OVER (PARTITION BY port_id ORDER BY "time" ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
    AS smoothed_signal
FROM report""",
)

PORT_HOURLY_PROFILE_SQL = _with(
    *_UP_TO_FEATURES,
    """SELECT port_id, CAST(hour("time") AS INTEGER) AS hour_of_day, count(*) AS port_hours,
  avg(vessel_count) AS mean_pings, avg(avg_dwell) AS mean_dwell
FROM features GROUP BY 1, 2""",
)
PORT_WEATHER_IMPACT_SQL = _with(
    *_UP_TO_FEATURES,
    """SELECT port_id, count(*) FILTER (WHERE weather_score >= 0.5) AS rough_hours,
  avg(avg_dwell) FILTER (WHERE weather_score >= 0.5) AS rough_mean_dwell,
  count(*) FILTER (WHERE weather_score < 0.5) AS calm_hours,
  avg(avg_dwell) FILTER (WHERE weather_score < 0.5) AS calm_mean_dwell
FROM features GROUP BY port_id""",
)
ROUTE_RISK_CONTRIBUTIONS_SQL = _with(
    *_UP_TO_GRAPH,
    """SELECT e.src_port, e.dst_port, e.weight, e.src_risk, 0.75 * e.weight * e.src_risk AS first_step_contribution,
  g.final_risk AS dst_final_risk
FROM edges e LEFT JOIN graph g ON g.port_id = e.dst_port""",
)
DAILY_PORT_PEAK_RISK_SQL = _with(
    *_UP_TO_REPORT,
    """
daily AS (
  SELECT port_id, CAST("time" AS DATE) AS day, count(*) AS hours,
    count(*) FILTER (WHERE high_risk_flag) AS flagged_hours FROM report GROUP BY 1, 2
),
peaks AS (
  SELECT port_id, CAST("time" AS DATE) AS day, total_system_risk AS peak_risk, "time" AS peak_time,
    final_status AS peak_status,
    row_number() OVER (PARTITION BY port_id, CAST("time" AS DATE)
                       ORDER BY total_system_risk DESC, "time") AS rk
  FROM report WHERE total_system_risk IS NOT NULL
)""",
    """SELECT d.port_id, d.day, p.peak_risk, p.peak_time, p.peak_status, d.hours, d.flagged_hours
FROM daily d LEFT JOIN peaks p ON p.port_id = d.port_id AND p.day = d.day AND p.rk = 1""",
)

LIVE_PORT_RISK_SQL = _with(
    *_UP_TO_REPORT,
    """SELECT port_id, count(*) AS rows, max(total_system_risk) AS peak_risk,
  CASE WHEN max(total_system_risk) > 0.5 THEN 'HIGH' WHEN max(total_system_risk) > 0.3 THEN 'MEDIUM'
       ELSE 'LOW' END AS severity
FROM report GROUP BY port_id""",
)

# Query name -> reference SQL.
# The number in port at every moment at which it may change, counted afresh; equal neighbours are one period.
PORT_OCCUPANCY_SQL = _with(
    *_UP_TO_ZONED,
    _VISITS,
    """
moments AS (SELECT DISTINCT port_id, unnest([arrival, departure]) AS moment FROM visits),
counted AS (
  SELECT port_id, moment, (SELECT count(*) FROM visits v
    WHERE v.port_id = m.port_id AND v.arrival <= m.moment AND m.moment < v.departure) AS vessels FROM moments m
),
changed AS (
  SELECT * FROM counted
  QUALIFY vessels IS DISTINCT FROM coalesce(lag(vessels) OVER (PARTITION BY port_id ORDER BY moment), 0)
),
periods AS (
  SELECT port_id, moment AS period_start, lead(moment) OVER (PARTITION BY port_id ORDER BY moment) AS period_end, vessels FROM changed
)""",
    "SELECT * FROM periods WHERE vessels > 0",
)
VOYAGE_DELAYS_SQL = _with(
    *_UP_TO_ZONED,
    _VISITS,
    """
stops AS (
  SELECT vessel_id, any_value(port_id) AS to_port, min("timestamp") AS arrived, max("timestamp") AS left_at, run
  FROM runs WHERE port_id <> 'SEA' GROUP BY vessel_id, run
),
legs AS (
  SELECT vessel_id, lag(to_port) OVER w AS from_port, to_port, lag(left_at) OVER w AS departed, arrived
  FROM stops WINDOW w AS (PARTITION BY vessel_id ORDER BY run)
),
timed AS (SELECT *, (epoch_us(arrived) - epoch_us(departed)) / 1e6 / 3600.0 AS hours FROM legs WHERE from_port <> to_port)""",
    """SELECT *, median(hours) OVER route AS usual_hours, hours - median(hours) OVER route AS delay_hours
FROM timed WINDOW route AS (PARTITION BY from_port, to_port)""",
)
# Every walk of up to three routes, one by one.
DISRUPTION_IMPACT_SQL = _with(
    *_UP_TO_FEATURES,
    _LATEST,
    _ROUTES,
    """
walks1 AS (SELECT src_port AS source_port, dst_port AS port_id, 0.75 * weight AS impact, 1 AS hops FROM edges),
walks2 AS (
  SELECT source_port, dst_port AS port_id, impact * 0.75 * weight AS impact, 2 AS hops FROM walks1 JOIN edges ON src_port = port_id
),
walks3 AS (
  SELECT source_port, dst_port AS port_id, impact * 0.75 * weight AS impact, 3 AS hops FROM walks2 JOIN edges ON src_port = port_id
),
reached AS (
  SELECT port_id AS source_port, port_id, 1.0 AS impact, 0 AS hops FROM latest
  UNION ALL SELECT source_port, port_id, 3 * impact, hops FROM walks1
  UNION ALL SELECT source_port, port_id, 3 * impact, hops FROM walks2
  UNION ALL SELECT source_port, port_id, impact, hops FROM walks3
)""",
    "SELECT source_port, port_id, sum(impact) AS impact, min(hops) AS hops FROM reached GROUP BY source_port, port_id",
)

_NM = """2 * 3440.065 * asin(least(1.0, sqrt(pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2)
  + cos(radians({a}.latitude)) * cos(radians({b}.latitude)) * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2))))"""
_ON_GLOBE = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
# With a plain "speed >= 1" DuckDB pushes the filter into the scan and then lets rows with a NaN speed pass as clean.
CLOSE_ENCOUNTERS_SQL = _with(
    *_UP_TO_CLEAN,
    f"""
moving AS (SELECT trim(vessel_id, ' ') AS vessel, * FROM clean WHERE abs(speed) >= 1 AND {_ON_GLOBE}),
met AS (
  SELECT a.vessel AS vessel_a, b.vessel AS vessel_b, a."timestamp" AS met_at, a.latitude, a.longitude, {_NM.format(a="a", b="b")} AS nm
  FROM moving a JOIN moving b ON a.vessel < b.vessel
    AND b."timestamp" BETWEEN a."timestamp" - INTERVAL 600 SECOND AND a."timestamp" + INTERVAL 600 SECOND
)""",
    """SELECT vessel_a, vessel_b, CAST(met_at AS DATE) AS day, nm AS distance_nm, met_at AS encountered_at, latitude, longitude
FROM met WHERE nm <= 1
QUALIFY row_number() OVER (PARTITION BY vessel_a, vessel_b, CAST(met_at AS DATE) ORDER BY nm, met_at, latitude, longitude) = 1""",
)
# Each busy cell's area is the smallest cell among all that it reaches.
DISCOVER_PORT_AREAS_SQL = _with(
    *_UP_TO_CLEAN,
    f"""
stops AS (
  SELECT *, CAST(floor(10 * latitude) AS INT) AS i, CAST(floor(10 * longitude) AS INT) AS j FROM clean WHERE speed < 1 AND {_ON_GLOBE}
),
busy AS (SELECT i, j FROM stops GROUP BY i, j HAVING count(DISTINCT vessel_id) >= 3),
reached AS (
  SELECT i, j, i AS to_i, j AS to_j FROM busy
  UNION SELECT r.i, r.j, b.i, b.j FROM reached r JOIN busy b ON abs(b.i - to_i) <= 1 AND abs(b.j - to_j) <= 1
),
area AS (SELECT i, j, min((to_i, to_j)) AS first FROM reached GROUP BY i, j),
extent AS (
  SELECT first[1] AS cell_lat, first[2] AS cell_lon, count(DISTINCT (i, j)) AS cells, count(*) AS pings, count(DISTINCT vessel_id) AS vessels,
    min(latitude) AS lat_min, max(latitude) AS lat_max, min(longitude) AS lon_min, max(longitude) AS lon_max
  FROM stops JOIN area USING (i, j) GROUP BY first
),
middle AS (SELECT *, (lat_min + lat_max) / 2 AS latitude, (lon_min + lon_max) / 2 AS longitude FROM extent)""",
    f"""SELECT cell_lat, cell_lon, cells, pings, vessels, lat_min, lat_max, lon_min, lon_max,
  (SELECT port_id FROM port_zones p ORDER BY {_NM.format(a="m", b="p")}, port_id LIMIT 1) AS nearest_port FROM middle m""",
).replace("WITH", "WITH RECURSIVE", 1)
CONGESTION_SPILLOVER_SQL = _with(
    *_UP_TO_FEATURES,
    """SELECT a.port_id AS from_port, b.port_id AS to_port, CAST(date_diff('hour', a."time", b."time") AS INT) AS lag_hours, count(*) AS hours,
  CASE WHEN count(*) >= 24 AND min(a.avg_dwell) < max(a.avg_dwell) AND min(b.avg_dwell) < max(b.avg_dwell)
       THEN corr(a.avg_dwell, b.avg_dwell) END AS correlation
FROM features a JOIN features b ON a.port_id <> b.port_id AND b."time" BETWEEN a."time" AND a."time" + INTERVAL 72 HOUR
WHERE a.avg_dwell IS NOT NULL AND b.avg_dwell IS NOT NULL GROUP BY ALL""",
)

REFERENCE_SQL = {
    "close_encounters": CLOSE_ENCOUNTERS_SQL,
    "discover_port_areas": DISCOVER_PORT_AREAS_SQL,
    "congestion_spillover": CONGESTION_SPILLOVER_SQL,
    "port_occupancy": PORT_OCCUPANCY_SQL,
    "voyage_delays": VOYAGE_DELAYS_SQL,
    "disruption_impact": DISRUPTION_IMPACT_SQL,
    "clean_positions": CLEAN_POSITIONS_SQL,
    "position_quarantine": POSITION_QUARANTINE_SQL,
    "ingest_quality_by_file": INGEST_QUALITY_BY_FILE_SQL,
    "duplicate_messages": DUPLICATE_MESSAGES_SQL,
    "zone_pings": ZONE_PINGS_SQL,
    "zone_ping_counts": ZONE_PING_COUNTS_SQL,
    "vessel_ping_gaps": VESSEL_PING_GAPS_SQL,
    "dwell_pings": DWELL_PINGS_SQL,
    "vessel_activity_summary": VESSEL_ACTIVITY_SUMMARY_SQL,
    "vessel_port_visits": VESSEL_PORT_VISITS_SQL,
    "port_transitions": PORT_TRANSITIONS_SQL,
    "route_usage": ROUTE_USAGE_SQL,
    "parse_weather_payloads": PARSE_WEATHER_PAYLOADS_SQL,
    "weather_rejects": WEATHER_REJECTS_SQL,
    "weather_scores": WEATHER_SCORES_SQL,
    "latest_weather_by_port": LATEST_WEATHER_BY_PORT_SQL,
    "weather_coverage": WEATHER_COVERAGE_SQL,
    "port_hour_features": PORT_HOUR_FEATURES_SQL,
    "top_dwell_anomalies": TOP_DWELL_ANOMALIES_SQL,
    "port_hour_distinct_vessels": PORT_HOUR_DISTINCT_VESSELS_SQL,
    "port_daily_congestion": PORT_DAILY_CONGESTION_SQL,
    "busiest_port_hours": BUSIEST_PORT_HOURS_SQL,
    "top_dwelling_vessels": TOP_DWELLING_VESSELS_SQL,
    "latest_port_state": LATEST_PORT_STATE_SQL,
    "topology_nodes": TOPOLOGY_NODES_SQL,
    "active_routes": ACTIVE_ROUTES_SQL,
    "route_graph_edges": ROUTE_GRAPH_EDGES_SQL,
    "port_graph_risk": PORT_GRAPH_RISK_SQL,
    "propagation_steps": PROPAGATION_STEPS_SQL,
    "graph_risk_sensitivity": GRAPH_RISK_SENSITIVITY_SQL,
    "transition_graph_risk": TRANSITION_GRAPH_RISK_SQL,
    "port_risk_report": PORT_RISK_REPORT_SQL,
    "positions_to_report": POSITIONS_TO_REPORT_SQL,
    "export_report_csv": EXPORT_REPORT_CSV_SQL,
    "risk_quantiles": RISK_QUANTILES_SQL,
    "status_distribution": STATUS_DISTRIBUTION_SQL,
    "detection_times": DETECTION_TIMES_SQL,
    "port_risk_summary": PORT_RISK_SUMMARY_SQL,
    "current_port_status": CURRENT_PORT_STATUS_SQL,
    "status_episodes": STATUS_EPISODES_SQL,
    "top_risk_rows": TOP_RISK_ROWS_SQL,
    "port_status_counts": PORT_STATUS_COUNTS_SQL,
    "risk_alerts": RISK_ALERTS_SQL,
    "network_induced_risks": NETWORK_INDUCED_RISKS_SQL,
    "report_kpis": REPORT_KPIS_SQL,
    "node_severity": NODE_SEVERITY_SQL,
    "risk_trend": RISK_TREND_SQL,
    "port_risk_trend": PORT_RISK_TREND_SQL,
    "port_hourly_profile": PORT_HOURLY_PROFILE_SQL,
    "port_weather_impact": PORT_WEATHER_IMPACT_SQL,
    "route_risk_contributions": ROUTE_RISK_CONTRIBUTIONS_SQL,
    "daily_port_peak_risk": DAILY_PORT_PEAK_RISK_SQL,
}
