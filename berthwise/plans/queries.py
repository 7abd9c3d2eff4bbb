"""Named queries of the model. Each takes ``(spark, inputs_dir)`` and returns a DataFrame.

``inputs_dir`` holds the input tables (``position_reports``, ``weather_responses``,
``port_zones``, ``sea_routes`` as Parquet). Stage queries rebuild and store their
table; the other queries read the stored stage tables (building them once per
process when missing) and add their own work on top, as a dashboard over the
stored report would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berthwise import schemas
from berthwise.operators import congestion, forecast, graph, ingest, reporting, scoring, spatial, visits, zones
from berthwise.operators import dwell as dwell_ops
from berthwise.operators import features as feature_ops
from berthwise.operators import weather as weather_ops
from berthwise.plans.pipeline import pipeline_for
from berthwise.sources.files import read_result_csv, write_csv


# ---------------------------------------------------------------- ingestion
def clean_positions(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Raw reports to typed, validated clean pings; stores the clean positions table."""
    return pipeline_for(spark, inputs_dir).build("clean_positions")


def position_quarantine(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Every raw report that clean_positions drops, with its first failing check; stored."""
    pipe = pipeline_for(spark, inputs_dir)
    pipe.store.write("position_quarantine", ingest.position_quarantine(pipe.inputs.positions))
    return pipe.store.read("position_quarantine")


def ingest_quality_by_file(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Raw, kept and dropped rows per collector file."""
    return ingest.ingest_quality_by_file(pipeline_for(spark, inputs_dir).inputs.positions)


def duplicate_messages(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Messages that occur more than once in the raw feed, with copies and files."""
    return ingest.duplicate_messages(pipeline_for(spark, inputs_dir).inputs.positions)


def arrival_lag_quantiles(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Per receiving station, approximate arrival-lag percentiles and the exact maximum."""
    return ingest.arrival_lag_quantiles(pipeline_for(spark, inputs_dir).inputs.positions)


# ---------------------------------------------------------------- zones, gaps, dwell
def zone_pings(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Clean pings inside a port zone, labelled with the port."""
    return pipeline_for(spark, inputs_dir).zoned()


def zone_ping_counts(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Clean pings per zone label, at-sea pings included."""
    pipe = pipeline_for(spark, inputs_dir)
    return zones.zone_ping_counts(pipe.clean(), pipe.zone_index)


def vessel_ping_gaps(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """For every in-port ping, seconds and hours since the vessel's previous in-port ping."""
    zoned = pipeline_for(spark, inputs_dir).zoned().select("vessel_id", "timestamp", "time", "speed", "port_id")
    return dwell_ops.ping_gaps(zoned).select(
        "vessel_id", "timestamp", "port_id", "speed", "time_diff", "time_diff_hours"
    )


def dwell_pings(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Zoned pings fused with port weather, with stationary flag and dwell time."""
    return pipeline_for(spark, inputs_dir).dwell()


def vessel_activity_summary(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Per vessel: pings, in-port pings, first and last seen, ports visited."""
    pipe = pipeline_for(spark, inputs_dir)
    return visits.vessel_activity_summary(pipe.clean(), pipe.zone_index)


def vessel_port_visits(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Each vessel's track cut into port visits; stored, and read by the movement queries."""
    return pipeline_for(spark, inputs_dir).visits().select(*visits.VISIT_COLUMNS)


def port_transitions(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Observed vessel movements from one port to the next."""
    return visits.port_transitions(vessel_port_visits(spark, inputs_dir))


def route_usage(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Declared routes against observed movements."""
    pipe = pipeline_for(spark, inputs_dir)
    return visits.route_usage(pipe.inputs.sea_routes, port_transitions(spark, inputs_dir))


def port_turnaround_times(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Per port, number of visits and their mean and typical durations."""
    return visits.port_turnaround_times(vessel_port_visits(spark, inputs_dir))


def port_occupancy(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Per port, how many vessels are in port at once, as periods in which the number stays the same."""
    return visits.port_occupancy(pipeline_for(spark, inputs_dir).visits())


def voyage_delays(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Every voyage between two ports with its sailing time and its delay against the usual time."""
    return visits.voyage_delays(visits.voyages(pipeline_for(spark, inputs_dir).visits()))


def next_day_vessel_forecast(
    spark: SparkSession, inputs_dir: str, first: dt.date = dt.date(2025, 3, 24), last: dt.date = dt.date(2025, 3, 30)
) -> DataFrame:
    """Each port's number of vessels for each day, as the days before it let expect, next to the true number."""
    return forecast.next_day_forecast(pipeline_for(spark, inputs_dir).zoned(), first, last)


def next_port_prediction(spark: SparkSession, inputs_dir: str, since: dt.date = dt.date(2025, 3, 24)) -> DataFrame:
    """The next port of every vessel that leaves one, as earlier voyages let expect, next to the true one."""
    pipe = pipeline_for(spark, inputs_dir)
    return forecast.next_port_prediction(pipe.visits(), pipe.inputs.port_zones, since)


def close_encounters(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Pairs of moving vessels that came within a nautical mile of each other, per day, with place and time."""
    return spatial.close_encounters(pipeline_for(spark, inputs_dir).clean())


def discover_port_areas(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """The areas where vessels really stop, with the nearest known port, to fit port zones to."""
    pipe = pipeline_for(spark, inputs_dir)
    return spatial.port_areas(pipe.clean(), pipe.inputs.port_zones)


# ---------------------------------------------------------------- weather
def parse_weather_payloads(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """The model's fields from every stored weather response, with usability."""
    return weather_ops.parse_weather_payloads(pipeline_for(spark, inputs_dir).inputs.weather_responses)


def weather_scores(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """One weather score per port and hour; stores the weather table and the rejects."""
    return pipeline_for(spark, inputs_dir).build("weather_scores")


def weather_rejects(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Stored responses that cannot be scored, with the reason."""
    return weather_ops.weather_rejects(pipeline_for(spark, inputs_dir).inputs.weather_responses)


def latest_weather_by_port(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Each port's most recent scored weather hour."""
    return weather_ops.latest_weather_by_port(pipeline_for(spark, inputs_dir).weather())


def weather_coverage(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Per port, observed port-hours and pings that found a weather score."""
    pipe = pipeline_for(spark, inputs_dir)
    return congestion.weather_coverage(pipe.zoned(), pipe.weather())


# ---------------------------------------------------------------- features and congestion
def port_hour_features(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Hourly port features with the dwell anomaly score; stores the features table."""
    return pipeline_for(spark, inputs_dir).build("port_hour_features")


def top_dwell_anomalies(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """The twenty most unusual port-hours by average dwell."""
    return feature_ops.top_dwell_anomalies(pipeline_for(spark, inputs_dir).features())


def port_hour_distinct_vessels(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Per port and hour, distinct vessels next to the ping count."""
    return congestion.port_hour_distinct_vessels(pipeline_for(spark, inputs_dir).zoned())


def port_daily_congestion(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Per port and day: pings, vessels, stationary pings and mean dwell."""
    return congestion.port_daily_congestion(pipeline_for(spark, inputs_dir).dwell())


def busiest_port_hours(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Each port's three busiest port-hours."""
    return congestion.busiest_port_hours(pipeline_for(spark, inputs_dir).features())


def top_dwelling_vessels(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Per port, the five vessels with the most dwell hours there."""
    return congestion.top_dwelling_vessels(pipeline_for(spark, inputs_dir).dwell())


def approx_distinct_vessels(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Estimated distinct vessels per port and day."""
    return congestion.approx_distinct_vessels(pipeline_for(spark, inputs_dir).zoned())


def approx_dwell_quantiles(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Per port, sketch quantiles of stationary dwell gaps."""
    return congestion.approx_dwell_quantiles(pipeline_for(spark, inputs_dir).dwell())


def port_hourly_profile(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Per port and hour of day, how busy and how long-dwelling the port typically is."""
    return congestion.port_hourly_profile(pipeline_for(spark, inputs_dir).features())


def port_weather_impact(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Per port, mean dwell in rough and in calm weather hours."""
    return congestion.port_weather_impact(pipeline_for(spark, inputs_dir).features())


def congestion_spillover(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """How closely dwell at one port follows dwell at another some hours earlier."""
    return congestion.congestion_spillover(pipeline_for(spark, inputs_dir).features())


# ---------------------------------------------------------------- graph
def latest_port_state(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Each port's latest feature row with its relative load."""
    return graph.latest_port_state(pipeline_for(spark, inputs_dir).features())


def topology_nodes(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """The distinct ports named by the route network."""
    return graph.topology_nodes(pipeline_for(spark, inputs_dir).inputs.sea_routes)


def active_routes(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Routes whose both ends are observed ports."""
    pipe = pipeline_for(spark, inputs_dir)
    return graph.active_routes(pipe.inputs.sea_routes, graph.latest_state(pipe.features()))


def route_graph_edges(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """The weighted route graph with source seed risks."""
    pipe = pipeline_for(spark, inputs_dir)
    return graph.route_graph_edges(pipe.inputs.sea_routes, pipe.features())


def port_graph_risk(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Network risk per observed port after three propagation steps; stores the graph risk table."""
    return pipeline_for(spark, inputs_dir).build("port_graph_risk")


def route_risk_contributions(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Per route, the first-step risk its source sends to its destination."""
    pipe = pipeline_for(spark, inputs_dir)
    edges = graph.route_graph_edges(pipe.inputs.sea_routes, pipe.features())
    return graph.route_risk_contributions(edges, pipe.graph_risk(), pipe.params.gamma)


def propagation_steps(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Network risk of every port after each propagation step."""
    pipe = pipeline_for(spark, inputs_dir)
    vertices, edges = pipe.graph()
    return graph.propagation_steps(vertices, edges, pipe.params.gamma, pipe.params.steps)


def graph_risk_sensitivity(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Propagated risk per port for gamma 0, 0.25, 0.5, 0.75 and 1."""
    pipe = pipeline_for(spark, inputs_dir)
    vertices, edges = pipe.graph()
    return graph.graph_risk_sensitivity(vertices, edges, steps=pipe.params.steps)


def disruption_impact(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """For each port, how strongly trouble there raises network risk at the ports its routes lead to."""
    pipe = pipeline_for(spark, inputs_dir)
    vertices, edges = pipe.graph()
    return graph.disruption_impact(vertices, edges, pipe.params.gamma, pipe.params.steps)


def transition_graph_risk(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Risk propagated over observed vessel movements instead of declared routes."""
    pipe = pipeline_for(spark, inputs_dir)
    state = graph.latest_port_state(pipe.features())
    vertices = state.select("port_id", F.col("anomaly_score").alias("risk"))
    edges = visits.transition_edges(port_transitions(spark, inputs_dir), state)
    return graph.propagate_risk(vertices, edges, pipe.params.gamma, pipe.params.steps)


# ---------------------------------------------------------------- report
def port_risk_report(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """The hourly port risk report; stores it."""
    return pipeline_for(spark, inputs_dir).build("port_risk_report")


def positions_to_report(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Run every stage from raw inputs to the stored report, replacing every stored table."""
    return pipeline_for(spark, inputs_dir).run()


def risk_quantiles(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Exact global quantiles of total risk at 0.33, 0.66 and 0.9."""
    return scoring.risk_quantiles(pipeline_for(spark, inputs_dir).report())


def approx_risk_quantiles(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Sketch quantiles of total risk at 0.33, 0.66 and 0.9."""
    return scoring.approx_quantiles(pipeline_for(spark, inputs_dir).report())


def status_distribution(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Port-hours and flagged port-hours per risk tier."""
    return reporting.status_distribution(pipeline_for(spark, inputs_dir).report())


def detection_times(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Per flagged port, first detection and hours after its first hour."""
    return reporting.hours_to_detection(pipeline_for(spark, inputs_dir).report())


def port_risk_summary(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Per-port mean baseline risk, total risk and delta."""
    return reporting.port_risk_summary(pipeline_for(spark, inputs_dir).report())


def current_port_status(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Each port's latest scored hour."""
    return reporting.current_port_status(pipeline_for(spark, inputs_dir).report())


def status_episodes(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Per port, runs of consecutive hours in one tier."""
    return reporting.status_episodes(pipeline_for(spark, inputs_dir).report())


def top_risk_rows(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """The ten highest-risk port-hours."""
    return reporting.top_risk_rows(pipeline_for(spark, inputs_dir).report())


def port_status_counts(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Per port, hours per tier and flagged hours."""
    return reporting.port_status_counts(pipeline_for(spark, inputs_dir).report())


def export_report_csv(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Export the report as header-first CSV ordered by port and time; returns it read back."""
    pipe = pipeline_for(spark, inputs_dir)
    path = pipe.store.path("report_csv")
    write_csv(pipe.report(), path, order_by=["port_id", "time"])
    return read_result_csv(spark, path, schemas.REPORT).orderBy("port_id", "time")


def risk_alerts(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Alert records with risk, tier and threat label, one per report row."""
    return reporting.risk_alerts(pipeline_for(spark, inputs_dir).report())


def network_induced_risks(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Distinct port, risk and delta where the network term exceeds 0.2."""
    return reporting.network_induced_risks(pipeline_for(spark, inputs_dir).report())


def report_kpis(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Report size and the riskiest port with its risk."""
    return reporting.report_kpis(pipeline_for(spark, inputs_dir).report())


def node_severity(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Peak risk and severity band of every topology node."""
    pipe = pipeline_for(spark, inputs_dir)
    return reporting.node_severity(graph.topology_nodes(pipe.inputs.sea_routes), pipe.report())


def risk_trend(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Trailing five-row mean of smoothed risk across all ports in time order."""
    return reporting.smoothed_signal(pipeline_for(spark, inputs_dir).report())


def daily_port_peak_risk(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Per port and day, the peak risk hour and the hours flagged."""
    return reporting.daily_port_peak_risk(pipeline_for(spark, inputs_dir).report())


def port_risk_trend(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Per-port trailing five-row mean of smoothed risk."""
    return reporting.port_smoothed_signal(pipeline_for(spark, inputs_dir).report())
