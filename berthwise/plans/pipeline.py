"""The staged risk model: raw reports and weather responses to the hourly port risk report.

Stages run in order and each reads what the previous one stored:

1. ``clean_positions``   raw reports -> clean pings
2. ``weather_scores``    stored responses -> weather table and rejected responses
3. ``port_hour_features`` zoned dwell pings + weather -> port-hour features
4. ``port_graph_risk``   latest features + routes -> propagated network risk
5. ``port_risk_report``  features + graph risk -> the 16-column report

Storing each stage is also what keeps the model stable: the tier cuts and the
rows they are compared with come from one stored evaluation, never from two
evaluations of a floating-point aggregate.
"""

from __future__ import annotations

import datetime as dt
import threading
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berthwise import __version__, schemas
from berthwise.operators import dwell as dwell_ops
from berthwise.operators import features as feature_ops
from berthwise.operators import graph as graph_ops
from berthwise.operators import ingest, scoring, zones
from berthwise.operators import visits as visit_ops
from berthwise.operators import weather as weather_ops
from berthwise.plans.store import TableStore, default_store_root, files_fingerprint
from berthwise.sources.files import read_table

STAGES = ("clean_positions", "weather_scores", "port_hour_features", "port_graph_risk", "port_risk_report")
INPUT_TABLES = ("position_reports", "weather_responses", "port_zones", "sea_routes")


@dataclass(frozen=True)
class ModelParams:
    """The model's fixed values, as parameters."""

    speed_cut: float = 1.0
    gamma: float = 0.75
    steps: int = 3
    weights: tuple[float, float, float] = (0.5, 0.3, 0.2)
    cuts: tuple[float, float] = (0.33, 0.66)
    high_q: float = 0.9
    decay: float = 0.7
    eps: float = 1e-6


@dataclass
class Inputs:
    """The four input tables."""

    positions: DataFrame
    weather_responses: DataFrame
    port_zones: DataFrame
    sea_routes: DataFrame


#: Tables that arrive in fewer splits than this are small enough to be dealt out anew.
FEW_SPLITS = 8


def spread_scan(df: DataFrame, by: str) -> DataFrame:
    """Spread a small table over the cores, in the order of ``by``.

    A large input comes in many files and row groups and is left alone; a small
    one stored as a single row group would otherwise run every narrow step
    (time parsing, JSON parsing, zone labelling) in one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, FEW_SPLITS):
        return df.repartitionByRange(min(cores, FEW_SPLITS), by)
    return df


def load_inputs(spark: SparkSession, base_dir: str) -> Inputs:
    """Read ``position_reports``, ``weather_responses``, ``port_zones`` and ``sea_routes`` under ``base_dir``."""
    return Inputs(
        positions=spread_scan(read_table(spark, base_dir, "position_reports", schemas.POSITION_REPORTS), "received_at"),
        weather_responses=spread_scan(read_table(spark, base_dir, "weather_responses", schemas.WEATHER_RESPONSES), "fetched_at"),
        port_zones=read_table(spark, base_dir, "port_zones", schemas.PORT_ZONES),
        sea_routes=read_table(spark, base_dir, "sea_routes", schemas.SEA_ROUTES),
    )


@dataclass
class RiskPipeline:
    spark: SparkSession
    inputs: Inputs
    store: TableStore
    params: ModelParams = field(default_factory=ModelParams)
    clock: dt.datetime | None = None

    #: Names the state of the inputs; stored stages built from another state are built anew.
    inputs_id: str = ""

    def __post_init__(self) -> None:
        self.store.use_model(f"{__version__} {self.params} {self.inputs_id}")

    # ----------------------------------------------------------------- bookkeeping
    def ensure(self, stage: str) -> None:
        """Build ``stage`` (and what it needs) unless the store holds it."""
        with self.store.lock:
            if self.store.is_built(stage):
                return
            self._build_missing(stage)
            self._build(stage)

    def _build_missing(self, stage: str) -> None:
        for s in STAGES[: STAGES.index(stage)]:
            if not self.store.is_built(s):
                self._build(s)

    def _build(self, stage: str) -> None:
        with self.store.change():
            if stage in ("clean_positions", "weather_scores"):
                self.store.forget("dwell")
            if stage == "clean_positions":
                self.store.forget("visits", "feature_sums", "last_pings")
            getattr(self, f"_build_{stage}")()
            self.store.mark_built(stage)

    def build(self, stage: str) -> DataFrame:
        """Rebuild ``stage`` now (upstream stages only if missing) and return its stored table."""
        with self.store.lock:
            self._build_missing(stage)
            self._build(stage)
        return self.stage_table(stage)

    def run(self, until: str = STAGES[-1]) -> DataFrame:
        """Run the stages in order up to ``until`` (all by default), replacing every stored
        table they write; returns the last stage's stored table. Batches folded in before stay."""
        with self.store.lock:
            for s in STAGES[: STAGES.index(until) + 1]:
                self._build(s)
        return self.stage_table(until)

    def rescore(self) -> DataFrame:
        """Rebuild graph risk and the report from the stored features; returns the stored report."""
        self._build("port_graph_risk")
        self._build("port_risk_report")
        return self.store.read("report")

    def stage_table(self, stage: str) -> DataFrame:
        name = {
            "clean_positions": "clean_positions",
            "weather_scores": "weather",
            "port_hour_features": "features",
            "port_graph_risk": "graph_risk",
            "port_risk_report": "report",
        }[stage]
        if stage == "weather_scores":
            return self.weather_table().select(*weather_ops.WEATHER_COLUMNS)
        if stage == "clean_positions":
            return self.clean().select(*schemas.CLEAN_POSITIONS.names)
        return self.store.read(name)

    # ----------------------------------------------------------------- stages
    def _build_clean_positions(self) -> None:
        self.store.write("clean_positions", ingest.positions_to_store(self.inputs.positions, at=self.clock))

    def _build_weather_scores(self) -> None:
        responses = self.inputs.weather_responses
        rejects = weather_ops.weather_rejects(responses)
        if self.store.exists("weather_batches"):
            batches = self.store.read("weather_batches")
            rejects = rejects.unionByName(weather_ops.weather_rejects(batches)).dropDuplicates(["response_id"])
            responses = responses.unionByName(batches)
        self.store.write("weather_rejects", rejects)
        # An empty result leaves the previous weather table untouched.
        self.store.write("weather", weather_ops.weather_state(responses), skip_if_empty=True)

    def ensure_sums(self) -> None:
        """Build the sums per port and hour that features are made from, unless the store holds them."""
        with self.store.lock:
            self.ensure("clean_positions")
            if not self.store.is_built("feature_sums"):
                with self.store.change():
                    self.store.write("feature_sums", feature_ops.port_hour_sums(self.dwell()))
                    self.store.mark_built("feature_sums")

    def _build_port_hour_features(self) -> None:
        self.ensure_sums()
        sums = feature_ops.features_from_sums(self.store.read("feature_sums"), self.weather())
        self.store.write("features", feature_ops.dwell_anomaly(sums))

    def _build_port_graph_risk(self) -> None:
        vertices, edges = graph_ops.build_route_graph(self.store.read("features"), self.inputs.sea_routes)
        self.store.write("graph_risk", graph_ops.propagate_risk(vertices, edges, self.params.gamma, self.params.steps))

    def _build_port_risk_report(self) -> None:
        p = self.params
        scored = scoring.scored_rows(self.store.read("features"), self.store.read("graph_risk"), p.weights, p.eps)
        self.store.write("scored", scored)
        report = scoring.finish_report(self.store.read("scored"), p.cuts, p.high_q, p.decay)
        self.store.write("report", report)

    # ----------------------------------------------------------------- stored tables and views
    @property
    def zone_index(self) -> DataFrame:
        """The zone index (disjoint latitude pieces by degree cell), built and stored once."""
        index = getattr(self, "_zone_index", None)
        if index is None:
            if not self.store.is_built("zone_index"):
                with self.store.change():
                    self.store.write("zone_index", zones.zone_cells(self.inputs.port_zones))
                    self.store.mark_built("zone_index")
            index = self._zone_index = self.store.read("zone_index")
            self._zone_span = zones.zone_span(index)
        return index

    def table(self, stage: str) -> DataFrame:
        """The stored table of ``stage``, built first if needed."""
        self.ensure(stage)
        return self.stage_table(stage)

    def clean(self) -> DataFrame:
        """The stored clean pings, with their station and day, but for those of withdrawn stations."""
        self.ensure("clean_positions")
        return self.without_withdrawn(self.store.read("clean_positions", schemas.STORED_POSITIONS))

    def withdrawn_stations(self) -> list[str]:
        return [r["station"] for r in self.store.read("withdrawn").distinct().collect()] if self.store.exists("withdrawn") else []

    def without_withdrawn(self, pings: DataFrame) -> DataFrame:
        stations = self.withdrawn_stations()
        return pings.where(~F.coalesce(F.col("station").isin(stations), F.lit(False))) if stations else pings

    def weather_table(self) -> DataFrame:
        """The stored weather table with the winner's ``fetched_at`` and ``response_id``."""
        self.ensure("weather_scores")
        empty = self.spark.createDataFrame(
            [], "port_id string, time timestamp, latitude double, longitude double, weather_score double, "
            "fetched_at timestamp, response_id bigint"
        )
        return self.store.read("weather") if self.store.exists("weather") else empty

    def weather(self) -> DataFrame:
        return self.weather_table().select(*weather_ops.WEATHER_COLUMNS)

    def zoned(self, clean: DataFrame | None = None) -> DataFrame:
        """Clean pings inside a port zone: all that are stored, or those given."""
        index = self.zone_index
        return zones.zone_pings(self.clean() if clean is None else clean, index, self._zone_span)

    def last_pings(self) -> DataFrame:
        """The last in-port ping of each vessel, day and station, stored once and then added to with each batch."""
        if not self.store.is_built("last_pings"):
            with self.store.change():
                self.store.write("last_pings", self.last_pings_of(self.clean()))
                self.store.mark_built("last_pings")
        return self.without_withdrawn(self.store.read("last_pings", schemas.LAST_PINGS))

    def last_pings_of(self, clean: DataFrame) -> DataFrame:
        labelled = zones.keep_port_pings(zones.assign_port(clean, self.zone_index))
        last = F.max(F.struct("timestamp", "speed", "port_id", "time")).alias("_p")
        rows = labelled.groupBy("vessel_id", "station", "day").agg(last)
        return rows.select("vessel_id", "_p.timestamp", "_p.time", "_p.speed", "_p.port_id", "station", "day")

    def dwell(self) -> DataFrame:
        """Zoned pings with weather, stationary flag and dwell time.

        Stored once (rebuilt when the clean pings or the weather change), so the features stage and the congestion queries share one
        shuffle of the pings instead of one each.
        """
        with self.store.lock:
            self.ensure("clean_positions")
            self.ensure("weather_scores")
            if not self.store.is_built("dwell"):
                pings = dwell_ops.dwell_pings(self.zoned(), self.weather(), self.params.speed_cut)
                with self.store.change():
                    self.store.write("dwell_pings", pings)
                    self.store.mark_built("dwell")
        return self.store.read("dwell_pings")

    def visits(self) -> DataFrame:
        """Port visits of every vessel, stored once (rebuilt with the clean pings)."""
        with self.store.lock:
            self.ensure("clean_positions")
            if not self.store.is_built("visits"):
                with self.store.change():
                    self.store.write("visits", visit_ops.vessel_port_visits(self.clean(), self.zone_index))
                    self.store.mark_built("visits")
        return self.store.read("visits")

    def features(self) -> DataFrame:
        return self.table("port_hour_features")

    def graph_risk(self) -> DataFrame:
        return self.table("port_graph_risk")

    def report(self) -> DataFrame:
        return self.table("port_risk_report")

    def graph(self) -> tuple[DataFrame, DataFrame]:
        """Vertices and weighted edges of the declared route graph."""
        return graph_ops.build_route_graph(self.features(), self.inputs.sea_routes)


_PIPELINES: dict[str, RiskPipeline] = {}
_PIPELINES_LOCK = threading.Lock()


def pipeline_for(spark: SparkSession, inputs_dir: str, store_root: str | None = None) -> RiskPipeline:
    """The pipeline over the input tables in ``inputs_dir``, storing under ``store_root``
    (by default a folder per input folder under ``spark.checkpoint.dir``).

    Stages that an earlier process stored are used as long as the input files are the same.
    """
    root = store_root or default_store_root(spark, inputs_dir)
    with _PIPELINES_LOCK:
        pipe = _PIPELINES.get(root)
        if pipe is None or pipe.spark is not spark:
            files = files_fingerprint(spark, [f"{inputs_dir.rstrip('/')}/{name}.parquet" for name in INPUT_TABLES])
            pipe = RiskPipeline(spark, load_inputs(spark, inputs_dir), TableStore(spark, root), inputs_id=files)
            _PIPELINES[root] = pipe
    return pipe
