"""Route graph and synchronous additive risk propagation, as joins and aggregates.

Vertices are ``(port_id, risk)`` rows and edges ``(src, dst, weight)`` rows.
Each step is one join of the current risks to a term table (the edges plus one
self term per vertex) and one ``groupBy(dst)``, so the current step's table is
referenced once and the plan grows linearly; for many steps the lineage is
cut with ``checkpoint()`` every few steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthwise.operators.features import FEATURE_COLUMNS

DEFAULT_GAMMA = 0.75
DEFAULT_STEPS = 3


def latest_state(features: DataFrame, key: str = "port_id", order: str = "time") -> DataFrame:
    """The whole latest row per key, even when its scores are NULL."""
    others = [c for c in features.columns if c not in (key, order)]
    latest = F.max(F.struct(order, *others)).alias("_r")
    return features.groupBy(key).agg(latest).select(key, *[F.col(f"_r.{c}").alias(c) for c in [order, *others]])


def normalized_load(state: DataFrame, count: str = "vessel_count", out: str = "normalized_load") -> DataFrame:
    """``count`` over its maximum among the rows (the busiest is 1)."""
    mx = state.agg(F.max(count).alias("_mx"))
    return state.crossJoin(F.broadcast(mx)).withColumn(out, F.col(count) / F.col("_mx")).drop("_mx")


def latest_port_state(features: DataFrame) -> DataFrame:
    """Each observed port's latest feature row with its load relative to the busiest latest row."""
    return normalized_load(latest_state(features.select(*FEATURE_COLUMNS)))


def topology_nodes(routes: DataFrame) -> DataFrame:
    """Distinct non-NULL endpoints of the route list."""
    ends = routes.select(F.col("src_port").alias("port_id")).union(routes.select(F.col("dst_port").alias("port_id")))
    return ends.where(F.col("port_id").isNotNull()).distinct()


route_nodes = topology_nodes


def active_routes(routes: DataFrame, ports: DataFrame) -> DataFrame:
    """Distinct ``(src_port, dst_port)`` whose both ends are in ``ports.port_id``.

    Repeated routes appear once; a self-loop is kept; NULL or unknown ends drop out.
    The port list has one row per port (ports come from the size-checked zone
    table), so it is broadcast.
    """
    p = F.broadcast(ports.select("port_id").distinct())
    pairs = routes.select("src_port", "dst_port").distinct()
    pairs = pairs.join(p, pairs["src_port"] == p["port_id"], "left_semi")
    return pairs.join(p, pairs["dst_port"] == p["port_id"], "left_semi")


def weight_routes(routes: DataFrame, state: DataFrame) -> DataFrame:
    """Weight every route by its source port's normalised load; add the source's seed risk.

    ``state`` has one row per port, so it is broadcast.
    """
    s = F.broadcast(state.select("port_id", "normalized_load", "anomaly_score"))
    return routes.join(s, routes["src_port"] == s["port_id"], "inner").select(
        "src_port",
        "dst_port",
        F.col("normalized_load").alias("weight"),
        F.col("anomaly_score").alias("src_risk"),
    )


def route_graph_edges(routes: DataFrame, features: DataFrame) -> DataFrame:
    """Active routes weighted by source load, with the source's latest anomaly as seed risk."""
    state = latest_port_state(features)
    return weight_routes(active_routes(routes, state), state)


def build_route_graph(features: DataFrame, routes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(vertices, edges)``: every observed port seeded with its latest anomaly, and weighted routes."""
    state = latest_port_state(features)
    vertices = state.select("port_id", F.col("anomaly_score").alias("risk"))
    edges = weight_routes(active_routes(routes, state), state).select(
        F.col("src_port").alias("src"), F.col("dst_port").alias("dst"), "weight"
    )
    return vertices, edges


def _step(current: DataFrame, terms: DataFrame, by: Sequence[str]) -> DataFrame:
    msgs = terms.join(current.withColumnRenamed("port_id", "src"), [*by, "src"], "inner")
    contrib = F.col("weight") * F.col("risk")
    agg = msgs.groupBy(*by, F.col("dst").alias("port_id")).agg(
        F.first(F.when(F.col("self"), F.col("risk")), ignorenulls=True).alias("_own"),
        F.max(F.col("self") & F.col("risk").isNull()).alias("_own_null"),
        F.sum(F.when(~F.col("self"), contrib)).alias("_in"),
        F.max(~F.col("self") & F.col("risk").isNull()).alias("_in_null"),
        F.first("_g").alias("_g"),
    )
    nxt = F.when(
        ~F.col("_own_null") & ~F.coalesce(F.col("_in_null"), F.lit(False)),
        F.col("_own") + F.col("_g") * F.coalesce(F.col("_in"), F.lit(0.0)),
    )
    return agg.select(*by, "port_id", nxt.alias("risk"))


def propagation_history(
    vertices: DataFrame,
    edges: DataFrame,
    gamma: float | str = DEFAULT_GAMMA,
    steps: int = DEFAULT_STEPS,
    by: Sequence[str] = (),
    checkpoint_every: int = 4,
) -> list[DataFrame]:
    """Risk after each step 0..steps: ``r'(v) = r(v) + gamma * sum w(u->v) r(u)``.

    Every term comes from the previous step; a self-loop counts; nothing is
    normalised. ``r'(v)`` is NULL when ``r(v)`` or any incoming ``r(u)`` is NULL;
    a vertex without incoming edges keeps its value. ``by`` names extra key
    columns shared by vertices and edges, so several independent graphs (for
    example one per gamma, with ``gamma`` naming a column) propagate in one job.
    """
    by = list(by)
    g = F.col(gamma) if isinstance(gamma, str) else F.lit(float(gamma))
    v = vertices.select(*by, "port_id", F.col("risk").cast("double").alias("risk"))
    gammas = vertices.select(*by, "port_id", g.cast("double").alias("_g"))
    self_terms = gammas.select(
        *by, F.col("port_id").alias("src"), F.col("port_id").alias("dst"), F.lit(1.0).alias("weight"),
        F.lit(True).alias("self"), "_g",
    )
    edge_terms = edges.join(
        gammas.select(*by, F.col("port_id").alias("dst"), "_g"), [*by, "dst"], "inner"
    ).select(*by, "src", "dst", F.col("weight").cast("double").alias("weight"), F.lit(False).alias("self"), "_g")
    terms = self_terms.unionByName(edge_terms)
    history = [v]
    current = v
    for i in range(1, steps + 1):
        current = _step(current, terms, by)
        if checkpoint_every and i % checkpoint_every == 0 and i < steps:
            current = current.checkpoint()
        history.append(current)
    return history


def propagate_risk(
    vertices: DataFrame,
    edges: DataFrame,
    gamma: float | str = DEFAULT_GAMMA,
    steps: int = DEFAULT_STEPS,
    by: Sequence[str] = (),
) -> DataFrame:
    """``(port_id, final_risk)`` after ``steps`` synchronous steps."""
    final = propagation_history(vertices, edges, gamma, steps, by)[-1]
    return final.select(*by, "port_id", F.col("risk").alias("final_risk"))


def propagation_steps(vertices: DataFrame, edges: DataFrame, gamma: float = DEFAULT_GAMMA, steps: int = DEFAULT_STEPS) -> DataFrame:
    """``(port_id, step, risk)`` for every step 0..steps."""
    history = propagation_history(vertices, edges, gamma, steps)
    out = None
    for i, h in enumerate(history):
        part = h.select("port_id", F.lit(i).alias("step"), "risk")
        out = part if out is None else out.unionByName(part)
    return out


def graph_risk_sensitivity(
    vertices: DataFrame, edges: DataFrame, gammas: Sequence[float] = (0.0, 0.25, 0.5, 0.75, 1.0), steps: int = DEFAULT_STEPS
) -> DataFrame:
    """``(port_id, gamma, final_risk)``: the propagation run once per gamma, all in one job."""
    spark = vertices.sparkSession
    g = spark.createDataFrame([(float(x),) for x in gammas], "gamma double")
    vg = vertices.crossJoin(F.broadcast(g))
    eg = edges.crossJoin(F.broadcast(g))
    out = propagate_risk(vg, eg, gamma="gamma", steps=steps, by=["gamma"])
    return out.select("port_id", "gamma", "final_risk")


def disruption_impact(vertices: DataFrame, edges: DataFrame, gamma: float = DEFAULT_GAMMA, steps: int = DEFAULT_STEPS) -> DataFrame:
    """How much risk each ``port_id`` gets per unit of risk at each ``source_port``, and the fewest routes between them.

    All sources spread at once. Only pairs of ports that routes connect within the steps
    have a row, so the work follows the routes and not all pairs of ports.
    """
    start = F.col("port_id").alias("source_port")
    reached = vertices.select(start, "port_id", F.lit(1.0).alias("impact"), F.lit(0).alias("hops"))
    routes = edges.where("weight > 0").select(F.col("src").alias("port_id"), "dst", (F.col("weight") * float(gamma)).alias("share"))
    for _ in range(steps):
        passed_on = reached.join(routes, "port_id").select(
            "source_port", F.col("dst").alias("port_id"), (F.col("impact") * F.col("share")).alias("impact"), (F.col("hops") + 1).alias("hops")
        )
        reached = reached.unionByName(passed_on).groupBy("source_port", "port_id").agg(F.sum("impact").alias("impact"), F.min("hops").alias("hops"))
    return reached.where("impact > 0")


def route_risk_contributions(edges: DataFrame, final_risk: DataFrame, gamma: float = DEFAULT_GAMMA) -> DataFrame:
    """Per weighted route: what its source adds to its destination in the first step
    (``gamma * weight * src_risk``, NULL for a NULL seed), next to the destination's final risk."""
    f = F.broadcast(final_risk.select(F.col("port_id").alias("dst_port"), F.col("final_risk").alias("dst_final_risk")))
    return edges.join(f, "dst_port", "left").select(
        "src_port",
        "dst_port",
        "weight",
        "src_risk",
        (F.lit(float(gamma)) * F.col("weight") * F.col("src_risk")).alias("first_step_contribution"),
        "dst_final_risk",
    )
