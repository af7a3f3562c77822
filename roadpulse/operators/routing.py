"""Routing over the road graph for whole tables of trip requests.

A request table is resolved to nodes, matched to the nearest congestion
snapshot, and answered per distinct snapshot: node scores and edge costs are
built once per snapshot and shared by all of its requests, and path searches
run once per distinct (snapshot, origin, destination).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.columns import clip, color_route, haversine_km, level_route, round_even
from roadpulse.operators.graph import directed
from roadpulse.operators.path_search import CELL_NODES, least_cost_labels
from roadpulse.session import cut_lineage
from roadpulse.workers import ship_by_value

# ---------------------------------------------------------------------------
# Requests


def trimmed(name: str) -> Column:
    """Text without any white space at its ends, tabs and line ends included."""
    return F.regexp_replace(name, r"(?U)^\s+|\s+$", "")


def resolve_requests(requests: DataFrame, nodes: DataFrame) -> DataFrame:
    """Typed place names to node ids, with a status for requests that cannot be routed.

    Names are trimmed and compared by Unicode lower case; inner spacing must
    match. A name matching several nodes is ambiguous. Popular places are
    hot join keys: the name table has one row per name, so adaptive execution
    broadcasts it when small and splits skewed partitions otherwise.
    """
    names = nodes.groupBy(F.lower("place_name").alias("_name")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("node_id").alias("_node"))
    o = names.select(F.col("_name").alias("_oname"), F.col("_n").alias("_on"), F.col("_node").alias("_onode"))
    d = names.select(F.col("_name").alias("_dname"), F.col("_n").alias("_dn"), F.col("_node").alias("_dnode"))
    r = requests.select("request_id", "requested_time",
                        F.lower(trimmed("origin")).alias("_oname"), F.lower(trimmed("destination")).alias("_dname"))
    r = r.join(o, "_oname", "left").join(d, "_dname", "left")
    status = (F.when(F.col("_on").isNull(), "unknown_origin")
              .when(F.col("_dn").isNull(), "unknown_destination")
              .when((F.col("_on") > 1) | (F.col("_dn") > 1), "ambiguous")
              .when(F.col("_onode") == F.col("_dnode"), "same_endpoints")
              .otherwise("ok"))
    return r.select("request_id",
                    F.when(F.col("_on") == 1, F.col("_onode")).alias("origin_node"),
                    F.when(F.col("_dn") == 1, F.col("_dnode")).alias("destination_node"),
                    "requested_time", status.alias("status"))


def nearest_snapshot(requests: DataFrame, snapshots: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """As-of join to the nearest snapshot minute in either direction (ties to the earlier).

    Each snapshot owns the times between the midpoints to its neighbours,
    ``(mid_prev, mid_next]``. Request times are clamped to the snapshot span,
    both sides get time buckets, and the join is an equi-join on the bucket
    followed by the interval test. A request without a time takes the latest
    snapshot. ``requests`` needs ``request_id`` and ``requested_time``.
    """
    us = F.unix_micros
    snap = snapshots.select(F.col("minute").alias("snapshot_minute")).distinct()
    w = Window.orderBy("snapshot_minute")
    snap = snap.select("snapshot_minute", us("snapshot_minute").alias("_s"),
                       us(F.lag("snapshot_minute").over(w)).alias("_p"),
                       us(F.lead("snapshot_minute").over(w)).alias("_n"))
    snap = cut_lineage(snap, "snapshots")
    span = snap.agg(F.min("_s").alias("_first"), F.max("_s").alias("_last"))
    bucket = bucket_seconds * 1_000_000
    lo = F.coalesce(F.floor((F.col("_p") + F.col("_s")) / 2), F.col("_s"))
    hi = F.coalesce(F.floor((F.col("_s") + F.col("_n")) / 2), F.col("_s"))
    snap_b = snap.withColumn("_b", F.explode(F.sequence(F.floor(lo / bucket), F.floor(hi / bucket))))
    req = requests.select("request_id", "requested_time").crossJoin(F.broadcast(span))
    t = us("requested_time")
    req = req.withColumn("_t", F.when(t.isNotNull(), F.least(F.greatest(t, F.col("_first")), F.col("_last"))))
    timed = req.where(F.col("_t").isNotNull()).withColumn("_b", F.floor(F.col("_t") / bucket))
    matched = timed.join(snap_b, "_b").where(
        (F.col("_p").isNull() | (2 * F.col("_t") > F.col("_p") + F.col("_s")))
        & (F.col("_n").isNull() | (2 * F.col("_t") <= F.col("_s") + F.col("_n"))))
    matched = matched.select("request_id", "requested_time", "snapshot_minute")
    latest = snap.where(F.col("_n").isNull()).select("snapshot_minute")
    untimed = req.where(F.col("requested_time").isNull()).select("request_id", "requested_time").crossJoin(
        F.broadcast(latest))
    out = matched.unionByName(untimed)
    return out.select("request_id", "snapshot_minute",
                      ((us("snapshot_minute") - us("requested_time")) / F.lit(1e6)).alias("offset_sec"))


def popular_pairs(resolved: DataFrame, k: int = 20) -> DataFrame:
    from roadpulse.operators.reports import top_k_by
    counts = resolved.where(F.col("status") == "ok").groupBy("origin_node", "destination_node").agg(
        F.count(F.lit(1)).alias("requests"))
    top = top_k_by(counts, k, [F.col("requests").desc(), F.col("origin_node").asc(),
                               F.col("destination_node").asc()])
    return top.select("rank", "origin_node", "destination_node", "requests")


# ---------------------------------------------------------------------------
# Edge speeds


def _midpoint_cells(df: DataFrame, cell_deg: float) -> DataFrame:
    return df.withColumns({"_gx": F.floor(F.col("mid_lat") / cell_deg),
                           "_gy": F.floor(F.col("mid_lon") / cell_deg)})


def edge_free_flow_speeds(edges: DataFrame, flow_rows: DataFrame, k: int = 5,
                          cell_deg: float = 0.01, default_kmh: float = 30.0) -> DataFrame:
    """Free-flow speed per edge: mean of the k flow rows nearest its midpoint.

    Exact k-nearest search on a grid: flow rows are first reduced to their
    distinct midpoints, each keeping its first k rows by (response_id,
    position) - no midpoint ever contributes more. An edge searches its cell
    and the eight around it; it is settled when it has k candidates whose k-th
    distance is inside the searched square, else it retries with cells twice
    as wide. Edges without any flow rows fall back to the listed speed, then
    the default.
    """
    rows = flow_rows.select(
        "response_id", "position", "free_flow_speed_kmh",
        ((F.col("start_lat") + F.col("end_lat")) / 2).alias("mid_lat"),
        ((F.col("start_lon") + F.col("end_lon")) / 2).alias("mid_lon"),
    ).where(F.col("mid_lat").isNotNull() & F.col("mid_lon").isNotNull())
    w = Window.partitionBy("mid_lat", "mid_lon").orderBy("response_id", "position")
    firsts = rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    sites = firsts.groupBy("mid_lat", "mid_lon").agg(
        F.sort_array(F.collect_list(F.struct("response_id", "position", "free_flow_speed_kmh"))).alias("_rows"))
    sites = cut_lineage(sites, "flow_sites")
    any_rows = sites.limit(1).count() > 0
    e = edges.select("node_a", "node_b", "speed_kph",
                     ((F.col("lat_a") + F.col("lat_b")) / 2).alias("mid_lat"),
                     ((F.col("lon_a") + F.col("lon_b")) / 2).alias("mid_lon"))
    settled = []
    pending = e
    cell = cell_deg
    while any_rows:
        # Cells this wide put the whole globe into the searched square.
        last = cell >= 360.0
        s = _midpoint_cells(sites, cell).select(
            "_gx", "_gy", F.col("mid_lat").alias("s_lat"), F.col("mid_lon").alias("s_lon"), "_rows")
        q = _midpoint_cells(pending, cell)
        q = q.withColumn("_d", F.explode(F.array(*[F.struct(F.lit(dx).alias("x"), F.lit(dy).alias("y"))
                                                    for dx in (-1, 0, 1) for dy in (-1, 0, 1)])))
        q = q.withColumns({"_gx": F.col("_gx") + F.col("_d.x"), "_gy": F.col("_gy") + F.col("_d.y")}).drop("_d")
        cand = q.join(s, ["_gx", "_gy"]).withColumn(
            "dist", haversine_km(F.col("mid_lat"), F.col("mid_lon"), F.col("s_lat"), F.col("s_lon")))
        cand = cand.select("node_a", "node_b", "mid_lat", "dist", F.explode("_rows").alias("_row"))
        wk = Window.partitionBy("node_a", "node_b").orderBy("dist", "_row.response_id", "_row.position")
        top = cand.withColumn("_k", F.row_number().over(wk)).where(F.col("_k") <= k)
        agg = top.groupBy("node_a", "node_b", "mid_lat").agg(
            F.count(F.lit(1)).alias("_n"), F.max("dist").alias("_far"),
            F.avg("_row.free_flow_speed_kmh").alias("_mean"))
        # Largest radius fully inside the searched 3x3 cells around the midpoint.
        lat_room = F.lit(cell * 111.0)
        lon_room = F.lit(cell * 111.0) * F.cos(F.radians(F.abs(F.col("mid_lat")) + cell))
        safe = F.least(lat_room, lon_room) * 0.99
        ok = (F.col("_n") >= k) & (F.col("_far") <= safe)
        agg = cut_lineage(agg.withColumn("_ok", ok if not last else F.lit(True)), "knn")
        settled.append(agg.where("_ok").select("node_a", "node_b", "_mean"))
        pending = pending.join(agg.where("_ok").select("node_a", "node_b"), ["node_a", "node_b"], "left_anti")
        pending = cut_lineage(pending, "knn_pending")
        if last or pending.limit(1).count() == 0:
            break
        cell *= 2
    out = e.select("node_a", "node_b", "speed_kph")
    if settled:
        found = settled[0]
        for part in settled[1:]:
            found = found.unionByName(part)
        out = out.join(found, ["node_a", "node_b"], "left")
    else:
        out = out.withColumn("_mean", F.lit(None).cast("double"))
    return out.select(
        "node_a", "node_b",
        F.coalesce(round_even(F.col("_mean"), 1), F.col("speed_kph"), F.lit(default_kmh)).alias("free_flow_kmh"),
        F.when(F.col("_mean").isNotNull(), "flow").when(F.col("speed_kph").isNotNull(), "link")
        .otherwise("default").alias("source"))


# ---------------------------------------------------------------------------
# Scores and costs


def _snapshot_state(fused: DataFrame) -> DataFrame:
    return fused.select(F.col("minute").alias("snapshot_minute"), "congestion_index", "incident_count")


# Rows of a snapshots x nodes or snapshots x edges table that one task works out, about.
TASK_ROWS = 2_000_000


def node_score(factor: Column) -> Column:
    """Congestion of a node with this factor, from the row's ``congestion_index``."""
    x = F.coalesce(F.col("congestion_index"), F.lit(0.5))
    return round_even(clip(clip(x, 0.0, 1.0) * factor, 0.0, 1.0), 3)


def _score_columns(df: DataFrame) -> DataFrame:
    """score and penalty from congestion_index, incident_count and node_factor columns."""
    df = df.withColumn("score", node_score(F.col("node_factor")))
    return df.withColumn("penalty", penalty(F.col("score"), F.col("incident_count")))


def at_each_snapshot(places: DataFrame, keys: list[str], snapshots: DataFrame, fused: DataFrame) -> DataFrame:
    """Every row of ``places`` at every distinct snapshot, with the network's state then.

    Tasks share out the places, and their number grows with the rows of the result. The snapshots are broadcast: there is one a minute at most.
    """
    state = cut_lineage(snapshots.select("snapshot_minute").distinct().join(_snapshot_state(fused), "snapshot_minute", "left"), "snapshot_state")
    tasks = max(places.sparkSession.sparkContext.defaultParallelism, places.count() * state.count() // TASK_ROWS)
    return places.repartition(tasks, *keys).crossJoin(F.broadcast(state))


def node_scores(snapshots: DataFrame, nodes: DataFrame, fused: DataFrame) -> DataFrame:
    """Network congestion of each snapshot spread to every node by its factor.

    The output has one row per (snapshot, node) by definition.
    """
    grid = _score_columns(at_each_snapshot(nodes.select("node_id", "node_factor"), ["node_id"], snapshots, fused))
    return grid.select("snapshot_minute", "node_id", "score", "penalty", F.lit("observed").alias("source"))


# Looks up ``score`` and ``penalty`` for rows of ``snapshot_minute, node_id``.
ScoreLookup = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ObservedScores:
    """The values of ``node_scores``, worked out where they are needed.

    Routes need just the nodes they come by, not the whole snapshots x nodes table. Called with rows of ``snapshot_minute, node_id``, it looks these up. A task
    that has the ``factors`` of nodes at hand gets their scores and penalties by ``at_nodes``.
    """
    nodes: DataFrame
    fused: DataFrame

    def __call__(self, pairs: DataFrame) -> DataFrame:
        p = pairs.select("snapshot_minute", "node_id").distinct()
        p = p.join(self.nodes.select("node_id", "node_factor"), "node_id").join(_snapshot_state(self.fused), "snapshot_minute", "left")
        return _score_columns(p).select("snapshot_minute", "node_id", "score", "penalty")

    def factors(self) -> DataFrame:
        return self.nodes.select(F.col("node_id").alias("node"), F.col("node_factor").alias("factor"))

    def states(self) -> DataFrame:
        """The network's state at each snapshot: the mean congestion that counts, and its incidents."""
        return _snapshot_state(self.fused).select("snapshot_minute", F.coalesce("congestion_index", F.lit(0.5)).alias("congestion"),
                                                  F.coalesce("incident_count", F.lit(0)).alias("incidents"))

    @staticmethod
    def at_nodes(factors: np.ndarray, congestion: float, incidents: int) -> tuple[np.ndarray, np.ndarray]:
        thousandths = np.clip(min(max(congestion, 0.0), 1.0) * factors, 0.0, 1.0) * 1000.0
        # As in round_even, what is a half but for binary noise is rounded as the half it is.
        for i in np.flatnonzero(np.abs(thousandths % 1 - 0.5) < 1e-6):
            thousandths[i] = float(Decimal(repr(float(thousandths[i]))).quantize(Decimal("0.000001"), ROUND_HALF_UP))
        scores = np.rint(thousandths) / 1000.0
        return scores, np.where((incidents > 0) & (scores > 0.7), 0.3 * min(incidents, 2) / 2.0, 0.0)


def observed_scores(nodes: DataFrame, fused: DataFrame) -> ObservedScores:
    return ObservedScores(nodes, fused)


def stored_scores(table: DataFrame) -> ScoreLookup:
    """Scores from a table that has a row for each snapshot and node, such as blended forecasts."""
    return lambda pairs: pairs.select("snapshot_minute", "node_id").distinct().join(
        table.select("snapshot_minute", "node_id", "score", "penalty"), ["snapshot_minute", "node_id"])


def penalty(score, incidents):
    """0.3 x min(incidents, 2) / 2 on nodes scoring above 0.7 while incidents are reported."""
    return F.when((F.coalesce(incidents, F.lit(0)) > 0) & (score > 0.7),
                  0.3 * F.least(incidents, F.lit(2)) / 2.0).otherwise(F.lit(0.0))


def cost_expr(sa, sb, pa, pb, length, longest):
    """0.6 x mean end-node score + 0.3 x relative length + 0.1 x mean end-node penalty."""
    return 0.6 * (sa + sb) / 2 + 0.3 * length / longest + 0.1 * (pa + pb) / 2


def _with_end_scores(rows: DataFrame, ends: tuple[str, str], scores: ScoreLookup) -> DataFrame:
    """``rows`` with ``_s0, _p0`` and ``_s1, _p1``, score and penalty at their snapshot of the nodes in the two columns ``ends``.

    Observed scores are worked out in place from the nodes' factors and the network's state; others are looked up for these nodes only.
    """
    if isinstance(scores, ObservedScores):
        for i, end in enumerate(ends):
            rows = rows.join(scores.nodes.select(F.col("node_id").alias(end), F.col("node_factor").alias(f"_f{i}")), end)
        rows = rows.join(_snapshot_state(scores.fused), "snapshot_minute", "left").withColumns({f"_s{i}": node_score(F.col(f"_f{i}")) for i in (0, 1)})
        rows = rows.withColumns({f"_p{i}": penalty(F.col(f"_s{i}"), F.col("incident_count")) for i in (0, 1)})
        return rows.drop("_f0", "_f1", "congestion_index", "incident_count")
    found = scores(rows.select("snapshot_minute", F.explode(F.array(*ends)).alias("node_id")))
    for i, end in enumerate(ends):
        rows = rows.join(found.select("snapshot_minute", F.col("node_id").alias(end), F.col("score").alias(f"_s{i}"), F.col("penalty").alias(f"_p{i}")),
                         ["snapshot_minute", end])
    return rows


def edge_costs(edges: DataFrame, scores: DataFrame | ObservedScores, snapshots: DataFrame | None = None) -> DataFrame:
    """Cost of each edge at each snapshot from end-node scores, relative length and penalties.

    ``scores`` is a table of scores, or the observed ones at ``snapshots``. For these an edge brings the factors of both its ends along, so that
    the snapshots x edges table is worked out in place and never shuffled.
    """
    longest = edges.agg(F.max("length_km").alias("_L"))
    e = edges.select("node_a", "node_b", "length_km").crossJoin(F.broadcast(longest))
    if isinstance(scores, ObservedScores):
        for end in "ab":
            e = e.join(scores.nodes.select(F.col("node_id").alias(f"node_{end}"), F.col("node_factor").alias(f"_f{end}")), f"node_{end}")
        c = at_each_snapshot(e, ["node_a", "node_b"], snapshots, scores.fused).withColumns({f"_s{end}": node_score(F.col(f"_f{end}")) for end in "ab"})
        c = c.withColumns({f"_p{end}": penalty(F.col(f"_s{end}"), F.col("incident_count")) for end in "ab"})
    else:
        sa, sb = (scores.select("snapshot_minute", F.col("node_id").alias(f"node_{end}"), F.col("score").alias(f"_s{end}"),
                                F.col("penalty").alias(f"_p{end}")) for end in "ab")
        c = e.join(sa, "node_a").join(sb, ["snapshot_minute", "node_b"])
    cost = cost_expr(F.col("_sa"), F.col("_sb"), F.col("_pa"), F.col("_pb"), F.col("length_km"), F.col("_L"))
    return c.select("snapshot_minute", "node_a", "node_b", cost.alias("cost"))


def leg_costs(legs: DataFrame, edges: DataFrame, scores: ScoreLookup) -> DataFrame:
    """The edge cost of each (snapshot_minute, node_a, node_b) leg row, equal to its ``edge_costs`` value.

    Only the legs' own end nodes are scored, so answering a
    request table never builds the snapshots x edges table.
    """
    longest = edges.agg(F.max("length_km").alias("_L"))
    e = legs.join(edges.select("node_a", "node_b", "length_km"), ["node_a", "node_b"]).crossJoin(
        F.broadcast(longest))
    c = _with_end_scores(e, ("node_a", "node_b"), scores)
    cost = cost_expr(F.col("_s0"), F.col("_s1"), F.col("_p0"), F.col("_p1"), F.col("length_km"), F.col("_L"))
    return c.withColumn("cost", cost).drop("_s0", "_s1", "_p0", "_p1", "length_km", "_L")


# ---------------------------------------------------------------------------
# Paths

# Searches add up whole numbers, so sums don't depend on their order.
COST_UNITS = 10**12
MINUTE_UNITS = 10**12


def priced_streets(edges: DataFrame) -> tuple[DataFrame, Weigh]:
    """Streets in both directions, and the whole-number costs of many from arrays of the scores at their ends."""
    longest = edges.agg(F.max("length_km")).first()[0]

    def weigh(a: tuple, b: tuple, length: np.ndarray) -> np.ndarray:
        return np.floor(cost_expr(a[0], b[0], a[1], b[1], length, longest) * COST_UNITS + 0.5).astype(np.int64)

    return directed(edges.withColumnRenamed("length_km", "value"), "value"), weigh


def least_cost_paths(routable: DataFrame, edges: DataFrame, nodes: DataFrame, scores: ScoreLookup,
                     cell_nodes: int = CELL_NODES, avoid: DataFrame | None = None) -> DataFrame:
    """Cheapest path per request at its snapshot (``routable``: request_id,
    snapshot_minute, origin_node, destination_node).

    ``avoid`` has for some snapshots an array of nodes that no path may touch.

    Searches run once per distinct (snapshot, origin, destination) and
    requests join back to them. Legs are priced to 1e-12, so sums of long paths are
    good to 1e-9. Equal costs go to fewer hops, then
    to the smaller node ids. Path costs are summed in path order from the
    costs of the legs used.
    """
    searches = routable.select("snapshot_minute", F.col("origin_node").alias("origin"),
                               F.col("destination_node").alias("destination")).distinct()
    if avoid is not None:
        searches = searches.join(avoid, "snapshot_minute", "left").withColumn("avoid", F.coalesce("avoid", F.array().cast("array<bigint>")))
    arcs, weigh = priced_streets(edges)
    found = least_cost_labels(searches, arcs, nodes, weigh, scores, cell_nodes=cell_nodes)
    found = cut_lineage(found, "paths_found")
    legs = found.select("snapshot_minute", "origin", "destination",
                        F.posexplode(F.arrays_zip(F.slice("path", 1, F.size("path") - 1),
                                                  F.slice("path", 2, F.size("path")))).alias("_i", "_leg"))
    legs = legs.select("snapshot_minute", "origin", "destination", "_i",
                       F.least("_leg.0", "_leg.1").alias("node_a"), F.greatest("_leg.0", "_leg.1").alias("node_b"))
    legs = leg_costs(legs, edges, scores)
    exact = legs.groupBy("snapshot_minute", "origin", "destination").agg(
        F.aggregate(F.transform(F.sort_array(F.collect_list(F.struct("_i", "cost"))), lambda x: x["cost"]),
                    F.lit(0.0), lambda acc, x: acc + x).alias("exact_cost"))
    found = found.join(exact, ["snapshot_minute", "origin", "destination"], "left")
    r = routable.join(found.select("snapshot_minute", F.col("origin").alias("origin_node"),
                                   F.col("destination").alias("destination_node"), "path", "hops", "exact_cost"),
                      ["snapshot_minute", "origin_node", "destination_node"], "left")
    has = F.col("path").isNotNull()
    return r.select("request_id", "snapshot_minute",
                    F.when(has, F.col("path")).otherwise(F.array().cast("array<bigint>")).alias("path_ids"),
                    F.when(has, F.col("hops")).otherwise(F.lit(0)).cast("int").alias("hops"),
                    F.when(has, F.coalesce(F.col("exact_cost"), F.lit(0.0))).alias("cost"),
                    F.when(has, "ok").otherwise("no_path").alias("status"))


def path_legs(paths: DataFrame) -> DataFrame:
    """One row per leg (u, v) of each found path, in path order."""
    p = paths.where(F.col("status") == "ok").select(
        "request_id", "snapshot_minute",
        F.posexplode(F.arrays_zip(F.slice("path_ids", 1, F.size("path_ids") - 1),
                                  F.slice("path_ids", 2, F.size("path_ids")))).alias("leg", "_uv"))
    return p.select("request_id", "snapshot_minute", "leg", F.col("_uv.0").alias("u"), F.col("_uv.1").alias("v"))


def leg_details(paths: DataFrame, edges: DataFrame, speeds: DataFrame, scores: ScoreLookup) -> DataFrame:
    """Each path leg with length, free-flow speed, end-node scores and expected minutes."""
    legs = path_legs(paths).withColumns({"node_a": F.least("u", "v"), "node_b": F.greatest("u", "v")})
    legs = legs.join(edges.select("node_a", "node_b", "length_km"), ["node_a", "node_b"])
    legs = legs.join(speeds.select("node_a", "node_b", "free_flow_kmh"), ["node_a", "node_b"])
    legs = _with_end_scores(legs, ("u", "v"), scores).drop("_p0", "_p1")
    mean_score = (F.col("_s0") + F.col("_s1")) / 2
    minutes = F.col("length_km") / F.greatest(F.lit(5.0), F.col("free_flow_kmh") * (1 - 0.8 * mean_score)) * 60
    return legs.withColumns({"_mean_score": mean_score, "_minutes": minutes})


def route_travel_time(legs: DataFrame) -> DataFrame:
    """Expected minutes per path, from unrounded legs, rounded once at the end."""
    agg = legs.groupBy("request_id").agg(
        F.aggregate(F.transform(F.sort_array(F.collect_list(F.struct("leg", "_minutes"))), lambda x: x["_minutes"]),
                    F.lit(0.0), lambda a, x: a + x).alias("_t"))
    return agg.select("request_id", round_even(F.col("_t"), 1).alias("travel_time_mins"))


def route_report(requests: DataFrame, resolved: DataFrame, snapshots: DataFrame, paths: DataFrame,
                 legs: DataFrame, travel: DataFrame, nodes: DataFrame, blended: DataFrame | None = None) -> DataFrame:
    """The answer per request: path names and coordinates, per-leg details and totals.

    ``blended`` is the table of node scores that the paths were searched by, if these aren't the observed ones; its ``source``
    tells which nodes have a forecast. A snapshot without any forecast counts as observed.
    """
    per_leg = legs.select(
        "request_id", "leg",
        round_even(F.col("_mean_score"), 3).alias("congestion"),
        round_even(F.col("length_km"), 2).alias("distance"),
        F.col("free_flow_kmh").alias("speed"))
    per_leg = per_leg.withColumn("color", color_route(F.col("congestion")))
    leg_arrays = per_leg.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("leg", "congestion", "color", "distance", "speed"))).alias("_l"))
    leg_arrays = leg_arrays.select(
        "request_id",
        F.transform("_l", lambda x: x["congestion"]).alias("congestion_per_segment"),
        F.transform("_l", lambda x: x["color"]).alias("segment_colors"),
        F.transform("_l", lambda x: x["distance"]).alias("segment_distances_km"),
        F.transform("_l", lambda x: x["speed"]).alias("segment_speeds_kmh"))
    stops = paths.where(F.col("status") == "ok").select("request_id", F.posexplode("path_ids").alias("pos", "node_id"))
    stops = stops.join(nodes.select("node_id", "place_name", "latitude", "longitude"), "node_id")
    stop_arrays = stops.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "place_name", "latitude", "longitude"))).alias("_s"))
    stop_arrays = stop_arrays.select(
        "request_id", F.transform("_s", lambda x: x["place_name"]).alias("path"),
        F.transform("_s", lambda x: F.array(x["latitude"], x["longitude"])).alias("coordinates"))
    base = requests.select("request_id", "origin", "destination").join(
        resolved.select("request_id", F.col("status").alias("_rstatus")), "request_id")
    base = base.join(snapshots.select("request_id", "snapshot_minute"), "request_id", "left")
    base = base.join(paths.select("request_id", "path_ids", F.col("status").alias("_pstatus")), "request_id", "left")
    base = base.join(stop_arrays, "request_id", "left").join(leg_arrays, "request_id", "left")
    base = base.join(travel, "request_id", "left").withColumn("_source", F.lit("observed"))
    if blended is not None:
        forecast = blended.where("source = 'ensemble'").select("snapshot_minute", F.col("source").alias("_forecast")).distinct()
        base = base.join(forecast, "snapshot_minute", "left").withColumn("_source", F.coalesce("_forecast", "_source"))
    status = F.when(F.col("_rstatus") != "ok", F.col("_rstatus")).otherwise(F.coalesce(F.col("_pstatus"), F.lit("no_path")))
    ok = status == "ok"
    total = F.aggregate(F.col("segment_distances_km"), F.lit(0.0), lambda a, x: a + x)
    mean_cong = F.try_divide(F.aggregate(F.col("congestion_per_segment"), F.lit(0.0), lambda a, x: a + x),
                             F.size("congestion_per_segment").cast("double"))
    overall = round_even(mean_cong, 3)
    return base.select(
        "request_id", "origin", "destination", status.alias("status"),
        F.when(ok, F.col("snapshot_minute")).alias("snapshot_minute"),
        F.when(ok, F.col("_source")).alias("congestion_source"),
        F.when(ok, F.col("path")).alias("path"), F.when(ok, F.col("path_ids")).alias("path_ids"),
        F.when(ok, F.col("coordinates")).alias("coordinates"),
        F.when(ok, F.col("congestion_per_segment")).alias("congestion_per_segment"),
        F.when(ok, F.col("segment_colors")).alias("segment_colors"),
        F.when(ok, F.col("segment_distances_km")).alias("segment_distances_km"),
        F.when(ok, F.col("segment_speeds_kmh")).alias("segment_speeds_kmh"),
        F.when(ok, round_even(total, 2)).alias("total_distance_km"),
        F.when(ok, F.col("travel_time_mins")).alias("travel_time_mins"),
        F.when(ok, overall).alias("overall_congestion"),
        F.when(ok, level_route(overall)).alias("overall_label"))


def isochrones(origins: DataFrame, edges: DataFrame, speeds: DataFrame, nodes: DataFrame,
               max_minutes: float = 10.0, cell_nodes: int = CELL_NODES) -> DataFrame:
    """Nodes reachable from each origin within ``max_minutes`` at free-flow speed."""
    e = edges.select("node_a", "node_b", "length_km").join(speeds.select("node_a", "node_b", "free_flow_kmh"),
                                                           ["node_a", "node_b"])
    arcs = directed(e.withColumn("value", F.col("length_km") / F.col("free_flow_kmh") * 60.0), "value")
    found = least_cost_labels(
        origins.select(F.timestamp_seconds(F.lit(0)).alias("snapshot_minute"), F.col("origin_node").alias("origin")), arcs, nodes,
        lambda a, b, minutes: round(minutes * MINUTE_UNITS), limit=round(max_minutes * MINUTE_UNITS), cell_nodes=cell_nodes)
    return found.select(F.col("origin").alias("origin_node"), F.col("node").alias("node_id"),
                        (F.col("units") / F.lit(float(MINUTE_UNITS))).alias("minutes"))


ship_by_value(__name__)
