"""Routing operators against brute force on small made-up graphs and the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import heapq
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadpulse.operators import graph, routing
from roadpulse.plans import routing as routing_jobs
from tests.conftest import data_dir

T0 = dt.datetime(2026, 2, 2, 0, 0)


def grid(spark, n=4, seed=1, drop=0.15):
    """A jittered n x n grid of made-up intersections with some streets missing."""
    rng = random.Random(seed)
    nodes, links = [], []
    for i in range(n):
        for j in range(n):
            nid = i * n + j + 1
            nodes.append((nid, f"Street {i} & Cross {j}", 47.0 + i * 0.004 + rng.uniform(-3e-4, 3e-4),
                          8.0 + j * 0.005 + rng.uniform(-3e-4, 3e-4), rng.choice([0.8, 0.9, 1.0, 1.1, 1.2]), "D"))
            if j + 1 < n and rng.random() > drop:
                links.append((len(links) + 1, nid, nid + 1, 400.0, 30.0, 1, "residential"))
            if i + 1 < n and rng.random() > drop:
                links.append((len(links) + 1, nid, nid + n, 400.0, None, 1, "residential"))
    nodes_df = spark.createDataFrame(nodes, "node_id long, place_name string, latitude double, longitude double, "
                                            "node_factor double, district string")
    links_df = spark.createDataFrame(links, "link_id long, src_node long, dst_node long, length_m double, "
                                            "speed_kph double, lanes int, highway string")
    return nodes_df, links_df


def brute_dijkstra(adj, origin, dest):
    heap = [(0, 0, (origin,))]
    seen = set()
    while heap:
        c, h, path = heapq.heappop(heap)
        u = path[-1]
        if u in seen:
            continue
        seen.add(u)
        if u == dest:
            return c, h, list(path)
        for v, w in adj.get(u, []):
            if v not in seen:
                heapq.heappush(heap, (c + w, h + 1, path + (v,)))
    return None


def test_adjacency_rows_sum_to_one(spark):
    nodes = spark.createDataFrame([(i, f"n{i}", 47.0, 8.0 + i * 0.01, 1.0, "D") for i in range(6)],
                                  "node_id long, place_name string, latitude double, longitude double, node_factor double, district string")
    links = spark.createDataFrame([(i, i, i + 1, None, None, None, None) for i in range(4)] + [(9, 1, 0, None, None, None, None)],
                                  "link_id long, src_node long, dst_node long, length_m double, speed_kph double, lanes int, highway string")
    adj = graph.normalised_adjacency(graph.road_graph_edges(links, nodes), nodes)
    w = {(r["src"], r["dst"]): r["weight"] for r in adj.collect()}
    assert math.isclose(w[(0, 0)], 0.5) and math.isclose(w[(1, 2)], 1 / 3) and w[(5, 5)] == 1.0
    sums = {}
    for (s, _), v in w.items():
        sums[s] = sums.get(s, 0) + v
    assert all(math.isclose(v, 1.0) for v in sums.values())


def test_components_match_union_find(spark):
    nodes, links = grid(spark, n=5, seed=3, drop=0.5)
    edges = graph.road_graph_edges(links, nodes)
    got = {r["node_id"]: (r["component_id"], r["component_size"])
           for r in graph.connected_components(nodes, edges).collect()}
    parent = {r["node_id"]: r["node_id"] for r in nodes.collect()}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for r in edges.collect():
        a, b = find(r["node_a"]), find(r["node_b"])
        parent[max(a, b)] = min(a, b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    assert got == want


@pytest.mark.parametrize("cell_nodes", [9, 1000])
def test_paths_equal_brute_force(spark, cell_nodes):
    nodes, links = grid(spark, n=5, seed=7)
    edges = graph.road_graph_edges(links, nodes).cache()
    snaps = [T0, T0 + dt.timedelta(minutes=1)]
    fused = spark.createDataFrame([(snaps[0], 0.35, 0), (snaps[1], 0.9, 3)],
                                  "minute timestamp, congestion_index double, incident_count long")
    snapshots = spark.createDataFrame([(1, s) for s in snaps], "request_id long, snapshot_minute timestamp")
    scores = routing.node_scores(snapshots, nodes, fused).cache()
    costs = routing.edge_costs(edges, scores)
    searches = [(s, o, d) for s in snaps for o, d in ((1, 25), (3, 21), (7, 7 + 12), (25, 2), (4, 4), (1, 99))]
    routable = spark.createDataFrame([(i, s, o, d) for i, (s, o, d) in enumerate(searches)],
                                     "request_id long, snapshot_minute timestamp, origin_node long, destination_node long")
    adj = {}
    for r in costs.collect():
        w = int(math.floor(r["cost"] * 1e12 + 0.5))
        adj.setdefault(r["snapshot_minute"], {}).setdefault(r["node_a"], []).append((r["node_b"], w))
        adj[r["snapshot_minute"]].setdefault(r["node_b"], []).append((r["node_a"], w))
    lookup = routing.observed_scores(nodes, fused) if cell_nodes < 25 else routing.stored_scores(scores)
    found = {r["request_id"]: r for r in routing.least_cost_paths(routable, edges, nodes, lookup, cell_nodes).collect()}
    assert len(found) == len(searches)
    for i, (s, o, d) in enumerate(searches):
        want, got = brute_dijkstra(adj[s], o, d), found[i]
        if want is None:
            assert got["status"] == "no_path" and got["path_ids"] == [] and got["cost"] is None
            continue
        assert got["status"] == "ok" and got["path_ids"] == want[2] and got["hops"] == want[1]
        assert math.isclose(got["cost"], want[0] / 1e12, abs_tol=1e-9)


def all_ways(adj, o, d):
    """Every loopless way as (units, hops, path)."""
    out, stack = [], [(0, [o])]
    while stack:
        units, path = stack.pop()
        if path[-1] == d:
            out.append((units, len(path) - 1, path))
            continue
        stack += [(units + w, [*path, n]) for n, w in adj.get(path[-1], []) if n not in path]
    return sorted(out)


@pytest.mark.parametrize("cell_nodes", [9, 1000])
def test_isochrones_equal_brute_force(spark, cell_nodes):
    nodes, links = grid(spark, n=5, seed=9)
    edges = graph.road_graph_edges(links, nodes).cache()
    speeds = edges.select("node_a", "node_b", F.lit(20.0).alias("free_flow_kmh"))
    adj = {}
    for r in edges.collect():
        for a, b in ((r["node_a"], r["node_b"]), (r["node_b"], r["node_a"])):
            adj.setdefault(a, []).append((b, r["length_km"] / 20 * 60))
    want = {}
    for o in (1, 13):
        for n in range(1, 26):
            found = brute_dijkstra(adj, o, n)
            if found and found[0] <= 4:
                want[o, n] = found[0]
    origins = spark.createDataFrame([(1,), (13,), (99,)], "origin_node long")
    got = {(r["origin_node"], r["node_id"]): r["minutes"]
           for r in routing.isochrones(origins, edges, speeds, nodes, 4.0, cell_nodes).collect()}
    assert got == pytest.approx(want) and 5 < len(want) < 50


def test_nearest_snapshot_matches_brute_force(spark):
    rng = random.Random(5)
    minutes = sorted({T0 + dt.timedelta(minutes=rng.randrange(0, 600)) for _ in range(40)})
    snaps = spark.createDataFrame([(m,) for m in minutes], "minute timestamp")
    req_times = [T0 + dt.timedelta(seconds=rng.randrange(-3600, 40000)) for _ in range(60)]
    req_times += [minutes[3] + (minutes[4] - minutes[3]) / 2, None]
    reqs = spark.createDataFrame(list(enumerate(req_times)), "request_id long, requested_time timestamp")
    got = {r["request_id"]: r["snapshot_minute"] for r in routing.nearest_snapshot(reqs, snaps, 600).collect()}
    for i, t in enumerate(req_times):
        if t is None:
            assert got[i] == minutes[-1]
            continue
        want = min(minutes, key=lambda m: (abs((m - t).total_seconds()), m))
        assert got[i] == want


def test_knn_free_flow_matches_brute_force(spark):
    folder = data_dir("sf0.01")
    edges = routing_jobs._edges(spark, folder)
    flow = routing_jobs.segment_rows(spark, folder)
    got = {(r["node_a"], r["node_b"]): r for r in routing.edge_free_flow_speeds(edges, flow, cell_deg=0.001).collect()}
    rows = [(r["response_id"], r["position"], r["free_flow_speed_kmh"], (r["start_lat"] + r["end_lat"]) / 2,
             (r["start_lon"] + r["end_lon"]) / 2) for r in flow.collect() if r["start_lat"] is not None]

    def hav(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        h = math.sin(math.radians(c - a) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
        return 2 * 6371 * math.atan2(math.sqrt(h), math.sqrt(1 - h))
    for e in edges.collect():
        ml, mo = (e["lat_a"] + e["lat_b"]) / 2, (e["lon_a"] + e["lon_b"]) / 2
        near = sorted(rows, key=lambda r: (hav(ml, mo, r[3], r[4]), r[0], r[1]))[:5]
        want = sum(r[2] for r in near) / len(near)
        g = got[(e["node_a"], e["node_b"])]
        assert g["source"] == "flow" and abs(g["free_flow_kmh"] - want) <= 0.05 + 1e-9


def test_scores_worked_out_in_tasks_equal_the_table(spark):
    """Also where a score is a half of a thousandth, or only binary noise keeps it from being one."""
    nodes = spark.createDataFrame([(i, 0.5 + i / 1000) for i in range(900)], "node_id long, node_factor double").coalesce(1)
    rows = [(0.5, 0), (0.35, 1), (0.9, 5), (None, None), (1.7, 2), (-0.2, 1), (0.8455, 1)]
    fused = spark.createDataFrame([(T0 + dt.timedelta(minutes=i), *row) for i, row in enumerate(rows)],
                                  "minute timestamp, congestion_index double, incident_count long")
    snapshots = fused.select(F.col("minute").alias("snapshot_minute"))
    observed = routing.observed_scores(nodes, fused)
    factors = sorted((r["node"], r["factor"]) for r in observed.factors().collect())
    got = {}
    for r in observed.states().collect():
        scores, penalties = observed.at_nodes(np.array([factor for _, factor in factors]), r["congestion"], r["incidents"])
        got |= {(r["snapshot_minute"], node): (s, p) for (node, _), s, p in zip(factors, scores.tolist(), penalties.tolist())}
    table = routing.node_scores(snapshots, nodes, fused)
    assert got == {(r["snapshot_minute"], r["node_id"]): (r["score"], r["penalty"]) for r in table.collect()}


def test_score_tables_are_shared_out_over_tasks(spark):
    """Nodes come in one small file, but their product with the snapshots isn't left to one task."""
    nodes = spark.range(100).select(F.col("id").alias("node_id"), F.lit(1.0).alias("node_factor")).coalesce(1)
    fused = spark.createDataFrame([(T0, 0.4, 1)], "minute timestamp, congestion_index double, incident_count long")
    table = routing.node_scores(fused.select(F.col("minute").alias("snapshot_minute")), nodes, fused)
    assert table.select(F.spark_partition_id()).distinct().count() > 1


def test_observed_edge_costs_equal_those_from_a_score_table(spark):
    nodes, links = grid(spark, n=5, seed=7)
    edges = graph.road_graph_edges(links, nodes)
    fused = spark.createDataFrame([(T0, 0.35, 0), (T0 + dt.timedelta(minutes=1), 0.9, 3)],
                                  "minute timestamp, congestion_index double, incident_count long")
    snapshots = fused.select(F.col("minute").alias("snapshot_minute"))
    cost = lambda table: {(r["snapshot_minute"], r["node_a"], r["node_b"]): r["cost"] for r in table.collect()}
    observed = cost(routing.edge_costs(edges, routing.observed_scores(nodes, fused), snapshots))
    assert len(observed) == 2 * edges.count() and observed == cost(routing.edge_costs(edges, routing.node_scores(snapshots, nodes, fused)))


def test_legs_are_priced_without_gathering_their_ends(spark):
    """Observed scores follow from the node and the minute, so no table of the nodes that legs come by is looked up."""
    class InPlace(routing.ObservedScores):
        def __call__(self, pairs):
            raise AssertionError("looked up")

    nodes, links = grid(spark, n=4, seed=7)
    edges = graph.road_graph_edges(links, nodes)
    fused = spark.createDataFrame([(T0, 0.35, 0), (T0 + dt.timedelta(minutes=1), 0.9, 3)],
                                  "minute timestamp, congestion_index double, incident_count long")
    snapshots = fused.select(F.col("minute").alias("snapshot_minute"))
    legs = snapshots.crossJoin(edges.select("node_a", "node_b"))
    cost = lambda table: {(r["snapshot_minute"], r["node_a"], r["node_b"]): r["cost"] for r in table.collect()}
    priced = cost(routing.leg_costs(legs, edges, InPlace(nodes, fused)))
    table = routing.node_scores(snapshots, nodes, fused)
    assert priced == cost(routing.edge_costs(edges, table)) == cost(routing.leg_costs(legs, edges, routing.stored_scores(table)))
