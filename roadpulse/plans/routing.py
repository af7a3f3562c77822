"""Road-graph and routing jobs over whole request tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import alternatives, closures, graph, routing, trips
from roadpulse.plans.common import load, stage, table_dir
from roadpulse.plans.congestion import network_congestion
from roadpulse.plans.feeds import current_events, segment_rows
from roadpulse.session import publish_version


def road_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One undirected edge per linked node pair, with great-circle length and listed speed."""
    return _edges(spark, data_dir).select("node_a", "node_b", "listings", "length_km", "speed_kph")


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(spark, data_dir, "road_graph_edges", lambda: graph.road_graph_edges(
        load(spark, data_dir, "road_links"), load(spark, data_dir, "road_nodes")))


def normalised_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-normalised adjacency with self loops."""
    return stage(spark, data_dir, "normalised_adjacency", lambda: graph.normalised_adjacency(
        _edges(spark, data_dir), load(spark, data_dir, "road_nodes")))


def road_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the road graph."""
    return graph.connected_components(load(spark, data_dir, "road_nodes"), _edges(spark, data_dir))


def request_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route requests resolved to nodes, with a status."""
    return stage(spark, data_dir, "request_resolution", lambda: routing.resolve_requests(
        load(spark, data_dir, "route_requests"), load(spark, data_dir, "road_nodes")))


def popular_route_pairs(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Most requested origin-destination pairs."""
    return routing.popular_pairs(request_resolution(spark, data_dir), k)


def nearest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The congestion snapshot nearest each routable request's time."""
    def build():
        ok = request_resolution(spark, data_dir).where(F.col("status") == "ok")
        return routing.nearest_snapshot(ok, network_congestion(spark, data_dir))
    return stage(spark, data_dir, "nearest_snapshot", build)


def edge_free_flow_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-flow speed per edge from the nearest segment-flow rows."""
    return stage(spark, data_dir, "edge_free_flow_speeds", lambda: routing.edge_free_flow_speeds(
        _edges(spark, data_dir), segment_rows(spark, data_dir)))


def node_congestion_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed congestion spread to nodes for every requested snapshot."""
    return stage(spark, data_dir, "node_congestion_scores", lambda: routing.node_scores(
        nearest_snapshot(spark, data_dir), load(spark, data_dir, "road_nodes"),
        network_congestion(spark, data_dir)))


def edge_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routing cost of every edge at every requested snapshot."""
    return stage(spark, data_dir, "edge_costs", lambda: routing.edge_costs(
        _edges(spark, data_dir), _lookup(spark, data_dir, None), nearest_snapshot(spark, data_dir)))


def _routable(spark: SparkSession, data_dir: str) -> DataFrame:
    ok = request_resolution(spark, data_dir).where(F.col("status") == "ok")
    return ok.join(nearest_snapshot(spark, data_dir).select("request_id", "snapshot_minute"), "request_id")


@dataclass(frozen=True)
class ForecastScores:
    """Congestion per snapshot and node to route by instead of the observed one.

    ``version`` tells tables of different models apart.
    """
    table: DataFrame
    version: str


def _lookup(spark: SparkSession, data_dir: str, forecast: ForecastScores | None) -> routing.ScoreLookup:
    if forecast:
        return routing.stored_scores(forecast.table)
    return routing.observed_scores(load(spark, data_dir, "road_nodes"), network_congestion(spark, data_dir))


def least_cost_paths(spark: SparkSession, data_dir: str, forecast: ForecastScores | None = None) -> DataFrame:
    """Cheapest path per routable request at its snapshot."""
    return stage(spark, data_dir, "least_cost_paths", lambda: routing.least_cost_paths(
        _routable(spark, data_dir), _edges(spark, data_dir), load(spark, data_dir, "road_nodes"),
        _lookup(spark, data_dir, forecast)), version=forecast.version if forecast else "")


def _legs(spark: SparkSession, data_dir: str, forecast: ForecastScores | None = None) -> DataFrame:
    return stage(spark, data_dir, "route_legs", lambda: routing.leg_details(
        least_cost_paths(spark, data_dir, forecast), _edges(spark, data_dir), edge_free_flow_speeds(spark, data_dir),
        _lookup(spark, data_dir, forecast)), version=forecast.version if forecast else "")


def route_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected travel time of each found path."""
    return routing.route_travel_time(_legs(spark, data_dir))


def route_suggestions(spark: SparkSession, data_dir: str, forecast: ForecastScores | None = None) -> DataFrame:
    """Answer every route request and write the answers as JSON records."""
    def build():
        legs = _legs(spark, data_dir, forecast)
        return routing.route_report(
            load(spark, data_dir, "route_requests"), request_resolution(spark, data_dir),
            nearest_snapshot(spark, data_dir), least_cost_paths(spark, data_dir, forecast), legs,
            routing.route_travel_time(legs), load(spark, data_dir, "road_nodes"), forecast.table if forecast else None)
    out = stage(spark, data_dir, "route_suggestions", build, version=forecast.version if forecast else "")
    publish_version(spark, table_dir(spark, data_dir, f"route_suggestions_json/{'ensemble' if forecast else 'observed'}"), out.write.json)
    return out


def route_alternatives(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The three cheapest loopless paths of each routable request, to choose between."""
    return alternatives.route_alternatives(
        _routable(spark, data_dir), _edges(spark, data_dir), edge_free_flow_speeds(spark, data_dir),
        load(spark, data_dir, "road_nodes"), _lookup(spark, data_dir, None), k)


def event_closure_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detours of requested trips around junctions that planned events close, and whom a closure cuts off."""
    return closures.closure_detours(
        least_cost_paths(spark, data_dir), _routable(spark, data_dir), current_events(spark, data_dir), _edges(spark, data_dir),
        edge_free_flow_speeds(spark, data_dir), load(spark, data_dir, "road_nodes"), _lookup(spark, data_dir, None))


def road_demand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested trips over each road by direction, hour of day, purpose and mode."""
    return trips.road_demand(least_cost_paths(spark, data_dir), load(spark, data_dir, "route_requests"), load(spark, data_dir, "trip_details"))


def departure_time_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each traveller should leave, within their departure window, to be on the way for the least time."""
    return trips.departure_advice(
        request_resolution(spark, data_dir).where(F.col("status") == "ok"), load(spark, data_dir, "trip_details"), network_congestion(spark, data_dir),
        _edges(spark, data_dir), edge_free_flow_speeds(spark, data_dir), load(spark, data_dir, "road_nodes"), _lookup(spark, data_dir, None))


def corridor_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed travel times along the named corridors by hour of day."""
    return trips.corridor_travel_times(load(spark, data_dir, "corridors"), segment_rows(spark, data_dir))


def travel_time_isochrones(spark: SparkSession, data_dir: str, max_minutes: float = 10.0) -> DataFrame:
    """Nodes within a free-flow travel-time budget of each requested origin."""
    origins = (request_resolution(spark, data_dir).where(F.col("status") == "ok")
               .select("origin_node").distinct())
    return routing.isochrones(origins, _edges(spark, data_dir), edge_free_flow_speeds(spark, data_dir),
                              load(spark, data_dir, "road_nodes"), max_minutes)
