"""Graph analysis of the trip network, with zones as nodes and routes as edges."""

from pyspark.sql import DataFrame

from meterline.analytics.durations import get_route_durations
from meterline.analytics.routes import count_trips_by_route
from meterline.analytics.zones import trip_zone_id
from meterline.operators.communities import find_communities
from meterline.operators.graph import pagerank, shortest_paths
from meterline.operators.quantiles import exact_percentiles
from meterline.schema import ROUTE_COLUMNS


def _build_route_edges(trips: DataFrame) -> DataFrame:
    return count_trips_by_route(trips).toDF("src", "dst", "weight")


def compute_zone_pagerank(trips: DataFrame) -> DataFrame:
    """Compute each zone's PageRank on the route graph, weighted by trip count."""
    return pagerank(_build_route_edges(trips)).selectExpr(
        "node AS location_id",
        "weight_out AS trips_out",
        "weight_in AS trips_in",
        "rank AS flow_rank",
    )


def compute_shortest_travel_times(trips: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths between zones, using median route duration as edge cost."""
    medians = exact_percentiles(
        get_route_durations(trips),
        ROUTE_COLUMNS,
        "seconds",
        {"cost": 50},
        interpolate=False,
    )
    return shortest_paths(
        medians.select(*ROUTE_COLUMNS, "cost").toDF("src", "dst", "cost")
    ).selectExpr(
        "src AS origin_id",
        "dst AS destination_id",
        "cost AS best_seconds",
        "hops AS legs",
        "direct_cost AS direct_seconds",
    )


def detect_zone_communities(trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Detect zone communities with modularity at least as high as the borough baseline."""
    boroughs = zone_lookup.select(trip_zone_id(), "borough").toDF("node", "label")
    return find_communities(_build_route_edges(trips), baseline=boroughs).selectExpr(
        "node AS location_id",
        "degree AS trip_ends",
        "community AS community_id",
        "modularity",
    )
