"""Queries on origin-destination flows and the zone network they form."""

from pyspark.sql import DataFrame, SparkSession

from meterline.analytics import network, routes
from meterline.analytics.heatmap import RouteMatrix
from meterline.plans.sql_terms import (
    ZONE_LOOKUP_JOINS,
    HAS_KNOWN_ZONES,
    day_number,
    hour_sql,
)
from meterline.plans.staging import stage_csv
from meterline.sources.dataset import load, load_trips
from meterline.sources.tables import write_table
from meterline.sources.zone_csv import read_zone_lookup
from meterline.workspace import scratch_folder

_ROUTE_COUNTS = f"""
SELECT pickup_location_id, dropoff_location_id, count(*) AS trip_count
FROM curated_trips WHERE {HAS_KNOWN_ZONES} GROUP BY ALL
"""


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 routes by trip count, with their ranks and zone names."""
    counts = routes.count_trips_by_route(load_trips(spark, data_dir))
    return routes.top_routes(counts, load(spark, data_dir, "zone_lookup"))


TOP_ROUTES_SQL = f"""
SELECT row_number() OVER (
           ORDER BY trip_count DESC, origin.borough DESC NULLS LAST,
                    destination.borough DESC NULLS LAST, pickup_location_id, dropoff_location_id
       )::INTEGER AS route_rank,
       origin.zone AS pickup_location, destination.zone AS dropoff_location, trip_count
FROM ({_ROUTE_COUNTS}) {ZONE_LOOKUP_JOINS}
QUALIFY route_rank <= 100 ORDER BY route_rank
"""


def route_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an origin-destination heat map matrix of the top 100 routes in long format.

    Counts below 1,000 trips are set to null. The matrix is also written in wide format.
    """
    lookup = read_zone_lookup(spark, stage_csv(spark, data_dir, "zone_lookup"))
    matrix = RouteMatrix.of(
        routes.count_trips_by_route(load_trips(spark, data_dir)), lookup
    )
    write_table(matrix.wide(), f"{scratch_folder(spark, 'heatmap')}/matrix")
    return matrix.long()


ROUTE_HEATMAP_SQL = f"""
WITH named AS (
    SELECT * FROM ({TOP_ROUTES_SQL})
    WHERE pickup_location IS NOT NULL AND dropoff_location IS NOT NULL
),
grid AS (
    SELECT pickup_location,
           unnest((SELECT list(DISTINCT dropoff_location) FROM named)) AS dropoff_location
    FROM (SELECT DISTINCT pickup_location FROM named)
)
SELECT pickup_location, dropoff_location, count(route_rank) AS route_count,
       IF(avg(trip_count) >= 1000, avg(trip_count), NULL) AS trip_count
FROM grid LEFT JOIN named USING (pickup_location, dropoff_location)
GROUP BY ALL
"""


def top_destinations_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup zone's top three destinations and their shares of its trips."""
    counts = routes.count_trips_by_route(load_trips(spark, data_dir))
    return routes.get_top_destinations(counts, load(spark, data_dir, "zone_lookup"))


TOP_DESTINATIONS_BY_ZONE_SQL = f"""
SELECT pickup_location_id,
       row_number() OVER (
           PARTITION BY pickup_location_id ORDER BY trip_count DESC, dropoff_location_id
       )::INTEGER AS destination_rank,
       dropoff_location_id, zone AS dropoff_zone, trip_count,
       100 * trip_count / sum(trip_count) OVER (PARTITION BY pickup_location_id) AS share_pct
FROM ({_ROUTE_COUNTS}) LEFT JOIN zone_lookup ON locationid = dropoff_location_id
QUALIFY destination_rank <= 3
"""


def borough_flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue by pickup and dropoff borough, with subtotals and a grand total."""
    lookup = load(spark, data_dir, "zone_lookup")
    return routes.borough_flow_totals(load_trips(spark, data_dir), lookup)


BOROUGH_FLOW_TOTALS_SQL = f"""
SELECT level,
       IF(level IN ('pair', 'pickup'), origin.borough, NULL) AS pickup_borough,
       IF(level IN ('pair', 'dropoff'), destination.borough, NULL) AS dropoff_borough,
       count(*) AS trip_count,
       sum(total_amount) FILTER (isfinite(total_amount)) AS total_sum
FROM (SELECT *, unnest(['pair', 'pickup', 'dropoff', 'all']) AS level FROM curated_trips)
{ZONE_LOOKUP_JOINS}
GROUP BY ALL
"""


def zone_net_flow_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net inflow (dropoffs minus pickups) by zone and hour of the week.

    Dispatchers can use this to move empty cabs from zones with a surplus to zones with a deficit.
    """
    return routes.compute_net_flow_by_hour(load_trips(spark, data_dir))


ZONE_NET_FLOW_BY_HOUR_SQL = f"""
SELECT location_id, {day_number("moment")} AS day_number, {hour_sql("moment")} AS hour,
       count(*) FILTER (inflow < 0) AS pickups, count(*) FILTER (inflow > 0) AS dropoffs,
       sum(inflow)::BIGINT AS net_inflow
FROM (
    SELECT pickup_location_id, pickup_datetime, -1 FROM curated_trips
    UNION ALL
    SELECT dropoff_location_id, dropoff_datetime, 1 FROM curated_trips
) ends(location_id, moment, inflow)
WHERE location_id < 264 AND moment IS NOT NULL
GROUP BY ALL
"""


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank in the trip network.

    Unlike a dropoff count, PageRank gives more weight to trips from highly ranked zones.
    """
    return network.compute_zone_pagerank(load_trips(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest travel times between zones, allowing multi-hop paths.

    Most zone pairs have few or no direct trips and would otherwise have no estimate.
    """
    return network.compute_shortest_travel_times(load_trips(spark, data_dir))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect zone communities in the trip network by maximising modularity.

    Communities can be used as service districts, since a fleet assigned to one rarely leaves it.
    """
    return network.detect_zone_communities(
        load_trips(spark, data_dir), load(spark, data_dir, "zone_lookup")
    )
