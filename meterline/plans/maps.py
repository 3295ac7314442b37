"""Queries that aggregate trips by zone for map layers."""

from pyspark.sql import DataFrame, SparkSession

from meterline.plans.sql_terms import OUTLINE_PARTS_CTES
from meterline.plans.staging import stage_csv
from meterline.sources.dataset import load, load_trips
from meterline.sources.tables import read_table, write_table
from meterline.sources.zone_csv import read_zone_shapes
from meterline.spatial import maps, neighbourhoods
from meterline.workspace import scratch_folder


def _count_trips_by_zone(spark: SparkSession, data_dir: str, end: str) -> DataFrame:
    counts = maps.count_trips_by_zone(load_trips(spark, data_dir), end)
    return maps.join_counts_to_shapes(counts, load(spark, data_dir, "zone_shapes"), end)


def _trips_by_zone_sql(zone_id_col: str) -> str:
    return f"""
    SELECT objectid, zone, {zone_id_col}, the_geom AS geometry, trip_count
    FROM (SELECT {zone_id_col}, count(*) AS trip_count FROM curated_trips GROUP BY ALL)
    JOIN zone_shapes ON locationid = {zone_id_col}
    ORDER BY {zone_id_col}
    """


def pickups_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per zone, including the zone name and WKT geometry."""
    return _count_trips_by_zone(spark, data_dir, "pickup")


PICKUPS_BY_ZONE_SQL = _trips_by_zone_sql("pickup_location_id")


def dropoffs_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropoffs per zone, including the zone name and WKT geometry."""
    return _count_trips_by_zone(spark, data_dir, "dropoff")


DROPOFFS_BY_ZONE_SQL = _trips_by_zone_sql("dropoff_location_id")


def _publish_zone_map(spark: SparkSession, data_dir: str, end: str) -> DataFrame:
    shapes = read_zone_shapes(spark, stage_csv(spark, data_dir, "zone_shapes"))
    layer = maps.build_zone_layer(
        maps.count_trips_by_zone(load_trips(spark, data_dir), end), shapes, end
    )
    path = f"{scratch_folder(spark, 'map')}/{end}s"
    write_table(layer, path)
    stored_layer = read_table(spark, path, layer.schema)
    return stored_layer.drop("outline").orderBy(f"{end}_location_id", "objectid")


def _zone_map_sql(zone_id_col: str) -> str:
    return f"""
    WITH layer AS ({_trips_by_zone_sql(zone_id_col)}),
    positions AS (
        SELECT list(trip_count ORDER BY trip_count) AS sorted,
               unnest([1, 2, 3, 4, 5]) * (count(*) - 1) AS fifths
        FROM layer
    ),
    edges AS (
        SELECT DISTINCT (5 - fifths % 5) * sorted[fifths // 5 + 1]
                        + fifths % 5 * sorted[(fifths + 4) // 5 + 1] AS fivefold
        FROM positions
    )
    SELECT *,
           (SELECT count(*) FROM edges WHERE fivefold < 5 * trip_count)::INTEGER AS class_index,
           (SELECT min(fivefold) / 5 FROM edges WHERE fivefold >= 5 * trip_count) AS class_upper
    FROM layer ORDER BY {zone_id_col}
    """


def pickup_zone_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a choropleth layer of pickup counts, binned into quintiles.

    The stored layer also includes the parsed geometries.
    """
    return _publish_zone_map(spark, data_dir, "pickup")


PICKUP_ZONE_MAP_SQL = _zone_map_sql("pickup_location_id")


def dropoff_zone_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a choropleth layer of dropoff counts, binned into quintiles.

    The stored layer also includes the parsed geometries.
    """
    return _publish_zone_map(spark, data_dir, "dropoff")


DROPOFF_ZONE_MAP_SQL = _zone_map_sql("dropoff_location_id")


def pickups_by_zone_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count January 2018 pickups by zone and day, with GeoJSON for an animated map."""
    return maps.build_daily_zone_layer(
        load_trips(spark, data_dir), load(spark, data_dir, "zone_shapes")
    )


_ZONE_PICKUPS = (
    "(SELECT count(*) FROM curated_trips WHERE pickup_location_id = locationid)"
)


def zone_pickup_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's area and pickups per square kilometre.

    Raw counts make large zones look busier than they are.
    """
    shapes = load(spark, data_dir, "zone_shapes")
    return neighbourhoods.compute_pickup_density(load_trips(spark, data_dir), shapes)


ZONE_PICKUP_DENSITY_SQL = f"""
WITH {OUTLINE_PARTS_CTES},
rings AS (
    SELECT objectid, locationid, min(y) AS south, max(y) AS north,
           IF(ring_no = 1, 1, -1) * abs(sum((next_x - x) * (next_y + y))) / 2 AS area
    FROM edges WHERE locationid IS NOT NULL GROUP BY objectid, locationid, polygon_no, ring_no
),
outlines AS (
    SELECT locationid,
           sum(area) * 111.32 * 111.32 * cos(radians((min(south) + max(north)) / 2)) AS km2
    FROM rings GROUP BY objectid, locationid
)
SELECT *, pickups / nullif(area_km2, 0) AS pickups_per_km2
FROM (
    SELECT locationid, sum(km2) AS area_km2, {_ZONE_PICKUPS} AS pickups
    FROM outlines GROUP BY locationid
)
"""

_NEIGHBOURS = """
SELECT a.locationid, b.locationid AS neighbour_id, count(DISTINCT (x, y)) AS shared_points
FROM points a JOIN points b USING (x, y) WHERE a.locationid <> b.locationid GROUP BY ALL
"""


def neighbour_zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips in each direction between zones that share an edge or a vertex.

    These short trips could be replaced by walking or cycling.
    """
    shapes = load(spark, data_dir, "zone_shapes")
    return neighbourhoods.compute_neighbour_flows(load_trips(spark, data_dir), shapes)


NEIGHBOUR_ZONE_FLOWS_SQL = f"""
WITH {OUTLINE_PARTS_CTES}
SELECT *, (SELECT count(*) FROM curated_trips
           WHERE pickup_location_id = locationid AND dropoff_location_id = neighbour_id)
          AS trip_count
FROM ({_NEIGHBOURS})
"""


def zone_demand_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spatial clusters and outliers in demand using each zone's local Moran's I.

    This distinguishes a busy district from an isolated busy zone, such as an airport.
    """
    shapes = load(spark, data_dir, "zone_shapes")
    return neighbourhoods.find_demand_hotspots(load_trips(spark, data_dir), shapes)


ZONE_DEMAND_HOTSPOTS_SQL = f"""
WITH {OUTLINE_PARTS_CTES},
zones AS (
    SELECT locationid, {_ZONE_PICKUPS} AS pickups
    FROM (SELECT DISTINCT locationid FROM points WHERE locationid IS NOT NULL)
),
terms AS (
    SELECT z.locationid, z.pickups, count(neighbour_id)::INTEGER AS neighbour_count,
           z.pickups - (SELECT avg(pickups) FROM zones) AS own,
           avg(other.pickups) - (SELECT avg(pickups) FROM zones) AS around
    FROM zones z
    LEFT JOIN ({_NEIGHBOURS}) USING (locationid)
    LEFT JOIN zones other ON other.locationid = neighbour_id
    GROUP BY z.locationid, z.pickups
)
SELECT * EXCLUDE (own, around),
       IF(local_moran IS NULL, NULL, IF(own > 0, 'H', 'L') || IF(around > 0, 'H', 'L')) AS quadrant
FROM (
    SELECT *, own * around / (SELECT nullif(var_pop(pickups), 0) FROM zones) AS local_moran
    FROM terms
)
"""
