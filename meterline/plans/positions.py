"""Queries on the GPS coordinates in older feed rows."""

from pyspark.sql import DataFrame, SparkSession

from meterline.plans.sql_terms import (
    OUTLINE_PARTS_CTES,
    HAS_VALID_PICKUP_POSITION,
    parse_number_sql,
)
from meterline.schema import ROUTE_COLUMNS
from meterline.sources.dataset import load
from meterline.spatial import grid, positions

# Point-in-polygon CTEs: ``covering`` maps each feed position to the lowest zone id covering it.
_COVERING = f"""{OUTLINE_PARTS_CTES},
positions AS (
    SELECT startlon AS lon, startlat AS lat FROM raw_trips
    UNION SELECT endlon, endlat FROM raw_trips
),
ring_tests AS (
    SELECT lon, lat, locationid, objectid, polygon_no, ring_no,
           bool_or((next_x - x) * (lat - y) = (next_y - y) * (lon - x)
                   AND lon BETWEEN least(x, next_x) AND greatest(x, next_x)) AS on_border,
           count(*) FILTER ((y > lat) <> (next_y > lat)
                            AND lon < x + (lat - y) / (next_y - y) * (next_x - x)) % 2 = 1 AS inside
    FROM positions JOIN edges ON lat BETWEEN least(y, next_y) AND greatest(y, next_y)
    WHERE isfinite(lon)
    GROUP BY ALL
),
covering AS (
    SELECT lon, lat, min(locationid) AS zone_id
    FROM (
        SELECT lon, lat, locationid FROM ring_tests
        GROUP BY lon, lat, locationid, objectid, polygon_no
        HAVING bool_or(ring_no = 1 AND (inside OR on_border))
           AND NOT bool_or(ring_no > 1 AND inside AND NOT on_border)
    )
    GROUP BY ALL
)"""


def locate_trip_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all feed rows, filling missing pickup and dropoff zone ids from coordinates.

    Rows before mid-2016 have only coordinates and would otherwise be excluded from zone analyses.
    """
    zone_index = positions.build_zone_index(load(spark, data_dir, "zone_shapes"))
    trips = positions.with_resolved_zone_ids(
        load(spark, data_dir, "raw_trips"), zone_index
    )
    return trips.select(
        "tpeppickupdatetime", "startlon", "startlat", "endlon", "endlat", *ROUTE_COLUMNS
    )


LOCATE_TRIP_ZONES_SQL = f"""
WITH {_COVERING}
SELECT tpeppickupdatetime, startlon, startlat, endlon, endlat,
       coalesce({parse_number_sql("pulocationid")}, origin.zone_id) AS pickup_location_id,
       coalesce({parse_number_sql("dolocationid")}, destination.zone_id) AS dropoff_location_id
FROM raw_trips
LEFT JOIN covering origin ON origin.lon = startlon AND origin.lat = startlat
LEFT JOIN covering destination ON destination.lon = endlon AND destination.lat = endlat
"""


def zone_pickups_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's share of pickups per year, including rows with only coordinates."""
    zone_index = positions.build_zone_index(load(spark, data_dir, "zone_shapes"))
    return positions.zone_pickups_by_year(
        load(spark, data_dir, "raw_trips"), zone_index
    )


ZONE_PICKUPS_BY_YEAR_SQL = f"""
SELECT year(tpeppickupdatetime)::INTEGER AS year, pickup_location_id, count(*) AS pickups,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY year) AS share_pct
FROM ({LOCATE_TRIP_ZONES_SQL})
WHERE tpeppickupdatetime IS NOT NULL GROUP BY year, pickup_location_id
"""


def snap_stray_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap pickup positions outside all zones to the nearest zone within 0.01 degrees.

    GPS error can place a pickup in the river; the nearest zone is its most likely true location.
    """
    zone_index = positions.build_zone_index(load(spark, data_dir, "zone_shapes"))
    return positions.snap_unmatched_pickups(
        load(spark, data_dir, "raw_trips"), zone_index
    )


SNAP_STRAY_PICKUPS_SQL = f"""
WITH {_COVERING},
strays AS (
    SELECT startlon, startlat, count(*) AS pickups
    FROM raw_trips LEFT JOIN covering ON lon = startlon AND lat = startlat
    WHERE {HAS_VALID_PICKUP_POSITION} AND zone_id IS NULL
    GROUP BY ALL
),
distances AS (
    SELECT startlon, startlat, locationid, next_x - x AS dx, next_y - y AS dy,
           least(1, greatest(0,
               ((startlon - x) * dx + (startlat - y) * dy) / nullif(dx * dx + dy * dy, 0))) AS t,
           sqrt((x + t * dx - startlon) ** 2 + (y + t * dy - startlat) ** 2) AS distance
    FROM strays JOIN edges
        ON startlat BETWEEN least(y, next_y) - 0.011 AND greatest(y, next_y) + 0.011
    WHERE locationid IS NOT NULL
),
nearest AS (
    SELECT startlon, startlat, min(locationid) AS locationid, min(distance) AS distance_degrees
    FROM (
        SELECT * FROM distances WHERE distance < 0.011
        QUALIFY distance <= min(distance) OVER (PARTITION BY startlon, startlat) + 1e-12
    )
    GROUP BY ALL HAVING min(distance) <= 0.01
)
SELECT * FROM strays LEFT JOIN nearest USING (startlon, startlat)
"""


def pickup_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pickup count and average total per grid cell at 32, 128 and 512 cells per degree."""
    return grid.count_pickups_by_cell(load(spark, data_dir, "raw_trips"))


PICKUP_GRID_COUNTS_SQL = f"""
SELECT cells_per_degree,
       floor(startlon * cells_per_degree)::INTEGER AS cell_x,
       floor(startlat * cells_per_degree)::INTEGER AS cell_y,
       count(*) AS pickups,
       avg(totalamount) FILTER (isfinite(totalamount) AND totalamount >= 0) AS avg_total
FROM (SELECT *, unnest([32, 128, 512]) AS cells_per_degree FROM raw_trips)
WHERE {HAS_VALID_PICKUP_POSITION}
GROUP BY ALL
"""


def pickup_hotspot_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous groups of grid cells with at least twice the average pickup count.

    Hotspots often cross zone boundaries, so aggregating by zone would split them.
    """
    return grid.find_hotspot_areas(load(spark, data_dir, "raw_trips"))
