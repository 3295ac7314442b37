"""Queries that load and parse the zone files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from meterline.analytics.zones import build_zone_directory
from meterline.functions.geometry import geometry_stats
from meterline.plans.sql_terms import OUTLINE_PARTS_CTES, parse_number_sql
from meterline.plans.staging import stage_csv, stage_geojson
from meterline.sources import files, geojson
from meterline.sources.dataset import load
from meterline.sources.zone_csv import register_zone_views
from meterline.spatial.maps import with_outline

log = logging.getLogger(__name__)


def load_zone_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone names and outlines from CSV and combine them with a full outer join.

    The two dimensions are maintained separately, so the result shows zones missing from either.
    """
    zones = register_zone_views(
        spark,
        lookup_csv=stage_csv(spark, data_dir, "zone_lookup"),
        shapes_csv=stage_csv(spark, data_dir, "zone_shapes"),
    )
    return build_zone_directory(zones.lookup, zones.shapes)


LOAD_ZONE_DIMENSIONS_SQL = """
SELECT locationid, objectid, nullif(l.borough, '') AS borough, nullif(l.zone, '') AS zone,
       nullif(service_zone, '') AS service_zone, nullif(s.zone, '') AS shape_zone,
       nullif(the_geom, '') AS the_geom
FROM zone_shapes s FULL JOIN zone_lookup l USING (locationid)
"""


def parse_zone_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each WKT outline's geometry type, part counts and bounding box, or nulls if malformed.

    Zones with nulls here are excluded from all analyses that need geometry.
    """
    return with_outline(load(spark, data_dir, "zone_shapes")).select(
        "objectid",
        "locationid",
        expr("outline.type AS geometry_type"),
        "outline.srid",
        *geometry_stats("outline"),
    )


PARSE_ZONE_OUTLINES_SQL = f"""
WITH {OUTLINE_PARTS_CTES},
measures AS (
    SELECT objectid, 4326 AS srid, max(polygon_no)::INTEGER AS polygon_count,
           count(*) FILTER (point_no = 1)::INTEGER AS ring_count, count(*)::INTEGER AS point_count,
           min(x) AS min_lon, min(y) AS min_lat, max(x) AS max_lon, max(y) AS max_lat
    FROM points GROUP BY objectid
)
SELECT objectid, locationid,
       IF(srid IS NULL, NULL, regexp_extract(upper(the_geom), '[A-Z]+')) AS geometry_type,
       measures.* EXCLUDE (objectid)
FROM zone_shapes LEFT JOIN measures USING (objectid)
"""


def stage_zone_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the GeoJSON downloads in a working folder and return its file listing.

    All downloads, including failed ones, are saved byte for byte so they can be inspected.
    """
    return files.list_files(spark, stage_geojson(load(spark, data_dir, "zone_geojson")))


def load_geojson_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the features of all readable GeoJSON downloads, with part counts and bounding boxes.

    Truncated files and error pages are logged and skipped.
    """
    folder = stage_geojson(
        geojson.with_escaped_file_names(load(spark, data_dir, "zone_geojson"))
    )
    for bad_file in geojson.find_unreadable_files(spark, folder).toLocalIterator():
        log.warning(
            "Skipped %s: it is no complete GeoJSON FeatureCollection",
            bad_file.file_name,
        )
    zones = geojson.read_geojson_zones(spark, folder)
    return zones.select("*", *geometry_stats("outline")).drop("outline")


LOAD_GEOJSON_ZONES_SQL = f"""
WITH documents AS (SELECT file_name, try_cast(body AS JSON) AS document FROM zone_geojson),
features AS (
    SELECT file_name, feature_no::INTEGER AS feature_no,
           {parse_number_sql("(feature ->> '$.properties.location_id')")} AS id,
           feature ->> '$.properties.zone' AS zone,
           feature ->> '$.properties.borough' AS borough,
           feature ->> '$.geometry.type' AS geometry_type,
           CASE geometry_type
               WHEN 'Polygon' THEN [try_cast(feature -> '$.geometry.coordinates' AS DOUBLE[][][])]
               WHEN 'MultiPolygon'
                   THEN try_cast(feature -> '$.geometry.coordinates' AS DOUBLE[][][][])
           END AS polygons,
           nullif(flatten(flatten(polygons)), []) AS points
    FROM documents,
         unnest(json_extract(document, '$.features[*]')) WITH ORDINALITY f(feature, feature_no)
    WHERE (document ->> '$.type') = 'FeatureCollection'
)
SELECT file_name, feature_no, IF(id = trunc(id), try_cast(id AS BIGINT), NULL) AS location_id,
       zone, borough, geometry_type,
       IF(points IS NULL, NULL, len(polygons))::INTEGER AS polygon_count,
       IF(points IS NULL, NULL, len(flatten(polygons)))::INTEGER AS ring_count,
       len(points)::INTEGER AS point_count,
       list_min([p[1] FOR p IN points]) AS min_lon, list_min([p[2] FOR p IN points]) AS min_lat,
       list_max([p[1] FOR p IN points]) AS max_lon, list_max([p[2] FOR p IN points]) AS max_lat
FROM features
"""
