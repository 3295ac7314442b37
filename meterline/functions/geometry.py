"""Zone geometries represented with native Spark types.

A geometry is ``struct<type, srid, polygons>``, regardless of its source format. ``polygons``
nests polygon, ring, point and ``[longitude, latitude]``. A polygon's first ring is its shell and
the others are holes. A ``POLYGON`` is stored as a single-element array of polygons.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from meterline.functions.text import NUMBER_PATTERN, quoted

WGS84_SRID = 4326
KM_PER_DEGREE = 111.32

_POLYGONS_TYPE = "array<array<array<array<double>>>>"
_GEOMETRY_TYPE = f"struct<type: string, srid: int, polygons: {_POLYGONS_TYPE}>"


def _wkt_list_pattern(item: str) -> str:
    # Possessive quantifiers avoid a backtracking stack, which would overflow on long rings.
    return rf"\(\s*+{item}(?:\s*+,\s*+{item})*+\s*+\)"


_WKT_POLYGON = _wkt_list_pattern(
    _wkt_list_pattern(rf"{NUMBER_PATTERN}\s++{NUMBER_PATTERN}")
)
_WKT_PATTERN = rf"(?i)\A\s*+(?:POLYGON\s*+{_WKT_POLYGON}|MULTIPOLYGON\s*+{_wkt_list_pattern(_WKT_POLYGON)})\s*+\z"


def _build_geometry(is_multi: str, polygons: str, is_valid: str, srid: int) -> Column:
    """Build the geometry struct if the parsed ``polygons`` satisfy ``is_valid``, else null."""
    geometry_type = f"IF({is_multi}, 'MULTIPOLYGON', 'POLYGON')"
    # Bind the parsed value in a lambda so that validation and output share a single parse.
    return expr(f"""
        transform(array({polygons}), polygons -> IF(
            {is_valid}, named_struct('type', {geometry_type}, 'srid', {srid:d}, 'polygons', polygons), NULL
        ))[0]::{_GEOMETRY_TYPE}""")


def geometry_from_wkt(column: str, srid: int = WGS84_SRID) -> Column:
    """Parse 2D POLYGON or MULTIPOLYGON WKT, ignoring case and extra whitespace.

    Return null if the text is empty or truncated, or if a ring is not closed or has fewer than
    four points.
    """
    wkt = quoted(column)
    polygons = rf"""IF({wkt} RLIKE r'{_WKT_PATTERN}',
        transform(split({wkt}, r'\)\s*+\)\s*+,'), polygon ->
            transform(split(polygon, r'\)\s*+,'), ring ->
                transform(split(ring, ','), point ->
                    CAST(regexp_extract_all(point, r'[\d.eE+-]++', 0) AS array<double>)))),
        NULL)"""
    is_valid = """forall(flatten(polygons), ring ->
        size(ring) >= 4 AND ring[0] = element_at(ring, -1)
        AND forall(flatten(ring), degrees -> abs(degrees) < double('infinity')))"""
    return _build_geometry(rf"{wkt} RLIKE r'(?i)\A\s*MULTI'", polygons, is_valid, srid)


def geometry_from_geojson(type_column: str, coordinates_column: str) -> Column:
    """Parse a GeoJSON geometry from its type and JSON-encoded coordinates.

    Return null unless it is a non-empty Polygon or MultiPolygon. Altitudes are dropped.
    """
    geometry_type = quoted(type_column)
    coordinates = quoted(coordinates_column)
    polygons_json = f"""CASE {geometry_type} WHEN 'Polygon' THEN concat('[', {coordinates}, ']')
                             WHEN 'MultiPolygon' THEN {coordinates} END"""
    polygons = f"""transform(from_json({polygons_json}, '{_POLYGONS_TYPE}'), polygon ->
        transform(polygon, ring -> transform(ring, point -> slice(point, 1, 2))))"""
    is_valid = """size(flatten(flatten(polygons))) > 0 AND forall(flatten(flatten(polygons)),
        point -> get(point, 0) IS NOT NULL AND get(point, 1) IS NOT NULL)"""
    return _build_geometry(
        f"{geometry_type} = 'MultiPolygon'", polygons, is_valid, WGS84_SRID
    )


def geometry_to_geojson(column: str) -> Column:
    """Serialize a geometry to a GeoJSON string that mapping libraries can use directly."""
    geometry = quoted(column)
    return expr(f"""CASE {geometry}.type
        WHEN 'POLYGON' THEN
            to_json(named_struct('type', 'Polygon', 'coordinates', {geometry}.polygons[0]))
        WHEN 'MULTIPOLYGON' THEN
            to_json(named_struct('type', 'MultiPolygon', 'coordinates', {geometry}.polygons))
        END""")


def point_count(column: str) -> Column:
    """Count the points in all rings of a geometry, including closing points."""
    return expr(f"array_size(flatten(flatten({quoted(column)}.polygons)))")


def geometry_stats(column: str) -> list[Column]:
    """Return a geometry's polygon, ring and point counts, and its bounding box."""
    polygons = f"{quoted(column)}.polygons"
    bounds = [
        expr(
            f"array_{agg}(transform(flatten(flatten({polygons})), p -> p[{i}])) AS {agg}_{axis}"
        )
        for agg in ("min", "max")
        for i, axis in enumerate(("lon", "lat"))
    ]
    return [
        expr(f"array_size({polygons}) AS polygon_count"),
        expr(f"array_size(flatten({polygons})) AS ring_count"),
        point_count(column).alias("point_count"),
        *bounds,
    ]


def area_km2(column: str) -> Column:
    """Compute the planar area of the shells minus holes, scaled at the geometry's mid-latitude."""
    polygons = f"{quoted(column)}.polygons"
    # Shoelace formula, relative to the ring's first point to keep precision with large coordinates.
    ring_area = """abs(aggregate(sequence(1, size(ring) - 1), 0D, (twice, i) -> twice
        + (ring[i - 1][0] - ring[0][0]) * (ring[i][1] - ring[0][1])
        - (ring[i][0] - ring[0][0]) * (ring[i - 1][1] - ring[0][1]))) / 2"""
    signed_areas = f"""flatten(transform({polygons}, polygon ->
        transform(polygon, (ring, ring_no) -> IF(ring_no = 0, 1, -1) * {ring_area})))"""
    latitudes = f"transform(flatten(flatten({polygons})), point -> point[1])"
    return expr(f"""aggregate({signed_areas}, 0D, (total, area) -> total + area)
        * pow({KM_PER_DEGREE}D, 2)
        * cos(radians((array_min({latitudes}) + array_max({latitudes})) / 2))""")


def is_valid_position(lon: str, lat: str) -> Column:
    """Check that coordinates are in range and not (0, 0), which meters send without a GPS fix."""
    x, y = quoted(lon), quoted(lat)
    return expr(
        f"{x} BETWEEN -180 AND 180 AND {y} BETWEEN -90 AND 90 AND ({x} <> 0 OR {y} <> 0)"
    )
