"""DuckDB SQL fragments shared across queries."""

_NUMBER_PATTERN = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"


def parse_number_sql(column: str) -> str:
    """Return SQL that parses a string column as a double, yielding null if invalid."""
    return f"IF(regexp_full_match({column}, ' *{_NUMBER_PATTERN} *'), try_cast({column} AS DOUBLE), NULL)"


def parse_timestamp_sql(column: str) -> str:
    """Return SQL that parses a ``yyyy-MM-dd HH:mm:ss`` timestamp, yielding null if invalid."""
    return rf"""IF(regexp_full_match({column}, ' *\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d *')
        AND trim({column}) >= '0001', try_strptime(trim({column}), '%Y-%m-%d %H:%M:%S'), NULL)"""


def hour_sql(column: str) -> str:
    """Return SQL that extracts the hour (0 to 23) from a timestamp."""
    return f"hour({column})::INTEGER"


def day_number(column: str) -> str:
    """Return SQL that extracts the day of week (1 = Sunday, 7 = Saturday) from a timestamp."""
    return f"(dayofweek({column}) + 1)::INTEGER"


PICKUP_DATE = "pickup_datetime::DATE"
PICKUP_MONTH = "date_trunc('month', pickup_datetime)::DATE"
DURATION_SECONDS = """date_diff(
    'second', date_trunc('second', pickup_datetime), date_trunc('second', dropoff_datetime))"""
HAS_KNOWN_ZONES = "pickup_location_id < 264 AND dropoff_location_id < 264"

# Maps the meter's payment type codes to labels.
PAYMENT_LABEL = f"""CASE trunc({parse_number_sql("payment_type")})
    WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
    WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' ELSE 'Voided trip' END"""

ZONE_LOOKUP_JOINS = """
    LEFT JOIN zone_lookup origin ON origin.locationid = pickup_location_id
    LEFT JOIN zone_lookup destination ON destination.locationid = dropoff_location_id"""

HAS_VALID_PICKUP_POSITION = """startlon BETWEEN -180 AND 180 AND startlat BETWEEN -90 AND 90
    AND NOT (startlon = 0 AND startlat = 0)"""

# CTEs that parse well-formed WKT zone geometries into ``points`` and ``edges``.
OUTLINE_PARTS_CTES = rf"""
listed AS (
    SELECT objectid, locationid, polygon_no, ring_no, point_no,
           regexp_extract_all(point, '{_NUMBER_PATTERN}')[1]::DOUBLE AS x,
           regexp_extract_all(point, '{_NUMBER_PATTERN}')[2]::DOUBLE AS y
    FROM (
        SELECT * FROM zone_shapes
        WHERE regexp_full_match(
            regexp_replace(
                regexp_replace(upper(the_geom), '{_NUMBER_PATTERN}\s+{_NUMBER_PATTERN}', 'p', 'g'),
                '\s*([(),])\s*|^\s+', '\1', 'g'),
            'POLYGON\(\(p(,p)*(\),\(p(,p)*)*\)\)'
            || '|MULTIPOLYGON\(\(\(p(,p)*((\),\(|\)\),\(\()p(,p)*)*\)\)\)')
    ),
    unnest(regexp_split_to_array(the_geom, '\)\s*\)\s*,')) WITH ORDINALITY a(polygon, polygon_no),
    unnest(regexp_split_to_array(polygon, '\)\s*,')) WITH ORDINALITY b(ring, ring_no),
    unnest(string_split(ring, ',')) WITH ORDINALITY c(point, point_no)
),
points AS (
    SELECT * FROM listed WHERE objectid NOT IN (
        SELECT objectid FROM listed GROUP BY objectid, polygon_no, ring_no
        HAVING count(*) < 4 OR arg_min([x, y], point_no) <> arg_max([x, y], point_no))
),
edges AS (
    SELECT *, lead(x) OVER ring AS next_x, lead(y) OVER ring AS next_y
    FROM points
    WINDOW ring AS (PARTITION BY objectid, polygon_no, ring_no ORDER BY point_no)
    QUALIFY next_x IS NOT NULL
)"""
