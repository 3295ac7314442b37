"""Table schemas and source-to-curated column mappings."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_TIME = TimestampType()
_DATE = DateType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRIPS = _build_schema(
    vendor_id=_TEXT,
    pickup_datetime=_TIME,
    dropoff_datetime=_TIME,
    store_and_fwd_flag=_TEXT,
    rate_code_id=_TEXT,
    pickup_location_id=_DOUBLE,
    dropoff_location_id=_DOUBLE,
    passenger_count=_INT,
    trip_distance=_DOUBLE,
    fare_amount=_DOUBLE,
    extra=_DOUBLE,
    mta_tax=_DOUBLE,
    tip_amount=_DOUBLE,
    tolls_amount=_DOUBLE,
    total_amount=_DOUBLE,
    payment_type=_TEXT,
)
TRIP_COLUMNS = tuple(TRIPS.fieldNames())
ROUTE_COLUMNS = ("pickup_location_id", "dropoff_location_id")

FEED = _build_schema(
    vendorid=_TEXT,
    tpeppickupdatetime=_TIME,
    tpepdropoffdatetime=_TIME,
    passengercount=_INT,
    tripdistance=_DOUBLE,
    pulocationid=_TEXT,
    dolocationid=_TEXT,
    startlon=_DOUBLE,
    startlat=_DOUBLE,
    endlon=_DOUBLE,
    endlat=_DOUBLE,
    ratecodeid=_TEXT,
    storeandfwdflag=_TEXT,
    paymenttype=_TEXT,
    fareamount=_DOUBLE,
    extra=_DOUBLE,
    mtatax=_DOUBLE,
    improvementsurcharge=_TEXT,
    tipamount=_DOUBLE,
    tollsamount=_DOUBLE,
    totalamount=_DOUBLE,
)

# Maps each curated column to its name in the raw feed and in the monthly files. The curated
# ``extra`` is the improvement surcharge; the feed's own ``extra`` is a different charge.
_SOURCE_NAMES = {
    "vendor_id": ("vendorid", "vendor_name"),
    "pickup_datetime": ("tpeppickupdatetime", "tpep_pickup_datetime"),
    "dropoff_datetime": ("tpepdropoffdatetime", "tpep_dropoff_datetime"),
    "store_and_fwd_flag": ("storeandfwdflag", "store_and_fwd_flag"),
    "rate_code_id": ("ratecodeid", "ratecodeid"),
    "pickup_location_id": ("pulocationid", "pickup_location_id"),
    "dropoff_location_id": ("dolocationid", "dropoff_location_id"),
    "passenger_count": ("passengercount", "passenger_count"),
    "trip_distance": ("tripdistance", "trip_distance"),
    "fare_amount": ("fareamount", "fare_amount"),
    "extra": ("improvementsurcharge", "surcharge"),
    "mta_tax": ("mtatax", "mta_tax"),
    "tip_amount": ("tipamount", "tip_amount"),
    "tolls_amount": ("tollsamount", "tolls_amount"),
    "total_amount": ("totalamount", "total_amount"),
    "payment_type": ("paymenttype", "payment_type"),
}
FEED_NAMES = {column: feed for column, (feed, _) in _SOURCE_NAMES.items()}
MONTHLY_NAMES = {column: monthly for column, (_, monthly) in _SOURCE_NAMES.items()}

# The trip fields of a monthly file, in file order. All are strings.
MONTHLY_FIELDS = (
    "vendor_name",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pickup_location_id",
    "dropoff_location_id",
    "ratecodeid",
    "store_and_fwd_flag",
    "payment_type",
    "fare_amount",
    "surcharge",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)
MONTHLY_FILE = _build_schema(**dict.fromkeys(MONTHLY_FIELDS, _TEXT))

# A delivery is one monthly file as received. A month may be redelivered in full.
DELIVERY_LEDGER = _build_schema(file_month=_TEXT, delivered_at=_TIME)
DELIVERY_COLUMNS = tuple(DELIVERY_LEDGER.fieldNames())
DELIVERIES = StructType([*DELIVERY_LEDGER, *MONTHLY_FILE])
DELIVERED_TRIPS = StructType([*DELIVERY_LEDGER, *TRIPS])

ZONE_LOOKUP = _build_schema(
    locationid=_LONG, borough=_TEXT, zone=_TEXT, service_zone=_TEXT
)
ZONE_SHAPES = _build_schema(
    objectid=_LONG, the_geom=_TEXT, zone=_TEXT, locationid=_LONG, borough=_TEXT
)
DOWNLOADS = _build_schema(file_name=_TEXT, body=_TEXT)
HOLIDAYS = _build_schema(holiday_date=_DATE, holiday=_TEXT)

# Zone IDs from this value up are sentinels: 264 is "unknown" and 265 is "out of town".
FIRST_UNKNOWN_ZONE = 264

# Labels for the meter's payment codes, and the fallback label for any other code.
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
}
OTHER_PAYMENT_LABEL = "Voided trip"
