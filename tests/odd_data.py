"""Generate a small, fully synthetic dataset of edge cases for the tests."""

import json
import random
from datetime import datetime, timedelta
from math import inf, nan

import pyarrow.parquet as pq

from meterline import schema
from meterline.sources.dataset import TABLES, table_path
from tests.support import make_arrow_table

EDGE_CASE_DOUBLES = (None, nan, inf, -inf, 0.0, -0.0, -7.5, 1e9)
EDGE_CASE_COORDINATES = (*EDGE_CASE_DOUBLES, 90.0, -90.0, 180.0, -180.0, 1e308)
EDGE_CASE_TIMESTAMPS = (
    None,
    "1969-12-31 23:59:59.5",
    "2011-12-31 23:59:59.9",
    "2022-12-31 23:59:59.9",
)
EDGE_CASE_ZONE_IDS = (
    None,
    nan,
    inf,
    -inf,
    0.0,
    -0.0,
    -3.0,
    1.5,
    263.0,
    264.0,
    265.0,
    999.0,
)
EDGE_CASE_CODES = (
    None,
    "",
    " ",
    " 1",
    "1.0",
    "01",
    "2.9",
    "6",
    "CASH",
    "cash",
    "NaN",
    "é",
    "😀",
    "￮",
)
EDGE_CASE_NUMBER_STRINGS = (
    *(None, "", "  ", " 2 ", "2.5", "-.5", "+3.", "1e2", "3000000000", "-2.9"),
    *(
        "n/a",
        "1,5",
        "$4",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "\t1",
        "1\n",
        "1 2",
        "٣",
        "1e",
        ".",
    ),
)
EDGE_CASE_TIMESTAMP_STRINGS = (
    *(None, "", "2018-02-30 10:00:00", "2018-03-01 24:00:00", "2018-03-01 10:00:60"),
    *("0000-01-01 00:00:00", "2018-03-01", "2018-3-1 10:00:00", "2018-03-01T10:00:00"),
    *(" 2018-03-01 10:00:00 ", "2018-03-01 10:00:00.5", "2071-01-01 00:00:00"),
    "1582-10-10 00:00:00",
)
# Trips cluster around these timestamps: period and month boundaries and a DST transition.
ANCHOR_TIMESTAMPS = (
    "2018-01-01 00:00:00",
    "2018-01-09 12:00:00",
    "2018-02-01 00:00:00",
    "2018-03-11 02:30:00",
    "2019-01-01 00:00:00",
    "2019-02-01 00:00:00",
    "2019-07-01 00:00:00",
    "2019-12-31 00:00:00",
)


def _make_wkt_ring(west: float, south: float, east: float, north: float) -> str:
    return f"({west} {south}, {east} {south}, {east} {north}, {west} {north}, {west} {south})"


ZONE_SHAPES = [
    (
        1,
        f"POLYGON ({_make_wkt_ring(0, 0, 0.25, 0.25)}, {_make_wkt_ring(0.0625, 0.0625, 0.125, 0.125)})",
    ),
    (
        2,
        f" multipolygon( ( {_make_wkt_ring(0.25, 0, 0.5, 0.25)} ) ,({_make_wkt_ring(0.75, 0, 0.875, 0.125)}))\n",
    ),
    (3, f"MULTIPOLYGON (({_make_wkt_ring(0.0625, 0.0625, 0.125, 0.125)}))"),
    (4, "Polygon((-0.0 .25,+2.5e-1 0.25,0.125 0.5,0. 0.25))"),
    (
        4,
        f"POLYGON ({_make_wkt_ring(-0.5, -0.5, 0, 0)}, {_make_wkt_ring(-0.375, -0.375, -0.125, -0.125)})",
    ),
    (5, f"POLYGON ({_make_wkt_ring(0.375, 0.125, 0.625, 0.375)})"),
    (6, "POLYGON ((0.75 0.5, 0.875 0.5, 0.875 0.5, 0.75 0.5))"),
    (None, f"POLYGON ({_make_wkt_ring(0.5, 0.5, 0.625, 0.625)})"),
    (0, "POLYGON ((0 0, 1 0, 1 1, 0 1))"),
    (1, "POLYGON ((0 0, 1 0, 0 0))"),
    (2, "POLYGON Z ((0 0 1, 1 0 1, 1 1 1, 0 0 1))"),
    (3, "MULTIPOLYGON (((0 0, 1 0, 1 1, 0"),
    (5, "MULTIPOLYGON ((0 0, 1 0, 1 1, 0 0))"),
    (7, "MULTIPOLYGON EMPTY"),
    (8, ""),
    (263, None),
]
ZONE_NAMES = (
    "Quay",
    "QUAY",
    "Quay",
    "",
    'St. "Ann", East ',
    "N/A",
    "Île\r\n`x`",
    "a\\",
    None,
)


def _make_feature(geometry: dict | None, **properties: object) -> dict:
    return {"type": "Feature", "properties": properties, "geometry": geometry}


def _make_downloads() -> dict[str, str]:
    ring = [[0, 0], [1, 0], [1, 1.5], [0, 0]]
    features = [
        _make_feature(
            {"type": "Polygon", "coordinates": [ring, ring]},
            location_id=7,
            zone='Å "a"',
        ),
        _make_feature(
            {"coordinates": [[ring], [ring]], "type": "MultiPolygon"}, location_id="7"
        ),
        _make_feature(
            {"type": "Polygon", "coordinates": [[[*p, 9] for p in ring]]},
            location_id=8.0,
        ),
        _make_feature(
            {"type": "Polygon", "coordinates": [[]]}, location_id=7.5, extra=[1]
        ),
        _make_feature(
            {"type": "MultiPolygon", "coordinates": []}, location_id="seven", borough=""
        ),
        _make_feature({"type": "Point", "coordinates": [1, 2]}, location_id=None),
        _make_feature(None),
    ]
    collection = {"features": features, "type": "FeatureCollection"}
    return {
        "zones.geojson": json.dumps(collection),
        "Zones 100% é+[1].JSON": json.dumps(collection, indent=2, ensure_ascii=False)
        + "\r\n",
        "not_packed.geojson.gz": json.dumps(collection),
        **dict.fromkeys(
            ["_old.json", ".b.json", "at 10:30.json", "%5F.json"],
            json.dumps(collection),
        ),
        "cut_off.geojson": json.dumps(collection)[:-1],
        "twice.geojson": json.dumps(collection) * 2,
        "in_a_list.geojson": json.dumps([collection]),
        "one_feature.geojson": json.dumps(features[0]),
        "no_features.geojson": json.dumps(collection | {"features": []}),
        "error.html": "<html>Busy</html>",
        "empty.geojson": "",
    }


class _DataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def mostly(self, default: object, edge_cases: tuple) -> object:
        return (
            self.random.choice(edge_cases) if self.random.random() < 0.08 else default
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        """Add random duplicates and many copies of one record (skew), then shuffle the rows."""
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 10)
            + rows[:1] * (len(rows) // 3)
        )
        return self.random.sample(rows, len(rows))

    def trip(self) -> dict:
        choice = self.random.choice
        pickup = datetime.fromisoformat(choice(ANCHOR_TIMESTAMPS)) + timedelta(
            minutes=5 * self.random.randint(-12, 12),
            seconds=self.mostly(0, (1, -1, 0.9, 1e-6)),
        )
        seconds = self.mostly(
            300 * self.random.randint(1, 6), (None, 0, -60, 0.2, 3 * 86_400)
        )
        zone_ids = (1.0, 1.0, 1.0, 2.0, 2.0, 3.0, 4.0, 5.0, 7.0, 8.0, 9.0)
        # Limit NaN and infinite amounts to a few dates so that the other dates have finite means.
        edge_case_amounts = (
            EDGE_CASE_DOUBLES if pickup.day == 31 else (None, 0.0, -7.5, 90.0)
        )
        amount_columns = (
            "fare_amount",
            "extra",
            "mta_tax",
            "tip_amount",
            "tolls_amount",
            "total_amount",
        )
        return {
            "vendor_id": self.mostly(choice("12"), EDGE_CASE_CODES),
            "pickup_datetime": pickup,
            "dropoff_datetime": (
                None if seconds is None else pickup + timedelta(seconds=seconds)
            ),
            "store_and_fwd_flag": self.mostly("N", (None, "", "n", "Y")),
            "rate_code_id": self.mostly("1", EDGE_CASE_CODES),
            "pickup_location_id": self.mostly(choice(zone_ids), EDGE_CASE_ZONE_IDS),
            "dropoff_location_id": self.mostly(choice(zone_ids), EDGE_CASE_ZONE_IDS),
            "passenger_count": self.mostly(
                choice((1, 2)), (None, 0, -1, 14, 15, 2**31 - 1)
            ),
            "trip_distance": self.mostly(
                self.random.randint(1, 40) / 4, edge_case_amounts
            ),
            "payment_type": self.mostly(choice("1112345"), EDGE_CASE_CODES),
            **{
                name: self.mostly(self.random.randint(0, 60) / 4, edge_case_amounts)
                for name in amount_columns
            },
        }

    def trips(self) -> list[dict]:
        rows = [self.trip() for _ in range(900)]
        refunds = [
            row | {"total_amount": -(row["total_amount"] or 1)} for row in rows[:40]
        ]
        return self.with_copies(rows + refunds)

    def coordinate(self) -> float | None:
        grid_line = self.random.randint(-18, 30) / 32
        jitter = self.random.choice((0, 0, 0, 2**-9, -(2**-9), 2**-7, 2**-6))
        return self.mostly(grid_line + jitter, EDGE_CASE_COORDINATES)

    def feed_row(self) -> dict:
        row = {schema.FEED_NAMES[name]: value for name, value in self.trip().items()}
        return row | {
            "tpeppickupdatetime": self.mostly(
                row["tpeppickupdatetime"], EDGE_CASE_TIMESTAMPS
            ),
            "pulocationid": self.mostly(None, EDGE_CASE_NUMBER_STRINGS),
            "dolocationid": self.random.choice(EDGE_CASE_NUMBER_STRINGS),
            "improvementsurcharge": self.mostly("0.25", EDGE_CASE_NUMBER_STRINGS),
            "extra": 9.0,
            **{
                name: self.coordinate()
                for name in ("startlon", "startlat", "endlon", "endlat")
            },
        }

    def monthly_row(self, month: str) -> dict:
        choice = self.random.choice
        row = {
            name: self.mostly(choice("12"), EDGE_CASE_NUMBER_STRINGS)
            for name in schema.MONTHLY_FIELDS
        }
        timestamp = f"{month}-{self.random.randint(1, 28):02d} 10:00:00"
        return row | {
            "tpep_pickup_datetime": self.mostly(timestamp, EDGE_CASE_TIMESTAMP_STRINGS),
            "tpep_dropoff_datetime": self.mostly(
                timestamp, EDGE_CASE_TIMESTAMP_STRINGS
            ),
        }

    def deliveries(self) -> list[dict]:
        delivery_times_by_month = {
            "2017-12": ["2018-02-01"],
            "2018-03": ["2018-05-01", "2018-05-01 00:00:00.000001", "2020-06-01"],
            "2018-04": ["2018-05-01"],
            "2019-12": ["2019-03-01", "2020-03-01"],
            "2018-03 ": ["2019-01-01"],
            "2018-13": ["2019-01-02"],
            "../a=b": ["2019-01-03"],
            "": ["2018-03-01", "2020-05-01"],
        }
        rows = []
        for month, delivery_times in delivery_times_by_month.items():
            records = self.with_copies([self.monthly_row(month) for _ in range(60)])
            for delivered_at in delivery_times:
                batch = self.random.sample(records, len(records) - 10)
                rows += [
                    row | {"file_month": month, "delivered_at": delivered_at}
                    for row in batch
                ]
        return self.random.sample(rows, len(rows))


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    generator = _DataGenerator(seed)
    boroughs = ("North", "north", "Süd", "", None)
    holidays = [
        ("2018-01-01", "New Year"),
        ("2018-01-09", "Lamp Day"),
        ("2018-01-09", "Lamp Day"),
        ("2018-01-09", "Écluse Day"),
        ("2018-01-16", "Quiet Day"),
        ("2019-12-18", ""),
        ("2022-05-01", "Far Day"),
    ]
    return {
        "curated_trips": generator.trips(),
        "raw_trips": generator.with_copies([generator.feed_row() for _ in range(1500)]),
        "monthly_trips": generator.deliveries(),
        "zone_lookup": [
            {
                "locationid": zone_id,
                "borough": boroughs[zone_id % 5],
                "zone": name,
                "service_zone": name,
            }
            for zone_id, name in zip((1, 2, 3, 4, 5, 6, 7, 8, 264), ZONE_NAMES)
        ],
        "zone_shapes": [
            {
                "objectid": i,
                "the_geom": wkt,
                "zone": ZONE_NAMES[i % 9],
                "locationid": zone_id,
            }
            for i, (zone_id, wkt) in enumerate(ZONE_SHAPES)
        ],
        "zone_geojson": [
            {"file_name": name, "body": body}
            for name, body in _make_downloads().items()
        ],
        "holidays": [
            {"holiday_date": date, "holiday": name} for date, name in holidays
        ],
    }


def write_tables(data_dir: str, tables: dict[str, list[dict]]) -> str:
    """Write all tables to ``data_dir`` as Parquet. Tables not provided are written empty."""
    for name, table_schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), table_schema),
            table_path(data_dir, name),
        )
    return data_dir
