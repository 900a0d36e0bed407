"""Small synthetic input tables that cover the jobs' edge cases and boundary values."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TIMESTAMP_TYPE = pa.timestamp("us")
_CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
)
_COMMON_FIELDS = {
    "VendorID": pa.int64(),
    "tpep_pickup_datetime": _TIMESTAMP_TYPE,
    "tpep_dropoff_datetime": _TIMESTAMP_TYPE,
    "passenger_count": pa.float64(),
    "trip_distance": pa.float64(),
    "RatecodeID": pa.float64(),
    "store_and_fwd_flag": pa.string(),
    "PULocationID": pa.int64(),
    "DOLocationID": pa.int64(),
    "payment_type": pa.int64(),
    **dict.fromkeys(_CHARGE_COLUMNS, pa.float64()),
    "file_month": pa.int32(),
}
_CURRENT_FIELDS = {
    **_COMMON_FIELDS,
    **dict.fromkeys(("VendorID", "PULocationID", "DOLocationID"), pa.int32()),
    **dict.fromkeys(("passenger_count", "RatecodeID"), pa.int64()),
    "Airport_fee": pa.float64(),
}
SCHEMAS = {
    "trips": _CURRENT_FIELDS,
    "trips_wide": {**_COMMON_FIELDS, "airport_fee": pa.float64()},
    "trips_legacy": {
        "driver_note": pa.string(),
        **dict(reversed(_COMMON_FIELDS.items())),
        "VendorID": pa.string(),
        "tpep_pickup_datetime": pa.string(),
    },
    "trips_incomplete": {
        **{
            name: dtype
            for name, dtype in _CURRENT_FIELDS.items()
            if name not in ("fare_amount", "total_amount")
        },
        "app_booked": pa.bool_(),
    },
    "trips_resent": {**_CURRENT_FIELDS, "revision": pa.int32()},
    "taxi_vendors": {"VendorID": pa.int64(), "VendorName": pa.string()},
    "taxi_zones": {
        "LocationID": pa.int64(),
        "zone_name": pa.string(),
        "district": pa.string(),
    },
    "route_tariffs": {
        **dict.fromkeys(("tariff_id", "PULocationID", "DOLocationID"), pa.int64()),
        "list_fare": pa.float64(),
    },
    "storage_listing": {
        "path": pa.string(),
        "size_bytes": pa.int64(),
        "is_dir": pa.bool_(),
        "modified_at": _TIMESTAMP_TYPE,
    },
}

EDGE_CASE_DOUBLES = (None, math.nan, math.inf, -math.inf, 0.0, -0.0, -12.5, 1e12)
EDGE_CASE_TIMESTAMPS = (
    None,
    datetime(1969, 12, 31, 23, 59, 59, 900_000),
    datetime(1500, 3, 1, 0, 0, 0, 1),
    datetime(9000, 12, 31, 23, 59, 59, 999_999),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 11, 5, 1, 55),
    datetime(2023, 8, 14, 23, 59, 59, 999_999),
    datetime(2023, 8, 15),
    datetime(2023, 9, 30, 23, 59, 59, 999_999),
    datetime(2023, 10, 1),
)
# Synthetic strings, including deliberately malformed values.
EDGE_CASE_VENDOR_STRINGS = (
    None,
    "",
    " ",
    " 002 ",
    "+1",
    "-3",
    "2.0",
    "2\n",
    "\t2",
    "٢",
    "n/a",
    "N/A",
    "9" * 18,
    "1" * 19,
)
EDGE_CASE_PICKUP_STRINGS = (
    None,
    "",
    "now",
    "2023",
    "2023-01-31",
    " 2023-01-31T23:59:00.5  ",
    "2023-01-31 23:59:00.123456",
    "2023-01-31 23:59:00.1234567",
    "2023-01-31 23:59:00Z",
    "2023-01-31 23:59:00\n",
    "2023-01-31 24:00:00",
    "2023-01-31 23:59:60",
    "2023-02-29 10:00:00",
    "2024-02-29 10:00:00",
    "2023-03-12 02:30:00",
    "31/01/2023 19:14",
)
EDGE_CASE_RATE_CODES = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    2.7,
    -0.5,
    1e30,
    2.0**63,
    -(2.0**63),
    -(2.0**64),
)
EDGE_CASE_PATHS = (
    "loose.parquet",
    ".parquet",
    "/rooted.parquet",
    "/lake/rooted.parquet",
    "lake//doubled.parquet",
    "lake/a.PARQUET",
    "lake/a.parquet.tmp",
    "lake/a.parquet\n",
    "lake/run.parquet/_SUCCESS",
    "lake/run.parquet/part.parquet",
    "lake/line\nbreak/VendorID=1/part.parquet",
    "VendorID=1/part.parquet",
    "VendorID=1.parquet",
    "lake/qualité 🚕/vendorid=1/part.parquet",
    "lake/qualité 🚕/VENDORID=10/part.parquet",
    "lake/qualité 🚕/VendorID=01/part.parquet",
    "lake/qualité 🚕/VendorİD=1/part.parquet",
    "lake/nested/VendorID=1/year=2023/part.parquet",
    "lake/others/VendorID=/part.parquet",
)


def write_table(path: Path, name: str, records: Iterable[Mapping]) -> None:
    """Write records to a single Parquet file with the schema of table ``name``. Missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(records), pa.schema(SCHEMAS[name])),
        path,
        row_group_size=200,
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, ()))
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate records for every table. A third of ``trips`` is one duplicated row, simulating a stuck taximeter."""
    rng = random.Random(7)
    trips = [_make_trip(rng, rng.choice((6, 7, 8, 10, 11, 13))) for _ in range(800)]
    trips += [trips[0] | {"VendorID": 2, "PULocationID": 7, "DOLocationID": 21}] * 400
    trips += [trips[1] | {"extra": zero} for zero in (0.0, -0.0)]
    rng.shuffle(trips)
    july = [trip for trip in trips if trip["file_month"] == 7]
    resent = [trip | {"revision": 1} for trip in july[:20]]
    resent += [
        trip | {"revision": 10}
        for trip in july[10:]
        if trip["tpep_pickup_datetime"] not in EDGE_CASE_TIMESTAMPS
    ]
    resent += [
        _make_trip(rng, month) | {"revision": revision}
        for month, revision in ((7, 10), (7, 9), (12, 0)) * 10
    ]
    resent += [_make_trip(rng, 8) | {"VendorID": 1, "revision": 1}]
    zones = (7, 21, *range(30, 45))
    routes = [(7, 21)] * 3 + [rng.choices((None, *zones), k=2) for _ in range(150)]
    return {
        "trips": trips,
        "trips_wide": [
            _make_trip(rng, rng.choice((3, 6))) | {"RatecodeID": code}
            for code in (1.0, *EDGE_CASE_RATE_CODES) * 3
        ],
        "trips_legacy": [
            _make_trip(rng, rng.choice((1, 2)))
            | {
                "VendorID": vendor,
                "tpep_pickup_datetime": pickup,
                "RatecodeID": rng.choice(EDGE_CASE_RATE_CODES),
            }
            for vendor in EDGE_CASE_VENDOR_STRINGS
            for pickup in EDGE_CASE_PICKUP_STRINGS
        ],
        "trips_incomplete": [
            _make_trip(rng, month) | {"app_booked": flag}
            for month in (5, 6)
            for flag in (True, False, None)
        ],
        "trips_resent": resent,
        "taxi_vendors": [
            {"VendorID": vendor, "VendorName": name}
            for vendor, name in (
                (1, "Alder"),
                (2, "alder"),
                (3, "Alder"),
                (4, "Alder "),
                (40, ""),
            )
        ],
        "taxi_zones": [
            {
                "LocationID": zone,
                "zone_name": rng.choice((None, "Quay ", "Ünter", "long " * 500)),
                "district": rng.choice((None, "", "North", "NORTH", "Süd")),
            }
            for zone in (*zones, -1, 2**40)
        ],
        "route_tariffs": [
            {
                "tariff_id": tariff_id,
                "PULocationID": start,
                "DOLocationID": end,
                "list_fare": rng.choice((None, 9.5)),
            }
            for tariff_id, (start, end) in enumerate(routes)
        ],
        "storage_listing": _make_file_listing(rng),
    }


def _make_trip(rng: random.Random, month: int) -> dict:
    def sample_value(default, edge_cases, edge_case_rate=0.08):
        return rng.choice(edge_cases) if rng.random() < edge_case_rate else default

    def sample_zone():
        return sample_value(rng.choice((7, 21, rng.randrange(30, 50))), (None,))

    miles = rng.randrange(1, 1500) / 100
    pickup = sample_value(
        datetime(2023, min(month, 12), 1)
        + timedelta(seconds=rng.uniform(0, 4 * 86_400)),
        EDGE_CASE_TIMESTAMPS,
    )
    dropoff = (pickup or datetime(2023, 6, 1)) + timedelta(
        seconds=miles * rng.uniform(150, 300)
    )
    fee = sample_value(0.0, EDGE_CASE_DOUBLES)
    return {
        "VendorID": sample_value(
            rng.choice((2, 2, 2, 1, rng.randrange(3, 15))), (None,)
        ),
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": sample_value(dropoff, EDGE_CASE_TIMESTAMPS),
        "passenger_count": sample_value(1, (None, 0, 6)),
        "trip_distance": sample_value(miles, EDGE_CASE_DOUBLES, 0.01),
        "RatecodeID": sample_value(rng.choice((1, 1, 2, None)), (3, 99, -1)),
        "store_and_fwd_flag": sample_value("N", (None, "", "n", " Y")),
        "PULocationID": sample_zone(),
        "DOLocationID": sample_value(sample_zone(), (60, 61)),
        "payment_type": sample_value(rng.choice((1, 2)), (None, 0, 5)),
        **{
            name: sample_value(rng.randrange(4) / 2, EDGE_CASE_DOUBLES)
            for name in _CHARGE_COLUMNS
        },
        "fare_amount": sample_value(
            3 + miles * 2.5 + rng.randrange(8) / 4, EDGE_CASE_DOUBLES, 0.01
        ),
        "Airport_fee": fee,
        "airport_fee": fee,
        "file_month": month,
    }


def _make_file_listing(rng: random.Random) -> list[dict]:
    block_size = 128 << 20
    sizes = {path: rng.choice((0, 1, 5 * block_size)) for path in EDGE_CASE_PATHS}
    sizes |= {
        "full/a.parquet": block_size,
        "full/b.parquet": 0,
        "over/a.parquet": block_size,
        "over/b.parquet": 1,
    }
    sizes |= {"hollow/VendorID=1/a.parquet": 0, "hollow/VendorID=1/b.parquet": 0}
    files = [
        {
            "path": path,
            "size_bytes": size,
            "is_dir": False,
            "modified_at": rng.choice(EDGE_CASE_TIMESTAMPS[:5]),
        }
        for path, size in sizes.items()
    ]
    return [*files, {"path": "lake/run.parquet", "size_bytes": 0, "is_dir": True}]
