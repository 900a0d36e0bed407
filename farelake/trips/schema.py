"""The standard trip schema. Trips have no primary key, and every column is nullable."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from farelake.operators.schema import TargetSchema

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ROUTE = ("pulocationid", "dolocationid")

# Columns of the published trip records, lowercased, each with the widest type seen in the source data.
TRIP_SCHEMA = TargetSchema(
    StructType()
    .add("vendorid", LongType())
    .add(PICKUP, TimestampNTZType())
    .add(DROPOFF, TimestampNTZType())
    .add("passenger_count", DoubleType())
    .add("trip_distance", DoubleType())
    .add("ratecodeid", LongType())
    .add("store_and_fwd_flag", StringType())
    .add("pulocationid", LongType())
    .add("dolocationid", LongType())
    .add("payment_type", LongType())
    .add("fare_amount", DoubleType())
    .add("extra", DoubleType())
    .add("mta_tax", DoubleType())
    .add("tip_amount", DoubleType())
    .add("tolls_amount", DoubleType())
    .add("improvement_surcharge", DoubleType())
    .add("total_amount", DoubleType())
    .add("congestion_surcharge", DoubleType())
    .add("airport_fee", DoubleType()),
    optional=frozenset({"airport_fee"}),
)

MEASURES = tuple(
    field.name for field in TRIP_SCHEMA.fields if field.dataType == DoubleType()
)

# Column names that are mixed-case in the source files.
_MIXED_CASE_COLUMNS = ("VendorID", "RatecodeID", "PULocationID", "DOLocationID")


def _build_source_schema(**overrides: DataType) -> StructType:
    """Build a trip schema with source column casing and ``file_month``, applying the given type ``overrides``."""
    source_names = {name.lower(): name for name in (*_MIXED_CASE_COLUMNS, *overrides)}
    columns = {
        source_names.get(field.name, field.name): field.dataType
        for field in TRIP_SCHEMA.fields
    }
    return StructType(
        [
            StructField(*column)
            for column in {**columns, **overrides, "file_month": IntegerType()}.items()
        ]
    )


# Source schema of each usable layout. All include the optional airport fee, which is null for files without it.
LAYOUT_SCHEMAS = {
    "trips": _build_source_schema(
        VendorID=IntegerType(),
        passenger_count=LongType(),
        PULocationID=IntegerType(),
        DOLocationID=IntegerType(),
        Airport_fee=DoubleType(),
    ),
    "trips_wide": _build_source_schema(RatecodeID=DoubleType()),
    "trips_legacy": _build_source_schema(
        VendorID=StringType(),
        tpep_pickup_datetime=StringType(),
        RatecodeID=DoubleType(),
    ),
}
