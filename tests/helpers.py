import datetime
import math

from pyspark.sql import types as T

from tripframe.schemas import COORDINATE_LAYOUT, ZONE_LAYOUT, ZONE_TRAILING, struct_of

ZONE_SCHEMA = struct_of(list(ZONE_LAYOUT) + list(ZONE_TRAILING))
COORDINATE_SCHEMA = struct_of(COORDINATE_LAYOUT)
ZONES_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("LocationID", "Borough", "Zone", "service_zone")]
)
LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

TS = datetime.datetime


def recent_trip(**values):
    """A made-up zone-layout row with harmless defaults, overridden by ``values``."""
    row = {
        "VendorID": 1,
        "tpep_pickup_datetime": TS(2024, 3, 12, 8, 0, 0),
        "tpep_dropoff_datetime": TS(2024, 3, 12, 8, 30, 0),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "RatecodeID": 1,
        "store_and_fwd_flag": "N",
        "PULocationID": 1,
        "DOLocationID": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.5,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 14.0,
        "congestion_surcharge": 2.5,
        "airport_fee": 0.0,
    }
    row.update(values)
    return tuple(row[f.name] for f in ZONE_SCHEMA.fields)


def legacy_trip(**values):
    """A made-up coordinate-layout row inside the service box, overridden by ``values``."""
    row = {
        "VendorID": 1,
        "tpep_pickup_datetime": TS(2015, 3, 12, 12, 0, 0),
        "tpep_dropoff_datetime": TS(2015, 3, 12, 12, 30, 0),
        "passenger_count": 1,
        "trip_distance": 3.0,
        "pickup_longitude": -73.98,
        "pickup_latitude": 40.75,
        "RateCodeID": 1,
        "store_and_fwd_flag": "N",
        "dropoff_longitude": -73.95,
        "dropoff_latitude": 40.78,
        "payment_type": 1,
        "fare_amount": 12.0,
        "extra": 0.5,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 0.3,
        "total_amount": 15.3,
    }
    row.update(values)
    return tuple(row[f.name] for f in COORDINATE_SCHEMA.fields)


def recent_df(spark, rows):
    return spark.createDataFrame(rows, ZONE_SCHEMA)


def legacy_df(spark, rows):
    return spark.createDataFrame(rows, COORDINATE_SCHEMA)


def zones_df(spark, rows):
    return spark.createDataFrame(rows, ZONES_SCHEMA)


def lines_df(spark, files):
    """Feed lines from ``{source_file: [line, ...]}``; line 1 is the header."""
    rows = [(name, i + 1, text) for name, lines in files.items() for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 5)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x) for x in row)


def same_rows(left, right):
    """Order-insensitive equality of two row lists, floats to 5 decimals."""
    a = sorted((tuple(_norm(x) for x in r) for r in left), key=_sort_key)
    b = sorted((tuple(_norm(x) for x in r) for r in right), key=_sort_key)
    return a == b
