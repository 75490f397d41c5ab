"""Record layouts of the trip files and tables.

Two layouts exist.  The zone layout (recent trips) names pickup and dropoff
zones by id; the coordinate layout (older trips) gives latitude and longitude.
CSV files bind columns by position, so the order below is part of the format.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Zone layout: the 17 columns of a recent trip file, in file order.
ZONE_LAYOUT: tuple[tuple[str, str], ...] = (
    ("VendorID", "int"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("RatecodeID", "int"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("payment_type", "int"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
)

# Two charges that recent files append after the 17 zone-layout columns.
ZONE_TRAILING: tuple[tuple[str, str], ...] = (
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
)

# Coordinate layout: the 19 columns of an older trip file, in file order.
COORDINATE_LAYOUT: tuple[tuple[str, str], ...] = (
    ("VendorID", "int"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("pickup_longitude", "double"),
    ("pickup_latitude", "double"),
    ("RateCodeID", "int"),
    ("store_and_fwd_flag", "string"),
    ("dropoff_longitude", "double"),
    ("dropoff_latitude", "double"),
    ("payment_type", "int"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
)

LAYOUTS = {"zone": ZONE_LAYOUT, "coordinate": COORDINATE_LAYOUT}

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
}


def spark_type(name: str) -> T.DataType:
    return _TYPES[name]


def struct_of(columns) -> T.StructType:
    """A nullable StructType from ``(name, type name)`` pairs."""
    return T.StructType([T.StructField(n, spark_type(t), True) for n, t in columns])


def layout_of(layout) -> tuple[tuple[str, str], ...]:
    """Accept a layout by name (``"zone"``/``"coordinate"``) or as pairs."""
    if isinstance(layout, str):
        try:
            return LAYOUTS[layout]
        except KeyError:
            raise ValueError(f"unknown layout {layout!r}; expected one of {sorted(LAYOUTS)}")
    return tuple(layout)


def rate_code_column(df) -> str:
    """The rate-code column of a trip table; its spelling differs by layout."""
    for name in df.columns:
        if name.lower() == "ratecodeid":
            return name
    raise ValueError("trip table has no rate-code column")
