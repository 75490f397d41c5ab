import datetime

import pytest
from pyspark.sql import functions as F

from tripframe.functions import geo, parsing
from tripframe.functions import temporal as tm

TS = datetime.datetime


def test_duration_is_wall_clock_across_a_clock_change(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(TS(2024, 3, 10, 1, 50), TS(2024, 3, 10, 3, 10))], "p timestamp_ntz, d timestamp_ntz"
        )
        assert df.select(tm.duration_minutes("p", "d")).first()[0] == 80.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_duration_drops_fractions_of_seconds(spark):
    df = spark.createDataFrame(
        [(TS(2024, 1, 1, 0, 0, 0, 900000), TS(2024, 1, 1, 0, 0, 1, 100000))], "p timestamp_ntz, d timestamp_ntz"
    )
    assert df.select(tm.duration_minutes("p", "d")).first()[0] == pytest.approx(1 / 60)


def test_weekday_flags(spark):
    df = spark.createDataFrame([(TS(2024, 1, 13, 10, 0),), (TS(2024, 1, 15, 10, 0),), (None,)], "t timestamp_ntz")
    got = df.select(tm.weekday("t"), tm.is_weekend("t")).collect()
    assert [tuple(r) for r in got] == [("Sat", 1), ("Mon", 0), (None, None)]


def test_time_band_edges(spark):
    hours = [5, 6, 11, 12, 16, 17, 21, 22, None]
    df = spark.createDataFrame([(h,) for h in hours], "h int")
    got = [r[0] for r in df.select(tm.time_band("h")).collect()]
    assert got == ["Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening", "Late", "Late"]


def test_windows():
    assert tm.hour_window(22, 4) == [22, 23, 0, 1]
    assert tm.day_window(12) == [12, 13, 14]
    with pytest.raises(ValueError):
        tm.day_window(27)


POINTS = [
    (40.7, -74.0, 40.7, -74.0),
    (40.7, -74.0, 40.8, -74.0),
    (0.0, 0.0, 0.0, 180.0),
    (None, -74.0, 40.8, -74.0),
    (float("nan"), -74.0, 40.8, -74.0),
]
EXPECTED_KM = [0.0, 11.119493, 20015.086796, None, None]


def test_haversine_native(spark):
    df = spark.createDataFrame(POINTS, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(geo.haversine_km("a", "b", "c", "d")).collect()]
    for g, e in zip(got, EXPECTED_KM):
        assert (g is None and e is None) or g == pytest.approx(e, abs=1e-6)


def test_haversine_udf_matches_native(spark):
    df = spark.createDataFrame(POINTS, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(geo.haversine_km_udf("a", "b", "c", "d")).collect()]
    for g, e in zip(got, EXPECTED_KM):
        assert (g is None and e is None) or g == pytest.approx(e, abs=1e-6)


def test_congestion_flag_edges(spark):
    df = spark.createDataFrame([(10.0, 1.0), (9.9, 1.0), (9.9, 0.99), (None, 5.0)], "s double, k double")
    got = [r[0] for r in df.select(geo.congestion_flag(F.col("s"), F.col("k"))).collect()]
    assert got == [0, 1, 0, 0]


def test_strict_parsing(spark):
    df = spark.createDataFrame([("12",), ("1.5",), (" 5",), ("1.2.3",), ("N/A",), ("-0",), (None,)], "v string")
    ints = [r[0] for r in df.select(parsing.parse_int("v")).collect()]
    assert ints == [12, None, None, None, None, 0, None]
    doubles = [r[0] for r in df.select(parsing.parse_double("v")).collect()]
    assert doubles == [12.0, 1.5, None, None, None, 0.0, None]
    ts = spark.createDataFrame(
        [("2024-01-02 03:04:05",), ("01/02/2024 03:04:05 AM",), ("2024-02-30 10:00:00",), ("?",)], "v string"
    )
    got = [r[0] for r in ts.select(parsing.parse_timestamp("v")).collect()]
    assert got == [TS(2024, 1, 2, 3, 4, 5), None, None, None]


def test_lookup_id_trims_and_rejects_text(spark):
    df = spark.createDataFrame([(" 57 ",), ("1",), ("x",), ("1.0",), (None,)], "v string")
    assert [r[0] for r in df.select(parsing.lookup_id("v")).collect()] == [57, 1, None, None, None]


def test_composite_column_builders(spark):
    df = spark.createDataFrame(
        [(TS(2024, 1, 13, 9, 0), TS(2024, 1, 13, 9, 30), 10.0, 5.0)], "p timestamp_ntz, d timestamp_ntz, km double, gc double"
    )
    out = df.withColumns(tm.trip_duration("p", "d")).withColumns(tm.calendar_parts("p")).withColumns(tm.weekday_flags("p"))
    out = out.withColumns(geo.speed_and_pace(F.col("km"), F.col("duration_hours"))).withColumns(
        geo.detour_metrics(F.col("km"), F.col("gc"))
    )
    r = out.first()
    assert (r.duration_minutes, r.duration_hours, r.pickup_day, r.pickup_hour) == (30.0, 0.5, 13, 9)
    assert (r.weekday, r.is_weekend, r.speed_kmh, r.duration_per_km) == ("Sat", 1, 20.0, 3.0)
    assert (r.distance_gap_km, r.detour_ratio) == (5.0, 2.0)
