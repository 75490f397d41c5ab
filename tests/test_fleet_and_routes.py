"""Fleet, route, forecast and storage operators on made-up trips with results worked out by hand."""

import datetime
import random
from itertools import product
from math import inf

import pytest
from pyspark.sql import functions as F

from helpers import TS, legacy_df, legacy_trip, recent_df, recent_trip, same_rows
from tripframe.operators import forecasts, routes
from tripframe.operators.fleet import shared_ride_potential, taxis_under_way
from tripframe.operators.hotspots import KM_PER_LATITUDE, KM_PER_LONGITUDE, pickup_hotspots
from tripframe.operators.joins import spread_join
from tripframe.sources.placed import store_by_location, stored_files


def ride(pickup, dropoff, **values):
    return recent_trip(tpep_pickup_datetime=pickup, tpep_dropoff_datetime=dropoff, **values)


def test_taxis_under_way_count_whole_minutes(spark):
    day = datetime.datetime(2024, 3, 12)

    def at(text, days=0):
        return day + datetime.timedelta(days=days, **dict(zip(("hours", "minutes", "seconds"), map(int, text.split(":")), strict=True)))

    trips = [
        ride(at("10:00:00"), at("10:02:00")),
        ride(at("10:00:30"), at("10:02:01")),
        ride(at("10:00:01"), at("10:01:00")),
        ride(at("10:00:30"), at("10:02:01")),  # the same record again is no second taxi
        ride(at("10:01:00"), at("10:05:00"), total_amount=-5.0),
        ride(at("11:00:00"), at("11:00:00")),
        ride(at("12:00:00"), at("11:00:00")),
        ride(at("23:58:30"), at("00:01:00", days=2)),
    ]
    got = {r.minute: r.taxis for r in taxis_under_way(recent_df(spark, trips)).collect()}
    assert {m: n for m, n in got.items() if m < at("12:00:00")} == {at("10:00:00"): 1, at("10:01:00"): 2, at("10:02:00"): 1}
    late = sorted(m for m in got if m > at("12:00:00"))
    assert late[0] == at("23:59:00") and late[-1] == at("00:00:00", days=2) and len(late) == 1442
    assert taxis_under_way(recent_df(spark, trips).where("false")).collect() == []


def test_shared_rides_pair_trips_that_leave_together(spark):
    def route(zone, *minutes):
        return [ride(TS(2024, 3, 12, 23) + datetime.timedelta(minutes=m), TS(2024, 3, 13, 9), PULocationID=zone, DOLocationID=zone, tip_amount=float(i)) for i, m in enumerate(minutes)]

    trips = route(1, 0, 8, 16, 24) + route(2, 0, 8, 16) + route(3, 55, 65) + route(4, 0, 11) + route(5, 3, 3, 3, 3, 3)
    rows = [tuple(r) for r in shared_ride_potential(recent_df(spark, trips)).collect()]
    assert sorted(rows) == [(1, 1, 4, 2, 2), (2, 2, 3, 1, 2), (3, 3, 2, 1, 1), (4, 4, 2, 0, 2), (5, 5, 5, 2, 3)]


def test_trips_beside_the_median_of_their_route(spark):
    start = TS(2024, 3, 12, 8)
    trips = [ride(start, start + datetime.timedelta(minutes=m), fare_amount=f) for m, f in ((10, 8.0), (20, 4.0), (30, 2.0), (60, 2.0))]
    trips += [ride(start, start + datetime.timedelta(minutes=7), PULocationID=9), ride(start, start), ride(start, start + datetime.timedelta(minutes=5), fare_amount=0.0)]
    rows = routes.trip_route_comparison(recent_df(spark, trips)).select("PULocationID", "route_trips", "median_duration_minutes", "median_fare_amount", "duration_ratio", "fare_ratio")
    assert same_rows(rows.collect(), [(1, 4, 20.0, 2.0, 0.5, 4.0), (1, 4, 20.0, 2.0, 1.0, 2.0), (1, 4, 20.0, 2.0, 1.5, 1.0), (1, 4, 20.0, 2.0, 3.0, 1.0), (9, 1, 7.0, 10.0, 1.0, 1.0)])


def test_spread_join_keeps_every_row_of_a_busy_key(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") < 900, 1).otherwise(F.col("id")).alias("key"))
    groups = rows.groupBy("key").agg(F.count("*").alias("n"))
    for limit in (10, 1_000_000):
        joined = spread_join(rows, groups, ["key"], parts=4, max_rows=limit)
        assert joined.columns == ["key", "id", "n"]
        assert joined.agg(F.count("*"), F.sum("n"), F.countDistinct("id")).first() == (1000, 900 * 900 + 100, 1000)


def test_fastest_ways_equal_shortest_paths(spark):
    rng = random.Random(3)
    zones = range(1, 15)
    direct = {(a, b): rng.randrange(1, 60) for a, b in product(zones, zones) if a != b and rng.random() < 0.25}
    best = {pair: (direct.get(pair, inf), 1) for pair in product(zones, zones)}
    for via, a, b in product(zones, zones, zones):
        seconds, rides = (x + y for x, y in zip(best[a, via], best[via, b], strict=True))
        best[a, b] = min(best[a, b], (seconds, rides))
    expected = {p: v for p, v in best.items() if p[0] != p[1] and v[0] < inf}
    df = spark.createDataFrame([(*p, s) for p, s in direct.items()], "from_zone int, to_zone int, direct_seconds long")
    rows = routes.fastest_ways(df).collect()
    assert {(r.from_zone, r.to_zone): (r.fastest_seconds, r.rides) for r in rows} == expected
    for r in rows:
        assert r.direct_seconds == direct.get((r.from_zone, r.to_zone))
        assert (r.way[0], r.way[-1], len(r.way)) == (r.from_zone, r.to_zone, r.rides + 1)
        assert sum(direct[step] for step in zip(r.way, r.way[1:], strict=False)) == r.fastest_seconds
    assert routes.fastest_ways(df.where("false")).collect() == []


def test_ways_are_compared_without_sorting_them(spark, capsys):
    ways = spark.createDataFrame([(1, 3, (9, 2, [1, 2, 3])), (1, 4, (8, 2, [1, 5, 4])), (1, 6, (8, 2, [1, 2, 6]))], "from_zone int, to_zone int, best struct<seconds:long,rides:int,zones:array<int>>")
    steps = spark.createDataFrame([(3, 7, 1), (4, 7, 1), (6, 7, 1), (3, 1, 1), (4, 8, 2**40)], "via int, next int, more long")
    longer = routes.longer_ways(ways, steps)
    assert {(r.from_zone, r.to_zone, *r.found[:2], *r.found.zones) for r in longer.collect()} == {(1, 7, 9, 3, 1, 2, 6, 7), (1, 8, 8 + 2**40, 3, 1, 5, 4, 8)}
    longer.explain()
    assert "SortAggregate" not in capsys.readouterr().out


def test_forecast_is_the_mean_of_four_weeks(spark):
    first = TS(2024, 3, 4, 8, 30)
    trips = [ride(first, first)] * 3 + [ride(first + datetime.timedelta(weeks=2), first)] + [ride(TS(2024, 12, 31, 8), first), ride(TS(2023, 12, 31, 8), first)]
    rows = {(r.pickup_date, r.pickup_hour): (r.trips, r.expected_trips) for r in forecasts.zone_demand_forecast(recent_df(spark, trips)).collect()}
    assert rows[datetime.date(2024, 4, 1), 8] == (0, 1.0)
    assert rows[datetime.date(2024, 3, 4), 8] == (3, 0.0)
    assert rows[datetime.date(2025, 1, 7), 8] == (None, 0.25)
    assert max(rows)[0] == datetime.date(2025, 1, 7)
    assert len(rows) == 9


def test_durations_are_learned_from_earlier_trips_only(spark, data_dir):
    trips = forecasts.timed_trips(spark.read.parquet(f"{data_dir}/taxi_trips.parquet"))
    earlier, later = trips.where("month(tpep_pickup_datetime) < 10"), trips.where("month(tpep_pickup_datetime) >= 10")
    learned = forecasts.learn_durations(earlier)
    rows = forecasts.estimate_durations(later, learned)
    typical = earlier.agg(F.percentile("duration_minutes", 0.5)).first()[0]

    def error(estimate):
        return F.percentile(F.abs(F.col("duration_minutes") - estimate), 0.5)

    own, plain, least, n = rows.agg(error(F.col("estimated_minutes")), error(F.lit(typical)), F.min("estimated_minutes"), F.count("estimated_minutes")).first()
    assert own <= 0.8 * plain
    assert least > 0 and n == later.count()
    odd = later.limit(1).withColumns({"trip_distance": F.lit(1e9), "passenger_count": F.lit(None).cast("int"), "PULocationID": F.lit(-1)})
    assert forecasts.estimate_durations(odd, learned).first().estimated_minutes > 0
    assert forecasts.estimate_durations(odd, forecasts.learn_durations(earlier.where("false"))).first().estimated_minutes > 0


def test_hotspots_lie_in_the_middle_of_their_pickups(spark, data_dir):
    trips = spark.read.parquet(f"{data_dir}/taxi_trips_legacy.parquet")
    inside = trips.where("pickup_latitude BETWEEN 40.5 AND 40.95 AND pickup_longitude BETWEEN -74.25 AND -73.7").select("pickup_longitude", "pickup_latitude").collect()
    centres = pickup_hotspots(trips).collect()
    assert [c.hotspot for c in centres] == list(range(1, 11))
    assert sum(c.trips for c in centres) == len(inside)
    points = [(x * KM_PER_LONGITUDE, y * KM_PER_LATITUDE) for x, y in inside]
    places = [(c.longitude * KM_PER_LONGITUDE, c.latitude * KM_PER_LATITUDE) for c in centres]
    groups = [[] for _ in places]
    for x, y in points:
        groups[min(range(10), key=lambda i: (x - places[i][0]) ** 2 + (y - places[i][1]) ** 2)].append((x, y))
    for (x, y), group, centre in zip(places, groups, centres, strict=True):
        assert abs(centre.trips - len(group)) <= 1
        assert ((sum(p[0] for p in group) / len(group) - x) ** 2 + (sum(p[1] for p in group) / len(group) - y) ** 2) ** 0.5 <= 0.05


@pytest.mark.parametrize("places", [0, 1, 3, 12])
def test_few_positions_are_their_own_hotspots(spark, places):
    trips = [legacy_trip(pickup_latitude=40.6 + i / 100) for i in range(places) for _ in range(i + 1)] + [legacy_trip(pickup_latitude=0.0)]
    centres = pickup_hotspots(legacy_df(spark, trips)).collect()
    assert len(centres) == min(places, 10)
    assert sum(c.trips for c in centres) == places * (places + 1) // 2
    assert [c.trips for c in centres] == sorted((c.trips for c in centres), reverse=True)


def test_a_small_area_needs_few_files(spark, data_dir, scratch):
    trips = spark.read.parquet(f"{data_dir}/taxi_trips_legacy.parquet")
    for _ in range(2):  # the second run replaces the first
        store_by_location(trips, scratch)
    assert spark.read.parquet(scratch).exceptAll(trips).isEmpty() and spark.read.parquet(scratch).count() == trips.count()
    files = stored_files(spark, scratch).toPandas()
    pickups = trips.select("pickup_latitude", "pickup_longitude").toPandas().to_numpy()
    total = len(pickups)
    assert files.trips.sum() == total and files.trips.min() >= 1 and files.trips.max() <= -(-total // 50)
    extra = 0
    for latitude, longitude in pickups[::25]:
        near = (abs(pickups[:, 0] - latitude) <= 0.005) & (abs(pickups[:, 1] - longitude) <= 0.005)
        meet = (files.max_latitude >= latitude - 0.005) & (files.min_latitude <= latitude + 0.005)
        meet &= (files.max_longitude >= longitude - 0.005) & (files.min_longitude <= longitude + 0.005)
        extra += files.trips[meet].sum() - near.sum()
    assert extra / len(pickups[::25]) <= 0.07 * total


def test_few_trips_still_have_small_files(spark, scratch):
    trips = legacy_df(spark, [legacy_trip()] * 3 + [legacy_trip(pickup_latitude=0.0, pickup_longitude=0.0)])
    store_by_location(trips, scratch)
    assert sorted(r.trips for r in stored_files(spark, scratch).collect()) == [1, 1, 1, 1]
