import datetime

import pytest

from helpers import TS, legacy_df, legacy_trip, recent_df, recent_trip, zones_df
from tripframe.operators import demand, fares, filters, mobility, profile, zones


def test_hour_window_wraps_midnight(spark):
    rows = [recent_trip(tpep_pickup_datetime=TS(2024, 5, 1, h, 10)) for h in range(24)]
    rows.append(recent_trip(tpep_pickup_datetime=TS(2023, 5, 1, 23, 0)))  # other year
    rows.append(recent_trip(tpep_pickup_datetime=None))
    got = filters.in_hour_window(recent_df(spark, rows), 2024, 22, 4).collect()
    assert sorted(r.tpep_pickup_datetime.hour for r in got) == [0, 1, 22, 23]


def test_day_window_keeps_every_month(spark):
    rows = [
        recent_trip(tpep_pickup_datetime=TS(2024, 1, 12, 9)),
        recent_trip(tpep_pickup_datetime=TS(2024, 6, 12, 9)),
        recent_trip(tpep_pickup_datetime=TS(2024, 6, 15, 9)),
    ]
    assert filters.in_day_window(recent_df(spark, rows), 12).count() == 2


def test_bounding_box_bounds(spark):
    rows = [
        legacy_trip(pickup_latitude=40.50),
        legacy_trip(pickup_latitude=40.95),
        legacy_trip(pickup_latitude=40.951),
        legacy_trip(pickup_latitude=None),
        legacy_trip(pickup_latitude=float("nan")),
        legacy_trip(pickup_latitude=0.0, pickup_longitude=0.0),
    ]
    got = filters.within_bounding_box(legacy_df(spark, rows)).collect()
    assert sorted(r.pickup_latitude for r in got) == [40.50, 40.95]


def test_min_displacement_is_strict_and_drops_nan(spark):
    rows = [
        legacy_trip(dropoff_latitude=40.75, dropoff_longitude=-73.98),  # same point
        legacy_trip(dropoff_latitude=float("nan")),
        legacy_trip(),
    ]
    assert filters.min_displacement(legacy_df(spark, rows)).count() == 1


def test_demand_counts_vendors_but_shares_over_all_rows(spark):
    rows = [recent_trip(VendorID=1), recent_trip(VendorID=None)]
    df = recent_df(spark, rows)
    a2 = demand.hourly_demand(df, days=(12,)).collect()
    assert len(a2) == 1 and a2[0].trips == 1 and a2[0].trip_share_in_personal_window == 50.0
    v1 = demand.busiest_hours_sql(spark, df, days=(12,)).collect()
    assert v1[0].trips == 2


def test_demand_validity(spark):
    rows = [
        recent_trip(),
        recent_trip(tpep_dropoff_datetime=TS(2024, 3, 12, 8, 0, 0)),  # zero duration
        recent_trip(trip_distance=0.0),
        recent_trip(total_amount=-3.0),
        recent_trip(tpep_pickup_datetime=TS(2024, 3, 14, 8, 0, 0)),  # day 14
        recent_trip(tpep_pickup_datetime=TS(2009, 3, 12, 8, 0, 0), tpep_dropoff_datetime=TS(2009, 3, 12, 8, 9)),
    ]
    assert filters.valid_demand_trips(recent_df(spark, rows)).count() == 2


def test_busiest_hours_order_and_limit(spark):
    rows = []
    for h in range(12):
        for _ in range(h + 1):
            rows.append(recent_trip(tpep_pickup_datetime=TS(2024, 3, 12, h, 0), tpep_dropoff_datetime=TS(2024, 3, 12, h, 20)))
    got = demand.busiest_hours(recent_df(spark, rows), days=(12,), k=10).collect()
    assert [r.pickup_hour for r in got] == list(range(11, 1, -1))
    assert got[0].time_band == "Morning"


def test_percentiles_are_observed_values(spark):
    rows = [
        recent_trip(tpep_pickup_datetime=TS(2024, 3, 12, 8, 0), tpep_dropoff_datetime=TS(2024, 3, 12, 8, m))
        for m in (1, 2, 3, 4)
    ]
    r = mobility.duration_percentiles(recent_df(spark, rows)).first()
    assert (r.trips, r.median_duration_minutes, r.p90_duration_minutes) == (4, 2.0, 4.0)
    # Nine trips of one minute and one of four: the ninth of ten is still a short one.
    r = mobility.duration_percentiles(recent_df(spark, rows[:1] * 9 + rows[3:])).first()
    assert (r.trips, r.median_duration_minutes, r.p90_duration_minutes) == (10, 1.0, 1.0)


def test_aggregate_speed_differs_from_mean_speed(spark):
    km = 10 / 1.60934
    rows = [
        recent_trip(trip_distance=km, tpep_dropoff_datetime=TS(2024, 3, 12, 9, 0)),
        recent_trip(trip_distance=km, tpep_dropoff_datetime=TS(2024, 3, 12, 8, 15)),
    ]
    r = mobility.aggregate_speed(recent_df(spark, rows)).first()
    assert r.avg_speed_kmh == pytest.approx(25.0) and r.agg_speed_kmh == pytest.approx(16.0)


def test_hourly_mobility_measures_by_hand(spark):
    # Both trips go a tenth of a degree due north: 6371 * pi / 1800 = 11.119493 km.
    ends = dict(pickup_latitude=40.7, pickup_longitude=-73.9, dropoff_latitude=40.8, dropoff_longitude=-73.9)
    km = 12 / 1.60934
    rows = [
        legacy_trip(**ends, trip_distance=km, tpep_pickup_datetime=TS(2015, 3, 12, 12, 0), tpep_dropoff_datetime=TS(2015, 3, 12, 12, 30)),
        legacy_trip(**ends, trip_distance=km, tpep_pickup_datetime=TS(2015, 3, 12, 12, 0), tpep_dropoff_datetime=TS(2015, 3, 12, 13, 30)),
    ]
    trips = legacy_df(spark, rows)
    want = (12, 2, 60.0, 30.0, 90.0, 16.0, 12.0, 11.119493, 0.880507, 1.079185, 0.5)
    for report in (mobility.hourly_mobility(trips), mobility.hourly_mobility_sql(spark, trips)):
        assert [tuple(r) for r in report.collect()] == [pytest.approx(want, abs=1e-6)]
    slow, fast = mobility.slowest_trips(trips, k=1).first(), mobility.fastest_trips(trips, k=1).first()
    assert slow.duration_per_km == pytest.approx(7.5) and fast.speed_kmh == pytest.approx(24.0)


def test_motion_metrics_null_ratios(spark):
    rows = [legacy_trip(trip_distance=0.0), legacy_trip(tpep_dropoff_datetime=TS(2015, 3, 12, 12, 0, 0))]
    got = mobility.trip_motion_metrics(legacy_df(spark, rows)).collect()
    assert got[0].duration_per_km is None and got[0].congestion_candidate == 0
    assert got[1].speed_kmh is None and got[1].congestion_candidate == 0


def test_mobility_plan_stays_native(spark):
    rows = [legacy_trip()]
    plan = mobility.hourly_mobility(legacy_df(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_udf_count_matches_native_trips(spark, data_dir):
    legacy = spark.read.parquet(f"{data_dir}/taxi_trips_legacy.parquet")
    native = {r.pickup_hour: r.trips for r in mobility.hourly_mobility(legacy).collect()}
    udf = {r.pickup_hour: r["count"] for r in mobility.hourly_motion_counts(legacy).collect()}
    assert native == udf


def test_correlation_null_handling(spark):
    rows = [
        recent_trip(trip_distance=1.0, fare_amount=2.0),
        recent_trip(trip_distance=2.0, fare_amount=4.0),
        recent_trip(trip_distance=3.0, fare_amount=6.0),
        recent_trip(trip_distance=4.0, fare_amount=None),
    ]
    df = recent_df(spark, rows)
    pairs = (("trip_distance", "fare_amount"),)
    assert fares.correlations(df, pairs, nulls="zero").first().pearson_r == pytest.approx(-0.2)
    assert fares.correlations(df, pairs, nulls="drop").first().pearson_r == pytest.approx(1.0)
    constant = recent_df(spark, [recent_trip(trip_distance=1.0, extra=0.5), recent_trip(trip_distance=2.0, extra=0.5)])
    assert fares.correlations(constant, (("trip_distance", "extra"),)).first().pearson_r is None
    assert fares.correlations(df.limit(0), pairs).first().pearson_r is None


def test_lookup_coverage_counts_each_trip_once(spark):
    trips = recent_df(spark, [recent_trip(PULocationID=k) for k in (1, 1, 9, None)])
    lookup = zones_df(spark, [("1", "B", "Z", "S"), ("1", "B", "Z", "S"), ("x", "B", "Y", "S")])
    r = zones.lookup_coverage(trips, lookup).first()
    assert (r.total_rows, r.matched_rows, r.joinability_percentage) == (4, 2, 50.0)
    empty = zones.lookup_coverage(trips.limit(0), lookup).first()
    assert empty.total_rows == 0 and empty.joinability_percentage is None


def test_zone_lookup_clean_picks_smallest_non_null(spark):
    lookup = zones_df(
        spark,
        [(" 57 ", "Queens", "B", "Core"), ("57", "Queens", "A", None), ("58", None, "C", "N/A"), ("58", "X", "C", "N/A")],
    )
    got = {r.LocationID: (r.Borough, r.Zone, r.service_zone) for r in zones.zone_lookup_clean(lookup).collect()}
    assert got == {57: ("Queens", "A", None), 58: ("X", "C", "N/A")}


def test_pair_count_join_strategies_agree(spark):
    trips = recent_df(spark, [recent_trip(PULocationID=k, RatecodeID=k) for k in (1, 1, 2, 3, 4)])
    lookup = zones_df(spark, [("1", "B", "One", "S"), ("1", "B", "One", "S"), ("2", "B", "Two", "S"), ("3", "B", "Two", "S")])
    merge = zones.trips_by_zone(trips, lookup, key="RatecodeID", strategy="merge")
    bcast = zones.trips_by_zone(trips, lookup, key="RatecodeID", strategy="broadcast")
    expected = {"One": 4, "Two": 2}
    assert {r.Zone: r["count"] for r in merge.collect()} == expected
    assert {r.Zone: r["count"] for r in bcast.collect()} == expected
    assert "SortMergeJoin" in merge._jdf.queryExecution().executedPlan().toString()


def test_top_pickup_zones_skip_unknown_ids(spark):
    trips = recent_df(spark, [recent_trip(PULocationID=k) for k in (99, 99, 99, 1, 2, 2)])
    lookup = zones_df(spark, [("1", "B", "One", "S"), ("2", "B", None, "S")])
    got = [(r.PULocationID, r.Zone, r["count"]) for r in zones.top_pickup_zones(trips, lookup).collect()]
    assert got == [(2, None, 2), (1, "One", 1)]


def test_top_routes_ties_and_nulls(spark):
    rows = [recent_trip(PULocationID=a, DOLocationID=b) for a, b in ((2, 1), (1, 2), (1, 2), (2, 1), (3, 3))]
    got = [(r.PULocationID, r.DOLocationID, r["count"]) for r in zones.top_routes(recent_df(spark, rows), k=2).collect()]
    assert got == [(1, 2, 2), (2, 1, 2)]


def test_zone_flows_run_up_over_the_day(spark):
    def trip(a, b, start, end):
        return recent_trip(PULocationID=a, DOLocationID=b, tpep_pickup_datetime=start, tpep_dropoff_datetime=end)

    rows = [
        trip(1, 2, TS(2024, 3, 12, 8, 50), TS(2024, 3, 12, 9, 10)),
        trip(1, 1, TS(2024, 3, 12, 8, 0), TS(2024, 3, 12, 8, 5)),
        trip(2, 1, TS(2024, 3, 12, 23, 50), TS(2024, 3, 13, 0, 10)),
    ]
    got = zones.zone_flow_balance(recent_df(spark, rows)).collect()
    assert sorted((r.zone_id, r.flow_date.day, *r[2:]) for r in got) == [
        (1, 12, 8, 2, 1, -1, -1),
        (1, 13, 0, 0, 1, 1, 1),
        (2, 12, 9, 0, 1, 1, 1),
        (2, 12, 23, 1, 0, -1, 0),
    ]


def test_profile_on_empty_table(spark):
    empty = recent_df(spark, [])
    rows = profile.null_profile_of(empty).collect()
    assert rows and all(r.null_percentage is None and r.null_count == 0 for r in rows)
    counts = profile.negative_amount_count({"2024": empty}).collect()
    assert counts[0].negative_total_amount == 0


def test_hourly_share_comparison_has_all_hours(spark):
    older = legacy_df(spark, [legacy_trip()])
    newer = recent_df(spark, [recent_trip(), recent_trip(tpep_pickup_datetime=None)])
    got = profile.hourly_share_comparison(spark, older, newer).collect()
    assert len(got) == 24
    at = {r.pickup_hour: r for r in got}
    assert at[12].share_2015 == 100.0 and at[8].share_2024 == 100.0 and at[0].share_change == 0.0


def test_weekday_hour_demand_null_group(spark):
    rows = [recent_trip(), recent_trip(tpep_pickup_datetime=None)]
    got = {(r.weekday, r.pickup_hour): r for r in demand.weekday_hour_demand(recent_df(spark, rows)).collect()}
    assert got[(None, None)].is_weekend is None and got[("Tue", 8)].is_weekend == 0
    assert isinstance(got[("Tue", 8)].trips, int)


def test_calendar_enrichment(spark):
    got = demand.trip_calendar_enrichment(recent_df(spark, [recent_trip(tpep_pickup_datetime=TS(2024, 1, 13, 23, 0))])).first()
    assert (got.weekday, got.is_weekend, got.time_band, got.pickup_date) == ("Sat", 1, "Late", datetime.date(2024, 1, 13))


def test_generic_counts_and_share(spark):
    rows = [recent_trip(PULocationID=1), recent_trip(PULocationID=2, VendorID=None), recent_trip(PULocationID=2)]
    df = recent_df(spark, rows)
    assert demand.row_count(df).first().total_rows == 3
    assert demand.distinct_pickup_zones(df, ["VendorID"]).where("VendorID = 1").first().unique_pickup_zones == 2
    share = demand.trip_share(df, ["PULocationID"]).collect()
    assert {r.PULocationID: round(r.trip_share_in_personal_window, 4) for r in share} == {1: 33.3333, 2: 33.3333}
    renamed = filters.project_rename(df, ["PULocationID"], {"PULocationID": "zone"})
    assert renamed.columns == ["zone"]


def _executed(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_paid_filter_reaches_the_scan(spark, data_dir):
    trips = spark.read.parquet(f"{data_dir}/taxi_trips.parquet")
    plan = _executed(filters.paid_trips(trips).select("RatecodeID"))
    assert "GreaterThan(trip_distance,0.0)" in plan and "IsNotNull(fare_amount)" in plan
    assert "ReadSchema: struct<trip_distance:double,RatecodeID:int,fare_amount:double>" in plan


def test_top_zones_broadcast_the_checked_lookup(spark, data_dir):
    trips = spark.read.parquet(f"{data_dir}/taxi_trips.parquet")
    lookup = spark.read.parquet(f"{data_dir}/taxi_zones.parquet")
    plan = _executed(zones.top_pickup_zones(trips, lookup))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_hot_zone_counts_stay_exact(spark):
    # A third of the made-up trips start in one zone.
    rows = [recent_trip(PULocationID=161) for _ in range(30)] + [recent_trip(PULocationID=k) for k in range(1, 61)]
    df = recent_df(spark, rows).repartition(7)
    lookup = zones_df(spark, [(str(k), "B", f"Z{k}", "S") for k in range(1, 266)])
    top = zones.top_pickup_zones(df, lookup, k=1).first()
    assert (top.PULocationID, top["count"]) == (161, 30)
    assert zones.lookup_coverage(df, lookup).first().matched_rows == 90


def test_displacement_threshold_is_exclusive(spark):
    from tripframe.functions import geo

    df = legacy_df(spark, [legacy_trip(dropoff_latitude=40.7518, dropoff_longitude=-73.98)])
    d = df.select(geo.haversine_km()).first()[0]
    assert filters.min_displacement(df, km=d).count() == 0
    assert filters.min_displacement(df, km=d - 1e-9).count() == 1


def test_dataframe_and_sql_busiest_hours_agree_without_null_vendors(spark, data_dir):
    trips = spark.read.parquet(f"{data_dir}/taxi_trips.parquet").where("VendorID IS NOT NULL")
    shared = ["pickup_date", "pickup_hour", "trips", "unique_pickup_zones", "avg_passenger_count",
              "avg_duration_minutes", "avg_trip_distance", "avg_total_amount", "total_revenue"]
    frame = demand.busiest_hours(trips).select(shared).collect()
    sql = demand.busiest_hours_sql(spark, trips).select(shared).collect()
    assert [tuple(r) for r in frame] == [tuple(r) for r in sql]


def test_bounded_broadcast_falls_back_to_a_shuffle_join(spark):
    from tripframe.operators.joins import bounded_broadcast

    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k long, v string")
    with_hint = big.join(bounded_broadcast(small, max_rows=10), "k")
    without = big.join(bounded_broadcast(small, max_rows=2), "k")
    assert "BroadcastHashJoin" in _executed(with_hint)
    assert "broadcast" not in without._jdf.queryExecution().analyzed().toString().lower()
    assert sorted(r.k for r in without.collect()) == [1, 2, 3]


def _child_of(plan: str, node: str, depth: int = 1) -> str:
    """The plan lines up to ``depth`` levels below the first ``node``."""
    lines = plan.splitlines()
    at = next(i for i, line in enumerate(lines) if node in line)
    return "\n".join(lines[at + 1 : at + 1 + depth])


def test_share_window_sees_aggregated_rows_only(spark, data_dir):
    trips = spark.read.parquet(f"{data_dir}/taxi_trips.parquet")
    plan = _executed(demand.hourly_demand(trips))
    assert "HashAggregate" in _child_of(plan, "Exchange SinglePartition")


def test_lookup_joins_take_aggregated_trips(spark, data_dir):
    trips = spark.read.parquet(f"{data_dir}/taxi_trips.parquet")
    lookup = spark.read.parquet(f"{data_dir}/taxi_zones.parquet")
    for df in (zones.top_pickup_zones(trips, lookup), zones.lookup_coverage(trips, lookup)):
        assert "HashAggregate" in _child_of(_executed(df), "BroadcastHashJoin")
    merge = _executed(zones.trips_by_zone(trips, lookup, key="RatecodeID", strategy="merge"))
    assert "HashAggregate" in _child_of(merge, "SortMergeJoin", depth=2)  # below the join's sort
