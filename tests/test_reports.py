"""Each report job against the DuckDB SQL that states its result."""

import os

import duckdb
import pytest

from helpers import same_rows
from tripframe.plans import all_jobs, archive, demand, fares, feed, fleet, mobility, profile, routes, streams, zones

CASES = [
    (demand.busiest_hours, demand.BUSIEST_HOURS_SQL),
    (demand.busiest_hours_sql, demand.BUSIEST_HOURS_SQL_FORM_SQL),
    (demand.hourly_demand, demand.HOURLY_DEMAND_SQL),
    (demand.time_band_summary, demand.TIME_BAND_SUMMARY_SQL),
    (demand.weekend_band_summary, demand.WEEKEND_BAND_SUMMARY_SQL),
    (demand.weekday_hour_demand, demand.WEEKDAY_HOUR_DEMAND_SQL),
    (demand.monthly_trip_summary, demand.MONTHLY_TRIP_SUMMARY_SQL),
    (demand.zone_daily_demand, demand.ZONE_DAILY_DEMAND_SQL),
    (demand.trip_calendar_enrichment, demand.TRIP_CALENDAR_ENRICHMENT_SQL),
    (demand.valid_demand_trips, demand.VALID_DEMAND_TRIPS_SQL),
    (demand.in_hour_window, demand.IN_HOUR_WINDOW_SQL),
    (demand.in_day_window, demand.IN_DAY_WINDOW_SQL),
    (demand.paid_trips, demand.PAID_TRIPS_SQL),
    (demand.negative_amount_trips, demand.NEGATIVE_AMOUNT_TRIPS_SQL),
    (mobility.hourly_mobility, mobility.HOURLY_MOBILITY_SQL),
    (mobility.hourly_mobility_sql, mobility.HOURLY_MOBILITY_SQL),
    (mobility.hourly_mobility_all_hours, mobility.HOURLY_MOBILITY_ALL_HOURS_SQL),
    (mobility.hourly_motion_counts, mobility.HOURLY_MOTION_COUNTS_SQL),
    (mobility.slowest_trips, mobility.SLOWEST_TRIPS_SQL),
    (mobility.fastest_trips, mobility.FASTEST_TRIPS_SQL),
    (mobility.trip_motion_metrics, mobility.TRIP_MOTION_METRICS_SQL),
    (mobility.valid_motion_trips, mobility.VALID_MOTION_TRIPS_SQL),
    (mobility.within_bounding_box, mobility.WITHIN_BOUNDING_BOX_SQL),
    (mobility.min_displacement, mobility.MIN_DISPLACEMENT_SQL),
    (mobility.duration_percentiles, mobility.DURATION_PERCENTILES_SQL),
    (mobility.aggregate_speed, mobility.AGGREGATE_SPEED_SQL),
    (mobility.congestion_share, mobility.CONGESTION_SHARE_SQL),
    (zones.zone_lookup_clean, zones.ZONE_LOOKUP_CLEAN_SQL),
    (zones.lookup_coverage, zones.LOOKUP_COVERAGE_SQL),
    (zones.top_pickup_zones, zones.TOP_PICKUP_ZONES_SQL),
    (zones.trips_by_zone_shuffle_join, zones.TRIPS_BY_ZONE_SHUFFLE_JOIN_SQL),
    (zones.trips_by_pickup_zone, zones.TRIPS_BY_PICKUP_ZONE_SQL),
    (zones.top_routes, zones.TOP_ROUTES_SQL),
    (zones.top_routes_named, zones.TOP_ROUTES_NAMED_SQL),
    (zones.congestion_by_pickup_zone, zones.CONGESTION_BY_PICKUP_ZONE_SQL),
    (zones.zone_flow_balance, zones.ZONE_FLOW_BALANCE_SQL),
    (fares.rate_code_counts, fares.RATE_CODE_COUNTS_SQL),
    (fares.rate_code_counts_sql, fares.RATE_CODE_COUNTS_SQL),
    (fares.rate_code_share_by_era, fares.RATE_CODE_SHARE_BY_ERA_SQL),
    (fares.avg_tip_by_vendor, fares.AVG_TIP_BY_VENDOR_SQL),
    (fares.avg_tip_by_vendor_band, fares.AVG_TIP_BY_VENDOR_BAND_SQL),
    (fares.fare_correlations, fares.FARE_CORRELATIONS_SQL),
    (fares.fare_correlations_drop_nulls, fares.FARE_CORRELATIONS_DROP_NULLS_SQL),
    (fares.payment_type_tips, fares.PAYMENT_TYPE_TIPS_SQL),
    (profile.null_profile, profile.NULL_PROFILE_SQL),
    (profile.hour_distribution, profile.HOUR_DISTRIBUTION_SQL),
    (profile.day_distribution, profile.DAY_DISTRIBUTION_SQL),
    (profile.negative_amount_count, profile.NEGATIVE_AMOUNT_COUNT_SQL),
    (profile.longest_distance_trips, profile.LONGEST_DISTANCE_TRIPS_SQL),
    (profile.longest_duration_trips, profile.LONGEST_DURATION_TRIPS_SQL),
    (profile.negative_amount_sample, profile.NEGATIVE_AMOUNT_SAMPLE_SQL),
    (profile.hourly_share_comparison, profile.HOURLY_SHARE_COMPARISON_SQL),
    (profile.trip_profile_report, profile.TRIP_PROFILE_REPORT_SQL),
    (feed.read_trips_zone_layout, feed.READ_TRIPS_ZONE_LAYOUT_SQL),
    (feed.read_trips_coordinate_layout, feed.READ_TRIPS_COORDINATE_LAYOUT_SQL),
    (feed.read_trips_as_strings, feed.READ_TRIPS_AS_STRINGS_SQL),
    (feed.feed_layout_check, feed.FEED_LAYOUT_CHECK_SQL),
    (feed.quarantine_bad_lines, feed.QUARANTINE_BAD_LINES_SQL),
    (feed.late_feed_rows, feed.LATE_FEED_ROWS_SQL),
    (feed.write_trips_parquet, feed.WRITE_TRIPS_PARQUET_SQL),
    (feed.prepare_legacy_slice, feed.PREPARE_LEGACY_SLICE_SQL),
    (feed.prepare_recent_slice, feed.PREPARE_RECENT_SLICE_SQL),
    (feed.busiest_hours_from_feed, feed.BUSIEST_HOURS_FROM_FEED_SQL),
    (feed.hourly_mobility_from_feed, feed.HOURLY_MOBILITY_FROM_FEED_SQL),
    (feed.rate_code_counts_csv, feed.RATE_CODE_COUNTS_CSV_SQL),
    (feed.profile_report_from_slices, feed.PROFILE_REPORT_FROM_SLICES_SQL),
    (streams.streaming_hourly_demand, streams.STREAMING_HOURLY_DEMAND_SQL),
    (streams.streaming_zone_counts, streams.STREAMING_ZONE_COUNTS_SQL),
    (streams.streaming_negative_amount_alerts, streams.STREAMING_NEGATIVE_AMOUNT_ALERTS_SQL),
    (streams.streaming_feed_ingest, feed.READ_TRIPS_ZONE_LAYOUT_SQL),
    (streams.streaming_late_trip_audit, streams.STREAMING_LATE_TRIP_AUDIT_SQL),
    (streams.monthly_revenue_updates, streams.MONTHLY_REVENUE_UPDATES_SQL),
    (archive.trip_archive, archive.TRIP_ARCHIVE_SQL),
    (fleet.taxis_under_way, fleet.TAXIS_UNDER_WAY_SQL),
    (fleet.shared_ride_potential, fleet.SHARED_RIDE_POTENTIAL_SQL),
    (routes.trip_route_comparison, routes.TRIP_ROUTE_COMPARISON_SQL),
    (routes.zone_demand_forecast, routes.ZONE_DEMAND_FORECAST_SQL),
    (all_jobs.run_all_jobs, all_jobs.RUN_ALL_JOBS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_report_matches_reference_sql(spark, duck, data_dir, job, sql):
    got = job(spark, data_dir)
    expected = duck.sql(sql)
    assert list(got.columns) == list(expected.columns)
    assert same_rows([tuple(r) for r in got.collect()], expected.fetchall())


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    con = duckdb.connect()
    for t in ("taxi_trips", "taxi_trips_legacy", "taxi_zones", "trip_feed_lines", "trip_feed_deliveries"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_report_matches_reference_sql_on_odd_rows(spark, odd_duck, odd_dir, job, sql):
    """The same comparison on a copy of the tables with NULLs, repeated rows and repeated keys."""
    got = job(spark, odd_dir)
    expected = odd_duck.sql(sql)
    assert same_rows([tuple(r) for r in got.collect()], expected.fetchall())


def test_profile_report_from_slices(spark, data_dir):
    got = feed.profile_report_from_slices(spark, data_dir).collect()
    metrics = {(r.dataset, r.metric) for r in got}
    assert ("2024", "day_trips") in metrics and ("2015", "hour_trips") in metrics
    assert ("2024", "joinability_percentage") in metrics and ("2015", "day_trips") not in metrics
    hours = {r.key for r in got if r.metric == "hour_trips"}
    assert hours <= {"5", "6", "7", "8"}
    nulls = {r.key for r in got if r.dataset == "2024" and r.metric == "null_percentage"}
    assert {"pickup_hour", "pickup_day"} <= nulls


def test_ingest_keeps_every_line(spark, duck, data_dir):
    from pyspark.sql import functions as F

    from tripframe.functions.parsing import parse_as
    from tripframe.sources import feed as feed_source

    got = feed.ingest_legacy_csv(spark, data_dir)
    expected = duck.sql(f"WITH {feed.feed_rows_cte(feed.COORDINATE_LAYOUT, 'legacy')} SELECT COUNT(*) FROM legacy")
    assert got.count() == expected.fetchall()[0][0]
    types = dict(got.dtypes)
    assert types["trip_distance"] == "double"
    text = feed_source.read_legacy_feed(spark.read.parquet(f"{data_dir}/trip_feed_lines.parquet"), as_text=True).rows
    again = text.select(*[parse_as(F.col(c), types[c]).alias(c) for c in got.columns])
    assert same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in again.collect()])


@pytest.mark.parametrize("job", [demand.busiest_hours, mobility.hourly_mobility, feed.late_feed_rows], ids=lambda j: j.__name__)
def test_reports_do_not_depend_on_the_session_time_zone(spark, data_dir, job):
    utc = [tuple(r) for r in job(spark, data_dir).collect()]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        local = [tuple(r) for r in job(spark, data_dir).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert same_rows(utc, local)


def test_quarantine_partitions_every_accepted_line(spark, duck, data_dir):
    bad = feed.quarantine_bad_lines(spark, data_dir)
    clean = feed.clean_feed_rows(spark, data_dir)
    accepted = duck.sql(
        f"WITH {feed.feed_rows_cte(feed.ZONE_LAYOUT, 'recent')}, {feed.feed_rows_cte(feed.COORDINATE_LAYOUT, 'legacy')} "
        "SELECT (SELECT COUNT(*) FROM recent) + (SELECT COUNT(*) FROM legacy)"
    ).fetchall()[0][0]
    assert clean.count() + bad.count() == accepted
    assert clean.columns == ["era", "source_file", "line_number", *feed.CLEAN_COLUMNS]
    keys = {(r.source_file, r.line_number) for r in bad.collect()}
    assert not keys & {(r.source_file, r.line_number) for r in clean.select("source_file", "line_number").collect()}
