"""The trip archive, reports per delivery and the run of all jobs, on made-up files."""

import datetime
import os

from helpers import lines_df, same_rows, zones_df
from tripframe.plans.all_jobs import LEGACY_SLICE, save_all
from tripframe.plans.archive import save_archive
from tripframe.schemas import COORDINATE_LAYOUT, ZONE_LAYOUT
from tripframe.sources import feed, files
from tripframe.streaming import deliveries
from tripframe.streaming.trips import read_table_stream, run_to_completion

ZONE = [n for n, _ in ZONE_LAYOUT]
COORDINATE = [n for n, _ in COORDINATE_LAYOUT]


def line(names, **values):
    row = {"VendorID": "1", "tpep_pickup_datetime": "2024-03-12 08:00:00", "tpep_dropoff_datetime": "2024-03-12 08:30:00", "trip_distance": "2.0", "fare_amount": "10", "total_amount": "14"}
    row |= values
    return ",".join(row.get(n, "") for n in names)


def test_archive_merges_equal_trips_of_differently_ordered_files(spark, scratch):
    turned = [*reversed(ZONE)]
    lines = lines_df(
        spark,
        {
            "a/yellow_tripdata_2024-03.csv": [",".join(ZONE), line(ZONE), line(ZONE), "", line(ZONE, VendorID="2")],
            "a/yellow_tripdata_2024-03_resend.csv": [",".join(f'"{n.upper()}"' for n in turned), line(turned, trip_distance="2")],
            "a/yellow_tripdata_2015-03.csv": [",".join(COORDINATE), line(COORDINATE, RateCodeID="5", tpep_pickup_datetime="")],
            "a/other.csv": ["VendorID,fare_amount", "1,2"],
        },
    )
    for _ in range(2):  # the second run replaces the first
        trips = save_archive(lines, scratch)
    rows = [(r.pickup_month, r.VendorID, r.RatecodeID, r.PULocationID, r.copies) for r in trips.collect()]
    assert same_rows(rows, [("2024-03", 1, None, None, 3), ("2024-03", 2, None, None, 1), (None, 1, 5, None, 1)])
    assert "pickup_month=2024-03" in os.listdir(f"{scratch}/trips")
    assert [r.source_file for r in spark.read.json(f"{scratch}/rejected_files").collect()] == ["a/other.csv"]


def test_quoted_header_names_fit_their_layout(spark, scratch):
    header = ",".join(f'"{n}"' for n in ZONE)
    lines = lines_df(spark, {"yellow_tripdata_2024-03.csv": [header, line(ZONE)]})
    assert feed.read_recent_feed(lines).rows.count() == 1
    assert [r.layout for r in feed.layout_check(lines).collect()] == ["zone"]
    with open(f"{scratch}/trips.csv", "w") as f:
        f.write(f"{header}\n{line(ZONE)}\n")
    read = files.read_csv_typed(spark, scratch, ZONE_LAYOUT)
    assert (read.rows.count(), read.rejected.count()) == (1, 0)


def delivered_files(spark):
    def month(n, *days, year=2024):
        names = ZONE if year == 2024 else COORDINATE
        rows = [line(names, tpep_pickup_datetime=day and f"{day} 08:00:00", total_amount=str(i + 1)) for i, day in enumerate(days)]
        return {f"yellow_tripdata_{year}-{n:02}.csv": [",".join(names), *rows]}

    lines = month(1, "2024-01-05", "2024-01-06", "") | month(2, "2024-02-09", "2024-01-04", "2024-01-05", "2024-01-06") | month(3, "2024-03-01", "2024-02-08", "2024-02-08")
    lines = lines_df(spark, lines | month(12, "2015-12-30", year=2015))
    landed = [("2024-01", 1), ("2024-02", 2), ("2015-12", 2), ("2024-03", 3)]
    notices = [(f"yellow_tripdata_{name}.csv", datetime.datetime(2024, 4, day)) for name, day in landed]
    return lines, [spark.createDataFrame(part, "source_file string, landed_at timestamp_ntz") for part in (notices[:1], notices[1:])]


def day(n):
    return datetime.datetime(2024, 4, n)


def test_late_trips_are_counted_once_over_a_stop(spark, scratch):
    lines, parts = delivered_files(spark)
    out, landing = f"{scratch}/out", f"{scratch}/landing"
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(landing)
        for _ in range(2):  # starting again without new files changes nothing
            run_to_completion(deliveries.start_late_trip_audit(read_table_stream(spark, landing), lines, out, f"{scratch}/checkpoint"))
    rows = [tuple(r) for r in spark.read.parquet(out).select("landed_at", "trips", "late_trips", "newest_pickup").collect()]
    newest = [datetime.datetime(2024, 1, 6, 8), datetime.datetime(2024, 2, 9, 8)]
    # A pickup exactly a day older than the newest is not late.
    assert sorted(rows) == [(day(1), 3, 0, None), (day(2), 4, 1, newest[0]), (day(3), 3, 0, newest[1])]


def test_months_are_restated_as_files_land(spark, scratch):
    lines, parts = delivered_files(spark)
    landing = f"{scratch}/landing"
    updates, totals, checkpoint = deliveries.output_paths(scratch)
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(landing)
        run_to_completion(deliveries.start_monthly_revenue(read_table_stream(spark, landing), lines, updates, totals, checkpoint))
    rows = spark.read.parquet(updates).select("landed_at", "pickup_month", "new_trips", "new_revenue", "trips", "revenue").collect()
    assert same_rows(
        rows,
        [
            (day(1), "2024-01", 2, 3.0, 2, 3.0),
            (day(1), None, 1, 3.0, 1, 3.0),
            (day(2), "2024-01", 3, 9.0, 5, 12.0),
            (day(2), "2024-02", 1, 1.0, 1, 1.0),
            (day(2), "2015-12", 1, 1.0, 1, 1.0),
            (day(3), "2024-02", 2, 5.0, 3, 6.0),
            (day(3), "2024-03", 1, 1.0, 1, 1.0),
        ],
    )
    last = spark.read.parquet(totals).where("batch_id = 1").drop("batch_id").collect()
    assert same_rows(last, [("2015-12", 1, 1.0), ("2024-01", 5, 12.0), ("2024-02", 3, 6.0), ("2024-03", 1, 1.0), (None, 1, 3.0)])


def test_all_jobs_replace_their_results_and_nothing_else(spark, scratch):
    lines = lines_df(
        spark,
        {
            "yellow_tripdata_2024-03.csv": [",".join(ZONE), line(ZONE, PULocationID="1", DOLocationID="2"), line(ZONE, tpep_pickup_datetime="2024-03-12 12:00:00")],
            "yellow_tripdata_2024-04.csv": ["a,b", "1,2"],
            "yellow_tripdata_2015-03.csv": [",".join(COORDINATE), line(COORDINATE, tpep_pickup_datetime="2015-03-12 07:00:00"), line(COORDINATE, fare_amount="0")],
        },
    )
    zones = zones_df(spark, [("1", "B", "Z", "Core")])
    os.makedirs(f"{scratch}/other")
    runs = [dict(tuple(r) for r in save_all(lines, zones, scratch).collect()) for _ in range(2)]
    assert runs[0] == runs[1] and len(runs[0]) == 7
    assert {k: v for k, v in runs[0].items() if "metrics" not in k} == {
        "parquet/yellow_tripdata_2015": 2,
        "data/parquet/yellow_tripdata_2015": 1,
        "data/parquet/yellow_tripdata_2024": 1,
        "reports/q1": 1,
        "reports/q2": 0,
        "reports/q3": 1,
    }
    assert spark.read.parquet(f"{scratch}/{LEGACY_SLICE}").count() == 1
    assert spark.read.json(f"{scratch}/rejected_files").count() == 1
    assert os.path.isdir(f"{scratch}/other")
