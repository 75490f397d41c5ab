import datetime

import pytest

from helpers import lines_df
from tripframe.schemas import COORDINATE_LAYOUT, ZONE_LAYOUT
from tripframe.sources import feed

# Made-up feed files for the tests: headers in different cases, blank lines,
# a quoted flag holding commas, short lines and unparseable values.
ZONE_HEADER = ",".join(n for n, _ in ZONE_LAYOUT) + ",congestion_surcharge,Airport_fee"
COORD_HEADER = ",".join(n for n, _ in COORDINATE_LAYOUT)
RESEND_HEADER = (
    "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,PULocationID,"
    "DOLocationID,RatecodeID,store_and_fwd_flag,payment_type,fare_amount,extra,mta_tax,tip_amount,"
    "tolls_amount,improvement_surcharge,total_amount,congestion_surcharge,airport_fee"
)
GOOD = "1,2024-03-01 07:26:04,2024-03-01 07:39:26,1,4.9,2,N,10,217,2,68,5,0.5,0,6.55,1,83.8,2.75,0"
QUOTED = '2,2024-03-02 10:00:00,2024-03-02 10:10:00,1,1.5,1,"note, with, commas",161,37,1,9.5,0,0.5,1,0,1,12,0,0'
SHORT = "2,2024-03-03 10:00:00,2024-03-03 10:10:00,1"
BAD_INT = "2,2024-03-04 10:00:00,2024-03-04 10:10:00,1.2.3,1.5,1,N,161,37,1,9.5,0,0.5,1,0,1,12,2.75,N/A"
BAD_TS = "2,03/05/2024 10:00:00 AM,2024-03-05 10:10:00,1,1.5,1,N,161,37,1,9.5,0,0.5,1,0,1,12,2.75,0"
EARLY = "1,2024-02-28 23:00:00,2024-02-28 23:10:00,1,1.0,1,N,1,2,1,5,0,0.5,0,0,1,7,0,0"

FILES = {
    "in/yellow_tripdata_2024-03.csv": [ZONE_HEADER, GOOD, "", QUOTED, SHORT, BAD_INT, BAD_TS, EARLY, GOOD],
    "in/yellow_tripdata_2024-03_resend.csv": [RESEND_HEADER, GOOD],
    "in/yellow_tripdata_2015-03.csv": [
        COORD_HEADER.lower(),
        "1,2015-03-01 18:16:06,2015-03-01 18:35:39,1,2.21,-73.95,40.78,1,N,-73.91,40.80,1,18,1,0.5,2.59,0,0.3,22.39",
    ],
    "in/notes.csv": ["hello,world", "x"],
}


def test_layout_check(spark):
    got = {r.source_file: r for r in feed.layout_check(lines_df(spark, FILES)).collect()}
    assert got["in/yellow_tripdata_2024-03.csv"].layout == "zone"
    assert got["in/yellow_tripdata_2024-03.csv"].header_fields == 19
    assert (got["in/yellow_tripdata_2024-03.csv"].data_lines, got["in/yellow_tripdata_2024-03.csv"].blank_lines) == (7, 1)
    assert got["in/yellow_tripdata_2024-03_resend.csv"].layout == "unknown"
    assert got["in/yellow_tripdata_2015-03.csv"].layout == "coordinate"
    assert got["in/notes.csv"].layout == "unknown"


def test_recent_reader_binds_by_position(spark):
    read = feed.read_recent_feed(lines_df(spark, FILES))
    rows = {r.line_number: r for r in read.rows.collect()}
    assert sorted(rows) == [2, 4, 5, 6, 7, 8, 9]  # blank line 3 skipped, resend file rejected
    assert rows[4].store_and_fwd_flag == "note, with, commas" and rows[4].PULocationID == 161
    assert rows[5].passenger_count == 1 and rows[5].trip_distance is None
    assert rows[6].passenger_count is None and rows[6].trip_distance == 1.5
    assert rows[7].tpep_pickup_datetime is None
    assert rows[2].tpep_pickup_datetime == datetime.datetime(2024, 3, 1, 7, 26, 4)
    assert [r.source_file for r in read.rejected.collect()] == ["in/yellow_tripdata_2024-03_resend.csv"]


def test_text_reader_keeps_trailing_fields(spark):
    rows = {r.line_number: r for r in feed.read_recent_feed_text(lines_df(spark, FILES)).rows.collect()}
    assert rows[6].airport_fee == "N/A" and rows[6].passenger_count == "1.2.3"
    assert rows[5].total_amount is None


def test_bad_lines_reasons(spark):
    clean, bad = feed.split_clean_and_bad(lines_df(spark, FILES), ZONE_LAYOUT, feed.RECENT_FILES)
    reasons = {r.line_number: r.reason for r in bad.collect()}
    assert reasons == {5: "short", 6: "unparseable", 7: "unparseable"}
    assert sorted(r.line_number for r in clean.collect()) == [2, 4, 8, 9]


def test_late_rows(spark):
    rows = feed.read_recent_feed(lines_df(spark, FILES)).rows
    late = feed.late_rows(rows).collect()
    assert [(r.line_number, r.file_month) for r in late] == [(8, "2024-03")]


def test_legacy_reader_accepts_lower_case_header(spark):
    rows = feed.read_legacy_feed(lines_df(spark, FILES)).rows.collect()
    assert len(rows) == 1 and rows[0].pickup_latitude == 40.78


def test_type_inference(spark):
    lines = lines_df(spark, FILES)
    text = feed.read_feed(lines, COORDINATE_LAYOUT, feed.LEGACY_FILES, as_text=True).rows
    types = feed.infer_types(text, [n for n, _ in COORDINATE_LAYOUT])
    assert types["VendorID"] == "int" and types["trip_distance"] == "double"
    assert types["tpep_pickup_datetime"] == "timestamp_ntz" and types["store_and_fwd_flag"] == "string"


def test_doubled_quotes_inside_a_quoted_field(spark):
    # A made-up line whose flag field holds an escaped quote and a comma.
    line = '1,2024-03-01 07:26:04,2024-03-01 07:39:26,1,4.9,2,"say ""hi"", ok",10,217,2,68,5,0.5,0,6.55,1,83.8'
    files = {"in/yellow_tripdata_2024-03.csv": [ZONE_HEADER, line]}
    row = feed.read_recent_feed(lines_df(spark, files)).rows.first()
    assert row.store_and_fwd_flag == 'say "hi", ok' and row.PULocationID == 10 and row.total_amount == 83.8
    assert feed.bad_lines(lines_df(spark, files), ZONE_LAYOUT, feed.RECENT_FILES).count() == 0


@pytest.mark.parametrize("table,layout,name", [
    ("taxi_trips", ZONE_LAYOUT, "in/yellow_tripdata_2024-01.csv"),
    ("taxi_trips_legacy", COORDINATE_LAYOUT, "in/yellow_tripdata_2015-01.csv"),
])
def test_trip_tables_round_trip_through_feed_lines(spark, data_dir, table, layout, name):
    from pyspark.sql import functions as F

    from tripframe.operators import fares

    names = [n for n, _ in layout]
    trips = spark.read.parquet(f"{data_dir}/{table}.parquet").select(names)

    def text(c, t):
        if t == "timestamp_ntz":
            return F.coalesce(F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss"), F.lit(""))
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    body = trips.select(
        F.lit(name).alias("source_file"),
        (F.monotonically_increasing_id() + 2).alias("line_number"),
        F.concat_ws(",", *[text(c, t) for c, t in layout]).alias("line"),
    )
    header = spark.createDataFrame([(name, 1, ",".join(names))], body.schema)
    lines = header.unionByName(body)
    pattern = feed.RECENT_FILES if layout is ZONE_LAYOUT else feed.LEGACY_FILES
    back = feed.read_feed(lines, layout, pattern).rows.drop("source_file", "line_number")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, trips.collect()), key=str)
    by_csv = {r.RatecodeID: r["count"] for r in fares.rate_code_counts_named(back).collect()}
    by_table = {r.RatecodeID: r.trips for r in fares.rate_code_counts(trips).collect()}
    assert by_csv == by_table


def test_text_fields_survive_csv_quoting(spark):
    import csv
    import io
    import random

    # Made-up field values mixing commas, doubled quotes, spaces and empty text.
    rng = random.Random(7)
    alphabet = ['a', 'B', '7', ',', '"', ' ', '-', '.', ':']
    names = [n for n, _ in ZONE_LAYOUT]
    rows = []
    for _ in range(300):
        rows.append(["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))) for _ in names])
    lines = []
    for r in rows:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(r)
        lines.append(buf.getvalue())
    files = {"in/yellow_tripdata_2024-07.csv": [ZONE_HEADER] + lines}
    got = feed.read_feed(lines_df(spark, files), ZONE_LAYOUT, feed.RECENT_FILES, as_text=True).rows
    back = {r.line_number: [r[n] for n in names] for r in got.collect()}
    expected = {i + 2: [v if v != "" else None for v in r] for i, r in enumerate(rows) if lines[i].strip() != ""}
    assert back == expected


def test_header_decisions_are_read_once(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/trip_feed_lines.parquet")
    read = feed.read_recent_feed(lines)
    plan = read.rows._jdf.queryExecution().executedPlan().toString()
    assert "ExistingRDD" in plan  # the checkpointed decisions, not a second scan of the lines
    assert plan.count("FileScan parquet") == 1
    assert "FileScan" not in read.rejected._jdf.queryExecution().executedPlan().toString()


def test_unclosed_quote_runs_to_the_end_of_the_line(spark):
    # Made-up lines, deliberately damaged.
    cases = {'1,"a, b",2': 3, '1,"cut, off, here': 2, '1,"a ""b, c"" d",2': 3, "a,b": 2, '"x","y, z': 2, 'in"side,2': 2}
    rows = spark.createDataFrame([(line,) for line in cases], "line string").select("line", feed.field_count().alias("n")).collect()
    assert {r.line: r.n for r in rows} == cases


def test_lines_of_many_files_without_a_broadcast(spark):
    lines = spark.createDataFrame([(f"f{i % 5}", i, "x") for i in range(100)], "source_file string, line_number long, line string")
    accepted = spark.createDataFrame([("f1",), ("f3",)], "source_file string")
    kept = feed.lines_of_files(lines, accepted, broadcast_bytes=0)
    assert kept.columns == lines.columns
    assert sorted(r.line_number for r in kept.collect()) == [i for i in range(100) if i % 5 in (1, 3)]
