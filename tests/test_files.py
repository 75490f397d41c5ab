import os

from helpers import recent_df, recent_trip, same_rows
from tripframe.schemas import COORDINATE_LAYOUT, ZONE_LAYOUT, ZONE_TRAILING
from tripframe.sources import files


def _write_csv(df, path):
    df.coalesce(1).write.mode("overwrite").option("header", True).option(
        "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss"
    ).csv(path)


def test_zone_csv_round_trip_ignores_trailing_columns(spark, scratch):
    rows = [recent_trip(), recent_trip(VendorID=None, store_and_fwd_flag="Y", total_amount=-3.0)]
    df = recent_df(spark, rows)
    path = os.path.join(scratch, "zone_csv")
    _write_csv(df, path)
    read = files.read_csv_typed(spark, path, ZONE_LAYOUT)
    names = [n for n, _ in ZONE_LAYOUT]
    assert same_rows(read.rows.collect(), df.select(names).collect())
    assert read.rejected.count() == 0
    with_trailing = files.read_csv_typed(spark, path, ZONE_LAYOUT, trailing=ZONE_TRAILING)
    assert same_rows(with_trailing.rows.collect(), df.collect())


def test_wrong_layout_is_rejected(spark, scratch):
    path = os.path.join(scratch, "zone_csv")
    _write_csv(recent_df(spark, [recent_trip()]), path)
    read = files.read_csv_typed(spark, path, COORDINATE_LAYOUT)
    assert read.rows.count() == 0 and read.rejected.count() == 1


def test_inferred_ingest_and_overwrite(spark, scratch):
    src = os.path.join(scratch, "zone_csv")
    _write_csv(recent_df(spark, [recent_trip(), recent_trip(PULocationID=7)]), src)
    dst = os.path.join(scratch, "copy")
    first = files.ingest_csv(spark, src, dst)
    types = dict(first.dtypes)
    assert types["PULocationID"] == "int" and types["tpep_pickup_datetime"] == "timestamp_ntz"
    assert types["fare_amount"] == "double" and types["store_and_fwd_flag"] == "string"
    _write_csv(recent_df(spark, [recent_trip()]), src)
    assert files.ingest_csv(spark, src, dst).count() == 1


def test_write_parquet_replaces_content(spark, scratch):
    dst = os.path.join(scratch, "trips")
    files.write_parquet(recent_df(spark, [recent_trip()] * 3), dst)
    files.write_parquet(recent_df(spark, [recent_trip()] * 2), dst)
    back = spark.read.parquet(dst)
    assert back.count() == 2 and back.schema == recent_df(spark, []).schema


def test_prepare_slices_from_csv_files(spark, scratch):
    from helpers import TS
    from tripframe.plans import feed as feed_jobs

    rows = [
        recent_trip(tpep_pickup_datetime=TS(2024, 5, 12, 5, 30)),
        recent_trip(tpep_pickup_datetime=TS(2024, 5, 12, 9, 30)),  # outside the hours
        recent_trip(tpep_pickup_datetime=TS(2024, 5, 15, 6, 0)),  # outside the days
        recent_trip(tpep_pickup_datetime=TS(2023, 5, 13, 6, 0)),  # other year
    ]
    src = os.path.join(scratch, "csv")
    _write_csv(recent_df(spark, rows), src)
    day_slice = feed_jobs.prepare_day_hour_slice(spark, src, os.path.join(scratch, "slice"))
    got = day_slice.rows.collect()
    assert [(r.pickup_day, r.pickup_hour) for r in got] == [(12, 5)]
    hour_slice = feed_jobs.prepare_hour_slice(spark, src, os.path.join(scratch, "hours"), layout=ZONE_LAYOUT, year=2024)
    assert sorted(r.pickup_hour for r in hour_slice.rows.collect()) == [5, 6]


HEADER = ",".join(n for n, _ in ZONE_LAYOUT)
# Made-up trip lines; the second has a quoted note with doubled quotes and commas.
PLAIN = "1,2024-01-01 10:00:00,2024-01-01 10:30:00,1,2.5,1,N,10,20,1,10.0,0,0,1.5,0,1,12.5"
QUOTED = '2,2024-01-02 10:00:00,2024-01-02 10:30:00,1,2.5,1,"a ""held"" note, long",10,20,1,80.0,0,0,1.5,0,1,83.8'


def _write(folder, **files_by_name):
    os.makedirs(folder)
    for name, lines in files_by_name.items():
        with open(os.path.join(folder, name + " +1.csv"), "w") as f:
            f.write("\n".join(lines))


def test_every_csv_file_is_read_or_rejected(spark, scratch):
    folder = os.path.join(scratch, "a folder")
    _write(folder, good=[HEADER.upper(), PLAIN, "", QUOTED], other=["some,header", "1,2"])
    read = files.read_csv_typed(spark, folder, ZONE_LAYOUT)
    assert sorted((r.VendorID, r.store_and_fwd_flag, r.total_amount) for r in read.rows.collect()) == [(1, "N", 12.5), (2, 'a "held" note, long', 83.8)]
    assert sorted(os.path.basename(r.source_file) for r in read.rejected.collect()) == ["other +1.csv"]


def test_no_accepted_file_gives_typed_empty_rows(spark, scratch):
    folder = os.path.join(scratch, "none")
    _write(folder, other=["some,header", "1,2"])
    rows = files.read_csv_typed(spark, folder, ZONE_LAYOUT).rows
    assert rows.count() == 0 and dict(rows.dtypes)["total_amount"] == "double"


def test_columns_follow_each_files_header(spark, scratch):
    folder = os.path.join(scratch, "mixed")
    _write(folder, one=["id,fare", "1,7.5"], two=["fare,id,more", "8.5,2,x"])
    rows = files.read_csv_inferred(spark, folder).collect()
    assert sorted((r.id, r.fare, r.more) for r in rows) == [(1, 7.5, None), (2, 8.5, "x")]
