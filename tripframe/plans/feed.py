"""Feed jobs: from the raw delivered files to typed tables, slices and reports.

These are the pipelines the analysis starts from: read each monthly file
with its layout, reject files whose header does not fit, quarantine bad
lines, write the prepared slices as Parquet and report on them.  Written
outputs go below the session's checkpoint folder (see ``workspace``); each
write replaces what the folder held.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.functions import temporal as tm
from tripframe.operators import demand, fares, filters, mobility, profile
from tripframe.plans.demand import busiest_hours_sql_over, valid_demand_trips_cte
from tripframe.plans.mobility import MOTION_HOURS_SQL, hourly_mobility_sql_over
from tripframe.plans.profile import report_rows_sql, save_report
from tripframe.plans.zones import LOOKUP_ROWS_CTE
from tripframe.plans.workspace import job_dir
from tripframe.schemas import COORDINATE_LAYOUT, ZONE_LAYOUT, ZONE_TRAILING
from tripframe.sources import feed, files
from tripframe.sources.feed import FeedRead
from tripframe.sources.files import write_parquet
from tripframe.sources.tables import TripTables

RECENT_SLICE_DAYS = (12, 3)  # start day, length: days 12-14 of every month
SLICE_HOURS = (5, 4)  # start hour, length: hours 5-8


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return TripTables(spark, data_dir).feed_lines()


def _layout_names(layout) -> list[str]:
    return [n for n, _ in layout]


def prepare_legacy_slice_from(
    lines: DataFrame, year: int = 2015, start_hour: int = SLICE_HOURS[0], length: int = SLICE_HOURS[1]
) -> DataFrame:
    """Older files read with the coordinate layout, cut to ``year`` and the hour window,
    with ``pickup_hour`` appended."""
    rows = feed.read_legacy_feed(lines).rows.withColumn("pickup_hour", tm.pickup_hour())
    kept = filters.in_hour_window(rows, year, start_hour, length, hour_col="pickup_hour")
    return kept.select(*_layout_names(COORDINATE_LAYOUT), "pickup_hour")


def prepare_recent_slice_from(
    lines: DataFrame,
    year: int = 2024,
    start_day: int = RECENT_SLICE_DAYS[0],
    day_length: int = RECENT_SLICE_DAYS[1],
    start_hour: int = SLICE_HOURS[0],
    hour_length: int = SLICE_HOURS[1],
) -> DataFrame:
    """Recent files read with the zone layout, cut to ``year``, the day window of
    every month and the hour window, with ``pickup_hour`` and ``pickup_day``."""
    rows = feed.read_recent_feed(lines).rows.withColumns(
        {"pickup_hour": tm.pickup_hour(), "pickup_day": tm.pickup_day()}
    )
    kept = filters.in_hour_window(rows, year, start_hour, hour_length, hour_col="pickup_hour")
    kept = filters.in_day_window(kept, start_day, day_length, day_col="pickup_day")
    return kept.select(*_layout_names(ZONE_LAYOUT), "pickup_hour", "pickup_day")


def prepare_hour_slice(
    spark: SparkSession, src: str, dst: str, layout=COORDINATE_LAYOUT, year: int = 2015,
    start_hour: int = SLICE_HOURS[0], length: int = SLICE_HOURS[1],
) -> FeedRead:
    """CSV files at ``src`` read with ``layout``, cut to ``year`` and the hour
    window, written to ``dst`` as Parquet with ``pickup_hour``.

    Returns the written slice read back and the files the header check rejected.
    """
    read = files.read_csv_typed(spark, src, layout)
    rows = read.rows.withColumn("pickup_hour", tm.pickup_hour())
    kept = filters.in_hour_window(rows, year, start_hour, length, hour_col="pickup_hour")
    return FeedRead(write_slice(spark, kept, dst), read.rejected)


def prepare_day_hour_slice(
    spark: SparkSession, src: str, dst: str, layout=ZONE_LAYOUT, year: int = 2024,
    start_day: int = RECENT_SLICE_DAYS[0], day_length: int = RECENT_SLICE_DAYS[1],
    start_hour: int = SLICE_HOURS[0], hour_length: int = SLICE_HOURS[1],
) -> FeedRead:
    """As :func:`prepare_hour_slice`, also keeping a day window of every month
    and adding ``pickup_day``."""
    read = files.read_csv_typed(spark, src, layout)
    rows = read.rows.withColumns({"pickup_hour": tm.pickup_hour(), "pickup_day": tm.pickup_day()})
    kept = filters.in_hour_window(rows, year, start_hour, hour_length, hour_col="pickup_hour")
    kept = filters.in_day_window(kept, start_day, day_length, day_col="pickup_day")
    return FeedRead(write_slice(spark, kept, dst), read.rejected)


def write_slice(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a slice as Parquet, replacing earlier output, and read it back."""
    write_parquet(df, path)
    return spark.read.parquet(path)


def _report_rejected(lines: DataFrame, layout, pattern: str, path: str) -> None:
    feed.rejected_files(lines, layout, pattern).write.mode("overwrite").json(path)


# Jobs over a data folder -------------------------------------------------


def read_trips_zone_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent raw files as typed zone-layout rows; rejected files are reported
    to ``rejected_files`` in the job folder."""
    lines = _lines(spark, data_dir)
    read = feed.read_recent_feed(lines)
    read.rejected.write.mode("overwrite").json(os.path.join(job_dir(spark, "read_trips_zone_layout", data_dir), "rejected_files"))
    return read.rows


def read_trips_coordinate_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older raw files as typed coordinate-layout rows; rejected files are reported
    to ``rejected_files`` in the job folder."""
    lines = _lines(spark, data_dir)
    read = feed.read_legacy_feed(lines)
    read.rejected.write.mode("overwrite").json(
        os.path.join(job_dir(spark, "read_trips_coordinate_layout", data_dir), "rejected_files")
    )
    return read.rows


def read_trips_as_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent raw files with every field kept as text under the zone layout's names."""
    return feed.read_recent_feed_text(_lines(spark, data_dir)).rows


def feed_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw file's layout by header, with its data and blank line counts."""
    return feed.layout_check(_lines(spark, data_dir))


ERAS = (
    (2024, ZONE_LAYOUT, feed.RECENT_FILES),
    (2015, COORDINATE_LAYOUT, feed.LEGACY_FILES),
)

CLEAN_COLUMNS = (
    "VendorID tpep_pickup_datetime tpep_dropoff_datetime passenger_count trip_distance RatecodeID store_and_fwd_flag "
    "PULocationID DOLocationID pickup_longitude pickup_latitude dropoff_longitude dropoff_latitude payment_type "
    "fare_amount extra mta_tax tip_amount tolls_amount improvement_surcharge total_amount"
).split()


def _staged_lines(lines: DataFrame, era: int, layout, pattern: str, out: str) -> DataFrame:
    """One era's data lines, parsed once and stored apart by outcome.

    The schema is stated on reading back: without a file of this era the
    folder holds no data to infer it from.
    """
    rows = feed.classify_lines(lines, layout, pattern)
    path = os.path.join(out, f"lines_{era}")
    write_parquet(rows, path, partition_by=["outcome"])
    return lines.sparkSession.read.schema(rows.schema).parquet(path)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split both feeds into clean typed rows and bad lines, and return the bad lines as saved."""
    lines = _lines(spark, data_dir)
    out = job_dir(spark, "quarantine_bad_lines", data_dir)
    bad = [
        _staged_lines(lines, *era, out).where("outcome = 'bad'").select("source_file", "line_number", "reason", "line")
        for era in ERAS
    ]
    return write_slice(spark, bad[0].unionByName(bad[1]), os.path.join(out, "bad_lines"))


def clean_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed rows of both eras' raw files that are neither short nor unparseable.

    Each era's rows are stored apart from its bad lines, and rejected files are
    reported beside them.  Columns that only the other era has are NULL.
    """
    lines = _lines(spark, data_dir)
    out = job_dir(spark, "clean_feed_rows", data_dir)
    clean = []
    for era, layout, pattern in ERAS:
        _report_rejected(lines, layout, pattern, os.path.join(out, f"rejected_files_{era}"))
        rows = _staged_lines(lines, era, layout, pattern, out).where("outcome = 'clean'").drop("reason", "line", "outcome")
        rows = filters.project_rename(rows, renames={"RateCodeID": "RatecodeID"} if era == 2015 else None)
        clean.append(rows.select(F.lit(era).alias("era"), "*"))
    both = clean[0].unionByName(clean[1], allowMissingColumns=True)
    return both.select("era", "source_file", "line_number", *CLEAN_COLUMNS)


def late_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw files whose pickup month differs from the file's month."""
    lines = _lines(spark, data_dir)
    recent = feed.late_rows(feed.read_recent_feed(lines).rows)
    legacy = feed.late_rows(feed.read_legacy_feed(lines).rows)
    return recent.unionByName(legacy)


def ingest_legacy_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older raw files copied whole to Parquet with inferred column types."""
    lines = _lines(spark, data_dir)
    inferred = feed.read_feed_inferred(lines, COORDINATE_LAYOUT, feed.LEGACY_FILES)
    return write_slice(spark, inferred, os.path.join(job_dir(spark, "ingest_legacy_csv", data_dir), "trips_2015"))


def prepare_legacy_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older raw files cut to 2015 and hours 5-8, written as Parquet (rejected files reported)."""
    lines = _lines(spark, data_dir)
    out = job_dir(spark, "prepare_legacy_slice", data_dir)
    _report_rejected(lines, COORDINATE_LAYOUT, feed.LEGACY_FILES, os.path.join(out, "rejected_files"))
    return write_slice(spark, prepare_legacy_slice_from(lines), os.path.join(out, "slice"))


def prepare_recent_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent raw files cut to 2024, days 12-14 and hours 5-8, written as Parquet (rejected files reported)."""
    lines = _lines(spark, data_dir)
    out = job_dir(spark, "prepare_recent_slice", data_dir)
    _report_rejected(lines, ZONE_LAYOUT, feed.RECENT_FILES, os.path.join(out, "rejected_files"))
    return write_slice(spark, prepare_recent_slice_from(lines), os.path.join(out, "slice"))


def busiest_hours_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw recent files to the prepared slice, then its ten busiest date-hours."""
    lines = _lines(spark, data_dir)
    out = job_dir(spark, "busiest_hours_from_feed", data_dir)
    sliced = write_slice(spark, prepare_recent_slice_from(lines), os.path.join(out, "slice"))
    return demand.busiest_hours(sliced, day_col="pickup_day", hour_col="pickup_hour")


def hourly_mobility_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older raw files copied to Parquet with their layout, then the hourly
    mobility report of that copy."""
    lines = _lines(spark, data_dir)
    out = job_dir(spark, "hourly_mobility_from_feed", data_dir)
    rows = feed.read_legacy_feed(lines).rows.select(*_layout_names(COORDINATE_LAYOUT))
    copy = write_slice(spark, rows, os.path.join(out, "trips_2015"))
    return mobility.hourly_mobility(copy)


def profile_report_from_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile report over the two prepared slices, saved as JSON."""
    t = TripTables(spark, data_dir)
    lines = t.feed_lines()
    out = job_dir(spark, "profile_report_from_slices", data_dir)
    legacy = write_slice(spark, prepare_legacy_slice_from(lines), os.path.join(out, "slice_2015"))
    recent = write_slice(spark, prepare_recent_slice_from(lines), os.path.join(out, "slice_2024"))
    report = profile.profile_report(
        {
            "2024": profile.profile_measures(
                recent, t.zones(), with_days=True, hour_col="pickup_hour", day_col="pickup_day"
            ),
            "2015": profile.profile_measures(legacy, hour_col="pickup_hour"),
        }
    )
    return save_report(spark, report, os.path.join(out, "report.json"))


def rate_code_counts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid trips per rate code counted straight from the raw recent files."""
    rows = feed.read_recent_feed(_lines(spark, data_dir)).rows
    return fares.rate_code_counts_named(rows, "count")


def write_trips_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recent trip table written to Parquet (replacing the folder) and read back."""
    trips = TripTables(spark, data_dir).trips()
    return write_slice(spark, trips, os.path.join(job_dir(spark, "write_trips_parquet", data_dir), "taxi_trips"))


# Reference SQL (DuckDB) ---------------------------------------------------
#
# A data line's fields: the regular expression takes a double-quoted field or
# an unquoted run, followed by a comma or the end; the list is cut to the
# number of commas outside quotes plus one.  Quotes around a field are
# removed and an empty field is NULL.

_FIELDS_SQL = (
    "list_slice(regexp_extract_all(line, '(\"[^\"]*\"|[^,\"]*)(,|$)', 1), 1, "
    "length(regexp_replace(line, '\"[^\"]*\"', '', 'g')) - "
    "length(replace(regexp_replace(line, '\"[^\"]*\"', '', 'g'), ',', '')) + 1)"
)

_PARSE_SQL = {
    "int": "CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS INTEGER) END",
    "double": "CASE WHEN regexp_full_match({v}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST({v} AS DOUBLE) END",
    "timestamp_ntz": "CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN TRY_CAST({v} AS TIMESTAMP) END",
    "string": "{v}",
}


def _text_sql(i: int | str) -> str:
    f = f"f[{i}]"
    return (
        f"NULLIF(CASE WHEN {f} LIKE '\"%\"' AND length({f}) >= 2 "
        f"THEN replace({f}[2:-2], '\"\"', '\"') ELSE {f} END, '')"
    )


def _parse_sql(i: int | str, type_name: str) -> str:
    return _PARSE_SQL[type_name].format(v=_text_sql(i))


def _file_pattern_sql(layout) -> str:
    return feed.RECENT_FILES if layout is ZONE_LAYOUT else feed.LEGACY_FILES


def feed_rows_cte(layout, name: str, as_text: bool = False, trailing=()) -> str:
    """DuckDB CTEs ``{name}_files``, ``{name}_data`` and ``{name}`` (typed rows)."""
    n = len(layout)
    expected = ", ".join(f"'{c.lower()}'" for c, _ in layout)
    cols = list(layout) + list(trailing)
    values = ",\n         ".join(
        (_text_sql(i + 1) if as_text else _parse_sql(i + 1, t)) + f" AS {c}" for i, (c, t) in enumerate(cols)
    )
    return f"""
{name}_files AS (
  SELECT source_file FROM trip_feed_lines
  WHERE line_number = 1 AND regexp_matches(source_file, '{_file_pattern_sql(layout)}')
    AND len(string_split(line, ',')) >= {n}
    AND list_transform(string_split(line, ',')[1:{n}], lambda x: lower(x)) = [{expected}]
),
{name}_data AS (
  SELECT l.source_file, l.line_number, l.line, {_FIELDS_SQL} AS f
  FROM trip_feed_lines l JOIN {name}_files a ON l.source_file = a.source_file
  WHERE l.line_number > 1 AND trim(l.line) <> ''
),
{name} AS (
  SELECT source_file, line_number,
         {values}
  FROM {name}_data
)"""


def fields_by_header_cte(columns, required) -> str:
    """DuckDB CTE ``by_header``: typed rows of every file that names the ``required`` columns, bound by its header."""
    wanted = ", ".join(f"'{n}'" for n in required)
    values = ",\n         ".join(f"{_parse_sql(f'list_position(names, {n.lower()!r})', t)} AS {n}" for n, t in columns)
    return f"""
headers AS (
  SELECT source_file, list_transform(string_split(line, ','), lambda x: lower(trim(x, '"'))) AS names
  FROM trip_feed_lines WHERE line_number = 1
),
placed AS (
  SELECT l.source_file, l.line_number, names, {_FIELDS_SQL} AS f
  FROM trip_feed_lines l JOIN headers h ON l.source_file = h.source_file
  WHERE l.line_number > 1 AND trim(l.line) <> '' AND list_has_all(names, [{wanted}])
),
by_header AS (
  SELECT source_file, line_number,
         {values}
  FROM placed
)"""


def _layout_list(layout) -> str:
    return ", ".join(c for c, _ in layout)


READ_TRIPS_ZONE_LAYOUT_SQL = f"WITH {feed_rows_cte(ZONE_LAYOUT, 'recent')}\nSELECT * FROM recent"
READ_TRIPS_COORDINATE_LAYOUT_SQL = f"WITH {feed_rows_cte(COORDINATE_LAYOUT, 'legacy')}\nSELECT * FROM legacy"
READ_TRIPS_AS_STRINGS_SQL = (
    f"WITH {feed_rows_cte(ZONE_LAYOUT, 'recent', as_text=True, trailing=ZONE_TRAILING)}\nSELECT * FROM recent"
)

_ZONE_NAMES = ", ".join(f"'{c.lower()}'" for c, _ in ZONE_LAYOUT)
_COORD_NAMES = ", ".join(f"'{c.lower()}'" for c, _ in COORDINATE_LAYOUT)

FEED_LAYOUT_CHECK_SQL = f"""
WITH h AS (
  SELECT source_file, string_split(line, ',') AS names FROM trip_feed_lines WHERE line_number = 1
),
c AS (
  SELECT source_file,
         COUNT(*) FILTER (WHERE line_number > 1 AND trim(line) <> '') AS data_lines,
         COUNT(*) FILTER (WHERE line_number > 1 AND trim(line) = '') AS blank_lines
  FROM trip_feed_lines GROUP BY source_file
)
SELECT c.source_file,
       CASE WHEN len(h.names) >= 17 AND list_transform(h.names[1:17], lambda x: lower(x)) = [{_ZONE_NAMES}] THEN 'zone'
            WHEN len(h.names) >= 19 AND list_transform(h.names[1:19], lambda x: lower(x)) = [{_COORD_NAMES}] THEN 'coordinate'
            ELSE 'unknown' END AS layout,
       CAST(len(h.names) AS INTEGER) AS header_fields, c.data_lines, c.blank_lines
FROM c LEFT JOIN h ON c.source_file = h.source_file
"""


def _bad_lines_sql(layout, name: str) -> str:
    n = len(layout)
    fails = " OR ".join(
        f"({_text_sql(i + 1)} IS NOT NULL AND {_parse_sql(i + 1, t)} IS NULL)"
        for i, (_, t) in enumerate(layout)
        if t != "string"
    )
    return f"""
SELECT source_file, line_number,
       CASE WHEN len(f) < {n} THEN 'short' WHEN {fails} THEN 'unparseable' END AS reason, line
FROM {name}_data
WHERE len(f) < {n} OR {fails}"""


def good_lines_sql(layout, name: str) -> str:
    """The pickup and total of the rows of ``{name}`` whose line isn't bad."""
    bad = f"SELECT source_file, line_number FROM ({_bad_lines_sql(layout, name)})"
    return f"SELECT source_file, tpep_pickup_datetime, total_amount FROM {name} WHERE (source_file, line_number) NOT IN ({bad})"


QUARANTINE_BAD_LINES_SQL = f"""
WITH {feed_rows_cte(ZONE_LAYOUT, 'recent')},
{feed_rows_cte(COORDINATE_LAYOUT, 'legacy')}
{_bad_lines_sql(ZONE_LAYOUT, 'recent')}
UNION ALL
{_bad_lines_sql(COORDINATE_LAYOUT, 'legacy')}
"""

LATE_FEED_ROWS_SQL = f"""
WITH {feed_rows_cte(ZONE_LAYOUT, 'recent')},
{feed_rows_cte(COORDINATE_LAYOUT, 'legacy')},
parsed AS (
  SELECT source_file, line_number, tpep_pickup_datetime FROM recent
  UNION ALL
  SELECT source_file, line_number, tpep_pickup_datetime FROM legacy
)
SELECT source_file, line_number, regexp_extract(source_file, '{feed.FILE_MONTH}', 1) AS file_month,
       tpep_pickup_datetime
FROM parsed
WHERE tpep_pickup_datetime IS NOT NULL
  AND strftime(tpep_pickup_datetime, '%Y-%m') <> regexp_extract(source_file, '{feed.FILE_MONTH}', 1)
"""

_LEGACY_SLICE_CTE = f"""{feed_rows_cte(COORDINATE_LAYOUT, 'legacy')},
legacy_slice AS (
  SELECT {_layout_list(COORDINATE_LAYOUT)}, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour
  FROM legacy
  WHERE year(tpep_pickup_datetime) = 2015 AND hour(tpep_pickup_datetime) IN (5, 6, 7, 8)
)"""

_RECENT_SLICE_CTE = f"""{feed_rows_cte(ZONE_LAYOUT, 'recent')},
recent_slice AS (
  SELECT {_layout_list(ZONE_LAYOUT)}, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
         CAST(day(tpep_pickup_datetime) AS INTEGER) AS pickup_day
  FROM recent
  WHERE year(tpep_pickup_datetime) = 2024 AND day(tpep_pickup_datetime) IN (12, 13, 14)
    AND hour(tpep_pickup_datetime) IN (5, 6, 7, 8)
)"""

PREPARE_LEGACY_SLICE_SQL = f"WITH {_LEGACY_SLICE_CTE}\nSELECT * FROM legacy_slice"
PREPARE_RECENT_SLICE_SQL = f"WITH {_RECENT_SLICE_CTE}\nSELECT * FROM recent_slice"

RATE_CODE_COUNTS_CSV_SQL = f"""
WITH {feed_rows_cte(ZONE_LAYOUT, 'recent')}
SELECT RatecodeID, COUNT(*) AS count FROM recent
WHERE trip_distance > 0 AND fare_amount > 0 GROUP BY RatecodeID
"""

WRITE_TRIPS_PARQUET_SQL = "SELECT * FROM taxi_trips"


def _busiest_from_feed_sql() -> str:
    return busiest_hours_sql_over(_RECENT_SLICE_CTE + ",\n" + valid_demand_trips_cte("recent_slice"))


def _mobility_from_feed_sql() -> str:
    return hourly_mobility_sql_over(
        MOTION_HOURS_SQL, table="legacy", prefix=feed_rows_cte(COORDINATE_LAYOUT, "legacy") + ",\n"
    )


BUSIEST_HOURS_FROM_FEED_SQL = _busiest_from_feed_sql()
HOURLY_MOBILITY_FROM_FEED_SQL = _mobility_from_feed_sql()


def _slices_report_sql() -> str:
    legacy_cols = list(COORDINATE_LAYOUT) + [("pickup_hour", "int")]
    recent_cols = list(ZONE_LAYOUT) + [("pickup_hour", "int"), ("pickup_day", "int")]
    return f"""
WITH {LOOKUP_ROWS_CTE},
{_LEGACY_SLICE_CTE},
{_RECENT_SLICE_CTE},
report AS (
{report_rows_sql("2024", "recent_slice", recent_cols, "pickup_hour", "pickup_day", True)}
UNION ALL
{report_rows_sql("2015", "legacy_slice", legacy_cols, "pickup_hour", None, False)}
)
SELECT dataset, metric, key, CAST(value AS DOUBLE) AS value FROM report
"""


PROFILE_REPORT_FROM_SLICES_SQL = _slices_report_sql()
