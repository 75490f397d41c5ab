"""Raw trip feeds: delivered CSV files held as a table of lines.

A feed table has one row per line of a delivered file: ``source_file``,
``line_number`` (1-based; line 1 is the header) and ``line`` (the text
without its newline).  Keeping lines in a table lets Spark parse every file
in parallel, line by line, with no task ever holding a whole file.

Reading a file with a layout:

* the file name must match the layout's pattern;
* the header's first names must equal the layout's names, ignoring case,
  otherwise the file is rejected and contributes nothing;
* blank lines are skipped; every other line after the header is one row;
* fields are comma-separated with double-quote quoting and bind by
  position: extra trailing fields are ignored, missing or empty ones are
  NULL, and values that do not parse as their column's type are NULL.

The per-file header decision is a table with one row per file; it is joined
back to the lines with a broadcast only after its size has been checked.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripframe.functions.parsing import DECIMAL_TEXT, INTEGER_TEXT, TIMESTAMP_TEXT, parse_as
from tripframe.storage import checkpoint_dir
from tripframe.schemas import COORDINATE_LAYOUT, PICKUP, ZONE_LAYOUT, ZONE_TRAILING, layout_of

# File names each layout reads: recent monthly files (any suffix after the
# year) and older monthly files (two-digit month).
RECENT_FILES = r"(^|/)yellow_tripdata_2024-[^/]*\.csv$"
LEGACY_FILES = r"yellow_tripdata_2015-[0-9]{2}\.csv$"
FILE_MONTH = r"yellow_tripdata_([0-9]{4}-[0-9]{2})"

QUOTED_FIELD = '(^|,)"[^"]*+(?:""[^"]*+)*+("|$)'
# A comma that an even number of quotes follows.
COMMA_OUTSIDE_QUOTES = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'

# Accepted file names are sent to every executor up to this size.
BROADCAST_BYTES = 64 << 20
# Beyond it, each file's lines are spread over so many join keys.
FILE_PARTS = 32


class FeedRead(NamedTuple):
    """Rows read from accepted files, and the files the header check rejected."""

    rows: DataFrame
    rejected: DataFrame


def is_blank(line: Column | str = "line") -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return F.trim(c) == F.lit("")


def header_names(line: Column | str = "line") -> Column:
    """The names of a header line, without the quotes around them."""
    c = F.col(line) if isinstance(line, str) else line
    return F.transform(F.split(c, COMMA_OUTSIDE_QUOTES, -1), lambda x: F.regexp_replace(x, '^"(.*)"$', "$1"))


def header_matches(names: Column, layout) -> Column:
    """The first ``len(layout)`` header names equal the layout's, ignoring case."""
    cols = layout_of(layout)
    expected = F.array(*[F.lit(n.lower()) for n, _ in cols])
    first = F.transform(F.slice(names, 1, len(cols)), lambda x: F.lower(x))
    return (F.size(names) >= len(cols)) & (first == expected)


def field_count(line: Column | str = "line") -> Column:
    """Number of comma-separated fields, commas inside double quotes excluded.

    A doubled quote stays inside its field, and an unclosed one runs to the
    end of the line.
    """
    c = F.col(line) if isinstance(line, str) else line
    return F.size(F.split(F.regexp_replace(c, QUOTED_FIELD, "$1"), ",", -1))


def _file_headers(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line_number") == 1).select(
        "source_file", header_names().alias("names"), F.col("line").alias("header")
    )


def layout_check(lines: DataFrame) -> DataFrame:
    """Per file: its layout by header and its data and blank line counts.

    ``layout`` is ``zone``, ``coordinate`` or ``unknown``; ``header_fields``
    is the number of comma-separated header names.  Counting is a partial
    aggregation per file, so a very large file costs one row per map task;
    the header table has one row per file.
    """
    counts = (
        lines.where(F.col("line_number") > 1)
        .groupBy("source_file")
        .agg(
            F.count_if(~is_blank()).alias("data_lines"),
            F.count_if(is_blank()).alias("blank_lines"),
        )
    )
    headers = _file_headers(lines).select(
        "source_file",
        F.when(header_matches(F.col("names"), ZONE_LAYOUT), F.lit("zone"))
        .when(header_matches(F.col("names"), COORDINATE_LAYOUT), F.lit("coordinate"))
        .otherwise(F.lit("unknown"))
        .alias("layout"),
        F.size("names").cast("int").alias("header_fields"),
    )
    # Every file has a header row, data or blank lines, or both, so the outer
    # join of the two one-row-per-file tables lists every file.
    return (
        headers.join(counts, "source_file", "full_outer")
        .select(
            "source_file",
            F.coalesce(F.col("layout"), F.lit("unknown")).alias("layout"),
            "header_fields",
            F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"),
            F.coalesce(F.col("blank_lines"), F.lit(0)).cast("bigint").alias("blank_lines"),
        )
    )


def _candidate_files(lines: DataFrame, layout, name_pattern: str) -> DataFrame:
    return _file_headers(lines).where(F.col("source_file").rlike(name_pattern)).withColumn(
        "accepted", header_matches(F.col("names"), layout)
    )


def rejected_files(lines: DataFrame, layout, name_pattern: str) -> DataFrame:
    """Files whose name matches but whose header does not fit the layout."""
    return (
        _candidate_files(lines, layout, name_pattern)
        .where(~F.col("accepted"))
        .select("source_file", "header", F.lit("header does not match the layout").alias("reason"))
    )


def file_decisions(lines: DataFrame, layout, name_pattern: str) -> DataFrame:
    """``source_file, header, accepted`` for every file whose header is in ``lines``."""
    return _candidate_files(lines, layout, name_pattern).select("source_file", "header", "accepted")


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the checkpoint folder, where lost executors can't take it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def accepted_lines(lines: DataFrame, layout, name_pattern: str, decisions: DataFrame | None = None) -> DataFrame:
    """Non-blank data lines of files whose name and header fit the layout.

    ``decisions`` (from :func:`file_decisions`) may carry header decisions
    made earlier, for lines whose header is not among ``lines``.
    """
    if decisions is None:
        decisions = materialized(file_decisions(lines, layout, name_pattern))
    accepted = decisions.where(F.col("accepted")).select("source_file").distinct()
    return lines_of_files(lines.where((F.col("line_number") > 1) & ~is_blank()), accepted)


def lines_of_files(lines: DataFrame, accepted: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """The lines whose ``source_file`` is in ``accepted`` (one row per file).

    The file names are broadcast if they are small enough.  If not, lines are
    shuffled by file and line number, so a large file is split over tasks.
    """
    size = accepted.agg(F.sum(F.octet_length("source_file") + 32)).first()[0] or 0
    if size <= broadcast_bytes:
        return lines.join(F.broadcast(accepted), "source_file", "left_semi")
    parts = accepted.select("source_file", F.explode(F.sequence(F.lit(0), F.lit(FILE_PARTS - 1))).alias("_part"))
    spread = lines.withColumn("_part", F.pmod(F.hash("line_number"), F.lit(FILE_PARTS)))
    return spread.join(parts, ["source_file", "_part"], "left_semi").drop("_part")


def split_fields(data: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add ``_f``, the line's fields as a struct of strings.

    The struct comes out of a one-element ``inline`` generator.  Catalyst
    does not push filters through a generator or merge it into later
    projections, so each line is parsed exactly once however many tests and
    columns use its fields.
    """
    ddl = ", ".join(f"`{n}` STRING" for n in names)
    parsed = F.from_csv(F.col("line"), ddl, {"mode": "PERMISSIVE", "escape": '"'})
    return data.select("*", F.inline(F.array(F.struct(parsed.alias("_f")))))


def read_feed(
    lines: DataFrame,
    layout,
    name_pattern: str,
    as_text: bool = False,
    trailing: Sequence[tuple[str, str]] = (),
    keep_line: bool = False,
    decisions: DataFrame | None = None,
) -> FeedRead:
    """Read the accepted files of a feed with ``layout``.

    Returns rows of ``source_file, line_number`` and the layout columns
    (plus ``trailing`` ones), typed unless ``as_text``.  ``keep_line`` also
    keeps the raw text as ``line``.  ``decisions`` replaces the header
    decisions taken from ``lines`` (see :func:`accepted_lines`).
    """
    cols = list(layout_of(layout)) + list(trailing)
    own = decisions is None
    if own:
        decisions = materialized(file_decisions(lines, layout, name_pattern))
    data = split_fields(accepted_lines(lines, layout, name_pattern, decisions), [n for n, _ in cols])
    values = [
        (F.col("_f")[n] if as_text else parse_as(F.col("_f")[n], t)).alias(n) for n, t in cols
    ]
    extra = [F.col("line")] if keep_line else []
    rows = data.select("source_file", "line_number", *values, *extra)
    rejected = (
        decisions.where(~F.col("accepted")).select(
            "source_file", "header", F.lit("header does not match the layout").alias("reason")
        )
        if own
        else rejected_files(lines, layout, name_pattern)
    )
    return FeedRead(rows, rejected)


def read_recent_feed(lines: DataFrame, as_text: bool = False) -> FeedRead:
    """The recent monthly files with the 17-column zone layout."""
    return read_feed(lines, ZONE_LAYOUT, RECENT_FILES, as_text=as_text)


def read_legacy_feed(lines: DataFrame, as_text: bool = False) -> FeedRead:
    """The older monthly files with the 19-column coordinate layout."""
    return read_feed(lines, COORDINATE_LAYOUT, LEGACY_FILES, as_text=as_text)


def read_recent_feed_text(lines: DataFrame) -> FeedRead:
    """Recent files as text: the 17 zone-layout fields and the two trailing charges."""
    return read_feed(lines, ZONE_LAYOUT, RECENT_FILES, as_text=True, trailing=ZONE_TRAILING)


def bad_lines(lines: DataFrame, layout, name_pattern: str) -> DataFrame:
    """Data lines of accepted files that are too short or hold an unparseable value.

    ``reason`` is ``short`` when the line has fewer fields than the layout,
    else ``unparseable`` when a non-empty layout field fails its type.  Text
    fields never fail.
    """
    return _classified(lines, layout, name_pattern).where(F.col("reason").isNotNull()).select(
        "source_file", "line_number", "reason", "line"
    )


def _classified(lines: DataFrame, layout, name_pattern: str) -> DataFrame:
    """Typed layout columns plus ``reason`` and ``line``.

    Each field is parsed once; a field fails when its text is non-empty and
    its typed value is NULL.
    """
    cols = list(layout_of(layout))
    data = split_fields(accepted_lines(lines, layout, name_pattern), [n for n, _ in cols])
    raw = {n: f"_raw_{i}" for i, (n, _) in enumerate(cols)}
    typed = data.select(
        "source_file",
        "line_number",
        "line",
        *[F.col("_f")[n].alias(raw[n]) for n, _ in cols],
    ).select("*", *[parse_as(F.col(raw[n]), t).alias(n) for n, t in cols])
    unparseable = F.lit(False)
    for n, t in cols:
        if t != "string":
            text = F.col(raw[n])
            unparseable = unparseable | (text.isNotNull() & (text != F.lit("")) & F.col(n).isNull())
    reason = (
        F.when(field_count() < F.lit(len(cols)), F.lit("short"))
        .when(unparseable, F.lit("unparseable"))
        .otherwise(F.lit(None).cast("string"))
    )
    return typed.select("source_file", "line_number", "line", *[n for n, _ in cols], reason.alias("reason"))


def classify_lines(lines: DataFrame, layout, name_pattern: str) -> DataFrame:
    """Every data line of the accepted files, typed, with its outcome.

    Columns: ``source_file, line_number``, the layout columns, ``reason``
    (NULL for a good line), ``line`` (kept only for bad lines) and
    ``outcome`` (``clean`` or ``bad``).  One parse per line serves both the
    clean table and the quarantine.
    """
    cols = [n for n, _ in layout_of(layout)]
    bad = F.col("reason").isNotNull()
    return _classified(lines, layout, name_pattern).select(
        "source_file",
        "line_number",
        *cols,
        "reason",
        F.when(bad, F.col("line")).alias("line"),
        F.when(bad, F.lit("bad")).otherwise(F.lit("clean")).alias("outcome"),
    )


def split_clean_and_bad(lines: DataFrame, layout, name_pattern: str) -> tuple[DataFrame, DataFrame]:
    """Typed rows of the good lines, and the bad lines with their reason."""
    cols = [n for n, _ in layout_of(layout)]
    classified = _classified(lines, layout, name_pattern)
    clean = classified.where(F.col("reason").isNull()).select("source_file", "line_number", *cols)
    bad = classified.where(F.col("reason").isNotNull()).select("source_file", "line_number", "reason", "line")
    return clean, bad


def late_rows(parsed: DataFrame) -> DataFrame:
    """Parsed rows whose pickup month differs from the month in the file name."""
    month = F.regexp_extract(F.col("source_file"), FILE_MONTH, 1)
    return parsed.select(
        "source_file",
        "line_number",
        month.alias("file_month"),
        PICKUP,
    ).where(F.col(PICKUP).isNotNull() & (F.date_format(F.col(PICKUP), "yyyy-MM") != F.col("file_month")))


def _value_class(v) -> Column:
    """0 int, 1 bigint, 2 double, 100 timestamp, 200 other text; NULL when empty."""
    cls = (
        F.when(v.rlike(INTEGER_TEXT), F.when(v.try_cast("int").isNotNull(), F.lit(0))
               .when(v.try_cast("bigint").isNotNull(), F.lit(1)).otherwise(F.lit(2)))
        .when(v.rlike(DECIMAL_TEXT), F.lit(2))
        .when(v.rlike(TIMESTAMP_TEXT) & v.try_cast("timestamp_ntz").isNotNull(), F.lit(100))
        .otherwise(F.lit(200))
    )
    return F.when(v.isNotNull() & (v != F.lit("")), cls)


# Candidate types for inference, in the order of their class codes above.
NUMERIC_CLASSES = ("int", "bigint", "double")


def infer_types(text_rows: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """The narrowest type every non-empty value of each column parses as.

    Candidates are int, bigint, double and timestamp.  The rows are unpivoted
    to (column, text) pairs so one small expression classifies every value;
    a group-by on the column position then keeps the widest numeric class
    and whether timestamps or other text occur (at most one row per column
    reaches the Spark driver).  A column with no non-empty value, with text
    that fits no candidate, or mixing numbers and timestamps is a string.
    """
    pairs = F.array(*[F.struct(F.lit(i).alias("pos"), F.col(c).alias("text")) for i, c in enumerate(columns)])
    classes = text_rows.select(F.inline(pairs)).select("pos", _value_class(F.col("text")).alias("k"))
    k = F.col("k")
    stats = classes.groupBy("pos").agg(
        F.max(F.when(k < 100, k)).alias("num"),
        F.count_if(k == 100).alias("ts"),
        F.count_if(k == 200).alias("text"),
        F.count(k).alias("present"),
    )
    seen = {r["pos"]: r for r in stats.collect()}
    types = {}
    for i, c in enumerate(columns):
        r = seen.get(i)
        chosen = "string"
        if r is not None and r["present"] > 0 and r["text"] == 0:
            if r["ts"] == 0:
                chosen = NUMERIC_CLASSES[r["num"]]
            elif r["num"] is None:
                chosen = "timestamp_ntz"
        types[c] = chosen
    return types


def read_feed_inferred(lines: DataFrame, layout, name_pattern: str) -> DataFrame:
    """Accepted files with each column typed by :func:`infer_types`."""
    names = [n for n, _ in layout_of(layout)]
    text = read_feed(lines, layout, name_pattern, as_text=True).rows
    types = infer_types(text, names)
    return text.select(*[parse_as(F.col(n), types[n]).alias(n) for n in names])
