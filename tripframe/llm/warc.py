"""WARC archives: written once per task, read back in byte ranges.

Every record is a gzip member of its own, so an archive can be split anywhere.
A reading task looks for gzip magic in its range, accepts a place only if
decoding there yields a WARC header, and then follows the members; it owns the
records that start inside its range, whichever range they end in.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.llm.storage import shared_dir

MAGIC = b"\x1f\x8b\x08"
#: Bytes of an archive that one task reads.
SPLIT_BYTES = 32 << 20
CHUNK = 1 << 20
DATE = "1970-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """One record.  A revisit keeps the HTTP header alone, which states the payload's length."""
    page = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    if url:
        fields.append(("WARC-Target-URI", "".join(url.split())))
    if refers_to is None:
        page += payload
    else:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields.append(("Content-Length", str(len(page))))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    pack = zlib.compressobj(3, zlib.DEFLATED, 31)
    return pack.compress(head.encode() + page + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html", least: int = 0, date: str = DATE) -> DataFrame:
    """Write one record per page below ``folder``; returns ``(path, bytes)`` of the archives.

    Of the pages with equal payloads of at least ``least`` bytes, the one with
    the smallest key is written whole and the others revisit it.  A null html
    is an empty payload; a null key never becomes a reference.  A task that is
    repeated writes a new archive, and only the archives listed here count.
    """
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    kind = pages.schema[key].dataType.simpleString()
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    first = rows.where(F.octet_length("payload") >= least).groupBy("digest").agg(F.min("id").alias("first"))
    marked = rows.join(first, "digest", "left").select("id", "url", "payload", F.when(F.col("id") != F.col("first"), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        size = 0
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                for i in range(batch.num_rows):
                    data = _record(*(batch.column(c)[i].as_py() for c in range(4)), date)
                    size += len(data)
                    out.write(data)
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([size], pa.int64())], names=["path", "bytes"])

    return marked.select("id", "url", "payload", F.col("refers_to").cast(kind)).mapInArrow(write, "path string, bytes long")


class _Window:
    """Bytes of a file from a given place on, read as they are needed."""

    def __init__(self, file, start: int):
        self.file, self.start, self.data = file, start, b""
        file.seek(start)

    def more(self) -> bool:
        data = self.file.read(CHUNK)
        self.data += data
        return bool(data)

    def drop(self, n: int) -> None:
        self.data, self.start = self.data[n:], self.start + n


def _member(window: _Window, only_head: bool = False) -> bytes | None:
    """The gzip member at the window's start, which moves past it; None if there is no whole member."""
    unpack = zlib.decompressobj(31)
    out, used = [], 0
    while True:
        if used == len(window.data) and not window.more():
            return None
        part = window.data[used : used + (4096 if only_head else CHUNK)]
        try:
            out.append(unpack.decompress(part))
        except zlib.error:
            return None
        used += len(part) - len(unpack.unused_data)
        if only_head and sum(map(len, out)) >= 5:
            return b"".join(out)
        if unpack.eof:
            if not only_head:
                window.drop(used)
            return b"".join(out)


def records_in_range(file, start: int, end: int) -> Iterator[bytes]:
    """The records that start at ``start`` or later, but before ``end``."""
    window, aligned = _Window(file, start), False
    while window.start < end:
        if not aligned:
            while (at := window.data.find(MAGIC)) < 0:
                window.drop(max(0, len(window.data) - len(MAGIC) + 1))
                if window.start >= end or not window.more():
                    return
            window.drop(at)
            if window.start >= end:
                return
            if not (_member(window, only_head=True) or b"").startswith(b"WARC/"):
                window.drop(1)  # the same three bytes inside compressed data
                continue
        record = _member(window)
        if record is None:
            if not window.data and not window.more():
                return
            window.drop(1)
            aligned = False
            continue
        aligned = True
        yield record


def read_archives(spark: SparkSession, archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """One row per record of the archives ``(path, bytes)``: its headers and body."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, place = fs.FileSystem.from_uri(path)
                with store.open_input_file(place) as file:
                    found, held = [], 0
                    for record in records_in_range(file, start, end):
                        head, _, body = record.partition(b"\r\n\r\n")
                        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                        found.append(([*fields.items()], body[: int(fields["Content-Length"])]))
                        held += len(record)
                        if held > 8 << 20:
                            yield _rows(found)
                            found, held = [], 0
                    yield _rows(found)

    starts = F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))
    ranges = archives.where("bytes > 0").select("path", F.explode(starts).alias("start")).withColumn("end", F.col("start") + split_bytes)
    tasks = spark.sparkContext.defaultParallelism
    return ranges.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), "path", "start").mapInArrow(read, "headers map<string,string>, body binary")


def _rows(found: list) -> pa.RecordBatch:
    headers = pa.array([h for h, _ in found], pa.map_(pa.string(), pa.string()))
    return pa.RecordBatch.from_arrays([headers, pa.array([b for _, b in found], pa.binary())], names=["headers", "body"])


def archive_report(spark, data_dir: str) -> DataFrame:
    """Every page as its WARC record tells it, after a round trip through archives."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    folder = shared_dir(spark)
    folder = f"{folder if ':' in folder else 'file://' + folder}/archives-{uuid.uuid4().hex}"
    archives = write_archives(pages, folder).checkpoint()
    header = F.col("headers")
    page_id = F.regexp_extract(header["WARC-Record-ID"], "^<urn:page:(.+)>$", 1)
    # The HTTP header of either kind of record states the payload's full length.
    length = F.regexp_extract(F.decode(F.substring("body", 1, 200), "ISO-8859-1"), "Content-Length: (\\d+)", 1)
    kind = pages.schema["page_id"].dataType
    return read_archives(spark, archives).select(
        F.nullif(page_id, F.lit("")).cast(kind).alias("page_id"),
        length.cast("long").alias("payload_bytes"),
        F.substring_index(header["WARC-Payload-Digest"], ":", -1).alias("payload_digest"),
        header["WARC-Type"].alias("record_type"),
        F.regexp_extract(F.coalesce(header["WARC-Refers-To"], F.lit("<urn:page:>")), "^<urn:page:(.*)>$", 1).alias("_to"),
    ).withColumn("refers_to", F.nullif("_to", F.lit("")).cast(kind)).drop("_to")
