"""Web archives (WARC 1.1): writing captures and assembling them again.

A capture is a transaction of three records: the request, the response (or a
revisit that points to an earlier response with the same payload) and the
metadata. They carry identifiers of their own and name each other through
``WARC-Concurrent-To``. Reading finds the records in the archives, joins them
through those identifiers and returns one nested row per capture.

Records are text, so Spark's text writer produces the archives directly, with
the end of a record as line separator. Reading follows the stated lengths, so
payloads may hold anything, also the mark that starts a record.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.common import read, scratch_path, stored

RECORD_END = "\r\n\r\n"
# Equal payloads below this size are stored again rather than referred to.
MIN_REVISIT_BYTES = 100
# An archive is read whole by one task, so it stays well below the 2 GB that a single value can hold.
ARCHIVE_BYTES = 256_000_000
PAGES_PER_ARCHIVE = 8192

RECORD = (
    "record_id string, type string, target_uri string, date string, concurrent_to array<string>, refers_to string, "
    "head string, fields map<string,string>, payload_bytes long, payload_digest string, payload binary"
)
_RECORD_ARROW = pa.schema([
    ("record_id", pa.string()), ("type", pa.string()), ("target_uri", pa.string()), ("date", pa.string()),
    ("concurrent_to", pa.list_(pa.string())), ("refers_to", pa.string()), ("head", pa.string()),
    ("fields", pa.map_(pa.string(), pa.string())), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("payload", pa.binary()),
])


def _record_id(role: str, *parts: Column) -> Column:
    """An identifier that depends on the capture and the record's role in it."""
    digest = F.md5(F.to_json(F.struct(F.lit(role), *parts)).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(headers: list[tuple[str, Column | str]], block: Column) -> Column:
    """A record without its end; headers that are NULL are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value)) for name, value in headers]
    size = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, size), F.lit(RECORD_END), block)


def _archive(size: Column, archive_bytes: int) -> Column:
    """Number of the archive, among those of its task, that takes a page of ``size`` bytes.

    Pages are classed by size, each class up to twice as large as the one
    before. Of a run of consecutive pages, as many as fit if all were of the
    class's full size, those of one class share an archive.
    """
    smallest = archive_bytes / PAGES_PER_ARCHIVE
    size_class = F.greatest(F.ceil(F.log2(size / smallest)), F.lit(0))
    run = F.greatest(F.floor(PAGES_PER_ARCHIVE / F.pow(F.lit(2.0), size_class)), F.lit(1))
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return F.concat_ws("-", size_class, F.floor(position / run))


def write_captures(pages: DataFrame, path: str, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   date: str | None = None, codec: str = "gzip", min_revisit_bytes: int = MIN_REVISIT_BYTES,
                   archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write three records per page to archives in the new folder ``path``.

    Of pages with the same payload of ``min_revisit_bytes`` or more, the one
    with the smallest id (then address) gets the response, the others revisit
    it. A NULL payload is empty. Pages without an id revisit, but are never
    referred to. Rows alike in id, address and payload get the same record
    identifiers and are one capture when read, with their number as ``copies``.
    No archive holds more than ``archive_bytes`` before compression, unless a
    single page does.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).cast("string").alias("page_id"), F.col(id_col).alias("order"),
        F.regexp_replace(F.col(url_col), r"[\r\n]+", "%0A").alias("url"), html.alias("html"), F.sha2(html, 256).alias("digest"),
    )
    first = (
        rows.where((F.octet_length("html") >= min_revisit_bytes) & F.col("order").isNotNull()).groupBy("digest")
        .agg(F.min(F.struct("order", "page_id", "url")).alias("first"))
    )
    joined = rows.join(first, "digest", "left")
    key = (F.col("page_id"), F.col("url"), F.col("digest"))
    own_first = F.col("page_id").eqNullSafe(F.col("first.page_id")) & F.col("url").eqNullSafe(F.col("first.url"))
    revisit = F.col("first").isNotNull() & ~own_first
    response_id = _record_id("response", *key)
    digest = F.concat(F.lit("sha256:"), F.col("digest"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))
    about = [("WARC-Target-URI", F.col("url")), ("WARC-Date", date)]
    host = F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#]*)", 1)
    target = F.regexp_extract(F.coalesce("url", F.lit("")), r"://[^/?#]*([^#]*)", 1)
    records = F.array(
        _record([("WARC-Type", "request"), ("WARC-Record-ID", _record_id("request", *key)), *about,
                 ("WARC-Concurrent-To", response_id), ("Content-Type", "application/http; msgtype=request")],
                F.concat(F.lit("GET "), F.when(F.startswith(target, F.lit("/")), target).otherwise(F.concat(F.lit("/"), target)),
                         F.lit(" HTTP/1.1\r\nHost: "), host, F.lit("\r\n\r\n"))),
        F.when(revisit, _record(
            [("WARC-Type", "revisit"), ("WARC-Record-ID", response_id), *about, ("WARC-Payload-Digest", digest),
             ("WARC-Refers-To", _record_id("response", F.col("first.page_id").alias("page_id"), F.col("first.url").alias("url"), F.col("digest"))),
             ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
             ("Content-Type", "application/http; msgtype=response")], http,
        )).otherwise(_record(
            [("WARC-Type", "response"), ("WARC-Record-ID", response_id), *about, ("WARC-Payload-Digest", digest),
             ("Content-Type", "application/http; msgtype=response")], F.concat(http, F.col("html")))),
        _record([("WARC-Type", "metadata"), ("WARC-Record-ID", _record_id("metadata", *key)), *about,
                 ("WARC-Concurrent-To", response_id), ("Content-Type", "application/warc-fields")],
                F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id"), F.lit("\r\n")), F.lit(""))),
    )
    # The headers of the three records take up to about 2,000 bytes and name the address four times.
    size = F.octet_length("html") + 4 * F.coalesce(F.octet_length("url"), F.lit(0)) + 2000
    (joined.withColumn("archive", _archive(size, archive_bytes)).select("archive", F.explode(records).alias("value"))
     .write.partitionBy("archive").option("lineSep", RECORD_END).option("compression", codec).text(path))


class _Gunzip(io.RawIOBase):
    """Reads one or many gzip members after each other without holding the whole output."""

    def __init__(self, data: bytes):
        self.data, self.at, self.member = memoryview(data), 0, None

    def readable(self) -> bool:
        return True

    def readinto(self, out) -> int:
        while True:
            if self.member is None or self.member.eof:
                if self.member is not None:
                    self.at -= len(self.member.unused_data)
                if self.at >= len(self.data):
                    return 0
                self.member = zlib.decompressobj(31)
            feed = self.member.unconsumed_tail
            if not feed:
                feed = self.data[self.at:self.at + 65536]
                self.at += len(feed)
                if not feed:
                    raise EOFError("archive ends inside a gzip member")
            got = self.member.decompress(feed, len(out))
            if got:
                out[:len(got)] = got
                return len(got)


def records_of(data: bytes) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Headers (lower-cased names, all values) and block of every record in one archive."""
    source = io.BufferedReader(_Gunzip(data), 1 << 18) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)
    while line := source.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record starts with {line[:40]!r}")
        headers: dict[str, list[str]] = {}
        while (line := source.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers.setdefault(name.strip().lower(), []).append(value.strip())
        size = int(headers["content-length"][0])
        block = source.read(size)
        if len(block) < size:
            raise EOFError("archive ends inside a record")
        yield headers, block


def _parse(with_payload: bool):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        held = 0
        for batch in batches:
            for content in batch["content"]:
                for headers, block in records_of(content.as_py()):
                    one = lambda name: headers.get(name, [None])[0]
                    kind, media = one("warc-type"), one("content-type") or ""
                    head, payload, fields = None, block, None
                    if media.startswith("application/http"):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        head = head.decode("utf-8", "replace")
                    elif media.startswith("application/warc-fields"):
                        pairs = (x.partition(":") for x in block.decode("utf-8", "replace").splitlines() if ":" in x)
                        fields = list({k.strip(): v.strip() for k, _, v in pairs}.items())
                    full = kind != "revisit"
                    rows.append({
                        "record_id": one("warc-record-id"), "type": kind, "target_uri": one("warc-target-uri"),
                        "date": one("warc-date"), "concurrent_to": headers.get("warc-concurrent-to", []),
                        "refers_to": one("warc-refers-to"), "head": head, "fields": fields,
                        "payload_bytes": len(payload) if full else None,
                        "payload_digest": hashlib.sha256(payload).hexdigest() if full else None,
                        "payload": payload if full and with_payload else None,
                    })
                    held += len(payload) if with_payload else 500
                    if held > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=_RECORD_ARROW)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=_RECORD_ARROW)

    return parse


def read_records(spark: SparkSession, path: str, *, payload: bool = True) -> DataFrame:
    """Every record of the archives under ``path``, plain or gzip, as ``RECORD`` rows."""
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parse(payload), RECORD)


def read_captures(spark: SparkSession, path: str, *, payload: bool = True) -> DataFrame:
    """One nested row per capture in the archives under ``path``.

    A response or revisit is joined with the request and metadata records that
    it names, or that name it, as concurrent. Missing ones are NULL; of
    several of one kind the smallest identifier is taken. Responses or revisits
    repeated under one identifier are one row, and ``copies`` is their number. A revisit gets payload, size and digest
    of the response it refers to (NULL if the archives lack it). ``original``
    is that response's metadata, for a response its own. ``payload=False`` leaves out the payload's
    bytes, but not its size and digest.
    """
    records = stored(read_records(spark, path, payload=payload), "warc-records")
    kept = F.col("type").isin("response", "revisit")
    named = records.select("record_id", "type", F.explode("concurrent_to").alias("other"))
    pairs = named.where(kept).select(F.col("record_id").alias("capture"), F.col("other").alias("record_id")).union(
        named.where(~kept).select(F.col("other").alias("capture"), "record_id")).distinct()
    beside = records.where(F.col("type").isin("request", "metadata")).select("record_id", "type", "head", "fields")
    side = lambda kind, value: F.min_by(F.when(F.col("type") == kind, value), F.when(F.col("type") == kind, F.col("record_id")))
    sides = beside.join(pairs, "record_id").groupBy("capture").agg(
        side("request", F.struct("record_id", "head")).alias("request"),
        side("metadata", F.struct("record_id", "fields")).alias("metadata"),
    ).withColumnRenamed("capture", "record_id")
    captures = (
        records.where(kept).groupBy("record_id")
        .agg(*[F.first(c).alias(c) for c in ("type", "target_uri", "date", "refers_to", "head", "payload_bytes", "payload_digest", "payload")],
             F.count(F.lit(1)).cast("int").alias("copies"))
        .join(sides, "record_id", "left")
    )
    body = ("payload_bytes", "payload_digest", "payload")
    # A response is its own original, so no two captures without a reference share a join key.
    originals = captures.where("type = 'response'").select(
        F.col("record_id").alias("source"), F.struct(*body, "metadata").alias("original"))
    joined = captures.withColumn("source", F.coalesce("refers_to", "record_id")).join(originals, "source", "left")
    return joined.select(
        "record_id", "type", "target_uri", "date", "refers_to",
        F.struct("head", *[F.coalesce(c, f"original.{c}").alias(c) for c in body]).alias("response"),
        "request", "metadata", F.col("original.metadata").alias("original"), "copies",
    )


def run_warc_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Archive every crawled page, read the archives back and describe each page's capture, one row per page."""
    path = scratch_path(spark, "warc")
    pages = read(spark, root, "pages")
    write_captures(pages, path)
    page_id = lambda c: F.element_at(F.col(f"{c}.fields"), "page-id").cast(pages.schema["page_id"].dataType)
    captures = read_captures(spark, path, payload=False)
    each = captures.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return each.select(
        page_id("metadata").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("type").alias("record_type"), F.when(F.col("type") == "revisit", page_id("original")).alias("refers_to"),
    )
