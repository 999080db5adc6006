"""Web archives: write pages as WARC records and read any archive back, with segmented records put together again.

A page is an HTTP response in chunked framing.  Pages with equal content are stored once; the others refer to that
record.  A record longer than a segment is continued in further records, which name the first one and their number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm.components import stored
from skyledger.session import fresh_dir
from skyledger.sources.tables import load_table

VERSION = "WARC/1.1\r\n"
CHUNK_BYTES = 8_192
#: Records are cut into segments of this size.
SEGMENT_BYTES = 4_096
#: Which pages repeat others is sent to every executor only up to so many pages; beyond it, pages are shuffled to meet it.
BROADCAST_PAGES = 500_000
#: Shorter pages are always stored in full.
REVISIT_BYTES = 1_000


def _line(name: str, value: Column | str) -> Column:
    """A header line; nothing if the value is NULL."""
    value = F.lit(value) if isinstance(value, str) else F.regexp_replace(value.cast("string"), r"[\r\n]", " ")
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _pieces(data: Column, size: int) -> Column:
    """Binary data cut into pieces of `size` bytes, at least one."""
    count = F.greatest(F.lit(1), F.ceil(F.octet_length(data) / size).cast("int"))
    return F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.substring(data, i * size + 1, F.lit(size)))


def _chunked(data: Column) -> Column:
    """Chunked transfer framing of binary data, as text that may not be valid UTF-8."""
    chunk = F.transform(_pieces(data, CHUNK_BYTES), lambda c: F.when(F.octet_length(c) > 0, F.concat(
        F.lower(F.hex(F.octet_length(c))), F.lit("\r\n"), c.cast("string"), F.lit("\r\n"))).otherwise(F.lit("")))
    return F.concat(F.array_join(chunk, ""), F.lit("0\r\n\r\n"))


def _named(pages: DataFrame) -> DataFrame:
    """Pages with a `name` for each row.  Only rows that share a page_id, or have none, are numbered, and stored to fix the numbers."""
    number = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    pages = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"), F.concat(F.lit("urn:page:"), number).alias("name"))
    shared = stored(pages.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.max(F.col("page_id").isNull()).alias("without")).where("n > 1 OR without").select("name"), "shared-ids")
    numbered = stored(pages.join(shared, "name", "left_semi").withColumn("row", F.monotonically_increasing_id()), "shared-pages")
    first = numbered.where("page_id IS NOT NULL").groupBy("name").agg(F.min("row").alias("row"), F.lit(True).alias("first"))
    further = F.when(F.col("first"), F.lit("")).otherwise(F.concat(F.lit(":row:"), F.col("row")))
    numbered = numbered.join(first, ["name", "row"], "left").withColumn("name", F.concat("name", further))
    return pages.join(shared, "name", "left_anti").unionByName(numbered.select(*pages.columns))


def _revisits(pages: DataFrame) -> DataFrame:
    """Pages that repeat another one's content: name, and the name of the page that keeps it (`stored`)."""
    keys = stored(pages.where(F.octet_length("payload") >= REVISIT_BYTES).select("name", "page_id", F.unhex(F.sha1("payload")).alias("digest")), "page-digests")
    repeated = keys.groupBy("digest").agg(F.max(F.struct("page_id", "name")).alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return stored(keys.join(repeated, "digest").where("kept.page_id != page_id").select("name", F.col("kept.name").alias("stored")), "revisits")


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write pages (page_id, url, html) as compressed WARC files below `path`, records cut after `segment_bytes`.

    Of pages with the same content of `REVISIT_BYTES` or more, the one with the largest page_id is stored and the others refer
    to it.  NULL html is empty, and a NULL url is left out.  Each row's record has an id of its own: `<urn:page:page_id>`, with a
    further number where rows share a page_id or have none.
    """
    pages = _named(pages)
    revisits = _revisits(pages)
    if revisits.count() <= BROADCAST_PAGES:
        revisits = F.broadcast(revisits)
    rows = pages.join(revisits, "name", "left").select(
        "name", "url", "payload", "stored", F.col("stored").isNotNull().alias("revisit"), F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size"))
    http = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n")
    block = F.when(F.col("revisit"), F.concat(http, _line("Content-Length", F.col("size")), F.lit("\r\n"))).otherwise(
        F.concat(http, F.lit("Transfer-Encoding: chunked\r\n\r\n"), _chunked(F.col("payload"))))
    parts = rows.withColumn("block", block.cast("binary")).withColumn("total", F.octet_length("block")).select(
        "name", "url", "digest", "stored", "revisit", "total", F.posexplode_outer(_pieces(F.col("block"), segment_bytes)).alias("part", "content"))
    name = F.concat(F.lit("<"), F.col("name"), F.lit(">"))
    first, split = F.col("part") == 0, F.col("total") > segment_bytes
    record = F.concat(
        F.lit(VERSION), _line("WARC-Type", F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        _line("WARC-Record-ID", F.when(first, name).otherwise(F.concat(F.lit("<"), F.col("name"), F.lit(":"), F.col("part") + 1, F.lit(">")))),
        _line("WARC-Date", date), _line("WARC-Target-URI", F.col("url")), _line("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), F.col("digest")))),
        _line("WARC-Refers-To", F.when(F.col("revisit"), F.concat(F.lit("<"), F.col("stored"), F.lit(">")))),
        _line("WARC-Profile", F.when(F.col("revisit"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _line("WARC-Segment-Number", F.when(split, F.col("part") + 1)), _line("WARC-Segment-Origin-ID", F.when(~first, name)),
        _line("WARC-Segment-Total-Length", F.when((F.col("part") + 1) * segment_bytes >= F.col("total"), F.when(split, F.col("total")))),
        _line("Content-Length", F.octet_length("content")), F.lit("\r\n"), F.col("content").cast("string"))
    parts.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def parse_headers(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name."""
    pairs = (line.partition(b":") for line in head.split(b"\r\n") if b":" in line)
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def decode_response(block: bytes) -> tuple[bytes | None, int | None]:
    """Payload of an HTTP response without its transfer framing, and the length that its headers declare.

    The payload is None if the framing is damaged.
    """
    head, _, body = block.partition(b"\r\n\r\n")
    headers = parse_headers(head)
    declared = headers.get("content-length", "")
    length = int(declared) if declared.isdecimal() else None
    if headers.get("transfer-encoding", "").lower() != "chunked":
        return body, length
    chunks, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].partition(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            size = -1
        if size < 0 or end + 2 + size > len(body):
            return None, length
        if not size:
            return b"".join(chunks), length
        chunks.append(body[end + 2:end + 2 + size])
        at = end + 2 + size + 2


_RECORD = {"warc-type": "type", "warc-record-id": "record_id", "warc-target-uri": "uri", "warc-payload-digest": "digest", "warc-refers-to": "refers_to",
           "warc-segment-number": "segment", "warc-segment-origin-id": "origin", "warc-segment-total-length": "total"}


def read_records(spark: SparkSession, path: str, version: str = VERSION) -> DataFrame:
    """All records of the WARC files below `path`, segments still apart: the named headers and `content`.

    Files are read as a stream of pieces between version lines.  A record whose content holds such a line arrives in
    several pieces, which are joined until its declared length is reached.
    """
    mark = version.encode()

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, source = b"", None
        for batch in batches:
            rows: list[dict] = []
            for file, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held, source = (held + mark + piece if held and file == source else piece), file
                head, gap, content = held.partition(b"\r\n\r\n")
                headers = parse_headers(head)
                if not gap or "content-length" not in headers:
                    held = b""
                elif len(content) >= int(headers["content-length"]):
                    rows.append({name: headers.get(key) for key, name in _RECORD.items()} | {"content": content[:int(headers["content-length"])]})
                    held = b""
            fields = [(name, pa.string()) for name in _RECORD.values()] + [("content", pa.binary())]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))

    pieces = spark.read.option("lineSep", version).text(path).select(F.input_file_name(), F.col("value").cast("binary"))
    return pieces.mapInArrow(parse, ", ".join(f"{name} string" for name in _RECORD.values()) + ", content binary")


def join_segments(records: DataFrame) -> DataFrame:
    """Put continued records together: type, record_id, uri, digest, refers_to, content, complete.

    Only continued records are shuffled.  A record is complete if its segments are numbered from 1 without gap and add up to
    the total length in the last; otherwise its content is NULL.
    """
    names = ["type", "record_id", "uri", "digest", "refers_to"]
    whole = records.where("segment is null").select(*names, "content", F.lit(True).alias("complete"))
    parts = records.where("segment is not null").withColumn("number", F.col("segment").cast("int"))
    start = F.struct(*names)
    joined = parts.groupBy(F.coalesce("origin", "record_id").alias("first_id")).agg(
        F.array_sort(F.collect_set(F.struct("number", "content"))).alias("segments"), F.max(F.col("total").cast("long")).alias("total"),
        F.max(F.when(F.col("number") == 1, start)).alias("first"))
    numbers = F.transform("segments", lambda s: s["number"])
    content = F.array_join(F.transform("segments", lambda s: s["content"].cast("string")), "").cast("binary")
    complete = F.coalesce((numbers == F.sequence(F.lit(1), F.size(numbers))) & (F.octet_length(content) == F.col("total")), F.lit(False))
    joined = joined.select(*[F.col(f"first.{x}").alias(x) for x in names if x != "record_id"], F.col("first_id").alias("record_id"), content.alias("content"), complete.alias("complete"))
    return whole.union(joined.select(*names, F.when(F.col("complete"), F.col("content")).alias("content"), "complete"))


@F.arrow_udf(T.StructType().add("bytes", T.LongType()).add("digest", T.StringType()))
def _measure(content: pa.Array) -> pa.Array:
    """Length and SHA-1 of the payload of HTTP responses; without payload, the declared length."""
    rows = []
    for block in content:
        payload, declared = decode_response(block.as_py()) if block.is_valid else (None, None)
        known = payload is not None and (payload or not declared)
        rows.append({"bytes": len(payload) if known else declared, "digest": hashlib.sha1(payload).hexdigest() if known else None})
    return pa.array(rows, pa.struct([("bytes", pa.int64()), ("digest", pa.string())]))


def archive_report(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as web archives in the shared folder and list what the archives hold."""
    path = fresh_dir(spark, "archives")
    write_archives(load_table(spark, root, "pages"), path)
    found = join_segments(read_records(spark, path)).withColumn("payload", _measure("content"))
    number = [F.regexp_extract(F.col(name), r"<urn:page:(-?[0-9]+)(:row:[0-9]+)?>", 1).try_cast("long") for name in ("record_id", "refers_to")]
    return found.select(number[0].alias("page_id"), F.col("payload.bytes").alias("payload_bytes"),
                        F.coalesce(F.col("payload.digest"), F.regexp_replace("digest", "^sha1:", "")).alias("payload_digest"),
                        F.col("type").alias("record_type"), number[1].alias("refers_to"))
