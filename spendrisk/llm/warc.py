"""Write crawled pages as WARC archives and put captures together again.

Each page becomes three records: the request, the response and a metadata record,
both of the others naming the response as concurrent. Pages whose payload another
page already holds become revisits, which name that response and carry no payload.
Reading gathers the records of a capture through those identifiers, in whatever
order and file they lie.

Each record is a gzip member of its own, as archive readers expect that seek to a record.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from io import BytesIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

VERSION = "WARC/1.1"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = "\r\n\r\n"
#: Bytes that are unpacked at a time, and of payloads in one batch of parsed records.
BLOCK = 8_000_000
#: Columns of a parsed record and the header or part that each holds.
RECORD_SCHEMA = (
    "type string, record_id string, concurrent_to string, refers_to string, uri string, date string, "
    "declared_digest string, http_length long, fields string, payload binary"
)
HEADERS = {
    "type": "warc-type",
    "record_id": "warc-record-id",
    "concurrent_to": "warc-concurrent-to",
    "refers_to": "warc-refers-to",
    "uri": "warc-target-uri",
    "date": "warc-date",
    "declared_digest": "warc-payload-digest",
}


def _record(kind: Column | str, record_id: Column, date: str, uri: Column, content_type: str, block: Column, **headers: Column) -> Column:
    """The text of one record, without the blank lines that end it. A null header is left out."""
    lines = {
        "WARC-Type": kind if isinstance(kind, Column) else F.lit(kind),
        "WARC-Record-ID": record_id,
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": uri,
        **{name.replace("_", "-"): value for name, value in headers.items()},
        "Content-Type": F.lit(content_type),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    head = F.concat_ws("\r\n", F.lit(VERSION), *[F.concat(F.lit(f"{name}: "), value) for name, value in lines.items()])
    return F.concat(head, F.lit(END), block)


def write_pages(pages: DataFrame, path: str, date: str, least_bytes: int = 100, bytes_per_file: int = 100_000_000) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped archives in the new folder ``path``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    smallest page_id is a response and the others revisit it. A null html is an
    empty payload, a null url leaves out the header. Every row is a capture; equal
    rows are numbered. A page without page_id is always a response.

    A file holds as many captures as pages of average size fill ``bytes_per_file``. Its name
    ends in .txt, as Spark's text writer names it.
    """
    html = F.coalesce("html", F.lit(""))
    # A null url and an empty one differ.
    pages = pages.select("page_id", "url", html.alias("html"), F.coalesce(F.concat(F.lit("url "), "url"), F.lit("")).alias("place"))
    digests = pages.select("page_id", "place", F.sha2("html", 256).alias("digest"), F.octet_length("html").alias("size"))
    rows, size = digests.agg(F.count(F.lit(1)), F.sum(F.col("size") + 1)).first()
    repeated = (
        digests.where((F.col("size") >= least_bytes) & F.col("page_id").isNotNull())
        .groupBy("digest")
        .agg(F.min(F.struct("page_id", "place")).alias("original"), F.max("page_id").alias("last"))
        .where("last > original.page_id")
    )
    revisits = digests.join(repeated, "digest").where("page_id > original.page_id").select("page_id", "digest", "original").distinct()

    # One exchange serves the numbering of repeats and the join.
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    captures = (
        pages.withColumn("digest", F.sha2("html", 256))
        .repartition(parts, "page_id", "digest")
        .withColumn("repeat", F.row_number().over(Window.partitionBy("page_id", "digest", "place").orderBy("place")))
        .join(revisits, ["page_id", "digest"], "left")
    )
    uri = F.regexp_replace("url", r"[\r\n]", "%0A")
    # Identifiers follow from page, payload, url and repeat, so a revisit can name its response.
    def urn(kind: str, page_id: Column, place: Column, repeat: Column) -> Column:
        digits = F.md5(F.concat_ws("|", F.lit(kind), F.coalesce(page_id.cast("string"), F.lit("")), "digest", repeat.cast("string"), place))
        return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))

    is_revisit = F.col("original").isNotNull()
    row = F.col("page_id"), F.col("place"), F.col("repeat")
    capture_id = urn("capture", *row)
    refers_to = F.when(is_revisit, urn("capture", F.col("original.page_id"), F.col("original.place"), F.lit(1)))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit(END))
    response = _record(
        F.when(is_revisit, "revisit").otherwise("response"),
        capture_id,
        date,
        uri,
        "application/http; msgtype=response",
        F.concat(http, F.when(is_revisit, "").otherwise(F.col("html"))),
        WARC_Payload_Digest=F.concat(F.lit("sha256:"), "digest"),
        WARC_Refers_To=refers_to,
        WARC_Profile=F.when(is_revisit, PROFILE),
    )
    target = F.coalesce(F.regexp_extract("url", r"^[a-z]+://[^/]+(/[^#\s]*)", 1), F.lit(""))
    host = F.coalesce(F.regexp_extract("url", r"^[a-z]+://([^/\s]+)", 1), F.lit(""))
    request = _record(
        "request",
        urn("request", *row),
        date,
        uri,
        "application/http; msgtype=request",
        F.concat(F.lit("GET "), F.when(target == "", "/").otherwise(target), F.lit(" HTTP/1.1\r\nHost: "), host, F.lit(END)),
        WARC_Concurrent_To=capture_id,
    )
    metadata = _record(
        "metadata",
        urn("metadata", *row),
        date,
        uri,
        "application/warc-fields",
        F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n")),
        WARC_Concurrent_To=capture_id,
    )
    packed = captures.select(request.alias("request"), response.alias("response"), metadata.alias("metadata")).mapInArrow(_pack, "value binary")
    # The text writer puts the separator after each value and leaves the bytes as they are.
    text = packed.select(F.col("value").cast("string"))
    text.write.option("lineSep", "\0").option("maxRecordsPerFile", max(1, bytes_per_file * rows // (size or 1))).text(path, compression="none")


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of each row as gzip members, one after the other, without a last zero byte.

    A member ends with the four bytes of its length, of which the last is zero below
    16 MB. The last record of a row is the short metadata record, so that a zero byte
    after each value completes it.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, 100):
            rows = zip(*[column.to_pylist() for column in batch.slice(start, 100).columns])
            members = [b"".join(gzip.compress((record + END).encode(), 6, mtime=0) for record in row)[:-1] for row in rows]
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["value"])


def parse_archive(data: bytes) -> Iterator[tuple]:
    """Records of one archive, in the columns of ``RECORD_SCHEMA``.

    Content-Length alone says where a record ends. A cut-off last record is left out.
    Unpacked are only a block of bytes or the record at hand.
    """
    stream = gzip.open(BytesIO(data)) if data[:2] == b"\x1f\x8b" else BytesIO(data)
    rest = b""
    # Reading as much again as is there keeps the time linear for records of many blocks.
    while block := stream.read(max(BLOCK, len(rest))):
        rest, at = rest + block, 0
        for row, at in _records(rest):
            yield row
        rest = rest[at:]


def _records(data: bytes) -> Iterator[tuple[tuple, int]]:
    """The complete records in ``data``, each with the place where it ends."""
    view, at = memoryview(data), 0
    while (begin := data.find(b"WARC/", at)) >= 0 and (end := data.find(b"\r\n\r\n", begin)) >= 0:
        lines = data[begin:end].decode("utf-8", "replace").split("\r\n")[1:]
        head = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        length = head.get("content-length", "")
        at = end + 4 + (int(length) if length.isdigit() else 0)
        if at > len(data):
            return
        start, http_length, fields = end + 4, None, None
        if head.get("content-type", "").startswith("application/http"):
            split = data.find(b"\r\n\r\n", start, at)
            http = data[start : split if split >= 0 else at].decode("latin-1")
            start = split + 4 if split >= 0 else at
            sizes = [line.partition(":")[2].strip() for line in http.split("\r\n") if line.lower().startswith("content-length:")]
            http_length = int(sizes[0]) if sizes and sizes[0].isdigit() else None
        elif head.get("content-type") == "application/warc-fields":
            fields = data[start:at].decode("utf-8", "replace")
        yield (*[head.get(name) for name in HEADERS.values()], http_length, fields, bytes(view[start:at])), at


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in a folder, plain or gzipped.

    A file is read by one task and held packed in its memory, as archives are written
    in files of bounded size.
    """
    names = [field.split(" ")[0] for field in RECORD_SCHEMA.split(", ")]
    files = spark.read.format("binaryFile").load(path).select("content")
    types = [pa.string()] * len(HEADERS) + [pa.int64(), pa.string(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for row in parse_archive(content.as_py()):
                    rows.append(row)
                    size += len(row[-1])
                    if size > BLOCK:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return files.mapInArrow(run, RECORD_SCHEMA)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit with the concurrent requests and metadata.

    Columns: record_id, uri, date, type, refers_to (record id), payload_bytes and
    payload_digest (bare hex) of the full payload, payload (null for a revisit),
    and the arrays requests and metadata, ordered by record id and empty where the
    archive has none. Records that name no response of the archives are left out, and a
    record that is there more than once counts once. ``records`` is read a single time.
    """
    is_response = F.col("type") == "response"
    is_main = F.col("type").isin("response", "revisit")
    main = F.struct(
        "uri",
        "date",
        "type",
        "refers_to",
        F.when(is_response, F.octet_length("payload").cast("long")).otherwise(F.col("http_length")).alias("payload_bytes"),
        F.when(is_response, F.sha2("payload", 256)).otherwise(F.regexp_replace("declared_digest", "^sha256:", "")).alias("payload_digest"),
    )
    # A response without an identifier is a capture of its own.
    own = F.coalesce("record_id", F.concat(F.lit("unnamed "), F.monotonically_increasing_id().cast("string")))
    keyed = records.withColumn("capture", F.when(is_main, own).otherwise(F.col("concurrent_to"))).withColumn("main", F.when(is_main, main))
    concurrent = lambda kind, *columns: F.array_sort(F.collect_set(F.when(F.col("type") == kind, F.struct("record_id", *columns))))
    return (
        keyed.where("capture is not null")
        .groupBy("capture")
        .agg(
            F.max(F.when(is_main, F.col("record_id"))).alias("record_id"),
            F.max("main").alias("main"),
            F.max_by(F.when(is_response, F.col("payload")), "main").alias("payload"),
            concurrent("request", "date", "payload").alias("requests"),
            concurrent("metadata", "fields").alias("metadata"),
        )
        .where("main is not null")
        .select("record_id", "main.*", "payload", "requests", "metadata")
    )
