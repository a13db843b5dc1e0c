"""WARC archives: a writer of page records and a Spark data source that reads them."""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

SMALLEST_REVISIT = 100
PARTITION_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
SCHEMA = "record_id string, warc_type string, target_uri string, payload_digest string, refers_to string, payload_bytes long, payload binary"
HEADERS = {
    "record_id": "warc-record-id",
    "warc_type": "warc-type",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}


def write_pages(pages: DataFrame, path: str, smallest: int = SMALLEST_REVISIT) -> None:
    """Write a gzipped WARC record for every row of ``pages(page_id, url, html)`` with an id.

    The payload is the html in UTF-8 (null: empty). Of equal payloads of at
    least ``smallest`` bytes, the one with the smallest id is a response and
    the others revisit it: they keep the HTTP header, with the full length, but
    no payload. Digests find their smallest id by an aggregation before the
    pages meet it, and the join lets Spark split a digest that many pages have.
    The archives are written by Spark's own file writer, so a retried task
    leaves no partial file.
    """
    pages = pages.where("page_id is not null").select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumns({"digest": F.sha2(F.col("html").cast("binary"), 256), "size": F.octet_length("html")})
    first = pages.where(F.col("size") >= smallest).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("rows"))
    first = first.where("rows > 1").select(F.col("digest").alias("first_digest"), "first_id")
    joined = pages.join(first, F.col("digest") == F.col("first_digest"), "left")
    again = F.coalesce(F.col("page_id") > F.col("first_id"), F.lit(False))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit("\r\n\r\n"))
    payload = F.when(again, "").otherwise(F.col("html"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), "page_id", F.lit(">")),
        F.lit(f"WARC-Date: {datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(again, F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"), "first_id", F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.octet_length(payload)),
    ]
    # A record ends with two line ends; the writer's line separator is the last byte.
    record = F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), http, payload, F.lit("\r\n\r"))
    joined.select(record.alias("value")).write.option("lineSep", "\n").option("compression", "gzip").text(path)


@dataclass
class WarcFiles(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    """Reads records file by file; rejects them by their headers before touching a payload."""

    def __init__(self, options: dict):
        self.path = options["path"]
        self.payloads = options.get("payloads", "true").lower() == "true"
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]):
        """Take equality and membership tests of header columns; Spark keeps the others."""
        for test in filters:
            if isinstance(test, (EqualTo, In)) and len(test.attribute) == 1 and test.attribute[0] in HEADERS:
                values = {test.value} if isinstance(test, EqualTo) else {*test.value}
                name = test.attribute[0]
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield test

    def partitions(self) -> list[WarcFiles]:
        """Files in groups of about ``PARTITION_BYTES``."""
        system, path = fs.FileSystem.from_uri(self.path)
        found = system.get_file_info(fs.FileSelector(path, recursive=True))
        groups, held = [WarcFiles([])], 0
        for file in sorted((f for f in found if f.is_file and f.base_name[0] not in "._"), key=lambda f: f.path):
            if groups[-1].paths and held + file.size > PARTITION_BYTES:
                groups.append(WarcFiles([]))
                held = 0
            groups[-1].paths.append(file.path)
            held += file.size
        return groups

    def read(self, partition: WarcFiles) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(self.path)
        names = [*HEADERS, "payload_bytes", "payload"]
        types = [pa.string()] * len(HEADERS) + [pa.int64(), pa.binary()]
        rows, held = [], 0
        for path in partition.paths:
            with system.open_input_stream(path, compression=None) as raw:
                stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else io.BufferedReader(raw)
                for row in self.records(stream):
                    rows.append(row)
                    held += 500 + len(row[-1] or b"")
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def records(self, stream) -> Iterator[tuple]:
        """One row for each wanted record of an open archive."""
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {line[:40]!r}")
            head = _headers(stream)[0]
            size = int(head["content-length"])
            row = {column: head.get(header) for column, header in HEADERS.items()}
            if any(row[column] not in values for column, values in self.wanted.items()):
                _skip(stream, size)
                continue
            http, length = {}, size
            if head.get("content-type", "").startswith("application/http"):
                http, used = _headers(stream)
                length = size - used
            full = int(http.get("content-length", length))
            payload = None
            if self.payloads and row["warc_type"] != "revisit":
                payload = stream.read(length)
            else:
                _skip(stream, length)
            yield (*row.values(), full, payload)


def _headers(stream) -> tuple[dict[str, str], int]:
    """Header fields up to the empty line, by lower-case name, and the bytes they take."""
    fields, used = {}, 0
    while line := stream.readline():
        used += len(line)
        if not line.strip():
            break
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            fields[name.strip().lower()] = value.strip()
    return fields, used


def _skip(stream, size: int) -> None:
    while size > 0 and (part := stream.read(min(size, 1 << 20))):
        size -= len(part)


class WarcSource(DataSource):
    """Spark data source ``warc``: ``spark.read.format("warc").load(folder)``.

    Option ``payloads`` set to ``false`` leaves payloads unread. Equality tests
    of the header columns are applied to the headers alone, if
    ``spark.sql.python.filterPushdown.enabled`` is on.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the archives under ``path``, gzipped as a whole, by record, or not at all."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(path)


def page_records(records: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of records that ``write_pages`` wrote.

    A response's length and digest come from the payload read; a revisit's from its headers.
    """
    number = lambda column: F.regexp_extract(column, r"urn:page:(-?\d+)", 1).cast("long")
    return records.select(
        number("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        F.col("warc_type").alias("record_type"),
        F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"),
    )
