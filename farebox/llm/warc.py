"""WARC archives as a Spark data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

Writing: each task writes one ``.warc.gz`` file with a gzip member per record; the commit lists the files of the
tasks that succeeded, so a repeated or lost task adds no record twice. Every member names its own length in the
gzip header (the "sl" extra field known from older web archives).

Reading: one partition per file. A record's headers are inflated first. If a filter on the record type or on
another header rules it out, the reader jumps to the next member without inflating the payload. Archives of
other writers lack the lengths; there the rest of a member is inflated and thrown away.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, WriterCommitMessage

from farebox.llm.grouptables import join_group_table
from farebox.llm.storage import list_files, open_store
from farebox.session import new_work_dir

SCHEMA = "record_id string, record_type string, target_uri string, date string, payload_digest string, refers_to string, payload_bytes bigint, payload binary"
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "date": "warc-date", "refers_to": "warc-refers-to"}
MANIFEST = "_written.json"
MIN_REVISIT_BYTES = 1000
BATCH_BYTES = 16 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def gzip_member(record: bytes) -> bytes:
    """A gzip member that states its compressed and plain length."""
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflate.compress(record) + deflate.flush()
    size = 10 + 2 + 12 + len(body) + 8
    known = size < 1 << 32 and len(record) < 1 << 32
    extra = b"sl" + struct.pack("<HII", 8, size if known else 0, len(record) if known else 0)
    return b"\x1f\x8b\x08\x04" + bytes(6) + struct.pack("<H", len(extra)) + extra + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def build_record(row: dict, date: str) -> bytes:
    """A response or revisit record; a revisit holds the HTTP headers, with the length of the payload it stands for."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = http if row["record_type"] == "revisit" else http + payload
    headers = {
        "WARC-Type": row["record_type"], "WARC-Record-ID": row["record_id"], "WARC-Date": date,
        "WARC-Target-URI": quote(row["target_uri"], safe="!#$%&'()*+,/:;=?@[]~") if row["target_uri"] else None,
        "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Refers-To": row["refers_to"],
        "WARC-Profile": _PROFILE if row["record_type"] == "revisit" else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None).encode() + b"\r\n" + block + b"\r\n\r\n"


def read_records(source, wanted) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an open archive whose headers pass ``wanted``."""
    at = 0
    while True:
        source.seek(at)
        head = source.read(1 << 14)
        if len(head) < 18:
            return
        flags, begin, member = head[3], 10, 0
        if flags & 4:
            length = struct.unpack_from("<H", head, 10)[0]
            if head[12:14] == b"sl":
                member = struct.unpack_from("<I", head, 16)[0]
            begin = 12 + length
        for flag in (8, 16):  # a file name and a comment end with a zero byte
            begin = head.index(0, begin) + 1 if flags & flag else begin
        begin += 2 if flags & 2 else 0
        inflate = zlib.decompressobj(-15)
        text, rest = inflate.decompress(head[begin:], 1 << 14), at + len(head)
        while b"\r\n\r\n" not in text and not inflate.eof:
            more = inflate.unconsumed_tail or source.read(1 << 14)
            if not more:
                raise ValueError("the archive ends within a record")
            text += inflate.decompress(more, 1 << 14)
        first, _, block = text.partition(b"\r\n\r\n")
        headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in first.decode("utf-8", "replace").split("\r\n")[1:])}
        take = wanted(headers)
        if take or not member:
            parts = [block]
            while not inflate.eof:
                more = inflate.unconsumed_tail or source.read(1 << 18)
                if not more:
                    raise ValueError("the archive ends within a record")
                parts.append(inflate.decompress(more, 1 << 22))
                parts = parts if take else []
            member = member or source.tell() - len(inflate.unused_data) + 8 - at
            if take:
                yield headers, b"".join(parts)[: int(headers["content-length"])]
        at += member


@dataclass
class ArchiveFile(InputPartition):
    """One archive to read."""

    path: str


class WarcReader(DataSourceReader):
    """Plans one partition per archive and takes equality filters on header columns."""

    def __init__(self, folder: str):
        self.folder = folder
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters):
        for f in filters:
            name = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if name in HEADERS:
                values = set(f.value if isinstance(f, In) else [f.value])
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield f

    def partitions(self):
        store, folder = open_store(self.folder)
        try:
            with store.open_input_stream(f"{folder}/{MANIFEST}") as f:
                names = json.loads(f.read())
        except FileNotFoundError:  # an archive folder of another writer
            names = [name for name, _ in list_files(self.folder, ".warc.gz")]
        return [ArchiveFile(f"{self.folder}/{name}") for name in names] or [ArchiveFile("")]

    def read(self, partition):
        if not partition.path:
            return
        wanted = lambda h: all(h.get(HEADERS[k]) in v for k, v in self.wanted.items())
        store, path = open_store(partition.path)
        rows, size = [], 0
        with store.open_input_file(path) as source:
            for headers, block in read_records(source, wanted):
                http, _, payload = block.partition(b"\r\n\r\n") if headers.get("content-type", "").startswith("application/http") else (b"", b"", block)
                lengths = [int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
                revisit = headers.get("warc-type") == "revisit"
                digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
                rows.append({
                    **{k: headers.get(v) for k, v in HEADERS.items()},
                    "payload_digest": base64.b32decode(digest).hex() if len(digest) == 32 else digest.lower() or None,
                    "payload_bytes": (lengths or [None])[0] if revisit else len(payload), "payload": None if revisit else payload,
                })
                size += len(block) + 500
                if size > BATCH_BYTES:
                    yield _batch(rows)
                    rows, size = [], 0
        if rows:
            yield _batch(rows)


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    names = [x.split()[0] for x in SCHEMA.split(", ")]
    return pa.RecordBatch.from_pylist(rows, pa.schema([(n, kinds.get(n, pa.string())) for n in names]))


@dataclass
class ArchiveWritten(WriterCommitMessage):
    """The archive that a task wrote; none for a task without rows."""

    name: str | None


class WarcWriter(DataSourceArrowWriter):
    """Writes ``record_id, record_type, target_uri, refers_to, payload`` rows."""

    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator):
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        name, out = f"{uuid.uuid4().hex}.warc.gz", None
        store, folder = open_store(self.folder)
        for batch in iterator:
            for k in range(batch.num_rows):
                if out is None:
                    store.create_dir(folder, recursive=True)
                    out = store.open_output_stream(f"{folder}/{name}", compression=None)
                out.write(gzip_member(build_record(batch.slice(k, 1).to_pylist()[0], date)))
        if out is not None:
            out.close()
        return ArchiveWritten(name if out is not None else None)

    def commit(self, messages):
        store, folder = open_store(self.folder)
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/{MANIFEST}") as f:
            f.write(json.dumps(sorted(m.name for m in messages if m is not None and m.name)).encode())

    def abort(self, messages):
        """Files of a failed write stay unlisted, so no reader sees them."""


class WarcSource(DataSource):
    """The ``warc`` format."""

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(self.options["path"])

    def writer(self, schema, overwrite):
        return WarcWriter(self.options["path"])


def register_warc(spark: SparkSession) -> None:
    """Make the ``warc`` format known to a session, with filters pushed into it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def plan_records(pages: DataFrame) -> DataFrame:
    """Rows for the ``warc`` writer from ``page_id``, ``url`` and ``html`` (null: an empty page).

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES`` bytes, the one with the largest ``page_id`` is
    stored as response, the others as revisits of it. A page without id has its own response record.
    """
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    pages = pages.withColumn("digest", F.when((F.octet_length("payload") >= MIN_REVISIT_BYTES) & F.col("page_id").isNotNull(), F.sha1("payload")))
    copied = (
        pages.where(F.col("digest").isNotNull()).groupBy("digest").agg(F.max("page_id").alias("response_id"), F.count("*").alias("n"))
        .where("n > 1").drop("n")
    )
    uri = lambda c: F.concat(F.lit("<urn:x-page:"), F.col(c).cast("string"), F.lit(">"))
    revisit = F.col("response_id") != F.col("page_id")
    return join_group_table(pages, copied, ["digest"]).select(
        F.coalesce(uri("page_id"), F.lit("<urn:x-page:>")).alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.when(revisit, uri("response_id")).alias("refers_to"), "payload",
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives in the shared work folder, read them back, and list what each record holds."""
    register_warc(spark)
    folder = new_work_dir(spark, "warc")
    plan_records(spark.read.parquet(f"{data_dir}/pages.parquet")).write.format("warc").mode("append").save(folder)
    page = lambda c: F.regexp_extract(c, r"^<urn:x-page:(-?\d+)>$", 1).cast("long")
    stored = F.col("payload").isNotNull()
    return spark.read.format("warc").load(folder).select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.when(stored, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"), "target_uri",
    )
