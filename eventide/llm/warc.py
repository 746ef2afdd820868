"""WARC archives as a Spark data source.

``spark.read.format("warc")`` plans one partition for each group of archive files and yields a row
per record. Conditions on the record type, target or identifier are pushed down: a record's headers
are read first, and the rest of an unwanted record is skipped by its stored length, neither inflated
nor decoded. ``df.write.format("warc")`` writes compressed archives of bounded size; a manifest names
the files of the attempts that succeeded, so what lost or repeated tasks left behind is never read.

Archives of other tools are read as well, single files or folders of ``.warc`` and ``.warc.gz``. They store no compressed
lengths, so an unwanted record is passed over by its content length: skipped in plain files, inflated but not kept
in compressed ones.
"""

from __future__ import annotations

import base64
import hashlib
import json
import posixpath
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, EqualNullSafe, EqualTo, Filter, In, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

from eventide.session import fresh_dir

SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
)
#: Columns that the headers give, with the header of each.
HEADERS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest",
}
MANIFEST = "_manifest"
FILE_BYTES = 256 << 20
GZIP_START = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Compressed bytes read to see a record's headers.
PEEK = 4096
#: Bytes of an archive of another tool that are read and held at a time.
CHUNK = 1 << 20


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def encoded_record(row, date: str) -> bytes:
    """One record as a gzip member whose ``sl`` field gives its compressed and plain lengths."""
    payload = bytes(row["payload"]) if row["payload"] is not None else b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    lines = [
        "WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: {row['record_id']}", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: {row['payload_digest']}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}",
    ]
    if row["target_uri"] is not None:
        lines.append(f"WARC-Target-URI: {quote(row['target_uri'], safe='%/:=&?~#+!$,;@()*[]' + chr(39))}")
    if row["refers_to"] is not None:
        lines += [f"WARC-Refers-To: {row['refers_to']}", f"WARC-Profile: {REVISIT}"]
    record = "\r\n".join(lines).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"
    squeezer = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = squeezer.compress(record) + squeezer.flush()
    extra = b"sl" + struct.pack("<HII", 8, len(body), len(record) & 0xFFFFFFFF)
    return GZIP_START + struct.pack("<H", len(extra)) + extra + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs if name}


def read_records(file, wanted: dict[str, frozenset]) -> Iterator[tuple]:
    """Rows of ``SCHEMA`` from one archive written by ``encoded_record``, limited to ``wanted`` header values."""
    size, at = file.size(), 0
    while at < size:
        file.seek(at)
        first = file.read(PEEK)
        (extra,) = struct.unpack_from("<H", first, 10)
        if first[:4] != GZIP_START[:4] or first[12:14] != b"sl":
            raise ValueError(f"no record with stored lengths at byte {at}")
        length, plain = struct.unpack_from("<II", first, 16)
        start = 12 + extra
        inflater = zlib.decompressobj(-15)
        record = inflater.decompress(first[start : start + length])
        seen = min(len(first) - start, length)
        while b"\r\n\r\n" not in record:  # headers longer than the first read
            more = file.read(min(PEEK, length - seen))
            record, seen = record + inflater.decompress(more), seen + len(more)
        fields = _fields(record[: record.index(b"\r\n\r\n")])
        if all(fields.get(HEADERS[column]) in values for column, values in wanted.items()):
            record += inflater.decompress(file.read(length - seen)) + inflater.flush()
            if len(record) & 0xFFFFFFFF != plain:
                raise ValueError(f"the record at byte {at} is cut short")
            block = record[record.index(b"\r\n\r\n") + 4 : -4]
            cut = block.index(b"\r\n\r\n")
            n_bytes = int(_fields(block[:cut])["content-length"])
            payload = None if fields["warc-type"] == "revisit" else block[cut + 4 :]
            if payload is not None and payload_digest(hashlib.sha1(payload).digest()) != fields["warc-payload-digest"]:
                raise ValueError(f"the payload at byte {at} does not match its digest")
            yield (*(fields.get(h) for h in HEADERS.values()), n_bytes, payload)
        at += start + length + 8


class _Unpacked:
    """The bytes of an archive in order, compressed or not, a bounded part at a time."""

    def __init__(self, file) -> None:
        self.file, self.held = file, b""
        start = file.read(2)
        file.seek(0)
        self.inflater = zlib.decompressobj(31) if start == GZIP_START[:2] else None

    def more(self) -> bool:
        """Holds more bytes, if there are any."""
        if self.inflater is None:
            part = self.file.read(CHUNK)
        elif self.inflater.eof:  # a record ended; the next one is a gzip member of its own
            packed = self.inflater.unused_data or self.file.read(CHUNK)
            self.inflater = zlib.decompressobj(31)
            part = packed and (self.inflater.decompress(packed, CHUNK) or b"")
            if packed and not part:
                return self.more()
        else:
            packed = self.inflater.unconsumed_tail or self.file.read(CHUNK)
            part = self.inflater.decompress(packed, CHUNK) if packed else b""
            if packed and not part:
                return self.more()
        self.held += part
        return bool(part)

    def head(self) -> bytes | None:
        """The next record's headers, or None at the end."""
        while not self.held.strip(b"\r\n") or b"\r\n\r\n" not in self.held.lstrip(b"\r\n"):
            if not self.more():
                if self.held.strip(b"\r\n"):
                    raise ValueError("the last record is cut short")
                return None
        head, _, self.held = self.held.lstrip(b"\r\n").partition(b"\r\n\r\n")
        return head

    def take(self, n: int) -> bytes:
        parts = [self.held[:n]]
        missing, self.held = n - len(parts[0]), self.held[n:]
        while missing:
            if not self.more():
                raise ValueError("the last record is cut short")
            parts.append(self.held[:missing])
            missing, self.held = missing - len(parts[-1]), self.held[missing:]
        return b"".join(parts)

    def skip(self, n: int) -> None:
        if self.inflater is None and n > len(self.held):
            self.file.seek(self.file.tell() + n - len(self.held))
            self.held = b""
            return
        while n > 0:
            part = self.take(min(n, CHUNK))
            n -= len(part)


def read_ordinary_records(file, wanted: dict[str, frozenset]) -> Iterator[tuple]:
    """Rows of ``SCHEMA`` from an archive of any tool, limited to ``wanted`` header values. The payload of an
    HTTP message is its body as stored, of other records the whole block; a revisit has none."""
    stream = _Unpacked(file)
    while (head := stream.head()) is not None:
        fields = _fields(head)
        length = int(fields["content-length"])
        if not all(fields.get(HEADERS[column]) in values for column, values in wanted.items()):
            stream.skip(length)
            continue
        payload = stream.take(length)
        if fields.get("content-type", "").startswith("application/http"):
            payload = payload.partition(b"\r\n\r\n")[2]
        revisit = fields.get("warc-type") == "revisit"
        yield (*(fields.get(h) for h in HEADERS.values()), len(payload), None if revisit else payload)


def payload_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


@dataclass
class ArchiveFiles(InputPartition):
    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    files: list[tuple[str, int]]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, partition_bytes: int) -> None:
        self.path, self.partition_bytes, self.wanted = path, partition_bytes, {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            values = {f.value} if isinstance(f, (EqualTo, EqualNullSafe)) else set(f.value) if isinstance(f, In) else None
            column = f.attribute[0] if values is not None else None
            if column in HEADERS:
                self.wanted[column] = self.wanted.get(column, frozenset(values)) & frozenset(values)
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        files = self._files(*_located(self.path))
        groups: list[list[str]] = []
        room = 0
        for name, size in files:
            if size > room:
                groups.append([])
                room = self.partition_bytes
            groups[-1].append(name)
            room -= size
        return [ArchiveFiles(g) for g in groups] or [ArchiveFiles([])]

    def _files(self, store: fs.FileSystem, root: str) -> list[tuple[str, int]]:
        """Name below the path and size of each archive: those of the manifest, or all there are."""
        if store.get_file_info(root).type == fs.FileType.File:
            return [("", store.get_file_info(root).size)]
        manifest = posixpath.join(root, MANIFEST)
        if store.get_file_info(manifest).type == fs.FileType.File:
            with store.open_input_stream(manifest) as f:
                return json.loads(f.read())
        found = store.get_file_info(fs.FileSelector(root, recursive=True))
        return sorted((posixpath.relpath(f.path, root), f.size) for f in found if f.is_file and f.path.endswith((".warc", ".warc.gz")))

    def read(self, partition: ArchiveFiles) -> Iterator[tuple]:
        store, root = _located(self.path)
        for name in partition.paths:
            with store.open_input_file(posixpath.join(root, name) if name else root) as file:
                start = file.read(14)
                file.seek(0)
                own = start[:4] == GZIP_START[:4] and start[12:] == b"sl"
                yield from (read_records if own else read_ordinary_records)(file, self.wanted)


class WarcWriter(DataSourceWriter):
    def __init__(self, path: str, date: str, file_bytes: int) -> None:
        self.path, self.date, self.file_bytes = path, date, file_bytes

    def write(self, iterator: Iterator) -> Written:
        store, root = _located(self.path)
        store.create_dir(root, recursive=True)
        files: list[tuple[str, int]] = []
        out, size = None, 0
        for row in iterator:
            if out is None:
                name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                out = store.open_output_stream(posixpath.join(root, name), compression=None)
            record = encoded_record(row, self.date)
            out.write(record)
            size += len(record)
            if size >= self.file_bytes:
                out.close()
                files.append((name, size))
                out = None
        if out is not None:
            out.close()
            files.append((name, size))
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = _located(self.path)
        store.create_dir(root, recursive=True)
        files = sorted(f for m in messages if m is not None for f in m.files)
        with store.open_output_stream(posixpath.join(root, MANIFEST)) as out:
            out.write(json.dumps(files).encode())

    def abort(self, messages: list[Written | None]) -> None:
        """Nothing to undo: without a manifest the files are never read."""


class WarcSource(DataSource):
    """Options: ``path``; reading, ``partitionBytes``; writing, ``date`` and ``fileBytes``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], int(self.options.get("partitionbytes", 128 << 20)))

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        return WarcWriter(self.options["path"], self.options.get("date", "1970-01-01T00:00:00Z"), int(self.options.get("filebytes", FILE_BYTES)))


def register(spark: SparkSession) -> None:
    """Makes the format known to a session and lets filters reach Python sources."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def page_records(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """A record for each row of ``pages (page_id, url, html)``.

    Of payloads that are equal and of at least ``min_bytes``, the one with the smallest ``page_id``
    is a response and the others revisit it without storing the payload again; rows that repeat that
    ``page_id`` are responses too, and so are rows with a null one. A null html is an empty payload.
    """
    name = lambda page: F.format_string("<urn:page:%s>", page.cast("string"))
    html = F.coalesce(F.encode(F.col("html"), "UTF-8"), F.lit(b""))
    rows = pages.select("page_id", "url", html.alias("payload")).withColumn("sha1", F.sha1("payload"))
    repeated = rows.filter(F.octet_length("payload") >= min_bytes).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    rows = rows.join(repeated.filter("n > 1").drop("n"), "sha1", "left")
    revisit = F.coalesce(F.col("page_id") > F.col("first"), F.lit(False))
    return rows.select(
        F.when(F.col("page_id").isNotNull(), name(F.col("page_id"))).otherwise("<urn:page:>").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.when(revisit, name(F.col("first"))).alias("refers_to"),
        F.concat(F.lit("sha1:"), _base32("sha1")).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def _base32(hexadecimal: str):
    """Base32 of a 40-digit hexadecimal column: every five bits in turn, as letters and 2-7."""
    letters = F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    # Five hexadecimal digits are four letters.
    part = lambda i: F.conv(F.substring(F.col(hexadecimal), i * 5 + 1, 5), 16, 10).cast("int")
    return F.concat(*(F.substring(letters, F.shiftright(part(i), 15 - 5 * k).bitwiseAND(31) + 1, 1) for i in range(8) for k in range(4)))


def archived(pages: DataFrame, path: str | None = None, min_bytes: int = 0) -> DataFrame:
    """``pages`` written as WARC records to ``path`` (by default a new folder of the shared location) and read back."""
    spark = pages.sparkSession
    register(spark)
    path = path or fresh_dir(spark, "warc")
    page_records(pages, min_bytes).write.format("warc").mode("append").save(path)
    return spark.read.format("warc").load(path)
