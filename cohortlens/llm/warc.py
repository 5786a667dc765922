"""Web archives (WARC) as a Spark data source, for reading and writing.

Reading plans one partition per archive file. Equality, list, prefix and null tests on header
columns are pushed down: a record's headers are parsed first, and the payload of a record that
fails a test, or that no column asks for, is skipped by its length. Without compression that
is a jump in the file.

Writing gives every task attempt files of its own. Only a commit lists them in a manifest, and
readers follow the manifests of a folder, so what a lost task left behind is never read.
"""

from __future__ import annotations

import base64
import gzip
import io
import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs as filesystems
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition,
                                    IsNotNull, IsNull, StringStartsWith, WriterCommitMessage)

from cohortlens.storage import materialize, scratch_path

SCHEMA = ("record_id string, record_type string, target_uri string, record_date string, refers_to string, "
          "payload_digest string, payload_bytes long, payload string")

_HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
            "record_date": "WARC-Date", "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A new archive file is begun beyond this size.
FILE_BYTES = 1 << 30


def _open(path: str) -> tuple[filesystems.FileSystem, str]:
    """The file system of a path as Spark names it; it calls S3 s3a."""
    return filesystems.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/*", "/", path)))


def _line(value: str) -> str:
    """A header value: control characters, which would end or break it, become %XX."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda c: f"%{ord(c[0]):02X}", value)


def format_record(row: dict) -> bytes:
    """One record. A revisit keeps the headers of its payload, its length among them, but not
    the payload."""
    revisit = row["record_type"] == "revisit"
    payload = (row["payload"] or "").encode("utf-8")
    length = row["payload_bytes"] if row["payload_bytes"] is not None else len(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    body = http if revisit else http + payload
    headers = [f"{name}: {_line(row[column])}" for column, name in _HEADERS.items() if row[column] is not None]
    if revisit:
        headers.append(f"WARC-Profile: {_SAME_PAYLOAD}")
    head = "\r\n".join(["WARC/1.1", *headers, "Content-Type: application/http;msgtype=response",
                        f"Content-Length: {len(body)}", "", ""])
    return head.encode("utf-8") + body + b"\r\n\r\n"


def _head(stream: io.BufferedIOBase) -> dict[str, str] | None:
    """The header lines up to an empty one, names in lower case; None at the end."""
    found: dict[str, str] = {}
    while line := stream.readline():
        line = line.rstrip(b"\r\n")
        if not line and found:
            return found
        name, _, value = line.decode("utf-8", "replace").partition(":")
        if line:
            found[name.strip().lower()] = value.strip()
    return found or None


def _length(head: dict[str, str], otherwise: int) -> int:
    """The length that a header states; of a repeated one the first counts."""
    stated = re.match(r"[0-9]+", head.get("content-length", ""))
    return int(stated[0]) if stated else otherwise


class _Counted:
    """Reads from a stream no further than a record's end."""

    def __init__(self, stream, left: int):
        self.stream, self.left = stream, left

    def readline(self) -> bytes:
        line = self.stream.readline(self.left)
        self.left -= len(line)
        return line

    def skip(self) -> None:
        if isinstance(self.stream, gzip.GzipFile):
            while self.left and (part := self.stream.read(min(self.left, 1 << 20))):
                self.left -= len(part)
        else:
            self.stream.seek(self.left, io.SEEK_CUR)


def read_records(stream, tests: list, columns: list[str]) -> Iterator[tuple]:
    """The records of an open archive whose headers pass ``tests``, as tuples of ``columns``."""
    while head := _head(stream):
        rest = _Counted(stream, _length(head, 0))
        row = {column: head.get(name.lower()) for column, name in _HEADERS.items()}
        if all(test(row) for test in tests):
            if {"payload", "payload_bytes"} & set(columns):
                size = rest.left
                if "application/http" in head.get("content-type", ""):
                    inner = _head(rest) or {}
                    # What a record holds tells its size; a revisit can only state it.
                    size = _length(inner, rest.left) if row["record_type"] == "revisit" else rest.left
                row["payload_bytes"] = size
                if "payload" in columns and row["record_type"] != "revisit":
                    row["payload"] = stream.read(rest.left).decode("utf-8", "replace")
                    rest.left = 0
            yield tuple(row.get(c) for c in columns)
        rest.skip()


@dataclass
class ArchiveFile(InputPartition):
    path: str


@dataclass
class WrittenFiles(WriterCommitMessage):
    names: list


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns, self.pushed = path, columns, []

    def pushFilters(self, filters):
        for f in filters:
            column = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if column in _HEADERS and isinstance(f, (EqualTo, In, StringStartsWith, IsNull, IsNotNull)):
                self.pushed.append((type(f).__name__, column, getattr(f, "value", None)))
            else:
                yield f

    def _tests(self) -> list:
        kinds = {"EqualTo": lambda found, value: found is not None and found == value,
                 "In": lambda found, value: found is not None and found in value,
                 "StringStartsWith": lambda found, value: found is not None and found.startswith(value),
                 "IsNull": lambda found, value: found is None, "IsNotNull": lambda found, value: found is not None}
        return [lambda row, t=kinds[kind], c=column, v=value: t(row[c], v) for kind, column, value in self.pushed]

    def partitions(self):
        system, path = _open(self.path)
        if system.get_file_info(path).type == filesystems.FileType.File:
            return [ArchiveFile(path)]
        found = system.get_file_info(filesystems.FileSelector(path))
        manifests = [f.path for f in found if f.base_name.startswith("_manifest-")]
        if manifests:
            names = [n for m in manifests for n in json.loads(system.open_input_stream(m).read())]
            return [ArchiveFile(f"{path}/{n}") for n in sorted(names)]
        return [ArchiveFile(f.path) for f in found if re.search(r"\.warc(\.gz)?$", f.base_name)]

    def read(self, partition):
        if partition is None:  # an empty folder
            return
        system, _ = _open(self.path)
        with system.open_input_file(partition.path) as file:
            stream = gzip.GzipFile(fileobj=file) if partition.path.endswith(".gz") else io.BufferedReader(file, 1 << 16)
            yield from read_records(stream, self._tests(), self.columns)


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator):
        system, path = _open(self.path)
        names, file = [], None
        for batch in iterator:
            for row in batch.to_pylist():
                if file is None or file.tell() >= FILE_BYTES:
                    if file is not None:
                        file.close()
                    names.append(f"{uuid.uuid4().hex}.warc")
                    file = system.open_output_stream(f"{path}/{names[-1]}")
                file.write(format_record(row))
        if file is not None:
            file.close()
        return WrittenFiles(names)

    def commit(self, messages):
        system, path = _open(self.path)
        names = [n for m in messages if m is not None for n in m.names]
        with system.open_output_stream(f"{path}/_manifest-{uuid.uuid4().hex}") as file:
            file.write(json.dumps(names).encode())

    def abort(self, messages):
        """Nothing to undo: files that no manifest lists are never read."""


class WarcSource(DataSource):
    """``spark.read.format("warc")`` and ``df.write.format("warc")``; a schema with fewer of
    the columns saves the work for the others."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], schema.fieldNames())

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder, never replaced")
        system, path = _open(self.options["path"])
        system.create_dir(path, recursive=True)
        return WarcWriter(self.options["path"])


def read_archives(spark: SparkSession, path: str, columns: tuple[str, ...] = ()) -> DataFrame:
    """The records of an archive file or folder, with all columns of ``SCHEMA`` or some. Turns
    on the session's setting for filters that Python data sources take."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    fields = [f for f in SCHEMA.split(", ") if not columns or f.split()[0] in columns]
    return spark.read.format("warc").schema(", ".join(fields)).load(path)


_RECORD, _PAGE_ID = "<urn:page:", r"^<urn:page:(-?\d+)>$"


def write_pages(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Archive ``pages`` (columns ``page_id``, ``url`` and ``html``; null html is empty) in
    the folder ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest
    page_id becomes a response and the others revisit it; all others are responses. Rows that
    repeat the largest page_id are responses too; a null page_id has no record id.
    """
    spark = pages.sparkSession
    spark.dataSource.register(WarcSource)
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").alias("target_uri"),
                         html.alias("payload"), F.sha1(html).alias("sha1"), F.octet_length(html).alias("payload_bytes"))
    kept = materialize(pages.where(F.col("payload_bytes") >= least_bytes).groupBy("sha1").agg(
        F.max("page_id").alias("kept_id"), F.count("*").alias("times")).where("times > 1")
        .select(F.col("sha1").alias("kept_sha1"), "kept_id"), "repeated-payloads")
    record = lambda c: F.concat(F.lit(_RECORD), F.col(c).cast("string"), F.lit(">"))
    revisit = F.coalesce(F.col("page_id") < F.col("kept_id"), F.lit(False))
    records = pages.join(kept, F.col("sha1") == F.col("kept_sha1"), "left").select(
        record("page_id").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                    "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("record_date"),
        F.when(revisit, record("kept_id")).alias("refers_to"), F.col("sha1").alias("payload_digest"),
        F.col("payload_bytes").cast("long").alias("payload_bytes"), F.when(~revisit, F.col("payload")).alias("payload"))
    records.mapInArrow(_with_base32, SCHEMA).write.format("warc").mode("append").save(path)


def _with_base32(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests as archives have them: "sha1:" and base32 instead of hexadecimal digits."""
    for batch in batches:
        at = batch.schema.get_field_index("payload_digest")
        digests = ["sha1:" + base64.b32encode(bytes.fromhex(d)).decode() for d in batch.column(at).to_pylist()]
        yield batch.set_column(at, "payload_digest", pa.array(digests, pa.string()))


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """What the archives in ``path`` say about each page, from headers alone: page_id,
    payload_bytes, payload_digest (bare base32), record_type and refers_to (a page_id)."""
    columns = ("record_id", "record_type", "refers_to", "payload_digest", "payload_bytes")
    page = lambda c: F.nullif(F.regexp_extract(c, _PAGE_ID, 1), F.lit("")).cast("long")
    return read_archives(spark, path, columns).select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"))


def archive_and_list(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to a new folder in the session's shared storage and read them back."""
    path = scratch_path(pages.sparkSession, "warc")
    write_pages(pages, path, least_bytes)
    return archived_pages(pages.sparkSession, path)
