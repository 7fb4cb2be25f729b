"""WARC archives as a Spark data source: `spark.read.format("warc")` and `df.write.format("warc")`.

Reading plans one partition per file or group of small files. In each record the headers are parsed first, and
filters on them are pushed down to that point: a record they rule out, and any payload when the schema doesn't ask
for it, is passed over without being decompressed. Archives written here give each record's compressed length for
that purpose, in the standard's `sl` field; in others, skipped records are inflated but not kept.
"""

from __future__ import annotations

import operator
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F

from batchflow.llm.saved import saved

SCHEMA = ("record_id string, record_type string, target_uri string, date string, refers_to string,"
          " payload_digest string, payload_length bigint, payload binary")
#: Columns and the headers that hold them.
HEADERS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI", "date": "WARC-Date",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest",
}
#: Bytes of a new archive after which the next one begins, bytes read by one task, and records of a batch.
FILE_BYTES, TASK_BYTES, BATCH_BYTES = 256 << 20, 128 << 20, 8 << 20
CHUNK = 1 << 16


def register(spark: SparkSession) -> None:
    """Make the format `warc` known to a session, with its filters pushed down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


class WarcDataSource(ds.DataSource):
    """Options: `path`, a folder of archives or one archive."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> ds.DataSourceReader:
        return WarcReader(self.options["path"], schema.fieldNames())

    def writer(self, schema, overwrite: bool) -> ds.DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder, never replaced: use mode append")
        return WarcWriter(self.options["path"])


def archived(pages: DataFrame, key: str, least_bytes: int = 1000) -> DataFrame:
    """Records to write for `pages` (`key`, url and html), one per row: responses and revisits.

    Of the pages with equal html of `least_bytes` or more, that with the largest key is the response and the others
    revisit it. Null html is empty. Keys must be unique for revisits to name one record.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = saved(pages.select(F.col(key).alias("_key"), F.sha1(payload).alias("_digest"),
                                 F.octet_length(payload).cast("long").alias("_bytes")), "digests")
    latest = saved(digests.where(F.col("_bytes") >= least_bytes).groupBy("_digest", "_bytes").agg(
        F.max("_key").alias("_latest"), F.count("*").alias("_n")).where("_n > 1").drop("_n"), "latest")
    revisits = digests.join(latest, ["_digest", "_bytes"]).where("_key < _latest").select("_key", "_latest")
    record_id = lambda column: F.concat(F.lit(f"<urn:{key}:"), column.cast("string"), F.lit(">"))
    return pages.join(revisits, pages[key] == revisits["_key"], "left").select(
        record_id(F.col(key)).alias("record_id"),
        F.when(F.col("_latest").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        record_id(F.col("_latest")).alias("refers_to"),
        F.concat(F.lit("sha1:"), F.sha1(payload)).alias("payload_digest"),
        F.octet_length(payload).cast("long").alias("payload_length"),
        F.when(F.col("_latest").isNull(), payload).alias("payload"))


# Reading

COMPARISONS = {
    ds.EqualTo: operator.eq, ds.GreaterThan: operator.gt, ds.GreaterThanOrEqual: operator.ge, ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le, ds.StringStartsWith: str.startswith, ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains, ds.In: lambda value, values: value in values,
}


@dataclass
class HeaderTest:
    """A condition on one header; a missing header meets none but `wanted=None`, which asks for any value."""

    header: str
    test: Callable | None
    wanted: object = None

    def __call__(self, headers: dict[str, str]) -> bool:
        value = headers.get(self.header)
        return value is not None and (self.test is None or bool(self.test(value, self.wanted)))


@dataclass
class Archives(ds.InputPartition):
    paths: list[str]


class Member:
    """One gzip member of an archive, inflated only as far as it is read."""

    def __init__(self, file: BinaryIO, start: int):
        self.file, self.start = file, start
        file.seek(start)
        head = file.read(24)
        sized = len(head) == 24 and head[3] == 4 and head[12:14] == b"sl"
        #: Where the next member begins, if this one says so.
        self.end = start + struct.unpack("<I", head[16:20])[0] if sized else None
        file.seek(start)
        self.inflater, self.text = zlib.decompressobj(31), b""

    def more(self) -> bytes:
        if self.inflater.eof:
            return b""
        data = self.inflater.unconsumed_tail or self.file.read(CHUNK)
        if not data:
            raise EOFError(f"the archive ends within the record at byte {self.start}")
        return self.inflater.decompress(data, CHUNK)

    def until(self, mark: bytes) -> bytes:
        """What comes before `mark`, which is passed over."""
        while (at := self.text.find(mark)) < 0:
            if not (more := self.more()) and self.inflater.eof:
                at = len(self.text)
                break
            self.text += more
        found, self.text = self.text[:at], self.text[at + len(mark):]
        return found

    def rest(self) -> bytes:
        pieces = [self.text]
        while not self.inflater.eof:
            pieces.append(self.more())
        return b"".join(pieces)

    def next_start(self) -> int:
        if self.end is None:
            while not self.inflater.eof:
                self.more()
            self.end = self.file.tell() - len(self.inflater.unused_data)
        return self.end


def parsed_headers(block: bytes) -> dict[str, str]:
    """Header lines after the first by name; of repeated ones, the last."""
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip(): value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}


class WarcReader(ds.DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns, self.tests = path, columns, []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        for asked in filters:
            header = HEADERS.get(asked.attribute[0]) if getattr(asked, "attribute", None) else None
            if header and isinstance(asked, ds.IsNotNull):
                self.tests.append(HeaderTest(header, None))
            elif header and type(asked) in COMPARISONS and getattr(asked, "value", True) is not None:
                self.tests.append(HeaderTest(header, COMPARISONS[type(asked)], getattr(asked, "value", getattr(asked, "values", None))))
            else:
                yield asked

    def partitions(self) -> list[Archives]:
        files, root = fs.FileSystem.from_uri(self.path)
        info = files.get_file_info(root)
        found = [info] if info.is_file else files.get_file_info(fs.FileSelector(root, recursive=True))
        found = sorted((x.path, x.size) for x in found if x.is_file and x.path.endswith(".warc.gz"))
        parts, held = [Archives([])], 0
        for path, size in found:
            if parts[-1].paths and held + size > TASK_BYTES:
                parts.append(Archives([]))
                held = 0
            parts[-1].paths.append(path)
            held += size
        return parts

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        files, _ = fs.FileSystem.from_uri(self.path)
        kinds = {"payload": pa.binary(), "payload_length": pa.int64()}
        schema = pa.schema([(name, kinds.get(name, pa.string())) for name in self.columns])
        rows, held = [], 0
        for path in partition.paths:
            with files.open_input_file(path) as file:
                for row in self.records(file, file.size()):
                    rows.append(row)
                    held += len(row.get("payload") or b"") + 500
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    def records(self, file: BinaryIO, size: int) -> Iterator[dict]:
        at = 0
        while at < size:
            member = Member(file, at)
            headers = parsed_headers(member.until(b"\r\n\r\n"))
            if all(test(headers) for test in self.tests):
                row = {column: headers.get(header) for column, header in HEADERS.items()}
                if "payload" in self.columns or "payload_length" in self.columns:
                    row |= self.content(member, headers)
                yield row
            at = member.next_start()

    def content(self, member: Member, headers: dict[str, str]) -> dict:
        """The payload and its full length; a revisit has only the length, from the headers of its response."""
        length = int(headers.get("Content-Length", 0))
        if headers.get("Content-Type", "").startswith("application/http"):
            http = member.until(b"\r\n\r\n")
            length -= len(http) + 4
            sent = {name.lower(): value for name, value in parsed_headers(http).items()}
            if headers.get("WARC-Type") == "revisit":
                return {"payload": None, "payload_length": int(sent["content-length"]) if "content-length" in sent else None}
        payload = member.rest()[:length] if "payload" in self.columns else None
        return {"payload": payload, "payload_length": length}


# Writing


@dataclass
class Written(ds.WriterCommitMessage):
    names: list[str]


def header_value(value: str) -> str:
    """A header can't hold line ends; in an address they are escaped like any other character."""
    return value.replace("\r", "%0D").replace("\n", "%0A")


def member_of(record: bytes) -> bytes:
    """A gzip member with its own length in the `sl` field, so that readers can pass over it."""
    deflater = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflater.compress(record) + deflater.flush()
    total = 10 + 2 + 12 + len(body) + 8
    extra = b"sl" + struct.pack("<HII", 8, total, len(record) & 0xFFFFFFFF)
    return (b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", len(extra)) + extra + body
            + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF))


def record_of(row: dict) -> bytes:
    """A response, or a revisit of another record whose payload isn't repeated."""
    payload = row.get("payload") or b""
    length = row.get("payload_length")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload) if length is None else length}\r\n\r\n"
    block = http.encode() + (b"" if row["record_type"] == "revisit" else payload)
    headers = {header: row[column] for column, header in HEADERS.items() if row.get(column) is not None}
    if row["record_type"] == "revisit":
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {header_value(value)}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "replace") + block + b"\r\n\r\n"


class WarcWriter(ds.DataSourceArrowWriter):
    """Each task attempt writes archives of its own under a hidden name; the commit makes those of the attempts
    that count visible, so that a repeated task leaves no second copy."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, root = fs.FileSystem.from_uri(self.path)
        files.create_dir(root, recursive=True)
        names, archive = [], None
        for batch in iterator:
            for at in range(batch.num_rows):
                if archive is None:
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    archive = files.open_output_stream(f"{root}/.{names[-1]}.part", compression=None)
                archive.write(member_of(record_of(batch.slice(at, 1).to_pylist()[0])))
                if archive.tell() > FILE_BYTES:
                    archive.close()
                    archive = None
        if archive:
            archive.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        files, root = fs.FileSystem.from_uri(self.path)
        for name in (name for message in messages if message for name in message.names):
            files.move(f"{root}/.{name}.part", f"{root}/{name}")

    def abort(self, messages: list[Written | None]) -> None:
        files, root = fs.FileSystem.from_uri(self.path)
        for name in (name for message in messages if message for name in message.names):
            files.delete_file(f"{root}/.{name}.part")
