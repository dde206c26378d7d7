"""Web archives (WARC 1.1): a writer that stores equal payloads once, and a Spark data source.

The writer makes a ``response`` record of each page. A page whose payload also
belongs to a page with a smaller id becomes a ``revisit`` that refers to that
page. Record ids have the form ``<urn:page:ID>``. Each task writes files of a
bounded size to a folder of its own, and only files of finished tasks are named
in the table of files, so reading the files of that table gives no record twice
when a task was repeated. Each record is a gzip member of its own, as is
usual for archives; plain files are read too.

The data source ``warc`` plans one partition per file, reads the headers of a
record first and moves over the bodies of records that the filters reject or
whose payload is not wanted. Filters on ``record_type``, ``record_id``,
``target_uri`` and ``refers_to`` are pushed down. A payload that is read is
compared with the digest of its record, if that has one.

Defined results: a null payload is empty; a null id or url has an empty header
value, which reads as null; rows that repeat a page with the same payload are
all responses; control characters and spaces in a url are percent-encoded.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from pipelens.operators.skew import salted_join
from pipelens.storage import Scratch, filesystem

FILE_BYTES = 64 << 20
DATE = "2000-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def digest_differs(stored: str, payload: bytes) -> bool:
    """Whether ``stored`` (``algorithm:value``, in base 32 or hexadecimal) is the digest of other data; unknown algorithms tell nothing."""
    algorithm, _, value = stored.partition(":")
    algorithm = algorithm.strip().lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    found = hashlib.new(algorithm, payload)
    return value.strip().rstrip("=").lower() not in (found.hexdigest(), base64.b32encode(found.digest()).decode().rstrip("=").lower())


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """One record; a revisit has the HTTP headers of the response but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    named = lambda i: f"<urn:page:{'' if i is None else i}>"
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    body = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {named(page_id)}",
        f"WARC-Date: {date}", f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
    ]
    if refers_to is not None:
        head += [
            f"WARC-Refers-To: {named(refers_to)}",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _file_writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = filesystem(folder)
        root = f"{root}/{uuid.uuid4().hex}"
        out, path, size, records, done = None, "", 0, 0, []
        for batch in batches:
            for page, url, html, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    fs.create_dir(root, recursive=True)
                    path, size, records = f"{root}/{len(done):05d}.warc.gz", 0, 0
                    out = fs.open_output_stream(path, compression=None)
                data = gzip.compress(record(page, url, (html or "").encode(), first), 1, mtime=0)
                out.write(data)
                size, records = size + len(data), records + 1
                if size >= FILE_BYTES:
                    out.close()
                    out = None
                    done.append((path, size, records))
        if out is not None:
            out.close()
            done.append((path, size, records))
        yield pa.RecordBatch.from_arrays(
            [pa.array([d[k] for d in done], t) for k, t in enumerate((pa.string(), pa.int64(), pa.int64()))], ["path", "size", "records"]
        )

    return write


def write_archive(pages: DataFrame, folder: str, revisit_from: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) below ``folder``; returns the written files (path, size, records).

    Payloads under ``revisit_from`` bytes are stored with every page.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    sized = pages.where(F.octet_length(F.coalesce("html", F.lit(""))) >= revisit_from)
    slim = Scratch(pages.sparkSession, "payloads").table(sized.select("page_id", digest.alias("digest")), "digests")
    first = slim.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
    again = salted_join(slim, first.drop("last"), "digest").where("page_id > first or page_id is null").distinct()
    again = again.select(F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), "first")
    same = F.col("page_id").eqNullSafe(F.col("_page")) & (digest == F.col("_digest"))
    rows = pages.join(again, same, "left").select("page_id", "url", "html", "first")
    files = rows.mapInArrow(_file_writer(folder), "path string, size long, records long")
    return Scratch(pages.sparkSession, "archive").table(files, "files")


SCHEMA = StructType([
    StructField("record_type", StringType()), StructField("record_id", StringType()), StructField("target_uri", StringType()),
    StructField("date", TimestampType()), StructField("refers_to", StringType()), StructField("payload_digest", StringType()),
    StructField("payload_bytes", LongType()), StructField("payload", BinaryType()),
])
_HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri", "refers_to": "warc-refers-to"}


class WarcFile(InputPartition):
    """One archive file."""

    def __init__(self, path: str):
        super().__init__(path)


class WarcReader(DataSourceReader):
    """Reads the records of archive files that fit the pushed filters."""

    def __init__(self, options: dict):
        self.path = options["path"]
        self.files = options.get("files")
        self.payload = options.get("payload", "full")
        if self.payload not in ("full", "check", "none"):
            raise ValueError("the option payload is one of full, check and none")
        self.wanted: list[tuple[str, set]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            name = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if name in _HEADERS:
                self.wanted.append((name, set(f.value) if isinstance(f, In) else {f.value}))
            else:
                yield f

    def partitions(self) -> list[WarcFile]:
        import pyarrow.fs as pafs

        if self.files is not None:
            return [WarcFile(path) for path in json.loads(self.files)]
        fs, root = filesystem(self.path)
        found = fs.get_file_info(root)
        if found.type == pafs.FileType.File:
            return [WarcFile(self.path)]
        files = fs.get_file_info(pafs.FileSelector(root, recursive=True))
        return [WarcFile(f.path) for f in sorted(files, key=lambda f: f.path) if f.is_file and f.path.endswith((".warc", ".warc.gz"))]

    def read(self, partition: WarcFile | None) -> Iterator[tuple]:
        if partition is None:  # Spark's stand-in when there are no files
            return
        fs, _ = filesystem(self.path)
        with fs.open_input_file(filesystem(partition.value)[1]) as file:
            records = gzip.GzipFile(fileobj=file) if partition.value.endswith(".gz") else file
            yield from read_records(records, self.wanted, self.payload)


def _fields(file, end: int | None = None) -> tuple[str, dict[str, str]]:
    """First line and header fields up to the next empty line."""
    lines = []
    while (line := file.readline()) not in (b"", b"\r\n", b"\n") and (end is None or file.tell() <= end):
        lines.append(line.decode("utf-8", "replace").rstrip("\r\n"))
    pairs = (x.partition(":") for x in lines[1:])
    return (lines or [""])[0], {k.strip().lower(): v.strip() for k, _, v in pairs}


def read_records(file, wanted: list[tuple[str, set]], payload: str) -> Iterator[tuple]:
    """Records of an open archive as rows of ``SCHEMA``; bodies that are not needed are moved over."""
    from datetime import datetime

    import io

    lines = file if hasattr(file, "readline") and not isinstance(file, pa.NativeFile) else io.BufferedReader(file, 1 << 20)
    while True:
        version, head = _fields(lines)
        if not version:
            return
        if not version.startswith("WARC/"):
            raise ValueError(f"a record was expected, not {version[:40]!r}")
        end = lines.tell() + int(head["content-length"])
        value = {name: head.get(header) or None for name, header in _HEADERS.items()}
        if all(value[name] in values for name, values in wanted):
            http = {}
            if head.get("content-type", "").startswith("application/http"):
                http = _fields(lines, end)[1]
            stored, size, data = head.get("warc-payload-digest", ""), http.get("content-length"), None
            if payload != "none" and value["record_type"] != "revisit":
                data = lines.read(end - lines.tell())
                size = len(data)
                # the digest of a record that was cut or sent in chunks is that of the whole, decoded payload
                whole = "warc-truncated" not in head and "transfer-encoding" not in http
                if whole and digest_differs(stored, data):
                    raise ValueError(f"the payload of {value['record_id']} does not have the digest {stored}")
            date = datetime.fromisoformat(head["warc-date"]) if "warc-date" in head else None
            yield (*(value[n] for n in ("record_type", "record_id", "target_uri")), date, value["refers_to"], stored.removeprefix("sha1:") or None,
                   None if size is None else int(size), data if payload == "full" else None)
        lines.seek(end + 4)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(path)``, with the option ``payload``: full, check or none.

    ``check`` reads payloads and compares their digests but does not return them.
    The option ``files``, a JSON list of paths, replaces the search for files below the path.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options)


def read_archive(spark: SparkSession, path: str, payload: str = "full", files: DataFrame | None = None) -> DataFrame:
    """The records below ``path``; allows the session to push filters into Python data sources.

    With ``files``, the table that :func:`write_archive` returns, only those files are read and not what failed tasks left.
    """
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    reader = spark.read.format("warc").option("payload", payload)
    if files is not None:
        reader = reader.option("files", json.dumps(sorted(r[0] for r in files.select("path").collect())))
    return reader.load(path)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then list their records as read back from the files."""
    folder = Scratch(spark, "warc").path
    files = write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    number = lambda c: F.regexp_extract(c, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
    return read_archive(spark, folder, "check", files).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )
