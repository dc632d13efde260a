"""Web pages as WARC records in ZIP packages, written by Spark tasks and read back by ranges.

A package is a ZIP file with two stored members, ``archive/data.warc.gz`` and ``indexes/index.cdxj``, which
tells where each record starts. Since members are stored as they are, a record can be read from the
middle of a package without extracting anything. Packages lie in a folder that all executors
reach, by any path that Arrow's file systems open (local or mounted, HDFS, S3, GCS).
"""

from __future__ import annotations

import json
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.warc_records import Record, base32, compressed_record, parse_record
from tillroll.llm.zip_directory import Member, ReadAt, members
from tillroll.session import cut_lineage, written_table

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Bytes read at once from a package, unless one record is longer.
SPAN_BYTES = 8 << 20
#: Bytes of records that one task reads.
TASK_BYTES = 128 << 20
RECORD = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
    "payload_bytes bigint, payload binary"
)


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    return (fs.LocalFileSystem(), uri.removeprefix("file:")) if uri.startswith("file:/") and uri[6] != "/" else fs.FileSystem.from_uri(uri)


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Return page_id, url, payload, payload_bytes and refers_to for each row of ``pages`` (page_id, url, html).

    The payload is the html in UTF-8; null is empty. Of the pages with one payload of ``least_bytes`` or more, that
    with the largest id keeps it and the others refer to that page; their payload is null. Pages without an
    id, and rows that repeat the largest, keep theirs. Other columns are ignored.
    """
    pages = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"),
    )
    key = F.unhex(F.sha1("payload"))
    # Only ids and digests are compared; payloads stay where they are unless very many pages are repeats.
    ids = pages.where(F.length("payload") >= least_bytes).where("page_id is not null").select("page_id", key.alias("key"))
    ids = written_table(ids, "payloads")
    shared = ids.groupBy("key").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    repeats = written_table(ids.join(shared, "key").where("page_id <> refers_to").distinct(), "repeats")
    out = pages.withColumn("key", key).join(repeats, ["page_id", "key"], "left")
    return out.select(
        "page_id", "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
        F.length("payload").cast("bigint").alias("payload_bytes"), "refers_to", F.col("key").alias("sha1"),
    )


class _Package:
    """A package being written. Records go straight to the store; only index lines are held."""

    def __init__(self, folder: str):
        # No other attempt at this task has the same name, so a lost one leaves at most a file that is never listed.
        self.uri, self.index, self.size = f"{folder}/{uuid.uuid4().hex}.zip", [], 0
        store, path = _store(self.uri)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        self.stream = store.open_output_stream(path)
        self.zip = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_STORED)
        self.member = self.zip.open(ARCHIVE, "w", force_zip64=True)

    def add(self, record: Record, date: str) -> None:
        data = compressed_record(record, date)
        entry = {"url": record.target_uri, "digest": record.payload_digest, "offset": self.size, "length": len(data), "filename": ARCHIVE}
        self.index.append(f"{record.record_id} {date} {json.dumps(entry)}\n")
        self.member.write(data)
        self.size += len(data)

    def close(self) -> dict:
        self.member.close()
        self.zip.writestr(INDEX, "".join(self.index))
        self.zip.close()
        self.stream.close()
        return {"package": self.uri, "records": len(self.index)}


def write_packages(pages: DataFrame, folder: str, date: str, package_bytes: int = 1 << 30) -> DataFrame:
    """Write the rows of ``with_revisits`` to packages under ``folder`` and return (package, records).

    Each task writes packages of its own and begins the next one at ``package_bytes``. ``date`` is the time of capture
    that the records state, such as 2024-05-01T00:00:00Z. No pages: no packages.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package, done = None, []
        for batch in batches:
            for row in range(batch.num_rows):
                page_id, url, payload, size, refers_to, sha1 = (column[row].as_py() for column in batch.columns)
                package = package or _Package(folder)
                name = "urn:page:" if page_id is None else f"urn:page:{page_id}"
                package.add(Record(
                    name, "response" if refers_to is None else "revisit", url, refers_to if refers_to is None else f"urn:page:{refers_to}",
                    base32(sha1), size, payload,
                ), date)
                if package.size >= package_bytes:
                    done.append(package.close())
                    package = None
        if package:
            done.append(package.close())
        yield pa.RecordBatch.from_pylist(done, pa.schema([("package", pa.string()), ("records", pa.int64())]))

    return cut_lineage(pages.mapInArrow(write, "package string, records bigint"))


def _open(uri: str) -> tuple[ReadAt, int]:
    store, path = _store(uri)
    file = store.open_input_file(path)
    return (lambda offset, length: file.read_at(length, offset)), file.size()


def _walked(read: ReadAt, archive: Member) -> Iterator[tuple[int, int]]:
    """(offset, length) in the archive of each record compressed on its own, found by decompressing all of it."""
    start = at = 0
    record = zlib.decompressobj(31)
    while at < archive.length:
        data = read(archive.offset + at, min(SPAN_BYTES, archive.length - at))
        at += len(data)
        while data:
            record.decompress(data, SPAN_BYTES)
            data = record.unused_data if record.eof else record.unconsumed_tail
            if record.eof:
                yield start, at - len(data) - start
                start, record = at - len(data), zlib.decompressobj(31)


def _indexed(read: ReadAt, found: list[Member]) -> dict[str, list[tuple[int, int]]]:
    """(offset, length) of records by the file name of their archive, as the stored indexes tell."""
    places: dict[str, list[tuple[int, int]]] = {}
    for index in found:
        if index.stored and index.name.endswith((".cdxj", ".cdxj.gz")):
            lines = read(index.offset, index.length)
            lines = zlib.decompress(lines, 31) if index.name.endswith(".gz") else lines
            for line in lines.decode().splitlines():
                if "{" in line:
                    entry = json.loads(line[line.index("{") :])
                    places.setdefault(entry["filename"].rpartition("/")[2], []).append((int(entry["offset"]), int(entry["length"])))
    return places


def record_spans(read: ReadAt, size: int) -> Iterator[tuple[int, list[int]]]:
    """Runs of neighbouring records in a package: where each run starts in the file, and the records' lengths.

    Every archive must be stored. One that no index covers is read through once to find its records.
    """
    found = members(read, size)
    places = _indexed(read, found)
    for archive in found:
        if not archive.name.endswith((".warc", ".warc.gz")):
            continue
        if not archive.stored:
            raise ValueError(f"{archive.name} is compressed by the package, so its records cannot be read by ranges")
        records = places.get(archive.name.rpartition("/")[2]) or _walked(read, archive)
        start, lengths = 0, []
        for offset, length in sorted(set(records)):
            if lengths and (offset != start + sum(lengths) or sum(lengths) + length > SPAN_BYTES or len(lengths) == 1000):
                yield archive.offset + start, lengths
                lengths = []
            start, lengths = (start if lengths else offset), [*lengths, length]
        if lengths:
            yield archive.offset + start, lengths


def read_packages(packages: DataFrame, payloads: bool = True) -> DataFrame:
    """Return every record of ``packages`` (package, the file's path), with the columns of ``RECORD``.

    The payload of a page is what follows its HTTP headers. A revisit has none, but the size and digest of the page it
    refers to. Without ``payloads`` that column is null. A record that does not fit its digest fails the job.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["package"].to_pylist():
                spans = [{"package": uri, "start": start, "lengths": lengths} for start, lengths in record_spans(*_open(uri))]
                yield pa.RecordBatch.from_pylist(
                    spans, pa.schema([("package", pa.string()), ("start", pa.int64()), ("lengths", pa.list_(pa.int64()))])
                )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        schema = pa.schema(list(zip((x.split()[0] for x in RECORD.split(", ")), kinds, strict=True)))
        for batch in batches:
            for span in batch.to_pylist():
                data, at, rows = _open(span["package"])[0](span["start"], sum(span["lengths"])), 0, []
                for length in span["lengths"]:
                    record = vars(parse_record(data[at : at + length]))
                    rows.append(record if payloads else {**record, "payload": None})
                    at += length
                yield pa.RecordBatch.from_pylist(rows, schema)

    spans = cut_lineage(packages.select("package").mapInArrow(locate, "package string, start bigint, lengths array<bigint>"))
    total = spans.agg(F.count("*").alias("n"), F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda x, y: x + y)).alias("size")).first()
    tasks = max(packages.sparkSession.sparkContext.defaultParallelism, (total.size or 0) // TASK_BYTES)
    return spans.repartition(max(1, min(total.n, tasks))).mapInArrow(read, RECORD)
