"""Web archives in ZIP packages: round trips, and packages made by other tools."""

import base64
import gzip
import hashlib
import io
import random
import zipfile

import pytest

from tillroll.llm import warc_packages
from tillroll.llm.warc_packages import read_packages, record_spans, with_revisits, write_packages
from tillroll.llm.warc_records import Record, compressed_record, parse_record
from tillroll.llm.zip_directory import members

DATE = "2024-05-01T00:00:00Z"
PAGES = "page_id bigint, url string, html string, refers_to int"


def made_up_pages():
    """Pages with copies, breaks that look like headers, and odd rows."""
    draw = random.Random(2)
    rows = [(number, f"https://example.org/ä b\r\n{number}", "\r\n\r\nWARC/1.1 é" * draw.randrange(6)) for number in range(60)]
    return [*rows, (60, None, None), (61, "u", ""), (62, "u", "x" * 3_000_000), (63, "u", "x" * 3_000_000), (-5, "u", "own"), (None, "u", "own")]


@pytest.mark.parametrize("least", [0, 20])
def test_pages_come_back_as_written(spark, scratch, monkeypatch, least):
    rows = made_up_pages()
    frame = spark.createDataFrame([(*row, 7) for row in rows], PAGES).repartition(3)
    packages = write_packages(with_revisits(frame, least), f"{scratch}/new", DATE, package_bytes=2_000)
    assert packages.count() > 3
    got = {row.record_id: row for row in read_packages(packages).collect()}
    assert len(got) == len(rows)
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    for page_id, payload in payloads.items():
        row = got["urn:page:" if page_id is None else f"urn:page:{page_id}"]
        last = max((x for x, y in payloads.items() if y == payload and x is not None), default=None)
        repeat = page_id is not None and len(payload) >= least and page_id != last
        assert (row.record_type, row.refers_to) == (("revisit", f"urn:page:{last}") if repeat else ("response", None))
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.payload == (None if repeat else payload)


def test_no_pages_give_no_records(spark, scratch):
    packages = write_packages(with_revisits(spark.createDataFrame([], PAGES)), f"{scratch}/none", DATE)
    assert packages.count() == 0 and read_packages(packages).count() == 0


def records(count):
    return [Record(f"urn:page:{x}", "response", "u", None, base64.b32encode(hashlib.sha1(b"x" * x).digest()).decode(), x, b"x" * x) for x in range(count)]


def test_archive_without_index_is_walked(monkeypatch):
    """A made-up package of another tool: a comment that holds the end mark, a text file, and no index."""
    monkeypatch.setattr(warc_packages, "SPAN_BYTES", 700)
    file, written = io.BytesIO(b""), records(30)
    with zipfile.ZipFile(file, "w") as package:
        package.writestr("notes.txt", "notes" * 100, zipfile.ZIP_DEFLATED)
        package.writestr("archive/a.warc.gz", b"".join(compressed_record(x, DATE) for x in written))
        package.comment = b"PK\5\6" + b"." * 30
    data = file.getvalue()

    def read(offset, length):
        return data[offset : offset + length]

    found = []
    for start, lengths in record_spans(read, len(data)):
        for length in lengths:
            found.append(parse_record(read(start, length)))
            start += length
    assert found == written


def test_directory_of_more_entries_than_16_bits_hold():
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        for number in range(66_000):
            package.writestr(str(number), b"")
    data = file.getvalue()
    assert [x.name for x in members(lambda offset, length: data[offset : offset + length], len(data))] == [str(x) for x in range(66_000)]


def test_members_beyond_four_gigabytes(scratch):
    """A sparse file stands for a very large archive."""
    with open(f"{scratch}/large.zip", "wb") as file:
        class Skipping(io.RawIOBase):
            """Writes zeros as holes."""

            def writable(self):
                return True

            def write(self, data):
                if len(data) == 1 << 26:
                    file.seek(len(data), 1)
                    return len(data)
                return file.write(data)

            def tell(self):
                return file.tell()

            def flush(self):
                file.flush()

        with zipfile.ZipFile(Skipping(), "w") as package:
            with package.open("large", "w", force_zip64=True) as member:
                for _ in range(65):
                    member.write(bytes(1 << 26))
            package.writestr("after", b"found")
    with open(f"{scratch}/large.zip", "rb") as file:
        def read(offset, length):
            file.seek(offset)
            return file.read(length)

        large, after = members(read, file.seek(0, 2))
        assert large.length == 65 << 26 and after.offset > 1 << 32
        assert read(after.offset, after.length) == b"found"


def test_damaged_payload_is_an_error():
    good = compressed_record(records(9)[8], DATE)
    with pytest.raises(ValueError, match="digest"):
        parse_record(gzip.decompress(good).replace(b"xxxx", b"xyxx"))
