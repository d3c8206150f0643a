"""Tests for WARC package round trips and third-party packages. All pages are synthetic."""

import gzip
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from slotgrid.llm.queries import archived_pages
from slotgrid.llm.sql import ARCHIVED_PAGES_SQL
from slotgrid.llm.warc_reader import Packages, resolve_revisits
from slotgrid.llm.warc_records import read_records
from slotgrid.llm.warc_writer import write_packages
from slotgrid.llm.zip_directory import MalformedArchiveError, read_members
from tests.llm.corpus import assert_equals_corpus_sql, sort_rows, make_df
from tests.support import rows_of

PAGES_SCHEMA = "page_id long, url string, html string"
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nPK\x05\x06 \0 é" * 5
ROWS = [
    *[
        (n, f"https://example.org/{n}", f"<p>{n % 7}</p>" * 20)
        for n in range(40, 0, -1)
    ],
    *[
        (50 + n, "http://a/é b\r\nWARC-Type: x", "é" * 49 + "x" * (1 + n // 2))
        for n in range(4)
    ],
    *[
        (60, None, None),
        (61, "", ""),
        (62, "u", WARC_LIKE_PAYLOAD),
        (None, "u", WARC_LIKE_PAYLOAD),
    ],
    *[(63, "u", "long " * 400_000)] * 2,
]


def test_archived_pages_matches_reference_sql(spark, store):
    data_dir = store(pages=make_df(spark, PAGES_SCHEMA, ROWS))
    assert_equals_corpus_sql(
        archived_pages(spark, data_dir), ARCHIVED_PAGES_SQL, data_dir, "pages"
    )


def test_payloads_round_trip_via_split_scan_and_index_lookup(spark, tmp_path):
    pages_df = make_df(spark, PAGES_SCHEMA, ROWS)
    archive_dir = str(tmp_path / "my archives")
    write_packages(pages_df, archive_dir, member_bytes=2000)
    packages = Packages.in_folder(spark, archive_dir)
    records_df = packages.records(span_bytes=700)
    actual = rows_of(resolve_revisits(records_df).select("page_id", "payload"))
    assert actual == sort_rows(
        (page_id, (html or "").encode()) for page_id, _, html in ROWS
    )
    assert records_df.select(F.spark_partition_id()).distinct().count() > 4
    fetched_df = packages.fetch(packages.index().where("url = 'https://example.org/3'"))
    assert rows_of(fetched_df.select("page_id", "payload")) == [(3, b"<p>3</p>" * 20)]
    assert all(zipfile.ZipFile(file).testzip() is None for file in tmp_path.glob("*/*"))
    with pytest.raises(FileExistsError):
        write_packages(pages_df, archive_dir)


def build_external_record(digit):
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nX: a\r\n b\r\nContent-Length: 1\r\n\r\n"
    )
    return header + b"%d\r\n\r\n" % digit


def test_reads_unindexed_and_compressed_members_in_full(spark, tmp_path):
    first, second = (gzip.compress(build_external_record(n)) for n in (1, 2))
    entry = {
        "filename": "a.warc.gz",
        "offset": str(len(first)),
        "length": str(len(second)),
    }
    with zipfile.ZipFile(tmp_path / "other.zip", "w") as package:
        package.writestr("archive/a.warc.gz", first + second)
        package.writestr(
            "indexes/index.cdx.gz", gzip.compress(f"k 1 {json.dumps(entry)}".encode())
        )
        package.writestr(
            "plain.warc", build_external_record(3) + build_external_record(4)
        )
        package.writestr(
            "deflated.warc", build_external_record(5) * 9000, zipfile.ZIP_DEFLATED
        )
        package.writestr("empty.warc", b"")
        package.writestr("notes.txt", build_external_record(6))
    actual = rows_of(
        Packages.in_folder(spark, tmp_path).records().groupBy("payload").count()
    )
    assert actual == [(b"1", 1), (b"2", 1), (b"3", 1), (b"4", 1), (b"5", 9000)]


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 3], ids=["plain", "ZIP64"])
def test_central_directory_locates_all_members(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    contents = {"a": b"first one", "é/b": b"", "c": b"PK\x05\x06" * 9}
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as package:
        package.comment = b"PK\x05\x06 looks like the end of the directory"
        for name, content in contents.items():
            package.writestr(name, content)
    data = buffer.getvalue()
    assert (b"PK\x06\x06" in data) == (limit == 3)
    members = read_members(pa.BufferReader(data))
    assert {
        member.name: data[member.start :][: member.size] for member in members
    } == contents


def test_corrupt_archive_raises_error_with_package_name(spark, tmp_path):
    # These inputs are intentionally malformed.
    for corrupt_bytes in (build_external_record(1)[:-5], b"HTTP/1.1 200 OK\r\n\r\n"):
        with pytest.raises(MalformedArchiveError):
            list(read_records(io.BytesIO(corrupt_bytes)))
    (tmp_path / "cut.wacz").write_bytes(b"PK\x03\x04 and no more")
    with pytest.raises(Exception, match="cut.wacz: there is no end"):
        Packages.in_folder(spark, tmp_path).records()
