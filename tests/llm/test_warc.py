"""Web archives: what is written is read back, whatever the byte ranges."""

import base64
import gzip
import hashlib
import zlib

import duckdb
import pytest

from tests.helpers import assert_same_rows, scale_dir
from tidemark.io import fresh_dir
from tidemark.llm import queries, warc


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_archived_pages(spark, tables):
    pages = duckdb.sql(f"SELECT page_id, html FROM '{scale_dir(tables)}/pages.parquet'").fetchall()
    first = {}
    for page, html in sorted(pages):
        first.setdefault(html or "", page)
    want = []
    for page, html in pages:
        payload = (html or "").encode()
        original = first[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want.append((page, len(payload), digest, *(("response", None) if original == page else ("revisit", original))))
    assert_same_rows(queries.archived_pages(spark, scale_dir(tables)).collect(), want)


def test_ranges_of_any_size_give_each_record_once(spark):
    # Payloads made up for the test: empty, NULL, repeated, and archives that compression leaves as they are.
    inner = b"".join(warc._record(f"inner{i}", None, hashlib.sha512(b"%d" % i).digest() * 2, None, "") for i in range(300))
    payloads = [None, b"", b"a\r\n\r\nb", inner, gzip.compress(b"plain"), bytes(200_000), inner[:9_000], b"a\r\n\r\nb"]
    rows = [(str(i), None if i == 2 else f"http://a.example/{i}\n", p) for i, p in enumerate(payloads)]
    records = spark.createDataFrame(rows, "record_id string, url string, payload binary").coalesce(1)
    folder = fresh_dir(spark, "test", "warc")
    files = warc.write_warc(warc.first_of_payload(records, "record_id", "payload", least_bytes=1).coalesce(1), folder)
    assert files.count() == 1
    read = [warc.read_warc(spark, folder, size).orderBy("record_id").collect() for size in (1_000, 70_000, 1 << 30)]
    assert read[0] == read[1] == read[2]
    assert [bytes(r.payload) if r.payload is not None else None for r in read[0]] == [p or b"" for p in payloads[:-1]] + [None]
    assert [r.refers_to for r in read[0]] == [None] * 7 + ["2"]
    assert read[0][7].payload_bytes == len(payloads[7])


def test_damaged_and_missing_archives(spark, tmp_path):
    assert warc.read_warc(spark, str(tmp_path)).count() == 0
    whole = warc._record("1", None, b"text", None, "") * 3
    (tmp_path / f"cut{warc.SUFFIX}").write_bytes(whole[:-5])
    with pytest.raises((EOFError, zlib.error, ValueError)):
        list(warc.records_between(str(tmp_path / f"cut{warc.SUFFIX}"), 0, len(whole)))


def test_no_pages_give_no_archive(spark):
    none = spark.createDataFrame([], "record_id long, url string, payload binary, extra string")
    folder = fresh_dir(spark, "test", "warc")
    assert warc.write_warc(warc.first_of_payload(none, "record_id", "payload"), folder).count() == 0
