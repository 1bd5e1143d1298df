"""CSV sources on small files the tests write, including odd rows."""

import pytest
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tidemark.operators.diff import diff_cells
from tidemark.sources.csv import read_csv_fixed, read_csv_if_exists, read_csv_ragged


def test_fixed_and_ragged(spark, tmp_path):
    (tmp_path / "f.csv").write_text('h1,h2,h3\na,"b,1",\n\n"q""x",y,z,extra\r\n')
    fixed = read_csv_fixed(spark, str(tmp_path / "f.csv"), ["c1", "c2", "c3"]).collect()
    assert [tuple(r) for r in fixed] == [("a", "b,1", None), ('q"x', "y", "z")]
    (tmp_path / "r.csv").write_text("1,2,3\n" + ",".join(str(i) for i in range(12)) + "\n")
    ragged = read_csv_ragged(spark, str(tmp_path / "r.csv"), max_cols=10).collect()
    assert tuple(ragged[0]) == ("1", "2", "3") + (None,) * 7
    assert tuple(ragged[1]) == tuple(str(i) for i in range(10))


def test_if_exists(spark, tmp_path):
    (tmp_path / "a.csv").write_text('x,"y,z"\r\n1,2\n\n"a\rb"\n')
    found = read_csv_if_exists(spark, str(tmp_path / "a.csv"))
    assert found.columns == ["x", "y,z"] and {tuple(r) for r in found.collect()} == {("1", "2"), ("a\rb", None)}
    numbers = StructType([StructField("n", IntegerType())])
    (tmp_path / "n.csv").write_text("any name\n7\n")
    assert [r.n for r in read_csv_if_exists(spark, str(tmp_path / "n.csv"), numbers).collect()] == [7]
    assert read_csv_if_exists(spark, str(tmp_path), path_glob="*.txt").count() == 0
    assert read_csv_if_exists(spark, str(tmp_path / "missing.csv")).count() == 0
    (tmp_path / "empty").mkdir()
    schema = StructType([StructField("x", StringType())])
    empty = read_csv_if_exists(spark, str(tmp_path / "empty"), schema)
    assert empty.count() == 0 and empty.schema == schema
    with pytest.raises(Exception):
        read_csv_if_exists(spark, "nosuchscheme://bucket/a.csv").collect()


def test_unique_keys_on_request(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string")
    right = spark.createDataFrame([(1, "a")], "k int, v string")
    assert diff_cells(left, right, ["k"]).count() == 1
    with pytest.raises(ValueError, match="repeated keys"):
        diff_cells(left, right, ["k"], unique_keys=True)


def test_week_to_tables(spark):
    import datetime as dt

    from tidemark.io import fresh_dir
    from tidemark.operators.weekly import table_location, write_week_to_tables

    rows = spark.createDataFrame(
        [(1, dt.datetime(2025, 4, 20, 0, 0)), (2, dt.datetime(2025, 4, 26, 23, 59)), (3, dt.datetime(2025, 4, 27))],
        "id int, ts timestamp_ntz",
    )
    root = fresh_dir(spark, "test", "multi")
    out = write_week_to_tables({"a": (rows, "ts"), "b b": (rows.limit(0), "ts")}, "2025-04-27", root).collect()
    assert sorted(tuple(r) for r in out) == [
        ("a", "a_2025_04_20", "2025-04-20 00:00:00", "2025-04-27 00:00:00", 2),
        ("b b", "b b_2025_04_20", "2025-04-20 00:00:00", "2025-04-27 00:00:00", 0),
    ]
    assert spark.read.parquet(table_location(root, "b b")).count() == 0


def test_empty_files_are_listed_and_digested(spark, tmp_path):
    import hashlib

    from tidemark.sources.files import file_digests, list_archives

    (tmp_path / "empty.tar").write_bytes(b"")
    (tmp_path / "notes.txt").write_bytes(b"hi")
    (tmp_path / "_SUCCESS").write_bytes(b"")
    assert sorted(r.file_name for r in list_archives(spark, str(tmp_path)).collect()) == ["empty.tar"]
    got = sorted(tuple(r) for r in file_digests(spark, str(tmp_path)).collect())
    assert got == [
        ("empty.tar", 0, hashlib.sha256(b"").hexdigest()),
        ("notes.txt", 2, hashlib.sha256(b"hi").hexdigest()),
    ]
    (tmp_path / "no_archives").mkdir()
    (tmp_path / "no_archives" / "readme.txt").write_bytes(b"x")
    assert list_archives(spark, str(tmp_path / "no_archives")).count() == 0


def _tar(entries, gzip=False):
    import io
    import tarfile

    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz" if gzip else "w") as tf:
        for name, data in entries:
            if data is None:
                info = tarfile.TarInfo(name)
                info.type = tarfile.DIRTYPE
                tf.addfile(info)
            else:
                info = tarfile.TarInfo(name)
                info.size = len(data)
                tf.addfile(info, io.BytesIO(data))
    return buf.getvalue()


def test_command_line_lists_and_runs_jobs(spark, capsys, tmp_path):
    from tests.helpers import scale_dir
    from tidemark.__main__ import jobs, main

    assert "order_event_cell_diff" in jobs() and "event_sides" not in jobs()
    assert main(["last_week_range", scale_dir("sf0.001"), "--out", str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0


def test_ragged_reader_reads_bz2_like_plain(spark, tmp_path):
    import bz2

    text = 'MENO,1,"a,b"\r\n\nMEOR,2,x,y,z\n'
    (tmp_path / "plain").mkdir()
    (tmp_path / "packed").mkdir()
    (tmp_path / "plain" / "e.csv").write_text(text)
    (tmp_path / "packed" / "e.csv.bz2").write_bytes(bz2.compress(text.encode()))
    plain = sorted(tuple(r) for r in read_csv_ragged(spark, str(tmp_path / "plain"), max_cols=4).collect())
    packed = sorted(tuple(r) for r in read_csv_ragged(spark, str(tmp_path / "packed"), max_cols=4).collect())
    assert plain == packed == [("MENO", "1", "a,b", None), ("MEOR", "2", "x", "y")]
