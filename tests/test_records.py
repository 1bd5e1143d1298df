"""CSV records that span lines, read by byte ranges, against Python's reader."""

import csv
import io

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows
from tidemark.sources.csv import read_csv_report
from tidemark.sources.records import csv_records

VALUES = st.one_of(st.none(), st.text(alphabet='a,"\n\r\t é|\\', max_size=12))


def written(rows) -> str:
    """RFC 4180 text: NULL is an empty field, empty text is quoted."""

    def field(value):
        if value is None:
            return ""
        return '"' + value.replace('"', '""') + '"' if value == "" or set(value) & set(',"\r\n') else value

    return "".join(",".join(map(field, row)) + "\n" for row in rows)


@settings(max_examples=8, deadline=None, phases=[Phase.generate], suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.just("k"), VALUES, VALUES), min_size=1, max_size=30), size=st.integers(3, 60))
def test_report_comes_back_unchanged(spark, tmp_path_factory, rows, size):
    file = tmp_path_factory.mktemp("csv") / "report.csv"
    file.write_bytes(written([("id", "old\nvalue", "new"), *rows]).encode())
    got = read_csv_report(spark, str(file), range_bytes=size)
    assert got.columns == ["id", "old\nvalue", "new"]
    assert_same_rows(got.collect(), rows)


def test_records_of_several_files_equal_those_of_the_csv_module(spark, tmp_path):
    # Made-up notes with quotes and line breaks, one much longer than a range.
    texts = {}
    for name, last in (("a.csv", "\n"), ("b.csv", "")):
        rows = [[str(i), 'so "it" goes\r\n\n' * (i % 7) * (200 if i == 50 else 1), ""] for i in range(100)]
        texts[name] = (written(rows) + "end,1,2" + last).encode()
        (tmp_path / name).write_bytes(texts[name])
    (tmp_path / "empty.csv").write_bytes(b"")
    found = csv_records(spark, str(tmp_path), "*.csv", range_bytes=97).collect()
    for name, text in texts.items():
        own = sorted((r["start"], r["line"]) for r in found if r["path"].endswith(name))
        assert [next(csv.reader(io.StringIO(line, newline=""))) for _, line in own] == list(csv.reader(io.StringIO(text.decode(), newline="")))
        assert all(text[start:].startswith(line.encode()) for start, line in own)


def test_unpaired_quotes_are_an_error(spark, tmp_path):
    (tmp_path / "broken.csv").write_text('a,b\n"1,2\n3,4\n')
    with pytest.raises(ValueError, match="unpaired quotes"):
        csv_records(spark, str(tmp_path))
