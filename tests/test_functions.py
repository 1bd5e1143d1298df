"""Column functions: worked examples and agreement with plain Python."""

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.helpers import scale_dir
from tidemark.functions import compare, normalize, weeks

EXAMPLES = {
    "pad_fraction": [
        ("20250401T125904.184662", "20250401T125904.184662000"),
        ("20250401T120800.656", "20250401T120800.656000000"),
        ("20250401T120800.123456789", "20250401T120800.123456789"),
        ("20250401T120800", "20250401T120800.000000000"),
        ("20250401T120800.1", "20250401T120800.100000000"),
        ("20240102T030405.", "20240102T030405.000000000"),
        ("20240102T030405.1234567899", "20240102T030405.123456789"),
        (None, None),
    ],
    "trim_fraction_zeros": [
        ("120800.000", "120800"),
        ("120800.1200@A", "120800.12@A"),
        ("1.000@2.50", "1@2.5"),
        ("1.050", "1.05"),
        ("100", "100"),
        ("1.10|2.50", "1.10|2.5"),
        (None, None),
    ],
    "strip_zero_fraction": [
        ("10.000000", "10"), ("10.00", "10"), ("10.500000", "10.500000"), ("010.5", "010.5"),
        ("1.000000|2.000000", "1.000000|2"), ("1.000000|2.000000|", "1.000000|2.000000|"), ("abc", "abc"), (None, None),
    ],
    "strip_six_zeros": [
        ("10.000000", "10"), ("10.00", "10.00"), ("1.000000|2.000000", "1.000000|2"), (None, None),
    ],
    "canonical_decimal": [
        ("10.000000", "10"), ("10.00", "10"), ("10.500000", "10.500000"), ("010.5", "10.500000"),
        ("1.0000005", "1.000001"), ("1.000000|2.000000", "1.000000|2.000000"), ("03.43", "3.430000"),
        ("87.832800", "87.832800"), ("12.000000", "12"), ("abc", "abc"),
        ("100000000000000000000.5", "100000000000000000000.5"), (None, None),
    ],
    "strip_token_zeros": [
        ("10.000000", "10"), ("10.00", "10.00"), ("1.000000|2.000000", "1|2"), ("1.000000|2.000000|", "1|2"),
        ("1.0000005", "1.0000005"), (None, None),
    ],
    "pad_sort_tokens": [
        ("2|1", "1.000000|2.000000"), ("9|10", "10.000000|9.000000"), ("1|1", "1.000000|1.000000"),
        ("2.000000|1", "1.000000|2.000000"), ("b|1.5", "1.5|b"), ("a||b", "|a|b"), (None, None),
    ],
    # Unicode examples are made up for the test.
    "normalize_text": [
        ("  a \t\n b ", "a b"), ("\N{LATIN SMALL LIGATURE FI}", "fi"), ("e\N{COMBINING ACUTE ACCENT}", "\xe9"),
        ("a\xa0\xa0b", "a  b"), ("１２", "12"), (None, None),
    ],
    "to_ascii": [
        ("caf\xe9", "caf"), ("a\xa0b", "ab"), ("a\N{GRINNING FACE}b", "ab"), ("a\tb", "a\tb"), (None, None),
    ],
    "file_name": [
        ("abfss://box@host/in/1_20250324_OrderEvents_000001.csv.bz2?version=1?flength=2", "1_20250324_OrderEvents_000001.csv.bz2"),
        ("d/f.csv#x", "f.csv#x"), ("f.csv", "f.csv"), ("d/f.csv?sig=a/b", "f.csv"), ("a/b/", ""), (None, None),
    ],
}


@pytest.mark.parametrize("name", sorted(EXAMPLES))
def test_examples(spark, name):
    pairs = EXAMPLES[name]
    df = spark.createDataFrame([(a,) for a, _ in pairs], "v string")
    got = [r[0] for r in df.select(getattr(normalize, name)(F.col("v"))).collect()]
    assert got == [b for _, b in pairs]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(EXAMPLES))
def test_agrees_with_python_on_real_values(spark, name, tables):
    cells = spark.read.parquet(f"{scale_dir(tables)}/comparison_cells.parquet")
    values = cells.select(F.col("production").alias("v")).union(cells.select(F.col("uat").alias("v")))
    rows = values.select("v", getattr(normalize, name)(F.col("v")).alias("n")).collect()
    fn = getattr(brute, name)
    bad = [(r.v, r.n, fn(r.v)) for r in rows if r.n != fn(r.v)]
    assert not bad, bad[:5]


def test_normalize_text_is_not_idempotent_for_no_break_spaces(spark):
    df = spark.createDataFrame([("a\xa0\xa0b",)], "v string")
    once = df.select(normalize.normalize_text("v").alias("v"))
    assert once.select(normalize.normalize_text("v")).first()[0] == "a b"
    assert once.first()[0] == "a  b"


def test_predicates_three_ways(spark):
    rows = [(1, "OPEN", "OPEN"), (2, "OPEN", "DONE"), (3, "OPEN", " open "), (4, None, None), (5, None, "OPEN")]
    df = spark.createDataFrame(rows, "k int, a string, b string")
    out = df.select(
        "k",
        compare.differs_null_safe("a", "b").alias("p2"),
        compare.differs_or_null("a", "b").alias("p3"),
        compare.differs_loose("a", "b").alias("p4"),
    ).orderBy("k").collect()
    assert [(r.p2, r.p3, r.p4) for r in out] == [
        (False, False, False), (True, True, True), (True, True, False), (False, True, False), (True, True, True),
    ]


def test_predicates_are_symmetric(spark):
    df = spark.read.parquet(f"{scale_dir('odd')}/comparison_cells.parquet")
    for fn in (compare.differs_null_safe, compare.differs_or_null, compare.differs_loose):
        assert df.filter(fn("production", "uat") != fn("uat", "production")).isEmpty()


def test_weeks(spark):
    import datetime as dt

    days = ["2025-04-05", "2025-04-06", "2025-04-07", "2025-01-01"]
    df = spark.createDataFrame([(d,) for d in days], "d string").select(F.to_date("d").alias("d"))
    out = df.select(
        weeks.week_start("d").alias("w"),
        weeks.week_start("d", strict=True).alias("s"),
        weeks.midnight_text(weeks.last_week_start("d")).alias("start"),
        weeks.midnight_text(weeks.last_week_end("d")).alias("end"),
        weeks.partition_name(F.lit("t"), weeks.last_week_start("d")).alias("name"),
    ).collect()
    assert [(r.w, r.s) for r in out] == [
        (dt.date(2025, 3, 30), dt.date(2025, 3, 30)),
        (dt.date(2025, 4, 6), dt.date(2025, 3, 30)),
        (dt.date(2025, 4, 6), dt.date(2025, 4, 6)),
        (dt.date(2024, 12, 29), dt.date(2024, 12, 29)),
    ]
    assert [(r.start, r.end, r.name) for r in out] == [
        ("2025-03-23 00:00:00", "2025-03-30 00:00:00", "t_2025_03_23"),
        ("2025-03-30 00:00:00", "2025-04-06 00:00:00", "t_2025_03_30"),
        ("2025-03-30 00:00:00", "2025-04-06 00:00:00", "t_2025_03_30"),
        ("2024-12-22 00:00:00", "2024-12-29 00:00:00", "t_2024_12_22"),
    ]


def test_every_date_is_in_exactly_one_week(spark):
    df = spark.range(0, 800).select(F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).alias("d"))
    out = df.select("d", weeks.week_start("d").alias("w"))
    assert out.filter((F.col("d") < F.col("w")) | (F.col("d") >= F.date_add("w", 7)) | (F.dayofweek("w") != 1)).isEmpty()


def test_compact_time_rejects_bad_times(spark):
    texts = ["20250228T120000", "20250230T120000", "20250228T240000", "20250228T125960", "2025022xT120000", "20250228T120000.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] is not None for r in df.select(weeks.compact_time("t")).collect()]
    assert got == [True, False, False, False, False, True]


def test_week_window_starts_on_week_start(spark):
    df = spark.read.parquet(f"{scale_dir('sf0.01')}/prod_order_events.parquet").select("ingest_ts")
    out = df.select(
        weeks.week_window("ingest_ts").start.cast("date").alias("w"), weeks.week_start("ingest_ts").alias("s")
    )
    assert out.filter(F.col("w") != F.col("s")).isEmpty()
