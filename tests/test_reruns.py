"""Jobs that are run again, and files with unusual lines and names."""

import bz2
import io
import tarfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import scale_dir
from tidemark.functions.normalize import canonical_decimal, pad_sort_tokens
from tidemark.io import fresh_dir, hadoop_fs
from tidemark.operators.quality import duplicate_keys, require_unique_keys
from tidemark.operators.weekly import add_week_partition, empty_parquet, partition_location, write_week_to_tables
from tidemark.plans import  reconcile
from tidemark.sources.csv import read_csv_fixed, read_csv_ragged


@pytest.mark.parametrize("job", [reconcile.order_event_cell_diff])
def test_a_rerun_leaves_the_first_result_readable(spark, job):
    first = job(spark, scale_dir("odd"))
    second = job(spark, scale_dir("odd"))
    assert first.count() == second.count() > 0


def test_a_week_rewritten_without_rows_is_empty(spark):
    root = fresh_dir(spark, "test", "weeks")
    rows = spark.sql("SELECT 1 AS id, TIMESTAMP_NTZ'2025-01-07 10:00:00' AS ts UNION ALL SELECT 2, TIMESTAMP_NTZ'2025-01-20 10:00:00'")
    written = [
        write_week_to_tables({"t": (df, "ts")}, "2025-01-12", root).first()["rows_written"] for df in (rows, rows.filter("id = 2"), rows)
    ]
    assert written == [1, 0, 1]


def test_weekly_report_forgets_mended_differences(spark, tmp_path):
    # Ids made up for the test: one starts with a date, the other with none.
    events_of = spark.read.parquet(f"{scale_dir('sf0.001')}/prod_order_events.parquet").limit(1)
    ids = F.explode(F.array(F.lit("20250107_A_1"), F.lit("undated"), F.lit("20250115_A_2")))
    prod = events_of.drop("firm_roe_id").select(ids.alias("firm_roe_id"), "*").select(*events_of.columns).withColumn("side", F.lit("B"))
    counts = []
    for wrong in (["20250107_A_1", "undated", "20250115_A_2"], ["20250115_A_2"], []):
        uat = prod.withColumn("side", F.when(F.col("firm_roe_id").isin(wrong), "SL").otherwise(F.col("side")))
        prod.write.mode("overwrite").parquet(str(tmp_path / "prod_order_events.parquet"))
        uat.write.mode("overwrite").parquet(str(tmp_path / "uat_order_events.parquet"))
        counts.append(reconcile.reconciliation_weekly_report(spark, str(tmp_path)).count())
    assert counts == [3, 1, 0]


def test_a_partition_without_its_file_is_completed(spark):
    import datetime as dt

    table, start = fresh_dir(spark, "test", "partitions"), dt.date(2025, 1, 5)
    fs, path = hadoop_fs(spark, partition_location(table, start))
    fs.mkdirs(path)
    empty = empty_parquet(spark.range(1).schema)
    assert add_week_partition(table, start, empty)
    assert not add_week_partition(table, start, empty)
    assert len(fs.listStatus(path)) == 1 and spark.read.parquet(table).count() == 0


@pytest.mark.parametrize("pack", [lambda data: data, bz2.compress])
def test_csv_lines_end_at_line_feeds_only(spark, tmp_path, pack):
    suffix = "" if pack is not bz2.compress else ".bz2"
    (tmp_path / f"a.csv{suffix}").write_bytes(pack(b'\n1,"x,""y"""\r\n  \n\n2,a\rb\n'))
    (tmp_path / f"b.csv{suffix}").write_bytes(pack(b"h1,h2\n3\n"))
    want = {("1", 'x,"y"'), ("  ", None), ("2", "a\rb"), ("3", None)}
    assert {tuple(r) for r in read_csv_fixed(spark, str(tmp_path), ["a", "b"]).collect()} == want
    assert {tuple(r) for r in read_csv_ragged(spark, str(tmp_path), 2).collect()} == want | {("h1", "h2")}


def test_text_that_ends_in_a_line_break_is_no_number(spark):
    df = spark.createDataFrame([("12.50\n",), ("12.50\r",), ("12.50",)], "v string")
    assert [r[0] for r in df.select(canonical_decimal("v")).collect()] == ["12.50\n", "12.50\r", "12.500000"]
    assert spark.range(1).select(pad_sort_tokens(F.lit("7\n|8"))).first()[0] == "7\n|8.000000"


def test_repeated_null_keys_are_unique_unless_they_match(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 3)], "k string, v int")
    require_unique_keys(df, ["k"])
    with pytest.raises(ValueError):
        require_unique_keys(df, ["k"], null_safe=True)
    assert [tuple(r) for r in duplicate_keys(df, ["k"]).collect()] == [(None, 2, 2)]
