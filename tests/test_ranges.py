"""Row reports over differing ranges: the same rows, without joining what is equal."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, scale_dir
from tidemark.operators.diff import diff_rows
from tidemark.operators.ranges import diff_rows_in_ranges, rows_to_compare
from tidemark.plans import reconcile

KEYS = ["firm_roe_id"]


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_same_rows_as_the_whole_report(spark, tables):
    want = reconcile.order_event_row_diff(spark, scale_dir(tables)).collect()
    assert_same_rows(reconcile.order_event_row_diff_in_ranges(spark, scale_dir(tables)).collect(), want)


def test_equal_ranges_do_not_reach_the_join(spark):
    day = F.date_add(F.lit("2025-01-01").cast("date"), (F.col("id") % 50).cast("int")).cast("string")
    left = spark.range(20_000).select(F.concat(day, F.lit("-"), "id").alias("key"), F.col("id").alias("v"), F.lit(None).cast("string").alias("w"))
    changed = F.col("key").isin("2025-01-08-7", "2025-01-08-57")
    right = left.withColumn("v", F.when(changed, -1).otherwise(F.col("v")))
    first = F.substring("key", 1, 10)
    kept = rows_to_compare(left, right, ["key"], ["v", "w"], first, unique_keys=True)
    assert all(2 <= side.count() <= 100 for side in kept)
    assert {r[0][:10] for r in kept[0].select("key").collect()} == {"2025-01-08"}
    report = diff_rows_in_ranges(left, right, ["key"], range_of=first, unique_keys=True)
    assert_same_rows(report.collect(), diff_rows(left, right, ["key"]).collect())
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LeftSemi") >= 2
    assert diff_rows_in_ranges(left, left, ["key"]).isEmpty()


def test_keys_that_equal_tables_report_too(spark):
    # A NULL key never matches, and a key with different rows differs from itself.
    rows = [("a", "1"), ("b", "1"), ("b", "2"), (None, "3"), ("c", None), ("c", None)]
    df = spark.createDataFrame(rows, "key string, v string")
    got = diff_rows_in_ranges(df, df, ["key"]).collect()
    assert_same_rows(got, diff_rows(df, df, ["key"]).collect())
    assert len(got) == 4
    assert diff_rows_in_ranges(df.limit(0), df.limit(0), ["key"]).isEmpty()
