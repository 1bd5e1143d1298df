"""Smallest keys against a test of every set of columns."""

from itertools import combinations

import duckdb
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, moved_bytes, scale_dir
from tidemark.operators.minimal_keys import minimal_keys
from tidemark.plans import reconcile


def all_minimal_keys(left, right, columns):
    """``left`` and ``right`` hold (type, values) rows."""
    out = []
    for kind in {r[0] for r in left + right} - {None}:
        sides = [{tuple(r[1]) for r in rows if r[0] == kind} for rows in (left, right)]
        keys = []
        for size in range(len(columns) + 1):
            for key in combinations(range(len(columns)), size):
                if any(set(k) <= set(key) for k in keys):
                    continue
                parts = [{tuple(row[i] for i in key) for row in side} for side in sides]
                if all(len(part) == len(side) for part, side in zip(parts, sides)):
                    keys.append(key)
                    common = sum(None not in part for part in parts[0] & parts[1]) if key else 0
                    out.append((kind, ",".join(columns[i] for i in key), common))
    return out


def test_minimal_keys_of_events(spark):
    tables = "sf0.001"  # testing every set takes long on larger ones
    sides = []
    for name in ("prod_order_events", "uat_order_events"):
        found = duckdb.sql(f"SELECT event_type, * EXCLUDE (event_type, ingest_ts) FROM '{scale_dir(tables)}/{name}.parquet'")
        sides.append([(r[0], r[1:]) for r in found.fetchall()])
    want = all_minimal_keys(*sides, found.columns[1:])
    assert_same_rows(reconcile.minimal_keys_by_event_type(spark, scale_dir(tables)).collect(), want)


def test_keys_of_made_up_types(spark):
    left = [("one", "a", None, "x"), ("one", "a", None, "x"), ("two", None, "1", "x"), ("two", "1", None, "x"), (None, "q", "q", "q"), ("wide", "a", "b", "c")]
    left += [("wide", a, b, c) for a in "ab" for b in "ab" for c in "ab"]
    right = [("two", "1", None, "y"), ("new", "1", "2", "3"), ("new", "1", "2", "4")]
    frames = [spark.createDataFrame(rows, "kind string, a string, b string, c string") for rows in (left, right)]
    want = all_minimal_keys(*[[(r[0], r[1:]) for r in rows] for rows in (left, right)], ["a", "b", "c"])
    assert ("one", "", 0) in want and ("new", "c", 0) in want
    assert_same_rows(minimal_keys(*frames, "kind").collect(), want)
    assert_same_rows(minimal_keys(*frames[::-1], "kind").collect(), want)
    assert minimal_keys(frames[0].limit(0), frames[1].limit(0), "kind").isEmpty()


ROWS = 40_000


def search_a_long_table(spark):
    values = [F.sha1(F.concat_ws("-", F.lit(c), (F.col("id") / n).cast("long"))).alias(c) for c, n in (("a", 1), ("b", 2), ("c", 3), ("d", 500))]
    # Rows with equal values of b or c are neighbours, which e tells apart.
    rows = spark.range(ROWS).select(F.lit("x").alias("kind"), *values, (F.col("id") % 6).cast("string").alias("e"))
    found = minimal_keys(rows, rows, "kind").collect()
    assert {tuple(r) for r in found} == {("x", "a", ROWS), ("x", "b,e", ROWS), ("x", "c,e", ROWS)}


def test_a_long_table_is_not_shuffled_whole_for_each_set(tmp_path):
    assert moved_bytes(search_a_long_table, tmp_path) < 2 * ROWS * 300
