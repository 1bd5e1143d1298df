"""One-to-one reports against a plain version in Python."""

from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, moved_bytes, scale_dir
from tests.test_history import NORMALIZERS
from tidemark.operators import surplus
from tidemark.operators.numbering import numbered
from tidemark.operators.surplus import diff_one_to_one
from tidemark.plans import reconcile


def one_to_one(left, right, columns, normalizers):
    """``left`` and ``right`` hold (key, landing time, values) rows."""

    def order(row):
        return row[1], [(v is not None, v or "") for v in row[2]]

    def same(row):
        return tuple(normalizers.get(c, lambda v: v)(v) for c, v in zip(columns, row[2]))

    keyed = defaultdict(lambda: ([], []))
    for at, rows in enumerate((left, right)):
        for row in sorted(rows, key=order):
            keyed[row[0]][at].append(row)
    out = []
    for key, sides in keyed.items():
        kinds = [defaultdict(int), defaultdict(int)]
        for at in (0, 1):
            for row in sides[at]:
                kinds[at][same(row)] += 1
        rest = ([], [])
        for at in (0, 1):
            seen = defaultdict(int)
            for row in sides[at]:
                seen[same(row)] += 1
                if seen[same(row)] > kinds[1 - at][same(row)]:
                    rest[at].append(row)
        for i in range(max(map(len, rest))):
            a, b = (side[i] if i < len(side) else None for side in rest)
            values = [same(r) if r else (None,) * len(columns) for r in (a, b)]
            changed = ",".join(c for c, x, y in zip(columns, *values) if x != y)
            pair = [v for x, y in zip(*[(r[1], *r[2]) if r else (None,) * (len(columns) + 1) for r in (a, b)]) for v in (x, y)]
            out.append(("C" if a and b else "D" if a else "I", key, i + 1, changed, *pair))
    return out


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_one_to_one_diff_of_events(spark, tables):
    sides = []
    for name in ("prod_order_events", "uat_order_events"):
        found = duckdb.sql(f"SELECT firm_roe_id, ingest_ts, * EXCLUDE (firm_roe_id, ingest_ts) FROM '{scale_dir(tables)}/{name}.parquet'")
        columns = found.columns[2:]
        sides.append([(r[0], r[1], r[2:]) for r in found.fetchall()])
    want = one_to_one(*sides, columns, NORMALIZERS)
    got = reconcile.order_event_one_to_one_diff(spark, scale_dir(tables))
    assert got.columns[:6] == ["diff", "firm_roe_id", "row_number", "changed_columns", "left_ingest_ts", "right_ingest_ts"]
    assert_same_rows(got.collect(), want)


def test_one_key_with_many_rows(spark):
    def rows(count):
        return spark.range(count).select(F.lit("k").alias("id"), (F.col("id") % 7).alias("at"), (F.col("id") % 3).cast("string").alias("v"))

    report = diff_one_to_one(rows(3_000), rows(2_000), ["id"], "at")
    assert report.groupBy("diff").count().collect() == [("D", 1_000)]
    assert report.agg(F.min("row_number"), F.max("row_number"), F.count_distinct("row_number")).first() == (1, 1_000, 1_000)
    assert diff_one_to_one(rows(50), rows(50), ["id"], "at").isEmpty()


def test_frequent_keys_are_reported_like_others(spark, monkeypatch):
    def rows(count, step):
        columns = [F.when(F.col("id") % 5 > 0, F.col("id") % 5 % 3).alias("id"), (F.col("id") % 7).alias("at"), (F.col("id") % step).cast("string").alias("v")]
        return spark.range(count).select(*columns)

    sides = rows(300, 11), rows(200, 13)
    want = diff_one_to_one(*sides, ["id"], "at").collect()
    for most in (0, 100):
        monkeypatch.setattr(surplus, "ROWS_PER_KEY", most)
        assert_same_rows(diff_one_to_one(*sides, ["id"], "at").collect(), want)


ROWS = 40_000


def compare_long_tables(spark):
    def rows(step):
        values = [F.sha2(F.concat_ws("-", F.lit(c), "id", F.when(F.col("id") % step == 0, step)), 256).alias(c) for c in "abc"]
        return spark.range(ROWS).select((F.col("id") / 2).cast("long").alias("key"), F.col("id").alias("at"), *values)

    assert diff_one_to_one(rows(2), rows(3), ["key"], "at").count() > ROWS / 2


def test_rows_are_shuffled_once(tmp_path):
    assert moved_bytes(compare_long_tables, tmp_path) < 2 * ROWS * 300


def test_numbers_of_a_group_that_fills_many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(10_000).select(F.when(F.col("id") % 3 > 0, F.lit("big")).alias("g"), F.hash("id").alias("v"), "id")
    found = numbered(df, ["g"], ["v", "id"], "n").withColumn("_part", F.spark_partition_id())
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found.groupBy("g", "_part").count().filter("g = 'big'").count() > 1
    want = defaultdict(list)
    for r in df.collect():
        want[r["g"]].append((r["v"], r["id"]))
    want = [(g, v, i, n) for g, rows in want.items() for n, (v, i) in enumerate(sorted(rows), 1)]
    assert_same_rows(found.drop("_part").collect(), want)
