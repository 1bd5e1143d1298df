"""Key candidates and rates per firm, against brute force; streams over tables without rows."""

import collections
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, moved_bytes, scale_dir
from tidemark.io import table_path
from tidemark.operators import keys
from tidemark.operators.keys import key_candidates
from tidemark.plans import reconcile, streams


ROWS = 40_000


def measure_keys_of_a_long_table(spark):
    values = [F.sha2(F.concat_ws("-", F.lit(c), "id"), 256).alias(c) for c in "abcdef"]
    rows = spark.range(ROWS).select(F.lit("x").alias("kind"), *values)
    found = key_candidates(rows, rows, "kind").collect()
    assert len(found) == 21 and {tuple(r[2:]) for r in found} == {(ROWS,) * 5}


def test_values_are_not_shuffled_for_each_candidate_key(tmp_path):
    assert moved_bytes(measure_keys_of_a_long_table, tmp_path) < 2 * ROWS * 800


def test_frequent_values_count_like_others(spark, monkeypatch):
    n = F.col("id")
    columns = [(n % 2).alias("kind"), (n % 3).alias("a"), F.when(n % 7 > 0, n % 50).alias("b"), n.alias("c"), F.when(n % 4 > 0, n % 5).alias("d")]
    sides = spark.range(600).select(*columns), spark.range(300, 700).select(*columns)
    want = key_candidates(*sides, "kind").collect()
    monkeypatch.setattr(keys, "FREQUENT_SHARE", 1)
    for most in (0, 5, 150):
        monkeypatch.setattr(keys, "ROWS_PER_VALUE", most)
        assert_same_rows(key_candidates(*sides, "kind").collect(), want)


def test_key_candidates_count_like_brute_force(spark):
    schema = "kind string, a string, b string, c int, landed int"
    left = [("x", "1", "p", 1, 0), ("x", "1", "p", 1, 9), ("x", "1", "q", None, 0), ("y", "2", None, 3, 0), (None, "1", "p", 1, 0)]
    right = [("x", "1", "p", 2, 0), ("x", None, "q", None, 0), ("z", "3", "r", 1, 0)]
    columns, want = {"a": 1, "b": 2, "c": 3}, []
    candidates = [(c,) for c in columns] + list(combinations(columns, 2))
    for kind in "xyz":
        sides = [{r[:4] for r in rows if r[0] == kind} for rows in (left, right)]
        for names in candidates:
            keys = [{tuple(r[columns[n]] for n in names) for r in rows} for rows in sides]
            keys = [{k for k in side if None not in k} for side in keys]
            want.append((kind, ",".join(names), *map(len, sides), *map(len, keys), len(keys[0] & keys[1])))
    found = key_candidates(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), "kind", ["landed"])
    assert_same_rows(found.collect(), want)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_weekly_mismatch_rate_counts_the_pairs_of_the_cell_report(spark, tables):
    rows = reconcile.normalized_mismatch_rate_by_reporter_week(spark, scale_dir(tables)).collect()
    per_firm = collections.Counter()
    for r in rows:
        assert r["difference_rate"] == r["differing_pairs"] / r["pairs"]
        per_firm[r["cat_reporter_imid"], "pairs"] += r["pairs"]
        per_firm[r["cat_reporter_imid"], "differing"] += r["differing_pairs"]
    drift = reconcile.format_drift_by_reporter(spark, scale_dir(tables)).collect()
    want = {(r["cat_reporter_imid"], "pairs"): r["pairs"] for r in drift}
    want |= {(r["cat_reporter_imid"], "differing"): r["real_difference_pairs"] for r in drift}
    assert per_firm == want


def test_streams_without_rows_give_no_rows(spark, tmp_path):
    for name in (streams.PROD, streams.UAT):
        rows = spark.read.parquet(table_path(scale_dir("sf0.001"), name)).limit(0)
        rows.write.parquet(table_path(str(tmp_path), name))
    landed = streams.streaming_event_landing(spark, str(tmp_path))
    assert landed.columns[-1] == "week_start" and landed.isEmpty()
    assert streams.streaming_weekly_event_counts(spark, str(tmp_path)).isEmpty()
