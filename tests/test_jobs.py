"""Jobs without reference SQL, checked against brute-force Python versions,
plus properties of the diff, merge, weekly and streaming jobs."""

import collections
import datetime as dt
import re

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.helpers import assert_same_rows, duckdb_rows, scale_dir
from tidemark.operators.columns import sort_by_keys
from tidemark.operators.diff import diff_cells, diff_rows
from tidemark.plans import cells, reconcile, streams
from tidemark.io import fresh_dir


def frame(tables, name):
    return duckdb.sql(f"SELECT * FROM '{scale_dir(tables)}/{name}.parquet'").df()


def none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NA else v


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_normalize_where(spark, tables):
    rules = {"legDetails": brute.strip_token_zeros, "price": brute.canonical_decimal, "eventTimestamp": brute.pad_fraction}
    want = []
    for r in frame(tables, "comparison_cells").itertuples():
        fn = rules.get(r.column_name, lambda v: v)
        want.append((r.order_id, r.column_name, fn(none(r.production)), fn(none(r.uat))))
    assert_same_rows(cells.normalized_cells(spark, scale_dir(tables)).collect(), want)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_price_and_leg_canonical_decimals(spark, tables):
    df = frame(tables, "comparison_cells")
    want_price, want_leg = [], []
    for r in df.itertuples():
        p, u = none(r.production), none(r.uat)
        pn, un = brute.canonical_decimal(p), brute.canonical_decimal(u)
        eq = None if pn is None or un is None else pn == un
        if r.column_name == "price":
            want_price.append((r.order_id, p, u, pn, un, eq))
        if r.column_name != "legDetails":
            pn, un = p, u
            eq = None if pn is None or un is None else pn == un
        want_leg.append((r.order_id, r.column_name, p, u, pn, un, eq))
    assert_same_rows(cells.price_equality(spark, scale_dir(tables)).collect(), want_price)
    assert_same_rows(cells.legdetails_canonical_decimal_check(spark, scale_dir(tables)).collect(), want_leg)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_text_normalized_equality(spark, tables):
    want = []
    for r in frame(tables, "comparison_cells").itertuples():
        pn, un = brute.normalize_text(none(r.production)), brute.normalize_text(none(r.uat))
        want.append((r.order_id, r.column_name, pn, un, None if pn is None or un is None else pn == un))
    assert_same_rows(cells.text_normalized_equality(spark, scale_dir(tables)).collect(), want)


EVENT_TYPES = {"MENO", "MEOR", "MEOM", "MEOC", "MEOA", "MEOT", "MEOF"}


def _valid_time(t):
    if t is None or not re.fullmatch(r"[0-9]{8}T[0-9]{6}(\.[0-9]{0,9})?", t):
        return False
    try:
        dt.datetime.strptime(t[:15], "%Y%m%dT%H%M%S")
        return True
    except ValueError:
        return False


def test_order_roots_with_cycles(spark):
    from tidemark.operators.lineage import resolve_roots

    edges = spark.createDataFrame(
        [("a", "b"), ("b", "c"), ("c", None), ("x", "y"), ("y", "x"), ("z", "x"), ("s", "s"), ("q", "outside")],
        "node string, parent string",
    )
    got = {r.node: (r.root, r.depth) for r in resolve_roots(edges).collect()}
    assert got["a"] == ("c", 2) and got["b"] == ("c", 1) and got["c"] == ("c", 0)
    assert got["x"] == (None, None) and got["z"] == (None, None) and got["s"] == (None, None)
    assert got["q"] == ("outside", 1)


def _normalized_cells_brute(tables):
    norms = {
        "order_key_date": brute.pad_fraction, "trade_key_date": brute.pad_fraction, "event_timestamp": brute.pad_fraction,
        "price": brute.canonical_decimal, "quantity": brute.canonical_decimal,
        "leg_details": brute.strip_token_zeros, "symbol": brute.normalize_text,
    }
    prod, uat = frame(tables, "prod_order_events"), frame(tables, "uat_order_events")
    cols = [c for c in prod.columns if c not in ("firm_roe_id", "ingest_ts")]
    by_key = collections.defaultdict(lambda: ([], []))
    for r in prod.to_dict("records"):
        by_key[r["firm_roe_id"]][0].append(r)
    for r in uat.to_dict("records"):
        by_key[r["firm_roe_id"]][1].append(r)
    out = []
    for key, (ls, rs) in by_key.items():
        pairs = [(a, b) for a in ls for b in rs] or [(a, None) for a in ls] or [(None, b) for b in rs]
        for a, b in pairs:
            for c in cols:
                x = none(a[c]) if a else None
                y = none(b[c]) if b else None
                fn = norms.get(c, lambda v: v)
                if fn(x) != fn(y):
                    out.append((key, c, x, y))
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_normalized_cell_diff_and_weekly_report(spark, tables):
    want = _normalized_cells_brute(tables)
    assert_same_rows(reconcile.normalized_order_event_diff(spark, scale_dir(tables)).collect(), want)
    weekly = reconcile.reconciliation_weekly_report(spark, scale_dir(tables)).collect()
    assert_same_rows([r[:4] for r in weekly], want)
    for r in weekly:
        day = dt.datetime.strptime(r.firm_roe_id[:8], "%Y%m%d").date()
        assert r.week_start == day - dt.timedelta(days=(day.weekday() + 1) % 7)


def test_sort_by_keys_orders_as_text(spark):
    rows = reconcile.sorted_event_cell_diff(spark, scale_dir("sf0.01")).collect()
    keys = [r.firm_roe_id for r in rows]
    assert keys == sorted(keys)
    left = spark.createDataFrame([("9", "a"), ("10", "a")], "k string, v string")
    right = spark.createDataFrame([("9", "b"), ("10", "b")], "k string, v string")
    report = sort_by_keys(diff_cells(left, right, ["k"]), ["k"])
    assert [r.k for r in report.collect()] == ["10", "9"]


def test_diff_properties(spark):
    prod = spark.read.parquet(f"{scale_dir('sf0.01')}/prod_order_events.parquet")
    uat = spark.read.parquet(f"{scale_dir('sf0.01')}/uat_order_events.parquet")
    unique = prod.dropDuplicates(["firm_roe_id"])
    assert diff_cells(unique, unique, ["firm_roe_id"], exclude=["ingest_ts"]).isEmpty()
    forward = diff_cells(prod, uat, ["firm_roe_id"], exclude=["ingest_ts"]).collect()
    backward = diff_cells(uat, prod, ["firm_roe_id"], exclude=["ingest_ts"]).collect()
    assert_same_rows(forward, [(k, c, n, o) for k, c, o, n in backward])
    codes = collections.Counter(r.diff for r in diff_rows(prod, uat, ["firm_roe_id"], exclude=["ingest_ts"]).collect())
    swapped = collections.Counter(r.diff for r in diff_rows(uat, prod, ["firm_roe_id"], exclude=["ingest_ts"]).collect())
    assert codes["I"] == swapped["D"] and codes["D"] == swapped["I"] and codes["C"] == swapped["C"]


def test_small_table_pairs(spark):
    left = spark.createDataFrame(
        [(1, "OPEN"), (2, "OPEN"), (3, "OPEN"), (4, None), (5, None), (6, "OPEN"), (8, None), (None, "X")],
        "orderId int, status string",
    )
    right = spark.createDataFrame(
        [(1, "OPEN"), (2, "DONE"), (3, " open "), (4, None), (5, "OPEN"), (7, "OPEN"), (None, "X")],
        "orderId int, status string",
    )
    rows = sorted((r.orderId or 0, r.diff) for r in diff_rows(left, right, ["orderId"]).collect())
    assert rows == [(0, "D"), (0, "I"), (2, "C"), (3, "C"), (5, "C"), (6, "D"), (7, "I"), (8, "D")]
    from tidemark.operators.diff import diff_column_message

    msgs = sorted((r.orderId or 0, r.difference) for r in diff_column_message(left, right, ["orderId"], "status").collect())
    assert msgs == [
        (0, "status: NULL → X"), (0, "status: X → NULL"), (2, "status: OPEN → DONE"),
        (5, "status: NULL → OPEN"), (6, "status: OPEN → NULL"), (7, "status: NULL → OPEN"),
    ]


def test_wide_and_dotted_columns(spark):
    names = [f"c{i}" for i in range(300)] + ["a.b"]
    row_l = tuple([1] + [str(i) for i in range(301)])
    row_r = tuple([1] + [str(i) for i in range(300)] + ["changed"])
    schema = "k int, " + ", ".join(f"`{n}` string" for n in names)
    left = spark.createDataFrame([row_l], schema)
    right = spark.createDataFrame([row_r], schema)
    assert [(r.column_name, r.old_value, r.new_value) for r in diff_cells(left, right, ["k"]).collect()] == [("a.b", "300", "changed")]


def test_missing_columns_fail_clearly(spark):
    left = spark.createDataFrame([(1, "a")], "k int, v string")
    right = spark.createDataFrame([(1,)], "k int")
    with pytest.raises(ValueError, match="right side lacks"):
        diff_cells(left, right, ["k"])


def test_weekly_write_replaces_only_written_weeks(spark):
    from tidemark.operators.weekly import write_weekly

    prod = spark.read.parquet(f"{scale_dir('sf0.01')}/prod_order_events.parquet")
    path = fresh_dir(spark, "test", "weekly")
    write_weekly(prod, "ingest_ts", path)
    first = {r.week_start: r["count"] for r in spark.read.parquet(path).groupBy("week_start").count().collect()}
    one_week = prod.filter(F.col("ingest_ts") < F.lit("2025-01-12").cast("timestamp_ntz")).limit(10)
    write_weekly(one_week, "ingest_ts", path)
    second = {r.week_start: r["count"] for r in spark.read.parquet(path).groupBy("week_start").count().collect()}
    assert second[dt.date(2025, 1, 5)] == 10
    assert {k: v for k, v in second.items() if k != dt.date(2025, 1, 5)} == {
        k: v for k, v in first.items() if k != dt.date(2025, 1, 5)
    }


def test_weekly_partition_create_is_idempotent_and_registers_empty_weeks(spark):
    from tidemark.operators.weekly import ensure_weekly_partitions, table_location

    req = spark.createDataFrame(
        [("Odd Name-1", dt.date(2025, 4, 6)), ("Odd Name-1", dt.date(2025, 4, 7)), ("t", None)],
        "table_name string, as_of date",
    )
    schema = spark.read.parquet(f"{scale_dir('sf0.001')}/prod_order_events.parquet").schema
    root = fresh_dir(spark, "test", "weekly_create")
    first = ensure_weekly_partitions(req, schema, root).collect()
    again = ensure_weekly_partitions(req, schema, root).collect()
    assert first == again == [("Odd Name-1", "Odd Name-1_2025_03_30", "2025-03-30 00:00:00", "2025-04-06 00:00:00")]
    table = spark.read.parquet(table_location(root, "Odd Name-1"))
    assert table.count() == 0
    assert table.inputFiles()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_streams_match_reference_sql(spark, tables):
    from importlib import resources

    for name, job in (
        ("streaming_event_landing", streams.streaming_event_landing),
        ("streaming_weekly_event_counts", streams.streaming_weekly_event_counts),
    ):
        sql = resources.files("tidemark.plans").joinpath(f"{name}.sql").read_text()
        assert_same_rows(job(spark, scale_dir(tables)).collect(), duckdb_rows(sql, scale_dir(tables)))


def test_landing_restart_adds_no_duplicates(spark, tmp_path):
    from tidemark.streaming.landing import land_batch, land_events, landed_table, stream_tag
    from tidemark.streaming.sources import parquet_stream

    src = str(tmp_path / "src")
    prod = spark.read.parquet(f"{scale_dir('odd')}/prod_order_events.parquet")
    first, second = prod.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(src)
    out = fresh_dir(spark, "test", "landing")
    checkpoint = f"{out}/cp"
    land_events(parquet_stream(spark, src), f"{out}/t", checkpoint).awaitTermination()
    # Batch 0 replayed, as after a failure between its write and its commit.
    land_batch(first, 0, f"{out}/t", "ingest_ts", stream_tag(checkpoint))
    second.write.mode("append").parquet(src)
    land_events(parquet_stream(spark, src), f"{out}/t", checkpoint).awaitTermination()
    got = landed_table(spark, f"{out}/t").drop("week_start")
    assert got.count() == prod.distinct().count()
    assert got.exceptAll(prod.distinct()).isEmpty()


def test_triage_holds_out_accuracy(spark):
    from tidemark.operators.triage import score_triage, train_triage

    table = spark.read.parquet(f"{scale_dir('sf0.1')}/comparison_cells.parquet")
    labelled = table.filter(F.col("reviewer_label").isNotNull())
    train, test = labelled.randomSplit([0.8, 0.2], seed=11)
    scored = score_triage(train_triage(train), test)
    accuracy = scored.select(F.avg((F.col("predicted_label") == F.col("reviewer_label")).cast("double"))).first()[0]
    assert accuracy >= 0.85
    out = cells.mismatch_triage_classifier(spark, scale_dir("sf0.01"))
    want = duckdb_rows(
        "SELECT count(*) FROM comparison_cells WHERE production IS NOT NULL AND uat IS NOT NULL AND production <> uat",
        scale_dir("sf0.01"),
    )[0][0]
    assert out.count() == want
    assert out.filter((F.col("p_real") >= 0.5) != (F.col("predicted_label") == "real")).isEmpty()

    from tidemark.io import output_dir
    from tidemark.operators.triage import load_triage

    stored = load_triage(output_dir(spark, scale_dir("sf0.01"), "models", "mismatch_triage"))
    table = spark.read.parquet(f"{scale_dir('sf0.01')}/comparison_cells.parquet")
    rescored = score_triage(stored, table.filter(F.col("production") != F.col("uat")))
    assert_same_rows(
        rescored.select("order_id", "column_name", "production", "uat", "predicted_label").collect(),
        out.select("order_id", "column_name", "production", "uat", "predicted_label").collect(),
    )


def test_hot_key_pairs_are_complete(spark):
    # A third of each side's rows share one key; every pair must be reported.
    left_rows = [("hot", f"l{i % 7}") for i in range(60)] + [(f"k{i}", "same") for i in range(120)] + [(None, "x")]
    right_rows = [("hot", f"r{i % 5}") for i in range(60)] + [(f"k{i}", "same") for i in range(60, 180)]
    left = spark.createDataFrame(left_rows, "k string, v string")
    right = spark.createDataFrame(right_rows, "k string, v string")
    rows = diff_rows(left, right, ["k"]).collect()
    counts = collections.Counter((r.k if r.k is None or r.k == "hot" else "other", r.diff) for r in rows)
    assert counts[("hot", "C")] == 60 * 60
    assert counts[("other", "D")] == 60 and counts[("other", "I")] == 60
    assert counts[(None, "D")] == 1
    assert sum(counts.values()) == 3600 + 121


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_format_drift_by_reporter(spark, tables):
    norms = {
        "order_key_date": brute.pad_fraction, "trade_key_date": brute.pad_fraction, "event_timestamp": brute.pad_fraction,
        "price": brute.canonical_decimal, "quantity": brute.canonical_decimal,
        "leg_details": brute.strip_token_zeros, "symbol": brute.normalize_text,
    }
    prod, uat = frame(tables, "prod_order_events"), frame(tables, "uat_order_events")
    cols = [c for c in prod.columns if c not in ("firm_roe_id", "ingest_ts")]
    right = collections.defaultdict(list)
    for r in uat.to_dict("records"):
        right[r["firm_roe_id"]].append(r)
    tally = collections.defaultdict(lambda: [0, 0, 0, 0])
    for a in prod.to_dict("records"):
        for b in right.get(a["firm_roe_id"], []):
            raw = any(none(a[c]) != none(b[c]) for c in cols)
            norm = any(norms.get(c, lambda v: v)(none(a[c])) != norms.get(c, lambda v: v)(none(b[c])) for c in cols)
            t = tally[none(a["cat_reporter_imid"])]
            t[0] += 1
            t[1] += raw
            t[2] += norm
            t[3] += raw and not norm
    want = [(k, *v) for k, v in tally.items()]
    assert_same_rows(reconcile.format_drift_by_reporter(spark, scale_dir(tables)).collect(), want)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_match_monitor_alerts_only_unmatched_events(spark, tables):
    wait = dt.timedelta(hours=1)
    prod, uat = frame(tables, "prod_order_events"), frame(tables, "uat_order_events")
    sides = {"prod": prod, "uat": uat}
    times = {
        name: collections.defaultdict(list, {k: list(g.ingest_ts) for k, g in df.groupby("firm_roe_id")})
        for name, df in sides.items()
    }
    unmatched = set()
    for name, other, missing in (("prod", "uat", "uat"), ("uat", "prod", "prod")):
        for r in sides[name].itertuples():
            partners = times[other].get(r.firm_roe_id, [])
            if not any(abs(t - r.ingest_ts) <= wait for t in partners):
                unmatched.add((r.firm_roe_id, missing, r.ingest_ts.to_pydatetime()))
    alerts = streams.streaming_uat_match_monitor(spark, scale_dir(tables)).collect()
    got = {(a.firm_roe_id, a.missing_on, a.seen_at) for a in alerts}
    assert got <= unmatched
    final_watermark = min(prod.ingest_ts.max(), uat.ingest_ts.max()).to_pydatetime() - wait
    settled = {u for u in unmatched if u[2] + wait < final_watermark - dt.timedelta(minutes=1)}
    assert settled <= got
    assert len(got) > 0
    assert got == unmatched and len(alerts) == sum(
        (r.firm_roe_id, missing, r.ingest_ts.to_pydatetime()) in unmatched
        for name, missing in (("prod", "uat"), ("uat", "prod"))
        for r in sides[name].itertuples()
    )


def test_match_monitor_alerts_the_last_events_of_a_finished_input(spark):
    # Events made up for the test: (id, hours before the end of the input).
    sides = {"prod": [("old", 60), ("pair", 3), ("apart", 9), ("edge", 25), ("late", 2), ("late", 2), ("end", 0)],
             "uat": [("pair", 2), ("apart", 7), ("new", 1), ("end", 0)]}
    folder = fresh_dir(spark, "test", "match_monitor")
    end = dt.datetime(2025, 5, 1)
    for name, rows in sides.items():
        landed = [(k, "MENO", "FIRM", end - dt.timedelta(hours=h)) for k, h in rows]
        schema = "firm_roe_id string, event_type string, cat_reporter_imid string, ingest_ts timestamp_ntz"
        spark.createDataFrame(landed, schema).write.parquet(f"{folder}/{name}_order_events.parquet")
    alerts = streams.streaming_uat_match_monitor(spark, folder).collect()
    found = sorted((a.firm_roe_id, a.missing_on, (end - a.seen_at) / dt.timedelta(hours=1)) for a in alerts)
    assert found == [("apart", "prod", 7), ("apart", "uat", 9), ("edge", "uat", 25), ("late", "uat", 2), ("late", "uat", 2), ("new", "prod", 1), ("old", "uat", 60)]


def test_null_safe_keys(spark):
    left = spark.createDataFrame([(None, "x", "a"), (1, None, "b"), (2, "k", "c")], "k1 int, k2 string, v string")
    right = spark.createDataFrame([(None, "x", "A"), (1, None, "b"), (3, "k", "d")], "k1 int, k2 string, v string")
    strict = sorted((r.k1 or 0, r.k2 or "", r.diff) for r in diff_rows(left, right, ["k1", "k2"]).collect())
    assert strict == [(0, "x", "D"), (0, "x", "I"), (1, "", "D"), (1, "", "I"), (2, "k", "D"), (3, "k", "I")]
    for unique in (False, True):
        safe = diff_rows(left, right, ["k1", "k2"], null_safe_keys=True, unique_keys=unique).collect()
        assert sorted((r.k1 or 0, r.k2 or "", r.diff) for r in safe) == [(0, "x", "C"), (2, "k", "D"), (3, "k", "I")]


def test_row_fingerprint_tells_rows_apart(spark):
    from tidemark.operators.quality import row_fingerprint

    rows = [("a,b", None), ("a", "b,"), ("a", "b"), (None, "-"), ("-", None), ("", None), (None, ""), (None, None), ("a", "b")]
    df = spark.createDataFrame(rows, "x string, y string")
    prints = [r[0] for r in df.select(row_fingerprint(["x", "y"])).collect()]
    assert len(set(prints)) == len(set(rows))
    assert prints[2] == prints[-1]


def test_key_only_tables_and_mismatched_key_types(spark):
    left = spark.createDataFrame([(1,), (2,)], "k int")
    right = spark.createDataFrame([(2,), (3,)], "k int")
    assert sorted(tuple(r) for r in diff_rows(left, right, ["k"]).collect()) == [("D", 1), ("I", 3)]
    left = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    right = spark.createDataFrame([("1", "a"), ("x", "b")], "k string, v string")
    assert sorted(tuple(r) for r in diff_rows(left, right, ["k"]).collect()) == [("D", "2", "b", None), ("I", "x", None, "b")]


def test_weekly_counts_restart_neither_double_counts_nor_loses(spark, tmp_path):
    from tidemark.streaming.counts import counts_table, keep_weekly_counts
    from tidemark.streaming.sources import parquet_stream

    src = str(tmp_path / "src")
    prod = spark.read.parquet(f"{scale_dir('odd')}/prod_order_events.parquet")
    first, second = prod.randomSplit([0.6, 0.4], seed=4)
    first.write.parquet(src)
    out = fresh_dir(spark, "test", "weekly_counts")
    keep_weekly_counts(parquet_stream(spark, src, max_files_per_trigger=1), f"{out}/t", f"{out}/cp").awaitTermination()
    second.write.mode("append").parquet(src)
    keep_weekly_counts(parquet_stream(spark, src, max_files_per_trigger=1), f"{out}/t", f"{out}/cp").awaitTermination()
    got = {r.week_start: r.events for r in counts_table(spark, f"{out}/t").collect()}
    from tidemark.functions.weeks import week_start

    want = {r.w: r["count"] for r in prod.groupBy(week_start("ingest_ts").alias("w")).count().collect()}
    assert got == want


def test_state_store_landing_restart_adds_no_duplicates(spark, tmp_path):
    from tidemark.streaming.landing import land_events_with_state, landed_table
    from tidemark.streaming.sources import parquet_stream

    src = str(tmp_path / "src")
    prod = spark.read.parquet(f"{scale_dir('odd')}/prod_order_events.parquet")
    first, second = prod.randomSplit([0.5, 0.5], seed=8)
    first.union(first.limit(50)).write.parquet(src)
    out = fresh_dir(spark, "test", "landing_state")
    land_events_with_state(parquet_stream(spark, src, max_files_per_trigger=1), f"{out}/t", f"{out}/cp").awaitTermination()
    second.union(first.limit(20)).write.mode("append").parquet(src)
    land_events_with_state(parquet_stream(spark, src, max_files_per_trigger=1), f"{out}/t", f"{out}/cp").awaitTermination()
    got = landed_table(spark, f"{out}/t").drop("week_start")
    assert got.count() == prod.distinct().count()
    assert got.exceptAll(prod.distinct()).isEmpty()


def test_map_columns_compare_by_content(spark):
    left = spark.createDataFrame([(1, {"a": 1, "b": 2}), (2, {"a": 1})], "k int, m map<string,int>")
    right = spark.createDataFrame([(1, {"b": 2, "a": 1}), (2, {"a": 5})], "k int, m map<string,int>")
    for as_text in (True, False):
        assert [r.k for r in diff_rows(left, right, ["k"], as_text=as_text).collect()] == [2]
    cells = diff_cells(left, right, ["k"]).collect()
    assert [(r.k, r.old_value, r.new_value) for r in cells] == [(2, "{a -> 1}", "{a -> 5}")]


def test_duplicates_tell_null_positions_apart(spark):
    from tidemark.operators.quality import duplicate_keys

    rows = [("k", None, "a"), ("k", "a", None), ("k", "a", None), ("k", "ab", "c"), ("k", "a", "bc")]
    df = spark.createDataFrame(rows, "key string, x string, y string")
    assert [tuple(r) for r in duplicate_keys(df, ["key"]).collect()] == [("k", 5, 4)]
