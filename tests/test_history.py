"""The history of differences against a comparison run by run."""

import datetime as dt
from collections import defaultdict

import duckdb
import pytest

from tests import brute
from tests.helpers import assert_same_rows, scale_dir
from tidemark.operators.history import difference_history
from tidemark.plans import reconcile

NORMALIZERS = {
    "order_key_date": brute.pad_fraction,
    "trade_key_date": brute.pad_fraction,
    "event_timestamp": brute.pad_fraction,
    "price": brute.canonical_decimal,
    "quantity": brute.canonical_decimal,
    "leg_details": brute.strip_token_zeros,
    "symbol": brute.normalize_text,
}


def history_by_run(left, right, columns, normalizers):
    """``left`` and ``right`` hold (key, landing time, values) rows; every run compares the latest of them."""
    week = dt.timedelta(days=7)
    times = [row[1] for row in left + right]
    first, last = (t.date() - dt.timedelta(days=(t.date().weekday() + 1) % 7) + week for t in (min(times), max(times)))

    def order(row):
        return row[1], [(v is not None, v or "") for v in row[2]]

    def by_key(rows):
        keyed = defaultdict(list)
        for row in rows:
            keyed[row[0]].append(row)
        return {key: sorted(rows, key=order) for key, rows in keyed.items()}

    sides = by_key(left), by_key(right)
    nothing, out = [None] * len(columns), []
    for key in sides[0].keys() | sides[1].keys():
        open_cells, run = {}, first
        while run <= last + week:
            now = dt.datetime.combine(run, dt.time())
            states = [next((r[2] for r in reversed(side.get(key, [])) if r[1] < now), nothing) for side in sides]
            for name, old, new in zip(columns, *states):
                same = normalizers.get(name, lambda v: v)
                if run <= last and same(old) != same(new):
                    opened, runs, _, _ = open_cells.get(name, (run, 0, None, None))
                    open_cells[name] = (opened, runs + 1, old, new)
                elif name in open_cells:
                    opened, runs, old, new = open_cells.pop(name)
                    out.append((key, name, opened, run if run <= last else None, runs, old, new))
            run += week
    return out


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_break_history_of_events(spark, tables):
    sides = []
    for name in ("prod_order_events", "uat_order_events"):
        found = duckdb.sql(f"SELECT * FROM '{scale_dir(tables)}/{name}.parquet'")
        columns = found.columns
        at = [columns.index(c) for c in ("firm_roe_id", "ingest_ts")]
        sides.append([(r[at[0]], r[at[1]], [v for i, v in enumerate(r) if i not in at]) for r in found.fetchall()])
    values = [c for c in columns if c not in ("firm_roe_id", "ingest_ts")]
    want = history_by_run(*sides, values, NORMALIZERS)
    assert any(row[3] for row in want) and any(row[3] is None for row in want)
    assert_same_rows(reconcile.reconciliation_break_history(spark, scale_dir(tables)).collect(), want)


def test_cells_that_open_again_give_further_rows(spark):
    def at(day, hour=0):
        return dt.datetime(2025, 3, day, hour)

    left = [("a", at(3), ["1", "x"]), ("b", at(9), ["1", "x"]), ("b", at(9), ["1", "x"])]
    # Landed exactly at a run (Sunday the 9th), corrected, wrong again; and late.
    right = [("a", at(3), ["2", "x"]), ("a", at(9), ["1", "x"]), ("a", at(17), ["1", None]), ("a", at(25), ["3", None]), ("b", at(30, 1), ["1", "x"])]
    schema = "id string, landed timestamp_ntz, v string, w string"
    frames = [spark.createDataFrame([(k, t, *v) for k, t, v in rows], schema) for rows in (left, right)]
    got = difference_history(*frames, "id", "landed").collect()
    assert_same_rows(got, history_by_run(left, right, ["v", "w"], {}))
    assert len(got) == 5
    swapped = difference_history(*frames[::-1], "id", "landed").collect()
    assert_same_rows([(*r[:5], r[6], r[5]) for r in swapped], got)
    assert difference_history(frames[0], frames[0], "id", "landed").isEmpty()


def test_versions_are_shuffled_once_by_week_and_once_by_key(spark):
    def at(day):
        return dt.datetime(2025, 3, day)

    schema = "id string, landed timestamp_ntz, v string"
    left = spark.createDataFrame([("a", at(3), "1"), ("a", at(3), "1"), (None, at(3), "1"), ("b", None, "1"), ("c", at(10), None)], schema)
    right = spark.createDataFrame([("a", at(3), None), ("a", at(10), "2"), ("a", at(10), "2"), (None, at(3), "2"), ("b", None, "2"), ("c", at(10), None)], schema)
    history = difference_history(left, right, "id", "landed")
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3  # each side's versions, then what changed
    assert_same_rows(history.collect(), [("a", "v", dt.date(2025, 3, 9), None, 2, "1", "2")])


def test_the_key_of_a_history_may_hold_dots(spark):
    rows = [[("x", dt.datetime(2025, 3, 3), value)] for value in ("1", "2")]
    left, right = [spark.createDataFrame(r, "`a.b` string, landed timestamp_ntz, v string") for r in rows]
    assert [tuple(r)[:2] for r in difference_history(left, right, "a.b", "landed").collect()] == [("x", "v")]
