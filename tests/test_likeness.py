"""Pairing by likeness against going through all pairs in order."""

import random

import duckdb
import pytest

from tests.helpers import assert_same_rows, scale_dir
from tests.test_history import NORMALIZERS
from tidemark.operators.likeness import pair_by_likeness
from tidemark.plans import reconcile


def likely_pairs(left, right, columns, normalizers, threshold=0.75):
    """``left`` and ``right`` hold (key, landing time, values) rows."""
    sides = []
    for own, other in ((left, right), (right, left)):
        latest, known = {}, {r[0] for r in other}
        for key, at, values in own:
            if key is not None and key not in known:
                rank = (at is not None, at), [(v is not None, v or "") for v in values]
                latest[key] = max(latest.get(key, (rank, values)), (rank, values), key=lambda r: r[0])
        sides.append({k: [normalizers.get(c, lambda v: v)(v) for c, v in zip(columns, r[1])] for k, r in latest.items()})
    scored = []
    for a, xs in sides[0].items():
        for b, ys in sides[1].items():
            filled = sum(x is not None or y is not None for x, y in zip(xs, ys))
            equal = sum(x is not None and x == y for x, y in zip(xs, ys))
            if filled and equal / filled >= threshold:
                scored.append((-equal / filled, a, b, ",".join(c for c, x, y in zip(columns, xs, ys) if x != y)))
    seen, out = (set(), set()), []
    for score, a, b, changed in sorted(scored):
        if a not in seen[0] and b not in seen[1]:
            seen[0].add(a)
            seen[1].add(b)
            out.append((a, b, -score, changed))
    return out


@pytest.mark.parametrize("width, values, threshold", [(4, 2, 0.75), (9, 2, 0.75), (6, 3, 0.5), (3, 1, 1.0)])
def test_equals_taking_pairs_in_order(spark, width, values, threshold):
    # Made-up rows with many ties, copies under several keys and NULLs.
    draw = random.Random(width)
    columns = [f"c{i}" for i in range(width)]

    def rows(prefix):
        made = [(f"{prefix}{draw.randrange(60):02}", draw.randrange(3), [draw.choice([None, *map(str, range(values))]) for _ in columns]) for _ in range(60)]
        return [*made, *made[:9], *[(f"{prefix}x{i}", 1, ["0"] * width) for i in range(12)], ("both", 1, ["0"] * width), (None, 1, ["0"] * width)]

    left, right = rows("a"), rows("b")
    schema = "id string, at int, " + ", ".join(f"{c} string" for c in columns)
    tables = [spark.createDataFrame([(k, at, *vs) for k, at, vs in side], schema) for side in (left, right)]
    got = pair_by_likeness(*tables, "id", "at", threshold=threshold).collect()
    assert_same_rows(got, likely_pairs(left, right, columns, {}, threshold))


def test_empty_sides_and_wrong_thresholds(spark):
    rows = spark.createDataFrame([("a", 1, "x")], "id string, at int, v string")
    assert pair_by_likeness(rows, rows.limit(0), "id", "at").collect() == []
    with pytest.raises(ValueError):
        pair_by_likeness(rows, rows, "id", "at", threshold=0)


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_rekeyed_event_pairing(spark, tables):
    folder = scale_dir(tables)
    events = [duckdb.sql(f"SELECT * FROM '{folder}/{name}.parquet'") for name in (reconcile.PROD, reconcile.UAT)]
    columns = [c for c in events[0].columns if c not in ("firm_roe_id", "ingest_ts")]
    sides = [[(r[0], r[1], r[2:]) for r in side.select(", ".join(["firm_roe_id", "ingest_ts", *columns])).fetchall()] for side in events]
    want = likely_pairs(*sides, columns, NORMALIZERS)
    assert want
    assert_same_rows(reconcile.rekeyed_event_pairing(spark, folder).collect(), want)
