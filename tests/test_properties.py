"""Properties of the normalisers and week functions on generated text."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute
from tidemark.functions import normalize, weeks

PIECES = st.sampled_from(["0", "1", "9", "10", ".", "|", "@", "000000", ".000000", "-", "a", " ", "\xa0", "\N{LATIN SMALL LIGATURE FI}"])
TEXT = st.lists(PIECES, max_size=12).map("".join)
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@SETTINGS
@given(st.lists(TEXT, min_size=50, max_size=200))
def test_native_normalisers_agree_with_python(spark, values):
    for name in ("pad_fraction", "trim_fraction_zeros", "strip_zero_fraction", "strip_six_zeros",
                 "canonical_decimal", "strip_token_zeros", "pad_sort_tokens", "to_ascii", "file_name",
                 "normalize_text"):
        got = _apply(spark, getattr(normalize, name), values)
        assert got == [getattr(brute, name)(v) for v in values], name


@SETTINGS
@given(st.lists(TEXT, min_size=50, max_size=200))
def test_fraction_padding_is_idempotent(spark, values):
    once = _apply(spark, normalize.pad_fraction, values)
    assert _apply(spark, normalize.pad_fraction, once) == once


@SETTINGS
@given(st.lists(st.lists(st.sampled_from(["1", "2", "10", "1.5", "b", ""]), min_size=1, max_size=5), min_size=20, max_size=50))
def test_sorted_tokens_ignore_order(spark, token_lists):
    forward = ["|".join(t) for t in token_lists]
    backward = ["|".join(reversed(t)) for t in token_lists]
    assert _apply(spark, normalize.pad_sort_tokens, forward) == _apply(spark, normalize.pad_sort_tokens, backward)


@SETTINGS
@given(st.lists(st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2060, 1, 1)), min_size=20, max_size=60))
def test_week_start_matches_python(spark, days):
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(weeks.week_start("d")).collect()]
    assert got == [d - dt.timedelta(days=(d.weekday() + 1) % 7) for d in days]
    assert [weeks.last_week_bounds(d)[1] for d in days] == got


KEYS = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"]))
VALUES = st.one_of(st.none(), st.sampled_from(["x", "y", "X", " x "]))
TABLE = st.lists(st.tuples(KEYS, VALUES, VALUES), max_size=12)


def _brute_pairs(left, right):
    pairs = []
    for lk in {r[0] for r in left} | {r[0] for r in right}:
        ls = [r for r in left if r[0] == lk]
        rs = [r for r in right if r[0] == lk]
        if lk is not None and ls and rs:
            pairs += [(lk, a, b) for a in ls for b in rs]
        else:
            pairs += [(lk, a, None) for a in ls] + [(lk, None, b) for b in rs]
    return pairs


@SETTINGS
@given(TABLE, TABLE)
def test_reports_match_brute_force_pairing(spark, left_rows, right_rows):
    from collections import Counter

    from tidemark.operators.diff import diff_cells, diff_rows

    schema = "k string, v1 string, v2 string"
    left = spark.createDataFrame(left_rows, schema)
    right = spark.createDataFrame(right_rows, schema)
    cells, rows = Counter(), Counter()
    for k, a, b in _brute_pairs(left_rows, right_rows):
        av = a[1:] if a else (None, None)
        bv = b[1:] if b else (None, None)
        changed = [i for i in range(2) if av[i] != bv[i]]
        for i in changed:
            cells[(k, f"v{i + 1}", av[i], bv[i])] += 1
        code = "I" if a is None else "D" if b is None else ("C" if changed else "N")
        if code != "N":
            rows[(code, k, av[0], bv[0], av[1], bv[1])] += 1
    assert Counter(tuple(r) for r in diff_cells(left, right, ["k"]).collect()) == cells
    assert Counter(tuple(r) for r in diff_rows(left, right, ["k"]).collect()) == rows
