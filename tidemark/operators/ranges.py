"""Row reports that leave out what both tables hold alike.

Two versions of a table are mostly equal.  Both are divided by key into the
same ranges, and a digest of each range tells whether it holds the same rows
on both sides, in whatever order.  Ranges that differ are divided further
until few equal rows are left in them.  Only their rows are joined.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.io import checkpoint_root
from tidemark.operators.diff import diff_rows
from tidemark.operators.pairing import qcol, require_columns, value_columns

RANGE, PART = "_range", "_part"
# Differing ranges are divided until they hold about this many rows of both sides.
ROWS_PER_RANGE = 16
KEY_BITS = 62


def _hashed(columns: Sequence[str], seed: int = 0) -> Column:
    """A 64-bit hash of the columns as text that tells NULL from other values and from its place."""
    values = [part for c in columns for part in (qcol(c).isNull(), qcol(c).cast("string"))]
    return F.xxhash64(F.lit(seed), *values)


def _divided(df: DataFrame, keys: Sequence[str], range_of: Column | None, bits: int) -> DataFrame:
    """Add the range of each row, a function of its key: ``range_of``, then ``bits`` bits of the key's hash."""
    coarse = F.lit("") if range_of is None else F.coalesce(range_of.cast("string"), F.lit(""))
    return df.withColumns({RANGE: coarse, PART: _hashed(keys).bitwiseAND(F.lit((1 << bits) - 1).cast("long"))})


def differing_ranges(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Ranges whose rows are not the same on both sides, with their number of ``rows``.

    Left rows count for and right rows against a range: two sums of row hashes
    and the number of rows are all zero if the sides are equal.  Repeated rows
    count as often as they occur.  Sums are combined before the shuffle, so a
    range costs one row.
    """

    def signed(df: DataFrame, sign: int) -> DataFrame:
        hashes = [(_hashed(columns, seed).cast("decimal(20, 0)") * sign).alias(f"h{seed}") for seed in (1, 2)]
        return df.select(RANGE, PART, F.lit(sign).alias("n"), *hashes)

    sums = signed(left, 1).unionByName(signed(right, -1)).groupBy(RANGE, PART)
    sums = sums.agg(F.count(F.lit(1)).alias("rows"), *[F.sum(c).alias(c) for c in ("n", "h1", "h2")])
    return sums.filter("n != 0 OR h1 != 0 OR h2 != 0").select(RANGE, PART, "rows")


def _unsettled_keys(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Rows of keys that a report names even where both sides are equal: NULL keys, and keys with different rows."""
    row = _hashed(columns, 1)
    unknown = reduce(lambda a, b: a | b, [qcol(k).isNull() for k in keys])
    found = df.groupBy(*[qcol(k) for k in keys]).agg(F.min(row).alias("_least"), F.max(row).alias("_most"))
    return found.filter(unknown | (F.col("_least") != F.col("_most"))).drop("_least", "_most")


def rows_to_compare(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    range_of: Column | None = None,
    unique_keys: bool = False,
    rows_per_range: int = ROWS_PER_RANGE,
) -> tuple[DataFrame, DataFrame]:
    """Both tables without the ranges that are equal on both sides.

    ``range_of`` may name a first division, such as the day in an id; it has
    to depend on the keys alone.  Each further division reads only what still
    differs.  With ``unique_keys`` the caller knows that no key has different
    rows on one side, which saves a search for them.
    """
    checkpoint_root(left.sparkSession)
    bits, bits_before, rows_before, ranges = 0, 0, None, None
    while True:
        sides = [_divided(df, keys, range_of, bits) for df in (left, right)]
        if ranges is not None:
            wider = ranges.withColumnRenamed(PART, "_wider").drop("rows")
            mask = F.lit((1 << bits_before) - 1).cast("long")
            sides = [s.withColumn("_wider", F.col(PART).bitwiseAND(mask)).join(wider, [RANGE, "_wider"], "left_semi") for s in sides]
        ranges = differing_ranges(*sides, [*keys, *columns]).checkpoint()
        count, rows = ranges.agg(F.count(F.lit(1)), F.sum("rows")).first()
        if not count or rows <= count * rows_per_range or rows == rows_before or bits == KEY_BITS:
            break
        bits_before, rows_before = bits, rows
        bits = min(KEY_BITS, bits + ceil(log2(rows / count / rows_per_range)))
    kept = ranges.drop("rows")
    if not unique_keys:
        # Where both sides are equal, one tells of the other.
        unsettled = _unsettled_keys(left, keys, columns)
        kept = kept.unionByName(_divided(unsettled, keys, range_of, bits).select(RANGE, PART)).distinct()
    return tuple(_divided(df, keys, range_of, bits).join(kept, [RANGE, PART], "left_semi").drop(RANGE, PART) for df in (left, right))


def diff_rows_in_ranges(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
    range_of: Column | None = None,
    unique_keys: bool = False,
    **options,
) -> DataFrame:
    """The report of ``diff_rows``, made from the ranges of keys that differ.

    It pays for wide tables of which little changed: equal rows are hashed but
    neither shuffled nor joined.  ``options`` go to ``diff_rows``.
    """
    columns = list(columns) if columns is not None else value_columns(left, keys, exclude)
    require_columns(left, [*keys, *columns], "left")
    require_columns(right, [*keys, *columns], "right")
    sides = [df.select(*[qcol(c) for c in (*keys, *columns)]) for df in (left, right)]
    return diff_rows(*rows_to_compare(*sides, keys, columns, range_of, unique_keys), keys, columns, **options)
