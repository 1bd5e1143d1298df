"""Finding every smallest set of columns that tells the rows of a record type apart.

Testing all sets of columns would take a pass for each.  Instead the sets that
may still be keys are tested, a few at a time, and one that fails is answered
with pairs of rows that it can't tell apart.  All columns in which such a pair
agrees rule out every set within them, so few rounds are needed.

Most sets fail on a small part of the rows already.  What is left after that is
tested on all rows, so the whole tables are shuffled, as hashes, only about
once for each key that is found.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.io import checkpoint_root
from tidemark.operators.pairing import qcol, require_columns, value_columns

# Sets of columns tested for a type in one round; each costs a row per row of the type.
TESTED_AT_ONCE = 16
MOST_COLUMNS = 62
# One value in so many, of each column, brings all its rows into the part that is searched first.
FIRST_PART = 512
# Pairs of rows looked at for each set that fails.
PAIRS_PER_SET = 256
# Stands for NULL among the hashes of values.
NULL_HASH = 0


def _still_possible(sets: set[int], agree: int, width: int) -> set[int]:
    """The smallest sets that tell apart what ``sets`` did and a pair of rows that agrees in ``agree``.

    Sets of columns are bit masks, ``width`` bits wide.
    """
    failed = {s for s in sets if s & ~agree == 0}
    kept = sets - failed
    bits = [1 << i for i in range(width) if not agree >> i & 1]
    for grown in sorted({s | bit for s in failed for bit in bits}, key=int.bit_count):
        if not any(k & ~grown == 0 for k in kept):
            kept.add(grown)
    return kept


def _largest(agreements: Iterable[int]) -> list[int]:
    """The masks that lie in no other one."""
    found: list[int] = []
    for mask in sorted(set(agreements), key=int.bit_count, reverse=True):
        if not any(mask & ~f == 0 for f in found):
            found.append(mask)
    return found


def _holds(i: int) -> Column:
    return F.col("columns").bitwiseAND(F.lit(1 << i).cast("long")) != 0


def _of_type(rows: DataFrame, sets: list[tuple[str, int]], width: int) -> DataFrame:
    """Each row once for each set of columns of its type, with two hashes of its values there; ``set`` numbers the sets."""
    table = rows.sparkSession.createDataFrame([(*s, n) for n, s in enumerate(sets)], "type string, columns long, set int")
    parts = [F.xxhash64(*[F.when(_holds(i), F.col(row)[i]) for i in range(width)]).alias(part) for row, part in (("row", "part"), ("again", "part_again"))]
    return rows.join(F.broadcast(table), "type").select("*", *parts)


def _agreements(rows: DataFrame, sets: list[tuple[str, int]], width: int) -> dict[str, set[int]]:
    """For the sets that don't tell all rows apart, in which columns some pairs of such rows agree."""
    groups = _of_type(rows, sets, width).groupBy("set", "side", "part", "part_again")
    # Exact copies have one hash; of other rows with equal values in a set, the least and the greatest hash differ.
    failed = groups.agg(F.min("whole").alias("least"), F.max("whole").alias("most")).filter("least != most")
    some = failed.groupBy("set", F.pmod("part", F.lit(PAIRS_PER_SET))).agg(F.min(F.struct("side", "least", "most")).alias("pair"))
    pairs = [(n, sets[r["set"]][0], r["side"], whole) for n, r in enumerate(some.select("set", "pair.*").collect()) for whole in (r["least"], r["most"])]
    found: dict[str, set[int]] = {}
    if pairs:
        ends = rows.sparkSession.createDataFrame(pairs, "pair int, type string, side int, whole long")
        same = [F.when(F.min(F.col("row")[i]) == F.max(F.col("row")[i]), 1 << i).otherwise(0).cast("long") for i in range(width)]
        both = rows.join(F.broadcast(ends), ["type", "side", "whole"]).groupBy("pair", "type").agg(sum(same, F.lit(0).cast("long")).alias("agree"))
        for r in both.select("type", "agree").distinct().collect():
            found.setdefault(r["type"], set()).add(r["agree"])
    return found


def _search(rows: DataFrame, possible: dict[str, set[int]], width: int) -> dict[str, set[int]]:
    """The smallest sets of each type that tell ``rows`` apart, when all of them contain one of ``possible``."""
    possible, tested = dict(possible), {t: set() for t in possible}
    while open_sets := [(t, s) for t, sets in possible.items() for s in sorted(sets - tested[t], key=int.bit_count)[:TESTED_AT_ONCE]]:
        found = _agreements(rows, open_sets, width)
        for t, s in open_sets:
            tested[t].add(s)
        for t, agreements in found.items():
            for mask in _largest(agreements):
                possible[t] = _still_possible(possible[t], mask, width)
    return possible


def minimal_keys(left: DataFrame, right: DataFrame, type_col: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Per record type, every smallest set of columns that identifies its distinct rows on both sides.

    All columns but ``type_col`` and ``exclude`` are considered, 62 at most.
    Values compare as text, NULL equal to NULL, and exact copies count once.
    Returns ``type_col``, ``key_columns`` (names in table order, joined by a
    comma; empty for a type with one row at most on each side) and
    ``common_keys``: how many values of the set, without NULL, both sides have.
    Rows without a type are left out.  The driver holds sets of columns only.
    """
    columns = value_columns(left, [type_col], exclude)
    require_columns(right, [type_col, *columns], "right")
    if not 0 < len(columns) <= MOST_COLUMNS:
        raise ValueError(f"between 1 and {MOST_COLUMNS} columns can be searched, not {len(columns)}")
    spark = left.sparkSession
    checkpoint_root(spark)
    width = len(columns)

    def rows_of(df: DataFrame, side: int) -> DataFrame:
        texts = [qcol(c).cast("string") for c in columns]
        # Two hashes of each value, so that no two values of a large table share both.
        hashes = [F.array(*[F.when(t.isNotNull(), F.xxhash64(*seed, t)).otherwise(NULL_HASH) for t in texts]) for seed in ((), (F.lit(1),))]
        rows = df.filter(qcol(type_col).isNotNull()).select(qcol(type_col).cast("string").alias("type"), hashes[0].alias("row"), hashes[1].alias("again"))
        return rows.withColumns({"side": F.lit(side), "whole": F.xxhash64("row")})

    rows = rows_of(left, 0).unionByName(rows_of(right, 1))
    possible = {r["type"]: {0} for r in rows.select("type").distinct().collect()}
    chosen = F.exists("row", lambda value: (value != NULL_HASH) & (F.pmod(value, F.lit(FIRST_PART)) == 0))
    possible = _search(rows.filter(chosen).checkpoint(), possible, width)
    possible = _search(rows, possible, width)

    keys = [(t, s) for t, sets in possible.items() for s in sets]
    names = [(n, t, ",".join(c for i, c in enumerate(columns) if s >> i & 1)) for n, (t, s) in enumerate(keys)]
    named = spark.createDataFrame(names, "set int, type string, key_columns string")
    whole = F.col("columns") != 0
    for i in range(width):
        whole &= ~_holds(i) | (F.col("row")[i] != NULL_HASH)
    values = _of_type(rows, keys, width).filter(whole)
    both = values.groupBy("set", "part", "part_again").agg(F.min("side").alias("a"), F.max("side").alias("b")).filter("a != b")
    common = both.groupBy("set").agg(F.count(F.lit(1)).alias("common_keys"))
    result = named.join(common, "set", "left")
    return result.select(F.col("type").alias(type_col), "key_columns", F.coalesce("common_keys", F.lit(0).cast("long")).alias("common_keys"))
