"""Pairing rows whose key changed together with some of their values.

A diff by key shows such a row as one deleted and one inserted row.  Here the
rows that only one side has are paired by how many of their values agree.

* Rows with equal values form a profile, so copies under many keys are
  compared once.
* Profiles are compared only if they share a signature: a few values out of
  the columns that tell rows apart best.  Two profiles that are alike enough
  differ in so few values that they always share one.
* Pairs are taken from the most alike down.  Each round takes every pair whose
  rows prefer each other to all others left, which gives the same pairs as
  going through all of them in order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.io import checkpoint_root
from tidemark.operators.diff import Normalizer
from tidemark.operators.numbering import numbered
from tidemark.operators.pairing import qcol, require_columns, value_columns
from tidemark.operators.upsert import latest_per_key

# Values in a signature at most, and signatures of a row at most.
SIGNATURE_VALUES = 3
MAX_SIGNATURES = 400


def _least_equal(width: int, threshold: float) -> list[int]:
    """How many of 0, 1, .. ``width`` values have to agree to reach the threshold."""
    return [0] + [next(n for n in range(1, u + 1) if n / u >= threshold) for u in range(1, width + 1)]


def _signatures(values: Column, by_rarity: Sequence[int], threshold: float) -> Column:
    """Hashes of value combinations, of which any two rows that reach the threshold share one.

    Of a row's n values at least ``least[n]`` recur in its partner.  So the
    first n - least[n] + k of them, in one order of columns for all rows, hold
    k that recur.  Rows with fewer than k values need an equal partner.
    """
    width = len(by_rarity)
    least = _least_equal(width, threshold)

    def usable(k: int) -> bool:
        longest = max(n - least[n] + k for n in range(width + 1))
        return all(least[n] in (n, *range(k, n)) for n in range(width + 1)) and comb(longest, k) <= MAX_SIGNATURES

    k = next((k for k in range(SIGNATURE_VALUES, 1, -1) if usable(k)), 1)
    present = F.array_compact(F.array(*[F.when(values[i].isNotNull(), F.xxhash64(F.lit(i), values[i])) for i in by_rarity]))
    count = F.size(present)
    prefix = F.get(F.array(*[F.lit(n - least[n] + k) for n in range(width + 1)]), count)
    longest = max(n - least[n] + k for n in range(width + 1))
    chosen = [F.when(F.lit(places[-1]) < prefix, F.xxhash64(*[F.get(present, F.lit(p)) for p in places])) for places in combinations(range(longest), k)]
    return F.when(count >= k, F.array_compact(F.array(*chosen))).when(count > 0, F.array(F.xxhash64(present)))


def _alike_profiles(left: DataFrame, right: DataFrame, columns: Sequence[str], threshold: float) -> DataFrame:
    """left_kind, right_kind, similarity and changed_columns of profiles that reach the threshold."""
    places = range(len(columns))
    distinct = left.unionByName(right).agg(*[F.approx_count_distinct(F.col("values")[i]) for i in places]).first()
    by_rarity = sorted(places, key=lambda i: (-distinct[i], i))

    def signed(rows: DataFrame, name: str) -> DataFrame:
        profiles = rows.groupBy("kind").agg(F.first("values").alias("values"))
        found = F.explode(F.array_distinct(_signatures(F.col("values"), by_rarity, threshold)))
        return profiles.select(F.col("kind").alias(f"{name}_kind"), F.col("values").alias(f"{name}_values"), found.alias("signature"))

    pairs = signed(left, "left").join(signed(right, "right"), "signature")
    values = [(F.col("left_values")[i], F.col("right_values")[i]) for i in places]
    equal = reduce(Column.__add__, [F.when(a == b, 1).otherwise(0) for a, b in values])
    filled = reduce(Column.__add__, [F.when(a.isNotNull() | b.isNotNull(), 1).otherwise(0) for a, b in values])
    changed = F.concat_ws(",", *[F.when(~a.eqNullSafe(b), F.lit(c)) for c, (a, b) in zip(columns, values)])
    alike = pairs.withColumn("similarity", equal / filled).filter(F.col("similarity") >= threshold)
    return alike.select("left_kind", "right_kind", "similarity", changed.alias("changed_columns")).distinct()


def _next_pairs(links: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of the rows left that prefer each other to every other row left.

    Two profiles that prefer each other pair their rows in order of keys, up
    to the first key of another profile that is as much alike.
    """

    def heads(rows: DataFrame, name: str) -> DataFrame:
        first = F.min(F.struct("key", "place"))
        return rows.groupBy(F.col("kind").alias(f"{name}_kind")).agg(first["key"].alias(f"{name}_key"), first["place"].alias(f"{name}_place"))

    live = links.join(heads(left, "left"), "left_kind").join(heads(right, "right"), "right_kind").checkpoint()
    chosen = live
    for own, other in (("left", "right"), ("right", "left")):
        best = F.min(F.struct(-F.col("similarity"), f"{other}_key", f"{other}_kind"))[f"{other}_kind"]
        chosen = chosen.join(live.groupBy(f"{own}_kind").agg(best.alias(f"{other}_kind")), ["left_kind", "right_kind"])
    chosen = chosen.checkpoint()
    for own, other in (("left", "right"), ("right", "left")):
        taken = chosen.select(f"{own}_kind", F.col(f"{other}_kind").alias("taken"), "similarity")
        rivals = live.join(taken, [f"{own}_kind", "similarity"]).filter(F.col(f"{other}_kind") != F.col("taken"))
        chosen = chosen.join(rivals.groupBy(f"{own}_kind").agg(F.min(f"{other}_key").alias(f"{other}_end")), f"{own}_kind", "left")

    def members(rows: DataFrame, name: str) -> DataFrame:
        some = rows.withColumnRenamed("kind", f"{name}_kind").join(chosen.drop("left_key", "right_key"), f"{name}_kind")
        some = some.filter(F.col(f"{name}_end").isNull() | (F.col("key") < F.col(f"{name}_end")))
        return some.withColumn("nth", F.col("place") - F.col(f"{name}_place")).withColumnRenamed("key", f"{name}_key")

    by = ["left_kind", "right_kind", "nth"]
    lefts = members(left, "left").select(*by, "left_key", "similarity", "changed_columns")
    pairs = lefts.join(members(right, "right").select(*by, "right_key"), by)
    return pairs.select("left_key", "right_key", "similarity", "changed_columns").checkpoint()


def pair_by_likeness(
    left: DataFrame, right: DataFrame, key: str, landed: str, normalizers: Mapping[str, Normalizer] | None = None, threshold: float = 0.75
) -> DataFrame:
    """left_key, right_key, similarity and changed_columns of rows likely to be one under two keys.

    Only keys that the other side lacks take part, each with its latest row by
    ``landed``.  The similarity is the share of equal values among those that
    either row has, after normalising.  Pairs are taken from the greatest
    similarity down, ties by left, then right key, and no key occurs twice.
    Rows without a key or without any value are not paired.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold has to be above 0 and at most 1, not {threshold}")
    checkpoint_root(left.sparkSession)
    columns = value_columns(left, [key], [landed])
    require_columns(right, [key, landed, *columns], "right")

    def unmatched(own: DataFrame, other: DataFrame) -> DataFrame:
        alone = own.filter(qcol(key).isNotNull()).join(other.select(qcol(key)).distinct(), key, "left_anti")
        latest = latest_per_key(alone.select(*map(qcol, (key, *columns, landed))), key, [landed])
        rules = normalizers or {}
        values = F.array(*[(rules[c](qcol(c)) if c in rules else qcol(c)).cast("string") for c in columns])
        rows = latest.select(qcol(key).alias("key"), values.alias("values"))
        # JSON keeps NULL and texts apart, so equal digests mean equal values.
        return rows.withColumn("kind", F.unhex(F.sha2(F.to_json("values"), 256))).checkpoint()

    sides = unmatched(left, right), unmatched(right, left)
    links = _alike_profiles(*sides, columns, threshold).checkpoint()
    lefts, rights = (
        numbered(rows.join(links.select(F.col(f"{name}_kind").alias("kind")).distinct(), "kind", "left_semi").select("kind", "key"), ["kind"], ["key"], "place").checkpoint()
        for rows, name in zip(sides, ("left", "right"))
    )
    taken = [_next_pairs(links, lefts, rights)]
    while not taken[-1].isEmpty():
        paired = reduce(DataFrame.unionByName, taken)
        left_over = [rows.join(paired.select(F.col(f"{name}_key").alias("key")), "key", "left_anti") for rows, name in ((lefts, "left"), (rights, "right"))]
        taken.append(_next_pairs(links, *left_over))
    return reduce(DataFrame.unionByName, taken)
