"""Pair the rows of two versions of a keyed table.

``pair_rows`` is the one join under every reconciliation report.  Its result
has the key columns, a struct ``_l`` holding the left row's values and a
struct ``_r`` holding the right row's; a side is NULL when the row has no
partner.  Every left row meets every right row with an equal key, so repeated
keys multiply, and a NULL key part never matches.

The full outer join is written as three parts so that it survives skew:

* matched pairs come from an inner equi-join, where adaptive query execution
  may split a key holding a large share of the rows on either side (it can
  split neither side of a full outer join, nor the optional side of an outer
  join);
* unmatched rows come from anti-joins against the other side's distinct
  keys, which partial aggregation shrinks to one row per key before the
  shuffle, while the preserved side stays splittable;
* rows with a NULL key part can never match, so they skip the shuffle.

The inner and anti joins hash-partition each side the same way, so Spark can
reuse that exchange.  When keys are known to be unique per side no key can
be hot, and one full outer join does the same work with fewer stages.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEFT = "_l"
RIGHT = "_r"


def qcol(name: str) -> Column:
    """A top-level column by its exact name, even when it holds dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def require_columns(df: DataFrame, columns: Sequence[str], side: str) -> None:
    """Raise a clear error when ``df`` lacks any of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{side} side lacks column(s) {missing}; it has {df.columns}")


def value_columns(left: DataFrame, keys: Sequence[str], exclude: Sequence[str] = ()) -> list[str]:
    """Every left column that is not a key and not excluded, in left order."""
    skip = set(keys) | set(exclude)
    return [c for c in left.columns if c not in skip]


def _pack(df: DataFrame, keys: Sequence[str], fields: dict[str, Column], name: str) -> DataFrame:
    packed = F.struct(*[expr.alias(field) for field, expr in fields.items()])
    return df.select(*[qcol(k) for k in keys], packed.alias(name))


def pair_rows(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_fields: dict[str, Column],
    right_fields: dict[str, Column] | None = None,
    keys_unique: bool = False,
    null_safe_keys: bool = False,
) -> DataFrame:
    """Pair rows by equal keys, keeping unmatched rows of both sides.

    ``left_fields`` and ``right_fields`` map struct field names to expressions
    over each side (by default the same expressions on both sides).  Returns
    ``keys``, ``_l`` and ``_r``.  Pass ``keys_unique`` only when each key is
    known to be held by at most one row per side: no key can then be hot,
    and a single full outer join is cheapest.  With ``null_safe_keys`` a
    NULL key part matches a NULL key part.
    """
    keys = list(keys)
    right_fields = left_fields if right_fields is None else right_fields
    lp = _pack(left, keys, left_fields, LEFT)
    rp = _pack(right, keys, right_fields, RIGHT)
    if null_safe_keys:
        return _pair_null_safe(lp, rp, keys, keys_unique)
    if keys_unique:
        return lp.join(rp, on=keys, how="full")

    has_keys = reduce(lambda a, b: a & b, [qcol(k).isNotNull() for k in keys])
    l_keyed, l_nullkey = lp.filter(has_keys), lp.filter(~has_keys)
    r_keyed, r_nullkey = rp.filter(has_keys), rp.filter(~has_keys)

    matched = l_keyed.join(r_keyed, on=keys, how="inner")
    r_keys = r_keyed.select(*[qcol(k) for k in keys]).distinct()
    l_keys = l_keyed.select(*[qcol(k) for k in keys]).distinct()
    l_only = l_keyed.join(r_keys, on=keys, how="left_anti").unionByName(l_nullkey)
    r_only = r_keyed.join(l_keys, on=keys, how="left_anti").unionByName(r_nullkey)

    r_type = rp.schema[RIGHT].dataType
    l_type = lp.schema[LEFT].dataType
    l_only = l_only.withColumn(RIGHT, F.lit(None).cast(r_type))
    r_only = r_only.select(*[qcol(k) for k in keys], F.lit(None).cast(l_type).alias(LEFT), RIGHT)
    return matched.unionByName(l_only).unionByName(r_only)


def _pair_null_safe(lp: DataFrame, rp: DataFrame, keys: list[str], keys_unique: bool) -> DataFrame:
    """pair_rows where NULL key parts match: the same three parts with ``<=>`` keys.

    Spark plans ``<=>`` as an equi-join on (value, is-NULL) pairs, so the
    joins still hash-partition and stay splittable.
    """
    lk = lp.select(*[qcol(k).alias(f"_lk{i}") for i, k in enumerate(keys)], LEFT)
    rk = rp.select(*[qcol(k).alias(f"_rk{i}") for i, k in enumerate(keys)], RIGHT)
    cond = reduce(lambda a, b: a & b, [F.col(f"_lk{i}").eqNullSafe(F.col(f"_rk{i}")) for i in range(len(keys))])
    merged_keys = [F.coalesce(F.col(f"_lk{i}"), F.col(f"_rk{i}")).alias(k) for i, k in enumerate(keys)]
    if keys_unique:
        return lk.join(rk, cond, "full").select(*merged_keys, LEFT, RIGHT)
    matched = lk.join(rk, cond, "inner")
    l_only = lk.join(rk.select(*[f"_rk{i}" for i in range(len(keys))]).distinct(), cond, "left_anti")
    r_only = rk.join(lk.select(*[f"_lk{i}" for i in range(len(keys))]).distinct(), cond, "left_anti")
    l_type, r_type = lk.schema[LEFT].dataType, rk.schema[RIGHT].dataType
    return (
        matched.select(*merged_keys, LEFT, RIGHT)
        .unionByName(l_only.select(*[F.col(f"_lk{i}").alias(k) for i, k in enumerate(keys)], LEFT, F.lit(None).cast(r_type).alias(RIGHT)))
        .unionByName(r_only.select(*[F.col(f"_rk{i}").alias(k) for i, k in enumerate(keys)], F.lit(None).cast(l_type).alias(LEFT), RIGHT))
    )


def whole_rows(df: DataFrame) -> DataFrame:
    """The same rows, with all columns kept up to here and filters kept after here.

    A report that needs few columns of its pairs, or filters them, would have
    matched and unmatched rows prepared differently and so shuffle each side
    twice.  Spark neither prunes nor filters below a generator.
    """
    return df.select(F.stack(F.lit(1), *map(qcol, df.columns)).alias(*df.columns))


def side(struct_name: str, field: str) -> Column:
    """A field of one side's struct; NULL when that side is absent."""
    return F.col(struct_name).getField(field)


def present_values(pairs: list[tuple[Column, Column]], element_type: str = "string") -> Column:
    """The values whose condition holds, in order, as an array.

    Each (condition, value) becomes a zero- or one-element array and the
    arrays are concatenated: native expressions, no lambda, so the projection
    stays in generated code.
    """
    empty = F.array().cast(f"array<{element_type}>")
    return F.concat(*[F.when(cond, F.array(value)).otherwise(empty) for cond, value in pairs])
