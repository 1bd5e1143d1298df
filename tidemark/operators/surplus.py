"""Comparing tables whose keys repeat, row for row.

A join by key pairs every row of a key with every other one, so repeats
multiply.  Here each row has at most one partner: equal rows of the two sides
cancel out by count, and only what is left over is lined up by its place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.diff import Normalizer, changed_columns, diff_code, with_compared_values
from tidemark.operators.numbering import numbered
from tidemark.operators.pairing import LEFT, RIGHT, qcol, require_columns, side, value_columns

SIDE, KIND, NUMBER = "_side", "_kind", "row_number"
# Rows of one key that a single task may sort; keys with more are spread over the cluster.
ROWS_PER_KEY = 100_000


def _rows_of_kinds(
    left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str], landed: str, normalizers: Mapping[str, Normalizer] | None
) -> DataFrame:
    """Rows of both sides; ``_kind`` is the same for rows that are equal."""
    names = [landed, *keys, *columns]
    rows = left.select(*map(qcol, names), F.lit(0).alias(SIDE)).unionByName(right.select(*map(qcol, names), F.lit(1).alias(SIDE)))
    same = {c: fn(qcol(c)) for c, fn in (normalizers or {}).items()}
    compared = F.struct(*[same.get(c, qcol(c)).cast("string").alias(f"v{i}") for i, c in enumerate((*keys, *columns))])
    # JSON leaves out NULL and keeps texts apart, so equal digests mean equal rows.
    return rows.withColumn(KIND, F.unhex(F.sha2(F.to_json(compared), 256)))


def surplus_rows(
    left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str], landed: str, normalizers: Mapping[str, Normalizer] | None = None
) -> DataFrame:
    """Rows of both sides (``_side`` 0 and 1) that no equal row of the other side cancels.

    Rows are equal if keys and normalised ``columns`` agree, NULL with NULL.
    Of n rows against m equal ones, the first min(n, m) of each side by
    landing order cancel.  Counts are combined before the shuffle.
    """
    names = [landed, *keys, *columns]
    rows = _rows_of_kinds(left, right, keys, columns, landed, normalizers)
    counts = rows.groupBy(KIND).agg(F.count_if(F.col(SIDE) == 0).alias("_n0"), F.count_if(F.col(SIDE) == 1).alias("_n1")).filter("_n0 != _n1")
    kept = rows.join(counts, KIND).filter((F.col(SIDE) == 0) == (F.col("_n0") > F.col("_n1")))
    kept = kept.withColumn("_cancelled", F.least("_n0", "_n1"))
    order = [landed, *[c for c in left.columns if c in {*keys, *columns}]]
    some = numbered(kept.filter("_cancelled > 0"), [KIND], order, "_place").filter("_place > _cancelled")
    return kept.filter("_cancelled = 0").unionByName(some.drop("_place")).select(*map(qcol, names), SIDE)


def _surplus_by_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """What ``surplus_rows`` leaves, numbered, with one shuffle: equal rows have equal keys, so all is done key by key."""
    by, landing = [qcol(c) for c in keys], [qcol(c) for c in order]
    rows = rows.repartition(*by).withColumn("_place", F.row_number().over(Window.partitionBy(*by, KIND, SIDE).orderBy(*landing)))
    alike = Window.partitionBy(*by, KIND)
    rows = rows.withColumns({f"_n{i}": F.count_if(F.col(SIDE) == i).over(alike) for i in (0, 1)})
    rest = rows.filter(F.col("_place") > F.least("_n0", "_n1")).drop(KIND, "_place", "_n0", "_n1")
    return rest.withColumn(NUMBER, F.row_number().over(Window.partitionBy(*by, SIDE).orderBy(*landing)))


def _paired(rest: DataFrame, by: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row for each key and number, with the values of both sides."""
    row = F.struct(*map(qcol, values))
    sides = [F.first(F.when(F.col(SIDE) == i, row), ignorenulls=True).alias(name) for i, name in enumerate((LEFT, RIGHT))]
    return rest.groupBy(*map(qcol, by)).agg(*sides)


def diff_one_to_one(
    left: DataFrame, right: DataFrame, keys: Sequence[str], landed: str, normalizers: Mapping[str, Normalizer] | None = None
) -> DataFrame:
    """Surplus and changed rows, each reported once however often its key occurs.

    What ``surplus_rows`` leaves of a key is numbered on each side in landing
    order (``landed``, then all columns as text), and equal numbers pair up.
    Returns ``diff`` (C for a pair, D left only, I right only), the keys,
    ``row_number``, ``changed_columns`` and the raw values of both sides, the
    landing time first.  NULL keys match each other.  A table against itself
    gives no rows.
    """
    columns = value_columns(left, keys, [landed])
    for df, name in ((left, "left"), (right, "right")):
        require_columns(df, [*keys, landed, *columns], name)
    order = [landed, *[c for c in left.columns if c in columns]]
    by, values = [*keys, NUMBER], [landed, *columns]

    def hashed() -> Column:
        return F.xxhash64(*map(qcol, keys))

    ids = left.select(hashed().alias("id")).unionByName(right.select(hashed().alias("id")))
    frequent = [r["id"] for r in ids.groupBy("id").count().filter(F.col("count") > ROWS_PER_KEY).select("id").collect()]
    pairs = _paired(_surplus_by_key(_rows_of_kinds(*[df.filter(~hashed().isin(frequent)) for df in (left, right)], keys, columns, landed, normalizers), keys, order), by, values)
    if frequent:
        rest = surplus_rows(*[df.filter(hashed().isin(frequent)) for df in (left, right)], keys, columns, landed, normalizers)
        rest = numbered(rest, [*keys, SIDE], order, NUMBER).withColumn(NUMBER, F.col(NUMBER).cast("int"))
        pairs = pairs.unionByName(_paired(rest, by, values))
    prepared, compared = with_compared_values(pairs, by, columns, normalizers)
    cells = [side(s, c).alias(f"{name}_{c}") for c in (landed, *columns) for s, name in ((LEFT, "left"), (RIGHT, "right"))]
    head = [diff_code(columns, compared=compared).alias("diff"), *map(qcol, by), changed_columns(columns, compared=compared).alias("changed_columns")]
    return prepared.select(*head, *cells)
