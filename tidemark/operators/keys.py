"""Finding the columns that can serve as the key of a comparison."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.pairing import qcol, require_columns, value_columns

# Values counted in one task at a time, about.
VALUES_PER_TASK = 200_000
# Values with more rows than this are frequent; they are found on one row in FREQUENT_SHARE.
ROWS_PER_VALUE = 100_000
FREQUENT_SHARE = 64
# Stands for NULL among the hashes of values.
NULL_HASH = 0
SPREAD = np.uint64(0x9E3779B97F4A7C15)
COUNTS = "event_type string, a long, b long, prod_keys long, uat_keys long, common_keys long"


def _keys_by_side(value: np.ndarray, in_uat: np.ndarray) -> tuple[int, int, int]:
    """How many different values there are on each side, and on both."""
    held = np.sort(value << np.uint64(1) | in_uat)
    held = held[np.append(True, held[1:] != held[:-1])] if len(held) else held
    uat = int((held & np.uint64(1)).sum())
    return len(held) - uat, uat, int((held[1:] >> np.uint64(1) == held[:-1] >> np.uint64(1)).sum())


def _count_keys(group: tuple, table: pa.Table) -> pa.Table:
    """Keys of one column, and of it with each other one, among all rows that hold some of its values."""
    kind, own = group[0].as_py(), group[1].as_py()
    in_uat, value, again = [table[c].to_numpy().view(t) for c, t in (("in_uat", np.int64), ("value", np.uint64), ("again", np.uint64))]
    others = table["others"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(value), -1)
    order = np.lexsort((again, value))
    value, again, others, in_uat = value[order], again[order], others[order], in_uat[order].astype(np.uint64)
    number = np.cumsum(np.append(True, (value[1:] != value[:-1]) | (again[1:] != again[:-1]))).astype(np.uint64)
    found = [(kind, own, own, *_keys_by_side(number, in_uat))]
    for other in range(others.shape[1]):
        held = others[:, other] != NULL_HASH
        if held.any():
            found.append((kind, min(own, other), max(own, other), *_keys_by_side(others[held, other] ^ number[held] * SPREAD, in_uat[held])))
    return pa.table(dict(zip(("event_type", "a", "b", "prod_keys", "uat_keys", "common_keys"), map(list, zip(*found)))))


def key_candidates(left: DataFrame, right: DataFrame, type_col: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Per record type and candidate key: rows, distinct keys and keys that both sides hold.

    Candidates are all columns and all pairs of columns but ``type_col`` and
    ``exclude``.  Rows that repeat each other count once; a key with a NULL
    part counts in rows only, as it never matches.  Values compare as text.

    Values are shuffled as hashes, once for each column: rows that share a
    value meet in one task, which counts the value's keys with all other
    columns.  A frequent value would fill a task, so its keys are counted
    where the other value is, or one by one if that is frequent too; there
    are few such keys, and they are combined before the shuffle.
    """
    columns = value_columns(left, [type_col], exclude)
    require_columns(right, [type_col, *columns], "right")
    spark, width = left.sparkSession, len(columns)

    def rows_of(df: DataFrame, in_uat: int) -> DataFrame:
        texts = [qcol(c).cast("string") for c in columns]
        # Two hashes of each value, so that no two values of a large table share both.
        hashes = [F.array(*[F.when(t.isNotNull(), F.xxhash64(*seed, t)).otherwise(NULL_HASH) for t in texts]) for seed in ((), (F.lit(1),))]
        rows = df.filter(qcol(type_col).isNotNull()).select(qcol(type_col).cast("string").alias("event_type"), hashes[0].alias("row"), hashes[1].alias("again"))
        return rows.withColumn("in_uat", F.lit(in_uat).cast("long"))

    rows = rows_of(left, 0).unionByName(rows_of(right, 1))
    some = rows.filter(F.pmod(F.xxhash64("row", "in_uat"), F.lit(FREQUENT_SHARE)) == 0).select(F.posexplode("row").alias("a", "value"))
    often = some.filter(F.col("value") != NULL_HASH).groupBy("a", "value").count().filter(F.col("count") > ROWS_PER_VALUE / FREQUENT_SHARE)
    frequent: dict[int, list[int]] = {}
    for r in often.collect():
        frequent.setdefault(r["a"], []).append(r["value"])
    rows = rows.withColumn("often", F.array(*[F.col("row")[i].isin(frequent[i]) if i in frequent else F.lit(False) for i in range(width)]))

    # A pair of values is counted with the first of them that is not frequent.
    placed = rows.select("*", F.posexplode("row").alias("a", "value")).filter((F.col("value") != NULL_HASH) & ~F.col("often")[F.col("a")])
    others = F.transform("row", lambda value, i: F.when((i > F.col("a")) | F.col("often")[i], value).otherwise(NULL_HASH))
    placed = placed.select("event_type", "a", "in_uat", "value", F.col("again")[F.col("a")].alias("again"), others.alias("others"))
    tasks = (left.count() + right.count()) // VALUES_PER_TASK + 1
    counts = placed.groupBy("event_type", "a", F.pmod(F.xxhash64("value"), F.lit(tasks)).alias("task")).applyInArrow(_count_keys, COUNTS)
    if frequent:
        of_often = F.filter(F.transform("row", lambda value, i: F.struct(i.alias("i"), value.alias("value"))), lambda v: F.col("often")[v["i"]])
        both = rows.select("event_type", "in_uat", of_often.alias("values")).select("*", F.explode("values").alias("first"))
        both = both.select("event_type", "in_uat", "first", F.explode("values").alias("second")).filter("first.i <= second.i")
        keys = both.groupBy("event_type", "first", "second").agg(F.min("in_uat").alias("least"), F.max("in_uat").alias("most"))
        tally = [F.count_if(c) for c in (F.col("least") == 0, F.col("most") == 1, F.col("least") != F.col("most"))]
        counts = counts.unionByName(keys.groupBy("event_type", F.col("first.i").alias("a"), F.col("second.i").alias("b")).agg(*[t.alias(c) for t, c in zip(tally, ("prod_keys", "uat_keys", "common_keys"))]))

    different = rows.select("event_type", "in_uat", F.xxhash64("row").alias("row"), F.xxhash64("again").alias("again")).distinct()
    totals = different.groupBy("event_type").agg(F.count_if(F.col("in_uat") == 0).alias("prod_rows"), F.count_if(F.col("in_uat") == 1).alias("uat_rows"))
    pairs = [(i, i, columns[i]) for i in range(width)] + [(i, j, f"{columns[i]},{columns[j]}") for i, j in combinations(range(width), 2)]
    candidates = totals.crossJoin(F.broadcast(spark.createDataFrame(pairs, "a long, b long, key_columns string")))
    names = ("prod_keys", "uat_keys", "common_keys")
    summed = counts.groupBy("event_type", "a", "b").agg(*[F.sum(c).alias(c) for c in names])
    result = candidates.join(summed, ["event_type", "a", "b"], "left")
    return result.select("event_type", "key_columns", "prod_rows", "uat_rows", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in names])
