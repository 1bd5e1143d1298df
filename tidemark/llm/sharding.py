"""Sharding by a k-d tree over document metadata, with leaves of equal bytes."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tidemark.llm.layout import MAX_BROADCAST_ROWS, PART, in_order, packed, running_total, stored, unpacked


def _is_number(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, NumericType)


def _coordinate(df: DataFrame, name: str) -> Column:
    """What orders the values of a column: a number, where NULL and NaN count as 0, or text."""
    if _is_number(df, name):
        return F.coalesce(F.nanvl(df[name].cast("double"), F.lit(0.0)), F.lit(0.0))
    return df[name].cast("string")


def _with_positions(points: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Each text in ``axes`` replaced by its position among the column's distinct values in order; NULL is 0."""
    values = reduce(DataFrame.unionByName, [points.select(F.lit(a).alias("_axis"), F.col(a).alias("_value")).distinct() for a in axes])
    ordered = in_order(values.filter("_value IS NOT NULL").withColumn("_one", F.lit(1)), ["_axis", "_value"], "shard-values")
    positions = stored(running_total(ordered, "_axis", ["_value"], "_one", "_position"), "shard-positions")
    for a in axes:
        own = positions.filter(F.col("_axis") == a).select(F.col("_value").alias(a), "_position")
        points = points.join(own, a, "left").withColumn(a, F.coalesce(F.col("_position").cast("double"), F.lit(0.0))).drop("_position")
    return stored(points, "shard-placed")


def shard_by_metadata(
    docs: DataFrame,
    size_col: str,
    dimensions: Sequence[str],
    id_col: str = "doc_id",
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    Give the number of shards, or the bytes a shard should hold.  The table is
    split in two at the weighted median of its widest dimension, each half
    again, and so on until every leaf is one shard, so shards hold similar
    documents and differ by about one document in size.  Widths are relative
    to the whole table's.  Equal coordinates are ordered by a hash of the id.

    ``size_col`` must not be NULL or negative; NULLs in other columns are
    values like any other.  Rows that repeat each other get slots of their own.
    Pass compact rows (ids and metadata, no texts): every level sorts them once.
    """
    axes = [f"_d{i}" for i in range(len(dimensions))]
    points = docs.select(
        packed(docs), docs[size_col].alias("_size"), docs[id_col].alias("_id"), F.xxhash64(docs[id_col]).alias("_tie"), F.lit(0).alias("_first"), *[_coordinate(docs, d).alias(a) for d, a in zip(dimensions, axes)]
    )
    points = stored(points, "shard-points")
    texts = [a for d, a in zip(dimensions, axes) if not _is_number(docs, d)]
    if texts:
        points = _with_positions(points, texts)
    whole = points.agg(F.sum("_size"), *[F.max(a) - F.min(a) for a in axes]).first()
    if shards is None:
        shards = max(1, math.ceil((whole[0] or 0) / target_bytes))
    extents = [extent or 1.0 for extent in whole[1:]]

    # A node is the run of shards it will become: the first one and their number.
    rows = points.withColumn("_leaves", F.lit(shards))
    by = ["_at", "_tie", "_id"]
    for _ in range(max(1, math.ceil(math.log2(shards)))):
        widths = F.array(*[(F.max(a) - F.min(a)) / F.lit(extent) for a, extent in zip(axes, extents)])
        nodes = rows.groupBy("_first").agg(F.sum("_size").alias("_total"), widths.alias("_widths"))
        nodes = nodes.withColumn("_axis", F.array_position("_widths", F.array_max("_widths")).cast("int")).drop("_widths")
        if shards <= MAX_BROADCAST_ROWS:  # there are never more nodes than shards
            nodes = F.broadcast(nodes)
        placed = rows.join(nodes, "_first").withColumn("_at", F.element_at(F.array(*axes), F.col("_axis")))
        summed = running_total(in_order(placed, ["_first", *by], "shard-order"), "_first", by, "_size", "_sum")
        left = F.floor(F.col("_leaves") / 2).cast("int")
        goes_right = (F.col("_sum") - F.col("_size") / 2) * F.col("_leaves") > F.col("_total") * left
        split = summed.withColumn("_right", (F.col("_leaves") > 1) & goes_right).withColumn("_left", left)
        level = split.withColumns(
            {
                "_first": F.when(F.col("_right"), F.col("_first") + F.col("_left")).otherwise(F.col("_first")),
                "_leaves": F.when(F.col("_leaves") == 1, 1)
                .when(F.col("_right"), F.col("_leaves") - F.col("_left"))
                .otherwise(F.col("_left")),
            }
        )
        rows = level.drop("_total", "_axis", "_at", "_sum", "_right", "_left", PART)
    numbered = running_total(level.withColumn("_one", F.lit(1)), "_first", by, "_one", "_number")
    return unpacked(numbered, shard=F.col("_first"), slot=F.col("_number") - 1)
