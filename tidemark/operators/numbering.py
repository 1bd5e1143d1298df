"""Row numbers within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.io import checkpoint_root
from tidemark.operators.pairing import qcol

PART = "_numbered_part"


def numbered(df: DataFrame, groups: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the place of each row in its group, from 1, by ``order`` (ascending, NULL first).

    A plain window gathers a group in one task.  Here rows are sorted across
    the cluster first, so a large group lies in several partitions; a row's
    number is its place in its partition plus the group's rows in the
    partitions before.  NULL group values make a group like others.
    """
    checkpoint_root(df.sparkSession)
    by = [qcol(c) for c in (*groups, *order)]
    # The checkpoint fixes which rows are in which partition.
    placed = df.repartitionByRange(*by).withColumn(PART, F.spark_partition_id()).checkpoint()
    keys = [qcol(c) for c in groups]
    counts = placed.groupBy(*[k.alias(f"_g{i}") for i, k in enumerate(keys)], F.col(PART).alias("_p")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*[f"_g{i}" for i in range(len(keys))]).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).filter("_before > 0").drop("_rows")
    same = F.col(PART) == F.col("_p")
    for i, k in enumerate(keys):
        same &= k.eqNullSafe(F.col(f"_g{i}"))
    within = F.row_number().over(Window.partitionBy(PART, *keys).orderBy(*[qcol(c) for c in order]))
    joined = placed.withColumn("_within", within).join(before, same, "left")
    return joined.select(*[qcol(c) for c in df.columns], (F.col("_within") + F.coalesce("_before", F.lit(0))).alias(name))
