"""Small helpers for tables that several jobs of this package build on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.io import fresh_dir
from tidemark.sinks import store_table

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# A table made on the driver is broadcast up to this many rows (a few MB).
MAX_BROADCAST_ROWS = 100_000

PART = "_part"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the session's shared storage and read back.

    This cuts the lineage: what reads it never recomputes it, whichever
    executors are lost.
    """
    return store_table(df, fresh_dir(df.sparkSession, "llm", name))


def small_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A DataFrame of rows held by the driver, broadcast in joins while it is small."""
    table = spark.createDataFrame(list(rows), schema)
    return F.broadcast(table) if len(rows) <= MAX_BROADCAST_ROWS else table


def packed(df: DataFrame) -> Column:
    """The whole row as one column ``_row``, so that no column name can clash with a job's own."""
    return F.struct(*[df[c] for c in df.columns]).alias("_row")


def unpacked(df: DataFrame, **added: Column) -> DataFrame:
    """The rows that ``packed`` put in ``_row``, with further columns; these replace others of their name."""
    kept = [F.col("_row")[c].alias(c) for c in df.schema["_row"].dataType.names if c not in added]
    return df.select(*kept, *[value.alias(name) for name, value in added.items()])


def in_order(df: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """``df`` stored in range partitions by ``by``, each row with its partition's number.

    ``by`` should tell rows apart, so that no value fills a partition alone.
    """
    ranged = df.repartitionByRange(*by).withColumn(PART, F.spark_partition_id())
    return stored(ranged, name)


def running_total(ordered: DataFrame, group: str, by: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows up to and with this one.

    ``ordered`` comes from ``in_order`` with the same order (after ``group``).
    A partition's rows are summed in their own task, on top of the totals of
    the partitions before it, so a group of any size is spread over the
    cluster.
    """
    totals = ordered.groupBy(group, PART).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        F.col(group).alias("_group"), F.col(PART).alias("_in_part"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")
    )
    within = Window.partitionBy(group, PART).orderBy(*by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = ordered.join(totals, ordered[group].eqNullSafe(totals["_group"]) & (ordered[PART] == totals["_in_part"]))
    return joined.withColumn(name, F.col("_before") + F.sum(value).over(within)).drop("_group", "_in_part", "_before")
