"""Writing results as Parquet tables.

A stored table is read back from storage, so later actions never recompute
(or repeat the side effects of) the plan that produced it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Rows per output file; keeps files bounded whatever the partition sizes.
MAX_RECORDS_PER_FILE = 5_000_000


def store_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    replace_partitions_only: bool = False,
    rebalance: bool = False,
) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table.

    With ``partition_by`` the table is partitioned by those columns.  With
    ``replace_partitions_only`` an existing table keeps every partition the
    new rows do not touch (dynamic partition overwrite); otherwise the whole
    table is replaced.  With ``rebalance`` rows are first shuffled by the
    partition columns (see ``rebalance_for_write``), which keeps the number of
    files per partition proportional to its size when there are many
    partition values.
    """
    if rebalance and partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if replace_partitions_only:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    # Read back with the known schema (partition columns last), so an empty
    # result is an empty table rather than a schema inference error.
    data = [f for f in df.schema.fields if f.name not in partition_by]
    parts = [df.schema[c] for c in partition_by]
    return df.sparkSession.read.schema(StructType(data + parts)).parquet(path)


def rebalance_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Shuffle rows by their output partition before a partitioned write.

    The REBALANCE hint hash-partitions by ``partition_col`` so each task
    writes files for one partition value, and lets adaptive execution split a
    value holding many rows (a busy week) over several tasks and merge small
    ones, so file sizes stay even.  Unlike range partitioning it needs no
    sampling pass over the input.
    """
    return df.hint("rebalance", partition_col)
