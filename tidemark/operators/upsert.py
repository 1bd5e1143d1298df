"""Keep the latest row per key: batch merges into a current table.

The winner per key is the row with the greatest ordering struct, for example
(landing time, then every other column as text).  ``max`` over a struct
compares field by field with NULL lowest, and as an aggregate it combines
partially before the shuffle, so a key with many rows never gathers in one
task.  Because ``max`` is associative and commutative, merging batches in any
split or order, or merging a batch twice, gives the same table.

A table is partitioned by a column derived from the key (such as the week of a
date inside the id), and a merge rewrites only the partitions a batch touches,
so batches of recent rows cost the size of the recent partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tidemark.io import checkpoint_root, path_exists
from tidemark.operators.pairing import qcol


def latest_per_key(df: DataFrame, key: str | Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per ``key``, a column or several: the row whose (``order_by``, other columns as text) is greatest.

    Exact copies count once; ties on ``order_by`` are broken by the remaining
    columns compared one by one in table order as text, NULL lowest.  String
    columns serve both as tie-breakers and as the kept values, so each row
    crosses the shuffle once; only non-string columns add a text copy.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    is_text = {f.name: isinstance(f.dataType, StringType) for f in df.schema.fields}
    payload = [c for c in rest if not is_text[c]]
    ranking = F.struct(
        *[qcol(c).alias(f"_o{i}") for i, c in enumerate(order_by)],
        *[(qcol(c) if is_text[c] else qcol(c).cast("string")).alias(f"_t{i}") for i, c in enumerate(rest)],
        *[qcol(c).alias(f"_p{i}") for i, c in enumerate(payload)],
    )
    best = df.groupBy(*map(qcol, keys)).agg(F.max(ranking).alias("_best"))
    source = {k: qcol(k) for k in keys}
    source.update({c: F.col("_best").getField(f"_o{i}") for i, c in enumerate(order_by)})
    source.update({c: F.col("_best").getField(f"_t{i}") for i, c in enumerate(rest) if is_text[c]})
    source.update({c: F.col("_best").getField(f"_p{i}") for i, c in enumerate(payload)})
    return best.select(*[source[c].alias(c) for c in df.columns])


def merge_latest_partitioned(
    batch: DataFrame,
    table_path: str,
    key: str,
    order_by: Sequence[str],
    partition_of: Callable[[Column], Column],
    partition_col: str = "key_partition",
) -> DataFrame:
    """Merge ``batch`` into a table partitioned by ``partition_of(key)``; return the table.

    Only partitions holding the batch's keys are read, merged and replaced
    (dynamic partition overwrite); the others are not touched.  Because the
    partition depends on the key alone, a key always lives in one partition
    and the result does not depend on how rows are split into batches.  The
    merged partitions are checkpointed to the shared checkpoint folder first,
    so the write never reads the files it replaces, and a lost executor only
    repeats its own tasks.
    """
    spark = batch.sparkSession
    checkpoint_root(spark)
    rows = batch.withColumn(partition_col, partition_of(qcol(key)))
    if path_exists(spark, table_path):
        # Partitions of one batch: a list bounded by the partitioning, not the data.
        touched = [r[0] for r in rows.select(partition_col).distinct().collect()]
        present = [t for t in touched if t is not None]
        wanted = F.col(partition_col).isin(present) if present else F.lit(False)
        if len(present) < len(touched):
            wanted = wanted | F.col(partition_col).isNull()
        current = spark.read.parquet(table_path).filter(wanted)
        rows = current.unionByName(rows)
    merged = latest_per_key(rows, key, order_by).checkpoint()
    (
        merged.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(table_path)
    )
    columns = [f for f in rows.schema.fields if f.name != partition_col]
    return spark.read.schema(StructType([*columns, rows.schema[partition_col]])).parquet(table_path)
