"""Land an event stream into a weekly partitioned table without duplicates.

Each micro-batch drops rows repeated within it and rows already stored by an
earlier batch, then writes the rest into partitions (week_start,
landing_batch), where landing_batch names the stream and the batch number.
Every stored row carries a fingerprint: SHA-256 over an unambiguous encoding
of all its columns (length-prefixed text, NULL marked apart), so two rows
share a fingerprint exactly when they are equal, barring a SHA-256
collision.  To find earlier copies a batch reads only the fingerprint column
of the weeks it touches, never the stored rows themselves.

``land_events_with_state`` is the alternative that keeps the fingerprints in
the stream's state store instead: each batch then looks up only its own
rows, at the price of state that grows with the distinct rows landed.  Because a batch writes
only its own ``landing_batch`` partitions with dynamic overwrite, a batch
replayed after a failure replaces its earlier attempt instead of adding to
it; the stream checkpoint records which input was taken.  No watermark is
involved, so no row is ever dropped as late.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tidemark.functions.weeks import week_start
from tidemark.io import path_exists
from tidemark.operators.quality import row_fingerprint

BATCH_COLUMN = "landing_batch"
WEEK_COLUMN = "week_start"
FINGERPRINT = "row_fingerprint"


def batch_tag(stream_tag: str, batch_id: int) -> str:
    """Partition value of one micro-batch of one stream."""
    return f"{stream_tag}-{batch_id:012d}"


def stream_tag(checkpoint_path: str) -> str:
    """A stable name for the stream that owns ``checkpoint_path``."""
    return hashlib.sha1(checkpoint_path.encode()).hexdigest()[:12]


def land_batch(batch: DataFrame, batch_id: int, table_path: str, ts_col: str, tag: str) -> None:
    """Write one micro-batch's new distinct rows into the landed table.

    Rows already stored by any other batch are dropped; rows stored by an
    earlier attempt of this very batch are replaced.
    """
    if batch.isEmpty():
        return
    spark = batch.sparkSession
    this_batch = batch_tag(tag, batch_id)
    rows = (
        batch.withColumn(FINGERPRINT, row_fingerprint(batch.columns))
        .dropDuplicates([FINGERPRINT])
        .withColumn(WEEK_COLUMN, week_start(F.col(ts_col)))
    )
    if path_exists(spark, table_path):
        # The weeks of one batch: a short list that prunes the read to them.
        weeks = [r[0] for r in batch.select(week_start(F.col(ts_col))).distinct().collect()]
        earlier = (
            spark.read.parquet(table_path)
            .filter((F.col(BATCH_COLUMN) != this_batch) & F.col(WEEK_COLUMN).isin(weeks))
            .select(WEEK_COLUMN, FINGERPRINT)
        )
        rows = rows.join(earlier, [WEEK_COLUMN, FINGERPRINT], "left_anti")
    (
        rows.withColumn(BATCH_COLUMN, F.lit(this_batch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(WEEK_COLUMN, BATCH_COLUMN)
        .parquet(table_path)
    )


def land_events_with_state(stream: DataFrame, table_path: str, checkpoint_path: str, ts_col: str = "ingest_ts"):
    """Start landing ``stream`` with deduplication in the stream's state store.

    Each row's fingerprint is kept in the state store, so a batch looks up
    only its own rows, whatever the size of the table; the Parquet file sink
    and its commit log make the output exactly-once across restarts.  No
    watermark is set, so no row is dropped as late and the state holds one
    fingerprint per distinct row ever landed: pair it with the RocksDB state
    store provider.  Read the result with ``landed_table``.
    """
    rows = (
        stream.withColumn(FINGERPRINT, row_fingerprint(stream.columns))
        .dropDuplicates([FINGERPRINT])
        .withColumn(WEEK_COLUMN, week_start(F.col(ts_col)))
    )
    return (
        rows.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
        .partitionBy(WEEK_COLUMN)
        .trigger(availableNow=True)
        .start()
    )


def land_events(stream: DataFrame, table_path: str, checkpoint_path: str, ts_col: str = "ingest_ts"):
    """Start landing ``stream``; returns the running query (available-now trigger)."""
    tag = stream_tag(checkpoint_path)
    return (
        stream.writeStream.foreachBatch(lambda df, batch_id: land_batch(df, batch_id, table_path, ts_col, tag))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def landed_table(spark: SparkSession, table_path: str, schema: StructType | None = None) -> DataFrame:
    """The landed rows with their week, without the bookkeeping columns.

    With the ``schema`` of the stream, a table that nothing has landed in yet
    reads as one without rows.
    """
    if schema is not None and not path_exists(spark, table_path):
        return spark.createDataFrame([], StructType([*schema.fields, StructField(WEEK_COLUMN, DateType())]))
    table = spark.read.parquet(table_path)
    return table.drop(*[c for c in (BATCH_COLUMN, FINGERPRINT) if c in table.columns])
