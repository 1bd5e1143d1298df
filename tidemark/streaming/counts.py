"""Running event counts per Sunday-aligned week from a stream.

The week is a plain column computed from the event time, so the aggregation
state holds one counter per week; no watermark is used, so no row is dropped
as late.  Each micro-batch emits the weeks whose counts changed and rewrites
exactly those week partitions of the result table, which makes a replayed
batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.weeks import week_start
from tidemark.io import path_exists


def weekly_counts(stream: DataFrame, ts_col: str = "ingest_ts") -> DataFrame:
    """Streaming aggregate: events per week_start of ``ts_col``."""
    return stream.groupBy(week_start(F.col(ts_col)).alias("week_start")).agg(F.count(F.lit(1)).alias("events"))


def _write_weeks(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        (
            batch.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("week_start")
            .parquet(table_path)
        )

    return write


def keep_weekly_counts(stream: DataFrame, table_path: str, checkpoint_path: str, ts_col: str = "ingest_ts"):
    """Start maintaining the weekly counts table; returns the running query."""
    return (
        weekly_counts(stream, ts_col)
        .writeStream.outputMode("update")
        .foreachBatch(_write_weeks(table_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def counts_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Events per week so far; no rows before the first event."""
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], "week_start date, events long")
    return spark.read.parquet(table_path).select("week_start", "events")
