"""Streaming jobs over the production and UAT event tables read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.io import fresh_dir, read_table, table_path
from tidemark.streaming.counts import counts_table, keep_weekly_counts
from tidemark.streaming.landing import land_events, landed_table
from tidemark.streaming.monitor import closing_alerts, final_watermark, monitor_matches
from tidemark.streaming.sources import parquet_stream

PROD = "prod_order_events"
UAT = "uat_order_events"


def streaming_event_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land production events from a stream into weekly partitions, without copies."""
    out = fresh_dir(spark, "streams", "event_landing")
    stream = parquet_stream(spark, table_path(tables_dir, PROD))
    land_events(stream, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return landed_table(spark, f"{out}/table", stream.schema)


def streaming_weekly_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts of production events per landing week, from a stream."""
    out = fresh_dir(spark, "streams", "weekly_counts")
    stream = parquet_stream(spark, table_path(tables_dir, PROD))
    keep_weekly_counts(stream, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return counts_table(spark, f"{out}/table")


def streaming_uat_match_monitor(spark: SparkSession, tables_dir: str, wait: str = "1 hour") -> DataFrame:
    """Alerts for events seen on one side only within ``wait`` of landing."""
    out = fresh_dir(spark, "streams", "match_monitor")
    prod = parquet_stream(spark, table_path(tables_dir, PROD))
    uat = parquet_stream(spark, table_path(tables_dir, UAT))
    monitor = monitor_matches(prod, uat, f"{out}/alerts", f"{out}/checkpoint", wait)
    monitor.awaitTermination()
    alerts = spark.read.parquet(f"{out}/alerts")
    tables = [read_table(spark, tables_dir, name) for name in (PROD, UAT)]
    return alerts.unionByName(closing_alerts(*tables, alerts, final_watermark(monitor), wait))
