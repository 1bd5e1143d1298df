"""Weekly partition jobs: week bounds and names for partition requests,
partition registration, and weekly partitioned writes of the event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.weeks import last_week_end, last_week_start, midnight_text, partition_name, week_start
from tidemark.io import output_dir, read_table
from tidemark.operators.weekly import ensure_weekly_partitions, write_week_to_tables, write_weekly

REQUESTS = "partition_requests"
PROD = "prod_order_events"
UAT = "uat_order_events"


def event_week_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain and strict Sunday week start of every request date."""
    req = read_table(spark, tables_dir, REQUESTS)
    return req.select(
        "table_name",
        "as_of",
        week_start("as_of").alias("week_start"),
        week_start("as_of", strict=True).alias("strict_week_start"),
    )


def last_week_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last complete Sunday-to-Sunday week before each request date, as text."""
    req = read_table(spark, tables_dir, REQUESTS)
    return req.select(
        "table_name",
        "as_of",
        midnight_text(last_week_start("as_of")).alias("start_ts"),
        midnight_text(last_week_end("as_of")).alias("end_ts"),
    )


def weekly_partition_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name of last week's partition for each requested table and date."""
    req = read_table(spark, tables_dir, REQUESTS)
    return req.select("table_name", "as_of", partition_name(F.col("table_name"), last_week_start("as_of")).alias("partition_name"))


def weekly_partition_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register last week's partition of every requested table, idempotently.

    Missing tables are created with the production event columns.
    """
    req = read_table(spark, tables_dir, REQUESTS)
    schema = read_table(spark, tables_dir, PROD).schema
    return ensure_weekly_partitions(req, schema, output_dir(spark, tables_dir, "weekly_tables"))


def weekly_event_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store production events by landing week; rows stored per week."""
    prod = read_table(spark, tables_dir, PROD)
    stored = write_weekly(prod, "ingest_ts", output_dir(spark, tables_dir, "tables", "weekly_events"))
    return stored.groupBy("week_start").agg(F.count(F.lit(1)).alias("rows"))


def weekly_multi_table(spark: SparkSession, tables_dir: str, as_of: str = "2025-04-27") -> DataFrame:
    """Write one week of production and UAT events into their weekly tables."""
    tables = {name: (read_table(spark, tables_dir, name), "ingest_ts") for name in (PROD, UAT)}
    return write_week_to_tables(tables, as_of, output_dir(spark, tables_dir, "weekly_tables"))
