"""Match production and UAT events as both streams arrive.

A stream-stream full outer join pairs events with the same id that land
within ``wait`` of each other.  Watermarks on both sides bound the join
state; once the watermark passes an event's landing time plus ``wait``
without a partner, the join emits it with the other side NULL, and the
monitor turns that into an alert.  Alerts go to an append-only Parquet table
whose commit log makes a restarted query neither lose nor repeat them.

The watermark never passes the last events of an input that has ended;
``closing_alerts`` finds those among them that have no partner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unmatched_events(
    prod: DataFrame,
    uat: DataFrame,
    wait: str = "1 hour",
    lateness: str = "1 day",
    key: str = "firm_roe_id",
    ts_col: str = "ingest_ts",
) -> DataFrame:
    """Streaming alerts: events without a partner on the other side within ``wait``.

    Rows may arrive up to ``lateness`` after rows that landed later; alerts are
    held back that long, as a partner may still come.

    Watermarks need TIMESTAMP values, so landing times are read in the
    session time zone; only their differences matter here.

    Columns: firm_roe_id, missing_on ('uat' or 'prod'), event_type,
    cat_reporter_imid and the landing time of the side that was seen.
    """
    p = prod.select(
        F.col(key).alias("p_key"), F.col(ts_col).cast("timestamp").alias("p_ts"),
        F.col("event_type").alias("p_type"), F.col("cat_reporter_imid").alias("p_imid"),
    ).withWatermark("p_ts", lateness)
    u = uat.select(
        F.col(key).alias("u_key"), F.col(ts_col).cast("timestamp").alias("u_ts"),
        F.col("event_type").alias("u_type"), F.col("cat_reporter_imid").alias("u_imid"),
    ).withWatermark("u_ts", lateness)
    window = F.expr(f"INTERVAL {wait}")
    cond = (F.col("p_key") == F.col("u_key")) & F.col("u_ts").between(F.col("p_ts") - window, F.col("p_ts") + window)
    joined = p.join(u, cond, "full_outer")
    return joined.filter(F.col("p_key").isNull() | F.col("u_key").isNull()).select(
        F.coalesce("p_key", "u_key").alias(key),
        F.when(F.col("u_key").isNull(), F.lit("uat")).otherwise(F.lit("prod")).alias("missing_on"),
        F.coalesce("p_type", "u_type").alias("event_type"),
        F.coalesce("p_imid", "u_imid").alias("cat_reporter_imid"),
        F.coalesce("p_ts", "u_ts").alias("seen_at"),
    )


def monitor_matches(prod: DataFrame, uat: DataFrame, table_path: str, checkpoint_path: str, wait: str = "1 hour", lateness: str = "1 day"):
    """Start writing alerts for unmatched events; returns the running query."""
    return (
        unmatched_events(prod, uat, wait, lateness)
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def final_watermark(query) -> str | None:
    """The watermark that a stopped query reached, or None if it read nothing."""
    progress = query.lastProgress
    return progress["eventTime"].get("watermark") if progress else None


def closing_alerts(
    prod: DataFrame,
    uat: DataFrame,
    alerts: DataFrame,
    watermark: str | None,
    wait: str = "1 hour",
    key: str = "firm_roe_id",
    ts_col: str = "ingest_ts",
) -> DataFrame:
    """The alerts that ``alerts`` still lacks once no more events will come.

    ``prod`` and ``uat`` are the finished tables, not streams.  Only events
    that ``watermark`` has not settled are compared: those that landed less
    than ``wait`` before it, or later, or at an unknown time.
    """
    window = F.expr(f"INTERVAL {wait}")
    # The join state rounds times; alerts it has already given are taken out below.
    since = F.lit(watermark).cast("timestamp") - window - F.expr("INTERVAL 1 second")

    def landed(df: DataFrame, start) -> DataFrame:
        ts = F.col(ts_col).cast("timestamp")
        return df if watermark is None else df.filter(ts.isNull() | (ts >= start))

    def without_partner(own: DataFrame, other: DataFrame, missing_on: str) -> DataFrame:
        seen = landed(own, since).select(
            key, F.lit(missing_on).alias("missing_on"), "event_type", "cat_reporter_imid",
            F.col(ts_col).cast("timestamp").alias("seen_at"),
        )
        partners = landed(other, since - window).select(F.col(key).alias("_key"), F.col(ts_col).cast("timestamp").alias("_ts"))
        near = F.col("_ts").between(F.col("seen_at") - window, F.col("seen_at") + window)
        return seen.join(partners, (F.col(key) == F.col("_key")) & near, "left_anti")

    missing = without_partner(prod, uat, "uat").unionByName(without_partner(uat, prod, "prod"))
    given = alerts if watermark is None else alerts.filter(F.col("seen_at").isNull() | (F.col("seen_at") >= since))
    return missing.exceptAll(given.select(*missing.columns))
