"""Shared test helpers: the test-data folder and multiset comparison."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import json
import math
import os
import subprocess
import sys
from pathlib import Path

import duckdb

TABLES = [
    "prod_order_events",
    "uat_order_events",
    "feed_lines",
    "feed_archives",
    "comparison_cells",
    "partition_requests",
]


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


def scale_dir(name: str) -> str:
    return str(data_root() / name)


def duckdb_rows(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def as_multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_rows, expected_rows, limit: int = 10) -> None:
    got, want = as_multiset(spark_rows), as_multiset(expected_rows)
    if got != want:
        extra = list((got - want).items())[:limit]
        missing = list((want - got).items())[:limit]
        raise AssertionError(
            f"rows differ: got {sum(got.values())}, want {sum(want.values())}\n"
            f"unexpected: {extra}\nmissing: {missing}"
        )


def moved_bytes(job, folder: Path) -> int:
    """Bytes that ``job``, a top-level function of a session, shuffles and spills, by the event log of its own process."""
    logs = folder / "events"
    logs.mkdir()
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(folder / "kept"),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.compress": "false",
        "spark.eventLog.dir": logs.as_uri(),
    }
    code = (
        "from pyspark.sql import SparkSession\n"
        f"from {job.__module__} import {job.__name__} as job\n"
        f"spark = SparkSession.builder.master('local[4]').config(map={settings}).getOrCreate()\n"
        "job(spark)\n"
        "spark.stop()\n"
    )
    env = {k: v for k, v in os.environ.items() if not k.startswith(("PYSPARK_GATEWAY", "SPARK_"))}
    subprocess.run([sys.executable, "-c", code], check=True, cwd=Path(__file__).parents[1], env=env)
    moved = 0
    for line in next(logs.iterdir()).open():
        if '"SparkListenerTaskEnd"' in line:
            found = json.loads(line).get("Task Metrics") or {}
            moved += found["Shuffle Write Metrics"]["Shuffle Bytes Written"] + found["Disk Bytes Spilled"]
    return moved
