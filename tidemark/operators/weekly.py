"""Tables kept in Sunday-aligned weekly partitions.

Rows go to the partition ``week_start`` of their time column.  Writes use
dynamic partition overwrite, so writing some weeks replaces exactly those
weeks and leaves the others; rewriting the same rows changes nothing.
Partitions can also be registered for weeks that have no rows yet, the way
a scheduled job prepares last week's partition.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.weeks import (
    last_week_bounds,
    last_week_end,
    last_week_start,
    midnight_text,
    partition_name,
    week_start,
)
from tidemark.sinks import MAX_RECORDS_PER_FILE, rebalance_for_write, store_table
from tidemark.sources.fs import filesystem_and_path, write_file_atomically

WEEK_COLUMN = "week_start"
# Spark's name for the partition of NULL.
NO_WEEK = "__HIVE_DEFAULT_PARTITION__"


def with_week(df: DataFrame, ts_col: str) -> DataFrame:
    return df.withColumn(WEEK_COLUMN, week_start(F.col(ts_col)))


def in_last_week(df: DataFrame, ts_col: str, as_of: str) -> DataFrame:
    """Rows of the last complete week before ``as_of`` (start <= ts < end).

    The bounds are literals, so the filter reaches the Parquet scan.
    """
    start = last_week_start(F.lit(as_of).cast("date")).cast("timestamp_ntz")
    end = last_week_end(F.lit(as_of).cast("date")).cast("timestamp_ntz")
    ts = F.col(ts_col)
    return df.filter((ts >= start) & (ts < end))


def write_weekly(df: DataFrame, ts_col: str, path: str, as_of: str | None = None) -> DataFrame:
    """Store rows unchanged in weekly partitions at ``path``; return the table.

    With ``as_of`` only the last complete week before it is written; that week
    is empty afterwards if it has no rows.  Else weeks absent from the input
    keep their contents.  Tables returned earlier show the replaced weeks.
    """
    if as_of:
        start, _ = last_week_bounds(dt.date.fromisoformat(as_of))
        replace_week(in_last_week(df, ts_col, as_of), path, start)
        return df.sparkSession.read.parquet(path)
    rows = rebalance_for_write(with_week(df, ts_col), WEEK_COLUMN)
    return store_table(rows, path, partition_by=[WEEK_COLUMN], replace_partitions_only=True)


def week_ranges(requests: DataFrame, as_of: str = "as_of", table: str = "table_name") -> DataFrame:
    """table_name, start, end, partition_name, start_ts and end_ts per request."""
    start = last_week_start(F.col(as_of))
    return requests.select(
        F.col(table).alias("table_name"),
        start.alias("start"),
        last_week_end(F.col(as_of)).alias("end"),
    ).select(
        "table_name",
        "start",
        "end",
        partition_name(F.col("table_name"), F.col("start")).alias("partition_name"),
        midnight_text(F.col("start")).alias("start_ts"),
        midnight_text(F.col("end")).alias("end_ts"),
    )


def table_location(root: str, table: str) -> str:
    """Folder of a weekly table under ``root``.

    Table names may hold spaces, capitals and hyphens that a catalog would
    reject, so a table is a partitioned Parquet folder named from its exact
    name (unsafe characters replaced, plus a short hash of the exact name).
    """
    safe = re.sub(r"[^A-Za-z0-9_-]", "_", table)
    return f"{root.rstrip('/')}/{safe}-{hashlib.sha1(table.encode()).hexdigest()[:8]}"


def partition_location(table_path: str, start) -> str:
    """Folder of the week starting ``start``; None stands for rows without a week."""
    return f"{table_path}/{WEEK_COLUMN}={NO_WEEK if start is None else start.isoformat()}"


def replace_week(rows: DataFrame, table_path: str, start) -> None:
    """Put ``rows``, which may be none, in place of the week starting ``start``."""
    writer = rows.drop(WEEK_COLUMN).write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    writer.parquet(partition_location(table_path, start))


def add_week_partition(table_path: str, start, empty: bytes) -> bool:
    """Register the partition of the week starting ``start``, even without rows.

    A partition is its ``week_start=`` folder; a missing one is created with
    ``empty``, a Parquet file without rows, so readers see the week.  A folder
    without files is a creation that was cut short, and is completed.  Returns
    True when the partition was created.  Runs on any machine of the cluster.
    """
    from pyarrow import fs

    filesystem, folder = filesystem_and_path(partition_location(table_path, start))
    present = filesystem.get_file_info(fs.FileSelector(folder, allow_not_found=True))
    if any(f.is_file and f.base_name[0] not in "._" for f in present):
        return False
    write_file_atomically(filesystem, f"{folder}/part-00000-empty.parquet", [empty])
    return True


def empty_parquet(schema: StructType) -> bytes:
    """Bytes of a Parquet file with the data columns of ``schema`` and no rows."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyspark.sql.pandas.types import to_arrow_schema

    data_columns = StructType([f for f in schema.fields if f.name != WEEK_COLUMN])
    sink = pa.BufferOutputStream()
    pq.write_table(to_arrow_schema(data_columns).empty_table(), sink)
    return sink.getvalue().to_pybytes()


def ensure_weekly_partitions(
    requests: DataFrame,
    schema: StructType,
    location_root: str,
) -> DataFrame:
    """Make sure last week's partition exists for every requested table.

    Requests without a date are left out; retries collapse to one row per
    (table, week).  Executors create what is missing, many partitions at a
    time.  Errors are raised, never swallowed; a rerun changes nothing.
    """
    empty = empty_parquet(schema)

    def create(batches):
        import pyarrow as pa

        for batch in batches:
            rows = zip(*[batch.column(c).to_pylist() for c in ("table_name", "start")])
            made = [add_week_partition(table_location(location_root, table), start, empty) for table, start in rows]
            yield pa.RecordBatch.from_pydict({"created": pa.array(made, pa.bool_())})

    plan = week_ranges(requests.filter(F.col("as_of").isNotNull())).dropDuplicates(["table_name", "start"])
    plan.select("table_name", "start").mapInArrow(create, "created boolean").write.format("noop").mode("overwrite").save()
    return plan.select("table_name", "partition_name", "start_ts", "end_ts")


def write_week_to_table(df: DataFrame, ts_col: str, as_of: str, table_path: str) -> DataFrame:
    """Write last week's rows of ``df`` into the weekly table at ``table_path``.

    Only that week's partition is replaced, and it exists afterwards even
    when the week has no rows.  Returns the week's stored rows.
    """
    spark = df.sparkSession
    start, _ = last_week_bounds(dt.date.fromisoformat(as_of))
    write_weekly(df, ts_col, table_path, as_of=as_of)
    return spark.read.parquet(table_path).filter(F.col(WEEK_COLUMN) == F.lit(start))


def write_week_to_tables(
    tables: Mapping[str, tuple[DataFrame, str]],
    as_of: str,
    location_root: str,
) -> DataFrame:
    """Apply one week's range to several tables at once.

    ``tables`` maps a table name to (rows, time column).  Each table's rows
    of the last complete week before ``as_of`` replace that week's partition
    of the table's folder under ``location_root``; the partition exists even
    when empty.  Returns one row per table: table_name, partition_name,
    start_ts, end_ts and rows_written.
    """
    start, end = last_week_bounds(dt.date.fromisoformat(as_of))
    manifests = []
    for name, (df, ts_col) in tables.items():
        week_rows = write_week_to_table(df, ts_col, as_of, table_location(location_root, name))
        manifests.append(
            week_rows.agg(F.count(F.lit(1)).alias("rows_written")).select(
                F.lit(name).alias("table_name"),
                partition_name(F.lit(name), F.lit(start)).alias("partition_name"),
                midnight_text(F.lit(start)).alias("start_ts"),
                midnight_text(F.lit(end)).alias("end_ts"),
                "rows_written",
            )
        )
    return reduce(DataFrame.unionByName, manifests)
