"""How the differences between two tables came and went over weekly runs.

Rows carry the time at which they landed.  A weekly run compares the latest
rows that had landed by then.  Instead of comparing the tables once per week,
each key's rows become versions, valid from the run that first sees them
until the next version.  The versions of both sides are laid over each other,
every span of time in which neither changes is compared once, and spans that
touch are joined.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.weeks import week_start
from tidemark.operators.diff import Normalizer, cells_of_pairs
from tidemark.operators.pairing import LEFT, RIGHT, qcol, require_columns, value_columns
from tidemark.operators.upsert import latest_per_key

FROM, UNTIL = "_from", "_until"


def next_run(landed: Column) -> Column:
    """The date of the first run that sees a row: the Sunday after it landed.

    A run at Sunday 00:00 sees what landed before, so a row of that very
    moment waits a week.
    """
    return F.date_add(week_start(landed), 7)


def versions(df: DataFrame, key: str, landed: str, columns: Sequence[str], name: str) -> DataFrame:
    """The latest row of each key by the runs that see a new one: ``key``, ``_from`` and its values in a struct ``name``.

    However often a key lands in a week, one row is left of it, after partial
    aggregation.
    """
    seen = df.filter(qcol(key).isNotNull() & qcol(landed).isNotNull()).withColumn(FROM, next_run(qcol(landed)))
    latest = latest_per_key(seen, [key, FROM], [landed])
    return latest.select(qcol(key), FROM, F.struct(*[qcol(c).cast("string").alias(c) for c in columns]).alias(name))


def overlaid(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Spans in which no side of a key changes: ``key``, ``_from``, ``_until`` (NULL: still lasting), ``_l`` and ``_r``.

    A key has one row for each week in which it landed, so no key is large.
    Both sides come grouped by key and week, so joining them moves no row.
    """
    changes = left.join(right, [key, FROM], "full")
    in_time = Window.partitionBy(qcol(key)).orderBy(FROM)
    held = {side: F.last(side, ignorenulls=True).over(in_time) for side in (LEFT, RIGHT)}
    return changes.withColumns({UNTIL: F.lead(FROM).over(in_time), **held})


def difference_history(
    left: DataFrame,
    right: DataFrame,
    key: str,
    landed: str,
    normalizers: Mapping[str, Normalizer] | None = None,
) -> DataFrame:
    """When each cell began to differ, and at which run it no longer did.

    There is a run every Sunday, the last after the greatest landing time of
    both tables.  One row per cell and unbroken series of runs at which its
    sides differ: ``key``, ``column_name``, ``opened_on``, ``resolved_on``
    (NULL if the last run still finds it), ``runs_open``, and ``old_value`` and
    ``new_value`` as of the series' last run.  A side that hasn't landed counts
    as NULL.  Rows without a key or a landing time are left out.  Exact copies
    change nothing.
    """
    columns = value_columns(left, [key, landed])
    for df, side in ((left, "left"), (right, "right")):
        require_columns(df, [key, landed, *columns], side)
    last_run = left.select(landed).union(right.select(landed)).agg(next_run(F.max(landed))).first()[0]
    spans = overlaid(versions(left, key, landed, columns, LEFT), versions(right, key, landed, columns, RIGHT), key)
    cells = cells_of_pairs(spans, [key, FROM, UNTIL], columns, normalizers=normalizers)

    in_time = Window.partitionBy(qcol(key), "column_name").orderBy(FROM)
    opens = ~F.lag(UNTIL).over(in_time).eqNullSafe(F.col(FROM))
    series = cells.withColumn("_opens", opens.cast("int")).withColumn("_series", F.sum("_opens").over(in_time))
    merged = series.groupBy(qcol(key), "column_name", "_series").agg(
        F.min(FROM).alias("opened_on"), F.max(F.struct(FROM, UNTIL, "old_value", "new_value")).alias("_last")
    )
    resolved = F.col("_last").getField(UNTIL)
    weeks = F.datediff(F.coalesce(resolved, F.date_add(F.lit(last_run), 7)), "opened_on") / 7
    return merged.select(
        qcol(key), "column_name", "opened_on", resolved.alias("resolved_on"), weeks.cast("long").alias("runs_open"), "_last.old_value", "_last.new_value"
    )
