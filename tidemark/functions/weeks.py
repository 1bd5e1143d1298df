"""Sunday-aligned weeks.

A week runs from Sunday 00:00 to the next Sunday 00:00, end excluded.  All
functions are native date expressions and ignore time zones: they work on
DATE values or on the date part of TIMESTAMP_NTZ values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(d: ColumnOrName, strict: bool = False) -> Column:
    """The Sunday on or before a date; with ``strict`` the Sunday before it.

    ``dayofweek`` is 1 on Sunday, so the plain form steps back
    ``dayofweek - 1`` days; ``weekday`` is 6 on Sunday, so the strict form
    steps back ``weekday + 1`` days, a full week from a Sunday.
    """
    d = F.to_date(_col(d))
    if strict:
        return F.date_sub(d, F.weekday(d) + 1)
    return F.date_sub(d, F.dayofweek(d) - 1)


def week_window(ts: ColumnOrName) -> Column:
    """Tumbling Sunday-to-Sunday window of a timestamp, for streaming aggregations.

    Windows count from 1970-01-01, a Thursday; a start offset of three days
    moves their edges to Sunday 00:00.  Its ``start`` equals ``week_start``.
    """
    return F.window(_col(ts), "7 days", "7 days", "3 days")


def last_week_end(as_of: ColumnOrName) -> Column:
    """End (exclusive) of the last complete week before ``as_of``."""
    return week_start(as_of)


def last_week_start(as_of: ColumnOrName) -> Column:
    """Start of the last complete week before ``as_of``."""
    return F.date_sub(last_week_end(as_of), 7)


def last_week_range(as_of: ColumnOrName) -> Column:
    """struct<start_ts, end_ts> of the last complete week, as 'YYYY-MM-DD 00:00:00'."""
    return F.struct(
        midnight_text(last_week_start(as_of)).alias("start_ts"),
        midnight_text(last_week_end(as_of)).alias("end_ts"),
    )


def midnight_text(d: ColumnOrName) -> Column:
    """A date written 'YYYY-MM-DD 00:00:00'."""
    return F.concat(F.date_format(_col(d), "yyyy-MM-dd"), F.lit(" 00:00:00"))


def partition_name(table: ColumnOrName, start: ColumnOrName) -> Column:
    """'<table>_YYYY_MM_DD' from a table name and a week start."""
    return F.concat(_col(table), F.lit("_"), F.date_format(_col(start), "yyyy_MM_dd"))


def compact_time(text: ColumnOrName) -> Column:
    """TIMESTAMP_NTZ of a 'yyyyMMddTHHmmss' prefix, NULL when it is no valid time.

    Only the first fifteen characters are read and any fraction is ignored.
    Invalid dates such as February 30 give NULL.
    """
    t = _col(text)
    head = F.substring(t, 1, 15)

    def part(pos: int, length: int) -> Column:
        return F.substring(head, pos, length).try_cast("int")

    # make_timestamp rolls a second of 60 into the next minute; reject it.
    shaped = head.rlike(r"^[0-9]{8}T[0-9]{6}$") & (part(14, 2) < 60)
    return F.when(
        shaped,
        F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2), part(14, 2)),
    )


def last_week_bounds(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """(start, end) of the last complete week before a date, in plain Python.

    For parameters of a job, where a Spark expression is not needed.
    """
    end = as_of - dt.timedelta(days=(as_of.weekday() + 1) % 7)
    return end - dt.timedelta(days=7), end
