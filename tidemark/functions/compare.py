"""Predicates that say whether two values differ.

All return a Column of booleans and accept column names or Columns.  They are
plain Catalyst expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def differs_null_safe(a: ColumnOrName, b: ColumnOrName) -> Column:
    """True when the values differ or exactly one is NULL; two NULLs are equal.

    Never NULL, and symmetric in its arguments.
    """
    return ~_col(a).eqNullSafe(_col(b))


def differs_or_null(a: ColumnOrName, b: ColumnOrName) -> Column:
    """True unless both values are non-NULL and equal; two NULLs differ."""
    return F.coalesce(_col(a) != _col(b), F.lit(True))


def loose_text(c: ColumnOrName) -> Column:
    """Lower-cased text without leading and trailing U+0020 spaces.

    Only the plain space is stripped; tabs and no-break spaces stay.
    """
    return F.btrim(F.lower(_col(c)), F.lit(" "))


def differs_loose(a: ColumnOrName, b: ColumnOrName) -> Column:
    """differs_null_safe after lower-casing and stripping outer spaces."""
    return differs_null_safe(loose_text(a), loose_text(b))


def equal_or_null(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Three-valued equality: NULL when either side is NULL."""
    return _col(a) == _col(b)
