"""Column shaping: text casts and column order."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.compare import equal_or_null
from tidemark.operators.pairing import qcol

Normalizer = Callable[[Column], Column]


def cast_all_string(df: DataFrame) -> DataFrame:
    """Every column cast to string, keeping names and order, in one projection.

    Timestamps print as 'yyyy-MM-dd HH:mm:ss' plus a fraction without
    trailing zeros when it is not zero; NULL stays NULL.
    """
    return df.select(*[qcol(c).cast("string").alias(c) for c in df.columns])


def columns_first(df: DataFrame, *names: str) -> DataFrame:
    """Move ``names`` to the front, keeping the other columns in their order."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown column(s) {missing}")
    rest = [c for c in df.columns if c not in names]
    return df.select(*[qcol(c) for c in [*names, *rest]])


def sort_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Order a finished report by its keys, ascending as text, NULLs first.

    Sorting belongs on the report: a sort before a join is thrown away.
    """
    return df.orderBy(*[qcol(k).asc_nulls_first() for k in keys])


def column_rule(rules: Mapping[str, Normalizer], name_col: str = "column_name") -> Normalizer:
    """A normaliser that picks its rule by the row's compared-column name.

    Names are matched exactly; rows naming no rule keep their values.
    """

    def apply(value: Column) -> Column:
        out = None
        for name, fn in rules.items():
            cond = F.col(name_col) == F.lit(name)
            out = F.when(cond, fn(value)) if out is None else out.when(cond, fn(value))
        return value if out is None else out.otherwise(value)

    return apply


def normalize_where(
    df: DataFrame,
    rules: Mapping[str, Normalizer],
    value_cols: Sequence[str] = ("production", "uat"),
    name_col: str = "column_name",
) -> DataFrame:
    """Add ``<col>_normalized`` for each value column of a long comparison table.

    The rule is chosen by ``name_col``; other rows pass through unchanged.
    One projection, no shuffle.
    """
    rule = column_rule(rules, name_col)
    return df.withColumns({f"{c}_normalized": rule(qcol(c)) for c in value_cols})


def equal_after_normalize(df: DataFrame, a: str, b: str, fn: Normalizer, flag: str = "is_equal") -> DataFrame:
    """Add normalised copies of ``a`` and ``b`` and a three-valued equality flag.

    The flag is NULL when either normalised value is NULL.
    """
    out = df.withColumns({f"{a}_normalized": fn(qcol(a)), f"{b}_normalized": fn(qcol(b))})
    return out.withColumn(flag, equal_or_null(F.col(f"{a}_normalized"), F.col(f"{b}_normalized")))
