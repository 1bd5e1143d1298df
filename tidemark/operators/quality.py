"""Data-quality checks: repeated keys, repeated rows and rule validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.pairing import present_values, qcol


def exact_duplicates(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Distinct rows occurring two or more times, with their number of copies.

    Rows are equal when every column is equal, NULL matching NULL.  The
    aggregation is partial, so copies collapse before the shuffle.
    """
    return (
        df.groupBy(*[qcol(c) for c in df.columns])
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) >= 2)
    )


def row_fingerprint(columns: Sequence[str]) -> Column:
    """SHA-256 (32 bytes) of all columns, encoded so that distinct rows differ.

    Each value is written as its text length, ':' and its text; NULL is '-'.
    Two rows share a fingerprint exactly when they are equal, barring a
    SHA-256 collision.
    """
    parts = [
        F.when(qcol(c).isNull(), F.lit("-")).otherwise(
            F.concat(F.length(qcol(c).cast("string")).cast("string"), F.lit(":"), qcol(c).cast("string"))
        )
        for c in columns
    ]
    return F.unhex(F.sha2(F.concat_ws(",", *parts), 256))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys held by two or more rows: keys, row_count and distinct_rows.

    Whole rows are counted first, so copies collapse before the shuffle; then
    the distinct rows of each key.  A key with many rows never lands in one
    task before aggregation.
    """
    per_row = df.groupBy(*[qcol(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(*[qcol(k) for k in keys])
        .agg(F.sum("_n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("row_count") >= 2)
    )


def require_unique_keys(df: DataFrame, keys: Sequence[str], side: str = "input", null_safe: bool = False) -> None:
    """Raise when any key of ``df`` is held by more than one row.

    Rows with a NULL key part match nothing and may repeat, unless
    ``null_safe`` says that NULLs match each other.
    """
    rows = df if null_safe else df.dropna(subset=list(keys))
    dupes = rows.groupBy(*[qcol(k) for k in keys]).count().filter(F.col("count") > 1)
    if not dupes.isEmpty():
        example = dupes.first()
        raise ValueError(f"{side} has repeated keys {list(keys)}, e.g. {example.asDict()}")


def failed_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    """Names of the rules whose condition is not true, in rule order.

    Each rule is (name, condition that holds for a valid row); a NULL
    condition counts as failed.
    """
    return present_values([(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in rules])
