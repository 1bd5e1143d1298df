"""Reconciliation reports over two versions of a keyed table.

Left is the old version (production), right the new one (UAT).  All reports
start from ``pair_rows``; they differ in how a pair is compared and printed:

* ``diff_cells``: one row per differing cell (key, column_name, old, new);
* ``diff_rows``: one row per inserted (I), deleted (D) or changed (C) key,
  both sides' values side by side, plus the names of the changed columns;
* ``diff_messages`` / ``diff_column_message``: readable 'name: old → new'
  messages, ignoring case and outer spaces;
* ``diff_event_type`` / ``diff_all_event_types``: the row report with keys
  chosen per record type, for one type or for every type in a single join.

Values are compared as text unless a caller passes other comparators; a
missing side counts as all NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from tidemark.functions.compare import differs_loose, differs_null_safe
from tidemark.operators.pairing import (
    LEFT,
    RIGHT,
    pair_rows,
    present_values,
    qcol,
    require_columns,
    side,
    value_columns,
    whole_rows,
)
from tidemark.operators.quality import require_unique_keys

Differs = Callable[[Column, Column], Column]
Normalizer = Callable[[Column], Column]

ARROW = " → "  # U+2192 between the old and the new value in messages
NULL_TEXT = "NULL"
# Record types keyed by trade rather than by order.
TRADE_EVENT_TYPES = ("MEOT", "MEOF")
ORDER_KEYS = ("order_id", "order_key_date")
TRADE_KEYS = ("trade_id", "trade_key_date")
EVENT_COMPARE_COLUMNS = ("firm_roe_id", "cat_reporter_imid", "event_timestamp")


def _checked(left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> None:
    require_columns(left, [*keys, *columns], "left")
    require_columns(right, [*keys, *columns], "right")


def _canonical(df: DataFrame, c: str, as_text: bool) -> Column:
    """A column as it is compared: maps get a canonical entry order.

    Maps have no equality in Spark and print in insertion order, so their
    entries are sorted by key first; as text they print sorted, natively they
    compare as sorted entry arrays.
    """
    col = qcol(c)
    if isinstance(df.schema[c].dataType, MapType):
        entries = F.array_sort(F.map_entries(col))
        return F.map_from_entries(entries).cast("string") if as_text else entries
    return col.cast("string") if as_text else col


def _fields(df: DataFrame, columns: Sequence[str], as_text: bool) -> dict[str, Column]:
    return {c: _canonical(df, c, as_text) for c in columns}


def _compared(name: str, normalizers: Mapping[str, Normalizer] | None) -> tuple[Column, Column]:
    """The two values of a column as they are compared (normalised if asked)."""
    a, b = side(LEFT, name), side(RIGHT, name)
    fn = (normalizers or {}).get(name)
    return (fn(a), fn(b)) if fn else (a, b)


def _align_key_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Keep key types that agree; compare keys whose types differ as text.

    An implicit cast between, say, a string and a number key would fail on
    the first non-numeric value under ANSI rules.
    """
    for k in keys:
        if left.schema[k].dataType != right.schema[k].dataType:
            left = left.withColumn(k, qcol(k).cast("string"))
            right = right.withColumn(k, qcol(k).cast("string"))
    return left, right


def pair_tables(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
    as_text: bool = True,
    normalizers: Mapping[str, Normalizer] | None = None,
    unique_keys: bool = False,
    null_safe_keys: bool = False,
) -> tuple[DataFrame, list[str]]:
    """Validate both sides and pair them; returns the pairs and value columns.

    With ``unique_keys`` the comparison fails before it starts when a key is
    held by more than one row on either side, instead of multiplying pairs;
    once checked, the pairing uses a single full outer join.  With
    ``null_safe_keys`` NULL key parts match each other.

    ``columns`` defaults to every left column that is neither a key nor in
    ``exclude``.  Only raw values travel through the shuffle; normalisers
    are applied to the pairs, in one projection above the join.
    """
    keys = list(keys)
    columns = list(columns) if columns is not None else value_columns(left, keys, exclude)
    _checked(left, right, keys, columns)
    missing = [c for c in (normalizers or {}) if c not in columns]
    if missing:
        raise ValueError(f"normalisers for columns that are not compared: {missing}")
    left, right = _align_key_types(left, right, keys)
    if unique_keys:
        require_unique_keys(left, keys, "left", null_safe_keys)
        require_unique_keys(right, keys, "right", null_safe_keys)
    pairs = pair_rows(
        left,
        right,
        keys,
        _fields(left, columns, as_text),
        _fields(right, columns, as_text),
        keys_unique=unique_keys,
        null_safe_keys=null_safe_keys,
    )
    return pairs, columns


Compared = dict[str, tuple[Column, Column]]


def with_compared_values(
    pairs: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    normalizers: Mapping[str, Normalizer] | None = None,
) -> tuple[DataFrame, Compared]:
    """Add each normalised value once, as a column; map every column to its compared pair.

    Comparisons then refer to plain columns, so a normaliser (and any UDF in
    it) runs once per value however many expressions compare it.
    """
    extra, compared = [], {}
    for i, c in enumerate(columns):
        if normalizers and c in normalizers:
            a, b = _compared(c, normalizers)
            extra += [a.alias(f"_na{i}"), b.alias(f"_nb{i}")]
            compared[c] = (F.col(f"_na{i}"), F.col(f"_nb{i}"))
        else:
            compared[c] = (side(LEFT, c), side(RIGHT, c))
    if not extra:
        return pairs, compared
    return pairs.select(*[qcol(k) for k in keys], LEFT, RIGHT, *extra), compared


def cells_of_pairs(
    pairs: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    differs: Differs = differs_null_safe,
    normalizers: Mapping[str, Normalizer] | None = None,
) -> DataFrame:
    """One row per differing cell of paired rows: keys, column_name, old_value, new_value.

    Normalised values are computed first in a plain projection; ``stack``
    then turns each pair into one row per value column, carrying the raw
    values to report and the values to compare, and the filter keeps
    differing cells.  All steps are generated code.  Matched pairs whose values
    all agree are dropped first, before they are normalised or expanded.
    """
    if differs is differs_null_safe or not normalizers:  # equal values stay equal when normalised
        one_sided = F.col(LEFT).isNull() | F.col(RIGHT).isNull()
        pairs = pairs.filter(one_sided | any_differs(columns, differs))
    prepared, compared = with_compared_values(pairs, keys, columns, normalizers)
    parts = []
    for c in columns:
        cmp_a, cmp_b = compared[c]
        parts += [
            F.lit(c),
            side(LEFT, c).cast("string"),
            side(RIGHT, c).cast("string"),
            cmp_a.cast("string"),
            cmp_b.cast("string"),
        ]
    stacked = prepared.select(
        *[qcol(k) for k in keys],
        F.stack(F.lit(len(columns)), *parts).alias("column_name", "old_value", "new_value", "_a", "_b"),
    )
    return stacked.filter(differs(F.col("_a"), F.col("_b"))).drop("_a", "_b")


def diff_cells(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
    differs: Differs = differs_null_safe,
    normalizers: Mapping[str, Normalizer] | None = None,
    unique_keys: bool = False,
    null_safe_keys: bool = False,
) -> DataFrame:
    """Cell report: one row per (pair, value column) whose values differ.

    Values are compared as text after the optional per-column normalisers and
    reported raw.  A one-sided row gives a row for each non-NULL value.
    """
    pairs, columns = pair_tables(left, right, keys, columns, exclude, True, normalizers, unique_keys, null_safe_keys)
    return cells_of_pairs(pairs, keys, columns, differs, normalizers)


def _comparisons(columns: Sequence[str], normalizers, compared: Compared | None) -> Compared:
    return compared if compared is not None else {c: _compared(c, normalizers) for c in columns}


def any_differs(
    columns: Sequence[str], differs: Differs = differs_null_safe, normalizers=None, compared: Compared | None = None
) -> Column:
    """True when any value column of a pair differs."""
    pairs = _comparisons(columns, normalizers, compared)
    flags = [differs(*pairs[c]) for c in columns]
    return reduce(lambda a, b: a | b, flags) if flags else F.lit(False)


def changed_columns(
    columns: Sequence[str], differs: Differs = differs_null_safe, normalizers=None, compared: Compared | None = None
) -> Column:
    """Comma-joined names of the differing columns, in column order ('' if none)."""
    pairs = _comparisons(columns, normalizers, compared)
    return F.concat_ws(",", *[F.when(differs(*pairs[c]), F.lit(c)) for c in columns])


def diff_code(
    columns: Sequence[str], differs: Differs = differs_null_safe, normalizers=None, compared: Compared | None = None
) -> Column:
    """'I' right only, 'D' left only, 'C' changed, 'N' unchanged."""
    return (
        F.when(F.col(LEFT).isNull(), F.lit("I"))
        .when(F.col(RIGHT).isNull(), F.lit("D"))
        .when(any_differs(columns, differs, normalizers, compared), F.lit("C"))
        .otherwise(F.lit("N"))
    )


def _key_values(keys: Sequence[str]) -> list[Column]:
    return [qcol(k) for k in keys]


def _side_by_side(columns: Sequence[str]) -> list[Column]:
    out = []
    for c in columns:
        out.append(side(LEFT, c).alias(f"left_{c}"))
        out.append(side(RIGHT, c).alias(f"right_{c}"))
    return out


def rows_of_pairs(
    pairs: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    with_changed_columns: bool = False,
    differs: Differs = differs_null_safe,
    normalizers: Mapping[str, Normalizer] | None = None,
) -> DataFrame:
    """Row report of paired rows; unchanged pairs are dropped."""
    prepared, compared = with_compared_values(pairs, keys, columns, normalizers)
    head = [diff_code(columns, differs, compared=compared).alias("diff")]
    if with_changed_columns:
        head.append(changed_columns(columns, differs, compared=compared).alias("changed_columns"))
    return (
        prepared.select(*head, *_key_values(keys), *_side_by_side(columns))
        .filter(F.col("diff") != "N")
    )


def diff_rows(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
    with_changed_columns: bool = False,
    as_text: bool = True,
    differs: Differs = differs_null_safe,
    normalizers: Mapping[str, Normalizer] | None = None,
    unique_keys: bool = False,
    null_safe_keys: bool = False,
) -> DataFrame:
    """Row report: diff code, keys, then left_X and right_X per value column.

    With ``as_text=False`` the native types are compared.  With
    ``with_changed_columns`` a comma-joined list of differing names follows
    the code; for D and I rows it lists the present side's non-NULL columns.
    """
    pairs, columns = pair_tables(left, right, keys, columns, exclude, as_text, normalizers, unique_keys, null_safe_keys)
    return rows_of_pairs(pairs, keys, columns, with_changed_columns, differs, normalizers)


def message(name: str, old: Column, new: Column) -> Column:
    """'name: old → new' with NULL written as 'NULL'."""
    return F.concat(
        F.lit(f"{name}: "),
        F.coalesce(old, F.lit(NULL_TEXT)),
        F.lit(ARROW),
        F.coalesce(new, F.lit(NULL_TEXT)),
    )


def diff_messages(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Per differing pair, the array of messages of its differing columns.

    Columns are compared ignoring case and outer spaces; messages show raw
    values, in column order.  Pairs without differences are omitted.
    """
    pairs, columns = pair_tables(left, right, keys, columns, exclude)
    msgs = [
        (differs_loose(side(LEFT, c), side(RIGHT, c)), message(c, side(LEFT, c), side(RIGHT, c)))
        for c in columns
    ]
    return whole_rows(pairs.select(*_key_values(keys), present_values(msgs).alias("differences"))).filter(F.size("differences") > 0)


def diff_column_message(left: DataFrame, right: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """One message per pair whose ``column`` differs, ignoring case and outer spaces."""
    pairs, _ = pair_tables(left, right, keys, [column])
    a, b = side(LEFT, column), side(RIGHT, column)
    return pairs.filter(differs_loose(a, b)).select(*_key_values(keys), message(column, a, b).alias("difference"))


def keys_for_event_type(event_type: str) -> tuple[str, str]:
    """Trade events (MEOT, MEOF) are keyed by trade; all others by order."""
    return TRADE_KEYS if event_type in TRADE_EVENT_TYPES else ORDER_KEYS


def diff_event_type(
    prod: DataFrame,
    dev: DataFrame,
    event_type: str,
    compare: Sequence[str] = EVENT_COMPARE_COLUMNS,
    normalizers: Mapping[str, Normalizer] | None = None,
) -> DataFrame:
    """Row report with changed column names for one record type.

    Both sides keep rows whose ``event_type`` equals the type (the filter
    reaches the Parquet scan); the key is chosen from the type at plan time.
    """
    keys = list(keys_for_event_type(event_type))
    lhs = prod.filter(F.col("event_type") == event_type)
    rhs = dev.filter(F.col("event_type") == event_type)
    return diff_rows(lhs, rhs, keys, compare, with_changed_columns=True, normalizers=normalizers)


def diff_all_event_types(
    prod: DataFrame,
    dev: DataFrame,
    compare: Sequence[str] = EVENT_COMPARE_COLUMNS,
    normalizers: Mapping[str, Normalizer] | None = None,
) -> DataFrame:
    """The per-type row report for every non-NULL event type, in one join.

    Instead of a job per type, the key becomes (event_type, key1, key2) where
    the key parts are the trade or order columns as the type demands.  The
    key pair a type does not use is NULL in the output.
    """
    is_trade = F.col("event_type").isin(*TRADE_EVENT_TYPES)

    def keyed(df: DataFrame) -> DataFrame:
        return df.filter(F.col("event_type").isNotNull()).select(
            "event_type",
            F.when(is_trade, F.col(TRADE_KEYS[0])).otherwise(F.col(ORDER_KEYS[0])).alias("_key1"),
            F.when(is_trade, F.col(TRADE_KEYS[1])).otherwise(F.col(ORDER_KEYS[1])).alias("_key2"),
            *[qcol(c) for c in compare],
        )

    keys = ["event_type", "_key1", "_key2"]
    report = diff_rows(keyed(prod), keyed(dev), keys, compare, with_changed_columns=True, normalizers=normalizers)
    trade = F.col("event_type").isin(*TRADE_EVENT_TYPES)
    return report.select(
        "event_type",
        "diff",
        "changed_columns",
        F.when(~trade, F.col("_key1")).alias(ORDER_KEYS[0]),
        F.when(~trade, F.col("_key2")).alias(ORDER_KEYS[1]),
        F.when(trade, F.col("_key1")).alias(TRADE_KEYS[0]),
        F.when(trade, F.col("_key2")).alias(TRADE_KEYS[1]),
        *[F.col(f"{s}_{c}") for c in compare for s in ("left", "right")],
    )
