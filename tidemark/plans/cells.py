"""Jobs over the long comparison table of paired production/UAT values.

``comparison_cells`` holds one field of one order per row: order_id,
column_name, production, uat and an optional analyst verdict.  These jobs
flag differences and add normalised copies of both sides so that formatting
alone is not mistaken for change.  Those are single projections without a
shuffle.  Others score the rules and learn from the verdicts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.compare import differs_loose, differs_null_safe, differs_or_null
from tidemark.functions.normalize import (
    canonical_decimal,
    normalize_text,
    pad_fraction,
    pad_sort_tokens,
    strip_six_zeros,
    strip_token_zeros,
    strip_zero_fraction,
    to_ascii,
    trim_fraction_zeros,
)
from tidemark.io import fresh_dir, output_dir, read_table
from tidemark.operators.columns import column_rule, equal_after_normalize, normalize_where
from tidemark.operators.triage import differing_pairs, save_triage, score_triage, train_triage
from tidemark.sinks import store_table

CELLS = "comparison_cells"
LEG_DETAILS = "legDetails"

# Rule per compared column; other names pass unchanged.
COLUMN_RULES: dict[str, Callable[[Column], Column]] = {
    LEG_DETAILS: strip_token_zeros,
    "price": canonical_decimal,
    "eventTimestamp": pad_fraction,
}


def cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comparison table as stored."""
    return read_table(spark, tables_dir, CELLS)


def flag_differences(df: DataFrame, differs) -> DataFrame:
    """order_id, column_name, production, uat and a ``differs`` flag."""
    return df.select("order_id", "column_name", "production", "uat", differs("production", "uat").alias("differs"))


def differs_null_safe_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag pairs that differ, two NULLs counting as equal."""
    return flag_differences(cells(spark, tables_dir), differs_null_safe)


def differs_or_null_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag pairs that differ or hold any NULL, two NULLs included."""
    return flag_differences(cells(spark, tables_dir), differs_or_null)


def differs_loose_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag pairs that differ after ignoring case and outer spaces."""
    return flag_differences(cells(spark, tables_dir), differs_loose)


def normalized_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long table with both sides normalised by the compared column's rule."""
    table = normalize_where(cells(spark, tables_dir), COLUMN_RULES)
    return table.select("order_id", "column_name", "production_normalized", "uat_normalized")


def price_equality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices compared as canonical decimals."""
    prices = cells(spark, tables_dir).filter(F.col("column_name") == "price")
    return equal_after_normalize(prices, "production", "uat", canonical_decimal).select(
        "order_id", "production", "uat", "production_normalized", "uat_normalized", "is_equal"
    )


def _leg_check(spark: SparkSession, tables_dir: str, fn: Callable[[Column], Column]) -> DataFrame:
    table = cells(spark, tables_dir).select("order_id", "column_name", "production", "uat")
    return equal_after_normalize(table, "production", "uat", column_rule({LEG_DETAILS: fn}))


def legdetails_equality_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leg details compared after removing a final all-zero fraction."""
    return _leg_check(spark, tables_dir, strip_zero_fraction)


def legdetails_six_zeros_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leg details compared after removing one final '.000000'."""
    return _leg_check(spark, tables_dir, strip_six_zeros)


def legdetails_canonical_decimal_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leg details compared as canonical decimals (lists stay as they are)."""
    return _leg_check(spark, tables_dir, canonical_decimal)


def legdetails_token_zeros_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leg lists compared without trailing pipes and per-token '.000000'."""
    return _leg_check(spark, tables_dir, strip_token_zeros)


def legdetails_sorted_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leg lists compared as sorted token lists with padded integer tokens."""
    return _leg_check(spark, tables_dir, pad_sort_tokens)


def _all_rows_check(spark: SparkSession, tables_dir: str, fn: Callable[[Column], Column]) -> DataFrame:
    table = cells(spark, tables_dir).select("order_id", "column_name", "production", "uat")
    out = equal_after_normalize(table, "production", "uat", fn)
    return out.select("order_id", "column_name", "production_normalized", "uat_normalized", "is_equal")


def text_normalized_equality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values compared after trimming, collapsing white space and NFKC."""
    return _all_rows_check(spark, tables_dir, normalize_text)


def ascii_equality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values compared after deleting every non-ASCII character."""
    return _all_rows_check(spark, tables_dir, to_ascii)


def handling_time_equality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Handling times compared after trimming trailing fraction zeros."""
    times = cells(spark, tables_dir).filter(F.col("column_name") == "handlingTime")
    out = equal_after_normalize(times, "production", "uat", trim_fraction_zeros)
    return out.select(
        "order_id",
        "production",
        "uat",
        "production_normalized",
        "uat_normalized",
        F.col("is_equal").alias("are_equal"),
    )


# Every normalisation rule, under the name of the job that applies it.
RULES: dict[str, Callable[[Column], Column]] = {
    "legdetails_equality_check": strip_zero_fraction,
    "legdetails_six_zeros_check": strip_six_zeros,
    "legdetails_canonical_decimal_check": canonical_decimal,
    "legdetails_token_zeros_check": strip_token_zeros,
    "legdetails_sorted_tokens": pad_sort_tokens,
    "text_normalized_equality": normalize_text,
    "ascii_equality": to_ascii,
    "handling_time_equality": trim_fraction_zeros,
    "event_timestamp_nanos": pad_fraction,
}


def formatting_rule_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column and rule, the differences that the rule removes and what analysts called them.

    A good rule for a column removes many differences labelled 'format' and
    none labelled 'real'.  All rules are counted in one pass, combined before
    the shuffle.
    """
    differing = cells(spark, tables_dir).filter(F.col("production") != F.col("uat"))
    equal = {name: (rule(F.col("production")) == rule(F.col("uat"))).alias(name) for name, rule in RULES.items()}
    flags = differing.select("column_name", "reviewer_label", *equal.values())
    label = F.col("reviewer_label")
    scores = [
        F.struct(
            F.lit(name).alias("rule"),
            F.count(F.lit(1)).alias("differing"),
            F.count_if(F.col(name)).alias("made_equal"),
            F.count_if(F.col(name) & (label == "format")).alias("format_made_equal"),
            F.count_if(F.col(name) & (label == "real")).alias("real_made_equal"),
        )
        for name in RULES
    ]
    return flags.groupBy("column_name").agg(F.array(*scores).alias("scores")).select("column_name", F.inline("scores"))


def mismatch_triage_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on analyst verdicts, store the model, and score every differing pair.

    The scored rows are stored as a table and returned from storage.
    """
    table = cells(spark, tables_dir)
    model = train_triage(table)
    save_triage(model, output_dir(spark, tables_dir, "models", "mismatch_triage"))
    scored = score_triage(model, differing_pairs(table)).select(
        "order_id", "column_name", "production", "uat", "predicted_label", "p_real"
    )
    return store_table(scored, fresh_dir(spark, "reports", "mismatch_triage"))
