"""Production against UAT reconciliation jobs over the order-event tables.

Production (``prod_order_events``) is the old side and UAT
(``uat_order_events``) the new one.  Event reports are keyed by the event id
``firm_roe_id`` and compare every other column except the landing time
``ingest_ts``; per-type reports key trade events by trade and all others by
order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.normalize import canonical_decimal, normalize_text, pad_fraction, strip_token_zeros
from tidemark.functions.weeks import week_start
from tidemark.io import fresh_dir, output_dir, read_table
from tidemark.operators.diff import (
    ORDER_KEYS,
    TRADE_EVENT_TYPES,
    TRADE_KEYS,
    any_differs,
    diff_all_event_types,
    diff_cells,
    diff_column_message,
    diff_event_type,
    diff_messages,
    diff_rows,
    pair_tables,
)
from tidemark.operators.columns import sort_by_keys
from tidemark.operators.history import difference_history
from tidemark.operators.keys import key_candidates
from tidemark.operators.likeness import pair_by_likeness
from tidemark.operators.minimal_keys import minimal_keys
from tidemark.operators.pairing import LEFT, RIGHT, side, whole_rows
from tidemark.operators.ranges import diff_rows_in_ranges
from tidemark.operators.surplus import diff_one_to_one
from tidemark.operators.weekly import replace_week
from tidemark.sinks import store_table

PROD = "prod_order_events"
UAT = "uat_order_events"
EVENT_KEY = ["firm_roe_id"]
LANDING_TIME = "ingest_ts"

# Per-column normalisers for the formatting-blind event diff.
EVENT_NORMALIZERS = {
    "order_key_date": pad_fraction,
    "trade_key_date": pad_fraction,
    "event_timestamp": pad_fraction,
    "price": canonical_decimal,
    "quantity": canonical_decimal,
    "leg_details": strip_token_zeros,
    "symbol": normalize_text,
}


def event_sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Production and UAT event tables."""
    return read_table(spark, tables_dir, PROD), read_table(spark, tables_dir, UAT)


def event_cell_diff(prod: DataFrame, uat: DataFrame, normalizers=None) -> DataFrame:
    """Cell report of two event tables keyed by event id."""
    return diff_cells(prod, uat, EVENT_KEY, exclude=[LANDING_TIME], normalizers=normalizers)


def order_event_cell_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every differing cell between production and UAT events, stored as a table."""
    prod, uat = event_sides(spark, tables_dir)
    return store_table(event_cell_diff(prod, uat), fresh_dir(spark, "reports", "order_event_cell_diff"))


def sorted_event_cell_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event cell report ordered by event id, as analysts read it."""
    prod, uat = event_sides(spark, tables_dir)
    return sort_by_keys(event_cell_diff(prod, uat), EVENT_KEY)


def order_event_row_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserted, deleted and changed events with both sides' values, stored."""
    prod, uat = event_sides(spark, tables_dir)
    report = diff_rows(prod, uat, EVENT_KEY, exclude=[LANDING_TIME])
    return store_table(report, fresh_dir(spark, "reports", "order_event_row_diff"))


def order_event_row_diff_in_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same report, made only from the days and ranges of event ids that differ, stored."""
    prod, uat = event_sides(spark, tables_dir)
    report = diff_rows_in_ranges(prod, uat, EVENT_KEY, exclude=[LANDING_TIME], range_of=F.substring("firm_roe_id", 1, 8))
    return store_table(report, fresh_dir(spark, "reports", "order_event_row_diff_in_ranges"))


def order_event_one_to_one_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus and changed events, each reported once although event ids repeat, stored."""
    prod, uat = event_sides(spark, tables_dir)
    report = diff_one_to_one(prod, uat, EVENT_KEY, LANDING_TIME, EVENT_NORMALIZERS)
    return store_table(report, fresh_dir(spark, "reports", "order_event_one_to_one_diff"))


def order_event_changed_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reported event, the comma-joined names of its differing columns."""
    prod, uat = event_sides(spark, tables_dir)
    report = diff_rows(prod, uat, EVENT_KEY, exclude=[LANDING_TIME], with_changed_columns=True)
    return report.select("diff", "firm_roe_id", "changed_columns")


def order_event_diff_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable messages per differing event pair, ignoring case and outer spaces."""
    prod, uat = event_sides(spark, tables_dir)
    return diff_messages(prod, uat, EVENT_KEY, exclude=[LANDING_TIME])


def symbol_message_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One message per event pair whose symbol differs, ignoring case and outer spaces."""
    prod, uat = event_sides(spark, tables_dir)
    return diff_column_message(prod, uat, EVENT_KEY, "symbol")


def order_event_type_diff(spark: SparkSession, tables_dir: str, event_type: str = "MEOT") -> DataFrame:
    """Row report for one event type, keys chosen by the type, stored."""
    prod, uat = event_sides(spark, tables_dir)
    report = diff_event_type(prod, uat, event_type)
    return store_table(report, fresh_dir(spark, "reports", f"order_event_type_diff_{event_type}"))


def normalized_event_type_diff(spark: SparkSession, tables_dir: str, event_type: str = "MEOT") -> DataFrame:
    """Per-type row report comparing event times at nine fraction digits, stored."""
    prod, uat = event_sides(spark, tables_dir)
    report = diff_event_type(prod, uat, event_type, normalizers={"event_timestamp": pad_fraction})
    return store_table(report, fresh_dir(spark, "reports", f"normalized_event_type_diff_{event_type}"))


def all_event_types_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row report of every event type, each with its own keys, as one stored table."""
    prod, uat = event_sides(spark, tables_dir)
    return store_table(diff_all_event_types(prod, uat), fresh_dir(spark, "reports", "all_event_types_diff"))


def diff_code_summary_by_event_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (event type, diff code) of the all-types report."""
    prod, uat = event_sides(spark, tables_dir)
    return whole_rows(diff_all_event_types(prod, uat)).groupBy("event_type", "diff").agg(F.count(F.lit(1)).alias("rows"))


def normalized_event_cell_diff(prod: DataFrame, uat: DataFrame) -> DataFrame:
    """Cell report after normalising times, numbers, leg lists and symbols."""
    return event_cell_diff(prod, uat, normalizers=EVENT_NORMALIZERS)


def normalized_order_event_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Formatting-blind event cell report, stored as a table."""
    prod, uat = event_sides(spark, tables_dir)
    return store_table(normalized_event_cell_diff(prod, uat), fresh_dir(spark, "reports", "normalized_order_event_diff"))


def id_week_start(event_id):
    """Week of the 'yyyyMMdd' date that starts an event id; NULL if it is no date."""
    day = F.try_to_date(F.substring(event_id, 1, 8), "yyyyMMdd")
    return week_start(day)


def reconciliation_weekly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Formatting-blind cell report stored by Sunday-aligned event week.

    Rewriting the report replaces the weeks that the events cover, also those
    without differences now, and no others.  It is one table that is updated
    in place, so results returned earlier show the replaced weeks.
    """
    prod, uat = event_sides(spark, tables_dir)
    report = normalized_event_cell_diff(prod, uat).withColumn("week_start", id_week_start(F.col("firm_roe_id")))
    report = store_table(report, fresh_dir(spark, "reports", "reconciliation_weekly_report"))
    path = output_dir(spark, tables_dir, "reports", "reconciliation_weekly_report")
    stored = store_table(report, path, partition_by=["week_start"], replace_partitions_only=True, rebalance=True)
    weeks = prod.select("firm_roe_id").union(uat.select("firm_roe_id")).select(id_week_start(F.col("firm_roe_id")).alias("week_start"))
    # As many as there are weeks in the calendar of the events.
    covered = {r[0] for r in weeks.distinct().collect()} - {r[0] for r in report.select("week_start").distinct().collect()}
    stale = covered & {r[0] for r in stored.select("week_start").distinct().collect()}
    for start in stale:
        replace_week(report.limit(0), path, start)
    return stored.sparkSession.read.schema(stored.schema).parquet(path) if stale else stored


def reconciliation_break_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each differing cell opened over weekly runs, and when late or corrected events resolved it, stored."""
    prod, uat = event_sides(spark, tables_dir)
    history = difference_history(prod, uat, "firm_roe_id", LANDING_TIME, EVENT_NORMALIZERS)
    return store_table(history, fresh_dir(spark, "reports", "reconciliation_break_history"))


def mismatch_counts_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differing cells and distinct affected events per column."""
    prod, uat = event_sides(spark, tables_dir)
    return (
        event_cell_diff(prod, uat)
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("mismatches"), F.count_distinct("firm_roe_id").alias("events"))
    )


def mismatch_rate_by_reporter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched, changed and one-sided event pairs per reporting firm.

    A pair belongs to the production row's firm, or the UAT row's when there
    is no production row.  The aggregation is partial, so a firm holding a
    large share of rows does not overload one task.
    """
    prod, uat = event_sides(spark, tables_dir)
    pairs, columns = pair_tables(prod, uat, EVENT_KEY, exclude=[LANDING_TIME])
    has_l, has_r = F.col(LEFT).isNotNull(), F.col(RIGHT).isNotNull()
    paired = has_l & has_r
    changed = paired & any_differs(columns)
    group = F.when(has_l, side(LEFT, "cat_reporter_imid")).otherwise(side(RIGHT, "cat_reporter_imid"))

    def tally(flag):
        return F.sum(F.when(flag, 1).otherwise(0)).cast("bigint")

    return (
        whole_rows(pairs).select(group.alias("cat_reporter_imid"), paired.alias("p"), changed.alias("c"), has_l.alias("hl"), has_r.alias("hr"))
        .groupBy("cat_reporter_imid")
        .agg(
            tally(F.col("p")).alias("pairs"),
            tally(F.col("c")).alias("changed_pairs"),
            tally(F.col("hl") & ~F.col("hr")).alias("left_only"),
            tally(F.col("hr") & ~F.col("hl")).alias("right_only"),
        )
        .withColumn("change_rate", F.when(F.col("pairs") > 0, F.col("changed_pairs") / F.col("pairs")))
    )


def normalized_mismatch_rate_by_reporter_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of event pairs that still differ after normalisation, per firm and event week.

    It tells real drift in a firm's reports from changes of format.  Pairs
    belong to the production row's firm and to the week of the date in the
    event id; both may be NULL.
    """
    prod, uat = event_sides(spark, tables_dir)
    pairs, columns = pair_tables(prod, uat, EVENT_KEY, exclude=[LANDING_TIME])
    paired = pairs.filter(F.col(LEFT).isNotNull() & F.col(RIGHT).isNotNull())
    differs = any_differs(columns, normalizers=EVENT_NORMALIZERS)
    return (
        paired.select(
            side(LEFT, "cat_reporter_imid").alias("cat_reporter_imid"),
            id_week_start(F.col("firm_roe_id")).alias("week_start"),
            differs.cast("int").alias("differs"),
        )
        .groupBy("cat_reporter_imid", "week_start")
        .agg(F.count(F.lit(1)).alias("pairs"), F.sum("differs").alias("differing_pairs"))
        .withColumn("difference_rate", F.col("differing_pairs") / F.col("pairs"))
    )


def _event_second():
    """Event time to the second, the same in both systems' formats."""
    return F.substring("event_timestamp", 1, 15).alias("second")


def reissued_event_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that UAT reports under a new id, which a diff by id shows as deleted and inserted.

    Ids that only one side has match when type, order (or trade) and second
    agree.  Ambiguous matches are reported too, with ``is_unique`` false.
    """
    prod, uat = event_sides(spark, tables_dir)

    def only_in(own: DataFrame, other: DataFrame, name: str) -> DataFrame:
        is_trade = F.col("event_type").isin(*TRADE_EVENT_TYPES)
        keys = [F.when(is_trade, F.col(t)).otherwise(F.col(o)).alias(k) for t, o, k in zip(TRADE_KEYS, ORDER_KEYS, ("key_id", "key_date"))]
        unmatched = own.join(other.select("firm_roe_id"), "firm_roe_id", "left_anti")
        return unmatched.select(F.col("firm_roe_id").alias(name), "event_type", *keys, _event_second()).distinct()

    left, right = only_in(prod, uat, "prod_firm_roe_id"), only_in(uat, prod, "uat_firm_roe_id")
    pairs = left.join(right, ["event_type", "key_id", "key_date", "second"]).select("prod_firm_roe_id", "uat_firm_roe_id").distinct()
    alone = [F.count(F.lit(1)).over(Window.partitionBy(c)) == 1 for c in pairs.columns]
    return pairs.withColumn("is_unique", alone[0] & alone[1])


def rekeyed_event_pairing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events on one side only, with their likeliest counterpart where id and other values changed together."""
    prod, uat = event_sides(spark, tables_dir)
    pairs = pair_by_likeness(prod, uat, "firm_roe_id", LANDING_TIME, EVENT_NORMALIZERS)
    return pairs.withColumnsRenamed({"left_key": "prod_firm_roe_id", "right_key": "uat_firm_roe_id"})


def order_lifecycle_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose events follow each other differently in production and UAT.

    Copies and resends of an event count once; event ids are not compared
    between the sides.  An order that one side lacks has no events there.
    """

    def lives(events: DataFrame, name: str) -> DataFrame:
        known = events.dropna(subset=list(ORDER_KEYS)).select(*ORDER_KEYS, "firm_roe_id", "event_type", _event_second()).distinct()
        in_time = F.sort_array(F.collect_list(F.struct("second", "event_type")))
        return known.groupBy(*ORDER_KEYS).agg(in_time["event_type"].alias(name))

    prod, uat = event_sides(spark, tables_dir)
    both = lives(prod, "prod_events").join(lives(uat, "uat_events"), list(ORDER_KEYS), "full")
    none = F.array().cast("array<string>")
    both = both.withColumns({c: F.coalesce(c, none) for c in ("prod_events", "uat_events")})
    return both.filter(~F.col("prod_events").eqNullSafe(F.col("uat_events")))


def key_candidates_by_event_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each column, or pair of columns, identifies events and matches the two sides."""
    prod, uat = event_sides(spark, tables_dir)
    return key_candidates(prod, uat, "event_type", exclude=[LANDING_TIME])


def minimal_keys_by_event_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every smallest set of columns that identifies the events of a type on both sides."""
    prod, uat = event_sides(spark, tables_dir)
    return minimal_keys(prod, uat, "event_type", exclude=[LANDING_TIME])


def format_drift_by_reporter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reporting firm, event pairs that differ raw and those still differing after normalisation.

    ``format_only_pairs`` counts pairs whose every difference disappears once
    times, numbers, leg lists and symbols are normalised: formatting drift in
    a firm's feed rather than real mismatches.  Pairs belong to the
    production row's firm.  One pairing feeds both comparisons, and the
    aggregation is partial, so a firm with many events is not one task.
    """
    prod, uat = event_sides(spark, tables_dir)
    pairs, columns = pair_tables(prod, uat, EVENT_KEY, exclude=[LANDING_TIME])
    paired = F.col(LEFT).isNotNull() & F.col(RIGHT).isNotNull()
    raw = any_differs(columns)
    normalized = any_differs(columns, normalizers=EVENT_NORMALIZERS)

    def tally(flag):
        return F.sum(F.when(flag, 1).otherwise(0)).cast("bigint")

    return (
        pairs.filter(paired)
        .select(side(LEFT, "cat_reporter_imid").alias("cat_reporter_imid"), raw.alias("raw"), normalized.alias("norm"))
        .groupBy("cat_reporter_imid")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            tally(F.col("raw")).alias("differing_pairs"),
            tally(F.col("norm")).alias("real_difference_pairs"),
            tally(F.col("raw") & ~F.col("norm")).alias("format_only_pairs"),
        )
    )
