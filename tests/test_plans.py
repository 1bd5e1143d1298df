"""Physical plans: pushdown, pruning, join count and no Python where none is needed."""

import pytest

from tests.helpers import scale_dir
from tidemark.operators.diff import diff_all_event_types, diff_cells, diff_event_type
from tidemark.plans import cells, reconcile


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def joins(text: str) -> int:
    return text.count("SortMergeJoin") + text.count("BroadcastHashJoin") + text.count("ShuffledHashJoin")


@pytest.fixture(scope="module")
def sides(spark):
    return reconcile.event_sides(spark, scale_dir("sf0.01"))


def test_cell_diff_is_three_joins_without_python_or_range_exchange(sides):
    text = plan_text(reconcile.event_cell_diff(*sides))
    assert joins(text) == 3
    assert "EvalPython" not in text
    assert "rangepartitioning" not in text.lower()


def test_all_types_report_is_one_plan(sides):
    text = plan_text(diff_all_event_types(*sides))
    assert joins(text) == 3


def test_type_filter_reaches_the_scan(sides):
    text = plan_text(diff_event_type(*sides, "MEOT"))
    assert "EqualTo(event_type,MEOT)" in text


def test_one_column_report_reads_two_columns(sides):
    from tidemark.operators.diff import diff_column_message

    text = plan_text(diff_column_message(*sides, ["firm_roe_id"], "symbol"))
    for line in text.splitlines():
        if "ReadSchema" in line and "event_type" in line:
            pytest.fail(f"unneeded columns read: {line}")


def test_normalized_diff_uses_python_only_in_arrow_batches(sides):
    text = plan_text(reconcile.normalized_event_cell_diff(*sides))
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text


def test_comparison_flags_are_one_projection(spark):
    text = plan_text(cells.legdetails_token_zeros_check(spark, scale_dir("sf0.01")))
    assert "Exchange" not in text and "EvalPython" not in text


def test_plain_diff_keeps_native_types_when_asked(spark):
    left = spark.createDataFrame([(1, 1.0)], "k int, v double")
    right = spark.createDataFrame([(1, 1.0)], "k int, v double")
    from tidemark.operators.diff import diff_rows

    assert diff_rows(left, right, ["k"], as_text=False).isEmpty()
    assert diff_cells(left, right, ["k"]).isEmpty()


def test_checked_unique_keys_use_one_full_outer_join(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    right = spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string")
    report = diff_cells(left, right, ["k"], unique_keys=True)
    text = plan_text(report)
    assert joins(text) == 1 and "FullOuter" in text
    assert sorted(tuple(r) for r in report.collect()) == [(1, "v", "a", None), (2, "v", "b", "c"), (3, "v", None, "d")]


@pytest.mark.parametrize("report", [reconcile.order_event_diff_messages, reconcile.mismatch_rate_by_reporter, reconcile.diff_code_summary_by_event_type])
def test_reports_shuffle_each_side_once(spark, report):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        df = report(spark, scale_dir("sf0.01"))
        df.collect()
        final = plan_text(df).split("== Initial Plan ==")[0]
    finally:
        spark.conf.set(setting, before)
    assert final.count("ReusedExchange") == 2
