"""The scores of normalisation rules against counting row by row."""

from collections import Counter

import duckdb
import pytest

from tests import brute
from tests.helpers import assert_same_rows, scale_dir
from tidemark.plans import cells

RULES = {name: getattr(brute, rule.__name__) for name, rule in cells.RULES.items()}


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_formatting_rule_scorecard(spark, tables):
    rows = duckdb.sql(f"SELECT column_name, production, uat, reviewer_label FROM '{scale_dir(tables)}/comparison_cells.parquet'").fetchall()
    differing, equal = Counter(), Counter()
    for column, old, new, label in rows:
        if None not in (old, new) and old != new:
            differing[column] += 1
            for name, rule in RULES.items():
                if rule(old) == rule(new):
                    equal.update([(column, name, None), (column, name, "label " + str(label))])
    want = [
        (column, name, count, *[equal[column, name, label] for label in (None, "label format", "label real")])
        for column, count in differing.items()
        for name in RULES
    ]
    assert sum(equal.values())
    assert_same_rows(cells.formatting_rule_scorecard(spark, scale_dir(tables)).collect(), want)
