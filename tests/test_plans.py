"""Physical plan shape: built-in expressions only, pushed scan filters, bounded windows."""

import os

from panelkit.plans import breakdowns, panels, questions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_the_long_panel(spark, sf_small):
    plan = _plan(panels.long_panel(spark, sf_small))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_year_range_reaches_the_scan(spark, sf_small):
    plan = _plan(panels.clean_panel(spark, sf_small))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(year,2021)" in plan


def test_top_k_per_group_limits_before_the_shuffle(spark, sf_small):
    plan = _plan(breakdowns.top_areas_per_year(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_k_is_take_ordered(spark, sf_small):
    plan = _plan(questions.top_areas_by_applications(spark, sf_small))
    assert "TakeOrderedAndProject" in plan
