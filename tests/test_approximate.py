"""Approximate queries stay within their stated error of brute-force answers."""

import bisect
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from panelkit.plans.breakdowns import approx_distinct_areas, approx_series_area_stats
from panelkit.plans.panels import long_panel


def _rank_ok(values: list[float], got: float, p: float, tolerance: float) -> bool:
    """``got`` is an observed value whose rank is within ``tolerance`` ranks of position p."""
    if got not in values:
        return False
    target = (len(values) - 1) * p
    first, last = bisect.bisect_left(values, got), bisect.bisect_right(values, got) - 1
    return first - tolerance <= target <= last + tolerance


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def test_series_area_quartiles(spark, odd_dir):
    groups = defaultdict(list)
    for r in long_panel(spark, odd_dir).select("series", "year", "month", "count").collect():
        groups[(r.series, r.year, r.month)].append(r["count"])
    approx = approx_series_area_stats(spark, odd_dir).collect()
    assert len(approx) == len(groups)
    for r in approx:
        values = sorted(groups[(r.series, r.year, r.month)])
        tolerance = max(1.0, 0.01 * len(values))
        for p, got in ((0.25, r.q1_state), (0.5, r.median_state), (0.75, r.q3_state)):
            assert _rank_ok(values, got, p, tolerance), (r, p)
        assert r.total_us == pytest.approx(sum(values))


def test_distinct_areas_within_five_percent_or_one(spark, odd_dir):
    exact = long_panel(spark, odd_dir).groupBy("series", "date").agg(F.count_distinct("geo").alias("n"))
    got = approx_distinct_areas(spark, odd_dir).join(exact, ["series", "date"], "full_outer").collect()
    for r in got:
        assert r.n is not None and r.n_areas_approx is not None
        assert abs(r.n_areas_approx - r.n) <= max(1, math.floor(0.05 * r.n))
