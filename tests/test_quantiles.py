"""The sort-based exact quantiles equal Spark's histogram-based ones, groups, ties and nulls included."""

import os
import random

import pytest
from pyspark.sql import functions as F

from panelkit.operators.describe import area_spread
from panelkit.plans.panels import long_panel

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]


def test_area_quartiles_equal_percentile(spark, data_root):
    long = long_panel(spark, os.path.join(data_root, "odd"))
    by = ["series", "year", "month"]
    want = long.groupBy(*by).agg(F.percentile("count", [0.25, 0.5, 0.75]).alias("q")).collect()
    got = {tuple(r[c] for c in by): r for r in area_spread(long, by).collect()}
    assert len(got) == len(want)
    for r in want:
        found = got[tuple(r[c] for c in by)]
        assert [found.q1_state, found.median_state, found.q3_state] == pytest.approx(r.q)
