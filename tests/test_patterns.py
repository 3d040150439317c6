"""Shifts, declines, odd months, alike areas, growth, lags, forecasts and bootstrap samples."""

import os
import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.plans import breakdowns
from panelkit.plans import reference_sql as r
from tests.compare import assert_same_rows
from tests.helpers import areas, text_panel

QUERIES = {
    "panel_subtotals": (breakdowns.panel_subtotals, r.PANEL_SUBTOTALS_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql_to_six_places(spark, data_root, folder, name):
    query, sql = QUERIES[name]
    data_dir = os.path.join(data_root, folder)
    got = query(spark, data_dir)
    assert got.count()
    doubles = {c for c, kind in got.dtypes if kind == "double"}
    rounded = ", ".join(f"round({c}, 6) + 0 AS {c}" if c in doubles else c for c in got.columns)
    assert_same_rows(got.withColumns({c: F.round(c, 6) for c in doubles}), data_dir, f"SELECT {rounded} FROM ({sql})")
