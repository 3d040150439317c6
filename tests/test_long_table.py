"""The stored long panel reads back unchanged and prunes partitions on series."""

import os

from pyspark.sql import functions as F

from panelkit.plans.panels import long_panel, read_long_panel, write_long_panel
from panelkit.plans.questions import annual_totals_of


def test_round_trip_and_pruning(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    path = os.path.join(scratch, "long")
    stored = write_long_panel(spark, data_dir, path)
    original = long_panel(spark, data_dir)
    assert stored.columns == original.columns
    assert stored.schema.simpleString() == original.schema.simpleString()
    assert sorted(stored.collect()) == sorted(original.collect())
    picked = read_long_panel(spark, path).where(F.col("series") == "BA_BA")
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(series" in plan and "BA_BA" in plan
    a = sorted(annual_totals_of(read_long_panel(spark, path), "BA_BA", "t").collect())
    b = sorted(annual_totals_of(original, "BA_BA", "t").collect())
    assert a == b
