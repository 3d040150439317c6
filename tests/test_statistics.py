"""Tests and box plots against closed forms and hand-worked small samples."""

import math

import pytest
from pyspark.sql import functions as F
from panelkit.operators.describe import spread_columns


@pytest.fixture
def sample(spark):
    rows = [("a", float(v)) for v in (1, 2, 3, 4)] + [("b", float(v)) for v in (2, 4, 6, 8, 10)]
    return spark.createDataFrame(rows, "group string, value double")


def test_exact_quartiles(sample):
    stats = spread_columns(F.col("value"), "_x")
    r = sample.where("group = 'a'").agg(
        stats["q1_x"].alias("q1"), stats["median_x"].alias("m"), stats["q3_x"].alias("q3")
    ).first()
    assert (r.q1, r.m, r.q3) == (1.75, 2.5, 3.25)
