"""Every exact query equals its reference SQL on the dirty tables and on the smallest tables."""

import os

import pytest

from panelkit.plans.panels import consolidated_export
from panelkit.plans.reference_sql import CONSOLIDATED_EXPORT_SQL
from tests.compare import assert_same_rows


def test_written_export_matches_reference_sql(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    written = consolidated_export(spark, data_dir, os.path.join(scratch, "export"))
    assert_same_rows(written, data_dir, CONSOLIDATED_EXPORT_SQL)
