"""The command-line runner resolves plan functions and writes their result."""

import os

import pytest

from panelkit.plans import questions
from panelkit.run import main, resolve
from tests.helpers import row, text_panel


def test_resolve_names_a_plan_function():
    assert resolve("questions.year_over_year") is questions.year_over_year
    with pytest.raises(ValueError):
        resolve("year_over_year")


def test_main_writes_parquet(spark, data_root, scratch):
    out = os.path.join(scratch, "annual")
    main(["questions.annual_applications", os.path.join(data_root, "sf0.001"), out])
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    want = sorted(tuple(r) for r in questions.annual_applications(spark, os.path.join(data_root, "sf0.001")).collect())
    assert got == want


def test_main_starts_from_csv_and_a_list_of_areas(spark, scratch):
    delivery, data_dir, out = (os.path.join(scratch, d) for d in ("delivery", "data", "out"))
    rows = [row("BA_BA", g, y, str(y - 2020)) for g in ("CA", "TX", "US") for y in (2021, 2022)]
    text_panel(spark, [*rows, row("NA", "CA", 2021, "9")]).write.option("header", True).csv(delivery)
    main(["questions.year_over_year", data_dir, out, "--csv", delivery, "--areas", "CA", "TX"])
    got = {(r.series, r.year): r.total for r in spark.read.parquet(out).collect()}
    assert got == {("BA_BA", 2021): 24.0, ("BA_BA", 2022): 48.0}
