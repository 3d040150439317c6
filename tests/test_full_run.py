"""The whole run stores for each step the rows that its standalone query gives."""

import os

from pyspark.sql import DataFrameWriter

from panelkit.plans import full_run
from panelkit.plans.full_run import full_analysis_run
from panelkit.sources.panel import store_csv_delivery
from tests.helpers import row, text_panel


def test_a_later_report_takes_the_place_of_the_first(spark, scratch):
    for n, count in enumerate(("10", "20")):
        rows = [row(s, g, y, count) for s in ("BA_BA", "BF_SBF8Q") for g in ("CA", "TX") for y in (2021, 2022)]
        text_panel(spark, rows).write.option("header", True).csv(f"{scratch}/in{n}")
        full_run.csv_analysis_report(spark, f"{scratch}/in{n}", ["CA", "TX"], f"{scratch}/out")
    report = full_run.report_of(spark, full_run.latest_run(spark, f"{scratch}/out"))
    totals = {r.row_key: r.value for r in report.where("result = 'annual_applications'").collect()}
    assert totals == {"2021": 480, "2022": 480}


def test_panel_is_stored_by_code_that_the_jvm_compiles(spark, scratch, monkeypatch):
    text_panel(spark, [row("BA_BA", "CA", 2021, "1")]).write.option("header", True).csv(f"{scratch}/in")
    limits, write = [], DataFrameWriter.parquet

    def recorded(self, path, *args, **kwargs):
        limits.append(int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")))
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", recorded)
    before = int(spark.conf.get("spark.sql.codegen.hugeMethodLimit"))
    store_csv_delivery(spark, f"{scratch}/in", ["CA"], f"{scratch}/tables")
    assert limits[0] <= 8000
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) == before
