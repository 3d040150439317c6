"""Small inputs with results worked out by hand."""

import datetime
import io
import os
from contextlib import redirect_stdout

import pytest
from panelkit.operators.describe import area_spread
from panelkit.operators.profile import column_summary, duplicate_summary
from panelkit.plans.breakdowns import sector_reconciliation
from panelkit.schema import LONG_SCHEMA, MONTHS, PANEL_COLUMNS
from panelkit.sources.panel import PanelSchemaError, read_panel_csv
from tests.helpers import areas, row, text_panel


def long_row(geo, month, count, series="BA_BA", sector="TOTAL"):
    date = datetime.date(2021, month, 1)
    return ("U", sector, series, geo, 2021, MONTHS[month - 1], float(count), date, "Business Applications")


def test_sectors_that_differ_in_case_are_one(spark, scratch):
    panel = [row("BA_BA", "CA", 2021, "10"), row("BA_BA", "CA", 2021, "5", sector="total")]
    panel += [row("BA_BA", "CA", 2021, "4", sector="NAICS23"), row("BA_BA", "CA", 2021, "6", sector="naics23")]
    text_panel(spark, panel).write.parquet(os.path.join(scratch, "monthly_panel.parquet"))
    areas(spark).write.parquet(os.path.join(scratch, "area_codes.parquet"))
    got = sector_reconciliation(spark, scratch).drop("geo", "series", "date").distinct().collect()
    assert [tuple(r) for r in got] == [(15.0, 10.0, 1, 5.0)]


def explained(df):
    printed = io.StringIO()
    with redirect_stdout(printed):
        df.explain()
    return printed.getvalue()


def test_sectors_are_summed_before_months_become_rows(spark, scratch):
    cells = ["10", "D", *["3"] * 10]
    panel = [row("BA_BA", "CA", 2021, cells), row("BA_BA", "CA", 2021, ["4", "D", "D", *["1"] * 9], sector="NAICS23")]
    text_panel(spark, panel).write.parquet(os.path.join(scratch, "monthly_panel.parquet"))
    areas(spark).write.parquet(os.path.join(scratch, "area_codes.parquet"))
    result = sector_reconciliation(spark, scratch)
    got = {r.date.month: tuple(r)[3:] for r in result.collect()}
    # Nobody has a readable February; only the total has a March.
    assert got == {1: (10.0, 4.0, 1, 6.0), 3: (3.0, None, 0, None)} | {m: (3.0, 1.0, 1, 2.0) for m in range(4, 13)}
    plan = explained(result)  # top-down: later steps come first
    assert plan.index("Generate") < plan.index("HashAggregate")


def test_repeated_rows_are_counted_without_moving_their_text(spark):
    rows = [("a", None), (None, "a"), ("a", None), (None, None), ("", None), ("a", "a"), ("A", "a")]
    result = duplicate_summary(spark.createDataFrame(rows, "first_text string, second_text string"))
    assert tuple(result.first()) == (7, 6, 1)
    moved = [line for line in explained(result).splitlines() if "Exchange" in line or "Aggregate" in line]
    assert moved and not any("_text" in line for line in moved)


def test_quartiles_with_a_hot_group_and_a_hot_value(spark):
    # 3000 rows hold one value; 1000 more hold 1 to 1000.
    rows = [long_row("CA", 1, 500)] * 3000 + [long_row("TX", 1, n) for n in range(1, 1001)] + [long_row("DC", 2, 4)]
    got = {r.month: r for r in area_spread(spark.createDataFrame(rows, LONG_SCHEMA), ["month"]).collect()}
    assert (got["jan"].q1_state, got["jan"].median_state, got["jan"].q3_state) == (500, 500, 500)
    assert (got["feb"].q1_state, got["feb"].iqr_state, got["feb"].n_states) == (4, 0, 1)


def test_column_summary(spark):
    rows = [("a", 1, 2.0), ("b", 2, None), (None, 3, 4.0), ("d", 4, 9.0)]
    got = {r.column_name: tuple(r)[2:] for r in column_summary(spark.createDataFrame(rows, "s string, i int, d double")).collect()}
    assert got["s"] == ("string", 4, 1) + (None,) * 6
    assert got["i"] == ("int", 4, 0, 1.0, 1.75, 2.5, 2.5, 3.25, 4.0)
    assert got["d"] == ("double", 4, 1, 2.0, 3.0, 4.0, 5.0, 6.5, 9.0)


def test_csv_files_may_order_their_columns_differently(spark, scratch):
    folder = os.path.join(scratch, "a delivery")
    os.mkdir(folder)
    orders = {"a.csv": PANEL_COLUMNS, "b.csv": MONTHS[::-1] + ("note",) + PANEL_COLUMNS[:5], "c.csv": PANEL_COLUMNS}
    for name, columns in orders.items():
        cells = {c: c for c in (*PANEL_COLUMNS, "note")} | {"year": "2021", "geo": name}
        with open(os.path.join(folder, name), "w") as f:
            f.write(",".join(columns) + "\n" + ",".join(cells[c] for c in columns) + "\n")
    rows = read_panel_csv(spark, folder).collect()
    assert sorted(r["geo"] for r in rows) == ["a.csv", "b.csv", "c.csv"]
    assert all(r["year"] == 2021 and [r[m] for m in MONTHS] == list(MONTHS) for r in rows)
    with open(os.path.join(folder, "d.csv"), "w") as f:
        f.write(",".join(PANEL_COLUMNS[:-1]) + "\n")
    with pytest.raises(PanelSchemaError, match="dec"):
        read_panel_csv(spark, folder)
