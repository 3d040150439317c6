"""Cleaning, reshaping and export rules on a small dirty CSV panel."""

import os

import pytest
from pyspark.sql import functions as F
from panelkit.operators.clean import clean_text_panel, distinct_in_scope, in_scope
from panelkit.operators.reshape import consolidated, long_from_text
from panelkit.sources.panel import PanelSchemaError, normalize_text_panel, read_panel_csv
from tests.helpers import areas

# Invented panel rows; D stands for a suppressed cell.
EDGE_CSV = """sa,naics_sector,series,geo,year,jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec
U,TOTAL,BA_BA,CA,2021,1,2,3,4,5,6,7,8,9,10,11,12
U,TOTAL,BA_BA,CA,2021,1,2,3,4,5,6,7,8,9,10,11,12
U,TOTAL,BA_BA,CA,2022,5,5,5,5,5,5,5,5,5,5,5,NA
U,TOTAL,BA_BA,TX,2022,5,5,5,5,5,5,5,5,5,5,,5
U,TOTAL,BA_BA,DC,2023,10,D,10,10,10,10,10,10,10,10,10,10
U,TOTAL,BF_SBF8Q,CA,2021,0,0,0,0,0,0,0,0,0,0,0,0
U,TOTAL,BF_SBF8Q,CA,2022,1,1,1,1,1,1,1,1,1,1,1,1
U,TOTAL,BF_SBF8Q,CA,2022,2,1,1,1,1,1,1,1,1,1,1,1
U,TOTAL,BFX, TX ,2024,2.9,1,1,1,1,1,1,1,1,1,1,D
A,TOTAL,BA_BA,CA,2021,D,D,D,D,D,D,D,D,D,D,D,D
U,OTHER,BA_BA,CA,2021,9,9,9,9,9,9,9,9,9,9,9,9
U,TOTAL,BA_BA,US,2021,9,9,9,9,9,9,9,9,9,9,9,9
U,TOTAL,BA_BA,PR,2021,9,9,9,9,9,9,9,9,9,9,9,9
U,TOTAL,BA_BA,CA,2020,9,9,9,9,9,9,9,9,9,9,9,9
U,TOTAL,BA_BA,CA,2025,9,9,9,9,9,9,9,9,9,9,9,9
"""


@pytest.fixture
def edge_panel(spark, scratch):
    path = os.path.join(scratch, "edge.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(EDGE_CSV)
    return read_panel_csv(spark, path)


def test_stage_counts(spark, edge_panel):
    lookup = areas(spark)
    assert edge_panel.count() == 15
    assert in_scope(edge_panel, lookup).count() == 9
    assert distinct_in_scope(edge_panel, lookup).count() == 8
    clean = clean_text_panel(edge_panel, lookup)
    assert clean.count() == 6
    assert long_from_text(clean).count() == 70


def test_trimmed_geo_and_unreadable_cells(spark, edge_panel):
    long = long_from_text(clean_text_panel(edge_panel, areas(spark)))
    bfx = long.where(F.col("series") == "BFX")
    assert {r.geo for r in bfx.collect()} == {"TX"}
    assert bfx.count() == 11
    assert bfx.first().series_label == "BFX"
    dc = long.where(F.col("geo") == "DC")
    assert dc.count() == 11


def test_export_truncates_and_tags_status(spark, edge_panel):
    out = consolidated(long_from_text(clean_text_panel(edge_panel, areas(spark))))
    jan = out.where((F.col("filing_type") == "BFX") & (F.col("month") == "jan")).first()
    assert jan["count"] == 2
    assert jan.formation_status == "application"
    sbf = out.where(F.col("filing_type") == "BF_SBF8Q").select("formation_status").distinct()
    assert [r[0] for r in sbf.collect()] == ["formation"]


def test_negative_fraction_truncates_toward_zero_and_overflow_is_null(spark):
    long = spark.createDataFrame(
        [("U", "TOTAL", "BF_X", "CA", 2021, "jan", -1.5, None, "BF_X"),
         ("U", "TOTAL", "BF_X", "CA", 2021, "feb", 3.0e10, None, "BF_X")],
        "sa string, naics_sector string, series string, geo string, year int, month string, "
        "count double, date date, series_label string",
    )
    counts = sorted((r.month, r["count"]) for r in consolidated(long).collect())
    assert counts == [("feb", None), ("jan", -1)]


def test_missing_column_fails_before_running(spark):
    df = spark.createDataFrame([("U", "TOTAL")], "sa string, naics_sector string")
    with pytest.raises(PanelSchemaError):
        normalize_text_panel(df)


def test_mistyped_year_fails(spark, edge_panel):
    bad = edge_panel.withColumn("year", F.col("year").cast("string"))
    with pytest.raises(PanelSchemaError):
        normalize_text_panel(bad)


def test_text_is_trimmed_and_na_becomes_null(spark):
    from tests.helpers import text_panel

    df = text_panel(
        spark,
        [(" U ", "TOTAL\t", "BA_BA", " CA", 2021, " NA", "", "na", " 1,204 ", "D",
          "Ünï", "1", "2", "3", "4", "5", "6")],
    )
    r = normalize_text_panel(df).first()
    assert (r.sa, r.naics_sector, r.geo) == ("U", "TOTAL", "CA")
    assert r.jan is None and r.feb is None
    assert r.mar == "na" and r.apr == "1,204" and r.jun == "Ünï"


def test_csv_columns_match_by_header_name(spark, scratch):
    path = os.path.join(scratch, "shuffled.csv")
    header = "note,dec,nov,oct,sep,aug,jul,jun,may,apr,mar,feb,jan,year,geo,series,naics_sector,sa"
    # Invented row with the month columns in reverse order and an unused column.
    line = "x,12,11,10,9,8,7,6,5,4,3,2,1,2021, CA ,BA_BA,TOTAL,U"
    with open(path, "w", encoding="utf-8") as f:
        f.write(header + "\n" + line + "\n")
    r = read_panel_csv(spark, path).first()
    assert (r.sa, r.geo, r.year, r.jan, r.dec) == ("U", "CA", 2021, "1", "12")
    assert read_panel_csv(spark, path).columns[:5] == ["sa", "naics_sector", "series", "geo", "year"]


def test_csv_without_a_month_fails(spark, scratch):
    path = os.path.join(scratch, "short.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("sa,naics_sector,series,geo,year,jan\nU,TOTAL,BA_BA,CA,2021,1\n")
    with pytest.raises(PanelSchemaError):
        read_panel_csv(spark, path)


def test_application_mix_shares_and_gaps(spark):
    from panelkit.plans.breakdowns import application_mix_of

    # Made-up long rows: CA has every kind over two months, TX a zero application total,
    # WY no applications row at all, and a formation series that the mix ignores.
    long = spark.createDataFrame(
        [
            ("CA", 2022, "BA_BA", 60.0),
            ("CA", 2022, "BA_BA", 40.0),
            ("CA", 2022, "BA_HBA", 30.0),
            ("CA", 2022, "BA_HBA", 10.0),
            ("CA", 2022, "BA_CBA", 5.0),
            ("CA", 2022, "BA_WBA", 12.5),
            ("CA", 2022, "BF_SBF8Q", 7.0),
            ("TX", 2022, "BA_BA", 0.0),
            ("TX", 2022, "BA_HBA", 0.0),
            ("WY", 2023, "BA_HBA", 3.0),
        ],
        "geo string, year int, series string, count double",
    )
    got = {(r.geo, r.year): tuple(r)[2:] for r in application_mix_of(long).collect()}
    assert got == {
        ("CA", 2022): (100.0, 40.0, 5.0, 12.5, 40.0, 5.0, 12.5),
        ("TX", 2022): (0.0, 0.0, None, None, None, None, None),
        ("WY", 2023): (None, 3.0, None, None, None, None, None),
    }


def test_leaf_sums_send_each_leaf_to_its_region_and_the_nation(spark):
    import datetime

    from panelkit.plans.breakdowns import leaf_sums
    from tests.helpers import AREA_ROWS, AREA_SCHEMA

    d = datetime.date(2022, 1, 1)
    # Made-up lookup with one area listed twice; its rows must still count once.
    area_rows = AREA_ROWS + [("TX", "Plains State", "state", "SO"), ("GU", "Island", "state", None)]
    lookup = spark.createDataFrame(area_rows, AREA_SCHEMA)
    long = spark.createDataFrame(
        [
            ("CA", "BA_BA", d, 10.0),
            ("CA", "BA_BA", d, 5.0),
            ("TX", "BA_BA", d, 7.0),
            ("DC", "BA_BA", d, 1.0),
            ("GU", "BA_BA", d, 2.0),  # no region: counted in the nation only
            ("TX", "BF_SBF8Q", d, 3.0),
        ],
        "geo string, series string, date date, count double",
    )
    got = {(r.geo, r.series): (r.leaf_sum, r.n_leaf_areas) for r in leaf_sums(long, lookup).collect()}
    assert got == {
        ("WE", "BA_BA"): (15.0, 1),
        ("SO", "BA_BA"): (8.0, 2),
        ("US", "BA_BA"): (25.0, 4),
        ("SO", "BF_SBF8Q"): (3.0, 1),
        ("US", "BF_SBF8Q"): (3.0, 1),
    }


def test_formation_speed_percent_and_gaps(spark):
    from panelkit.plans.breakdowns import formation_speed_of

    # Made-up long rows: CA has both series over two months, TX a zero eight-quarter count,
    # WY only the four-quarter series, and an application series the measure ignores.
    long = spark.createDataFrame(
        [
            ("CA", 2022, "BF_BF4Q", 30.0),
            ("CA", 2022, "BF_BF4Q", 15.0),
            ("CA", 2022, "BF_BF8Q", 40.0),
            ("CA", 2022, "BF_BF8Q", 50.0),
            ("CA", 2022, "BA_BA", 500.0),
            ("TX", 2022, "BF_BF4Q", 0.0),
            ("TX", 2022, "BF_BF8Q", 0.0),
            ("WY", 2023, "BF_BF4Q", 3.0),
        ],
        "geo string, year int, series string, count double",
    )
    got = {(r.geo, r.year): tuple(r)[2:] for r in formation_speed_of(long).collect()}
    assert got == {
        ("CA", 2022): (45.0, 90.0, 50.0),
        ("TX", 2022): (0.0, 0.0, None),
        ("WY", 2023): (3.0, None, None),
    }


def test_seasonal_factors_pair_areas_publishing_both(spark):
    import datetime

    from panelkit.operators.clean import clean_text_panel
    from panelkit.plans.breakdowns import seasonal_factors_of
    from panelkit.schema import DEFAULT_SCOPE
    from tests.helpers import row, text_panel

    rows = [
        row("BA_BA", "CA", 2021, "10"),
        row("BA_BA", "CA", 2021, "8", sa="A"),
        row("BA_BA", "TX", 2021, "30"),  # no adjusted row: left out
        row("BA_BA", "DC", 2021, ["6"] + ["2"] * 11),
        row("BA_BA", "DC", 2021, ["4"] + ["D"] * 11, sa="A"),  # unreadable months: unpaired
        row("BF_BF4Q", "CA", 2021, "5"),
        row("BF_BF4Q", "CA", 2021, "0", sa="A"),  # zero adjusted: no factor
        row("BF_BF4Q", "CA", 2021, "5", sa="X"),  # other adjustment codes stay out
    ]
    scope = DEFAULT_SCOPE.with_adjustments("U", "A")
    long = long_from_text(clean_text_panel(normalize_text_panel(text_panel(spark, rows)), areas(spark), scope))
    got = {(r.series, r.date.month): tuple(r[2:]) for r in seasonal_factors_of(long).collect()}
    assert got[("BA_BA", 1)] == (2, 16.0, 12.0, 16.0 / 12.0)
    assert got[("BA_BA", 2)] == (1, 10.0, 8.0, 1.25)
    assert got[("BF_BF4Q", 3)] == (1, 5.0, 0.0, None)
    assert len(got) == 24 and all(k[1] in range(1, 13) for k in got)
    assert {r.date for r in seasonal_factors_of(long).collect()} <= {datetime.date(2021, m, 1) for m in range(1, 13)}
