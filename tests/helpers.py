"""Small panels and area lookups built inside tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.schema import MONTHS

AREA_ROWS = [
    ("CA", "Coastal State", "state", "WE"),
    ("TX", "Plains State", "state", "SO"),
    ("DC", "Capital District", "district", "SO"),
    ("WE", "Western Region", "region", "US"),
    ("SO", "Southern Region", "region", "US"),
    ("US", "Whole Nation", "nation", None),
    ("PR", "Island Territory", "territory", None),
]
AREA_SCHEMA = "geo string, area_name string, area_type string, parent_geo string"
TEXT_SCHEMA = (
    "sa string, naics_sector string, series string, geo string, year int, "
    + ", ".join(f"{m} string" for m in MONTHS)
)


def areas(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(AREA_ROWS, AREA_SCHEMA)


def text_panel(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, TEXT_SCHEMA)


def row(series: str, geo: str, year: int, cells, sa: str = "U", sector: str = "TOTAL") -> tuple:
    values = list(cells) if not isinstance(cells, str) else [cells] * 12
    return (sa, sector, series, geo, year, *[None if v is None else str(v) for v in values])
