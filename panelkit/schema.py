"""Column names, schemas and the default analysis scope of a monthly panel."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Identifying columns of a wide panel row, in table order.
KEY_COLUMNS: tuple[str, ...] = ("sa", "naics_sector", "series", "geo", "year")
TEXT_KEY_COLUMNS: tuple[str, ...] = ("sa", "naics_sector", "series", "geo")

# Month columns in calendar order; their position (1 to 12) is the month number.
MONTHS: tuple[str, ...] = (
    "jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec",
)

PANEL_COLUMNS: tuple[str, ...] = KEY_COLUMNS + MONTHS

# Long panel: one row per wide row and readable month.
LONG_COLUMNS: tuple[str, ...] = (
    "sa", "naics_sector", "series", "geo", "year", "month", "count", "date", "series_label",
)


def wide_schema(month_type: T.DataType) -> T.StructType:
    """Schema of a wide panel whose month cells have ``month_type``."""
    fields = [T.StructField(c, T.StringType()) for c in TEXT_KEY_COLUMNS]
    fields.append(T.StructField("year", T.IntegerType()))
    fields += [T.StructField(m, month_type) for m in MONTHS]
    return T.StructType(fields)


TEXT_PANEL_SCHEMA = wide_schema(T.StringType())
NUMERIC_PANEL_SCHEMA = wide_schema(T.DoubleType())

LONG_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in TEXT_KEY_COLUMNS]
    + [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.StringType()),
        T.StructField("count", T.DoubleType()),
        T.StructField("date", T.DateType()),
        T.StructField("series_label", T.StringType()),
    ]
)

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("filing_date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("filing_type", T.StringType()),
        T.StructField("filing_type_label", T.StringType()),
        T.StructField("formation_status", T.StringType()),
        T.StructField("count", T.IntegerType()),
    ]
)

# Seasonal adjustment codes: not adjusted, adjusted.
UNADJUSTED = "U"
ADJUSTED = "A"

# Series codes with an analysis role.
APPLICATIONS = "BA_BA"
HIGH_PROPENSITY = "BA_HBA"
CORPORATE_APPLICATIONS = "BA_CBA"
PLANNED_WAGE_APPLICATIONS = "BA_WBA"
EMPLOYER_FORMATIONS = "BF_SBF8Q"
FORMATIONS_WITHIN_4Q = "BF_BF4Q"
FORMATIONS_WITHIN_8Q = "BF_BF8Q"

# Area types whose sums make national totals.
LEAF_AREA_TYPES: tuple[str, ...] = ("state", "district")
# Area types whose published rows are sums of leaf areas.
AGGREGATE_AREA_TYPES: tuple[str, ...] = ("nation", "region")


@dataclass(frozen=True)
class Scope:
    """Which wide rows an analysis keeps.

    The defaults select unadjusted (``U``) all-industry (``TOTAL``) rows of leaf areas for
    2021 to 2024. ``naics_sector=None`` keeps every sector; ``sa`` names one adjustment code or
    a tuple of several.
    """

    sa: str | tuple[str, ...] = "U"
    naics_sector: str | None = "TOTAL"
    first_year: int = 2021
    last_year: int = 2024
    area_types: tuple[str, ...] = LEAF_AREA_TYPES

    def with_all_sectors(self) -> "Scope":
        return Scope(self.sa, None, self.first_year, self.last_year, self.area_types)

    def with_adjustments(self, *sa: str) -> "Scope":
        return Scope(tuple(sa), self.naics_sector, self.first_year, self.last_year, self.area_types)

    def adjustments(self) -> tuple[str, ...]:
        return (self.sa,) if isinstance(self.sa, str) else tuple(self.sa)


DEFAULT_SCOPE = Scope()


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
