"""Readable names for series codes and the application or formation status of a series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display labels of the series the analyses discuss; other codes are shown as themselves.
SERIES_LABELS: dict[str, str] = {
    "BA_BA": "Total Business Applications",
    "BA_HBA": "High-Propensity Applications",
    "BA_WBA": "Applications with Planned Wages",
    "BA_CBA": "Corporate Applications",
    "BF_SBF8Q": "Employer Formations (SBF, 8Q)",
    "BF_BF4Q": "Projected Formations within 4Q",
}

# Series codes starting with these literal characters count business formations.
FORMATION_PREFIX = "BF_"


def series_label(series: Column) -> Column:
    """Label of a known series code (exact, case-sensitive match), else the code itself."""
    expr = None
    for code, label in SERIES_LABELS.items():
        expr = (F if expr is None else expr).when(series == code, F.lit(label))
    return expr.otherwise(series)


def is_formation(series: Column) -> Column:
    """True when the code begins with the literal ``BF_``; false for a null code."""
    return F.coalesce(series.startswith(FORMATION_PREFIX), F.lit(False))


def formation_status(series: Column) -> Column:
    return F.when(is_formation(series), F.lit("formation")).otherwise(F.lit("application"))
