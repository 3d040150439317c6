"""panelkit: Spark-native analysis of monthly panels of business application and formation counts.

A panel row gives one adjustment, sector, series, area and year with twelve month cells. The
library loads and normalises such panels, cleans them, reshapes them into dated monthly series
and answers descriptive, ranking, period-comparison and hypothesis-testing questions over them.
Every operator takes and returns Spark DataFrames; nothing is collected to the driver.
"""

from panelkit.schema import KEY_COLUMNS, MONTHS, PANEL_COLUMNS, Scope

__all__ = ["KEY_COLUMNS", "MONTHS", "PANEL_COLUMNS", "Scope"]
