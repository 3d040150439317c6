"""The descriptive questions asked of the long panel: totals, spreads, trends, rankings.

``national`` always means summed over the leaf areas of the long panel, never the published
aggregate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.calendar import month_year_long, month_year_short
from panelkit.operators.change import annual_change
from panelkit.operators.describe import area_spread, monthly_spread, national_totals, quarterly_summary
from panelkit.operators.rank import rank_ascending, top_k
from panelkit.plans.panels import long_panel
from panelkit.schema import APPLICATIONS, EMPLOYER_FORMATIONS, HIGH_PROPENSITY
from panelkit.session import materialize


def of_series(long: DataFrame, series: str) -> DataFrame:
    return long.where(F.col("series") == series)


# --- building blocks over a long panel -------------------------------------------------------


def records_per_area_of(long: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` areas with the most long rows over all series: ``geo, n``."""
    counts = long.groupBy("geo").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, "n", "geo", k)


def top_areas_of(long: DataFrame, series: str, name: str, k: int = 10) -> DataFrame:
    """The ``k`` areas with the largest total of ``series``: ``geo, <name>``."""
    totals = of_series(long, series).groupBy("geo").agg(F.sum("count").alias(name))
    return top_k(totals, name, "geo", k)


def annual_totals_of(long: DataFrame, series: str, name: str) -> DataFrame:
    """Total of ``series`` per year: ``year, <name>``."""
    return national_totals(of_series(long, series), ["year"], name)


def monthly_totals_of(long: DataFrame, series: str, name: str) -> DataFrame:
    """National total of ``series`` per year and month: ``year, month, month_num, <name>``."""
    totals = national_totals(of_series(long, series), ["year", "month", "date"], name)
    return totals.select("year", "month", F.month("date").alias("month_num"), name)


def area_stats_of(long: DataFrame, series: str) -> DataFrame:
    """Spread of ``series`` counts across areas per year and month."""
    return area_spread(of_series(long, series), ["year", "month"])


def year_stats_of(long: DataFrame, series: str) -> DataFrame:
    """Spread of the national monthly totals of ``series`` within each year."""
    totals = national_totals(of_series(long, series), ["year", "date"], "total")
    return monthly_spread(totals, "total", ["year"])


def trend_of(long: DataFrame, series: str, name: str) -> DataFrame:
    """National monthly series of ``series``: ``date, <name>``; months without rows are absent."""
    return national_totals(of_series(long, series), ["date"], name)


def filing_type_totals_of(long: DataFrame) -> DataFrame:
    """Total per series label over every series, largest first."""
    totals = long.groupBy("series_label").agg(F.sum("count").alias("total_filings"))
    return totals.orderBy(F.desc("total_filings"), F.asc("series_label"))


def year_over_year_of(long: DataFrame, series: tuple[str, ...]) -> DataFrame:
    """Annual totals and percent change for the given series, ordered by series and year."""
    picked = long.where(F.col("series").isin(*series))
    return annual_change(picked, ["series"]).orderBy("series", "year")


def latest_month_of(long: DataFrame) -> DataFrame:
    """The latest date of the long panel with its long and short month captions."""
    latest = long.agg(F.max("date").alias("latest_date"))
    return latest.select(
        "latest_date",
        month_year_long(F.col("latest_date")).alias("month_year_long"),
        month_year_short(F.col("latest_date")).alias("month_year_short"),
    )


# --- queries --------------------------------------------------------------------------------


def top_areas_by_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records_per_area_of(long_panel(spark, data_dir))


def top_areas_by_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_areas_of(long_panel(spark, data_dir), APPLICATIONS, "total_apps")


def top_areas_by_formations(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_areas_of(long_panel(spark, data_dir), EMPLOYER_FORMATIONS, "total_forms")


def top_areas_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart order of the top application areas: ``rank_asc`` 1 for the smallest total."""
    return rank_ascending(top_areas_by_applications(spark, data_dir), "total_apps", "geo")


def annual_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual_totals_of(long_panel(spark, data_dir), APPLICATIONS, "total_applications")


def annual_formations(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual_totals_of(long_panel(spark, data_dir), EMPLOYER_FORMATIONS, "total_formations")


def applications_area_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    # Cleaned once: quartiles, moments and the number of areas each read the rows.
    return area_stats_of(materialize(of_series(long_panel(spark, data_dir), APPLICATIONS)), APPLICATIONS)


def formations_area_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_stats_of(materialize(of_series(long_panel(spark, data_dir), EMPLOYER_FORMATIONS)), EMPLOYER_FORMATIONS)


def applications_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return year_stats_of(long_panel(spark, data_dir), APPLICATIONS)


def formations_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return year_stats_of(long_panel(spark, data_dir), EMPLOYER_FORMATIONS)


def monthly_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_totals_of(long_panel(spark, data_dir), APPLICATIONS, "total_applications")


def monthly_formations(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_totals_of(long_panel(spark, data_dir), EMPLOYER_FORMATIONS, "total_formations")


def filing_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return filing_type_totals_of(long_panel(spark, data_dir))


def filing_types_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart order of series labels: ``rank_asc`` 1 for the smallest total."""
    totals = long_panel(spark, data_dir).groupBy("series_label").agg(
        F.sum("count").alias("total_filings")
    )
    return rank_ascending(totals, "total_filings", "series_label")


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual totals and percent change of business applications and employer formations."""
    return year_over_year_of(long_panel(spark, data_dir), (APPLICATIONS, EMPLOYER_FORMATIONS))


def applications_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend_of(long_panel(spark, data_dir), APPLICATIONS, "total_applications")


def high_propensity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend_of(long_panel(spark, data_dir), HIGH_PROPENSITY, "total_hba")


def formations_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend_of(long_panel(spark, data_dir), EMPLOYER_FORMATIONS, "total_formations")


def applications_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ("avg_applications", "min_applications", "max_applications")
    return quarterly_summary(applications_trend(spark, data_dir), "total_applications", names)


def high_propensity_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ("avg_highprop", "min_highprop", "max_highprop")
    return quarterly_summary(high_propensity_trend(spark, data_dir), "total_hba", names)


def formations_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ("avg_formations", "min_formations", "max_formations")
    return quarterly_summary(formations_trend(spark, data_dir), "total_formations", names)


def latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_month_of(long_panel(spark, data_dir))
