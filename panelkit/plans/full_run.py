"""The whole analysis top to bottom, over one stored long panel."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.operators.describe import quarterly_summary
from panelkit.operators.inference import boxplot_stats, one_way_anova
from panelkit.operators.rank import rank_ascending
from panelkit.plans import comparisons as cmp
from panelkit.plans import questions as q
from panelkit.plans.panels import export_folder, write_consolidated_export, write_long_panel
from panelkit.schema import APPLICATIONS, EMPLOYER_FORMATIONS, HIGH_PROPENSITY
from panelkit.sources.panel import store_csv_delivery

# Columns that tell the rows of each reported result apart.
RESULT_KEYS: dict[str, tuple[str, ...]] = {
    "top_areas_by_records": ("geo",),
    "top_areas_by_applications": ("geo",),
    "annual_applications": ("year",),
    "applications_area_stats": ("year", "month"),
    "formations_area_stats": ("year", "month"),
    "applications_year_stats": ("year",),
    "formations_year_stats": ("year",),
    "monthly_applications": ("year", "month"),
    "filing_type_totals": ("series_label",),
    "monthly_formations": ("year", "month"),
    "year_over_year": ("series", "year"),
    "applications_trend": ("date",),
    "applications_quarterly": ("year", "quarter"),
    "high_propensity_trend": ("date",),
    "high_propensity_quarterly": ("year", "quarter"),
    "area_group_summary": ("group",),
    "area_welch_test": (),
    "period_boxplot_stats": ("period",),
    "period_anova": (),
}


def analyses_of(long: DataFrame) -> dict[str, DataFrame]:
    """Every question and test of the analysis, over the given long panel."""
    apps_trend = q.trend_of(long, APPLICATIONS, "total_applications")
    hba_trend = q.trend_of(long, HIGH_PROPENSITY, "total_hba")
    comparison = cmp.area_comparison_of(long)
    periods = cmp.period_totals_of(long)
    top_apps = q.top_areas_of(long, APPLICATIONS, "total_apps")
    return {
        "top_areas_by_records": q.records_per_area_of(long),
        "top_areas_by_applications": top_apps,
        "top_areas_ranked": rank_ascending(top_apps, "total_apps", "geo"),
        "annual_applications": q.annual_totals_of(long, APPLICATIONS, "total_applications"),
        "applications_area_stats": q.area_stats_of(long, APPLICATIONS),
        "formations_area_stats": q.area_stats_of(long, EMPLOYER_FORMATIONS),
        "applications_year_stats": q.year_stats_of(long, APPLICATIONS),
        "formations_year_stats": q.year_stats_of(long, EMPLOYER_FORMATIONS),
        "monthly_applications": q.monthly_totals_of(long, APPLICATIONS, "total_applications"),
        "filing_type_totals": q.filing_type_totals_of(long),
        "monthly_formations": q.monthly_totals_of(long, EMPLOYER_FORMATIONS, "total_formations"),
        "year_over_year": q.year_over_year_of(long, (APPLICATIONS, EMPLOYER_FORMATIONS)),
        "applications_trend": apps_trend,
        "applications_quarterly": quarterly_summary(
            apps_trend,
            "total_applications",
            ("avg_applications", "min_applications", "max_applications"),
        ),
        "high_propensity_trend": hba_trend,
        "high_propensity_quarterly": quarterly_summary(
            hba_trend, "total_hba", ("avg_highprop", "min_highprop", "max_highprop")
        ),
        "latest_month": q.latest_month_of(long),
        "area_comparison": comparison,
        "area_welch_test": cmp.area_welch_test_of(comparison),
        "area_group_summary": cmp.area_group_summary_of(comparison),
        "period_totals": periods,
        "period_boxplot_stats": boxplot_stats(periods, "total_apps", ["period"]),
        "period_anova": one_way_anova(periods, "total_apps", "period"),
    }


def full_analysis_run(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Load, clean and reshape once, run every question and test, and keep all results.

    Below ``output_path`` (a new folder, see :func:`panelkit.plans.panels.export_folder`, if not
    given) the long panel is stored partitioned by series and year, each step's table as Parquet
    in a folder of its name, and the consolidated export as CSV. Returns one row per step, in
    order, with the number of rows stored.
    """
    root = (output_path or export_folder(spark, "full_analysis")).rstrip("/")
    long = write_long_panel(spark, data_dir, f"{root}/long_panel")
    stored = {"long_panel": long}
    for name, table in analyses_of(long).items():
        table.write.mode("errorifexists").parquet(f"{root}/{name}")
        stored[name] = spark.read.parquet(f"{root}/{name}")
    stored["consolidated_export"] = write_consolidated_export(long, f"{root}/consolidated_export")
    summaries = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("step"), F.lit(order).alias("step_order"), "n_rows"
        )
        for order, (name, df) in enumerate(stored.items(), start=1)
    ]
    return reduce(DataFrame.unionByName, summaries)


def figures_of(name: str, table: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``result, row_key, measure, value``: one row per row and numeric column outside the key."""
    measures = [f.name for f in table.schema if isinstance(f.dataType, T.NumericType) and f.name not in keys]
    figures = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]
    row_key = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
    return table.select(F.lit(name).alias("result"), row_key.alias("row_key"), F.inline(F.array(*figures)))


def csv_analysis_report(
    spark: SparkSession, csv_path: str, area_codes: list[str], output_path: str | None = None
) -> DataFrame:
    """Run the whole analysis on a CSV delivery for the listed areas and return all its figures.

    The tables, results and export go to a new folder in ``output_path`` (or one from
    :func:`panelkit.plans.panels.export_folder`). A run that succeeds takes the place of earlier ones
    for :func:`latest_run`; their files stay.
    """
    base = (output_path or export_folder(spark, "csv_analysis")).rstrip("/")
    run = f"run-{uuid.uuid4().hex}"
    store_csv_delivery(spark, csv_path, area_codes, f"{base}/{run}/tables")
    full_analysis_run(spark, f"{base}/{run}/tables", f"{base}/{run}/results")
    finished = spark.range(1).select(F.lit(run).alias("run"), F.current_timestamp().alias("finished"))
    finished.write.mode("append").parquet(f"{base}/runs")
    return report_of(spark, latest_run(spark, base))


def latest_run(spark: SparkSession, output_path: str) -> str:
    """The folder with the newest complete results below ``output_path``: one table for each analysis."""
    base = output_path.rstrip("/")
    newest = spark.read.parquet(f"{base}/runs").agg(F.max_by("run", "finished")).first()[0]
    return f"{base}/{newest}/results"


def report_of(spark: SparkSession, results_path: str) -> DataFrame:
    """All figures of a run as one table."""
    figures = [figures_of(name, spark.read.parquet(f"{results_path}/{name}"), keys) for name, keys in RESULT_KEYS.items()]
    return reduce(DataFrame.unionByName, figures)
