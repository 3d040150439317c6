"""Breakdowns of the long panel by series, area, sector and region, and coverage checks."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions.calendar import month_start
from panelkit.functions.cells import decimal_value
from panelkit.operators.change import annual_change, monthly_change, monthly_trend, trailing_total
from panelkit.operators.clean import clean_text_panel, scope_predicate
from panelkit.operators.describe import (
    QUARTILES,
    area_spread,
    distinct_areas,
    monthly_spread,
    national_totals,
    quarterly_summary,
)
from panelkit.operators.quantiles import ranked
from panelkit.operators.rank import top_k_per_group
from panelkit.operators.reshape import long_from_text, months_as_rows
from panelkit.plans.panels import clean_panel, long_panel
from panelkit.schema import (
    ADJUSTED,
    AGGREGATE_AREA_TYPES,
    APPLICATIONS,
    CORPORATE_APPLICATIONS,
    DEFAULT_SCOPE,
    EMPLOYER_FORMATIONS,
    FORMATIONS_WITHIN_4Q,
    FORMATIONS_WITHIN_8Q,
    HIGH_PROPENSITY,
    MONTHS,
    PLANNED_WAGE_APPLICATIONS,
    UNADJUSTED,
    Scope,
)
from panelkit.session import materialize
from panelkit.sources.panel import PanelTables, area_codes_of_types


def series_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual totals and percent change for every series."""
    return annual_change(long_panel(spark, data_dir), ["series"])


def series_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """National monthly totals and percent change from the preceding month, for every series.

    Shows the month-to-month swings that annual totals smooth over; a month whose predecessor is
    not covered gets no change.
    """
    return monthly_change(long_panel(spark, data_dir), ["series"])


def series_trailing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """National monthly totals per series with the sum over the trailing twelve months.

    A trailing annual total moves with every month but carries no seasonal swing, so it shows
    the direction of applications and formations earlier than calendar-year totals do.
    """
    return trailing_total(long_panel(spark, data_dir), ["series"], months=12)


def area_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual totals and percent change per area and series."""
    return annual_change(long_panel(spark, data_dir), ["geo", "series"])


def area_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and series, the straight-line trend of monthly counts and how well it fits.

    Ranks areas by how fast their applications or formations grow month to month, in counts
    and relative to their size, beyond the first-to-last comparison of annual totals.
    """
    return monthly_trend(long_panel(spark, data_dir), ["geo", "series"])


def area_series_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, months observed (repeated keys count twice) and mean monthly count per area and series."""
    totals = long_panel(spark, data_dir).groupBy("geo", "series").agg(
        F.sum("count").alias("total"), F.count(F.lit(1)).alias("n_months")
    )
    return totals.withColumn("mean_monthly", F.col("total") / F.col("n_months"))


def series_area_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of counts across areas for every series, year and month."""
    long = long_panel(spark, data_dir).select("geo", "series", "year", "month", "count")
    return area_spread(materialize(long), ["series", "year", "month"])


def approx_series_area_stats(
    spark: SparkSession, data_dir: str, accuracy: int = 10000
) -> DataFrame:
    """As :func:`series_area_stats` with sketch quartiles of fixed memory per group.

    The sketch's rank error is at most ``1 / accuracy`` of the group's row count.
    """
    q = F.percentile_approx("count", QUARTILES, accuracy)
    long = long_panel(spark, data_dir)
    by = ["series", "year", "month"]
    stats = long.groupBy(*by).agg(F.sum("count").alias("total_us"), q.alias("_q"))
    return stats.join(distinct_areas(long, by), on=by, how="inner").select(
        *by, "n_states", "total_us",
        F.col("_q")[0].alias("q1_state"), F.col("_q")[1].alias("median_state"),
        F.col("_q")[2].alias("q3_state"),
    )


def series_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of national monthly totals within each year, for every series."""
    totals = national_totals(long_panel(spark, data_dir), ["series", "year", "date"], "total")
    return monthly_spread(totals, "total", ["series", "year"])


def series_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, minimum and maximum national monthly total per quarter, for every series."""
    trend = national_totals(long_panel(spark, data_dir), ["series", "date"], "total")
    return quarterly_summary(trend, "total", ("avg_total", "min_total", "max_total"), by=["series"])


def top_areas_per_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` areas with the most business applications in each year, ranked."""
    totals = (
        long_panel(spark, data_dir)
        .where(F.col("series") == APPLICATIONS)
        .groupBy("year", "geo")
        .agg(F.sum("count").alias("total_apps"))
    )
    return top_k_per_group(totals, ["year"], "total_apps", "geo", k).select(
        "year", "geo", "total_apps", "rank"
    )


def top_areas_by_series(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` areas with the largest total, for every series, ranked."""
    totals = long_panel(spark, data_dir).groupBy("series", "geo").agg(F.sum("count").alias("total"))
    return top_k_per_group(totals, ["series"], "total", "geo", k).select(
        "series", "geo", "total", "rank"
    )


def _sector_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return long_panel(spark, data_dir, DEFAULT_SCOPE.with_all_sectors())


def sector_annual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual totals and contributing areas per sector and series, every sector kept.

    Counts are first summed per area, so the number of areas is a plain row count of the
    per-area totals instead of a distinct aggregate.
    """
    per_area = _sector_long(spark, data_dir).groupBy("naics_sector", "series", "year", "geo").agg(
        F.sum("count").alias("total")
    )
    return per_area.groupBy("naics_sector", "series", "year").agg(
        F.sum("total").alias("total"), F.count(F.lit(1)).alias("n_areas")
    )


def sector_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual totals and percent change per sector and series."""
    return annual_change(_sector_long(spark, data_dir), ["naics_sector", "series"])


def region_annual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual totals per region and series, summed over the leaf areas each region encloses."""
    areas = PanelTables(spark, data_dir).areas()
    per_area = long_panel(spark, data_dir).groupBy("geo", "series", "year").agg(
        F.sum("count").alias("total")
    )
    parents = areas.where(F.col("parent_geo").isNotNull()).select(
        "geo", F.col("parent_geo").alias("region")
    )
    return per_area.join(parents, on="geo", how="inner").groupBy("region", "series", "year").agg(
        F.sum("total").alias("total"), F.count(F.lit(1)).alias("n_areas")
    )


def panel_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of each series by sector, region and year, with all subtotals.

    A null sector, region or year stands for all of them; ``n_levels`` says how many of the three a row
    tells apart. The all-industry rows, which repeat the sectors, are left out, as are
    areas without a region. Subtotals are formed from the finest totals, which are few.
    """
    tables = PanelTables(spark, data_dir)
    panel = tables.text_panel().withColumn("naics_sector", F.upper("naics_sector")).where("naics_sector <> 'TOTAL'")
    long = long_from_text(clean_text_panel(panel, tables.areas(), DEFAULT_SCOPE.with_all_sectors()))
    regions = tables.areas().where(F.col("parent_geo").isNotNull()).select("geo", F.col("parent_geo").alias("region"))
    finest = long.groupBy("geo", "naics_sector", "series", "year").agg(F.sum("count").alias("total"))
    finest = finest.join(regions, "geo").groupBy("naics_sector", "region", "series", "year").agg(F.sum("total").alias("total"))
    parts = ["naics_sector", "region", "year"]
    sets = [["series", *some] for n in range(len(parts) + 1) for some in itertools.combinations(parts, n)]
    levels = sum(1 - F.grouping(c).cast("int") for c in parts)
    return finest.groupingSets([[F.col(c) for c in some] for some in sets], "series", *parts).agg(
        F.sum("total").alias("total"), levels.cast("long").alias("n_levels")
    )


def area_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last month per area and series, months covered and months missing between."""
    months = long_panel(spark, data_dir).select("geo", "series", "date").distinct()
    span = months.groupBy("geo", "series").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_months"),
    )
    first, last = F.col("first_date"), F.col("last_date")
    width = (F.year(last) - F.year(first)) * 12 + F.month(last) - F.month(first) + 1
    return span.withColumn("n_gaps", (width - F.col("n_months")).cast("long"))


def approx_distinct_areas(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of reporting areas per series and month (HyperLogLog, error ``rsd``)."""
    return long_panel(spark, data_dir).groupBy("series", "date").agg(
        F.approx_count_distinct("geo", rsd).alias("n_areas_approx")
    )


def published_aggregates(
    panel: DataFrame, areas: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Values published for aggregate areas: ``geo, series, date, published, n_published``.

    Identical rows count once; every month cell that reads as a number gives a value, and the
    published value is kept only where all values for the key agree.
    """
    codes = area_codes_of_types(areas, AGGREGATE_AREA_TYPES)
    rows = panel.where(scope_predicate(scope)).join(codes, on="geo", how="left_semi").distinct()
    cells = months_as_rows(rows).select(
        "geo",
        "series",
        month_start(F.col("year"), F.col("month_num")).alias("date"),
        decimal_value(F.col("cell")).alias("value"),
    ).where(F.col("value").isNotNull())
    found = cells.groupBy("geo", "series", "date").agg(
        F.count_distinct("value").alias("n_published"),
        F.min("value").alias("_lo"),
        F.max("value").alias("_hi"),
    )
    return found.select(
        "geo", "series", "date",
        F.when(F.col("n_published") == 1, F.col("_lo")).alias("published"),
        "n_published",
    )


def leaf_sums(long: DataFrame, areas: DataFrame) -> DataFrame:
    """Sums of leaf rows per aggregate area: ``geo, series, date, leaf_sum, n_leaf_areas``.

    The nation gets every leaf row; a region gets the rows of the areas whose parent it is.
    Rows are summed per leaf area first, so the area count is a row count. Each per-leaf sum is
    then sent to both of its aggregate areas at once, so the long panel is scanned and
    aggregated a single time for the regions and the nation together.
    """
    per_leaf = long.groupBy("geo", "series", "date").agg(F.sum("count").alias("_sum"))
    regions = areas.where(F.col("area_type") == "region").select(F.col("geo").alias("parent_geo"))
    parents = (
        areas.join(regions, on="parent_geo", how="left_semi").select("geo", "parent_geo").distinct()
    )
    nation = areas.where(F.col("area_type") == "nation").agg(F.min("geo")).scalar()
    targets = per_leaf.join(parents, on="geo", how="left").select(
        F.explode(F.array(F.col("parent_geo"), nation)).alias("target"), "series", "date", "_sum"
    )
    return (
        targets.where(F.col("target").isNotNull())
        .groupBy(F.col("target").alias("geo"), "series", "date")
        .agg(F.sum("_sum").alias("leaf_sum"), F.count(F.lit(1)).alias("n_leaf_areas"))
    )


def aggregate_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published national and regional values beside the sums of their leaf areas, per month."""
    tables = PanelTables(spark, data_dir)
    areas = tables.areas()
    published = published_aggregates(tables.text_panel(), areas)
    leaves = leaf_sums(long_panel(spark, data_dir), areas)
    joined = published.join(leaves, on=["geo", "series", "date"], how="full_outer")
    return joined.select(
        "geo",
        "series",
        "date",
        "published",
        F.coalesce(F.col("n_published"), F.lit(0)).cast("long").alias("n_published"),
        "leaf_sum",
        F.coalesce(F.col("n_leaf_areas"), F.lit(0)).cast("long").alias("n_leaf_areas"),
        (F.col("published") - F.col("leaf_sum")).alias("difference"),
    )


def sector_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's all-industry count beside the sum of its sector counts, per series and month.

    ``all_industries`` sums the all-industry rows, ``sector_sum`` the rows of every other
    sector, ``n_sectors`` counts the sectors present and ``difference`` is their gap. Sector codes
    that differ only in case are one sector here, since both name the same industry; a side
    that is absent stays null. A year's twelve months are summed side by side and become rows only
    at the end, so a group is held once a year instead of once a month; no step joins.
    """
    clean = clean_panel(spark, data_dir, DEFAULT_SCOPE.with_all_sectors())
    sector = F.upper("naics_sector").alias("naics_sector")
    per_sector = clean.groupBy("geo", "series", "year", sector).agg(
        *[F.sum(decimal_value(F.col(m))).alias(m) for m in MONTHS]
    )
    is_total = F.col("naics_sector") == DEFAULT_SCOPE.naics_sector
    per_year = per_sector.groupBy("geo", "series", "year").agg(
        *[
            F.struct(
                F.lit(i).alias("month_num"),
                F.sum(F.when(is_total, F.col(m))).alias("all_industries"),
                F.sum(F.when(~is_total, F.col(m))).alias("sector_sum"),
                F.count(F.when(~is_total, F.col(m))).alias("n_sectors"),
            ).alias(m)
            for i, m in enumerate(MONTHS, start=1)
        ]
    )
    sides = per_year.select("geo", "series", "year", F.inline(F.array(*MONTHS)))
    return sides.where(F.col("all_industries").isNotNull() | (F.col("n_sectors") > 0)).select(
        "geo",
        "series",
        month_start(F.col("year"), F.col("month_num")).alias("date"),
        "all_industries",
        "sector_sum",
        "n_sectors",
        (F.col("all_industries") - F.col("sector_sum")).alias("difference"),
    )


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal shape of every series: national totals of each calendar month across years.

    One row per series and month: ``n_years`` with that month present and the mean, minimum and
    maximum of its national totals, so peaks and dips of the year can be compared directly.
    """
    monthly = national_totals(long_panel(spark, data_dir), ["series", "month", "date"], "total")
    return monthly.groupBy("series", "month").agg(
        F.min(F.month("date")).alias("month_num"),
        F.count(F.lit(1)).alias("n_years"),
        F.avg("total").alias("mean_total"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
    )


def seasonal_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implied seasonal factor of every series and month: unadjusted over adjusted counts.

    Only areas that publish both an unadjusted and an adjusted count for the series and month
    take part, so the two sums cover the same areas; ``n_areas`` says how many. A factor above
    one marks a month that is seasonally strong. One scan reads both adjustments; counts are
    summed per area with the adjustment as a condition (no join), then per series and month.
    """
    both = DEFAULT_SCOPE.with_adjustments(UNADJUSTED, ADJUSTED)
    return seasonal_factors_of(long_panel(spark, data_dir, both))


def seasonal_factors_of(long: DataFrame) -> DataFrame:
    """Seasonal factors of a long panel holding both adjustments (see :func:`seasonal_factors`)."""
    sa, count = F.col("sa"), F.col("count")
    per_area = long.groupBy("series", "date", "geo").agg(
        F.sum(F.when(sa == UNADJUSTED, count)).alias("unadjusted"),
        F.sum(F.when(sa == ADJUSTED, count)).alias("adjusted"),
    )
    paired = per_area.where(F.col("unadjusted").isNotNull() & F.col("adjusted").isNotNull())
    totals = paired.groupBy("series", "date").agg(
        F.count(F.lit(1)).alias("n_areas"),
        F.sum("unadjusted").alias("unadjusted"),
        F.sum("adjusted").alias("adjusted"),
    )
    factor = F.try_divide(F.col("unadjusted"), F.nullif(F.col("adjusted"), F.lit(0.0)))
    return totals.withColumn("seasonal_factor", factor)


def formation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employer formations per hundred business applications, per area and year.

    Both totals come from one aggregation over the two series (no join); an area and year
    lacking one of them gets a null total and a null rate, as does a zero application total.
    """
    long = long_panel(spark, data_dir).where(F.col("series").isin(APPLICATIONS, EMPLOYER_FORMATIONS))
    totals = long.groupBy("geo", "year").agg(
        F.sum(F.when(F.col("series") == APPLICATIONS, F.col("count"))).alias("total_apps"),
        F.sum(F.when(F.col("series") == EMPLOYER_FORMATIONS, F.col("count"))).alias("total_forms"),
    )
    rate = F.try_divide(100.0 * F.col("total_forms"), F.nullif(F.col("total_apps"), F.lit(0.0)))
    return totals.withColumn("forms_per_100_apps", rate)


def application_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and year, business applications and the percent of them in each application kind.

    The kinds are high-propensity applications, applications from corporations and applications
    with planned wages; each is a subset of all applications, so the shares say how much of an
    area's filing is likely to become an employer business. All four totals come from one
    aggregation over the four series (no join); a missing series gives a null total and share,
    as does a zero application total.
    """
    return application_mix_of(long_panel(spark, data_dir))


def application_mix_of(long: DataFrame) -> DataFrame:
    """:func:`application_mix` over any long panel (``geo``, ``year``, ``series``, ``count``)."""
    kinds = [
        (HIGH_PROPENSITY, "high_propensity"),
        (CORPORATE_APPLICATIONS, "corporate"),
        (PLANNED_WAGE_APPLICATIONS, "planned_wages"),
    ]
    series = [APPLICATIONS] + [code for code, _ in kinds]
    long = long.where(F.col("series").isin(*series))

    def total_of(code: str) -> Column:
        return F.sum(F.when(F.col("series") == code, F.col("count")))

    totals = long.groupBy("geo", "year").agg(
        total_of(APPLICATIONS).alias("total_apps"),
        *[total_of(code).alias(name) for code, name in kinds],
    )
    apps = F.nullif(F.col("total_apps"), F.lit(0.0))
    return totals.select(
        "geo",
        "year",
        "total_apps",
        *[name for _, name in kinds],
        *[F.try_divide(100.0 * F.col(name), apps).alias(f"{name}_pct") for _, name in kinds],
    )


def formation_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and year, the percent of eight-quarter formations already formed within four.

    Formations are counted within four and within eight quarters of the application;
    ``pct_within_4q`` is the four-quarter count as a percent of the eight-quarter count: a high
    value means applications turn into businesses quickly. Both counts come from one
    aggregation over the two series (no join); a missing series or a zero eight-quarter count
    gives a null percent. Nothing in the data forces the four-quarter count below the
    eight-quarter one, so a percent above 100 flags an area and year whose counts disagree.
    """
    return formation_speed_of(long_panel(spark, data_dir))


def formation_speed_of(long: DataFrame) -> DataFrame:
    """:func:`formation_speed` over any long panel (``geo``, ``year``, ``series``, ``count``)."""
    long = long.where(F.col("series").isin(FORMATIONS_WITHIN_4Q, FORMATIONS_WITHIN_8Q))
    totals = long.groupBy("geo", "year").agg(
        F.sum(F.when(F.col("series") == FORMATIONS_WITHIN_4Q, F.col("count"))).alias("formed_4q"),
        F.sum(F.when(F.col("series") == FORMATIONS_WITHIN_8Q, F.col("count"))).alias("formed_8q"),
    )
    pct = F.try_divide(100.0 * F.col("formed_4q"), F.nullif(F.col("formed_8q"), F.lit(0.0)))
    return totals.withColumn("pct_within_4q", pct)


def area_share_of_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's annual total per series and its percent share of the national total.

    The per-area totals are materialised once, since both the output rows and the national
    totals read them. National totals (one row per series and year) are aggregated from them and
    joined back; that side is as small as the number of series times years, so Spark broadcasts
    it.
    """
    per_area = materialize(
        long_panel(spark, data_dir).groupBy("series", "year", "geo").agg(F.sum("count").alias("total"))
    )
    national = per_area.groupBy("series", "year").agg(F.sum("total").alias("national_total"))
    share = F.try_divide(100.0 * F.col("total"), F.nullif(F.col("national_total"), F.lit(0.0)))
    return per_area.join(national, on=["series", "year"], how="inner").select(
        "series", "year", "geo", "total", "national_total", share.alias("share_pct")
    )


def area_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's business-application rank per year and how it moved from its previous year.

    ``rank`` is 1 for the largest annual total (ties by area code); ``prev_rank`` is the rank
    in the nearest earlier year the area has, and ``rank_change = prev_rank - rank`` (positive
    when the area moved up). Ranks come from a distributed sort of the per-area totals, so a
    year's areas are never ranked in a single task; the change is a window over each area's
    few years.
    """
    totals = materialize(
        long_panel(spark, data_dir)
        .where(F.col("series") == APPLICATIONS)
        .groupBy("year", "geo")
        .agg(F.sum("count").alias("total_apps"))
    )
    ranks = ranked(totals, "total_apps", by=["year"], descending=True, tiebreak=["geo"]).select(
        "geo", "year", "total_apps", (F.col("_rank") + 1).cast("int").alias("rank")
    )
    previous = F.lag("rank").over(Window.partitionBy("geo").orderBy("year"))
    return ranks.withColumn("prev_rank", previous).withColumn(
        "rank_change", F.col("prev_rank") - F.col("rank")
    )
