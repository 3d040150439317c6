"""Monthly histories per area and series: differences, gaps, seasons, forecasts and drivers.

Cleaning drops a row whole when one month is missing. The jobs here that need single months take
them from the uncleaned rows instead. A month then has a count if all cells that read as a number
agree on it, so repeated rows change nothing and contradicting ones leave a gap.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions.calendar import month_start
from panelkit.functions.cells import decimal_value
from panelkit.functions.stats import percent_change
from panelkit.operators.clean import clean_text_panel, in_scope
from panelkit.operators.reshape import long_from_text
from panelkit.plans.panels import long_panel
from panelkit.schema import (
    APPLICATIONS,
    CORPORATE_APPLICATIONS,
    DEFAULT_SCOPE,
    EMPLOYER_FORMATIONS,
    HIGH_PROPENSITY,
    KEY_COLUMNS,
    MONTHS,
    PLANNED_WAGE_APPLICATIONS,
    Scope,
)
from panelkit.session import materialize
from panelkit.sources.panel import PanelTables

BASE_YEAR = 2019
FORECAST_YEAR = 2025
DRIVERS = (APPLICATIONS, HIGH_PROPENSITY, PLANNED_WAGE_APPLICATIONS, CORPORATE_APPLICATIONS)
# Eigenvalue of the drivers' correlation matrix up to which they count as dependent.
DEPENDENT = 1e-11
DRIVER_SCHEMA = "term string, estimate double, std_error double, t double, n_obs bigint, r_squared double"


def agreed(value: Column) -> Column:
    """The one value that a group's rows hold, nulls aside; null if they hold several."""
    return F.when(F.min(value) == F.max(value), F.min(value))


def finite(value: Column) -> Column:
    """The value unless it is NaN or infinite."""
    return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)


def delivery_differences_of(text: DataFrame, number: DataFrame) -> DataFrame:
    """Months whose counts differ between a text and a number delivery, or that only one has."""
    # Areas that only one delivery covers go first, before any of their cells is read.
    named = F.col("series").isNotNull() & F.col("year").isNotNull()
    text, number = text.where(named), number.where(named)
    covered = materialize(text.select("geo").distinct().intersect(number.select("geo").distinct()))
    text, number = (panel.join(covered, "geo", "left_semi") for panel in (text, number))
    text = text.select(*KEY_COLUMNS, *[finite(decimal_value(F.col(m))).alias(m) for m in MONTHS])
    number = number.select(*KEY_COLUMNS, *[finite(F.col(m)).alias(m) for m in MONTHS])
    both = text.withColumn("is_text", F.lit(True)).unionByName(number.withColumn("is_text", F.lit(False)))
    # Whole rows are grouped before their months become rows, which moves a twelfth of the keys.
    months = F.array(*[
        F.struct(
            F.lit(m).alias("month"),
            agreed(F.when(F.col("is_text"), F.col(m))).alias("text_count"),
            agreed(F.when(~F.col("is_text"), F.col(m))).alias("number_count"),
        )
        for m in MONTHS
    ])
    counts = both.groupBy(*KEY_COLUMNS).agg(months.alias("months"))
    differing = counts.select(*KEY_COLUMNS, F.inline("months")).where(~F.col("text_count").eqNullSafe(F.col("number_count")))
    return differing.withColumn("difference", F.col("number_count") - F.col("text_count"))


def monthly_counts_of(
    panel: DataFrame, areas: DataFrame, scope: Scope = DEFAULT_SCOPE, by: tuple[str, ...] = ("geo", "series", "year")
) -> DataFrame:
    """``by, counts``: the twelve agreed counts of each year, from uncleaned rows."""
    rows = in_scope(panel, areas, scope).where(F.col("series").isNotNull())
    counts = F.array(*[agreed(decimal_value(F.col(m))) for m in MONTHS])
    return rows.groupBy(*by).agg(counts.alias("counts"))


def gap_filled_of(counts: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Every month of the period for each area and series that has any count.

    Gaps lie on the straight line between the nearest counts, or equal the nearest one at an end.
    """
    years = F.map_from_entries(F.collect_list(F.struct("year", "counts")))
    histories = counts.groupBy("geo", "series").agg(years.alias("years"))
    calendar = F.sequence(F.lit(0), F.lit(12 * (last_year - first_year + 1) - 1))
    cells = histories.select("geo", "series", "years", F.explode(calendar).alias("n"))
    year, month = F.floor(F.col("n") / 12).cast("int") + first_year, F.col("n") % 12
    cells = cells.select("geo", "series", "n", month_start(year, month + 1).alias("date"), F.col("years")[year][month].alias("observed"))
    in_order = Window.partitionBy("geo", "series").orderBy("n")
    seen = F.when(F.col("observed").isNotNull(), F.struct("n", "observed"))
    before = F.last(seen, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first(seen, ignorenulls=True).over(in_order.rowsBetween(0, Window.unboundedFollowing))
    cells = cells.withColumns({"a": before, "b": after}).where("a IS NOT NULL OR b IS NOT NULL")
    a, b = F.col("a"), F.col("b")
    on_line = a["observed"] + (b["observed"] - a["observed"]) * (F.col("n") - a["n"]) / (b["n"] - a["n"])
    return cells.select(
        "geo",
        "series",
        "date",
        F.when(F.col("observed").isNotNull(), F.col("observed"))
        .when(a.isNull(), b["observed"])
        .when(b.isNull(), a["observed"])
        .otherwise(on_line)
        .alias("count"),
        F.when(F.col("observed").isNotNull(), "observed").otherwise("filled").alias("status"),
    )


def seasonally_adjusted_of(filled: DataFrame) -> DataFrame:
    """``filled`` with the counts over the seasonal factor of their calendar month.

    The trend is a centred twelve-month average. A month's factor is the mean of count over trend,
    scaled so that the twelve factors of an area and series average 1.
    """
    history = Window.partitionBy("geo", "series")
    in_order = history.orderBy("date")
    ends = F.lag("count", 6).over(in_order) + F.lead("count", 6).over(in_order)
    trend = (ends / 2 + F.sum("count").over(in_order.rowsBetween(-5, 5))) / 12
    rows = filled.withColumn("trend", trend)
    ratio = F.try_divide("count", F.nullif(F.col("trend"), F.lit(0.0)))
    rows = rows.withColumn("raw", F.avg(ratio).over(Window.partitionBy("geo", "series", F.month("date"))))
    mean = F.when(F.count("raw").over(history) == F.count(F.lit(1)).over(history), F.avg("raw").over(history))
    rows = rows.withColumn("seasonal_factor", F.try_divide("raw", F.nullif(mean, F.lit(0.0))))
    adjusted = F.try_divide("count", F.nullif(F.col("seasonal_factor"), F.lit(0.0)))
    return rows.drop("raw").withColumn("adjusted", adjusted)


def area_forecast_of(long: DataFrame, published: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """Each month of ``year`` by a level for its calendar month and one slope over the years.

    ``published`` has the counts of that year (:func:`monthly_counts_of`) to compare with.
    """
    ahead = F.col("year") - year
    months = long.groupBy("geo", "series", F.month("date").alias("month")).agg(
        F.avg("count").alias("level"),
        F.avg(ahead).alias("ahead"),
        (F.covar_pop(ahead.cast("double"), "count") * F.count("count")).alias("together"),
        (F.var_pop(ahead) * F.count("count")).alias("spread"),
    )
    fits = months.groupBy("geo", "series").agg(
        F.try_divide(F.sum("together"), F.nullif(F.sum("spread"), F.lit(0.0))).alias("slope"),
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("level", "ahead")))).alias("months"),
    )
    rows = fits.join(published.where(F.col("year") == year), ["geo", "series"], "left").select(
        "geo", "series", "slope", "months", "counts", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")
    )
    fitted = F.col("months")[F.col("month")]
    return rows.select(
        "geo",
        "series",
        month_start(F.lit(year), F.col("month")).alias("date"),
        (fitted["level"] - F.col("slope") * fitted["ahead"]).alias("forecast"),
        F.col("counts")[F.col("month") - 1].alias("published"),
    ).withColumn("error", F.col("forecast") - F.col("published"))


def _regression(moments: dict) -> list[tuple]:
    """Rows of ``DRIVER_SCHEMA`` from the number, means and population covariances of all columns."""
    n, k = moments["n"], len(DRIVERS)
    undetermined = [(term, None, None, None, n, None) for term in ("intercept", *DRIVERS)]
    if n <= k:
        return undetermined
    mean, products = np.array(moments["means"]), np.array(moments["products"]).reshape(k + 1, k + 1) * n
    xx, xy, yy = products[1:, 1:], products[1:, 0], products[0, 0]
    scale = np.sqrt(np.diag(xx))
    if not scale.all() or np.linalg.eigvalsh(xx / np.outer(scale, scale))[0] <= DEPENDENT:
        return undetermined
    inverse = np.linalg.inv(xx / np.outer(scale, scale)) / np.outer(scale, scale)
    slopes = inverse @ xy
    residual = max(0.0, yy - slopes @ xy)
    estimates = [mean[0] - slopes @ mean[1:], *slopes]
    variances = [1 / n + mean[1:] @ inverse @ mean[1:], *np.diag(inverse)]
    r_squared = float(1 - residual / yy) if yy else None
    rows = []
    for term, estimate, variance in zip(("intercept", *DRIVERS), estimates, variances):
        error = float(np.sqrt(variance * residual / (n - k - 1))) if n > k + 1 else None
        rows.append((term, float(estimate), error, float(estimate) / error if error else None, n, r_squared))
    return rows


def _regressions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in DRIVER_SCHEMA.split(", ")]
    types = [pa.string(), pa.float64(), pa.float64(), pa.float64(), pa.int64(), pa.float64()]
    for batch in batches:
        for moments in batch.to_pylist():
            columns = zip(*_regression(moments))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def formation_drivers_of(long: DataFrame) -> DataFrame:
    """Least-squares fit of employer formations on the kinds of application.

    One observation per area and month that has all series. Spark reduces them to means and
    covariances, a single row, from which the five coefficients follow.
    """
    series = (EMPLOYER_FORMATIONS, *DRIVERS)
    values = [F.avg(F.when(F.col("series") == s, F.col("count"))).alias(s) for s in series]
    observations = long.where(F.col("series").isin(*series)).groupBy("geo", "date").agg(*values).dropna()
    moments = observations.agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(s) for s in series]).alias("means"),
        F.array(*[F.covar_pop(a, b) for a in series for b in series]).alias("products"),
    )
    return moments.mapInArrow(_regressions, DRIVER_SCHEMA)


# --- queries --------------------------------------------------------------------------------


def delivery_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = PanelTables(spark, data_dir)
    return delivery_differences_of(tables.text_panel(), tables.numeric_panel())


def pre_pandemic_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly count of each area and series since 2021 against that of 2019."""
    tables = PanelTables(spark, data_dir)
    scope = replace(DEFAULT_SCOPE, first_year=BASE_YEAR)
    is_base = F.col("year") == BASE_YEAR
    compared = is_base | (F.col("year") >= DEFAULT_SCOPE.first_year)
    long = long_from_text(clean_text_panel(tables.text_panel().where(compared), tables.areas(), scope))
    means = long.groupBy("geo", "series").agg(
        F.avg(F.when(is_base, F.col("count"))).alias("mean_2019"),
        F.avg(F.when(~is_base, F.col("count"))).alias("mean_after"),
    )
    return means.withColumn("change_pct", percent_change(F.col("mean_after"), F.col("mean_2019")))


def gap_filled_panel(spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    tables = PanelTables(spark, data_dir)
    counts = monthly_counts_of(tables.text_panel(), tables.areas(), scope)
    return gap_filled_of(counts, scope.first_year, scope.last_year)


def seasonally_adjusted_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonally_adjusted_of(gap_filled_panel(spark, data_dir).drop("status"))


def area_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = PanelTables(spark, data_dir)
    scope = replace(DEFAULT_SCOPE, first_year=FORECAST_YEAR, last_year=FORECAST_YEAR)
    published = monthly_counts_of(tables.text_panel(), tables.areas(), scope)
    return area_forecast_of(long_panel(spark, data_dir), published)


def formation_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return formation_drivers_of(long_panel(spark, data_dir))
