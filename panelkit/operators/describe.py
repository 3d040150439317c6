"""Descriptive statistics of long panels: totals, spreads across areas and over months.

Quartiles are the values at sorted position ``1 + (n - 1) p``, linearly interpolated. Across areas
they come from a distributed sort; over months, where a group has at most a few hundred totals,
from Spark's ``percentile``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.calendar import quarter_label
from panelkit.operators.quantiles import exact_quantiles

QUARTILES = [0.25, 0.5, 0.75]


def spread_columns(value: Column, suffix: str) -> dict[str, Column]:
    """Mean, median, sample sd, quartiles, iqr, min and max of ``value``, named ``*suffix``."""
    q = F.percentile(value, QUARTILES)
    return {
        f"mean{suffix}": F.avg(value),
        f"median{suffix}": q[1],
        f"sd{suffix}": F.stddev_samp(value),
        f"q1{suffix}": q[0],
        f"q3{suffix}": q[2],
        f"iqr{suffix}": q[2] - q[0],
        f"min{suffix}": F.min(value),
        f"max{suffix}": F.max(value),
    }


def distinct_areas(long: DataFrame, by: Sequence[str], name: str = "n_states") -> DataFrame:
    """Number of distinct areas per ``by`` group, from a per-area pre-aggregation."""
    return long.select(*by, "geo").distinct().groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def area_spread(long: DataFrame, by: Sequence[str]) -> DataFrame:
    """How counts spread across areas in each ``by`` group.

    Every row is a value, so two rows of one area and month both count; ``n_states`` counts
    distinct areas. Columns: ``by``, ``n_states``, ``total_us`` and the ``*_state`` spread.

    The moments are one aggregation keyed by the group alone. The distinct areas come from a
    separate per-area pre-aggregation: mixing a distinct count into the first aggregation
    would make Spark key its partial step by group and area, with a quantile buffer for every
    area. The exact quartiles come from a distributed sort of counted values
    (:func:`panelkit.operators.quantiles.exact_quantiles`), so no task holds a whole group.
    """
    c = F.col("count")
    moments = [
        F.sum(c).alias("total_us"),
        F.avg(c).alias("mean_state"),
        F.stddev_samp(c).alias("sd_state"),
        F.min(c).alias("min_state"),
        F.max(c).alias("max_state"),
    ]
    quartiles = exact_quantiles(long, "count", QUARTILES, by, name="_q")
    spread = long.groupBy(*by).agg(*moments).join(quartiles, on=list(by), how="inner")
    q = F.col("_q")
    return spread.join(distinct_areas(long, by), on=list(by), how="inner").select(
        *by,
        "n_states",
        "total_us",
        "mean_state",
        q[1].alias("median_state"),
        "sd_state",
        q[0].alias("q1_state"),
        q[2].alias("q3_state"),
        (q[2] - q[0]).alias("iqr_state"),
        "min_state",
        "max_state",
    )


def national_totals(long: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """Sum of ``count`` over all areas and rows for each ``by`` group, named ``name``."""
    return long.groupBy(*by).agg(F.sum("count").alias(name))


def monthly_spread(totals: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Spread of monthly totals within each ``by`` group, as ``*_monthly`` columns."""
    stats = spread_columns(F.col(value), "_monthly")
    order = ["mean", "median", "sd", "min", "q1", "q3", "iqr", "max"]
    return totals.groupBy(*by).agg(*[stats[f"{k}_monthly"].alias(f"{k}_monthly") for k in order])


def quarterly_summary(
    trend: DataFrame, value: str, names: tuple[str, str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Mean, minimum and maximum of monthly totals per calendar quarter.

    ``trend`` has a first-of-month ``date`` and the total ``value``; ``names`` name the mean,
    minimum and maximum columns.
    """
    avg_name, min_name, max_name = names
    tagged = trend.select(
        *by,
        F.year("date").alias("year"),
        quarter_label(F.col("date")).alias("quarter"),
        F.col(value).alias("value"),
    )
    return tagged.groupBy(*by, "year", "quarter").agg(
        F.avg("value").alias(avg_name),
        F.min("value").alias(min_name),
        F.max("value").alias(max_name),
    )
