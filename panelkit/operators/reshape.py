"""Reshape clean wide panels into long panels and the consolidated export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.calendar import month_start
from panelkit.functions.cells import decimal_value
from panelkit.functions.labels import formation_status, series_label
from panelkit.schema import KEY_COLUMNS, MONTHS


def months_as_rows(wide: DataFrame) -> DataFrame:
    """One row per wide row and month: the key, ``month``, ``month_num`` and the ``cell``."""
    entries = F.array(
        *[
            F.struct(F.lit(m).alias("month"), F.lit(i).alias("month_num"), F.col(m).alias("cell"))
            for i, m in enumerate(MONTHS, start=1)
        ]
    )
    return wide.select(*KEY_COLUMNS, F.inline(entries))


def _long_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        *KEY_COLUMNS,
        "month",
        "count",
        month_start(F.col("year"), F.col("month_num")).alias("date"),
        series_label(F.col("series")).alias("series_label"),
    )


def long_from_text(clean: DataFrame) -> DataFrame:
    """Long panel of a clean text panel: months whose text is a decimal number become rows.

    Cells with other text (``D``, ``1,204``) drop out alone; the rest of the row stays.
    """
    rows = months_as_rows(clean).withColumn("count", decimal_value(F.col("cell")))
    return _long_columns(rows.where(F.col("count").isNotNull()))


def long_from_numeric(clean: DataFrame) -> DataFrame:
    """Long panel of a clean numeric panel: all twelve months of every row, values unchanged."""
    rows = months_as_rows(clean).withColumn("count", F.col("cell"))
    return _long_columns(rows)


def consolidated(long: DataFrame) -> DataFrame:
    """The deliverable layout of a long panel.

    Counts are truncated toward zero to 32-bit integers; a value that does not fit becomes null.
    """
    return long.select(
        F.col("date").alias("filing_date"),
        F.col("year").cast("int").alias("year"),
        F.col("month"),
        F.col("geo").alias("location"),
        F.col("series").alias("filing_type"),
        F.col("series_label").alias("filing_type_label"),
        formation_status(F.col("series")).alias("formation_status"),
        F.col("count").try_cast("int").alias("count"),
    )
