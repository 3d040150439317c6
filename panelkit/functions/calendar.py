"""Month names, month numbers, first-of-month dates, quarters and coverage captions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(year: Column, month_num: Column) -> Column:
    """First day of the given month."""
    return F.make_date(year, month_num, F.lit(1))


def quarter_label(date: Column) -> Column:
    """``Q1`` to ``Q4``: months 1 to 3 are Q1, and so on."""
    return F.concat(F.lit("Q"), F.quarter(date).cast("string"))


def month_year_long(date: Column) -> Column:
    """Full English month name and year, e.g. ``December 2024``."""
    return F.date_format(date, "MMMM yyyy")


def month_year_short(date: Column) -> Column:
    """Three-letter English month abbreviation and year, e.g. ``Dec 2024``."""
    return F.date_format(date, "MMM yyyy")
