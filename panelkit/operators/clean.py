"""Scope, de-duplicate and drop incomplete rows of a wide panel.

The order matters. Rows outside the scope are removed first, so that later work (the
all-column de-duplication shuffle above all) only sees rows the analysis keeps. Rows repeated in
every column then count once; rows that share a key but differ in a month are different rows and
are both kept. Last, a row with any missing value or a NaN or infinite month is dropped whole,
before months are read as numbers: a missing month removes that area's year for the series,
while unreadable text loses only its own cell later, in the long panel.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.cells import is_infinite_number, is_nan_number, is_special_text
from panelkit.schema import DEFAULT_SCOPE, KEY_COLUMNS, MONTHS, Scope
from panelkit.sources.panel import area_codes_of_types


def scope_predicate(scope: Scope = DEFAULT_SCOPE) -> Column:
    """Adjustment, sector and year part of the scope, on normalised (trimmed) columns.

    The integer year test comes first: it is pushed into the Parquet scan and, evaluated
    before the text tests, spares trimming the rows of other years.
    """
    codes = scope.adjustments()
    sa = F.col("sa") == codes[0] if len(codes) == 1 else F.col("sa").isin(*codes)
    cond = F.col("year").between(scope.first_year, scope.last_year) & sa
    if scope.naics_sector is not None:
        cond = cond & (F.col("naics_sector") == scope.naics_sector)
    return cond


def in_scope(panel: DataFrame, areas: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Rows of a normalised panel inside ``scope``, repeats kept.

    The area test is a semi join with the codes of the wanted area types. Spark broadcasts the
    code list when its measured size is below the broadcast threshold and otherwise plans a
    shuffle join, whose skewed partitions (large areas) adaptive execution splits.
    """
    codes = area_codes_of_types(areas, scope.area_types)
    return panel.where(scope_predicate(scope)).join(codes, on="geo", how="left_semi").select(
        *panel.columns
    )


def complete_text_row() -> Column:
    """No column is null and no text month reads as NaN or an infinity.

    Each month is referenced once: a null cell makes the pattern test null, which counts as
    incomplete. Spark pushes this filter below the loading projection and re-derives the
    trimmed cell at every reference, so a separate null test would trim every month again.
    """
    keys = reduce(and_, [F.col(c).isNotNull() for c in KEY_COLUMNS])
    usable = [F.coalesce(~is_special_text(F.col(m)), F.lit(False)) for m in MONTHS]
    return reduce(and_, usable, keys)


def complete_numeric_row() -> Column:
    """No column is null and no numeric month is NaN or an infinity."""
    present = reduce(and_, [F.col(c).isNotNull() for c in KEY_COLUMNS + MONTHS])
    special = reduce(
        or_, [is_nan_number(F.col(m)) | is_infinite_number(F.col(m)) for m in MONTHS]
    )
    return present & ~special


def distinct_in_scope(panel: DataFrame, areas: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """In-scope rows with rows identical in every column counted once (nulls match nulls)."""
    return in_scope(panel, areas, scope).distinct()


def clean_text_panel(panel: DataFrame, areas: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """The clean wide panel: scoped, de-duplicated, complete rows; months still text."""
    return distinct_in_scope(panel, areas, scope).where(complete_text_row())


def clean_numeric_panel(
    panel: DataFrame, areas: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """The clean numeric panel: scoped, de-duplicated, complete rows; months unchanged."""
    return distinct_in_scope(panel, areas, scope).where(complete_numeric_row())
