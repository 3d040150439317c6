"""Reading month cells delivered as text.

A cell is a number only when its trimmed text is a plain decimal literal. Special values
(NaN and infinities) are recognised separately because cleaning drops the whole row for them,
while any other unreadable text (suppression marks, thousands separators) loses only its cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction, optional exponent: 2.9, 1.2e3, -1, 12.0.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"
# NaN in any letter case, with an optional sign.
NAN_PATTERN = r"^[+-]?[nN][aA][nN]$"
# Inf or Infinity in any letter case, with an optional sign.
INFINITY_PATTERN = r"^[+-]?[iI][nN][fF]([iI][nN][iI][tT][yY])?$"
# Either special value.
SPECIAL_PATTERN = r"^[+-]?([nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$"

# Characters removed from both ends of every text field: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\u000b\f\r"


def trim_text(c: Column) -> Column:
    """``c`` without surrounding white space; inner characters are untouched."""
    return F.btrim(c, F.lit(WHITESPACE))


def is_decimal(cell: Column) -> Column:
    """True when the text is a decimal literal; null for a null cell."""
    return cell.rlike(DECIMAL_PATTERN)


def is_nan_text(cell: Column) -> Column:
    return cell.rlike(NAN_PATTERN)


def is_infinite_text(cell: Column) -> Column:
    return cell.rlike(INFINITY_PATTERN)


def is_special_text(cell: Column) -> Column:
    """True for text that reads as NaN or plus or minus infinity."""
    return cell.rlike(SPECIAL_PATTERN)


def decimal_value(cell: Column) -> Column:
    """The number a decimal literal denotes, else null."""
    return F.when(is_decimal(cell), cell.cast("double"))


def is_nan_number(value: Column) -> Column:
    return F.coalesce(F.isnan(value), F.lit(False))


def is_infinite_number(value: Column) -> Column:
    return F.coalesce(F.abs(value) == F.lit(float("inf")), F.lit(False))
