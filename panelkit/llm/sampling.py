"""Choose a fixed number of rows by a hash of their id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hashed(id_col: str) -> Column:
    """A whole number from 0 to 2**63 - 1 for each id."""
    return F.shiftrightunsigned(F.xxhash64(id_col), 1)


def candidates(rows: DataFrame, id_col: str, wanted: int, *by: str) -> DataFrame:
    """Some rows of ``rows``, among them the ``wanted`` with the lowest hashes in each group of ``by``.

    Rows are first counted by the length of their hash in binary. Half of all hashes have the full
    length, a quarter one digit less, and so on. The shortest that suffice leave about twice the wanted
    number, however many rows there are. If many rows share an id, all of them may be left; rows
    without an id never are.
    """
    length = F.length(F.bin(hashed(id_col)))
    rows = rows.where(F.col(id_col).isNotNull())
    counts = rows.groupBy(*by, length.alias("_length")).agg(F.count("*").alias("_rows"))
    shorter = Window.partitionBy(*by or [F.lit(0)]).orderBy("_length").rowsBetween(Window.unboundedPreceding, -1)
    needed = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(shorter), F.lit(0)))
    needed = needed.where(F.col("_before") < wanted).select(*by, "_length")
    # At most 63 rows for each group.
    return rows.withColumn("_length", length).join(F.broadcast(needed), [*by, "_length"], "left_semi").select(*rows.columns)


def lowest_hashes(rows: DataFrame, id_col: str, wanted: int) -> DataFrame:
    """The ``wanted`` rows whose ids have the lowest hashes, or all with an id if there are fewer."""
    return candidates(rows, id_col, wanted).orderBy(hashed(id_col), id_col).limit(wanted)
