"""Profiles and data-quality counts of panels, returned as tables rather than printed.

Every profile is one aggregation pass over the table: all per-column counters are computed
side by side in a single ``agg`` (partially on the map side), and only the one-row result is
reshaped into a row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions.cells import (
    is_infinite_number,
    is_infinite_text,
    is_nan_number,
    is_nan_text,
)
from panelkit.operators.describe import QUARTILES
from panelkit.operators.quantiles import exact_quantiles


def _rows_from_one(one: DataFrame, entries: list[Column]) -> DataFrame:
    """Turn a one-row aggregate into one row per struct in ``entries``."""
    return one.select(F.inline(F.array(*entries)))


def cell_audit(df: DataFrame, months: Sequence[str], months_are_text: bool) -> DataFrame:
    """Missing, NaN and infinite cells per column, in table order.

    ``n_missing`` counts nulls plus NaN cells; NaN and infinities are only looked for in the
    ``months`` columns (read from text when ``months_are_text``).
    """
    aggs: list[Column] = []
    entries: list[Column] = []
    for position, name in enumerate(df.columns, start=1):
        c = F.col(name)
        if name in months:
            nan = is_nan_text(c) if months_are_text else is_nan_number(c)
            inf = is_infinite_text(c) if months_are_text else is_infinite_number(c)
            nan_count, inf_count = F.count_if(F.coalesce(nan, F.lit(False))), F.count_if(
                F.coalesce(inf, F.lit(False))
            )
        else:
            nan = F.lit(False)
            nan_count, inf_count = F.lit(0).cast("long"), F.lit(0).cast("long")
        aggs += [
            F.count_if(c.isNull() | F.coalesce(nan, F.lit(False))).alias(f"m{position}"),
            nan_count.alias(f"n{position}"),
            inf_count.alias(f"i{position}"),
        ]
        entries.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(position).alias("column_position"),
                F.col(f"m{position}").cast("long").alias("n_missing"),
                F.col(f"n{position}").cast("long").alias("n_nan"),
                F.col(f"i{position}").cast("long").alias("n_infinite"),
            )
        )
    return _rows_from_one(df.agg(*aggs), entries)


def missing_counts(df: DataFrame) -> DataFrame:
    """Missing cells per column in table order; NaN counts as missing in float columns."""
    aggs, entries = [], []
    for position, field in enumerate(df.schema.fields, start=1):
        c = F.col(field.name)
        missing = c.isNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | is_nan_number(c)
        aggs.append(F.count_if(missing).alias(f"m{position}"))
        entries.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(position).alias("column_position"),
                F.col(f"m{position}").cast("long").alias("n_missing"),
            )
        )
    return _rows_from_one(df.agg(*aggs), entries)


def _type_name(dtype: T.DataType) -> str:
    if isinstance(dtype, T.StringType):
        return "string"
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType)):
        return "int"
    if isinstance(dtype, T.LongType):
        return "long"
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return "double"
    if isinstance(dtype, T.DateType):
        return "date"
    return dtype.simpleString()


def _as_number(c: Column, dtype: T.DataType) -> Column | None:
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("double")
    if isinstance(dtype, T.NumericType):
        return c.cast("double")
    return None


def column_summary(df: DataFrame, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Type, row count, missing cells and, for number and date columns, range, quartiles, mean.

    Dates enter as days since 1970-01-01. Quartiles are exact by default, from a distributed sort
    of the counted values of all number columns at once; with ``approximate`` they come from a
    quantile sketch of relative rank error ``1 / accuracy``. Minimum, maximum and mean stay exact.
    """
    aggs: list[Column] = [F.count(F.lit(1)).alias("n_rows")]
    entries: list[Column] = []
    numbers: list[Column] = []
    null_double = F.lit(None).cast("double")
    for position, field in enumerate(df.schema.fields, start=1):
        c = F.col(field.name)
        aggs.append(F.count_if(c.isNull()).alias(f"m{position}"))
        number = _as_number(c, field.dataType)
        lo = mean = hi = null_double
        sketch = F.lit(None).cast("array<double>")
        if number is not None:
            numbers.append(F.struct(F.lit(position).alias("column_position"), number.alias("value")))
            aggs += [
                F.min(number).alias(f"lo{position}"),
                F.avg(number).alias(f"avg{position}"),
                F.max(number).alias(f"hi{position}"),
            ]
            lo, mean, hi = (F.col(f"{k}{position}") for k in ("lo", "avg", "hi"))
            if approximate:
                aggs.append(F.percentile_approx(number, QUARTILES, accuracy).cast("array<double>").alias(f"q{position}"))
                sketch = F.col(f"q{position}")
        entries.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(position).alias("column_position"),
                F.lit(_type_name(field.dataType)).alias("data_type"),
                F.col("n_rows").cast("long").alias("n_values"),
                F.col(f"m{position}").cast("long").alias("n_missing"),
                lo.cast("double").alias("min_value"),
                mean.cast("double").alias("mean_value"),
                hi.cast("double").alias("max_value"),
                sketch.alias("sketched"),
            )
        )
    rows = _rows_from_one(df.agg(*aggs), entries)
    if numbers and not approximate:
        values = df.select(F.inline(F.array(*numbers)))
        exact = exact_quantiles(values, "value", QUARTILES, ["column_position"], name="exact")
        rows = rows.join(exact, "column_position", "left")
        q = F.col("exact")
    else:
        q = F.col("sketched")
    return rows.select(
        "column_name", "column_position", "data_type", "n_values", "n_missing", "min_value",
        q[0].alias("q1"), q[1].alias("median_value"), "mean_value", q[2].alias("q3"), "max_value",
    )


def duplicate_summary(df: DataFrame) -> DataFrame:
    """Rows, distinct rows over all columns (nulls equal nulls) and rows repeating an earlier one.

    Rows are compared by 128 bits of hash over all cells and over which of them are null, so wide
    text rows are neither held in memory nor shuffled. Identical rows are first counted within each
    map task, so a row repeated many times moves as one counter per task.
    """
    nulls = [F.col(c).isNull() for c in df.columns]
    halves = [F.xxhash64(F.lit(salt), *df.columns, *nulls).alias(f"hash_{salt}") for salt in (1, 2)]
    per_row = df.select(*halves).groupBy("hash_1", "hash_2").agg(F.count(F.lit(1)).alias("copies"))
    return per_row.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_distinct_rows"),
    ).select(
        "n_rows", "n_distinct_rows", (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_duplicates")
    )
