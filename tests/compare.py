"""Helpers to compare Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime
import math

import duckdb

from panelkit.schema import table_path

TABLES = ("monthly_panel", "monthly_panel_num", "area_codes")


# Spark type names and the DuckDB types that stand for them.
SAME_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "date": "DATE",
    "boolean": "BOOLEAN",
}


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(data_dir, t)}')")
    rel = con.sql(sql)
    return rel.columns, [str(t) for t in rel.types], rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        if v == 0:
            return 0.0
        # Round to ``digits`` significant figures so sums in another order still match.
        return float(f"{v:.{digits}g}")
    if isinstance(v, datetime.datetime):
        return v.date()
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows, digits: int = 9) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, data_dir: str, sql: str, digits: int = 9) -> None:
    names, types, expected = duckdb_rows(data_dir, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    spark_types = [SAME_TYPES.get(f.dataType.simpleString(), f.dataType.simpleString()) for f in spark_df.schema]
    assert spark_types == types, list(zip(names, spark_types, types))
    got = [tuple(r) for r in spark_df.collect()]
    a, b = normalized(got, digits), normalized(expected, digits)
    assert len(a) == len(b), (len(a), len(b))
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, diffs[:5]
