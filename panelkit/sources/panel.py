"""Load wide panels with a checked schema and normalised text.

Panels arrive as Parquet (or CSV, see :func:`read_panel_csv`). Loading checks that the twelve
month columns and five key columns exist with usable types, trims every text field and, for text
months, turns empty or ``NA`` cells into nulls. Other text, such as suppression marks, is kept
as it is so that cleaning can tell a missing month from an unreadable one.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions.cells import trim_text
from panelkit.schema import LEAF_AREA_TYPES, MONTHS, PANEL_COLUMNS, TEXT_KEY_COLUMNS, table_path

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = _INTEGRAL + (T.FloatType, T.DoubleType, T.DecimalType)

# Above this size in bytes the JVM interprets a generated method instead of compiling it.
METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
COMPILED_BYTES = "8000"


class PanelSchemaError(ValueError):
    """A panel lacks a required column or holds one of the wrong type."""


def _check_columns(df: DataFrame, month_types: tuple[type, ...], what: str) -> None:
    fields = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in PANEL_COLUMNS if c not in fields]
    if missing:
        raise PanelSchemaError(f"{what} lacks columns {missing}")
    wrong = [c for c in TEXT_KEY_COLUMNS if not isinstance(fields[c], T.StringType)]
    if not isinstance(fields["year"], _INTEGRAL):
        wrong.append("year")
    wrong += [m for m in MONTHS if not isinstance(fields[m], month_types)]
    if wrong:
        types = {c: fields[c].simpleString() for c in wrong}
        raise PanelSchemaError(f"{what} has mistyped columns {types}")


def _text_month(c: str) -> Column:
    # One membership test evaluates the trimmed cell once; filters that Spark pushes below
    # this projection repeat the whole expression for every reference to the month.
    cell = trim_text(F.col(c))
    return F.when(cell.isin("", "NA"), F.lit(None).cast("string")).otherwise(cell)


def normalize_text_panel(raw: DataFrame) -> DataFrame:
    """Checked, trimmed text panel: key text, int year, twelve month cells as text or null.

    Raises :class:`PanelSchemaError` before any job runs when a column is absent or mistyped.
    """
    _check_columns(raw, (T.StringType,), "text panel")
    return raw.select(
        *[trim_text(F.col(c)).alias(c) for c in TEXT_KEY_COLUMNS],
        F.col("year").cast("int").alias("year"),
        *[_text_month(m).alias(m) for m in MONTHS],
    )


def normalize_numeric_panel(raw: DataFrame) -> DataFrame:
    """Checked panel whose months are numbers: key text trimmed, months as doubles."""
    _check_columns(raw, _NUMERIC, "numeric panel")
    return raw.select(
        *[trim_text(F.col(c)).alias(c) for c in TEXT_KEY_COLUMNS],
        F.col("year").cast("int").alias("year"),
        *[F.col(m).cast("double").alias(m) for m in MONTHS],
    )


def read_text_panel(spark: SparkSession, path: str) -> DataFrame:
    """The wide panel with text month cells at ``path``, normalised."""
    return normalize_text_panel(spark.read.parquet(path))


def read_numeric_panel(spark: SparkSession, path: str) -> DataFrame:
    """The wide panel with numeric month cells at ``path``, normalised."""
    return normalize_numeric_panel(spark.read.parquet(path))


def read_panel_csv(spark: SparkSession, path: str) -> DataFrame:
    """A wide panel delivered as CSV files with a header row, normalised like the Parquet one.

    Columns are matched by header name in every file, so their order does not matter; every
    field is read as text and ``year`` is then read as an integer (null if it is not one). A file
    whose header lacks a panel column fails the load, as does a folder without any header.
    """
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", False)
    )
    panels = []
    for files in _files_by_header(spark, path):
        raw = reader.csv(files)
        if "year" in raw.columns:
            raw = raw.withColumn("year", trim_text(F.col("year")).try_cast("int"))
        panels.append(normalize_text_panel(raw))
    if not panels:
        raise PanelSchemaError(f"no CSV file with a header in {path}")
    return reduce(DataFrame.unionByName, panels)


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files at ``path``, those with the same first line together."""
    lines = spark.read.text(path).select(
        "value", F.monotonically_increasing_id().alias("place"), "_metadata.file_path", "_metadata.file_block_start"
    )
    lines = lines.where((F.col("file_block_start") == 0) & (F.trim("value") != ""))
    headers = lines.groupBy("file_path").agg(F.min_by("value", "place").alias("header"))
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("file_path")).alias("files"))
    return [[unquote(f) for f in r["files"]] for r in groups.orderBy("header").collect()]


def store_csv_delivery(spark: SparkSession, csv_path: str, area_codes: list[str], data_dir: str) -> None:
    """Store a CSV delivery as the tables that every analysis reads, in the new folder ``data_dir``.

    ``area_codes`` lists the areas to analyse; each becomes a leaf area of the lookup. Key text
    that is empty or ``NA`` is missing, as it is in a month.

    Trimming all fields of a row makes one very long generated method. While the panel is written,
    Spark runs such steps one by one instead, which the JVM can compile.
    """
    panel = read_panel_csv(spark, csv_path)
    keys = {c: F.when(~F.col(c).isin("", "NA"), F.col(c)) for c in TEXT_KEY_COLUMNS}
    before = spark.conf.get(METHOD_LIMIT)
    spark.conf.set(METHOD_LIMIT, COMPILED_BYTES)
    try:
        panel.withColumns(keys).write.mode("errorifexists").parquet(table_path(data_dir, "monthly_panel"))
    finally:
        spark.conf.set(METHOD_LIMIT, before)
    rows = [(code, code, LEAF_AREA_TYPES[0], None) for code in sorted(set(area_codes))]
    areas = spark.createDataFrame(rows, "geo string, area_name string, area_type string, parent_geo string")
    areas.write.mode("errorifexists").parquet(table_path(data_dir, "area_codes"))


def read_area_codes(spark: SparkSession, path: str) -> DataFrame:
    """Area lookup with trimmed codes: ``geo, area_name, area_type, parent_geo``."""
    raw = spark.read.parquet(path)
    return raw.select(
        trim_text(F.col("geo")).alias("geo"),
        F.col("area_name"),
        F.col("area_type"),
        trim_text(F.col("parent_geo")).alias("parent_geo"),
    )


def area_codes_of_types(areas: DataFrame, area_types: tuple[str, ...]) -> DataFrame:
    """Codes (column ``geo``) of the areas whose type is one of ``area_types``."""
    return areas.where(F.col("area_type").isin(*area_types)).select("geo")


class PanelTables:
    """The panel tables of one data folder, read lazily with their normalisation."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def text_panel(self) -> DataFrame:
        return read_text_panel(self.spark, table_path(self.data_dir, "monthly_panel"))

    def numeric_panel(self) -> DataFrame:
        return read_numeric_panel(self.spark, table_path(self.data_dir, "monthly_panel_num"))

    def areas(self) -> DataFrame:
        return read_area_codes(self.spark, table_path(self.data_dir, "area_codes"))
