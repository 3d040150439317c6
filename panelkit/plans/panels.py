"""Build the panels every analysis reads: loaded, clean, long, exported, numeric and combined."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.operators.clean import clean_numeric_panel, clean_text_panel
from panelkit.operators.reshape import consolidated, long_from_numeric, long_from_text
from panelkit.schema import DEFAULT_SCOPE, LONG_COLUMNS, LONG_SCHEMA, PANEL_COLUMNS, Scope
from panelkit.session import checkpoint_root
from panelkit.sources.export import read_export, write_csv
from panelkit.sources.panel import PanelTables


# Stored layout of the long panel: data columns first, then the partition columns.
LONG_PARTITIONED_SCHEMA = T.StructType(
    [f for f in LONG_SCHEMA.fields if f.name not in ("series", "year")]
    + [f for f in LONG_SCHEMA.fields if f.name in ("series", "year")]
)


def panel_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the text panel with its schema checked and text normalised.

    Text is trimmed, empty or ``NA`` month cells become null, repeats are kept; a missing or
    mistyped column fails before any job runs.
    """
    return PanelTables(spark, data_dir).text_panel()


def clean_panel(spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """In-scope rows of leaf areas, identical repeats once, incomplete or special rows dropped."""
    tables = PanelTables(spark, data_dir)
    return clean_text_panel(tables.text_panel(), tables.areas(), scope)


def long_panel(spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """One row per clean row and readable month, with ``count``, ``date`` and ``series_label``."""
    return long_from_text(clean_panel(spark, data_dir, scope))


def clean_panel_preview(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """The first ``n`` clean rows in key order, then month text, all ascending."""
    return clean_panel(spark, data_dir).orderBy(*[F.asc(c) for c in PANEL_COLUMNS]).limit(n)


def distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct series codes of the clean panel (exact, case-sensitive)."""
    return clean_panel(spark, data_dir).select("series").distinct()


def distinct_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct area codes of the clean panel."""
    return clean_panel(spark, data_dir).select("geo").distinct()


def export_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for written results.

    It lies under the session's checkpoint folder, which all machines share. Without one, an
    output path must be given instead: a default could be local to each machine.
    """
    root = checkpoint_root(spark)
    if not root:
        raise ValueError("give an output path, or set spark.checkpoint.dir to a shared folder")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def write_consolidated_export(long: DataFrame, path: str) -> DataFrame:
    """Write the deliverable CSV folder of ``long`` at ``path`` and return it as read back."""
    write_csv(consolidated(long), path)
    return read_export(long.sparkSession, path)


def consolidated_export(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the consolidated export of the long panel and return the written rows.

    Without ``output_path`` the folder is a new one from :func:`export_folder`.
    """
    path = output_path or export_folder(spark, "consolidated_export")
    return write_consolidated_export(long_panel(spark, data_dir), path)


def numeric_clean_panel(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """The clean numeric delivery: in scope, repeats once, no null, NaN or infinite value."""
    tables = PanelTables(spark, data_dir)
    return clean_numeric_panel(tables.numeric_panel(), tables.areas(), scope)


def numeric_long_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of the clean numeric delivery: twelve rows per clean row."""
    return long_from_numeric(numeric_clean_panel(spark, data_dir))


def combined_long_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both deliveries' long panels, tagged ``text`` or ``number`` in ``delivery``; nothing merged."""
    text = long_panel(spark, data_dir).withColumn("delivery", F.lit("text"))
    number = numeric_long_panel(spark, data_dir).withColumn("delivery", F.lit("number"))
    return text.unionByName(number)


def write_long_panel(spark: SparkSession, data_dir: str, output_path: str) -> DataFrame:
    """Store the long panel as Parquet partitioned by series and year, and return it read back.

    Later analyses of a large panel can then read this table instead of cleaning the raw panel
    again; a filter on series or year prunes whole folders. The output folder must not exist.
    """
    long = long_panel(spark, data_dir)
    long.write.mode("errorifexists").partitionBy("series", "year").parquet(output_path)
    return read_long_panel(spark, output_path)


def read_long_panel(spark: SparkSession, path: str) -> DataFrame:
    """A long panel stored by :func:`write_long_panel`, columns in their usual order."""
    return spark.read.schema(LONG_PARTITIONED_SCHEMA).parquet(path).select(*LONG_COLUMNS)
