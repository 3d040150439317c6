"""Build training sequences from a document table: filter, de-duplicate, mix and pack.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/results/sequences")

The data folder holds ``documents`` and ``labels``. Each stage takes ``(spark, docs, data folder)``
and works on everything that the one before it kept. All stages but the last return documents with
the columns that they came with. An empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import exact_dedup, mixing, packing, quality, simhash
from panelkit.llm.storage import written
from panelkit.schema import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    model = quality.document_quality_model(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return docs.where(quality.quality_score(model, F.col("text"), F.col("n_chars")) >= quality.THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each distinct text, white space aside."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with nearly the same fingerprint.

    Documents without an id stay. Where several rows have the same id, all stay if one of them does.
    """
    groups = simhash.near_duplicate_documents(docs)
    dropped = groups.groupBy("doc_id").agg(F.bool_and(F.col("doc_id") != F.col("component_id")).alias("dropped"))
    return docs.join(dropped.where("dropped").select("doc_id"), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document at least once, and those of small sources partly twice."""
    return mixing.mixed(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each piece of each document in a training sequence."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources", mix_sources),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the document table, storing the result of each."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir))
    return docs
