"""Uniform shuffle of a table into shards whose row counts differ by at most one.

A uniform permutation of all rows cut into shards sends a random number of rows from each block
of the table to each shard; together these counts follow a multivariate hypergeometric law. Here
the counts are drawn first. Each block then permutes its own rows and deals them out by its
counts, and each shard permutes what it got. The result is a uniform shuffle with exact sizes,
for which no task ever holds more than one block.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.storage import cut_lineage
from panelkit.schema import table_path

SHARDS = 24
SEED = 7


def hypergeometric(rng: np.random.Generator, good: int, total: int, drawn: int) -> int:
    """How many of ``good`` marked items are among ``drawn`` ones out of ``total``.

    Inverts the distribution over the range around its mean that holds all but less than 1e-30
    of the mass, so it works for totals of any size.
    """
    low, high = max(0, drawn - (total - good)), min(drawn, good)
    if low == high:
        return low
    share = good / total
    reach = 12 * math.sqrt(drawn * share * (1 - share)) + 40
    start = max(low, int(drawn * share - reach))
    k = np.arange(start, min(high, int(drawn * share + reach)), dtype=np.float64)
    steps = np.log(good - k) + np.log(drawn - k) - np.log(k + 1) - np.log(total - good - drawn + k + 1)
    weight = np.concatenate([[0.0], np.cumsum(steps)])
    chance = np.cumsum(np.exp(weight - weight.max()))
    return start + int(np.searchsorted(chance, rng.random() * chance[-1], side="right"))


def communication_matrix(block_rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard; shard totals differ by at most one."""
    rng = np.random.default_rng(seed)
    rows = sum(block_rows)
    room = [rows // shards + (s < rows % shards) for s in range(shards)]
    matrix = []
    for left in block_rows:
        free, sent = sum(room), []
        for s in range(shards):
            sent.append(hypergeometric(rng, room[s], free, left) if left else 0)
            free -= room[s]
            left -= sent[s]
        room = [r - n for r, n in zip(room, sent)]
        matrix.append(sent)
    return matrix


def _random(seed: int, columns: list[str]) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def shuffled_shards(rows: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``rows`` with ``shard`` (0 up to ``shards``) and ``slot`` (the place in it, gapless from 0).

    All columns take part in the ordering, so pass an id and what the shards' index needs rather
    than whole texts. Rows alike in every column are interchangeable; nulls are ordinary values.
    Input columns called ``shard`` or ``slot`` are replaced. An empty table stays empty.

    The number of blocks grows with the square root of the row count, so that neither a block nor
    the matrix outgrows one machine. Only the blocks' row counts reach Spark's driver.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    kept = F.struct(*columns).alias("row")
    blocks = max(1, math.isqrt(rows.count()))
    table = cut_lineage(
        rows.select(
            kept,
            F.pmod(_random(seed, columns), F.lit(blocks)).cast("int").alias("block"),
            _random(seed + 1, columns).alias("first_order"),
            _random(seed + 2, columns).alias("second_order"),
        )
    )
    counts = table.groupBy("block").count().orderBy("block").collect()
    matrix = communication_matrix([r["count"] for r in counts], shards, seed)
    ends = [(r["block"], np.cumsum(sent).tolist()) for r, sent in zip(counts, matrix)]
    dealt_ends = rows.sparkSession.createDataFrame(ends, "block int, ends array<bigint>")

    in_block = Window.partitionBy("block").orderBy("first_order", "row")
    dealt = table.withColumn("place", F.row_number().over(in_block)).join(dealt_ends, "block")
    dealt = cut_lineage(
        dealt.select(
            "row",
            F.size(F.filter("ends", lambda end: end < F.col("place"))).alias("shard"),
            F.pmod("second_order", F.lit(blocks)).cast("int").alias("part"),
            "second_order",
        )
    )
    # Each shard is permuted in parts: a part's first slot follows from the sizes of those before.
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("shard", "part").count()
    first = sizes.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    in_part = Window.partitionBy("shard", "part").orderBy("second_order", "row")
    placed = dealt.withColumn("place", F.row_number().over(in_part)).join(first, ["shard", "part"])
    return placed.select("row.*", "shard", (F.col("first") + F.col("place") - 1).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A place in one of the training shards for every document, with what checks a written shard."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    text = F.coalesce("text", F.lit(""))
    index = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return shuffled_shards(index).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
