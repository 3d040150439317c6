"""Near-duplicate documents by SimHash fingerprints and exact Hamming distance.

Fingerprints are compared in tiles. A tile holds the fingerprints with the same four population
counts, one for each quarter of their bits. Two fingerprints at most ``RADIUS`` bits apart have
counts that differ by at most ``RADIUS`` in total, so only tiles that near are ever compared; the
comparison itself is an exclusive-or and a bit count, and misses nothing.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.graph import connected_components, merge_roots
from panelkit.llm.storage import cut_lineage
from panelkit.llm.tiles import block_pairs, tile_blocks
from panelkit.schema import table_path

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
QUARTERS = 4
# Digit base of a tile number: a quarter's count is 0 to 16, and up to RADIUS more or less.
TILE_BASE = 32
# Fingerprints compared at once; the match matrix of a step has ROWS x COLUMNS entries.
ROWS, COLUMNS = 1024, 4096
# Fingerprints in a block, on average. A tile with more is compared in pairs of blocks.
BLOCK_ROWS = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint: a bit is set if it is set in over half of the shingles' hashes."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    columns = [words[i:] for i in range(min(shingle_words, len(words)))]
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*columns)), itertools.repeat(HASH_SEED))
    total, counts = 0, np.zeros(64, dtype=np.int64)
    while len(part := np.fromiter(itertools.islice(hashes, 65536), dtype=np.uint64)):
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(counts * 2 > total, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each whole text as a signed 64-bit column; 0 for a text without words.

    Only A to Z are lower-cased and only ASCII white space separates words. A text with fewer
    words than a shingle is one shingle.
    """

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array((simhash(t.as_py(), shingle_words) for t in texts), pa.int64())

    return hashed(text)


def _tile_steps(radius: int) -> list[int]:
    """Tile-number differences to a tile itself and to one of each pair of near tiles."""
    near = [
        step
        for step in itertools.product(range(-radius, radius + 1), repeat=QUARTERS)
        if sum(map(abs, step)) <= radius and step >= (0,) * QUARTERS
    ]
    return [sum(s * TILE_BASE**k for k, s in enumerate(step)) for step in near]


def _pair_groups(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One frame per pair of blocks from frames sorted by pair."""
    held = None
    for frame in frames:
        held = frame if held is None else pd.concat([held, frame], ignore_index=True)
        ends = np.flatnonzero(np.diff(held.pair.to_numpy())) + 1
        for start, stop in itertools.pairwise([0, *ends]):
            yield held.iloc[start:stop]
        held = held.iloc[ends[-1]:] if len(ends) else held
    if held is not None and len(held):
        yield held


def _pair_links(radius: int):
    def linked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pair in _pair_groups(frames):
            if len(pair) < 2:
                continue
            first, second = pair["first"].to_numpy(), pair["second"].to_numpy()
            first, second = np.flatnonzero(first), np.flatnonzero(second)
            prints = pair.print.to_numpy().view(np.uint64)
            root = np.arange(len(pair))
            for i in range(0, len(first), ROWS):
                rows = first[i:i + ROWS]
                for j in range(0, len(second), COLUMNS):
                    columns = second[j:j + COLUMNS]
                    a, b = np.nonzero(np.bitwise_count(prints[rows, None] ^ prints[None, columns]) <= radius)
                    root = merge_roots(root, rows[a], columns[b])
            moved = np.flatnonzero(root != np.arange(len(pair)))
            if len(moved):
                node = pair.node.to_numpy()
                yield pd.DataFrame({"node": node[moved], "other": node[root[moved]]})

    return linked


def near_duplicates(prints: DataFrame, id_col: str, print_col: str, radius: int = RADIUS) -> DataFrame:
    """``print, component``: for each distinct fingerprint, the smallest id reachable by links.

    ``prints`` has one row per document and is read twice, so it should be a stored table. Two
    fingerprints are linked if they differ in at most ``radius`` bits; documents with the same
    fingerprint are one node from the start, so groups of copies cost nothing. A crowded tile is
    divided into blocks of a fixed size; pairs of blocks hand on a spanning forest, not their pairs. Rows with a null id take no part; an empty table gives an
    empty result.
    """
    mask = (1 << 64 // QUARTERS) - 1
    counts = [
        F.bit_count(F.shiftrightunsigned("print", k * 64 // QUARTERS).bitwiseAND(F.lit(mask)))
        for k in range(QUARTERS)
    ]
    own = sum((c + F.lit(radius)) * F.lit(TILE_BASE**k) for k, c in enumerate(counts))
    nodes = prints.groupBy(F.col(print_col).alias("print")).agg(F.min(id_col).alias("node"))
    nodes = cut_lineage(nodes.where("node IS NOT NULL").withColumn("own", own))

    def placed(rows: DataFrame) -> DataFrame:
        near = rows.withColumn("step", F.explode(F.array(*map(F.lit, _tile_steps(radius)))))
        return near.withColumns({"tile": F.col("own") + F.col("step"), "home": F.col("step") == 0}).drop("own", "step")

    # Four counts of 0 to 16 give at most 83,521 tiles, so this table has a fixed bound.
    blocks = F.broadcast(tile_blocks(placed(nodes.groupBy("own").agg(F.count("*").alias("rows"))), BLOCK_ROWS))
    pairs = block_pairs(placed(nodes), blocks, "node").select(
        "node",
        "print",
        F.xxhash64("tile", "low", "high").alias("pair"),
        (F.col("block") == F.col("low")).alias("first"),
        (F.col("block") == F.col("high")).alias("second"),
    )
    pairs = pairs.repartition("pair").sortWithinPartitions("pair")
    links = pairs.mapInPandas(_pair_links(radius), "node bigint, other bigint")
    found = connected_components(links, "node", "other")
    return nodes.join(found, "node", "left").select("print", F.coalesce("component", "node").alias("component"))


def near_duplicate_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """``id, fingerprint, component_id`` for every document; ``fingerprint`` is 16 hex digits.

    ``component_id`` is the smallest id reachable over links, the document's own included. Null
    and empty texts have fingerprint zero and are linked like any other. A document with a null
    id gets its fingerprint's component, or null if there is none. Other columns are ignored.
    """
    prints = cut_lineage(
        docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("print"))
    )
    groups = near_duplicates(prints, "id", "print", radius)
    return prints.join(groups, "print", "left").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def document_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, to keep one of each when building a corpus."""
    return near_duplicate_documents(spark.read.parquet(table_path(data_dir, "documents")))
