"""Near-duplicate embeddings by cosine similarity, found in tiles of 8-bit products.

Vectors are scaled to length one and rounded to whole numbers from -127 to 127. What rounding
took from a vector bounds how far any product with it can be off. Pairs whose rounded product plus
that bound stays below the threshold are out; all others are computed again in double precision.

Vectors first gather around pivots, some of the vectors themselves. Between two pivots lies the plane of
points equally far from both. A vector farther from it than linked vectors can be from each
other has no link on the other side, so it isn't sent there. On clustered data few vectors are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.graph import connected_components, merge_roots
from panelkit.llm.storage import cut_lineage
from panelkit.llm.tiles import block_pairs, tile_blocks
from panelkit.schema import table_path

THRESHOLD = 0.95
# Distinct vectors on each side of a pair of blocks, and the rows of it that are multiplied at once.
TILE_ROWS = 8192
STEP_ROWS = 512
# Pairs recomputed at once.
EXACT_PAIRS = 1 << 16
# There is a pivot for every ``TILE_ROWS`` vectors, up to this number, which every task is sent.
MOST_PIVOTS = 1024


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``whole, scale, error``: rounded vectors, their scales, and the length of what was lost."""
    scale = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / scale[:, None]).astype(np.int8)
    lost = np.linalg.norm(unit - whole * scale[:, None], axis=1)
    return whole, scale, lost + 1e-12


def similar_pairs(a: np.ndarray, b: np.ndarray, threshold: float):
    """Yield index arrays ``i, j`` of all pairs of unit vectors with a cosine of ``threshold`` or more."""
    whole_a, scale_a, lost_a = quantised(a)
    whole_b, scale_b, lost_b = quantised(b)
    # Sums of products of 8-bit numbers are exact in single precision below 2**24.
    exact_type = np.float32 if a.shape[1] * 127**2 < 1 << 24 else np.float64
    turned = whole_b.T.astype(exact_type)
    for at in range(0, len(a), STEP_ROWS):
        rows = slice(at, at + STEP_ROWS)
        product = (whole_a[rows].astype(exact_type) @ turned) * scale_a[rows, None] * scale_b
        # |x.y - x'.y'| <= |x - x'| |y| + |x'| |y - y'| with |x'| <= 1 + |x - x'|.
        bound = lost_a[rows, None] + (1 + lost_a[rows, None]) * lost_b
        i, j = np.nonzero(product + bound >= threshold)
        i += at
        for k in range(0, len(i), EXACT_PAIRS):
            p, q = i[k:k + EXACT_PAIRS], j[k:k + EXACT_PAIRS]
            found = np.einsum("ij,ij->i", a[p], b[q]) >= threshold
            yield p[found], q[found]


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # lengths of very large or small vectors stay finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def cells(vectors: np.ndarray, pivots: np.ndarray, threshold: float) -> list[np.ndarray]:
    """For each unit vector the number of its nearest pivot, then those of all earlier pivots
    around which a vector with a cosine of ``threshold`` or more to it can be."""
    reach = np.sqrt(max(0.0, 2 - 2 * threshold))
    apart = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))
    found = []
    for at in range(0, len(vectors), STEP_ROWS):
        cosine = vectors[at:at + STEP_ROWS] @ pivots.T
        nearest = cosine.argmax(axis=1)
        behind = cosine.max(axis=1)[:, None] - cosine
        visited = (behind <= reach * apart[nearest] + 1e-6) & (np.arange(len(pivots)) < nearest[:, None])
        found += [np.append(n, np.flatnonzero(v)) for n, v in zip(nearest, visited)]
    return found


def _cells(vector: Column, pivots: dict[int, np.ndarray], threshold: float) -> Column:
    @F.pandas_udf("array<int>")
    def gathered(vectors: pd.Series) -> pd.Series:
        found = pd.Series([np.zeros(1, int)] * len(vectors), vectors.index)
        for length, rows in vectors.groupby(vectors.map(len)):
            if length in pivots:
                found[rows.index] = pd.Series(cells(_unit(rows), pivots[length], threshold), rows.index)
        return found

    return gathered(vector)


def _tile(threshold: float):
    def linked(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, low, high = key
        rows = rows.sort_values("block", ignore_index=True)
        cut = int((rows.block == low).sum())
        unit, copies = _unit(rows.vector), rows.copies.to_numpy()
        root, links = np.arange(len(rows)), np.zeros(len(rows), np.int64)
        start = 0 if low == high else cut
        if len(rows) > start:
            for i, j in similar_pairs(unit[:cut], unit[start:], threshold):
                j = j + start
                i, j = i[i < j], j[i < j]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                root = merge_roots(root, i, j)
        some = links > 0
        node = rows.node.to_numpy()
        return pd.DataFrame({"node": node[some], "other": node[root[some]], "links": links[some]})

    return linked


def _usable(vector: Column) -> Column:
    """Neither null, empty nor zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def similar_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = THRESHOLD) -> DataFrame:
    """One row per vector: ``id, n_links, component_id, kept``.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id
    reachable, and the vector with that id is kept. Vectors that are null, empty or zero, or hold
    a null or non-finite component, link with nothing, nor do vectors of different lengths.

    Equal vectors are one node with a number of copies, so copies cost nothing. The vectors around a
    pivot meet each other and their visitors in pairs of blocks of a fixed size, each of which hands
    on a spanning forest and link counts, never its pairs. Ids must be unique and not null. An empty table stays empty.
    """
    vector = F.transform(vector_col, lambda x: x.cast("double") + F.lit(0.0))
    table = rows.select(F.col(id_col).alias("id"), vector.alias("vector"))
    nodes = table.where(_usable(F.col("vector"))).groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    nodes = cut_lineage(nodes)
    wanted = min(MOST_PIVOTS, -(-nodes.count() // TILE_ROWS))
    chosen = pd.Series([r.vector for r in nodes.orderBy(F.xxhash64("node")).limit(wanted).select("vector").collect()], dtype=object)
    pivots = {length: _unit(some) for length, some in chosen.groupby(chosen.map(len))}
    located = cut_lineage(nodes.withColumn("cells", _cells(F.col("vector"), pivots, threshold)))
    placed = located.select("node", "copies", "vector", F.posexplode("cells").alias("place", "cell"))
    tile = F.struct(F.size("vector").alias("length"), "cell")
    placed = placed.select("node", "copies", "vector", tile.alias("tile"), (F.col("place") == 0).alias("home"))
    blocks = tile_blocks(placed.groupBy("tile", "home").agg(F.count("*").alias("rows")), TILE_ROWS)
    grouped = block_pairs(placed, blocks, "node").groupBy("tile", "low", "high")
    links = cut_lineage(grouped.applyInPandas(_tile(threshold), "node bigint, other bigint, links bigint"))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(links, "node", "other")
    found = nodes.join(counts, "node", "left").join(components, "node", "left").select(
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    result = table.join(found, "vector", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
    return result.withColumn("kept", F.col(id_col) == F.col("component_id"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which embeddings are near copies of an earlier one, so that one of each group is kept."""
    return similar_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
