"""Pack tokenised documents into sequences of fixed length by hierarchical best fit.

Each partition packs its own pieces, always into the fullest sequence with room. Sequences that
come out nearly full are done. The others are merged across partitions: each becomes one item of
its whole length, and the items are packed again in fewer, larger groups, round by round.
"""

from __future__ import annotations

import functools
import itertools
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.encoding import encode, encode_words, split_words, vocabulary_path
from panelkit.llm.storage import cut_lineage
from panelkit.schema import table_path

CAPACITY = 1024
# Ends every document.
END_ID = 2
# A sequence with at most this many free places isn't merged further.
SLACK = 2
# Sequences that one task merges at a time.
ITEMS_PER_TASK = 200_000
CACHED_WORDS = 150_000
PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"


@functools.lru_cache(maxsize=2)
def _worker_cache(path: str) -> dict[str, bytes]:
    """Token ids of the words that this process has encoded, 4 bytes each."""
    return {}


def encoded(texts: list[str], path: str) -> Iterator[bytes]:
    """Token ids of each text as 32-bit numbers, ``END_ID`` included."""
    cache = _worker_cache(path)
    if len(cache) > CACHED_WORDS:
        cache.clear()
    parts = [split_words(t) for t in texts]
    starts = [encode(path, p.pop(0)) for p in parts]
    unknown = list(set().union(*parts).difference(cache))
    ids, ends = encode_words(path, unknown)
    data, ends = ids.tobytes(), (4 * ends).tolist()
    cache.update(zip(unknown, (data[a:b] for a, b in itertools.pairwise([0, *ends]))))
    for start, words in zip(starts, parts):
        yield start.tobytes() + b"".join(map(cache.__getitem__, words)) + np.uint32(END_ID).tobytes()


def cut_points(n_tokens: int, capacity: int) -> list[int]:
    """Where a document's pieces start and end: all are full but the first, which takes the rest."""
    return [0, *range((n_tokens - 1) % capacity + 1, n_tokens + 1, capacity)]


def token_pieces(text: Column, path: str | None = None, capacity: int = CAPACITY) -> Column:
    """The pieces of each whole text: number, first token, length and checksum of the ids.

    Only documents longer than ``capacity`` are cut. A null or empty text is its end token.
    """
    path = path or vocabulary_path()

    @F.arrow_udf(PIECES)
    def cut(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        rows = []
        for at in range(0, len(texts), 256):
            for ids in encoded(texts[at:at + 256].to_pylist(), path):
                points = cut_points(len(ids) // 4, capacity)
                rows.append([
                    {"piece": n, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a:4 * b])}
                    for n, (a, b) in enumerate(zip(points, points[1:]))
                ])
        kind = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
        return pa.array(rows, pa.list_(kind))

    return cut(text)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``bins, offsets, fills``: items from long to short, each into the fullest bin with room."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has room for exactly r more
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(free)
            free.append(capacity)
        bins[item], offsets[item] = chosen, capacity - room
        left = free[chosen] = room - length
        if left:
            with_room[left].append(chosen)
            rooms |= 1 << left
    return bins, offsets, capacity - np.array(free, np.int64)


def _packer(capacity: int, taken: str):
    """Pack each partition's rows by ``length``; ``taken`` names the columns passed on."""

    def packed(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [f for f in frames if len(f)]
        if not frames:
            return
        rows = pd.concat(frames, ignore_index=True)
        bins, offsets, fills = best_fit(rows["length"].to_numpy(), capacity)
        first = TaskContext.get().partitionId() << 40
        yield rows[taken.split()].assign(bin=first + bins, offset=offsets, fill=fills[bins])

    return packed


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, gapless from 0 in each sequence.

    ``pieces`` has the columns ``doc_id, piece, start, length, ids_crc32`` with lengths from 1 to
    ``capacity``. Repeated rows are packed as often as they occur.

    Merging stops when one task saw all that was left, or when a round hardly joined anything.
    """
    columns = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    placed = "bin bigint, offset bigint, fill bigint"
    names = "doc_id piece start length ids_crc32"
    table = cut_lineage(pieces.select(*names.split()).mapInPandas(_packer(capacity, names), f"{columns}, {placed}"))
    underfull = (F.col("offset") == 0) & (F.col("fill") < capacity - SLACK)
    items = table.where(underfull).select(F.col("bin").alias("item"), F.col("fill").alias("length"))
    moves, level, left = None, 0, items.count()
    while left > 1:
        level += 1
        tasks = -(-left // ITEMS_PER_TASK)
        merged = items.repartition(tasks, "item").mapInPandas(_packer(capacity, "item"), f"item bigint, {placed}")
        # Numbers of later rounds lie above those of earlier ones.
        merged = cut_lineage(merged.withColumn("bin", F.col("bin") + F.lit(level << 56)))
        step = merged.select(F.col("item").alias("bin"), F.col("bin").alias("next"), F.col("offset").alias("shift"))
        if moves is None:
            moves = step
        else:
            later = step.select(F.col("bin").alias("next"), F.col("next").alias("last"), F.col("shift").alias("more"))
            moves = moves.join(later, "next", "left").select(
                "bin", F.coalesce("last", "next").alias("next"), (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift")
            )
        items = merged.where(underfull).select(F.col("bin").alias("item"), F.col("fill").alias("length"))
        before, left = left, items.count()
        if tasks == 1 or left > 0.95 * before:
            break
    if moves is not None:
        table = table.join(moves, "bin", "left").withColumns(
            {"bin": F.coalesce("next", "bin"), "offset": F.col("offset") + F.coalesce("shift", F.lit(0))}
        )
    return table.select(*names.split(), F.col("bin").alias("sequence_id"), "offset")


def packed_documents(docs: DataFrame, path: str | None = None, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole documents and pack them: one row per piece with its place in a sequence.

    Documents with a null id are packed too. Other columns are ignored; an empty table gives an
    empty result.
    """
    pieces = docs.select(F.col(id_col).alias("doc_id"), token_pieces(F.col(text_col), path, capacity).alias("pieces"))
    # A plain inline makes Spark test the list for emptiness first, which encodes every text twice.
    # Stored first, the pieces are packed by the same Python processes that encoded them, rather
    # than by a second set beside those and their caches.
    return packed(cut_lineage(pieces.select("doc_id", F.inline_outer("pieces"))), capacity)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """A place for every document in full training sequences, with little padding."""
    return packed_documents(spark.read.parquet(table_path(data_dir, "documents")))
