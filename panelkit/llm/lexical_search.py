"""Find the documents that match queries best, with Block-Max MaxScore over compressed posting lists.

The index has one row per shard of documents: for each term the documents that have it, in compressed
blocks, each with the bounds from which its highest possible score follows. A query reads its lists by
falling bound until the rest can't lift a document into the results: those read so far are the
essential ones. In the others, only blocks that might decide about a candidate are decompressed.
Each task keeps one heap per query over all its shards; the heaps are merged at the end.

Terms are runs of ASCII letters and digits and any other non-ASCII characters; only A-Z are lower-cased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.storage import written
from panelkit.llm.text_groups import runs, spread
from panelkit.llm.word_hashes import hashed_words
from panelkit.schema import table_path

SHARD_BYTES = 16 << 20
CHUNK_BYTES = 1 << 20
BLOCK = 64
# Postings compressed at once.
PACKED = 1 << 16
# Terms of the queries that are answered in one pass over the index, unless a single one has more.
QUERY_TERMS = 1 << 20
INDEX = (
    "n_docs bigint, n_terms bigint, docs array<bigint>, lengths array<int>, terms array<bigint>, counts array<int>, "
    "first_block array<int>, first_doc array<int>, most array<int>, shortest array<int>, begins array<int>, postings binary"
)
# Lower-cases A-Z and turns every other ASCII character but letters and digits into a space.
FOLD = bytes(b if chr(b).isalnum() else 32 for b in range(128)).lower() + bytes(range(128, 256))


def packed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers in as many bytes of seven bits as each needs, and those numbers of bytes."""
    sizes = np.maximum(1, np.ceil(np.log2(values + 1.0) / 7)).astype(np.int64)
    place = spread(np.zeros(len(values), np.int64), sizes)
    more = np.repeat(sizes, sizes) - 1 > place
    return ((np.repeat(values, sizes) >> 7 * place & 127) | more * 128).astype(np.uint8), sizes


def unpacked(data: np.ndarray) -> np.ndarray:
    """The numbers that :func:`packed` stored."""
    last = np.flatnonzero(data < 128)
    sizes = np.diff(last, prepend=-1)
    place = spread(np.zeros(len(last), np.int64), sizes)
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, last - sizes + 1) if len(last) else last


def _term_counts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``terms, owner, times`` for each term of each text, and each text's number of terms."""
    *_, hashes, first = hashed_words([t.translate(FOLD) for t in texts])
    lengths = np.diff(first)
    owner = np.repeat(np.arange(len(texts)), lengths)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.union1d(runs(hashes), runs(owner))
    times = np.diff(np.append(new, len(hashes)))
    return hashes[new].view(np.int64), owner[new].astype(np.int32), times.astype(np.int32), lengths.astype(np.int32)


def _shard(docs: list, parts: list[tuple]) -> pa.RecordBatch:
    """One row of the index from the term counts of consecutive texts."""
    base = np.cumsum([0, *(len(p[3]) for p in parts)], dtype=np.int32)
    terms, lengths = (np.concatenate([p[k] for p in parts]) for k in (0, 3))
    order = np.argsort(terms, kind="stable")
    terms = terms[order]
    owner = np.concatenate([p[1] + b for p, b in zip(parts, base)])[order]
    times = np.concatenate([p[2] for p in parts])[order]
    begin = runs(terms)
    terms, counts = terms[begin], np.diff(np.append(begin, len(terms)))
    blocks = -(-counts // BLOCK)
    starts = spread(np.zeros(len(begin), np.int64), blocks) * BLOCK + np.repeat(begin, blocks)
    gaps = np.diff(owner, prepend=np.int32(0))
    gaps[starts] = owner[starts]
    data, sizes = [], np.zeros(len(gaps), np.int32)
    for n in range(0, len(gaps), PACKED):
        some, widths = packed(np.stack([gaps[n:n + PACKED], times[n:n + PACKED]], 1).ravel())
        data.append(some.tobytes())
        sizes[n:n + PACKED] = widths[::2] + widths[1::2]
    first_doc = owner[starts]
    most, shortest, widths = (
        f.reduceat(x, starts) if len(starts) else starts
        for f, x in ((np.maximum, times), (np.minimum, lengths[owner]), (np.add, sizes))
    )
    lists = [docs, lengths, terms, counts, np.append(0, np.cumsum(blocks)), first_doc, most, shortest, np.append(0, np.cumsum(widths))]
    types = [pa.int64(), pa.int32(), pa.int64(), *[pa.int32()] * 6]
    columns = [pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())])]
    columns += [pa.ListArray.from_arrays([0, len(x)], pa.array(x, t)) for x, t in zip(lists, types)]
    return pa.RecordBatch.from_arrays([*columns, pa.array([b"".join(data)])], [c.split()[0] for c in INDEX.split(", ")])


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    docs, parts, texts, size, total = [], [], [], 0, 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            docs.append(doc)
            texts.append(text.as_py() or b"")
            size += len(texts[-1])
            if size >= CHUNK_BYTES:
                parts.append(_term_counts(texts))
                texts, size, total = [], 0, total + size
            if total >= SHARD_BYTES:
                yield _shard(docs, parts)
                docs, parts, total = [], [], 0
    if docs:
        yield _shard(docs, [*parts, _term_counts(texts)] if texts else parts)


def text_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index of all rows of ``docs``, with null texts as empty ones; store it for several searches."""
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")).mapInArrow(_indexed, INDEX)


@dataclass
class Corpus:
    """What a score needs to know about all documents."""

    n_docs: int
    n_terms: int

    def weight(self, holders: int) -> int:
        return math.floor(1000 * math.log((2 * self.n_docs + 2) / (2 * holders + 1)))

    def impact(self, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The part of a term's score that its weight multiplies."""
        times, lengths = times.astype(np.int64), lengths.astype(np.int64)
        scale = 25 + 75 * lengths * self.n_docs // self.n_terms
        return 1_000_000_000 * times // (1000 * times + 8 * scale)


class Shard:
    """One row of the index. Lists that are read whole are kept for the queries that follow."""

    def __init__(self, row: dict[str, np.ndarray], corpus: Corpus) -> None:
        self.__dict__.update(row)
        self.corpus = corpus
        self.bounds = corpus.impact(self.most, self.shortest)
        self.kept: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def whole(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """``documents, impacts`` of a whole list."""
        if term not in self.kept:
            self.kept[term] = self.read(np.arange(self.first_block[term], self.first_block[term + 1]))
        return self.kept[term]

    def read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``documents, impacts`` of some blocks."""
        begins, ends = self.begins[blocks], self.begins[blocks + 1]
        values = unpacked(self.postings[spread(begins, ends - begins)])
        gaps, times = values[::2], values[1::2]
        term = np.searchsorted(self.first_block, blocks, "right") - 1
        sizes = np.minimum(BLOCK, self.counts[term] - BLOCK * (blocks - self.first_block[term]))
        docs, start = np.cumsum(gaps), np.cumsum(sizes) - sizes
        # Each block starts anew with the whole number of its first document.
        docs -= np.repeat(docs[start] - gaps[start], sizes)
        return docs, self.corpus.impact(times, self.lengths[docs])

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """``documents, scores`` of all that may be among the ``k`` best, if these need ``least``."""
        at = np.searchsorted(self.terms, terms)
        found = np.flatnonzero(self.terms[np.minimum(at, len(self.terms) - 1)] == terms) if len(self.terms) else []
        lists = [(int(weights[i]), int(at[i])) for i in found if weights[i]]
        highest = [w * int(self.bounds[self.first_block[t]:self.first_block[t + 1]].max()) for w, t in lists]
        order = np.argsort(highest)[::-1]
        rest = np.append(np.cumsum(np.array(highest, np.int64)[order][::-1])[::-1], 0)
        scores, read = np.zeros(len(self.docs), np.int64), 0
        while read < len(lists) and rest[read] >= least:
            weight, term = lists[order[read]]
            docs, impacts = self.whole(term)
            scores[docs] += weight * impacts
            read += 1
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
        docs = np.flatnonzero((scores > 0) & (scores + rest[read] >= least))
        scores, others = scores[docs], [lists[i] for i in order[read:]]
        blocks = [np.searchsorted(self.first_doc[self.first_block[t]:self.first_block[t + 1]], docs, "right") - 1 for _, t in others]
        caps = [w * np.where(b < 0, 0, self.bounds[self.first_block[t] + np.maximum(b, 0)]) for (w, t), b in zip(others, blocks)]
        open_caps = sum(caps, np.zeros(len(docs), np.int64))
        alive = np.ones(len(docs), bool)
        for (weight, term), block, cap in zip(others, blocks, caps):
            alive &= scores + open_caps >= least
            open_caps -= cap
            asked = np.flatnonzero(alive & (block >= 0))
            if len(asked):
                held, impacts = self.read(self.first_block[term] + np.unique(block[asked]))
                place = np.minimum(np.searchsorted(held, docs[asked]), len(held) - 1)
                scores[asked] += weight * np.where(held[place] == docs[asked], impacts[place], 0)
        alive &= scores >= least
        return docs[alive], scores[alive]


def _shards(batches: Iterator[pa.RecordBatch], corpus: Corpus) -> Iterator[Shard]:
    for batch in batches:
        for n in range(len(batch)):
            row = {c: batch.column(c)[n].values.to_numpy(zero_copy_only=False) for c in batch.schema.names if pa.types.is_list(batch.schema.field(c).type) and c != "docs"}
            postings = np.frombuffer(batch.column("postings")[n].as_py(), np.uint8)
            yield Shard(row | {"docs": batch.column("docs")[n].values, "postings": postings}, corpus)


def _holders(terms: np.ndarray):
    """How many documents of a task's shards have each of the sorted ``terms``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for own, counts in zip(batch.column("terms"), batch.column("counts")):
                own, counts = own.values.to_numpy(), counts.values.to_numpy()
                at = np.searchsorted(own, terms)
                there = np.flatnonzero(at < len(own))
                there = there[own[at[there]] == terms[there]]
                total[there] += counts[at[there]]
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["n", "holders"])

    return counted


def _searched(queries: list[tuple], corpus: Corpus, k: int):
    """The best documents of a task's shards for each query."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = [(pa.array([], pa.int64()), np.zeros(0, np.int64)) for _ in queries]
        for shard in _shards(batches, corpus):
            for n, (_, _, terms, weights) in enumerate(queries):
                docs, scores = heaps[n]
                least = int(scores.min()) if len(scores) == k else 1
                own, own_scores = shard.best(terms, weights, k, least)
                docs, scores = pa.concat_arrays([docs, shard.docs.take(pa.array(own))]), np.append(scores, own_scores)
                order = pc.sort_indices(pa.table({"s": scores, "d": docs}), sort_keys=[("s", "descending"), ("d", "ascending")])[:k]
                heaps[n] = docs.take(order), scores[order.to_numpy()]
        for (number, item, *_), (docs, scores) in zip(queries, heaps):
            n = len(scores)
            yield pa.RecordBatch.from_arrays([pa.array([number] * n, pa.int64()), pa.array([item] * n, pa.int64()), docs, pa.array(scores)], ["query", "item", "doc", "score"])

    return found


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple]]:
    """``number, id, terms, times`` of each query, in lists of about ``QUERY_TERMS`` terms."""
    held, size = [], 0
    for number, (item, text) in enumerate(queries.toLocalIterator()):
        terms, _, times, _ = _term_counts([bytes(text or b"")])
        if held and size + len(terms) > QUERY_TERMS:
            yield held
            held, size = [], 0
        held.append((number, item, terms, times))
        size += len(terms)
    if held:
        yield held


def best_matches(
    index: DataFrame, queries: DataFrame, k: int = 10, query_id: str = "item_id", query_text: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """``query_id, rank, id, score`` of the ``k`` documents that match each query best.

    ``index`` is a stored :func:`text_index`. A rare term weighs more than a common one, its repeats in
    a document add less and less, and long documents need more of them. Terms count as often as
    the query has them. Equal scores rank by document id, null last. Documents without any term of
    weight are left out, so a query may have fewer than ``k`` rows or none. Queries are answered in
    blocks of bounded size, each in one pass over the index; equal or missing query ids are kept apart.
    """
    spark = index.sparkSession
    totals = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    corpus = Corpus(*totals)
    found = spark.createDataFrame([], "query bigint, item bigint, doc bigint, score bigint")
    texts = queries.select(F.col(query_id).cast("long"), F.col(query_text).cast("binary"))
    for block in _query_blocks(texts) if corpus.n_terms else []:
        terms = np.unique(np.concatenate([q[2] for q in block]))
        counted = index.select("terms", "counts").mapInArrow(_holders(terms), "n bigint, holders bigint")
        # At most one row for each term of the block.
        holders = {n: total for n, total in counted.groupBy("n").agg(F.sum("holders")).collect()}
        weights = np.array([corpus.weight(holders.get(n, 0)) for n in range(len(terms))], np.int64)
        weighed = [(number, item, own, times * weights[np.searchsorted(terms, own)]) for number, item, own, times in block]
        found = found.union(index.mapInArrow(_searched(weighed, corpus, k), found.schema))
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    ranked = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(query_id), "rank", F.col("doc").alias(id_col), "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    index = written(text_index(spark.read.parquet(table_path(data_dir, "documents"))))
    return best_matches(index, spark.read.parquet(table_path(data_dir, "benchmark")))
