"""Remove long byte strings that occur earlier, found with a logarithmic family of suffix arrays.

Suffixes count by their first ``LENGTH`` bytes. Each is dealt to a bucket by the smallest hash among
the ``GRAM``-byte strings in these bytes, so equal ones meet, and neighbouring ones mostly travel as
one piece of text. Pieces whose smallest hash occurs only once can't repeat and stay where they are.

A bucket takes its pieces in text order, a batch at a time. Pieces that it has had before repeat as a
whole. The others get a suffix array, whose strings are looked up in the levels before it: those found
are repeats. What is new becomes a level, and levels of about equal size merge, so a bucket has only
logarithmically many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.text_groups import answers, chunked, flat, grouped_texts, half, in_order, messages, owned, pairwise, runs, senders, spread
from panelkit.llm.word_hashes import mix
from panelkit.schema import table_path

LENGTH = 100
GRAM = 32
FACTOR = 0xD6E8FEB86659FD93
# Suffixes in one batch, and buckets for each group of texts.
BATCH = 1 << 17
BUCKETS = 4


class SuffixLevels:
    """The distinct strings added so far, as sorted arrays of geometrically growing size."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, strings: np.ndarray) -> np.ndarray:
        """Tell which strings were added before or stand earlier in ``strings``, and add the others."""
        order = np.argsort(strings, kind="stable")
        ranked = strings[order]
        seen = np.zeros(len(strings), bool)
        seen[order[1:]] = ranked[1:] == ranked[:-1]
        for level in self.levels:
            order = order[~seen[order]]
            ranked = strings[order]
            # Looking up costs as much as the batch has strings, however large the level is.
            place = np.searchsorted(level, ranked)
            inside = place < len(level)
            seen[order[inside][level[place[inside]] == ranked[inside]]] = True
        self.levels.append(strings[order[~seen[order]]])
        while len(self.levels) > 1 and 2 * len(self.levels[-1]) > len(self.levels[-2]):
            # A stable sort of two sorted runs only merges them.
            self.levels.append(np.sort(np.concatenate([self.levels.pop(), self.levels.pop()]), kind="stable"))
        return seen


def pieces(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``keys, starts, counts, periodic``: runs of suffixes with the same smallest hash, by their place in
    the joined texts. Suffixes shorter than ``LENGTH`` are left out. Only ``periodic`` runs, where a
    smallest hash soon returns, can hold the same suffix twice."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    hashes, size, factor = data + np.uint64(1), 1, FACTOR
    while size < GRAM:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        size, factor = 2 * size, factor * factor % (1 << 64)
    mixed = mix(hashes)
    lowest, size, wanted = mixed, 1, LENGTH - GRAM
    while size < wanted:
        step = min(size, wanted - size)
        lowest, size = np.minimum(lowest[:-step], lowest[step:]), size + step
    # Hashes that none of the next ones undercuts, but one equals.
    returning = np.flatnonzero(mixed[:len(lowest) - 1] == lowest[1:])
    lowest = np.minimum(lowest[:-1], mixed[wanted:])
    lengths = np.diff(ends, prepend=0)
    whole = np.maximum(0, lengths - LENGTH + 1)
    starts = spread(ends - lengths, whole)
    keys = lowest[starts]
    new = np.zeros(len(starts), bool)
    new[runs(keys)] = True
    new[np.cumsum(whole)[:-1][np.cumsum(whole)[:-1] < len(new)]] = True
    begin = np.flatnonzero(new)
    keys, starts, counts = keys[begin], starts[begin], np.diff(np.append(begin, len(starts)))
    periodic = np.searchsorted(returning, starts) < np.searchsorted(returning, starts + counts + LENGTH - GRAM)
    return keys, starts, counts, periodic


def _repeating(keys: np.ndarray, periodic: np.ndarray) -> np.ndarray:
    """Whether each piece may repeat within its own group of texts."""
    _, number, times = np.unique(keys, return_inverse=True, return_counts=True)
    return (times[number] > 1) | periodic


def _keys(parts: int):
    """The keys of a group of texts, each once, for their owners."""

    def sent(texts: pa.Table) -> pa.Table:
        found = [pieces(some)[0] for some in chunked(texts.column("text"))]
        keys = np.unique(np.concatenate(found))
        return messages(texts.column("part")[0].as_py(), keys, parts, keys=half(keys))

    return sent


def _shared(sent: pa.Table) -> pa.Table:
    """For each group of texts, those of its keys that another one has too."""
    keys, parts = flat(sent, "keys"), senders(sent, "keys")
    _, number, times = np.unique(keys, return_inverse=True, return_counts=True)
    several = times[number] > 1
    return answers(parts[several], keys[several])


PIECE = "bucket int, doc bigint, place bigint, part int, count int, text binary"
SPANS = "part int, begins array<bigint>, ends array<bigint>"


def _sent_pieces(parts: int):
    """Every piece that may repeat, with its place in its group of texts.

    Of equal pieces in a group only the first has its text; the others surely repeat it.
    """

    def sent(texts: pa.Table, shared: pa.Table) -> pa.Table:
        texts = in_order(texts)
        docs, others, base, row, found = texts.column("doc").to_numpy(), np.unique(flat(shared, "keys")), 0, 0, []
        for some in chunked(texts.column("text")):
            keys, starts, counts, periodic = pieces(some)
            ends = np.cumsum([len(t) for t in some])
            found.append((keys, starts + base, counts, periodic, docs[row + np.searchsorted(ends, starts, "right")]))
            base, row = base + (int(ends[-1]) if len(ends) else 0), row + len(some)
        keys, places, counts, periodic, owners = map(np.concatenate, zip(*found))
        wanted = np.isin(half(keys), others) | _repeating(keys, periodic)
        keys, places, counts, owners = keys[wanted], places[wanted], counts[wanted], owners[wanted]
        data, seen, cut = b"".join(texts.column("text").to_pylist()), set(), []
        for a, n in zip(places.tolist(), counts.tolist()):
            text = data[a:a + n + LENGTH - 1]
            cut.append(None if text in seen else text)
            seen.add(text)
        part = texts.column("part")[0].as_py()
        known = np.array([c is None for c in cut], bool)
        # What is known already needs no bucket of its own and is spread evenly.
        bucket = np.where(known, places % (parts * BUCKETS), owned(keys, parts * BUCKETS))
        columns = [bucket, owners, places, np.full(len(cut), part), counts, cut]
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, _arrow(PIECE))], _arrow(PIECE))

    return sent


def _arrow(columns: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))])


def _found(levels: SuffixLevels, had: set[bytes], batch: pa.Table) -> pa.RecordBatch:
    """The spans of a batch of one bucket's pieces that occur earlier. ``had`` are the pieces so far."""
    places, parts = batch.column("place").to_numpy(), batch.column("part").to_numpy()
    counts = batch.column("count").to_numpy()
    text = batch.column("text").to_pylist()
    for i, t in enumerate(text):
        if t in had:
            text[i] = None
        elif t is not None:
            had.add(t)
    known = np.array([t is None for t in text])
    begins, ends, of = [places[known]], [places[known] + counts[known] + LENGTH - 1], [parts[known]]
    if not known.all():
        data = np.frombuffer(b"".join(t for t in text if t is not None), np.uint8)
        places, parts, counts = places[~known], parts[~known], counts[~known]
        sizes = counts + LENGTH - 1
        starts = spread(np.cumsum(sizes) - sizes, counts)
        seen = levels.add(sliding_window_view(data, LENGTH)[starts].view(f"S{LENGTH}").ravel())
        piece = np.repeat(np.arange(len(counts)), counts)
        at = spread(places, counts)[seen]
        piece = piece[seen]
        new = np.append(True, (piece[1:] != piece[:-1]) | (np.diff(at) > 1))[:len(at)]
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at))[:len(first)] - 1
        begins.append(at[first])
        ends.append(at[last] + LENGTH)
        of.append(parts[piece[first]])
    begins, ends, of = map(np.concatenate, (begins, ends, of))
    lists = [answers(of, values) for values in (begins, ends)]
    return pa.RecordBatch.from_arrays([lists[0].column("part").combine_chunks(), *(x.column("keys").combine_chunks() for x in lists)], ["part", "begins", "ends"])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All spans that occur earlier, of whole buckets that come one after the other in text order."""
    bucket, levels, had = None, SuffixLevels(), set()
    for batch in batches:
        if not len(batch):
            continue
        batch = pa.Table.from_batches([batch])
        numbers = batch.column("bucket").to_numpy()
        size = np.cumsum(batch.column("count").to_numpy(), dtype=np.int64) // BATCH
        cuts = np.union1d(runs(numbers), runs(size))
        for a, b in pairwise(np.append(cuts, len(batch))):
            if numbers[a] != bucket:
                bucket, levels, had = numbers[a], SuffixLevels(), set()
            yield _found(levels, had, batch.slice(a, b - a))


KEPT = "doc bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"


def _cut(texts: pa.Table, spans: pa.Table) -> pa.Table:
    """What is left of each text of a group."""
    texts = in_order(texts)
    begins, ends = flat(spans, "begins"), flat(spans, "ends")
    order = np.argsort(begins, kind="stable")
    begins, ends = begins[order], np.maximum.accumulate(ends[order])
    rows, base, next_span = [], 0, 0
    contents = texts.column("text").to_pylist()
    limits = np.cumsum([len(t) for t in contents])
    # Spans never cross texts, but touching ones of two texts must not join.
    owner = np.searchsorted(limits, begins, "right")
    first = np.flatnonzero(np.append(True, (begins[1:] > ends[:-1]) | (owner[1:] != owner[:-1]))[:len(begins)])
    last = np.append(first[1:], len(begins))[:len(first)] - 1
    joined = list(zip(begins[first].tolist(), ends[last].tolist())) if len(first) else []
    for doc, text in zip(texts.column("doc").to_pylist(), contents):
        kept, at, removed, begun = [], 0, 0, next_span
        while next_span < len(joined) and joined[next_span][0] < base + len(text):
            a, b = (x - base for x in joined[next_span])
            kept.append(text[at:a])
            removed, at, next_span = removed + b - a, b, next_span + 1
        rows.append((doc, len(text), removed, next_span - begun, b"".join([*kept, text[at:]])))
        base += len(text)
    columns = list(zip(*rows)) or [[]] * 5
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, _arrow(KEPT))], _arrow(KEPT))


def without_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs``; ``kept`` is binary.

    A byte goes if it lies in ``LENGTH`` consecutive bytes of its text that also start earlier: in a
    text with a smaller id, or before this place in the same text. Strings are judged on the input,
    not on what is left. ``n_spans`` counts the removed stretches. Null texts are empty. Of rows with
    the same id, the one with the lesser text is the earlier. Rows without an id lose nothing, and
    no other text loses what only they have. Cuts may part the bytes of one character.
    """
    texts, parts = grouped_texts(docs, id_col, text_col)
    # All steps deal out the texts alike, so Spark moves these once.
    keys = texts.groupBy("part").applyInArrow(_keys(parts), "owner int, part int, keys array<int>")
    shared = keys.groupBy("owner").applyInArrow(_shared, "part int, keys array<int>")
    sent = texts.groupBy("part").cogroup(shared.groupBy("part")).applyInArrow(_sent_pieces(parts), PIECE)
    ordered = sent.repartition("bucket").sortWithinPartitions("bucket", "doc", "part", "place")
    spans = ordered.mapInArrow(_repeated, SPANS)
    kept = texts.groupBy("part").cogroup(spans.groupBy("part")).applyInArrow(_cut, KEPT)
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    zero = F.lit(0).cast("long")
    nameless = docs.where(F.col(id_col).isNull()).select(F.lit(None).cast("long"), F.octet_length(text).cast("long"), zero, zero, text)
    return kept.union(nameless).withColumnRenamed("doc", id_col)


def document_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that occur earlier."""
    kept = without_repeated_strings(spark.read.parquet(table_path(data_dir, "documents")))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
