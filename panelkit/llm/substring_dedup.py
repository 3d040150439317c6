"""Remove passages that an earlier document already has, found through anchors of fixed blocks.

Every document is cut into non-overlapping blocks of ``BLOCK`` words, and these are the index. All
runs of ``BLOCK`` words, at any place, are looked up in it. A passage of ``WINDOW`` words that two
documents share covers at least one whole block of the earlier one, so no shared passage is
missed. Hits are then extended: of every window of ``WINDOW`` words around a hit, the smallest
document that has the same words is found, and overlapping windows join to the longest repeats.

A group of documents looks up each word sequence once, however many of them have it, so no passage
is too common for the task that owns it.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.text_groups import answers, chunked, flat, grouped_texts, half, messages, senders
from panelkit.llm.word_hashes import hashed_words, mix
from panelkit.schema import table_path

WINDOW = 13
# The longest block of which every WINDOW words contain a whole one.
BLOCK = (WINDOW + 1) // 2
FACTOR = 0xD6E8FEB86659FD93
# Changes the word hashes for a second, independent hash of a window.
SECOND = 0xA0761D6478BD642F
KEPT = "doc bigint, n_words bigint, n_removed bigint, kept_text string"


def run_hashes(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash of each run of ``length`` words, by its first word."""
    if seed:
        words = mix(words ^ np.uint64(seed))
    total = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for k in range(length):
        total = total * np.uint64(FACTOR) + words[k:k + len(total)]
    return mix(total)


def _words(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a group of texts, and the number of words before each text."""
    hashes, counts = [], [[0]]
    for some in chunked(texts.column("text")):
        *_, words, first = hashed_words(some)
        hashes.append(words)
        counts.append(np.diff(first))
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts).astype(np.int64))


def _runs(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``starts, owner``: each run of ``length`` words within one text, and that text's number."""
    words = np.diff(first)
    owner = np.repeat(np.arange(len(words)), words)
    starts = np.flatnonzero(np.arange(len(owner)) + length <= first[1:][owner])
    return starts, owner[starts]


def _blocks(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """All runs of BLOCK words: where they start, their distinct keys, whether any run with a key
    is an index block, how many there are, and the number of each run's key."""
    starts, owner = _runs(first, BLOCK)
    indexed = (starts - first[owner]) % BLOCK == 0
    keys, number, times = np.unique(run_hashes(words, BLOCK)[starts], return_inverse=True, return_counts=True)
    return starts, keys, np.bincount(number[indexed], minlength=len(keys)) > 0, times, number


def _anchors(parts: int):
    """Every run of BLOCK words of a group of texts, marked if it is an index block."""

    def looked_up(texts: pa.Table) -> pa.Table:
        _, keys, indexed, *_ = _blocks(*_words(texts))
        return messages(texts.column("part")[0].as_py(), keys, parts, keys=half(keys), indexed=indexed)

    return looked_up


def _hit(sent: pa.Table) -> pa.Table:
    """The looked up runs that several groups of texts have and that any has as an index block."""
    keys, parts = flat(sent, "keys"), senders(sent, "keys")
    _, number, times = np.unique(keys, return_inverse=True, return_counts=True)
    hit = (times > 1) & (np.bincount(number, weights=flat(sent, "indexed"), minlength=len(times)) > 0)
    return answers(parts[hit[number]], keys[hit[number]])


def _windows(texts: pa.Table, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """All runs of WINDOW words: where they start, their two hashes and their documents."""
    starts, owner = _runs(first, WINDOW)
    docs = texts.column("doc").to_numpy()[owner]
    return starts, run_hashes(words, WINDOW)[starts], run_hashes(words, WINDOW, SECOND)[starts], docs


def _first_docs(keys: np.ndarray, checks: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that brings equal windows together, smallest document first, and for each window
    in this order the place of the first one equal to it."""
    order = np.lexsort((docs, checks, keys))
    keys, checks = keys[order], checks[order]
    lead = np.append(True, (keys[1:] != keys[:-1]) | (checks[1:] != checks[:-1]))[:len(keys)]
    return order, np.flatnonzero(lead)[np.cumsum(lead) - 1]


def _extended(parts: int):
    """Every run of WINDOW words that contains a hit, once, with the smallest document that has it."""

    def looked_up(texts: pa.Table, hits: pa.Table) -> pa.Table:
        words, first = _words(texts)
        starts, keys, indexed, times, number = _blocks(words, first)
        hit = np.isin(half(keys), flat(hits, "keys")) | (indexed & (times > 1))
        before = np.zeros(len(words) + WINDOW + 1, np.int64)
        before[1:][starts] = hit[number]
        before = np.cumsum(before)
        starts, keys, checks, docs = _windows(texts, words, first)
        near = before[starts + WINDOW - BLOCK + 1] > before[starts]
        keys, checks, docs = keys[near], half(checks[near]), docs[near]
        order, lead = _first_docs(keys, checks, docs)
        own = order[np.unique(lead)]
        # Equal neighbours compress well.
        own = own[np.argsort(docs[own], kind="stable")]
        return messages(texts.column("part")[0].as_py(), keys[own], parts, keys=keys[own].view(np.int64), checks=checks[own], docs=docs[own])

    return looked_up


def _earlier(sent: pa.Table) -> pa.Table:
    """The windows of each group of texts that a smaller document in another group has too."""
    keys, docs, parts = flat(sent, "keys"), flat(sent, "docs"), senders(sent, "keys")
    order, lead = _first_docs(keys, flat(sent, "checks"), docs)
    again = order[docs[order] > docs[order][lead]]
    return answers(parts[again], keys[again])


def _kept(texts: pa.Table, earlier: pa.Table) -> pa.Table:
    """What is left of each text of a group."""
    words, first = _words(texts)
    starts, keys, checks, docs = _windows(texts, words, first)
    repeated = np.isin(keys.view(np.int64), flat(earlier, "keys"))
    order, lead = _first_docs(keys, checks, docs)
    repeated[order[docs[order] > docs[order][lead]]] = True
    begins = starts[repeated]
    cover = np.bincount(begins, minlength=len(words) + 1) - np.bincount(begins + WINDOW, minlength=len(words) + 1)
    stays = np.cumsum(cover)[:len(words)] == 0
    removed = np.diff(np.append(0, np.cumsum(~stays))[first])
    contents = texts.column("text").to_pylist()
    kept = [b" ".join(itertools.compress(t.split(), stays[a:b].tolist())).decode() for t, (a, b) in zip(contents, itertools.pairwise(first.tolist()))]
    columns = [texts.column("doc"), pa.array(np.diff(first)), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
    return pa.table(columns, ["doc", "n_words", "n_removed", "kept_text"])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_words, n_removed, kept_text`` for every row of ``docs``.

    A word goes if it lies in ``WINDOW`` consecutive words that also stand, in this order, in a
    document with a smaller id. Windows are judged on the input, not on what is left of it. Kept
    words are joined by one space. Words are parted by ASCII white space only; a null text has
    none. Rows with the same id are one document to each other, so ids should be unique; rows
    without an id lose nothing, and no other row loses what only they have.
    """
    texts, parts = grouped_texts(docs, id_col, text_col)
    # All steps deal out the texts alike, so Spark moves these once.
    blocks = texts.groupBy("part").applyInArrow(_anchors(parts), "owner int, part int, keys array<int>, indexed array<boolean>")
    hits = blocks.groupBy("owner").applyInArrow(_hit, "part int, keys array<int>")
    windows = texts.groupBy("part").cogroup(hits.groupBy("part")).applyInArrow(
        _extended(parts), "owner int, part int, keys array<bigint>, checks array<int>, docs array<bigint>"
    )
    earlier = windows.groupBy("owner").applyInArrow(_earlier, "part int, keys array<bigint>")
    kept = texts.groupBy("part").cogroup(earlier.groupBy("part")).applyInArrow(_kept, KEPT)
    words = F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    nameless = docs.where(F.col(id_col).isNull()).select(
        F.lit(None).cast("long"), F.size(words).cast("long"), F.lit(0).cast("long"), F.array_join(words, " ")
    )
    return kept.union(nameless).withColumnRenamed("doc", id_col)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier ones have."""
    kept = without_repeats(spark.read.parquet(table_path(data_dir, "documents")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
