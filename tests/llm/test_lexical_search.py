"""Ranked search against scoring every document for every query."""

import gc
import math
import random
import re
import tracemalloc
import weakref
from collections import Counter

import numpy as np
import pytest

from panelkit.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id bigint, text string, rank int, score string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def brute_force(docs, queries, k):
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in queries:
        scored = []
        for doc, own in counts:
            scale = 25 + 75 * sum(own.values()) * n_docs // max(1, n_terms)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * scale))
                for t in terms(text)
                if own[t]
            )
            if score > 0:
                scored.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=repr)


def made_up_documents(seed, n=400):
    rng = random.Random(seed)
    words = [rng.choice(["Ab", "é", "漢", "x9", "Ü"]) + str(int(rng.paretovariate(0.6)) % 500) for _ in range(3000)]
    prose = lambda most: rng.choice([" ", "-", "\n", "_"]).join(rng.choices(words, k=rng.randint(1, most)))
    texts = [prose(120) for _ in range(n)]
    texts += texts[:30] + [None, "", "...", "ab1 " * 500, "É é"]
    return [*enumerate(texts), (None, texts[3])], [*((i, prose(25)) for i in range(20)), (20, texts[5]), (20, "ab1 ab1"), (None, texts[7]), (22, None), (23, "?")]


@pytest.mark.parametrize("seed, shard_bytes, k", [(1, 1 << 24, 10), (2, 5000, 10), (3, 900, 3)])
def test_equals_scoring_everything(spark, monkeypatch, seed, shard_bytes, k):
    monkeypatch.setattr(lexical_search, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(lexical_search, "CHUNK_BYTES", shard_bytes // 3)
    monkeypatch.setattr(lexical_search, "BLOCK", 8)
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", 200)
    docs, queries = made_up_documents(seed)
    index = lexical_search.text_index(spark.createDataFrame([(*d, 0, "clash") for d in docs], DOCS).coalesce(3)).cache()
    found = lexical_search.best_matches(index, spark.createDataFrame(queries, "item_id int, text string"), k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == brute_force(docs, queries, k)
    index.unpersist()


def test_numbers_survive_packing():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2**31 - 1, 5])
    assert lexical_search.unpacked(lexical_search.packed(values)[0]).tolist() == values.tolist()


def test_few_postings_are_read():
    """A common term's list stays compressed where rare terms decide."""
    texts = [b"common " * (1 + n % 7) + (b"rare" if n % 500 == 0 else b"") for n in range(20000)]
    batch = lexical_search._shard(list(range(len(texts))), [lexical_search._term_counts(texts)])
    shard = next(lexical_search._shards([batch], lexical_search.Corpus(20000, 80000)))
    read, blocks = shard.read, []
    shard.read = lambda asked: blocks.append(len(asked)) or read(asked)
    own, _, _, _ = lexical_search._term_counts([b"common rare"])
    weights = np.array([shard.corpus.weight(int(shard.counts[np.searchsorted(shard.terms, t)])) for t in own])
    assert len(shard.best(own, weights, 10, 1)[0]) >= 10
    assert sum(blocks) < len(shard.bounds) / 4


def test_a_searched_shard_is_freed_at_once():
    texts = [b"common rare"] * 20
    batch = lexical_search._shard(list(range(20)), [lexical_search._term_counts(texts)])
    shard = next(lexical_search._shards([batch], lexical_search.Corpus(20, 40)))
    shard.whole(0)
    gone = weakref.ref(shard)
    gc.disable()
    try:
        del shard
        assert gone() is None
    finally:
        gc.enable()


def test_indexing_needs_little_memory_for_each_posting():
    texts = [b" ".join(b"%d" % (n * k % 9973) for k in range(1, 300)) for n in range(1, 2000)]
    parts = [lexical_search._term_counts(texts[n:n + 100]) for n in range(0, len(texts), 100)]
    postings = sum(len(p[0]) for p in parts)
    tracemalloc.start()
    try:
        lexical_search._shard(list(range(len(texts))), parts)
        assert tracemalloc.get_traced_memory()[1] < 70 * postings
    finally:
        tracemalloc.stop()


def test_empty_tables(spark, tmp_path):
    docs, queries = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert lexical_search.best_matches(lexical_search.text_index(docs), queries).collect() == []
    docs = spark.createDataFrame([(1, "a"), (2, "A b")], "doc_id bigint, text string")
    assert lexical_search.best_matches(lexical_search.text_index(docs), queries.limit(0)).collect() == []
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    queries.write.parquet(f"{tmp_path}/benchmark.parquet")
    assert [r.doc_id for r in lexical_search.benchmark_matches(spark, str(tmp_path)).collect()] == [1, 2]
