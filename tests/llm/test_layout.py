"""Sharding, mixing and packing: exact sizes, whole results and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from panelkit.llm import mixing, packing, sharding


def test_shards_are_even_and_gapless(spark):
    rows = [(n if n % 7 else None, "clash") for n in range(500)] + [(1, "clash")] * 50
    table = spark.createDataFrame(rows, "doc_id bigint, slot string")
    got = sharding.shuffled_shards(table, shards=24).collect()
    places = sorted((r.shard, r.slot) for r in got)
    sizes = np.bincount([s for s, _ in places], minlength=24)
    assert places == [(s, k) for s in range(24) for k in range(sizes[s])] and sizes.max() - sizes.min() <= 1
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r[0]) for r in rows)
    assert sharding.shuffled_shards(table.limit(0)).count() == 0


def test_drawn_counts_follow_the_hypergeometric_law():
    rng = np.random.default_rng(3)
    draws = [sharding.hypergeometric(rng, 30, 100, 20) for _ in range(4000)]
    assert abs(np.mean(draws) - 6) < 0.15 and abs(np.var(draws) - 20 * 0.3 * 0.7 * 80 / 99) < 0.3
    assert sharding.hypergeometric(rng, 10, 10, 4) == 4 and sharding.hypergeometric(rng, 0, 10, 4) == 0
    large = sharding.hypergeometric(rng, 10**10, 24 * 10**10, 10**6)
    assert abs(large - 10**6 / 24) < 3000


def test_every_document_is_used_and_small_sources_more(spark):
    rows = [(n, "large" if n < 700 else None if n < 750 else "small", 10) for n in range(900)] + [(900, "empty", None)]
    docs = spark.createDataFrame(rows, "doc_id int, source string, epoch int")
    mixed = mixing.mixed(docs, tokens=F.coalesce("epoch", F.lit(0)), target_entropy=1.0, max_repeats=1.5).collect()
    assert {r.doc_id for r in mixed if r.epoch == 0} == set(range(901))
    uses = {s: sum(r.source == s for r in mixed) for s in ("large", "small", None, "empty")}
    assert uses["large"] == 700 and uses["empty"] == 1 and 150 < uses["small"] < 225
    assert abs(uses[None] - 75) <= 7
    assert mixing.mixed(docs.limit(0), tokens=F.lit(1)).count() == 0


def test_repeats_stop_at_either_target():
    tokens = {"a": 900, "b": 90, "c": 10}
    limited = mixing.source_repeats(tokens, target_entropy=1.0, max_repeats=2.0)
    assert limited["a"] == 1 and abs(limited["c"] - 2) < 1e-9
    assert mixing.source_repeats({"a": 5, "b": 5}) == {"a": 1.0, "b": 1.0} and mixing.source_repeats({}) == {}


def test_packing_is_a_round_trip(spark, monkeypatch):
    monkeypatch.setattr(packing, "ITEMS_PER_TASK", 20)
    texts = [None, "", "a b c", "long " * 900, "x"] + [f"text {n} " * (n % 40) for n in range(120)]
    docs = spark.createDataFrame([(n, t, 1) for n, t in enumerate(texts)], "doc_id bigint, text string, offset int").repartition(6)
    pieces = packing.packed_documents(docs, capacity=100).collect()
    sequences, documents = {}, {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        documents.setdefault(p.doc_id, []).append((p.piece, p.start, p.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 100
    assert set(documents) == set(range(len(texts)))
    for parts in documents.values():
        parts.sort()
        assert [s for _, s, _ in parts] == [sum(n for *_, n in parts[:i]) for i in range(len(parts))]
        assert all(n == 100 for *_, n in parts[1:])
    total = sum(p.length for p in pieces)
    assert len(sequences) <= 1.05 * total / 100 + 1
    assert packing.packed_documents(docs.limit(0)).count() == 0
