"""The de-duplication operators against brute force on small tables."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from panelkit.llm import embedding_dedup, exact_dedup, graph, simhash, substring_dedup, text_groups

SCHEMA = "doc_id bigint, text string, kept string, component string"


def texts_with_copies(seed=3, n=60):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(50)]
    base = [" ".join(rng.choices(words, k=rng.randint(20, 120))) for _ in range(n)]
    passage = " ".join(rng.choices(words, k=30))
    near = [t.rsplit(" ", 1)[0] + " changed" for t in base[:10]]
    within = [f"{t} {passage} {t[:40]}" for t in base[10:20]]
    odd = [None, "", " ", "one", "two words", "same " * 400, "Same  " * 400, "same\t" * 400, "É é"]
    rows = base + near + within + base[:15] + odd
    rng.shuffle(rows)
    return rows


def documents(spark, texts):
    return spark.createDataFrame([(n, t, "clash", "clash") for n, t in enumerate(texts)], SCHEMA)


def reachable(n, linked):
    root = list(range(n))
    for _ in range(n):
        before = list(root)
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root


def test_exact_duplicates(spark):
    texts = texts_with_copies()
    same = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for table_bytes in (exact_dedup.TABLE_BYTES, 500):
        for r in exact_dedup.exact_duplicates(documents(spark, texts), table_bytes=table_bytes).collect():
            text = same[r.doc_id]
            assert (r.keep_id, r.group_size) == (same.index(text), same.count(text))
            assert r.kept == (r.keep_id == r.doc_id)
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.exact_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_equal_hashes_are_settled_by_the_text():
    records = [(5, t, n, 1) for n, t in enumerate("abcabca" * 3)]
    found = sorted(exact_dedup.distinct_records(records, table_bytes=100))
    assert found == [(5, "a", 0, 9), (5, "b", 1, 6), (5, "c", 2, 6)]


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark):
    texts = texts_with_copies()
    prints = [plain_fingerprint(t) for t in texts]
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    root = reachable(len(texts), links)
    got = sorted(simhash.near_duplicate_documents(documents(spark, texts)).collect())
    assert [tuple(r) for r in got] == [(n, f"{p:016x}", root[n]) for n, p in enumerate(prints)]


@pytest.mark.parametrize("block_rows", [simhash.BLOCK_ROWS, 7])
def test_fingerprint_tiles_miss_nothing(spark, monkeypatch, block_rows):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(5)
    prints = list(map(int, rng.integers(0, 1 << 63, 150)))
    # One crowded tile: a single bit in each quarter.
    prints += sorted({sum(1 << int(b) + 16 * k for k, b in enumerate(rng.integers(0, 16, 4))) for _ in range(120)})
    for p in prints[:100]:
        bits = rng.choice(64, int(rng.integers(1, 4)), replace=False)
        prints.append(p ^ sum(1 << int(b) for b in bits))
    links = [(a, b) for a, b in itertools.combinations(range(len(prints)), 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    assert links
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame(list(enumerate(signed)), "id bigint, print bigint")
    found = {r.print: r.component for r in simhash.near_duplicates(table, "id", "print").collect()}
    assert [found[p] for p in signed] == reachable(len(prints), links)


def test_components_of_a_long_chain(spark):
    order = random.Random(2).sample(range(80), 80)
    links = spark.createDataFrame(list(itertools.pairwise(order)) + [(100, 100), (90, 91), (91, 90)], "a bigint, b bigint")
    found = dict(map(tuple, graph.connected_components(links, "a", "b").collect()))
    assert found == {n: 0 for n in range(1, 80)} | {91: 90}


@pytest.mark.parametrize("group_bytes", [1 << 20, 3000])
def test_passages_of_earlier_documents_go(spark, monkeypatch, tmp_path, group_bytes):
    monkeypatch.setattr(text_groups, "GROUP_BYTES", group_bytes)
    texts = texts_with_copies()
    words = [re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode()) for t in texts]
    earlier, expected = set(), []
    for n, own in enumerate(words):
        windows = [tuple(own[i:i + 13]) for i in range(len(own) - 12)]
        gone = {i + k for i, w in enumerate(windows) if w in earlier for k in range(13)}
        earlier.update(windows)
        expected.append((n, len(own), len(gone), b" ".join(w for i, w in enumerate(own) if i not in gone).decode()))
    assert any(e[2] for e in expected)
    got = substring_dedup.without_repeats(documents(spark, texts)).collect()
    assert sorted(map(tuple, got)) == expected
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    digests = [(*e[:3], hashlib.sha256(e[3].encode()).hexdigest()) for e in expected]
    assert sorted(map(tuple, substring_dedup.document_repeats(spark, str(tmp_path)).collect())) == digests
    assert substring_dedup.without_repeats(documents(spark, texts).limit(0)).count() == 0


def test_passages_of_rows_without_an_id_stay(spark):
    text = " ".join(f"w{n}" for n in range(20))
    rows = [(None, f" {text}\t"), (None, text), (3, text), (None, None)]
    got = substring_dedup.without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, got), key=repr) == [(3, 20, 0, text), (None, 0, 0, ""), (None, 20, 0, text), (None, 20, 0, text)]


def test_similar_vectors(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 40)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 16))
    near = np.repeat(base[:20], 3, axis=0) + rng.normal(size=(60, 16)) * rng.choice([0.1, 0.3, 0.35], (60, 1))
    vectors = [list(map(float, v)) for v in np.concatenate([base, near, base[:5], 3 * base[5:8]])]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    links = [(a, b) for a, b in itertools.combinations(range(len(vectors)), 2) if linked[a, b]]
    root = reachable(len(vectors), links)
    expected = [(n, int(linked[n].sum()) - 1, root[n], root[n] == n) for n in range(len(vectors))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] * 16, [1.0]]
    expected += [(len(vectors) + n, 0, len(vectors) + n, True) for n in range(len(odd))]
    table = spark.createDataFrame([(n, v, "clash") for n, v in enumerate(vectors + odd)], "vec_id bigint, embedding array<double>, kept string")
    assert sorted(map(tuple, embedding_dedup.similar_vectors(table).collect())) == expected
    assert embedding_dedup.similar_vectors(table.limit(0)).count() == 0


def test_vectors_visit_the_pivots_of_all_their_links():
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 24))
    vectors = np.repeat(centres, 40, axis=0) + rng.normal(size=(480, 24)) * 0.35
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    found = embedding_dedup.cells(vectors, vectors[::20], 0.95)
    linked = [(a, b) for a, b in np.argwhere(vectors @ vectors.T >= 0.95) if found[a][0] < found[b][0]]
    assert linked and all(found[a][0] in found[b] for a, b in linked)
    # Without the test of planes a vector would visit half of the 24 pivots.
    assert sum(map(len, found)) / len(found) - 1 < 4
