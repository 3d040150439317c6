"""Removal of repeated byte strings against brute force on small tables."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from panelkit.llm import suffix_dedup, text_groups
from panelkit.llm.suffix_dedup import LENGTH, SuffixLevels

SCHEMA = "doc_id bigint, text string, part string, kept string"


def brute_force(rows):
    """``id -> (bytes, removed, spans, kept)`` by remembering every string in text order."""
    seen, out = set(), []
    for doc, text in sorted(((d, (t or "").encode()) for d, t in rows if d is not None)):
        gone = [False] * len(text)
        for start in range(len(text) - LENGTH + 1):
            string = text[start:start + LENGTH]
            if string in seen:
                gone[start:start + LENGTH] = [True] * LENGTH
            seen.add(string)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((doc, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    out += [(None, len((t or "").encode()), 0, 0, (t or "").encode()) for d, t in rows if d is None]
    return sorted(out, key=repr)


def texts(seed):
    """Made-up texts that share passages, with copies, edits, periodic and odd ones."""
    rng = random.Random(seed)
    words = ["alpha", "béta", "gam", "漢字", "d", "\x00", "epsilon\n"]
    prose = lambda n: " ".join(rng.choice(words) + str(rng.randrange(30)) for _ in range(n))
    passage, base = prose(40), [prose(rng.randint(5, 90)) for _ in range(25)]
    shared = [f"{prose(8)}{passage}{prose(8)}" for _ in range(12)]
    edited = [t[:k] + "#" + t[k:] for t in base[:12] for k in [rng.randrange(len(t))]]
    odd = [None, "", "x" * 99, "x" * 100, "y" * 700, "ab" * 400, "x" * 101, passage[:99], passage[-100:]]
    rows = base + shared + edited + base[:6] * 3 + odd
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed, group_bytes", [(1, 1 << 20), (2, 4000), (3, 700)])
def test_equals_brute_force(spark, monkeypatch, seed, group_bytes):
    monkeypatch.setattr(text_groups, "GROUP_BYTES", group_bytes)
    rows = [*enumerate(texts(seed)), (None, "z" * 300), (None, None)]
    found = suffix_dedup.without_repeated_strings(spark.createDataFrame([(d, t, "c", "c") for d, t in rows], SCHEMA))
    assert found.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    assert sorted(((*r[:4], bytes(r[4])) for r in found.collect()), key=repr) == brute_force(rows)


def test_rows_with_one_id(spark):
    rows = [(5, "q" * 30 + "r" * 90), (5, "q" * 30 + "r" * 90), (5, "s")]
    found = suffix_dedup.without_repeated_strings(spark.createDataFrame(rows, "doc_id int, text string"))
    assert sorted(r.n_removed for r in found.collect()) == [0, 0, 120]


def test_repeats_close_to_each_other(spark):
    """Short periodic texts, made up for the test, that no other text shares."""
    periods = ["a", "bc", "def-", "0123456789" * 4, "".join(map(chr, range(33, 101))), "".join(map(chr, range(33, 102)))]
    rows = [(n, (p * 200)[:100 + len(p) + n % 3]) for n, p in enumerate(periods)]
    found = suffix_dedup.without_repeated_strings(spark.createDataFrame(rows, "doc_id int, text string"))
    assert sorted((*r[:4], bytes(r[4])) for r in found.collect()) == brute_force(rows)
    assert all(removed for _, _, removed, _, _ in brute_force(rows))


def test_empty_table(spark):
    assert suffix_dedup.without_repeated_strings(spark.createDataFrame([], SCHEMA)).collect() == []


def test_levels_stay_few():
    rng = np.random.default_rng(0)
    levels, seen = SuffixLevels(), set()
    for _ in range(64):
        batch = np.array([b"%03d" % n for n in rng.integers(0, 999, 50)], "S3")
        expected = []
        for string in batch.tolist():
            expected.append(string in seen)
            seen.add(string)
        assert levels.add(batch).tolist() == expected
        assert len(levels.levels) <= 8
    assert sum(map(len, levels.levels)) == len(seen)


def test_copies_are_sorted_once(monkeypatch):
    """Pieces that many groups of texts have cost a bucket one suffix array, not one for each group."""
    add, sizes = SuffixLevels.add, []
    monkeypatch.setattr(SuffixLevels, "add", lambda self, strings: sizes.append(len(strings)) or add(self, strings))
    text = bytes(range(50, 199))
    rows = [{"bucket": 0, "doc": n, "place": 7, "part": n, "count": 50, "text": text} for n in range(9)]
    batch = pa.RecordBatch.from_pylist(rows, suffix_dedup._arrow(suffix_dedup.PIECE))
    spans = [row for found in suffix_dedup._repeated(iter([batch])) for row in found.to_pylist()]
    assert sizes == [50]
    assert spans == [{"part": n, "begins": [7], "ends": [156]} for n in range(1, 9)]


def test_query_digest(spark, tmp_path):
    rows = list(enumerate(texts(4)))
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {tuple(r) for r in suffix_dedup.document_repeated_strings(spark, str(tmp_path)).collect()}
    assert found == {(*r[:4], hashlib.sha256(r[4]).hexdigest()) for r in brute_force(rows)}
