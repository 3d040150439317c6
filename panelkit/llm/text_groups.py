"""Deal whole texts into groups of a bounded size, and find keys that several groups share.

Steps that compare parts of texts all work alike: each group of texts tells the owners of its keys
which keys it has, the owners answer with those that other groups have too, and the answer meets
the same group of texts again. Messages are arrays, one for each group and owner. The numbers of
groups and owners follow from the size of the texts, so no task grows with the whole table.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of text in a group, on average.
GROUP_BYTES = 8 << 20


def grouped_texts(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """``part, doc, text`` for the rows of ``docs`` that have an id, and the number of parts.

    The text is in UTF-8, and empty for null. All rows with one id are in the same part.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    )
    size = texts.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    parts = size // GROUP_BYTES + 1
    return texts.select(F.pmod(F.xxhash64("doc"), F.lit(parts)).cast("int").alias("part"), "doc", "text"), parts


def in_order(texts: pa.Table) -> pa.Table:
    """The texts of a group by id, those with the same id by text."""
    return texts.take(pc.sort_indices(texts, sort_keys=[("doc", "ascending"), ("text", "ascending")]))


def chunked(texts: pa.ChunkedArray) -> Iterator[list[bytes]]:
    """Lists of about a megabyte of text; at least one, which may be empty."""
    held, size = [], 0
    for text in texts.to_pylist():
        held.append(text)
        size += len(text)
        if size >= 1 << 20:
            yield held
            held, size = [], 0
    yield held


def owned(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part that settles each 64-bit key."""
    return ((keys >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)


def half(keys: np.ndarray) -> np.ndarray:
    """The half of each key by which its owner tells it from others."""
    return keys.astype(np.uint32).view(np.int32)


def messages(part: int, hashes: np.ndarray, parts: int, **columns: np.ndarray) -> pa.Table:
    """``owner, part`` and the given columns, one row for each owner of any of the hashes."""
    owner = owned(hashes, parts)
    order = np.argsort(owner, kind="stable")
    owners, begin = np.unique(owner[order], return_index=True)
    offsets = pa.array(np.append(begin, len(hashes)), pa.int32())
    lists = {name: pa.ListArray.from_arrays(offsets, pa.array(values[order])) for name, values in columns.items()}
    return pa.table({"owner": pa.array(owners, pa.int32()), "part": pa.array(np.full(len(owners), part), pa.int32()), **lists})


def flat(table: pa.Table, column: str) -> np.ndarray:
    """All values of an array column."""
    return table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False)


def senders(table: pa.Table, column: str) -> np.ndarray:
    """The part that sent each value of an array column."""
    return np.repeat(table.column("part").to_numpy(), pc.list_value_length(table.column(column)).to_numpy())


def answers(parts: np.ndarray, keys: np.ndarray) -> pa.Table:
    """``part, keys`` with one row for each part."""
    order = np.argsort(parts, kind="stable")
    found, begin = np.unique(parts[order], return_index=True)
    lists = pa.ListArray.from_arrays(pa.array(np.append(begin, len(keys)), pa.int32()), pa.array(keys[order]))
    return pa.table({"part": pa.array(found, pa.int32()), "keys": lists})


def runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])


def spread(begin: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``begin[i], begin[i] + 1, ...``, ``counts[i]`` numbers for each ``i``."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + counts, counts)


def pairwise(numbers: np.ndarray) -> itertools.pairwise:
    return itertools.pairwise(numbers.tolist())
