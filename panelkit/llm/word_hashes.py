"""Hash every word of a batch of texts at once with numpy.

A word is a run of bytes other than ASCII white space. Its hash is a polynomial in its bytes,
taken from running sums over the whole batch, followed by a bit mix. All arithmetic wraps at 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

# Bytes of text handled at once; a single longer text is handled alone.
CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread differences in any bits of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables = [_powers(BASE, 2), _powers(INVERSE, 2)]


def chunks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """The texts in UTF-8, in order, in lists of about ``CHUNK_BYTES``; null counts as empty."""
    held, size = [], 0
    for text in texts:
        data = text.encode() if text else b""
        if held and size + len(data) > CHUNK_BYTES:
            yield held
            held, size = [], 0
        held.append(data)
        size += len(data)
    if held:
        yield held


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``data, starts, ends, hashes, first``: the joined texts, where each word lies in them, its
    hash, and the number of words before each text (with the total at the end)."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    space = IS_SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    if len(_tables[0]) <= len(data):
        _tables[:] = [_powers(BASE, 2 * len(data)), _powers(INVERSE, 2 * len(data))]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _tables[0][:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _tables[1][starts] + (ends - starts).astype(np.uint64))
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return data, starts, ends, hashes, np.concatenate([[0], np.searchsorted(starts, text_ends)])
