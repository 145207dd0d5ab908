"""Word hashes of whole Arrow text columns, computed with array arithmetic.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
Its hash is a polynomial over the bytes modulo 2**64 (each byte first mapped to
a random 64-bit value), read off running sums, so no word becomes a Python
object.  Equal words have equal hashes in every task and every run.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sparkmine.runtime import ship_by_value

ship_by_value(__name__)

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
BASE_INVERSE = pow(BASE, -1, 1 << 64)
# Bytes hashed at once; a longer word is hashed on its own.
CHUNK_BYTES = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finaliser), so that any bits of the result serve as a hash."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values() -> np.ndarray:
    """The random value of each byte; A-Z share those of a-z."""
    lower = np.arange(256)
    lower[65:91] += 32
    return mixed((lower + 1).astype(np.uint64) * np.uint64(BASE))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a ``large_string`` column without nulls, end to end, and the bounds of each text."""
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


class Words(NamedTuple):
    """Hash of every word in order, and where each text's words begin (one more entry than texts)."""

    hashes: np.ndarray
    bounds: np.ndarray


def word_hashes(texts: pa.Array) -> Words:
    """Hash every word of a ``large_string`` column without nulls."""
    data, bounds = text_bytes(texts)
    space = np.zeros(256, bool)
    space[[32, 9, 10, 11, 12, 13]] = True
    word = ~space[data]
    first, last = word.copy(), word.copy()
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = word[:-1], word[1:]
    before[inner], after[inner - 1] = False, False
    first &= ~before
    last &= ~after
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1

    values = _byte_values()
    hashes = np.empty(len(starts), np.uint64)
    powers = inverses = np.zeros(0, np.uint64)
    at = 0
    while at < len(starts):
        a = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, a + CHUNK_BYTES, side="right")))
        n = int(ends[to - 1] - a)
        if n > len(powers):
            size = max(n, min(CHUNK_BYTES, len(data)))
            powers, inverses = _powers(BASE, size), _powers(BASE_INVERSE, size)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[data[a : a + n]] * powers[:n], out=sums[1:])
        s, e = starts[at:to] - a, ends[at:to] - a
        hashes[at:to] = (sums[e] - sums[s]) * inverses[s]
        at = to
    return Words(mixed(hashes), np.searchsorted(starts, bounds))
