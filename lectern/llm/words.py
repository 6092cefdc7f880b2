"""Words of whole Arrow batches as 64-bit hashes, computed with array operations.

Hashing words one by one in Python would dominate every job that looks at word
sequences. Here the bytes of many texts are hashed at once: each word's hash is
a polynomial over its bytes, summed between word starts and scaled so that it
does not depend on where the word stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes of text hashed at once; a longer text is hashed alone.
SLICE_BYTES = 1 << 20
_tables: list[np.ndarray] = []


def _alphabet(keep, fold: bool) -> np.ndarray:
    """Byte values of words as 1..256 and 0 for separators."""
    table = np.array([b + 1 if keep(b) else 0 for b in range(256)], np.uint16)
    if fold:
        table[ord("A"):ord("Z") + 1] = table[ord("a"):ord("z") + 1]
    return table


def _is_space(b: int) -> bool:
    return b == 0x20 or 0x09 <= b <= 0x0D


def _is_letter(b: int) -> bool:
    return b >= 0x80 or chr(b).isalnum()


#: Runs of anything but ASCII white space, A-Z folded to a-z.
SPACED = _alphabet(lambda b: not _is_space(b), fold=True)
#: Runs of letters and digits (any non-ASCII character counts as a letter), A-Z folded.
LETTERS = _alphabet(_is_letter, fold=True)
#: The same with case kept.
CASED_LETTERS = _alphabet(_is_letter, fold=False)
#: Runs of punctuation.
MARKS = _alphabet(lambda b: not _is_space(b) and not _is_letter(b), fold=False)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> list[np.ndarray]:
    if not _tables or len(_tables[0]) < n:
        size = max(n, SLICE_BYTES)
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _tables[i:i + 1] = [np.multiply.accumulate(steps)]
    return _tables


def slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """``(first row, texts)`` pieces of about :data:`SLICE_BYTES` each, nulls as empty texts."""
    texts = texts.cast(pa.large_string()).fill_null("")
    sizes = np.cumsum(texts_bytes(texts))
    at = 0
    while at < len(texts):
        done = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, "right")))
        yield at, texts[at:end]
        at = end


def texts_bytes(texts: pa.LargeStringArray) -> np.ndarray:
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.diff(offsets)


def hash_words(texts: pa.LargeStringArray, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``hashes, bounds``: the word hashes of all ``texts`` in order; text ``i`` owns
    ``hashes[bounds[i]:bounds[i + 1]]``."""
    if not len(texts):
        return np.empty(0, np.uint64), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    if not size:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    values = alphabet[data]
    inside = values != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][np.diff(offsets) > 0]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    power, inverse = _powers(size)
    sums = np.add.reduceat(values * power[:size], starts)
    return mix(sums * inverse[starts]), np.searchsorted(starts, offsets)


def sequences(hashes: np.ndarray, bounds: np.ndarray, gaps: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """``hashes, owners`` of the word tuples at distances ``gaps`` (``(0, 1)``: word pairs;
    ``(0, 2)``: pairs that skip a word) that lie within one text."""
    n, reach = len(hashes), gaps[-1]
    owners = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    if n <= reach:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.full(n - reach, sum(g * 7919 for g in gaps), np.uint64)
    for place, gap in enumerate(gaps):
        total += hashes[gap:n - reach + gap] * np.uint64(2 * place * 0x632BE59BD9B4E019 + 1 & (1 << 64) - 1)
    whole = owners[:n - reach] == owners[reach:]
    return mix(total[whole]), owners[:n - reach][whole]
