"""Vectorised word splitting and hashing for batches of texts.

A word is a maximal run of bytes other than space and tab to carriage return
(``[^\\x20\\x09-\\x0D]+``). Texts of a batch are laid out in one byte buffer and
every word's 64-bit hash comes from prefix sums of a polynomial, so no Python
code runs per word. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

#: Bytes hashed at once; arrays of eight bytes per input byte stay near the cache.
SEGMENT_BYTES = 1 << 20
#: Bytes of text that callers hand over at once (a longer text goes alone).
GROUP_BYTES = 4 << 20

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[65:91] += 32
BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Words(NamedTuple):
    """``doc`` (text index), ``start`` and ``end`` (byte offsets in the joined
    buffer) and ``code`` (64-bit hash) of every word, in reading order."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    offsets: np.ndarray  # byte offset of each text; one more than there are texts


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1; tables of common sizes are kept."""
    if n > SEGMENT_BYTES + 4096 or int(base) not in _POWERS:
        out = np.full(max(n, SEGMENT_BYTES + 4096), base, np.uint64)
        out[0] = 1
        out = np.cumprod(out, dtype=np.uint64)
        if len(out) > SEGMENT_BYTES + 4096:
            return out[:n]
        _POWERS[int(base)] = out
    return _POWERS[int(base)][:n]


def joined(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one line feed after each, and the offsets."""
    parts = [t.encode() if isinstance(t, str) else b"" for t in texts]
    offsets = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(p) + 1 for p in parts], out=offsets[1:])
    parts.append(b"")
    return np.frombuffer(b"\n".join(parts), np.uint8), offsets


def split_words(texts: Sequence[str | None], lower: bool = False) -> Words:
    """All words of ``texts``; ``lower`` folds A-Z to a-z in the hashes."""
    data, offsets = joined(texts)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[1:] = ~_WHITE[data]
    edges = np.flatnonzero(np.diff(inside))
    start, end = edges[::2], edges[1::2]  # every text ends with white space
    code = np.empty(len(start), np.uint64)
    table = BYTE_CODES[_LOWER if lower else _SAME]
    done = 0
    while done < len(start):
        base = start[done]
        upto = max(done + 1, int(np.searchsorted(end, base + SEGMENT_BYTES, side="right")))
        piece = data[base:end[upto - 1]]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(table[piece] * powers(BASE, len(piece)), out=sums[1:])
        a, b = start[done:upto] - base, end[done:upto] - base
        code[done:upto] = (sums[b] - sums[a]) * powers(INVERSE, len(piece) + 1)[a]
        done = upto
    doc = np.searchsorted(offsets, start, side="right") - 1
    return Words(doc, start, end, mix(code), offsets)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of every run of ``size`` words inside one text; a
    text with fewer words gives its whole sequence as one shingle."""
    n = len(words.code)
    counts = np.bincount(words.doc, minlength=len(words.offsets) - 1)
    out = np.zeros(max(0, n - size + 1), np.uint64)
    for k in range(size):
        out = mix(out + words.code[k:n - size + 1 + k] * np.uint64(2 * k + 3)) if len(out) else out
    whole = words.doc[:len(out)] == words.doc[size - 1:size - 1 + len(out)] if len(out) else np.zeros(0, bool)
    doc, code = words.doc[:len(out)][whole], out[whole]
    first = np.cumsum(counts) - counts
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        extra = np.array([
            mix(np.cumsum(words.code[first[d]:first[d] + counts[d]] * powers(BASE, int(counts[d])))[-1:]
                + counts[d].astype(np.uint64))[0] for d in short
        ], np.uint64)
        doc, code = np.concatenate([doc, short]), np.concatenate([code, extra])
        order = np.argsort(doc, kind="stable")
        doc, code = doc[order], code[order]
    return doc, code


def groups(texts: Sequence[str | None], limit: int = GROUP_BYTES) -> Iterator[slice]:
    """Slices of neighbouring texts of about ``limit`` characters in all."""
    begin = size = 0
    for k, t in enumerate(texts):
        n = len(t) if isinstance(t, str) else 0
        if size and size + n > limit:
            yield slice(begin, k)
            begin, size = k, 0
        size += n
    if begin < len(texts):
        yield slice(begin, len(texts))
