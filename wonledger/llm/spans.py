"""Hashes of many byte ranges of one text buffer, without Python code per range."""

from __future__ import annotations

import numpy as np

from wonledger.llm.words import BASE, BYTE_CODES, INVERSE, SEGMENT_BYTES, mix, powers

#: What each byte becomes when A-Z are lower-cased.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: A second, independent code for every byte value.
OTHER_CODES = np.random.default_rng(8).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def span_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for each range; ranges are in order
    of both their starts and their ends and may overlap."""
    out = np.empty(len(start), np.uint64)
    done = 0
    while done < len(start):
        base = start[done]
        upto = max(done + 1, int(np.searchsorted(end, base + SEGMENT_BYTES, side="right")))
        piece = data[base:end[upto - 1]]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(codes[piece] * powers(BASE, len(piece)), out=sums[1:])
        a, b = start[done:upto] - base, end[done:upto] - base
        out[done:upto] = (sums[b] - sums[a]) * powers(INVERSE, len(piece) + 1)[a]
        done = upto
    return mix(out + (end - start).astype(np.uint64))


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of true values of ``inside`` start and end."""
    padded = np.zeros(len(inside) + 2, np.int8)
    padded[1:-1] = inside
    edges = np.flatnonzero(np.diff(padded))
    return edges[::2], edges[1::2]


def gathered(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ranges in a row, and the offsets at which they begin."""
    offsets = np.zeros(len(start) + 1, np.int64)
    np.cumsum(end - start, out=offsets[1:])
    return data[np.repeat(start - offsets[:-1], end - start) + np.arange(offsets[-1])], offsets
