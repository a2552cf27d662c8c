"""Lossless coder for token ids: mixed predictions and a range coder.

Ids are cut into blocks. Every block starts with fresh models, so it can be
decoded alone with the id frequencies of its chunk, and all blocks of a chunk
are coded in step as lanes of numpy arrays. For each id three predictions are
mixed:

* order 2: the id that last followed the previous two ids,
* order 1: the id that last followed the previous id,
* order 0: the frequencies of ids.

Their weights adapt per state of confidence in the first two. A carry-less
range coder with 64-bit state writes the choice, and for order 0 the id.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

#: Ids per block, at most, and blocks coded in step.
BLOCK_IDS, LANES = 2048, 1024
#: All frequencies of a chunk add up to about this.
TOTAL = 1 << 19

_U = np.uint64
_LEAST, _LOW_MASK, _DIGIT = _U(1 << 40), _U((1 << 40) - 1), _U(16)
_SLOTS = 2048


class Block(NamedTuple):
    n_ids: int
    crc32: int
    data: bytes


class Alphabet(NamedTuple):
    """The distinct ids of a chunk, sorted, and how frequent each one is."""

    ids: np.ndarray
    frequencies: np.ndarray


class _Models:
    """Adaptive predictions of all lanes; the same steps when coding and decoding.

    A cell of the order-1 and order-2 tables holds four times the id that
    followed, plus how often in a row it was right (0 to 3). ``weights`` has
    one row per state with the weights of order 2, order 1 and order 0.
    """

    def __init__(self, lanes: int):
        lane = np.arange(lanes)
        self.row, self.row_w = lane * _SLOTS, lane * 32
        self.next1 = np.zeros(lanes * _SLOTS, np.int32)
        self.next2 = np.zeros(lanes * _SLOTS, np.int32)
        self.weights = np.full((lanes * 32, 3), 8, np.int64)
        self.at1, self.at2 = self.row, self.row
        self.last = np.zeros(lanes, np.int64)

    def predict(self) -> None:
        self.cell1, self.cell2 = self.next1.take(self.at1), self.next2.take(self.at2)
        self.p1, self.p2 = self.cell1 >> 2, self.cell2 >> 2
        self.at_w = self.row_w + ((self.cell2 & 3) * 8 + (self.cell1 & 3) * 2 + (self.p1 == self.p2))
        weights = self.weights.take(self.at_w, axis=0)
        self.first = weights[:, 0]
        self.second = self.first + weights[:, 1]
        self.all = self.second + weights[:, 2]

    def learn(self, ids: np.ndarray, choice: np.ndarray) -> None:
        """``choice`` is 0 if order 2 was right, else 1 if order 1 was, else 2."""
        self.weights.reshape(-1)[self.at_w * 3 + choice] += 24
        full = self.at_w[self.all > 4000]
        if len(full):
            self.weights[full] = (self.weights[full] >> 1) + 1
        value = ids << 2
        self.next1[self.at1] = value + np.minimum((self.cell1 & 3) + 1, 3) * (self.p1 == ids)
        self.next2[self.at2] = value + np.minimum((self.cell2 & 3) + 1, 3) * (choice == 0)
        self.at1 = self.row + (ids * 40503 >> 3 & _SLOTS - 1)
        self.at2 = self.row + (self.last * 40503 + ids * 2654435 >> 3 & _SLOTS - 1)
        self.last = ids


def _settle(low: np.ndarray, width: np.ndarray, small: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The next digit of the lanes ``small`` and their state after it. A width
    that reaches across a digit's border is cut at that border."""
    a, b = low[small], width[small]
    astride = (a ^ (a + b - _U(1))) >> _U(48) != 0
    b = np.where(astride, (_U(0) - a) & _LOW_MASK, b) << _DIGIT
    low[small], width[small] = a << _DIGIT, b
    return a >> _U(48), small, small[b < _LEAST]


def _encode_lanes(ids: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """``ids`` holds one lane per column, as places in the alphabet; ``starts``
    are the running totals of its frequencies."""
    steps, lanes = ids.shape
    model = _Models(lanes)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    room = 2 * steps + 8
    out, used = np.zeros(lanes * room, ">u2"), np.arange(lanes) * room
    sizes, total = np.diff(starts), starts[-1]
    for now in ids:
        now = now.astype(np.int64)
        model.predict()
        choice = np.where(model.p2 == now, 0, np.where(model.p1 == now, 1, 2))
        begin = np.where(choice == 0, 0, np.where(choice == 1, model.first, model.second))
        end = np.where(choice == 0, model.first, np.where(choice == 1, model.second, model.all))
        part = width // model.all.view(np.uint64)
        low += part * begin.view(np.uint64)
        width = part * (end - begin).view(np.uint64)
        rest = np.flatnonzero(choice == 2)
        id_ = now[rest]
        part = width[rest] // total
        low[rest] += part * starts.take(id_)
        width[rest] = part * sizes.take(id_)
        model.learn(now, choice)
        small = np.flatnonzero(width < _LEAST)
        while len(small):
            digit, done, small = _settle(low, width, small)
            out[used[done]] = digit
            used[done] += 1
    for _ in range(4):
        out[used] = low >> _U(48)
        used += 1
        low <<= _DIGIT
    return [out[k * room:n].tobytes() for k, n in enumerate(used)]


def _decode_lanes(data: list[bytes], steps: int, starts: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``places`` names the id at each value below the total frequency."""
    lanes = len(data)
    model = _Models(lanes)
    room = max(map(len, data)) // 2 + 8
    digits = np.zeros((lanes, room), np.uint64)
    for k, d in enumerate(data):
        digits[k, :len(d) // 2] = np.frombuffer(d, ">u2")
    code = digits[:, 0] << _U(48) | digits[:, 1] << _U(32) | digits[:, 2] << _U(16) | digits[:, 3]
    digits, used = digits.reshape(-1), np.arange(lanes) * room + 4
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    sizes, total = np.diff(starts), starts[-1]
    out = np.empty((steps, lanes), np.int64)
    for step in range(steps):
        model.predict()
        part = width // model.all.view(np.uint64)
        value = ((code - low) // part).view(np.int64)
        by2, by1 = value < model.first, value < model.second
        begin = np.where(by2, 0, np.where(by1, model.first, model.second))
        end = np.where(by2, model.first, np.where(by1, model.second, model.all))
        low += part * begin.view(np.uint64)
        width = part * (end - begin).view(np.uint64)
        now = np.where(by2, model.p2, model.p1).astype(np.int64)
        rest = np.flatnonzero(~by1)
        part = width[rest] // total
        id_ = places.take(((code[rest] - low[rest]) // part).view(np.int64), mode="clip")
        now[rest] = id_
        low[rest] += part * starts.take(id_)
        width[rest] = part * sizes.take(id_)
        out[step] = now
        model.learn(now, np.where(by2, 0, np.where(by1, 1, 2)))
        small = np.flatnonzero(width < _LEAST)
        while len(small):
            _, done, small = _settle(low, width, small)
            code[done] = code[done] << _DIGIT | digits.take(used[done], mode="clip")
            used[done] += 1
    return out


def _starts(frequencies: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(frequencies, dtype=np.uint64)).astype(np.uint64)


def encode(ids: np.ndarray) -> tuple[Alphabet, list[Block]]:
    """The alphabet and the coded blocks of a run of ids."""
    ids = np.ascontiguousarray(ids, "<u4")
    if not len(ids):
        return Alphabet(ids, ids), []
    counts = np.bincount(ids)
    distinct = np.flatnonzero(counts)
    alphabet = Alphabet(distinct.astype("<u4"), (counts[distinct] * TOTAL // len(ids) + 1).astype("<u4"))
    place = np.zeros(len(counts), np.int32)
    place[distinct] = np.arange(len(distinct))
    blocks = -(-len(ids) // BLOCK_IDS)
    size = -(-len(ids) // blocks)
    padded = np.zeros(-(-len(ids) // size) * size, np.int32)
    padded[:len(ids)] = place[ids]
    lanes, starts = padded.reshape(-1, size).T, _starts(alphabet.frequencies)
    out: list[Block] = []
    for k in range(0, lanes.shape[1], LANES):
        for data in _encode_lanes(np.ascontiguousarray(lanes[:, k:k + LANES]), starts):
            block = ids[len(out) * size:(len(out) + 1) * size]
            out.append(Block(len(block), zlib.crc32(block.tobytes()), data))
    return alphabet, out


def decode(alphabet: Alphabet, blocks: list[Block]) -> np.ndarray:
    """The ids behind ``encode``; raises ValueError if a checksum differs."""
    if not blocks:
        return np.empty(0, "<u4")
    size = blocks[0].n_ids
    starts = _starts(alphabet.frequencies)
    places = np.repeat(np.arange(len(alphabet.ids)), alphabet.frequencies)
    parts = []
    for k in range(0, len(blocks), LANES):
        group = blocks[k:k + LANES]
        ids = alphabet.ids[_decode_lanes([b.data for b in group], size, starts, places)].astype("<u4").T
        for block, lane in zip(group, ids):
            lane = np.ascontiguousarray(lane[:block.n_ids])
            if zlib.crc32(lane.tobytes()) != block.crc32:
                raise ValueError("a block of token ids does not match its checksum")
            parts.append(lane)
    return np.concatenate(parts)
