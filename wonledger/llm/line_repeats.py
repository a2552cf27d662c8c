"""Dropping lines that many documents share, such as menus and notices.

A line is compared by its key: without white space at its ends and with A-Z in
lower case. Most lines of a corpus occur once and need not leave their task:

1. Every task marks its line hashes in two sparse Bloom filters, one for hashes
   seen and one for hashes seen again. Merged over all tasks, piece by piece,
   the second one knows every line that two documents share.
2. Only lines that the second filter knows are shuffled, as 128-bit keys. Exact
   counts confirm them and choose the document that keeps the line.
3. Each document is then joined with the keys that it loses.

The filters have a fixed size, which bounds what is sent to every executor. A
fuller filter suspects more lines, at worst all of them: that costs a shuffle of
24 bytes a line, and never changes the result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wonledger.functions.udfs import ship_package_with_udfs
from wonledger.llm.session import stored
from wonledger.llm.spans import LOWER, OTHER_CODES, span_codes
from wonledger.llm.words import groups, joined
from wonledger.sources.tables import read_table

#: Bits of each Bloom filter (32 MB), and of the pieces in which it is merged.
FILTER_BITS, PIECE_BITS = 1 << 28, 1 << 16
#: Characters of text whose lines are marked together.
FOLD_CHARS = 16 << 20

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


class Lines:
    """The lines of some texts: ``doc`` (text index), ``start`` and ``end`` in
    ``data``, and for lines with a key that is long enough (``long``) its hash."""

    def __init__(self, texts: list, min_chars: int):
        self.data, offsets = joined(texts)
        self.end = np.flatnonzero(self.data == 10)  # every text ends with a line feed
        self.start = np.append(0, self.end[:-1] + 1)
        self.doc = np.searchsorted(offsets, self.start, side="right") - 1
        self.of_doc = np.searchsorted(self.doc, np.arange(len(texts) + 1))
        solid = np.append(np.flatnonzero(~_WHITE[self.data]), len(self.data))
        first = np.searchsorted(solid, self.start)
        after = np.searchsorted(solid, self.end)
        full = after > first
        self.key_start = np.where(full, solid[first], self.start)
        self.key_end = np.where(full, solid[after - 1] + 1, self.start)
        chars = np.append(0, np.cumsum(self.data & 0xC0 != 0x80))
        self.long = np.flatnonzero(full & (chars[self.key_end] - chars[self.key_start] >= min_chars))
        self.folded = LOWER[self.data]
        self.code = self._codes(self.long)

    def _codes(self, lines: np.ndarray, **other) -> np.ndarray:
        return span_codes(self.folded, self.key_start[lines], self.key_end[lines], **other)

    def keys(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Line numbers and both hashes of the ``wanted`` long lines."""
        lines = self.long[wanted]
        return lines, self.code[wanted].view(np.int64), self._codes(lines, codes=OTHER_CODES).view(np.int64)

    def once_per_text(self) -> np.ndarray:
        """Which long lines are the first with their key in their text."""
        order = np.lexsort((self.code, self.doc[self.long]))
        doc, code = self.doc[self.long][order], self.code[order]
        new = np.ones(len(order), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (code[1:] != code[:-1])
        return np.sort(order[new])


def _places(code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two filter bits of each hash."""
    mask = np.uint64(FILTER_BITS - 1)
    return (code & mask).astype(np.int64), (code >> np.uint64(32) & mask).astype(np.int64)


def _marks(min_chars: int):
    """Sparse filters of a fold: per piece, the bits seen and those seen again."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def fold() -> pd.DataFrame:
            bit, n = np.unique(np.concatenate(found), return_counts=True)
            piece, offset = bit // PIECE_BITS, (bit % PIECE_BITS).astype("<u2")
            cut = np.flatnonzero(np.diff(piece, prepend=-1))
            ends = np.append(cut[1:], len(bit))
            return pd.DataFrame({
                "piece": piece[cut].astype(np.int32), "seen": [offset[a:b].tobytes() for a, b in zip(cut, ends)],
                "again": [offset[a:b][n[a:b] > 1].tobytes() for a, b in zip(cut, ends)]})

        found, chars = [np.empty(0, np.int64)], 0
        for batch in batches:
            texts = batch["text"].tolist()
            for part in groups(texts):
                lines = Lines(texts[part], min_chars)
                found += _places(lines.code[lines.once_per_text()])
                chars += len(lines.data)
                if chars > FOLD_CHARS:
                    yield fold()
                    found, chars = [np.empty(0, np.int64)], 0
        yield fold()
    return run


def _merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Both filters of each piece over all folds; rows come in order of pieces."""
    now, once, twice = None, np.zeros(PIECE_BITS, bool), np.zeros(PIECE_BITS, bool)

    def done() -> pd.DataFrame:
        return pd.DataFrame({"piece": [now], "bits": [zlib.compress(np.packbits(twice).tobytes(), 1)]})

    for batch in batches:
        for piece, seen, again in zip(batch["piece"], batch["seen"], batch["again"]):
            if piece != now:
                if now is not None and twice.any():
                    yield done()
                now = piece
                once[:] = twice[:] = False
            seen = np.frombuffer(seen, "<u2")
            twice[seen[once[seen]]] = True
            twice[np.frombuffer(again, "<u2")] = True
            once[seen] = True
    if now is not None and twice.any():
        yield done()


def shared_line_filter(texts: DataFrame, min_chars: int) -> np.ndarray:
    """The Bloom filter of lines seen in two texts or more, as packed bits."""
    pieces = texts.select("text").mapInPandas(_marks(min_chars), "piece int, seen binary, again binary")
    merged = pieces.repartition("piece").sortWithinPartitions("piece").mapInPandas(_merge, "piece int, bits binary")
    bits = np.zeros((FILTER_BITS // PIECE_BITS, PIECE_BITS // 8), np.uint8)
    for piece, packed in merged.collect():
        bits[piece] = np.frombuffer(zlib.decompress(packed), np.uint8)
    return bits.reshape(-1)


def _suspects(twice, min_chars: int):
    """(doc_id, code, other) of lines that the filter ``twice`` knows, once per text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = twice.value
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["doc_id"].to_numpy()
            for part in groups(texts):
                lines = Lines(texts[part], min_chars)
                wanted = lines.once_per_text()
                a, b = ((bits[at >> 3] << (at & 7).astype(np.uint8)) & 128 for at in _places(lines.code[wanted]))
                at, code, other = lines.keys(wanted[(a & b) > 0])
                yield pd.DataFrame({"doc_id": ids[part][lines.doc[at]], "code": code, "other": other})
    return run


def _cut(min_chars: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = [t if isinstance(t, str) else "" for t in batch["text"].tolist()]
            n_lines, n_dropped = [t.count("\n") + 1 for t in kept], [0] * len(kept)
            for k, lost in enumerate(batch["lost"]):
                if lost is None:
                    continue
                lines = Lines([kept[k]], min_chars)
                keys = {(r["code"], r["other"]) for r in lost}
                near = np.isin(lines.code.view(np.int64), [code for code, _ in keys])
                at = [line for line, *key in zip(*map(np.ndarray.tolist, lines.keys(near))) if tuple(key) in keys]
                stay = np.ones(n_lines[k], bool)
                stay[at] = False
                kept[k] = "\n".join(line for line, keep in zip(kept[k].split("\n"), stay.tolist()) if keep)
                n_dropped[k] = len(at)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_lines": n_lines, "n_dropped": n_dropped, "kept": kept})
    return run


def drop_shared_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_lines, n_dropped
    and kept, the text without the lines that it loses.

    A key of at least ``min_chars`` characters that at least ``min_docs`` (two
    or more) documents hold stays in the largest doc_id only; there, all its
    lines stay. Null texts count as empty, and an empty text is one line. Every
    row counts as a document, also if it repeats an id; rows without a doc_id
    count as smaller than all others. Texts that hold the largest id together
    all keep the line.
    """
    ship_package_with_udfs()
    unnamed = F.lit(-(1 << 63))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), unnamed).alias("doc_id"), F.col("text").cast("string").alias("text"))
    twice = docs.sparkSession.sparkContext.broadcast(shared_line_filter(texts, min_chars))
    suspects = stored(texts.mapInPandas(_suspects(twice, min_chars), "doc_id long, code long, other long"), "suspected-lines")
    shared = stored(suspects.groupBy("code", "other").agg(
        F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeper")).filter(F.col("n") >= min_docs), "shared-lines")
    lost = suspects.join(shared, ["code", "other"]).filter("doc_id < keeper").groupBy("doc_id").agg(
        F.collect_set(F.struct("code", "other")).alias("lost"))
    return texts.join(lost, "doc_id", "left").mapInPandas(
        _cut(min_chars), "doc_id long, n_lines long, n_dropped long, kept string",
    ).withColumn("doc_id", F.nullif("doc_id", unnamed))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once lines found in three documents are dropped."""
    return drop_shared_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
