"""Removing passages that an earlier document already has, byte by byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller id. Strings are compared by hashes of growing parts; those that
turn out to be unique drop out before the next, longer part:

1. Neighbouring strings form a block: in each string, the 16-byte part with the
   smallest hash is its anchor, and neighbours with one anchor go together. All
   strings of a block hold its core, the bytes that they share, and lie in its
   hull, the bytes that they cover.
2. If a core is in no other document, the block's strings are unique. If an
   earlier document has an equal hull, all its bytes go. Only the other blocks
   are split into smaller ones, with longer cores, down to single strings.
3. Texts that are read together are compared with each other first. Of a core that
   many of them have, a few blocks stand for all when it is compared with the rest
   of the corpus, so a passage that is in every document is no large group.

Equal strings have equal anchors at equal distances, so they always meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wonledger.functions.udfs import ship_package_with_udfs
from wonledger.llm.session import stored
from wonledger.llm.spans import gathered
from wonledger.llm.words import BASE, BYTE_CODES, INVERSE, groups, joined, mix, powers
from wonledger.sources.tables import read_table

LENGTH, ANCHOR = 50, 16
#: Distances that an anchor can have from the start of its string.
SPAN = LENGTH - ANCHOR + 1
#: Strings per block, at most, in each turn; their cores have 16, 45 and 50 bytes.
BLOCK_STRINGS = (SPAN, 6, 1)
#: Strings hashed at once, so that arrays stay in the cache; a place in them has ``_PLACE`` bits.
_PIECE, _PLACE = 1 << 16, np.uint64((1 << 20) - 1)
#: What is known of a block: nothing yet, that it must be split, or that an earlier document has its hull.
OPEN, SPLIT, WHOLE = 0, 1, 2

#: Rows are kept small, as there is one for every 17 bytes of text: ``place`` is begin * 256 + size * 4 + known.
_BLOCKS = "doc_id long, text_key long, place long, core long, hull long"
#: Bits of a core that are compared in the first turn. Cores that look equal by chance only cause further comparisons.
_CORE_BITS = 40


def _anchors(piece: np.ndarray) -> np.ndarray:
    """Where the anchor of each string in ``piece`` begins; of equal ones the first."""
    eight = np.ndarray(len(piece) - 7, "<u8", piece, strides=(1,))
    least = eight[:-8] * BASE + eight[8:] * INVERSE
    least = least & ~_PLACE | np.arange(len(least), dtype=np.uint64)
    have = 1
    while have < SPAN:
        step = min(have, SPAN - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    return (least & _PLACE).view(np.int64)


def blocks_of(data: np.ndarray, start: np.ndarray, end: np.ndarray, strings: int) -> np.ndarray:
    """Rows begin, size, core and hull: blocks of up to ``strings`` neighbours
    among the strings inside each ``data[start:end]``. These ranges are in order
    and do not overlap; the first one begins at 0."""
    found = [np.empty((4, 0), np.int64)]
    stop = np.maximum(end - LENGTH + 1, start)
    borders = np.sort(np.concatenate([start, stop]))
    for offset in range(0, len(data) - LENGTH + 1, _PIECE):
        piece = data[offset:offset + _PIECE + LENGTH - 1]
        near = _anchors(piece)  # where the core of a string's block begins
        if strings < SPAN:
            near -= (near - np.arange(len(near))) // strings * strings
        new = np.ones(len(near), bool)
        np.not_equal(near[1:], near[:-1], out=new[1:])
        a, b = np.searchsorted(borders, [offset, offset + len(near)])
        new[borders[a:b] - offset] = True
        begin = np.flatnonzero(new)
        last = np.append(begin[1:], len(near))
        use = begin + offset < stop[np.searchsorted(start, begin + offset, side="right") - 1]
        begin, last = begin[use], last[use] + LENGTH - 1
        core = near[begin]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(BYTE_CODES[piece] * powers(BASE, len(piece)), out=sums[1:])
        shift = powers(INVERSE, len(sums))
        found.append(np.stack([
            begin + offset, last - begin - LENGTH + 1,
            mix((sums[core + LENGTH - strings + 1] - sums[core]) * shift[core]).view(np.int64),
            mix((sums[last] - sums[begin]) * shift[begin] + (last - begin).view(np.uint64)).view(np.int64)]))
    return np.concatenate(found, axis=1)


def _ends(*keys: np.ndarray) -> np.ndarray:
    """Which rows, sorted by ``keys``, are the first or the last of the first key."""
    order = np.lexsort(keys[::-1])
    edge = keys[0][order[1:]] != keys[0][order[:-1]]
    out = np.zeros(len(order), bool)
    out[order[np.append(True, edge) | np.append(edge, True)]] = True
    return out


def known_of(doc: np.ndarray, core: np.ndarray, hull: np.ndarray, split: bool) -> np.ndarray:
    """What blocks of a few texts tell about each other.

    A block whose hull an earlier one of these documents has is ``WHOLE``. If several
    documents have a core in different hulls, those with the smallest and the largest
    id and hull stay ``OPEN``: they show all others that the core is repeated and
    varied. The rest is ``SPLIT``, if ``split`` allows it.
    """
    known = np.full(len(doc), OPEN)
    order = np.argsort(core)
    same = core[order[1:]] == core[order[:-1]]
    rows = order[np.append(same, False) | np.append(False, same)] if len(order) else order
    if not len(rows):
        return known
    rows = rows[np.lexsort((doc[rows], hull[rows], core[rows]))]
    new = np.append(True, (core[rows[1:]] != core[rows[:-1]]) | (hull[rows[1:]] != hull[rows[:-1]]))
    first = doc[rows[new]][np.cumsum(new) - 1]
    known[rows[doc[rows] > first]] = WHOLE
    rows = rows[doc[rows] == first]
    if split:
        _, group = np.unique(core[rows], return_inverse=True)
        varied = np.ones(group[-1] + 1, bool)
        for value in (doc[rows], hull[rows]):
            begin = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            varied &= np.minimum.reduceat(value, begin) < np.maximum.reduceat(value, begin)
        known[rows[varied[group] & ~_ends(group, doc[rows]) & ~_ends(group, hull[rows])]] = SPLIT
    return known


def _merged(batch: pd.DataFrame, part: slice, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges ``begins`` to ``ends`` of some texts as places in their joined
    bytes, in order; those that touch or overlap become one."""
    rows = [(o, b, e) for o, b, e in zip(offsets, batch["begins"].iloc[part], batch["ends"].iloc[part]) if b is not None and len(b)]
    if not rows:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    shift = np.repeat([o for o, _, _ in rows], [len(b) for _, b, _ in rows])
    begin, end = (np.concatenate([r[k] for r in rows]) + shift for k in (1, 2))
    order = np.argsort(begin)
    begin, reach = begin[order], np.maximum.accumulate(end[order])
    new = np.append(True, begin[1:] > reach[:-1])
    return begin[new], reach[np.append(new[1:], True)]


def _blocks(strings: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, names, keys = batch["text"].tolist(), batch["doc_id"].to_numpy(), batch["text_key"].to_numpy()
            for part in groups(texts):
                data, offsets = joined(texts[part])
                if "begins" in batch:
                    start, end = _merged(batch, part, offsets)
                    bytes_, at = gathered(data, start, end + LENGTH - 1)
                    begin, size, core, hull = blocks_of(bytes_, at[:-1], at[1:], strings)
                    begin = begin + (start - at[:-1])[np.searchsorted(at, begin, side="right") - 1]
                else:
                    begin, size, core, hull = blocks_of(data, offsets[:-1], offsets[1:] - 1, strings)
                text = np.searchsorted(offsets, begin, side="right") - 1
                doc, key, begin = names[part][text], keys[part][text], begin - offsets[text]
                known = known_of(doc, core, hull, strings > 1)
                # Blocks that need no comparison are dealt evenly instead of by their core.
                core = np.where(known == OPEN, core, mix((doc * SPAN + key + begin).view(np.uint64)).view(np.int64))
                if strings == SPAN:
                    core &= (1 << _CORE_BITS) - 1
                yield pd.DataFrame({"doc_id": doc, "text_key": key, "place": begin * 256 + size * 4 + known, "core": core, "hull": hull})
    return run


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts, names = batch["text"].tolist(), batch["doc_id"]
        for part in groups(texts):
            data, offsets = joined(texts[part])
            start, end = _merged(batch, part, offsets)
            change = np.zeros(len(data) + 1, np.int8)
            change[start], change[end] = 1, -1
            stays = np.cumsum(change[:-1], dtype=np.int8) == 0
            text = np.searchsorted(offsets, start, side="right") - 1
            count = len(offsets) - 1
            removed = np.bincount(text, weights=end - start, minlength=count).astype(np.int64)
            size = np.diff(offsets) - 1
            left, to = data[stays].tobytes(), np.cumsum(size - removed + 1) - 1
            kept = [left[b - n:b] for b, n in zip(to.tolist(), (size - removed).tolist())]
            yield pd.DataFrame({
                "n_bytes": size, "n_removed": removed, "n_spans": np.bincount(text, minlength=count),
                "kept_sha256": [hashlib.sha256(k).hexdigest() for k in kept], "kept": kept, "doc_id": names.iloc[part].to_numpy()})


def _with_ranges(texts: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    """``texts`` with the arrays begins and ends of their ``ranges``."""
    return texts.join(ranges.groupBy("doc_id", "text_key").agg(
        F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends")), ["doc_id", "text_key"], how)


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(doc_id, text_key, begin, end) of byte ranges that an earlier document
    of ``texts`` (doc_id, text_key, text) has; ranges may overlap."""
    core, hull = Window.partitionBy("core"), Window.partitionBy("core", "hull")
    spans, left = None, None
    for strings in BLOCK_STRINGS:
        source = texts if left is None else _with_ranges(texts, left, "inner")
        # Sorted once for both windows.
        blocks = source.mapInPandas(_blocks(strings), _BLOCKS).repartition("core").sortWithinPartitions("core", "hull")
        judged = blocks.select(
            "doc_id", "text_key", "hull", "core", F.expr("place div 256").alias("begin"),
            F.expr("place div 4 % 64").alias("size"), F.expr("place % 4").alias("known"),
            (F.min("doc_id").over(core) < F.max("doc_id").over(core)).alias("repeated"),
            (F.min("hull").over(core) < F.max("hull").over(core)).alias("varied"),
        ).withColumn("earlier", F.min("doc_id").over(hull) < F.col("doc_id"))
        seen = stored(judged.filter(f"known <> {OPEN} OR repeated AND (earlier OR varied)").select(
            "doc_id", "text_key", "begin", "size", F.expr(f"known = {WHOLE} OR earlier").alias("whole")), "judged-blocks")
        whole = seen.filter("whole").select("doc_id", "text_key", "begin", F.expr(f"begin + size + {LENGTH - 1}").alias("end"))
        spans = whole if spans is None else spans.union(whole)
        # Only the first document with a hull needs it in smaller blocks.
        left = seen.filter("NOT whole").select("doc_id", "text_key", "begin", F.expr("begin + size").alias("end"))
    return spans


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_removed,
    n_spans (removed runs), kept_sha256 and kept (the remaining bytes).

    Null texts count as empty. Rows without a doc_id have no place in the order:
    they lose nothing and take nothing from others. Rows that repeat an id take
    nothing from each other.
    """
    ship_package_with_udfs()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    repeats = texts.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1").limit(1).count()
    nameless = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(0)
    texts = texts.withColumn("text_key", F.xxhash64("text") if repeats else nameless)
    spans = repeated_spans(texts.filter(f"doc_id IS NOT NULL AND octet_length(text) >= {LENGTH}"))
    return _with_ranges(texts, spans, "left").mapInPandas(
        _cut, "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary, doc_id long")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages of 50 bytes leaves of every document."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
