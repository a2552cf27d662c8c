"""Benchmark passages inside documents, also slightly edited ones.

Texts are compared as word sequences. A passage leaks if a stretch of the
document turns into it with at most one edited word in five.

1. An edited word breaks at most three of the item's runs of three words, and
   moves the rest by at most one place. So a stretch that close keeps a known
   number of these runs, all about equally far from their places in the item.
   Only such places are looked at; no passage is lost by it.
2. Each of them is confirmed with its exact edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wonledger.functions.udfs import ship_package_with_udfs
from wonledger.llm.words import groups, mix, split_words
from wonledger.sources.tables import read_table

#: Unchanged words in a row that mark where to look, and edited words allowed.
RUN, EDIT_SHARE = 3, 0.2
#: Benchmark words held in one pass over the documents; more items take more passes.
MAX_WORDS_PER_PASS = 2_000_000


def allowed_edits(n_words: int) -> int:
    """Edited words allowed; below six words a passage has to be unchanged."""
    return int(n_words * EDIT_SHARE) if n_words >= 6 else 0


def fewest_edits(item: np.ndarray, stretch: np.ndarray) -> int:
    """Smallest edit distance between ``item`` and any part of ``stretch``, by
    bit-parallel dynamic programming over one column per word."""
    n = len(item)
    where: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item.tolist()):
        where[word] |= 1 << i
    full, top = (1 << n) - 1, 1 << (n - 1)
    up, down, score = full, 0, n
    best = n
    for word in stretch.tolist():
        match = where.get(word, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        rise, fall = down | ~(diagonal | up) & full, up & diagonal
        score += bool(rise & top) - bool(fall & top)
        best = min(best, score)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = fall | ~(diagonal | rise) & full, rise & diagonal
    return best


class Items:
    """Benchmark items prepared for search: (item_id, text) pairs."""

    def __init__(self, items: Sequence[tuple[int, str | None]]):
        words = split_words([t for _, t in items], lower=True)
        bounds = np.searchsorted(words.doc, np.arange(len(items) + 1))
        self.codes = [words.code[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        self.ids = [i for i, _ in items]
        self.size = np.array([len(c) for c in self.codes], np.int64)
        self.edits = np.array([allowed_edits(n) for n in self.size.tolist()], np.int64)
        runs, inside = _runs(words.code, words.doc)
        at = np.flatnonzero(inside)
        at = at[np.argsort(runs[at], kind="stable")]
        self.runs, self.run_item = runs[at], words.doc[at]
        self.run_at = at - bounds[self.run_item]
        self.sieve = np.zeros(1 << 20, bool)
        self.sieve[(self.runs & np.uint64((1 << 20) - 1)).astype(np.int64)] = True

    def places(self, codes: np.ndarray, docs: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text index, item index, first and last start) wherever enough runs of an item are kept."""
        runs, inside = _runs(codes, docs)
        at = np.flatnonzero(inside & self.sieve[(runs & np.uint64((1 << 20) - 1)).astype(np.int64)])
        first, last = (np.searchsorted(self.runs, runs[at], side=s) for s in ("left", "right"))
        n = last - first
        entry = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        at = np.repeat(at, n)
        doc, item, start = docs[at], self.run_item[entry], at - self.run_at[entry]
        order = np.lexsort((start, item, doc))
        doc, item, start = doc[order], item[order], start[order]
        kept = self.size[item] - RUN + 1 - RUN * self.edits[item]
        here = np.flatnonzero(np.arange(len(item)) + kept <= len(item))
        there = here + kept[here] - 1
        here = here[(doc[there] == doc[here]) & (item[there] == item[here]) & (start[there] - start[here] <= self.edits[item[here]])]
        doc, item, start = doc[here], item[here], start[here]
        # Places that overlap are confirmed together.
        new = np.ones(len(here) + 1, bool)
        new[1:-1] = (np.diff(doc) != 0) | (np.diff(item) != 0) | (np.diff(start) > self.size[item[1:]])
        edge = np.flatnonzero(new)
        return zip(*(x.tolist() for x in (doc[edge[:-1]], item[edge[:-1]], start[edge[:-1]], start[edge[1:] - 1])))

    def search(self, texts: Sequence[str | None]) -> list[list[tuple[int, int]]]:
        """(item_id, edited words) of the items that each text contains."""
        words = split_words(texts, lower=True)
        bounds = np.searchsorted(words.doc, np.arange(len(texts) + 1))
        found: list[dict[int, int]] = [{} for _ in texts]
        for doc, k, first, last in self.places(words.code, words.doc):
            item, edits = self.codes[k], int(self.edits[k])
            if found[doc].get(k) == 0:
                continue
            cost = fewest_edits(item, words.code[max(first - edits, bounds[doc]):min(last + len(item) + edits, bounds[doc + 1])])
            if cost <= edits:
                found[doc][k] = min(cost, found[doc].get(k, cost))
        return [[(self.ids[k], cost) for k, cost in sorted(f.items())] for f in found]


def _runs(codes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the run at each word, and whether it lies inside one text."""
    n = max(0, len(codes) - RUN + 1)
    out = np.zeros(n, np.uint64)
    for k in range(RUN):
        out = mix(out + codes[k:n + k] * np.uint64(2 * k + 3))
    return out, docs[:n] == docs[len(docs) - n:]


def leaks_column(text: Column, items: Items) -> Column:
    """array<struct<item_id, edits>> of the items found in a text column."""
    @F.pandas_udf("array<struct<item_id:long,edits:int>>")
    def run(texts: pd.Series) -> pd.Series:
        values = texts.tolist()
        return pd.Series([[{"item_id": i, "edits": e} for i, e in hits]
                          for part in groups(values) for hits in items.search(values[part])], dtype=object)

    return run(text)


def passes(items: DataFrame) -> Iterator[Items]:
    """The items (item_id, text) in parts that fit one pass over the documents."""
    ship_package_with_udfs()
    items = items.filter("text IS NOT NULL").select("item_id", "text")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + total // (4 * MAX_WORDS_PER_PASS)
    for part in range(parts):
        yield Items([(r.item_id, r.text) for r in items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).distinct().collect()])


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits) for every benchmark item inside a document.

    ``docs`` has doc_id and text, ``items`` item_id and text. Null and empty
    texts contain nothing; items of fewer than three words are not searched.
    """
    found = None
    for part in passes(items):
        hits = docs.select("doc_id", F.explode(leaks_column(F.col("text"), part)).alias("hit")).select("doc_id", "hit.*")
        found = hits if found is None else found.union(hits)
    return found


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    for part in passes(items):
        docs = docs.filter(F.size(leaks_column(F.col("text"), part)) == 0)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in every document, with its edited words."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
