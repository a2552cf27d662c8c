"""Quality rules: does a text look like its language?

Two histograms of a text are compared with references for every language of
the corpus by Jensen-Shannon distance: its character classes, and the shares of
the corpus's common words. A text that is far from its own language is compared
with all others, and the nearest counts, so a missing or wrong language tag does no
harm. Short texts give noisy histograms; the distance that chance alone explains at
a text's length is therefore taken off first. Texts that fail the plain base rules
(too short, mostly repeated) are rejected anyway.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wonledger.functions.udfs import ship_package_with_udfs
from wonledger.llm.session import stored
from wonledger.llm.words import groups, joined, shingles, split_words
from wonledger.sources.tables import read_table

#: Words that a text needs, and the percentage of repeated words it may have.
MIN_WORDS, MAX_REPEATED = 50, 50
#: A word is common if it makes up this share of a language's words.
COMMON_SHARE = 0.004
#: A group of texts reports the words that reach this share in it.
REPORTED_SHARE = COMMON_SHARE / 4
#: Documents that a language needs to get a reference.
MIN_LANGUAGE_DOCS = 20
#: Largest distances (0 to 1) of a text that is kept.
MAX_CHARACTER_DISTANCE, MAX_WORD_DISTANCE = 0.28, 0.17

#: Character classes: lower case, upper case, digits, white space, sentence
#: marks, symbols, other signs, beyond ASCII.
CLASSES = 8
_CLASS = np.full(256, 6, np.int64)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 0, 1, 2
_CLASS[[9, 10, 11, 12, 13, 32]] = 3
_CLASS[list(b".,;:!?'\"()-")] = 4
_CLASS[list(b"#*$%&|<>")] = 5
_CLASS[192:] = 7
_CLASS[128:192] = CLASSES  # later bytes of a character


def measure(texts: list[str | None], common: np.ndarray) -> pd.DataFrame:
    """Counts per text; ``common`` holds the sorted hashes of the common words."""
    words = split_words(texts)
    n = len(texts)
    data, offsets = joined(texts)
    classes = np.array([np.bincount(_CLASS[data[a:b - 1]], minlength=CLASSES + 1)[:CLASSES]
                        for a, b in zip(offsets[:-1], offsets[1:])]).reshape(n, CLASSES)
    doc, window = shingles(words, 3)
    n_words = np.bincount(words.doc, minlength=n)
    at = np.flatnonzero(n_words[doc] >= 3) if len(doc) else np.empty(0, np.int64)
    first = np.cumsum(n_words) - n_words
    # A text of n words has n - 2 windows; the k-th starts at its k-th word.
    windows = np.bincount(doc, minlength=n)
    start = first[doc] + np.arange(len(doc)) - (np.cumsum(windows) - windows)[doc]
    group = pd.factorize(window[at] ^ (doc[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))[0]
    again = start[at][np.bincount(group)[group] > 1] if len(group) else np.empty(0, np.int64)
    repeated = np.zeros(len(words.doc), bool)
    for k in range(3):
        repeated[again + k] = True
    lines = [[x for x in (t or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")] for t in texts]
    place = np.minimum(np.searchsorted(common, words.code), max(0, len(common) - 1))
    known = common[place] == words.code if len(common) else np.zeros(len(words.code), bool)
    cell, count = np.unique(words.doc[known] * max(1, len(common)) + place[known], return_counts=True)
    ends = np.searchsorted(cell, np.arange(1, n) * max(1, len(common)))
    return pd.DataFrame({
        "n_words": n_words, "word_chars": classes.sum(axis=1) - classes[:, 3], "n_symbols": classes[:, 5],
        "n_dup_lines": [len(x) - len(set(x)) for x in lines],
        "n_repeat_words": np.bincount(words.doc[repeated], minlength=n),
        "classes": list(classes.astype(np.int32)), "common": np.split((cell % max(1, len(common))).astype(np.int32), ends)[:n],
        "times": np.split(count.astype(np.int32), ends)[:n],
    })


def _frequent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per group of texts of a language: its frequent words with their counts,
    and a row with its number of documents."""
    for batch in batches:
        for lang, rows in batch.groupby("lang", dropna=True):
            texts = rows["text"].tolist()
            for part in groups(texts):
                codes = split_words(texts[part]).code
                distinct, n = np.unique(codes, return_counts=True)
                often = n >= REPORTED_SHARE * len(codes)
                yield pd.DataFrame({"lang": lang, "code": distinct[often].view(np.int64), "n": n[often], "words": len(codes), "docs": 0})
                yield pd.DataFrame({"lang": [lang], "code": [0], "n": [0], "words": [len(codes)], "docs": [part.stop - part.start]})


def _counts_of(candidates: dict[str, np.ndarray]):
    """Counts of each language's candidate words."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch[batch["lang"].isin(list(candidates))].groupby("lang"):
                wanted, texts = candidates[lang], rows["text"].tolist()
                for part in groups(texts):
                    codes = split_words(texts[part]).code
                    place = np.minimum(np.searchsorted(wanted, codes), len(wanted) - 1)
                    n = np.bincount(place[wanted[place] == codes], minlength=len(wanted))
                    yield pd.DataFrame({"lang": lang, "code": wanted.view(np.int64), "n": n})
    return run


def common_words(texts: DataFrame) -> np.ndarray:
    """Sorted hashes of all words that reach the common share in a language.

    A word that a group does not report has less than ``REPORTED_SHARE`` there.
    So the reports tell which words can reach the common share over all texts,
    a few hundred a language at most; only these are counted in full.
    """
    found = stored(texts.mapInPandas(_frequent, "lang string, code long, n long, words long, docs long"), "frequent-words")
    sizes = found.filter("docs > 0").groupBy("lang").agg(F.sum("words").alias("all_words"), F.sum("docs").alias("all_docs")).filter(
        F.col("all_docs") >= MIN_LANGUAGE_DOCS)
    possible = found.filter("docs = 0").groupBy("lang", "code").agg(F.sum("n").alias("n"), F.sum("words").alias("words")).join(
        sizes, "lang").filter(F.col("n") + REPORTED_SHARE * (F.col("all_words") - F.col("words")) >= COMMON_SHARE * F.col("all_words"))
    candidates = {r.lang: np.sort(np.array(r.codes, np.int64).view(np.uint64))
                  for r in possible.groupBy("lang").agg(F.collect_list("code").alias("codes")).collect()}
    counted = texts.mapInPandas(_counts_of(candidates), "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    common = counted.join(sizes, "lang").filter(F.col("n") >= COMMON_SHARE * F.col("all_words")).select("code").distinct()
    return np.sort(np.array([r.code for r in common.collect()], np.int64).view(np.uint64))


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of histograms along the last axis."""
    p = p / np.maximum(p.sum(axis=-1, keepdims=True), 1e-300)
    q = q / np.maximum(q.sum(axis=-1, keepdims=True), 1e-300)
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / m), 0) + np.where(q > 0, q * np.log2(q / m), 0)
    return np.sqrt(np.maximum(parts.sum(axis=-1) / 2, 0))


def _beyond_chance(distance: np.ndarray, cells: int, n: np.ndarray) -> np.ndarray:
    """The part of a distance that drawing ``n`` items does not explain."""
    return np.sqrt(np.maximum(distance ** 2 - (cells - 1) / (8 * np.log(2) * np.maximum(n, 1)), 0))


def _word_cells(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, cell, share) of the filled cells of the word histograms: cell 0 holds
    all words that are not common, cell k + 1 the k-th common word."""
    n = rows["n_words"].to_numpy()
    row = np.repeat(np.arange(len(rows)), [len(x) for x in rows["common"]])
    cell = np.concatenate([np.empty(0, np.int64), *rows["common"]]).astype(np.int64) + 1
    times = np.concatenate([np.empty(0, np.int64), *rows["times"]])
    rest = n - np.bincount(row, times, len(rows))
    some = np.flatnonzero(rest > 0)
    row, cell, times = np.append(row, some), np.append(cell, np.zeros(len(some), np.int64)), np.append(times, rest[some])
    return row, cell, times / n[row]


def _word_distance(texts: tuple[np.ndarray, np.ndarray, np.ndarray], n: int, cells: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of ``n`` word histograms to one reference; cells
    that a text leaves empty add half of their share."""
    row, cell, p = texts
    place = np.minimum(np.searchsorted(cells, cell), len(cells) - 1)
    q = np.where(cells[place] == cell, shares[place], 0.0)
    m = (p + q) / 2
    both = p * np.log2(p / m) + q * np.log2(np.where(q > 0, q, m) / m)
    return np.sqrt(np.maximum((np.bincount(row, both - q, n) + 1) / 2, 0))


def _against(rows: pd.DataFrame, reference: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """Character and word distance of every row to one reference."""
    chars, cells, shares = reference
    classes = np.stack(rows["classes"])
    return np.stack([
        _beyond_chance(js_distance(classes, chars), CLASSES, classes.sum(axis=1)),
        _beyond_chance(_word_distance(_word_cells(rows), len(rows), cells, shares), len(cells), rows["n_words"].to_numpy())])


def _distances(references: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            best = np.full((2, len(b)), np.inf)
            for lang, at in b.groupby("lang").indices.items():
                if lang in references:
                    best[:, at] = _against(b.iloc[at], references[lang])
            far = np.flatnonzero((best[0] > MAX_CHARACTER_DISTANCE) | (best[1] > MAX_WORD_DISTANCE))
            for reference in references.values() if len(far) else ():
                now = _against(b.iloc[far], reference)
                best[:, far] = np.where(now.sum(axis=0) < best[:, far].sum(axis=0), now, best[:, far])
            yield b.drop(columns=["classes", "common", "times"]).assign(
                character_distance=best[0], word_distance=best[1], comparable=b["lang"].isna() | b["lang"].isin(list(references)))
    return run


def _totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        for lang, rows in b.groupby("lang"):
            classes = np.stack(rows["classes"]).astype(float)
            _, cell, share = _word_cells(rows)
            cells, at = np.unique(cell, return_inverse=True)
            yield pd.DataFrame({
                "lang": lang, "place": np.append(np.arange(CLASSES), cells + CLASSES), "docs": len(rows),
                "total": np.append((classes / classes.sum(axis=1, keepdims=True)).sum(axis=0), np.bincount(at, share))})


def _reference(places: list[int], totals: list[float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Character classes, and the filled word cells with their shares."""
    total = np.array(totals)
    words = total[CLASSES:]
    return total[:CLASSES], np.array(places[CLASSES:], np.int64) - CLASSES, words / words.sum()


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts, distances and verdict for every row of ``docs`` (doc_id, text, lang).

    Null texts count as empty and fail the base rules. A language needs
    ``MIN_LANGUAGE_DOCS`` documents that pass them for a reference; the base rules
    alone decide about texts of the other languages. Texts without a language are
    compared with all references, if there are any.
    """
    ship_package_with_udfs()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        F.col("lang").cast("string").alias("lang"))
    common = common_words(texts)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            values = b["text"].tolist()
            for part in groups(values):
                yield measure(values[part], common).assign(doc_id=b["doc_id"].to_numpy()[part], lang=b["lang"].to_numpy()[part])

    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    measured = stored(texts.mapInPandas(
        run, f"{counts}, classes array<int>, common array<int>, times array<int>, doc_id long, lang string"), "measured")
    failed = F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED} * n_words")
    sums = measured.filter(~failed & F.col("lang").isNotNull()).mapInPandas(_totals, "lang string, place int, docs long, total double")
    languages = sums.groupBy("lang", "place").agg(F.sum("total").alias("total"), F.sum("docs").alias("docs")).groupBy("lang").agg(
        F.max("docs").alias("docs"), F.sort_array(F.collect_list(F.struct("place", "total"))).alias("cells"))
    references = {r.lang: _reference([c.place for c in r.cells], [c.total for c in r.cells])
                  for r in languages.filter(F.col("docs") >= MIN_LANGUAGE_DOCS).orderBy("lang").collect()}
    judged = measured.mapInPandas(_distances(references), (
        f"{counts}, doc_id long, lang string, character_distance double, word_distance double, comparable boolean"))
    near = F.lit(not references) | ~F.col("comparable") | (
        (F.col("character_distance") <= MAX_CHARACTER_DISTANCE) & (F.col("word_distance") <= MAX_WORD_DISTANCE))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & near).drop("comparable")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "word_distance")
