"""How the vocabulary of each source differs from other sources of its language.

Tasks fold whole documents into stripes: for each term of a language, the number
of documents and of occurrences per source. Stripes are merged by term, terms
of too few documents go, and the merged stripes give the divergences directly.

The share of a term with ``count`` occurrences is
``p = 1 + floor(SCALE * (count + 1) / (N + V))``, where V terms are kept in the
language and N is the sum of their counts. Two shares differ by
``floor((p - q)^2 / q)``. All of it is integer arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wonledger.functions.udfs import ship_package_with_udfs
from wonledger.llm.session import stored
from wonledger.llm.spans import LOWER, gathered, runs, span_codes
from wonledger.llm.words import joined
from wonledger.operators.ranking import top_k
from wonledger.sources.tables import read_table

SCALE = 1_000_000_000
#: Characters of text folded into one set of stripes (more if one text has more).
FOLD_CHARS = 16 << 20

_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True

_STRIPES = "lang string, term string, sources array<struct<source:long,docs:long,n:long>>"


def _stripes(batch: pa.Table) -> pa.RecordBatch:
    """One row per language and term of some documents, with its counts per source."""
    texts = batch["text"].to_pylist()
    lang, langs = pd.factorize(batch["lang"].to_pandas())
    data, offsets = joined(texts)
    data = LOWER[data]
    start, end = runs(_LETTER[data])
    term, _ = pd.factorize(span_codes(data, start, end))
    # Documents are numbered by language and source, so one sort brings together
    # the words of a term by language, source and document.
    source = batch["source"].to_numpy()
    order = np.lexsort((source, lang))
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    key = np.sort(term * len(texts) + number[np.searchsorted(offsets, start, side="right") - 1])
    term_of, doc_of = np.divmod(key, max(len(texts), 1))
    doc_of = order[doc_of]
    new_term = np.diff(term_of, prepend=-1) != 0
    new_stripe = new_term | (np.diff(lang[doc_of], prepend=-1) != 0)
    cell = new_stripe | (np.diff(source[doc_of], prepend=0) != 0)
    cells, stripes = np.flatnonzero(cell), np.flatnonzero(new_stripe)
    docs = np.append(0, np.cumsum(np.diff(key, prepend=-1) != 0))
    bounds = np.append(cells, len(key))
    first = np.zeros(len(stripes) and term_of[-1] + 1, np.int64)
    first[term[::-1]] = np.arange(len(term))[::-1]
    word = first[term_of[stripes]]
    letters, at = gathered(data, start[word], end[word])
    counts = pa.StructArray.from_arrays([
        pa.array(source[doc_of[cells]]), pa.array(docs[bounds[1:]] - docs[bounds[:-1]]), pa.array(np.diff(bounds)),
    ], ["source", "docs", "n"])
    return pa.RecordBatch.from_arrays([
        pa.array(langs, pa.string()).take(pa.array(lang[doc_of[stripes]])),
        pa.StringArray.from_buffers(len(stripes), pa.py_buffer(at.astype(np.int32)), pa.py_buffer(letters)),
        pa.ListArray.from_arrays(pa.array(np.append(np.searchsorted(cells, stripes), len(cells)).astype(np.int32)), counts),
    ], ["lang", "term", "sources"])


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of whole documents; they are handed on once a fold is full."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        begin = 0
        for k, n in enumerate(batch["n_chars"].to_pylist()):
            if size and size + n > FOLD_CHARS:
                yield _stripes(pa.Table.from_batches([*held, batch.slice(begin, k - begin)]))
                held, size, begin = [], 0, k
            size += n
        held.append(batch.slice(begin))
    if held:
        yield _stripes(pa.Table.from_batches(held))


class Vocabulary(NamedTuple):
    terms: DataFrame    # lang, term, sources: array of (source key, n)
    groups: DataFrame   # lang, source, key, total (kept words), n_terms (kept in the language)


def count_terms(docs: DataFrame, min_docs: int) -> Vocabulary:
    """Merged stripes of all terms that enough documents of a language have."""
    ship_package_with_udfs()
    texts = docs.select(
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    keyed = texts.select("text", "lang", F.xxhash64("source").alias("source"), F.length("text").alias("n_chars"))
    cells = keyed.mapInArrow(_fold, _STRIPES).select("lang", "term", F.inline("sources"))
    merged = cells.groupBy("lang", "term", "source").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    terms = stored(merged.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"),
    ).filter(F.col("docs") >= min_docs).drop("docs"), "terms")
    totals = terms.select("lang", F.inline("sources")).groupBy("lang", F.col("source").alias("key")).agg(F.sum("n").alias("total"))
    sizes = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"))
    groups = texts.select("lang", "source").distinct().withColumn("key", F.xxhash64("source")).join(
        totals, ["lang", "key"], "left").join(sizes, "lang", "left").fillna(0, ["total", "n_terms"])
    return Vocabulary(terms, stored(groups, "groups"))


def shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(SCALE * (count + 1) / total)`` without overflow for counts
    below 9e13: the product is divided in two steps, the rest carried over."""
    whole, rest = np.divmod((count + 1) * 100_000, total)
    return 1 + whole * (SCALE // 100_000) + rest * (SCALE // 100_000) // total


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _pair_sums(groups: pd.DataFrame):
    """(lang, key, other, value): the differences of every two sources, summed
    over the stripes of a task. ``groups`` are the rows of ``Vocabulary.groups``.

    A source lacks most terms, and then has the share ``none``. So the sums start
    from what they are without any word, and only cells with words change them.
    """
    by_lang = {lang: (g["key"].to_numpy(), (g["total"] + g["n_terms"]).to_numpy())
               for lang, g in groups.sort_values("key").groupby("lang")}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            cells = batch["sources"].flatten()
            term = np.repeat(np.arange(len(batch)), batch["sources"].value_lengths().to_numpy())
            keys, counts = cells.field("source").to_numpy(), cells.field("n").to_numpy()
            lang_of, langs = pd.factorize(batch["lang"].to_pandas())
            for k, lang in enumerate(langs):
                every, size = by_lang[lang]
                none = shares(np.int64(0), size)
                if lang not in sums:
                    sums[lang] = np.zeros((len(every), len(every)), np.int64)
                own = lang_of[term] == k
                row, column = np.unique(term[own], return_inverse=True)[1], np.searchsorted(every, keys[own])
                p = shares(counts[own], size[column])
                table = np.tile(none, (int((lang_of == k).sum()), 1))
                table[row, column] = p
                absent = len(table) - np.bincount(column, minlength=len(every))
                for a, share in enumerate(none):
                    total = absent * difference(share, none)
                    np.add.at(total, column, difference(share, p))
                    present = table[row[column == a]]
                    total += (difference(present[:, a:a + 1], present) - difference(share, present)).sum(axis=0)
                    sums[lang][a] += total
        for lang, value in sums.items():
            every = by_lang[lang][0]
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * value.size, pa.string()), "key": np.repeat(every, len(every)),
                "other": np.tile(every, len(every)), "value": value.reshape(-1)})
    return run


def _share(count: str, total: str) -> str:
    """SQL for ``shares``."""
    part = SCALE // 100_000
    product = f"(({count}) + 1) * 100000"
    return f"(1 + ({product} div ({total})) * {part} + (({product}) % ({total})) * {part} div ({total}))"


def vocabulary_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """How each (lang, source) of ``docs`` (text, lang, source) differs.

    Returns lang, source, part, item, value and rank (from 1 per group and part,
    largest value first, ties by item). Part ``pair`` has a row for each other
    source of the language, with the differences summed over all kept terms.
    Part ``term`` has the ``top_terms`` terms that the source uses more than its
    language does. Nulls count as empty strings; groups without terms have pair
    rows, and the value is 0 if the language keeps no term.
    """
    terms, groups = count_terms(docs, min_docs)
    known = groups.toPandas()  # one row per source and language; the result has their square
    sums = terms.mapInArrow(_pair_sums(known), "lang string, key long, other long, value long").groupBy(
        "lang", "key", "other").agg(F.sum("value").alias("value"))
    pairs = groups.alias("a").join(groups.alias("b"), "lang").filter("a.key <> b.key").select(
        "lang", "a.source", "a.key", F.col("b.source").alias("item"), F.col("b.key").alias("other"),
    ).join(sums, ["lang", "key", "other"], "left")
    order = [F.desc("value"), F.asc("item")]
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    pairs = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)))

    whole = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    cells = terms.withColumn("lang_n", F.expr("aggregate(sources, 0L, (s, x) -> s + x.n)")).select(
        "lang", "term", "lang_n", F.inline("sources")).withColumnRenamed("source", "key")
    p, q = _share("n", "total + n_terms"), _share("lang_n", "lang_total + n_terms")
    told = cells.join(groups.join(whole, "lang"), ["lang", "key"]).withColumns({"p": F.expr(p), "q": F.expr(q)})
    told = told.filter("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    return pairs.unionByName(top_k(told, ["lang", "source"], order, top_terms))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the sources of each language, over all documents."""
    return vocabulary_divergence(read_table(spark, folder, "documents"))
