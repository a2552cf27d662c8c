"""Drawing the documents that look most like a target text collection.

Features are runs of one to three words, hashed into buckets by CRC-32. A bucket
that is more common in the target than in the corpus has a positive gain, and a
document's weight is the sum of its features' gains. Random noise with a Gumbel
distribution is added, so that taking the highest scores draws documents without
replacement in proportion to their importance.

CRCs are computed for all distinct features of many texts at once: features of
equal length form a matrix of bytes, and one table look-up per column updates the
CRCs of all its rows.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wonledger.functions.udfs import ship_package_with_udfs
from wonledger.llm.session import stored
from wonledger.llm.spans import LOWER, runs, span_codes
from wonledger.llm.words import groups, joined
from wonledger.operators.ranking import bucketed_rank
from wonledger.sources.tables import read_table

#: Feature buckets, and words in the longest feature.
BUCKETS, MAX_WORDS = 10_000, 3
#: Longer features are rare and would make matrices of a few rows: zlib reads them one by one.
MAX_COLUMNS = 128

_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[97:123] = _WORD[128:] = True


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ (table & np.uint32(1)) * np.uint32(0xEDB88320)
    return table


_CRC = _crc_table()


def crc32_of_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The CRC-32 of every ``data[start:end]``."""
    size = end - start
    order = np.argsort(size, kind="stable")
    lengths, first = np.unique(size[order], return_index=True)
    out = np.empty(len(start), np.uint32)
    for length, rows in zip(lengths.tolist(), np.split(order, first[1:])):
        if length > MAX_COLUMNS:
            out[rows] = [zlib.crc32(data[a:a + length]) for a in start[rows].tolist()]
            continue
        matrix = data[start[rows] + np.arange(length)[:, None]]  # one row per byte position
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in matrix:
            crc = _CRC[(crc ^ column) & np.uint32(255)] ^ (crc >> np.uint32(8))
        out[rows] = ~crc
    return out


def feature_buckets(texts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket and text index of every feature, and the words of each text."""
    data, offsets = joined(texts)
    data = LOWER[data]
    inside = _WORD[data]
    start, end = runs(inside)
    doc = np.searchsorted(offsets, start, side="right") - 1
    # Words and the one separator after each of them, as they stand in features.
    keep = inside.copy()
    keep[end] = True  # every text ends with a line feed
    at = np.cumsum(keep) - 1
    plain = np.where(inside, data, np.uint8(32))[keep]
    start, end = at[start], at[end]
    buckets, docs = [], []
    for n in range(1, MAX_WORDS + 1):
        a, b = start[:len(start) - n + 1], end[n - 1:]
        whole = doc[:len(a)] == doc[n - 1:]
        a, b = a[whole], b[whole]
        feature, distinct = pd.factorize(span_codes(plain, a, b))
        one = np.zeros(len(distinct), np.int64)
        one[feature[::-1]] = np.arange(len(feature))[::-1]
        buckets.append((crc32_of_spans(plain, a[one], b[one]) % BUCKETS).astype(np.int64)[feature])
        docs.append(doc[:len(whole)][whole])
    return np.concatenate(buckets), np.concatenate(docs), np.bincount(doc, minlength=len(texts))


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        texts = batch["text"].tolist()
        for part in groups(texts):
            total += np.bincount(feature_buckets(texts[part])[0], minlength=BUCKETS)
    bucket = np.flatnonzero(total)
    yield pd.DataFrame({"bucket": bucket, "n": total[bucket]})


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""
    rows = texts.select(F.col("text").cast("string").alias("text")).mapInPandas(_count, "bucket long, n long")
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to that in
    the corpus, both smoothed by one feature per bucket."""
    in_corpus, in_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weigh(gains: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, found = batch["text"].tolist(), []
            for part in groups(texts):
                bucket, doc, words = feature_buckets(texts[part])
                weight = np.zeros(len(words), np.int64)
                np.add.at(weight, doc, gains[bucket])
                found.append(np.stack([np.bincount(doc, minlength=len(words)), words, weight]))
            n, words, weight = np.concatenate(found, axis=1) if found else np.empty((3, 0), np.int64)
            yield pd.DataFrame({"id": batch["id"], "n_features": n, "n_words": words, "weight": weight})
    return run


def score_documents(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_features, weight,
    score and rank. ``target`` has a column text.

    Of the documents with at least ``min_words`` words, ``percent`` percent
    (rounded down) are drawn: their rank counts from 1, the highest score first,
    ties to the smaller doc_id. All others have no rank. Null texts have no
    words. Rows without a doc_id share one draw of noise and lose ties; so do
    rows that repeat an id, which count as documents of their own.
    """
    ship_package_with_udfs()
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    texts = docs.select(F.col("doc_id").cast("long").cast("string").alias("id"), F.col("text").cast("string").alias("text"))
    # Written before they are sorted: sampling the ranges would weigh all texts once more.
    weighed = stored(texts.mapInPandas(_weigh(gains), "id string, n_features long, n_words long, weight long"), "weights")
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce("id", F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.ln(-F.ln((draw + 0.5) / 4294967296)))
    scored = weighed.select(
        F.col("id").cast("long").alias("doc_id"), "n_features", "weight", (F.col("weight") + noise).alias("score"),
        (F.col("n_words") >= min_words).alias("eligible"))
    order = [F.desc("eligible"), F.desc("score"), F.asc_nulls_last("doc_id")]
    # Rows are written in ranges of the order, so that ranks follow from the sizes of the ranges.
    ranges = stored(scored.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "scores")
    drawn = ranges.filter("eligible").count() * percent // 100
    ranked = bucketed_rank(ranges, [], order, F.col("part"), bucket_descending=False, rank_col="place")
    rank = F.when(F.col("eligible") & (F.col("place") <= drawn), F.col("place").cast("long"))
    return ranked.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = 5) -> DataFrame:
    """The rows of ``docs`` whose doc_id ``score_documents`` draws."""
    drawn = score_documents(docs, target, percent).filter("rank IS NOT NULL").select(F.col("doc_id").alias("_drawn"))
    return docs.join(drawn, F.expr("doc_id <=> _drawn"), "left_semi")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents against the table ``benchmark``, and which are drawn."""
    return score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
