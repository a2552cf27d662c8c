"""Near-duplicate documents: banded MinHash, odd sketches, exact checks.

1. A document's set holds its distinct word shingles. Documents with equal
   sets form one class, so exact copies cost one row from here on.
2. Every class gets MinHash samples. Their bands give the buckets in which
   similar classes meet, and all samples together are folded into an odd
   sketch: a small bitmap in which each sample flips one bit. The number of
   differing bits of two sketches estimates a high similarity closely.
3. In each bucket one class is the pivot and the others are compared with it.
   Buckets choose their pivots in the same order, so a group of copies mostly has
   the same one everywhere. Pairs whose sketches rule out the wanted similarity are
   skipped; the others are confirmed on the full shingle sets. Classes that are
   linked now count as one component, and only buckets that still hold different
   components go on. After a few turns, each class outside a bucket's largest component is
   compared with every class of the others. So thousands of similar classes
   never produce all their pairs, and no link between components is skipped.

Chance of missing a pair exactly at the threshold similarity s: (1 - s^5)^24 by
the bands, and less than a tenth of that by the sketches. Together that is below
one in a million at 0.85 and one in 13,000 at 0.80.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wonledger.functions.udfs import ship_package_with_udfs
from wonledger.llm.components import connected_components
from wonledger.llm.session import stored
from wonledger.llm.words import groups, mix, shingles, split_words
from wonledger.sources.tables import read_table

BANDS, ROWS = 24, 5
SKETCH_LONGS = 4
#: A pair is compared in full unless its sketches put it this far below the threshold.
SKETCH_MARGIN = 0.25
#: For this many turns, a bucket is only compared with a pivot, which joins most of it.
PIVOT_TURNS = 2

_RNG = np.random.default_rng(11)
_FACTORS = _RNG.integers(1, 1 << 32, BANDS * ROWS, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_SHIFTS = _RNG.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint64).astype(np.uint32)


def min_hashes(codes: np.ndarray) -> np.ndarray:
    """The MinHash samples of one set of 64-bit codes."""
    low = (codes >> np.uint64(32)).astype(np.uint32)
    best = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for k in range(0, len(low), 2048):
        values = np.multiply.outer(_FACTORS, low[k:k + 2048])
        values += _SHIFTS[:, None]
        np.minimum(best, values.min(axis=1), out=best)
    return best


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Samples folded into a parity bitmap of ``SKETCH_LONGS`` longs."""
    where = mix(samples.astype(np.uint64) * np.uint64(len(samples)) + np.arange(len(samples), dtype=np.uint64))
    bits = np.bincount((where % np.uint64(64 * SKETCH_LONGS)).astype(np.int64), minlength=64 * SKETCH_LONGS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def band_keys(samples: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64) + np.uint64(1)
    for column in samples.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def max_differing_bits(threshold: float) -> int:
    """Differing sketch bits expected ``SKETCH_MARGIN`` below the threshold."""
    bits, samples = 64 * SKETCH_LONGS, BANDS * ROWS
    flips = 2 * samples * (1 - threshold + SKETCH_MARGIN)
    return int(bits / 2 * (1 - (1 - 2 / bits) ** flips)) + 1


def _sets(texts: list, size: int) -> Iterator[np.ndarray]:
    for part in groups(texts):
        doc, code = shingles(split_words(texts[part], lower=True), size)
        bounds = np.searchsorted(doc, np.arange(part.stop - part.start + 1))
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.unique(code[a:b])


def _set_key(codes: np.ndarray) -> bytes | None:
    return hashlib.blake2b(codes.tobytes(), digest_size=16).digest() if len(codes) else None


def _summaries(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for codes in _sets(batch["text"].tolist(), size):
                if len(codes):
                    samples = min_hashes(codes)
                    rows.append((len(codes), _set_key(codes), band_keys(samples), odd_sketch(samples)))
                else:
                    rows.append((0, None, None, None))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_key", "bands", "sketch"])
            yield out.assign(doc_id=batch["doc_id"].to_numpy())
    return run


def _full_sets(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = [c for c in _sets(batch["text"].tolist(), size) if len(c)]
            yield pd.DataFrame({"set_key": [_set_key(c) for c in codes], "codes": [c.view(np.int64) for c in codes]})
    return run


def _differing_bits(left: str, right: str):
    return reduce(lambda x, y: x + y, [F.bit_count(F.col(f"{left}.sketch")[k].bitwiseXOR(F.col(f"{right}.sketch")[k]))
                                       for k in range(SKETCH_LONGS)])


def _bucket_pairs(rows: DataFrame, buckets: DataFrame, threshold: int) -> DataFrame:
    """Pairs to confirm: the pivot of a bucket against its other components or,
    in buckets that are not ``hot`` any more, every stray class against them."""
    close = _differing_bits("x", "y") <= max_differing_bits(threshold / 100)
    ordinary = buckets.filter("NOT hot").select("bucket", "main")
    stray = rows.join(ordinary, "bucket").filter("component <> main").drop("main")
    pairs = stray.alias("x").join(rows.alias("y"), "bucket").filter(F.expr("x.component <> y.component") & close)
    pivots = buckets.filter("hot").select("bucket", "pivot.*")
    spokes = rows.alias("x").join(pivots.alias("y"), "bucket").filter(F.expr("x.component <> y.component") & close)
    return pairs.union(spokes).select(
        F.expr("least(x.node, y.node)").alias("a"), F.expr("greatest(x.node, y.node)").alias("b")).distinct()


def _confirmed(pairs: DataFrame, texts: DataFrame, classes: DataFrame, threshold: int, size: int) -> DataFrame:
    """``pairs`` (a, b) whose full shingle sets are similar enough."""
    wanted = classes.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node", "left_semi")
    named = texts.join(wanted.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    unnamed = texts.filter("doc_id IS NULL")
    sets = (named.union(unnamed).select("text").mapInPandas(_full_sets(size), "set_key binary, codes array<long>")
            .join(wanted.select("set_key", "node"), "set_key").select("node", "codes"))
    sets = stored(sets, "candidate-sets")
    left = sets.select(F.col("node").alias("a"), F.col("codes").alias("ca"))
    right = sets.select(F.col("node").alias("b"), F.col("codes").alias("cb"))
    both = pairs.join(left, "a").join(right, "b").select(
        "a", "b", F.size(F.array_intersect("ca", "cb")).alias("common"), (F.size("ca") + F.size("cb")).alias("total"))
    return both.filter(f"100 * common >= {threshold} * (total - common)").select("a", "b").distinct()


def _bucket_rows(classes: DataFrame) -> DataFrame:
    """(node, sketch, bucket, component) of all classes in buckets that hold
    more than one. Most buckets hold one, so sketches are joined afterwards."""
    key = ["node", "class_key"]
    named = classes.withColumn("class_key", F.xxhash64("set_key"))
    rows = named.select(*key, F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high")
    shared_rows = stored(rows.join(shared.select("bucket"), "bucket", "left_semi"), "shared-buckets")
    return shared_rows.join(named.select(*key, "sketch"), key).select(
        "node", "sketch", "bucket", F.col("node").alias("component"))


def _links(classes: DataFrame, texts: DataFrame, threshold: int, size: int) -> DataFrame:
    """Links (a, b) between classes that connect everything that is similar."""
    rows = _bucket_rows(classes)
    links = None
    turn = 0
    while True:
        counts = rows.groupBy("bucket", "component").agg(
            F.count(F.lit(1)).alias("n"),
            F.min_by(F.struct("node", "sketch", "component"), F.xxhash64("node", F.lit(turn))).alias("pivot"))
        buckets = counts.groupBy("bucket").agg(
            (F.sum("n") - F.max("n")).alias("stray"), F.max_by("component", F.struct("n", "component")).alias("main"),
            F.min_by("pivot", F.xxhash64("pivot.node", F.lit(turn))).alias("pivot"),
        ).filter("stray > 0").withColumn("hot", F.lit(turn < PIVOT_TURNS))
        buckets = stored(buckets, "buckets")
        rows = stored(rows.join(buckets.select("bucket"), "bucket", "left_semi"), "bucket-rows")
        hot = buckets.filter("hot").select("bucket", "pivot")
        pairs = stored(_bucket_pairs(rows, buckets, threshold), "pairs")
        new = _confirmed(pairs, texts, classes, threshold, size)
        links = stored(new if links is None else links.union(new), "links")
        if not hot.limit(1).count():
            return links
        labels = connected_components(links, passes=2)
        rows = (
            rows.join(hot.select("bucket", F.col("pivot.node").alias("pivot")), "bucket")
            .filter("node <> pivot").drop("component", "pivot").join(labels, "node", "left")
            .withColumn("component", F.coalesce("component", "node"))
        )
        turn += 1


def near_duplicates(docs: DataFrame, threshold: int = 80, shingle_words: int = 5) -> DataFrame:
    """One row per row of ``docs`` (doc_id long, text): doc_id, n_shingles,
    component_id (smallest doc_id reachable over links) and kept.

    Two documents are linked if their shingle sets overlap by at least
    ``threshold`` percent of their union. Texts without words are linked with
    nothing. Rows that repeat a doc_id share its component. Rows without a
    doc_id take part in links; their component_id is null if no document of
    the component has an id. ``kept`` marks rows whose id is the component's.
    """
    ship_package_with_udfs()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = stored(texts.mapInPandas(
        _summaries(shingle_words),
        "n_shingles long, set_key binary, bands array<long>, sketch array<long>, doc_id long"), "sets")
    unnamed = -1 - F.shiftrightunsigned(F.xxhash64("set_key"), 1)
    classes = stored(found.filter("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"),
    ).withColumn("node", F.coalesce("first_id", unnamed)), "classes")
    components = connected_components(_links(classes, texts, threshold, shingle_words))
    named = classes.join(components, "node", "left").select(
        "set_key", "first_id", F.coalesce("component", "node").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = named.join(smallest, "component").select("set_key", "component_id")
    alone = F.col("set_key").isNull()
    return found.select("doc_id", "n_shingles", "set_key").join(labels, "set_key", "left").select(
        "doc_id", "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        (alone | F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, threshold: int = 80, shingle_words: int = 5) -> DataFrame:
    """``docs`` with one row of each group of near duplicates.

    Rows without a doc_id stay unless a document with an id is in their group;
    of rows that repeat an id one stays.
    """
    groups_of = near_duplicates(docs, threshold, shingle_words)
    kept = stored(groups_of.filter("kept").groupBy(F.col("doc_id").alias("_kept")).agg(
        F.count(F.lit(1)).alias("_rows")), "kept")
    chosen = docs.join(kept, F.expr("doc_id <=> _kept"))
    if not kept.filter("_rows > 1").limit(1).count():
        return chosen.select(docs.columns)
    once = chosen.filter("_rows = 1").select(docs.columns)
    named = chosen.filter("_rows > 1 AND doc_id IS NOT NULL").select(docs.columns).dropDuplicates(["doc_id"])
    unnamed = chosen.filter("_rows > 1 AND doc_id IS NULL").select(docs.columns).dropDuplicates(["text"])
    return once.union(named).union(unnamed)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), threshold=85, shingle_words=3)
