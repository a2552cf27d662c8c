"""Mixing sources to target weights, cut at exact word budgets.

Every document gets a random key from a hash of its id. The documents of a
source are taken in key order until the source's budget is used up, and the last
one is cut there; a budget above the source's size repeats whole epochs first.
Where a document stands in its source follows from prefix sums over ranges of
keys, so a source that holds most of the corpus is still spread over all tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wonledger.llm.session import stored
from wonledger.sources.tables import read_table

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: How often a document may be repeated.
MAX_EPOCHS = 3
#: Documents per key range, about.
RANGE_ROWS = 2_000


def word_count(text: Column) -> Column:
    """Words (runs of anything but space and tab to carriage return); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``sources`` (one row per source) with a ``weight`` by code point order,
    a null source last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place))


def source_targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """(source, source_size, target) from (source, source_size, weight).

    The targets share the total size by weight. A target stops at
    ``max_epochs`` times its source's size and the excess goes to the others,
    again by weight. Sources are taken in the order in which they reach their
    limit, so one pass of running sums finds the final share per weight.
    """
    limit = F.col("source_size") * max_epochs
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(after)
    ranked = sources.withColumn("share", share)
    final = F.max(F.when(F.col("share") * F.col("weight") <= limit, F.col("share"))).over(everything)
    return ranked.withColumn("share", final).select(
        "source", "source_size", F.least(limit.cast("double"), F.col("share") * F.col("weight")).alias("target"))


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """How much the mix takes of each row of ``docs`` (doc_id, source, text).

    Returns doc_id, source, size (words), source_size, target, copies (how often
    the whole text is taken), cut (words taken from its beginning once more) and
    taken (all words taken), one row per input row, and a column ``row_key`` if
    ``docs`` has one. A source gives exactly its target, rounded down: the
    document in which the budget ends is cut there. Rows with a null source form
    a source. Null and empty texts have size 0 and are taken once per whole
    epoch. Rows that repeat an id keep a fixed order by size, so reruns agree.
    """
    own = [c for c in ("row_key",) if c in docs.columns]
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                        F.xxhash64("doc_id", F.lit("mix")).alias("key"), *own)
    sized = stored(sized, "sizes")
    ranges = max(1, math.ceil(sized.count() / RANGE_ROWS))
    # The high bits of the key, as a fraction of its span, name the key range.
    part = F.floor((F.col("key") / F.lit(2.0 ** 64) + 0.5) * ranges).cast("int")
    sized = sized.withColumn("part", part)
    sums = stored(sized.groupBy("source", "part").agg(F.sum("size").alias("part_size")), "range-sums")
    sources = sums.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    targets = source_targets(cycled_weights(sources, weights), max_epochs)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("source", "part", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("offset"))
    budgets = offsets.alias("o").join(targets.alias("t"), F.expr("o.source <=> t.source")).select(
        "o.source", "part", "offset", "source_size", "target",
        F.expr("if(source_size = 0, 1, floor(target) div source_size)").alias("copies"),
        F.expr("if(source_size = 0, 0, floor(target) % source_size)").alias("rest"))
    within = Window.partitionBy("source", "part").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = sized.withColumn("before", F.sum("size").over(within) - F.col("size"))
    cut = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("offset") - F.col("before")))
    return placed.alias("d").join(budgets.alias("b"), F.expr("d.source <=> b.source AND d.part = b.part")).select(
        "doc_id", "d.source", "size", "source_size", "target", F.col("copies").cast("int").alias("copies"), cut.alias("cut"),
        (F.col("size") * F.col("copies") + cut).cast("long").alias("taken"), *own)


def first_words(text: Column, n: Column) -> Column:
    """The beginning of ``text`` up to the end of its ``n``-th word."""
    white = r"[\x20\x09-\x0D]"
    return F.array_join(F.slice(F.split(text, f"(?<=[^\\x20\\x09-\\x0D])(?={white})"), F.lit(1), n), "")


def mix_sources(docs: DataFrame) -> DataFrame:
    """``docs`` with every row as often as the mix takes it. Where a source's
    budget ends inside a document, one more row has the text up to there; its
    other columns stay as they are."""
    # Written once, so that a row keeps its key whenever it is read.
    keyed = stored(docs.select(F.struct(*docs.columns).alias("row"), F.monotonically_increasing_id().alias("row_key")), "rows")
    plan = plan_mix(keyed.select("row.doc_id", "row.source", "row.text", "row_key")).select("row_key", "copies", "size", "cut")
    lengths = F.concat(F.array_repeat(F.col("size"), F.col("copies")), F.when(F.col("cut") > 0, F.array("cut")).otherwise(F.array()))
    taken = keyed.join(plan, "row_key").select("row", "size", F.explode(lengths).alias("length"))
    text = F.when(F.col("length") < F.col("size"), first_words(F.col("row.text"), F.col("length").cast("int"))).otherwise(F.col("row.text"))
    return taken.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all documents takes from each of them."""
    return plan_mix(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies", "cut")
