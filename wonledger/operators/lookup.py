"""Looking up a batch's keys in a long history without shuffling the history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A batch with more keys than this is not sent to every executor.
MAX_BROADCAST_KEYS = 1_000_000


def only_matching(history: DataFrame, batch: DataFrame, keys: list[str], nulls: bool = False) -> DataFrame:
    """The rows of ``history`` whose ``keys`` occur in ``batch``; with ``nulls``,
    null is a value like any other.

    The keys of a batch are counted, so ``batch`` should be cheap to read. Up to
    ``MAX_BROADCAST_KEYS`` they go to the history, which is then filtered where it
    is read and only matches move on; a larger batch is joined by a shuffle. Keys
    are sent as 64-bit hashes, a tenth of what texts and names would take.
    """
    types = {f.name: f.dataType for f in history.schema}

    def key_hash(df: DataFrame) -> Column:
        values = [df[k].cast(types[k]) for k in keys]
        return F.xxhash64(*[v.isNull() for v in values], *values)

    if not nulls:
        batch = batch.dropna(subset=keys)
        history = history.dropna(subset=keys)
    wanted = batch.select(key_hash(batch).alias("_key")).distinct()
    few = wanted.limit(MAX_BROADCAST_KEYS + 1).count() <= MAX_BROADCAST_KEYS
    return history.withColumn("_key", key_hash(history)).join(
        wanted.hint("broadcast" if few else "merge"), "_key", "left_semi").drop("_key")
