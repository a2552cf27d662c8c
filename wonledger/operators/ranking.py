"""Ranking rows within a key without sending a whole key to one task.

A plain ``row_number().over(Window.partitionBy(key))`` sorts every row of a
key in a single task, so one hot account stalls the job. ``bucketed_rank``
first counts rows per (key, bucket) — a partial aggregate — then turns those
counts into offsets over the small count table and ranks only within each
(key, bucket). Buckets must follow the ranking order: a row that ranks
earlier never sits in a bucket that ranks later.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wonledger.functions.lineage import ensure_checkpoint_dir


def bucketed_rank(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    bucket_descending: bool = True,
    rank_col: str = "rank",
    only: DataFrame | None = None,
) -> DataFrame:
    """Add ``rank_col`` = 1-based position of each row within ``keys`` under
    ``order`` (which must be a total order inside a key).

    With ``only`` (one row per key: the ranks ``first`` and ``last``), buckets
    without any of these ranks are left out before their rows are sorted."""
    keyed = df.withColumn("_bucket", bucket)
    counts = keyed.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    bucket_order = F.col("_bucket").desc() if bucket_descending else F.col("_bucket").asc()
    earlier = (
        Window.partitionBy(*keys).orderBy(bucket_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.select(
        *keys, "_bucket", "_n", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    if only is not None:
        offsets = offsets.join(only.hint("merge"), list(keys)).filter(
            (F.col("_before") < F.col("last")) & (F.col("_before") + F.col("_n") >= F.col("first"))
        ).drop("first", "last").hint("merge")
    offsets = offsets.drop("_n")
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    return (
        keyed.join(offsets, [*keys, "_bucket"])
        .withColumn(rank_col, (F.col("_before") + F.row_number().over(within)).cast("int"))
        .drop("_bucket", "_before")
    )


def range_rank(df: DataFrame, keys: Sequence[str], order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """``bucketed_rank`` where no expression gives good buckets.

    Rows are dealt over tasks in ranges of keys and order, which Spark chooses by
    sampling, so a large key is spread however uneven its values are. They are
    checkpointed: another sample could cut the ranges elsewhere.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranges = df.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    return bucketed_rank(ranges, keys, order, F.col("_range"), bucket_descending=False, rank_col=rank_col).drop("_range")


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per key under ``order``.

    Spark plans ``row_number() <= k`` as a per-partition group limit before
    the shuffle, so each task ships at most ``k`` rows per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
