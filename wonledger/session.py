"""A SparkSession configured the way these jobs expect.

* UTC session time zone (every helper is zone-independent, but printed and
  collected timestamps are then UTC);
* adaptive execution with partition coalescing and skew-join splitting, so
  joins on hot accounts or merchants are split at run time and broadcasts
  are chosen from measured sizes;
* a shared checkpoint folder for lineage cuts and job state.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app_name: str = "wonledger", checkpoint_dir: str | None = None,
                  shuffle_partitions: int | None = None, master: str | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
