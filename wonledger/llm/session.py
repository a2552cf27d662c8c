"""Spark helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wonledger.functions.lineage import checkpoint_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back, so
    that later steps read fixed rows and nothing upstream runs again."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name of this run under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"
