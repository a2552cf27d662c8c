"""A corpus from raw documents to token files, one stage after the other.

Each stage is a function (spark, docs, folder) -> DataFrame; ``folder`` holds
the tables it looks things up in. Stages are written as Parquet and read again,
so a lost executor never repeats an earlier stage. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wonledger.llm.contamination import drop_leaks
from wonledger.llm.mixing import mix_sources
from wonledger.llm.near_duplicates import drop_near_duplicates
from wonledger.llm.session import stored
from wonledger.llm.token_store import tokenized
from wonledger.llm.toxicity import drop_toxic
from wonledger.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents judged toxic by a model trained on the table ``labels``."""
    return drop_toxic(spark, docs, folder)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group that shares 80 percent of its five-word shingles."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain an item of the table ``benchmark``."""
    return drop_leaks(docs, read_table(spark, folder, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes documents by the sources' weights, some more than once."""
    return mix_sources(docs)


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes token files and lists what they hold per document."""
    return tokenized(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed),
    ("token files", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
