"""Access to the input tables, stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wonledger.sources.merged import merged_ledger
from wonledger.sources.store import LedgerStore

INPUT_TABLES = (
    "accounts", "captures", "capture_log", "ledger", "corrections",
    "category_changes", "replies", "evidence", "judge_rules", "questions",
    "spend_requests", "history_files", "history_replies", "question_turns",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy, name-addressed access to the tables of one folder.

    ``Tables(spark, path).ledger`` reads ``<path>/ledger.parquet``; nothing is
    scanned until an action runs, so unused tables cost nothing. With the
    ``root`` of a ``LedgerStore``, the tables that jobs add to include what is
    stored there: ``ledger`` has later payments and all corrections,
    ``category_changes`` and ``capture_log`` have later entries.
    """

    def __init__(self, spark: SparkSession, base_dir: str, root: str | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.store = None if root is None else LedgerStore(spark, root)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        table = read_table(self.spark, self.base_dir, name)
        if self.store is None:
            return table
        if name == "ledger":
            return merged_ledger(self.store, table)
        if name in ("category_changes", "capture_log"):
            stored = self.store.read(name)
            return table if stored is None else table.unionByName(stored.select(*table.columns))
        return table
