"""Storing human corrections so that later reports and payments use them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wonledger import vocab
from wonledger.functions.lineage import ensure_checkpoint_dir
from wonledger.operators import corrections as corr
from wonledger.sources.merged import append_corrections
from wonledger.sources.store import LedgerStore, new_run_root
from wonledger.sources.tables import Tables


def commit_corrections(store: LedgerStore, ledger: DataFrame, corrections: DataFrame) -> None:
    """Store ``corrections`` of ``ledger`` rows: the valid ones, one map change
    for each, and the rejected ones with their reason.

    Every table is derived from the input and skips what it already holds, so a
    commit that stopped at any point is completed by repeating it. Map changes
    come before the corrections that reports read.
    """
    result = corr.apply_corrections(ledger, corrections)
    store.append("correction_rejects", result.rejected)
    store.append("category_changes", result.map_changes)
    valid = corrections.join(result.rejected, [
        corrections[c].eqNullSafe(result.rejected[c]) for c in ("id", "account_id", "category", "corrected_at", "seq")
    ], "left_anti")
    append_corrections(store, valid.withColumn("reason", F.lit(None).cast("string")), ledger)


def store_corrections(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Store all corrections under ``root`` (a new folder if not given) and
    return the ledger with them and with the category that the map then holds."""
    t = Tables(spark, base_dir, root or new_run_root(spark, "store_corrections"))
    commit_corrections(t.store, t.ledger, t.corrections)
    current = corr.resolve_map(t.category_changes).select("account_id", "merchant", F.col("category").alias("map_category"))
    return t.ledger.join(current, ["account_id", "merchant"], "left").select(
        "id", "account_id", "merchant", "amount", "category", "decision", "confidence", "reason", "created_at", "seq",
        "map_category")


def spread_corrections(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Give a merchant's other payments the category that people chose for it,
    in the store at ``root`` (a new one if not given); returns what changed."""
    t = Tables(spark, base_dir, root or new_run_root(spark, "spread_corrections"))
    ensure_checkpoint_dir(spark)
    changed = corr.spread_corrections(t.ledger, t.corrections).checkpoint()  # before reports read it changed
    append_corrections(t.store, changed.withColumn("reason", F.lit(vocab.REASON_SPREAD)), t.ledger)
    return changed.drop("corrected_at", "seq")
