"""Classifying payments whose model call failed, once a later run gets to them.

``failed_payments`` is a work queue on append-only tables: intake adds an item for
each payment that stays out of the ledger, and ``review_done`` lists the finished
ones. The ledger is written first and the list of finished items last. A run that
stopped in between goes on from the ledger rows as stored, so no payment is
decided twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wonledger import vocab
from wonledger.operators import judge
from wonledger.operators.corrections import MAP_COLUMNS, resolve_map
from wonledger.plans import classify, intake
from wonledger.sources import store as st
from wonledger.sources.tables import Tables

ITEM = ["capture_id", "block_index"]
OUT = ("capture_id", "block_index", "account_id", "merchant", "amount", "source", "decision", "category", "confidence", "created_at")


def decide(items: DataFrame, current_map: DataFrame, rules: DataFrame) -> DataFrame:
    """``items`` with decision, category, confidence and reason: by the map if it
    has the merchant, else by the keyword rules. Items do not affect each other."""
    known = current_map.select("account_id", "merchant", F.col("category").alias("_known"))
    ruled = judge.rule_judge(items, rules).select("merchant", F.col("decision").alias("_decision"), F.col("category").alias("_category"))
    hit = F.col("_known").isNotNull()
    return items.join(known, ["account_id", "merchant"], "left").join(ruled, "merchant").select(
        *items.columns,
        F.when(hit, F.lit(vocab.CONFIRM)).otherwise(F.col("_decision")).alias("decision"),
        F.coalesce("_known", "_category").alias("category"),
        F.when(hit, F.lit(1.0)).alias("confidence"),
        F.when(hit, F.lit(vocab.REASON_CACHE_HIT)).otherwise(F.lit(vocab.REASON_RULES)).alias("reason"))


def retry_failed(store: st.LedgerStore, current_map: DataFrame, rules: DataFrame, accounts: DataFrame,
                 ledger: DataFrame) -> DataFrame | None:
    """Finish all open items of ``store``; returns their ledger rows, or None if
    there are no items. ``ledger`` is the input ledger, for its ids and seq."""
    items, done = store.read("failed_payments"), store.read("review_done")
    if items is None:
        return None
    if done is not None:
        items = items.join(done, ITEM, "left_anti")
    st.ensure_checkpoint_dir(store.spark)
    items = items.withColumn("id", intake.ledger_id("c", *map(F.col, ITEM))).checkpoint()
    stored = store.read("ledger")
    days = st.days_of(items)
    fresh = items if stored is None else items.join(st.on_days(stored, days).select("id"), "id", "left_anti")
    numbered = st.append_ledger([ledger, stored], decide(fresh, current_map, rules), ["received_at", *ITEM], days)
    store.append("ledger", st.with_day(numbered.select("id", *intake.LEDGER_OUT, "seq")), partition_by="day", checked=True)

    rows = st.on_days(store.read("ledger"), days).join(items.select("id", "received_at"), "id").checkpoint()
    store.append("category_changes", rows.filter(F.col("decision") == vocab.CONFIRM).select(
        "account_id", "merchant", "category", F.col("received_at").alias("updated_at"), "seq"))
    store.append("alerts_outbox", intake.alerts_for(rows, accounts))
    store.append("review_done", rows.select(*ITEM, F.lit(vocab.REVIEW_LLM_UNAVAILABLE).alias("reason")))
    return rows


def retry_failed_payments(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Classify the payments that intake could not, from the store at ``root``
    or, if none is given, from a new one that intake has just filled."""
    if root is None:
        root = st.new_run_root(spark, "retry")
        classify.process_captures(spark, base_dir, root)
    store, t = st.LedgerStore(spark, root), Tables(spark, base_dir)
    # What this store has learned comes after all earlier changes.
    learned = store.read("category_changes", like=t.category_changes)
    both = resolve_map(learned.select(*MAP_COLUMNS)).withColumn("late", F.lit(True)).unionByName(
        resolve_map(t.category_changes).withColumn("late", F.lit(False)))
    current = both.groupBy("account_id", "merchant").agg(F.max_by("category", "late").alias("category"))
    rows = retry_failed(store, current, t.judge_rules, t.accounts, t.ledger)
    source = F.when(F.col("reason") == vocab.REASON_CACHE_HIT, F.lit("map")).otherwise(F.lit("rules"))
    return rows.withColumn("source", source).select(*OUT)
